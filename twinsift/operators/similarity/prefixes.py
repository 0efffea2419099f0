"""Prefix filtering for the exact search: any two sets within the threshold share at least one join key.

With elements in a global order, rarest first, two similar sets must share an element in their prefixes (Chaudhuri,
Ganti and Kaushik, 2006). The later that element, the lower its *reach*, the maximum size of a matching set (Xiao,
Wang, Lin and Yu, 2008). The prefix elements are the join keys. Common words sort last and rarely become keys.

In a large corpus even rare elements produce large buckets, so a composite key combines ``length`` elements (Wang, Xiao,
Qin, Wang, Zhang and Ishikawa, 2016). Elements are hashed into c classes, so among the first (length - 1) * c + 1
shared ones, ``length`` fall into one class, and only combinations within a class are needed. c is a power of two
that grows with set size, so elements that share a class in the larger set also share one in the smaller set.

Composite keys are numerous, so they can be generated after the shuffle. A key is assigned to a *cell* (hash partition) by
its first element, the *lead*. The cell receives the lead's *chain* (the prefix elements in its class) and builds the keys.
"""

import numpy as np
import pyarrow as pa

from twinsift.functions.ragged import parent_indices, pack, concat_ranges, mix64, unpack
from twinsift.operators.similarity.screening import (
    NO_KEY,
    TOLERANCE,
    UNLIMITED_REACH,
    KeyEntries,
)

# Fraction of a matching pair's overlap that may be scanned before a shared composite key is guaranteed; at most 0.5.
OVERLAP_SHARE = 0.3
# The key bits above this offset determine the cell. In a composite key they hold the lead element.
LEAD_SHIFT = 32


def _n_classes(min_overlap: np.ndarray, length: int) -> np.ndarray:
    return 1 << np.log2(
        np.maximum(min_overlap * OVERLAP_SHARE / max(length - 1, 1), 1)
    ).astype(np.int64)


def _extract_prefixes(
    sets: pa.Array,
    salts: np.ndarray,
    limits: np.ndarray,
    grades: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash, reach and class of every prefix element, rarest first within each set."""
    values, sizes = unpack(sets)
    set_idx = parent_indices(sizes)
    salted = values ^ salts[set_idx]
    grade = grades[salted & (len(grades) - 1)]
    order = np.argsort(set_idx * 256 + grade, kind="stable")
    is_eligible = (grade[order] > 0) & (limits[set_idx] < 1)
    remaining = (sizes[set_idx] - concat_ranges(0, sizes))[is_eligible] + TOLERANCE
    hashes = mix64(salted[order[is_eligible]])
    set_idx = set_idx[is_eligible]

    # Each shared element that may precede the last element of a key extends the prefix by one position.
    size = sizes[set_idx]
    similarity = 1 - limits[set_idx]
    n_classes = _n_classes(sizes * (1 - limits), length)[set_idx]
    max_extension = (length - 1) * _n_classes(sizes + TOLERANCE, length)[set_idx]
    reach = (remaining + max_extension) * (1 + 1 / similarity) - size
    prefix_idx = np.flatnonzero(
        (remaining + (length - 1) * n_classes >= similarity * size) | (reach >= size)
    )
    reaches = np.minimum(reach[prefix_idx], UNLIMITED_REACH).astype(np.int32)
    return (
        set_idx[prefix_idx],
        hashes[prefix_idx],
        reaches,
        hashes[prefix_idx] & (n_classes[prefix_idx] - 1),
    )


def _pack_keys_per_set(
    n_sets: int, set_idx: np.ndarray, keys: np.ndarray, reaches: np.ndarray
) -> pa.Array:
    n_keys = np.bincount(set_idx, minlength=n_sets)
    return pa.StructArray.from_arrays(
        [pack(keys, n_keys), pack(reaches, n_keys)], ["keys", "reaches"]
    )


def prefix_chains(
    sets: pa.Array,
    salts: np.ndarray,
    limits: np.ndarray,
    grades: np.ndarray,
    length: int,
) -> pa.Array:
    """Like :func:`prefix_keys`, but ``keys`` holds the 32-bit element hashes to combine, grouped by chain."""
    set_idx, hashes, reaches, classes = _extract_prefixes(
        sets, salts, limits, grades, length
    )
    order = np.argsort(set_idx << 32 | classes, kind="stable")
    return _pack_keys_per_set(
        len(sets), set_idx, hashes[order].astype(np.int32), reaches[order]
    )


def prefix_keys(
    sets: pa.Array,
    salts: np.ndarray,
    limits: np.ndarray,
    grades: np.ndarray,
    length: int,
) -> pa.Array:
    """Return each set's ``keys`` and ``reaches`` by descending reach. Sets with a distance threshold of 1 get no keys.

    ``grades`` ranks the hashed elements by frequency; elements with grade 0 occur in no other set.
    """
    if length == 1:
        return _pack_keys_per_set(
            len(sets), *_extract_prefixes(sets, salts, limits, grades, length)[:3]
        )
    elements, reaches = prefix_chains(sets, salts, limits, grades, length).flatten()
    columns = {
        "keys": elements,
        "reaches": reaches,
        "size": sets.value_lengths(),
        "max_distance": limits,
    }
    entries = CombinedKeys(
        length, 1, pa.record_batch(columns | {"cell": np.zeros(len(sets), np.int64)})
    ).share(0, 1)
    order = np.argsort((entries.owner << 32) - entries.reaches, kind="stable")
    return _pack_keys_per_set(
        len(sets), entries.owner, entries.keys[order], entries.reaches[order]
    )


class _Chains:
    """The flattened chain elements of a batch of sets, with the number of keys that start at each element."""

    def __init__(self, length: int, sets: pa.RecordBatch):
        self.elements, lengths = unpack(sets["keys"])
        self.owner = parent_indices(lengths)
        min_overlap = sets["size"].to_numpy() * (1 - sets["max_distance"].to_numpy())
        chain_ids = self.owner << 32 | self.elements & (
            _n_classes(min_overlap, length)[self.owner] - 1
        )
        self.follows = np.diff(chain_ids, prepend=-1) == 0
        self.n_later = (
            np.searchsorted(chain_ids, chain_ids, "right")
            - np.arange(len(chain_ids))
            - 1
        )
        # Very small sets can match with an overlap below the key length, so they also get single-element keys.
        self.single = (min_overlap <= length - 1 + TOLERANCE)[self.owner]
        n_combinations = np.ones_like(self.n_later)
        for i in range(length - 1):
            n_combinations = n_combinations * (self.n_later - i) // (i + 1)
        self.n_keys = n_combinations + self.single


def split_chains(length: int, n_cells: int, sets: pa.RecordBatch) -> pa.RecordBatch:
    """Split each set into one row per ``cell`` with leads, trimming each chain to start just before its first lead there."""
    chains = _Chains(length, sets)
    leads = np.flatnonzero(chains.n_keys)
    chain_and_cell = (leads + chains.n_later[leads]) * n_cells + chains.elements[
        leads
    ] % n_cells
    leads = leads[np.unique(chain_and_cell, return_index=True)[1]]
    set_and_cell = chains.owner[leads] * n_cells + chains.elements[leads] % n_cells
    order = np.argsort(set_and_cell, kind="stable")
    leads, (row_keys, row_idx) = leads[order], np.unique(
        set_and_cell[order], return_inverse=True
    )
    lengths = chains.follows[leads] + chains.n_later[leads] + 1
    indices = concat_ranges(leads - chains.follows[leads], lengths)
    row_sizes = np.bincount(row_idx, lengths).astype(np.int64)
    return (
        sets.drop_columns(["keys", "reaches"])
        .take(row_keys // n_cells)
        .append_column("keys", pack(chains.elements[indices], row_sizes))
        .append_column("reaches", pack(unpack(sets["reaches"])[0][indices], row_sizes))
        .append_column("cell", pa.array(row_keys % n_cells))
    )


class CombinedKeys:
    """Lazily generated composite keys for a batch of rows from :func:`split_chains`, restricted to each row's cell."""

    def __init__(self, length: int, n_cells: int, sets: pa.RecordBatch):
        chains = _Chains(length, sets)
        is_lead = (chains.n_keys > 0) & (
            chains.elements % n_cells == sets["cell"].to_numpy()[chains.owner]
        )
        self.length = length
        self.elements = chains.elements
        self.reaches = unpack(sets["reaches"])[0]
        self.count = chains.n_keys[is_lead].sum()
        self.follows = chains.follows[is_lead]
        self.single = chains.single[is_lead]
        self.leads = np.array(
            [np.flatnonzero(is_lead), chains.n_later[is_lead], chains.owner[is_lead]],
            np.int32,
        )
        self.lots = mix64(self.elements[is_lead]).astype(np.uint16)

    def share(self, number: int, n_shards: int) -> KeyEntries:
        """Generate the key entries whose lead hashes to shard ``number``.

        A key's ``preceding`` value identifies a chain element that it skips. Two sets that skip the same element
        also share the key with that element in place of the last one, and that key has a larger reach.
        """
        selected = np.flatnonzero(self.lots % np.uint32(n_shards) == number)
        first, n_later, set_idx = self.leads[:, selected].astype(np.int64)
        lead_idx, last, lead_hashes = (
            np.arange(len(selected)),
            first,
            self.elements[first].astype(np.int64),
        )
        keys, preceding = lead_hashes, np.where(
            self.follows[selected], self.elements[first - 1], np.int64(NO_KEY)
        )
        single_idx = np.flatnonzero(self.single[selected])
        singles = (
            single_idx,
            first[single_idx],
            lead_hashes[single_idx],
            preceding[single_idx],
        )
        for _ in range(self.length - 1):
            counts = (first + n_later)[lead_idx] - last
            n_skipped = concat_ranges(0, counts)
            lead_idx, last, partial_keys, preceding = (
                np.repeat(arr, counts)
                for arr in (lead_idx, last, mix64(keys), preceding)
            )
            last += n_skipped + 1
            preceding = np.where(
                (preceding == NO_KEY) & (n_skipped > 0),
                partial_keys ^ self.elements[last - 1],
                preceding,
            )
            keys = partial_keys ^ self.elements[last]
        if len(single_idx):
            positions = np.searchsorted(lead_idx, single_idx)
            composites = (lead_idx, last, keys, preceding)
            lead_idx, last, keys, preceding = (
                np.insert(arr, positions, values)
                for arr, values in zip(composites, singles)
            )
        keys = lead_hashes[lead_idx] << LEAD_SHIFT | keys & ((1 << LEAD_SHIFT) - 1)
        return KeyEntries(set_idx[lead_idx], keys, self.reaches[last], preceding)
