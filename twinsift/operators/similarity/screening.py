"""Prune candidate pairs by set size and bitmap sketch, without reading the set elements.

Each element flips one bit of its set's sketch, so the Hamming distance between sketches is a lower bound on the size of
the symmetric difference (the bitmap filter of Sandes, Teodoro and Melo, 2017). There are no false negatives.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from twinsift.functions.ragged import (
    apply_in_batches,
    pack,
    concat_ranges,
    mix64,
    starts,
    batch_slices,
    unpack,
)
from twinsift.runtime import release_memory

# Minimum sketch bits for each element by which a matching set of the same size may differ.
BITS_PER_DIFFERENCE = 6
MAX_WORDS = 256
COMPARISONS_PER_STEP = 65_536
# Sketches with more words than this are compared in smaller batches.
WORDS_PER_COMPARISON = 4
# Approximate number of keys bucketed in each pass over a tile.
KEYS_PER_PASS = 131_072
# Added to floating-point bounds so that rounding errors can only loosen them.
TOLERANCE = 1e-6
UNLIMITED_REACH = 2**31 - 1
# Sentinel predecessor for the first key of a set.
NO_KEY = 0


def _build_sketches(sets: pa.Array, words_per_element: float) -> pa.Array:
    values, lengths = unpack(sets)
    widths = 2 ** np.ceil(
        np.log2(np.clip(lengths * words_per_element, 1, MAX_WORDS))
    ).astype(np.int64)
    bits = mix64(values) & np.repeat(widths * 64 - 1, lengths)
    words = np.zeros(widths.sum(), np.int64)
    np.bitwise_xor.at(
        words, np.repeat(starts(widths), lengths) + (bits >> 6), 1 << (bits & 63)
    )
    return pack(words, widths)


def _max_difference_ratio(max_distance: float | np.ndarray) -> float | np.ndarray:
    """Return the maximum ratio of symmetric difference to combined size for two sets within ``max_distance``."""
    return max_distance / (2 - max_distance)


def sketch(elements: Column | str, max_distance: float) -> Column:
    """Build a bitmap sketch of 64-bit words. The word count is a power of two that grows with set size and threshold."""
    words_per_element = (
        BITS_PER_DIFFERENCE * 2 * _max_difference_ratio(max_distance) / 64
    )

    @F.arrow_udf("array<bigint>")
    def parity_sketch(sets: pa.Array) -> pa.Array:
        return apply_in_batches(
            lambda batch: _build_sketches(batch, words_per_element), sets
        )

    return parity_sketch(elements)


class KeyEntries(NamedTuple):
    """Parallel arrays with one entry per set and key: set index, key, reach (maximum partner size) and predecessor."""

    owner: np.ndarray
    keys: np.ndarray
    reaches: np.ndarray
    preceding: np.ndarray


class ListedKeys:
    """Key reader for a batch of sets whose join keys are precomputed."""

    def __init__(self, sets: pa.RecordBatch):
        self.columns = [
            unpack(sets[name])[0] for name in ("keys", "reaches", "preceding")
        ]
        self.ends, self.count = np.cumsum(unpack(sets["keys"])[1]), len(self.columns[0])

    def share(self, number: int, n_shards: int) -> KeyEntries:
        """Return the key entries in shard ``number``. Equal keys hash to the same shard."""
        selected = np.flatnonzero(mix64(self.columns[0]) % n_shards == number)
        return KeyEntries(
            np.searchsorted(self.ends, selected, "right"),
            *(column[selected] for column in self.columns),
        )


class _Sketches:
    """The sketches of a tile, stored as one matrix per width. They must be added in ascending order of width."""

    def __init__(self):
        self.words: dict[int, bytearray] = {}

    def extend(self, sketches: pa.Array) -> None:
        """Append a batch of sketches."""
        words, widths = unpack(sketches)
        unique_widths, first_indices = np.unique(widths, return_index=True)
        for width, group in zip(
            unique_widths.tolist(), np.split(words, starts(widths)[first_indices[1:]])
        ):
            self.words.setdefault(width, bytearray()).extend(group.tobytes())

    def by_width(self, rows: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Iterate over the sketches at the ascending indices ``rows``, grouped by width, widest first.

        Yields the start and end position of each width within ``rows``, and a matrix of all sketches from that
        start onward, with wider sketches XOR-folded to that width.
        """
        offset = sum(len(words) // (8 * width) for width, words in self.words.items())
        end = len(rows)
        matrix = np.empty((0, max(self.words)), np.uint64)
        for width, words in reversed(self.words.items()):
            group = np.frombuffer(words, np.uint64).reshape(-1, width)
            offset -= len(group)
            first = np.searchsorted(rows, offset)
            matrix = np.bitwise_xor.reduce(
                matrix.reshape(-1, matrix.shape[1] // width, width), axis=1
            )
            matrix = np.vstack([group[rows[first:end] - offset], matrix])
            yield first, end, matrix
            end = first


class _Buckets:
    """Inverted index that generates a tile's candidate pairs. Sets and their entries must be ordered by set size.

    With entries sorted by key, side and set, an entry's candidates form a contiguous run: the later sets on the
    opposite side, up to its reach. Pairs that also share the preceding key are emitted for that key and skipped here.
    """

    def __init__(self, entries: KeyEntries, sizes: np.ndarray, sides: np.ndarray):
        self.sizes = sizes
        self.owner = entries.owner
        self.preceding = entries.preceding
        bucket = np.unique(entries.keys, return_inverse=True)[1] * 3
        side = sides[self.owner]
        sort_keys = (bucket + side) * len(sizes) + self.owner
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        self.partner = self.owner[order]
        self.partner_reach = entries.reaches[order]
        self.partner_preceding = self.preceding[order]

        partner_base = (bucket - side)[order] * len(sizes)
        self.run_start = np.empty_like(order)
        run_end = np.empty_like(order)
        self.run_start[order] = np.searchsorted(
            sort_keys, partner_base + self.partner + 1
        )
        run_end[order] = np.searchsorted(
            sort_keys,
            partner_base + np.searchsorted(self.sizes, self.partner_reach, "right"),
        )
        self.run_length = np.maximum(run_end - self.run_start, 0)

    def meetings(
        self, first: int, end: int, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of pairs that satisfy both size bounds and whose smaller set is in ``[first, end)``."""
        low, high = np.searchsorted(self.owner, (first, end))
        for chunk in batch_slices(self.run_length[low:high], batch_size):
            start, stop = low + chunk.start, low + chunk.stop
            lengths = self.run_length[start:stop]
            smaller = np.repeat(self.owner[start:stop], lengths)
            partner_idx = concat_ranges(self.run_start[start:stop], lengths)
            preceding = np.repeat(self.preceding[start:stop], lengths)
            is_duplicate = (preceding == self.partner_preceding[partner_idx]) & (
                preceding != NO_KEY
            )
            is_candidate = (
                self.sizes[smaller] <= self.partner_reach[partner_idx]
            ) & ~is_duplicate
            yield smaller[is_candidate], self.partner[partner_idx[is_candidate]]


def _screen_tile(
    read_keys: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter a tile's candidate pairs. The tile is buffered once; all other state is built one key shard at a time."""
    sketches = _Sketches()
    key_readers = []
    metadata = []
    for batch in batches:
        sketches.extend(batch["sketch"])
        # Copy, because a reference to any column keeps the whole batch in memory.
        batch_copy = batch.drop_columns(["sketch", "tile"]).take(np.arange(len(batch)))
        key_readers.append(read_keys(batch_copy))
        metadata.append(
            [
                batch_copy[name].to_numpy()
                for name in ("handle", "size", "side", "max_distance")
            ]
        )
    offsets = starts(np.array([len(columns[0]) for columns in metadata]))
    handles, sizes, sides, thresholds = map(np.concatenate, zip(*metadata))
    metadata.clear()
    n_passes = math.ceil(sum(reader.count for reader in key_readers) / KEYS_PER_PASS)

    def build_shard_buckets(number: int) -> tuple[np.ndarray, _Buckets]:
        parts = (reader.share(number, n_passes) for reader in key_readers)
        parts = (
            part._replace(owner=part.owner + offset)
            for part, offset in zip(parts, offsets)
        )
        entries = KeyEntries(*map(np.concatenate, zip(*parts)))
        is_set_start = np.diff(entries.owner, prepend=-1) > 0
        rows = entries.owner[is_set_start]
        return rows, _Buckets(
            entries._replace(owner=np.cumsum(is_set_start) - 1),
            sizes[rows],
            sides[rows],
        )

    for rows, buckets in map(build_shard_buckets, range(n_passes)):
        max_diff = sizes[rows] * _max_difference_ratio(thresholds[rows]) + TOLERANCE
        for first, end, words in sketches.by_width(rows):
            batch_size = math.ceil(
                COMPARISONS_PER_STEP * min(WORDS_PER_COMPARISON / words.shape[1], 1)
            )
            for a, b in buckets.meetings(first, end, batch_size):
                diff_bits = np.bitwise_count(
                    words.take(a - first, axis=0) ^ words.take(b - first, axis=0)
                )
                is_close = (
                    np.einsum("ij->i", diff_bits, dtype=np.uint16)
                    <= max_diff[a] + max_diff[b]
                )
                if is_close.any():
                    a, b = np.divmod(
                        np.unique(rows[a[is_close]] * len(sizes) + rows[b[is_close]]),
                        len(sizes),
                    )
                    a, b = np.where(
                        (sizes[a] == sizes[b]) & (handles[a] > handles[b]),
                        (b, a),
                        (a, b),
                    )
                    yield pa.record_batch(
                        {
                            "handle_a": handles[a],
                            "handle_b": handles[b],
                            "side_a": sides[a],
                        }
                    )


def screen_tiles(
    read_keys: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in each ``tile`` that share a join key and pass the size and bitmap filters.

    Rows must be sorted by ``tile``, then ``size``. Side ``a`` is the smaller set, with ties broken by smallest handle.
    ``read_keys`` creates a key reader for a batch, with the same interface as :class:`ListedKeys`.
    """

    def split_batches_by_tile() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.flatnonzero(np.diff(batch["tile"].to_numpy(), prepend=-1))
            yield from (
                batch[first:end]
                for first, end in pairwise([*offsets.tolist(), len(batch)])
            )

    for _, tile_batches in groupby(
        split_batches_by_tile(), lambda batch: batch["tile"][0].as_py()
    ):
        yield from _screen_tile(read_keys, tile_batches)
        release_memory()
