"""Find excerpts: articles mostly contained in a longer article (the host), which the near-duplicate search misses.

A host can miss only a small fraction of its excerpt's tokens, so it must contain several of the rarest ones. Only
those tokens are used as probes (prefix filtering), and only against sets large enough to be hosts (size filtering).
Pages of the same size, such as those generated from one template, are therefore never compared.

Single-token hits grow quadratically with corpus size, so they are never shuffled. Hosts are stored in blocks with one
inverted index each, and probes in blocks that cover far more sets. Each task reads one block of each kind.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from twinsift.frames import (
    broadcast_if_small,
    force_shuffle_join,
    with_both_sides,
    with_jaccard_distance,
)
from twinsift.functions.ragged import (
    apply_in_batches,
    parent_indices,
    pack,
    concat_ranges,
    starts,
    batch_slices,
    unpack,
)
from twinsift.operators.near_duplicates import token_corpus
from twinsift.operators.similarity.corpus import Corpus, expand_across
from twinsift.operators.similarity.exact import broadcast_frequency_grades
from twinsift.runtime import materialize_and_count, materialize, compute_num_tasks

# Number of probe hits a host needs to pass the first filter.
MIN_HITS = 3
# The second filter probes enough extra tokens to require this many hits. Only then are the full sets compared.
CONFIRMING_HITS = 12
# Approximate number of tokens per block.
BLOCK_TOKENS = 2_000_000

_PROBE_FIELDS = "n_probes", "n_spare", "least_host"


def _build_host_index(hosts: pa.Table) -> pa.Table:
    """Index a block of hosts, sorted by size, as one row. Entries pack a token (high 32 bits) and a host index (low)."""
    hosts = hosts.sort_by("size")
    tokens, sizes = unpack(hosts["elements"])
    entries = np.sort(tokens << 32 | parent_indices(sizes))
    ids = pack(hosts["first_id"].combine_chunks(), np.array([len(hosts)]))
    return pa.table(
        {"host_ids": ids, "sizes": [sizes.tobytes()], "entries": [entries.tobytes()]}
    )


def _select_rarest_tokens(
    grades: np.ndarray, sets: pa.Array, salts: np.ndarray, counts: np.ndarray
) -> pa.Array:
    tokens, sizes = unpack(sets)
    set_idx = parent_indices(sizes)
    order = np.argsort(
        set_idx * 256 + grades[(tokens ^ salts[set_idx]) & (len(grades) - 1)],
        kind="stable",
    )
    return pack(
        tokens[order[concat_ranges(starts(sizes), counts)]].astype(np.int32), counts
    )


def _pack_probe_block(asking: pa.Table) -> pa.Table:
    """Serialize a block of candidate excerpts into one row."""
    probe_metadata = np.array(
        [asking[name].to_numpy() for name in _PROBE_FIELDS], np.int64
    )
    ids = pack(asking["first_id"].combine_chunks(), np.array([len(asking)]))
    return pa.table(
        {
            "ids": ids,
            "figures": [probe_metadata.tobytes()],
            "probes": [unpack(asking["probes"])[0].tobytes()],
        }
    )


def _probe_host_index(
    entries: np.ndarray, sizes: np.ndarray, probes: np.ndarray, figures: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the set and host indices of pairs where the host is missing at most ``n_spare`` of the set's probes."""
    n_probes, max_misses, min_host_size = figures
    offsets = starts(n_probes)
    n_lookups = np.minimum(n_probes, max_misses + MIN_HITS)
    set_idx = parent_indices(n_lookups)
    bounds = np.append(starts(n_lookups), n_lookups.sum())
    keys = (
        probes[concat_ranges(offsets, n_lookups)].astype(np.int64) << 32
        | np.searchsorted(sizes, min_host_size)[set_idx]
    )
    order, (begins, ends) = np.argsort(keys), np.empty((2, len(keys)), np.int64)
    begins[order], ends[order] = np.searchsorted(
        entries, [keys[order], keys[order] | 0xFFFFFFFF]
    )
    for set_slice in batch_slices(np.add.reduceat(ends - begins, bounds[:-1])):
        key_slice = slice(bounds[set_slice.start], bounds[set_slice.stop])
        n_hits = ends[key_slice] - begins[key_slice]
        hits = (
            np.repeat(set_idx[key_slice] << 32, n_hits)
            | entries[concat_ranges(begins[key_slice], n_hits)] & 0xFFFFFFFF
        )
        pairs, counts = np.unique(hits, return_counts=True)
        pairs = pairs[counts >= n_lookups[pairs >> 32] - max_misses[pairs >> 32]]
        for pair_slice in batch_slices(n_probes[pairs >> 32]):
            a, b = np.divmod(pairs[pair_slice], 1 << 32)
            expected = probes[concat_ranges(offsets[a], n_probes[a])].astype(
                np.int64
            ) << 32 | np.repeat(b, n_probes[a])
            is_missing = entries[np.searchsorted(entries[:-1], expected)] != expected
            confirmed = (
                np.bincount(parent_indices(n_probes[a])[is_missing], minlength=len(a))
                <= max_misses[a]
            )
            if confirmed.any():
                yield a[confirmed], b[confirmed]


def _match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for host_ids, sizes, entries, ids, probe_metadata, probes in zip(
            *batch.columns
        ):
            sizes, entries, probe_metadata = (
                np.frombuffer(blob.as_buffer(), np.int64)
                for blob in (sizes, entries, probe_metadata)
            )
            probes, probe_metadata = np.frombuffer(
                probes.as_buffer(), np.int32
            ), probe_metadata.reshape(len(_PROBE_FIELDS), -1)
            offsets = starts(probe_metadata[0])
            for set_slice in batch_slices(probe_metadata[0]):
                for a, b in _probe_host_index(
                    entries,
                    sizes,
                    probes[offsets[set_slice.start] :],
                    probe_metadata[:, set_slice],
                ):
                    matched_ids = [
                        ids.values.take(a + set_slice.start),
                        host_ids.values.take(b),
                    ]
                    yield pa.record_batch(
                        matched_ids, names=["first_id_a", "first_id_b"]
                    )


def _with_probes(
    sets: DataFrame,
    frequency_grades: Broadcast,
    containment_pct: int,
    similarity_pct: int,
) -> DataFrame:
    """Compute each set's rarest tokens, the total number of its tokens a host may miss, and the minimum host size."""

    @F.arrow_udf("array<int>")
    def select_probes(
        elements: pa.Array, salts: pa.Array, counts: pa.Array
    ) -> pa.Array:
        return apply_in_batches(
            partial(_select_rarest_tokens, frequency_grades.value),
            elements,
            salts.to_numpy(),
            counts.to_numpy(),
        )

    queries = sets.selectExpr(
        "*", f"(size * {containment_pct}L + 99) div 100 AS least_common"
    ).selectExpr(
        "*",
        f"least(size - least_common + {CONFIRMING_HITS}, size) AS n_probes",
        "size - least_common AS n_spare",
        f"greatest(least_common * {100 + similarity_pct} div {similarity_pct} - size, least_common) AS least_host",
    )
    probes = select_probes("elements", F.xxhash64("scope"), "n_probes")
    return queries.select("first_id", *_PROBE_FIELDS, probes.alias("probes"))


def _group_into_blocks(sets: DataFrame, n_blocks: int) -> GroupedData:
    assigned = sets.withColumn(
        "block", F.expr(f"int(pmod(xxhash64(first_id), {n_blocks}))")
    )
    return assigned.repartitionById(n_blocks, "block").groupBy("block")


def _find_candidates(
    corpus: Corpus, min_tokens: int, containment_pct: int, similarity_pct: int
) -> DataFrame:
    """Return candidate pairs of an excerpt (``first_id_a``) and its host (``first_id_b``)."""
    sets = corpus.sets.withColumn("size", F.size("elements"))
    id_type = dict(corpus.sets.dtypes)["first_id"]
    n_blocks = compute_num_tasks(sets.sparkSession, corpus.n_elements, BLOCK_TOKENS)
    hosts = _group_into_blocks(sets.select("first_id", "size", "elements"), n_blocks)
    hosts = hosts.applyInArrow(
        _build_host_index, f"host_ids array<{id_type}>, sizes binary, entries binary"
    )

    n_probes = (
        corpus.n_elements * (100 - containment_pct) / 100
        + corpus.n_sets * CONFIRMING_HITS
    )
    queries = _with_probes(
        sets.filter(f"size >= {min_tokens}"),
        broadcast_frequency_grades(corpus),
        containment_pct,
        similarity_pct,
    )
    queries = _group_into_blocks(queries, max(math.ceil(n_probes / BLOCK_TOKENS), 1))
    queries = queries.applyInArrow(
        _pack_probe_block, f"ids array<{id_type}>, figures binary, probes binary"
    )

    block_pairs = materialize(hosts).crossJoin(
        materialize(queries).hint("shuffle_replicate_nl")
    )
    return block_pairs.mapInArrow(
        _match_blocks, f"first_id_a {id_type}, first_id_b {id_type}"
    )


def find_excerpts(
    articles: DataFrame,
    min_tokens: int = 20,
    containment_pct: int = 90,
    similarity_pct: int = 70,
) -> DataFrame:
    """Match each article to every host that has at least ``containment_pct`` of its tokens but is not a near-duplicate."""
    if not (0 < containment_pct <= 100 and 0 < similarity_pct < 100):
        raise ValueError(
            f"need 0 < containment <= 100 and 0 < similarity < 100: {containment_pct}, {similarity_pct}"
        )
    corpus = token_corpus(articles, "page_id")
    candidates, n_candidates = materialize_and_count(
        _find_candidates(corpus, min_tokens, containment_pct, similarity_pct)
    )
    candidate_ids = candidates.selectExpr(
        "explode(array(first_id_a, first_id_b)) AS first_id"
    )
    sets = corpus.sets.join(
        broadcast_if_small(candidate_ids, 2 * n_candidates), "first_id", "left_semi"
    )
    pairs = with_both_sides(candidates, force_shuffle_join(sets), "first_id")
    pairs = with_jaccard_distance(pairs, "elements_a", "elements_b").filter(
        f"100L * n_common >= {containment_pct}L * size(elements_a) AND 100L * n_common <= {similarity_pct}L * n_union"
    )
    scored_pairs = pairs.selectExpr(
        "set_id_a",
        "set_id_b",
        "size(elements_a) AS n_tokens",
        "size(elements_b) AS n_host_tokens",
        "n_common / size(elements_a) AS containment",
        "n_common / n_union AS similarity",
    )
    page_pairs = expand_across(scored_pairs, corpus.members(), corpus.members())
    return page_pairs.selectExpr(
        "page_id_a AS page_id", "page_id_b AS host_page_id", *scored_pairs.columns[2:]
    )
