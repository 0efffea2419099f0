"""Top-k nearest neighbor search that avoids materializing all pairs in a large family (near-duplicate cluster).

All pairs within a family are similar, so filtering cannot prune any. They are compared by blocked matrix multiplication
instead, keeping only the top k per set from each block. All remaining pairs come from the exact search.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.frames import force_shuffle_join, join_group_aggregates
from twinsift.functions.ragged import parent_indices, batch_slices, unpack
from twinsift.operators.similarity.corpus import Corpus
from twinsift.operators.similarity.exact import find_exact_matches, exact_pairs
from twinsift.operators.similarity.spanning import Families
from twinsift.runtime import materialize, get_shuffle_partitions

# Approximate upper bounds on the number of sets and elements per block.
SETS_PER_BLOCK = 2048
ELEMENTS_PER_BLOCK = 1 << 20
ELEMENTS_PER_MATMUL = 2048

_NEIGHBOR_SCHEMA = "set_id binary, other binary, other_id bigint, jaccard_dist double"


def _compute_intersection_sizes(sets_a: pa.Array, sets_b: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the elements common to both blocks."""
    sides = unpack(sets_a), unpack(sets_b)
    common_elements = np.intersect1d(sides[0][0], sides[1][0])
    overlaps = np.zeros((len(sets_a), len(sets_b)))

    def build_incidence_matrix(
        elements: np.ndarray, values: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((len(sizes), len(elements)), np.float32)
        columns = np.searchsorted(elements[:-1], values)
        is_present = elements[columns] == values
        matrix[parent_indices(sizes)[is_present], columns[is_present]] = 1
        return matrix

    for start in range(0, len(common_elements), ELEMENTS_PER_MATMUL):
        elements = common_elements[start : start + ELEMENTS_PER_MATMUL]
        overlaps += (
            build_incidence_matrix(elements, *sides[0])
            @ build_incidence_matrix(elements, *sides[1]).T
        )
    return overlaps


def _find_top_k_in_blocks(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query set's nearest candidates per block. Candidates are sorted by id, so ties favor the smallest."""
    for batch in batches:
        for queries, candidates in zip(batch["asking"], batch["offered"]):
            (_, set_ids, sets_a), (other_ids, other_set_ids, sets_b) = (
                queries.values.flatten(),
                candidates.values.flatten(),
            )
            overlaps = _compute_intersection_sizes(sets_a, sets_b)
            sizes_a = unpack(sets_a)[1]
            sizes_b = unpack(sets_b)[1]
            kth = min(count, len(other_set_ids)) - 1
            for chunk in batch_slices(np.full(len(sets_a), len(sets_b))):
                distances = 1 - overlaps[chunk] / (
                    np.add.outer(sizes_a[chunk], sizes_b) - overlaps[chunk]
                )
                cutoff = np.partition(distances, kth)[:, kth, None]
                tied = distances == cutoff
                rows, columns = np.nonzero(
                    (distances < cutoff)
                    | tied & (tied.cumsum(axis=1, dtype=np.int32) <= count)
                )
                ids = (
                    set_ids[chunk].take(rows),
                    other_set_ids.take(columns),
                    other_ids.take(columns),
                )
                yield pa.record_batch(
                    [*ids, distances[rows, columns]],
                    ["set_id", "other", "other_id", "jaccard_dist"],
                )


def _build_blocks(labelled: Corpus) -> DataFrame:
    members = labelled.sets.filter("family IS NOT NULL")
    n_blocks = F.expr(
        f"ceil(greatest(count(*) / {SETS_PER_BLOCK}, sum(size(elements)) / {ELEMENTS_PER_BLOCK})) AS n_blocks"
    )
    with_counts = join_group_aggregates(
        members, members.groupBy("family").agg(n_blocks), "family"
    )
    sets_agg = F.expr(
        "sort_array(collect_list(struct(bigint(first_id), set_id, elements))) AS sets"
    )
    return materialize(
        with_counts.groupBy(
            "family", "n_blocks", F.expr("pmod(hash(set_id), n_blocks) AS block")
        ).agg(sets_agg)
    )


def _search_within_families(
    queries: DataFrame, candidates: DataFrame, count: int, max_distance: float
) -> DataFrame:
    """Compare query and candidate blocks within each family. Repartition because the join is small but compute-heavy."""
    block_counts = candidates.select("family", "n_blocks").distinct()
    query_blocks = queries.selectExpr("family", "sets AS asking").join(
        force_shuffle_join(block_counts), "family"
    )
    query_blocks = query_blocks.withColumn(
        "block", F.expr("explode(sequence(0, n_blocks - 1))")
    )
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    join_keys = ["family", "block"]
    candidate_blocks = candidates.selectExpr(*join_keys, "sets AS offered").repartition(
        n_partitions, *join_keys
    )
    block_pairs = query_blocks.repartition(n_partitions, *join_keys).join(
        force_shuffle_join(candidate_blocks), join_keys
    )
    neighbors = block_pairs.mapInArrow(
        partial(_find_top_k_in_blocks, count), _NEIGHBOR_SCHEMA
    )
    return neighbors.filter(F.col("jaccard_dist") <= max_distance)


def _to_neighbor_rows(set_pairs: DataFrame, *directions: str) -> DataFrame:
    structs = (
        f"struct(set_id_{a} AS set_id, set_id_{b} AS other, first_id_{b} AS other_id)"
        for a, b in directions
    )
    return set_pairs.selectExpr(
        f"inline(array_distinct(array({', '.join(structs)})))", "jaccard_dist"
    )


def find_nearest_within(corpus: Corpus, count: int, max_distance: float) -> DataFrame:
    """Return ``set_id``, neighbor ``other``, its minimum id ``other_id``, and ``jaccard_dist`` up to ``max_distance``.

    Includes each set's ``count`` nearest neighbors (ties broken by smallest id), and the set itself if it has duplicates.
    """
    families = Families.of(corpus, max_distance)
    if families is None or not families.count:
        return _to_neighbor_rows(exact_pairs(corpus, max_distance), "ab", "ba")
    labelled = families.labelled(corpus)
    inter_family = _to_neighbor_rows(
        families.pairs_outside(labelled, max_distance, inclusive=True), "ab", "ba"
    )
    blocks = _build_blocks(labelled)
    return inter_family.distinct().union(
        _search_within_families(blocks, blocks, count + 1, max_distance)
    )


def find_nearest_across(
    queries: Corpus, candidates: Corpus, count: int, max_distance: float
) -> DataFrame:
    """Like :func:`find_nearest_within`, but search ``candidates`` for the neighbors of each set in ``queries``."""
    all_sets = queries.sets.unionByName(candidates.sets).dropDuplicates(["set_id"])
    all_sets = materialize(
        all_sets.withColumn("first_id", F.monotonically_increasing_id())
    )
    families = Families.of(
        replace(
            candidates, sets=all_sets, n_sets=min(queries.n_sets, candidates.n_sets)
        ),
        max_distance,
    )
    if families is None or not families.count:
        return _to_neighbor_rows(
            find_exact_matches(queries, candidates, max_distance), "ab"
        )
    queries, candidates = families.labelled(queries), families.labelled(candidates)
    splits = [
        ("family IS NULL",) * 2,
        *families.splits(),
        *(split[::-1] for split in families.splits()),
    ]
    matches = (
        find_exact_matches(queries.part(left), candidates.part(right), max_distance)
        for left, right in splits
    )
    inter_family = _to_neighbor_rows(reduce(DataFrame.unionByName, matches), "ab")
    return inter_family.distinct().union(
        _search_within_families(
            _build_blocks(queries), _build_blocks(candidates), count, max_distance
        )
    )
