"""Candidate generation and verification shared by the exact and approximate similarity joins.

Only sets that share a key can match; the sets with a given key form a *bucket*. The join has four steps:

1. Keys are hash-partitioned into *cells*. A compact sketch of each set is shuffled once to each cell it has keys in.
   If that shuffle would be large, band keys are first shuffled alone and most are pruned (see :mod:`.shared_keys`).
   Composite keys are generated within their cell, so they add no replication (see :mod:`.prefixes`).
2. The sets in a cell with skewed buckets are split into blocks, and each pair of blocks forms a separate *tile*.
   This bounds the work per task even if most sets have the same key.
3. Within each tile, size and sketch filters prune nearly all false positives (see :mod:`.screening`).
4. Only the sets in the remaining candidate pairs are shuffled with their elements to compute exact distances.
   With many candidates, a set is shuffled once per *bundle* (group) of its candidates instead of once per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.frames import (
    broadcast_if_small,
    force_shuffle_join,
    with_jaccard_distance,
    join_group_aggregates,
)
from twinsift.functions.ragged import (
    parent_indices,
    pack,
    concat_ranges,
    batch_slices,
    unpack,
)
from twinsift.operators.similarity.prefixes import (
    LEAD_SHIFT,
    CombinedKeys,
    split_chains,
)
from twinsift.operators.similarity.screening import (
    NO_KEY,
    UNLIMITED_REACH,
    ListedKeys,
    screen_tiles,
)
from twinsift.operators.similarity.shared_keys import with_shared_keys_only
from twinsift.runtime import (
    materialize_and_count,
    materialize,
    measured,
    releasing_memory,
    get_shuffle_partitions,
    compute_num_tasks,
)

KEYS_PER_CELL = 1_000_000
# Sets with more leading elements than this replicate a large sketch to most cells, so cell size grows, up to a limit.
LEADS_PER_SET = 56
MAX_CELL_GROWTH = 3
# When the cell count is a multiple of this power of two, the leading elements of a chain map to only a few cells.
CELL_ALIGNMENT = 16
# A tile holds about as much work as one bucket of this many sets.
TILE_SETS = 16_384
# Bucket sizes are estimated from a 1-in-N sample of sets. The estimates affect partitioning only, never the result.
LOAD_SAMPLING = 64
# Cost of shuffling one key, in units of pairwise comparisons within a bucket.
KEY_COST = 200
# Size ratio above which the small side of a join is looked up in the large side.
LOOKUP_RATIO = 8
# Replicating a sketch to more cells than this costs more than pruning its unshared keys first.
MAX_SKETCH_COPIES = 16
# With at least this many keys, pruning unshared keys is worth the extra stages regardless of the cell count.
MIN_SIFTED_KEYS = 250_000
# With at least this many candidates, their right-side sets are grouped into bundles of about BUNDLE_SETS.
MIN_BUNDLED_CANDIDATES = 100_000
BUNDLE_SETS = 64

# Compact surrogate key for set_id. On a hash collision, both sets are verified.
_HANDLE_EXPR = "xxhash64(set_id)"
_SET_SUMMARY_SCHEMA = (
    "handle bigint, size int, max_distance double, sketch array<bigint>"
)
_SET_SUMMARY_EXPRS = (
    f"{_HANDLE_EXPR} AS handle",
    "size(elements) AS size",
    "max_distance",
    "sketch",
)
_SCREENING_COLUMNS = "sketch", "keys", "reaches", "chains"


class JoinLoadEstimate(NamedTuple):
    """Estimated load of a self-join. ``buckets`` holds the sampled buckets, or ``None`` if none can be oversized.

    ``n_leads`` counts a set's keys with the same leading element once, because they are shuffled together.
    """

    n_keys: int
    n_leads: float
    n_meetings: float
    buckets: DataFrame | None


@dataclass(frozen=True)
class KeyedSets:
    """Distinct sets prepared for a similarity join. ``n_sets`` and ``n_keys`` are approximate counts.

    Besides ``set_id``, ``scope`` and ``elements``, ``rows`` has each set's ``max_distance``, ``sketch``, ``keys``
    (uniformly distributed 64-bit integers) and ``reaches`` (per key, the largest set size it must be compared with).
    A set's ``reaches`` are non-increasing. ``mostly_lone`` indicates that most keys occur in only one set.
    For composite keys of ``key_length`` elements, ``rows`` also has the ``chains`` used to generate the keys.
    """

    rows: DataFrame
    n_sets: int
    n_keys: int
    wanted_keys: DataFrame | None = None
    mostly_lone: bool = False
    key_length: int = 1

    def outline(self, condition: str = "true") -> DataFrame:
        """Return set summaries without their elements, keeping only the keys in ``wanted_keys`` if it is set."""
        summaries = self.rows.filter(condition).selectExpr(
            *_SET_SUMMARY_EXPRS, "keys", "reaches"
        )
        if self.wanted_keys is None:
            return summaries
        exploded = summaries.selectExpr(
            "* EXCEPT (keys, reaches)",
            "inline(arrays_zip(keys, reaches)) AS (key, reach)",
        )
        matched = exploded.join(self.wanted_keys, "key", "left_semi")
        return matched.selectExpr(
            "* EXCEPT (key, reach)", "array(key) AS keys", "array(reach) AS reaches"
        )

    @cached_property
    def load(self) -> JoinLoadEstimate:
        """The join load, estimated from a sample. Sampling is skipped for inputs too small for skew to matter."""
        if self.n_sets <= TILE_SETS:
            return JoinLoadEstimate(self.n_keys, self.n_keys, 0, None)
        leads_sql = (
            f"array_distinct(transform(keys, key -> shiftright(key, {LEAD_SHIFT})))"
        )
        sampled = self.outline(f"pmod(hash(set_id), {LOAD_SAMPLING}) = 0")
        sampled = sampled.selectExpr(
            "keys", f"try_divide(size({leads_sql}), size(keys)) AS leads"
        )
        sampled = sampled.selectExpr("explode(keys) AS key", "leads").groupBy("key")
        n_comparisons = F.expr(f"count * (count - 1.0D) / 2 * {LOAD_SAMPLING**2}")
        buckets, totals = measured(
            sampled.agg(
                F.count("*").alias("count"), F.sum("leads").alias("leads")
            ).withColumn("meetings", n_comparisons),
            n_keys=F.sum("count") * LOAD_SAMPLING,
            n_leads=F.sum("leads") * LOAD_SAMPLING,
            n_meetings=F.sum("meetings"),
        )
        return JoinLoadEstimate(
            **totals,
            buckets=buckets if totals["n_meetings"] > TILE_SETS**2 / 2 else None,
        )


def _chunk_batches(
    n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller chunks to limit the memory used by keys and replicated sketches."""
    for batch in batches:
        (_, n_keys), (_, n_words) = unpack(batch["keys"]), unpack(batch["sketch"])
        yield from (
            batch[row_slice]
            for row_slice in batch_slices(
                n_keys + np.minimum(n_keys, n_cells) * n_words
            )
        )


@releasing_memory
def _split_by_cell(
    n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _chunk_batches(n_cells, batches):
        (keys, lengths), (size_limits, _) = unpack(batch["keys"]), unpack(
            batch["reaches"]
        )
        preceding_keys = np.where(
            concat_ranges(0, lengths) > 0, np.roll(keys, 1), NO_KEY
        )
        row_cell_ids = (
            parent_indices(lengths) * n_cells + (keys >> LEAD_SHIFT) % n_cells
        )
        order = np.argsort(row_cell_ids)
        unique_row_cell_ids, n_keys = np.unique(row_cell_ids, return_counts=True)
        yield (
            batch.drop_columns(["keys", "reaches"])
            .take(unique_row_cell_ids // n_cells)
            .append_column("keys", pack(keys[order], n_keys))
            .append_column("reaches", pack(size_limits[order], n_keys))
            .append_column("preceding", pack(preceding_keys[order], n_keys))
            .append_column("cell", pa.array(unique_row_cell_ids % n_cells))
        )


@releasing_memory
def _split_chains(
    length: int, n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _chunk_batches(n_cells, batches):
        yield split_chains(length, n_cells, batch)


def _build_set_summaries(n_cells: int, *sides: KeyedSets) -> list[DataFrame]:
    """Build the set summaries to shuffle for each side, pruning unshared keys if the shuffle would be large."""
    if sides[0].key_length > 1:
        return [side.rows.selectExpr(*_SET_SUMMARY_EXPRS, "chains.*") for side in sides]
    n_keys = sum(side.n_keys for side in sides)
    n_sets = sum(side.n_sets for side in sides)
    is_large_shuffle = (
        n_keys >= MIN_SIFTED_KEYS
        or min(n_cells, n_keys / max(n_sets, 1)) > MAX_SKETCH_COPIES
    )
    should_prune = is_large_shuffle and all(
        side.mostly_lone and side.wanted_keys is None for side in sides
    )
    summaries = [side.outline() for side in sides]
    return with_shared_keys_only(summaries, n_cells) if should_prune else summaries


def _route(outline: DataFrame, n_cells: int, key_length: int) -> DataFrame:
    """Return one row per set and cell, with either its chains for that cell or its keys and each key's predecessor."""
    if key_length > 1:
        schema = (
            f"{_SET_SUMMARY_SCHEMA}, keys array<int>, reaches array<int>, cell bigint"
        )
        return outline.mapInArrow(partial(_split_chains, key_length, n_cells), schema)
    schema = f"{_SET_SUMMARY_SCHEMA}, keys array<bigint>, reaches array<int>, preceding array<bigint>, cell bigint"
    return outline.mapInArrow(partial(_split_by_cell, n_cells), schema)


def _with_block_count(
    routed: DataFrame, load: JoinLoadEstimate, n_cells: int, output_column: str
) -> DataFrame:
    """Add the number of blocks to split each row's cell into, based on the estimated load."""
    if load.buckets is None:
        return routed.withColumn(output_column, F.lit(1))
    block_counts = (
        load.buckets.filter("meetings > 0")
        .groupBy(F.expr(f"pmod(shiftright(key, {LEAD_SHIFT}), {n_cells}) AS cell"))
        .agg(F.expr(f"ceil(sqrt(2 * sum(meetings)) / {TILE_SETS}) AS {output_column}"))
    )
    return routed.join(
        broadcast_if_small(block_counts, n_cells), "cell", "left"
    ).fillna(1, [output_column])


def _build_tiles_within(sets: KeyedSets, n_cells: int) -> DataFrame:
    """Build one tile per unordered pair of blocks. ``side`` is -1 or 1 for the two blocks, or 0 on the diagonal."""
    routed = _with_block_count(
        _route(*_build_set_summaries(n_cells, sets), n_cells, sets.key_length),
        sets.load,
        n_cells,
        "blocks",
    )
    replicated = routed.selectExpr(
        "*", "pmod(handle, blocks) AS own", "explode(sequence(0, blocks - 1)) AS other"
    )
    return replicated.selectExpr(
        "* EXCEPT (blocks, own, other)",
        "least(own, other) * blocks + greatest(own, other) AS tile",
        "int(sign(own - other)) AS side",
    )


def _build_tiles_across(left: KeyedSets, right: KeyedSets, n_cells: int) -> DataFrame:
    """Build one tile per pair of ``left`` (``side`` -1) and ``right`` (``side`` 1) blocks, in row-major order."""

    def assign_tiles(outline: DataFrame, side: int, tile_ids_sql: str) -> DataFrame:
        routed = _with_block_count(
            _route(outline, n_cells, left.key_length), left.load, n_cells, "height"
        )
        routed = _with_block_count(routed, right.load, n_cells, "width")
        return routed.selectExpr(
            "* EXCEPT (height, width)",
            f"explode({tile_ids_sql}) AS tile",
            f"{side} AS side",
        )

    row_tiles_sql = (
        "sequence(pmod(handle, height) * width, (pmod(handle, height) + 1) * width - 1)"
    )
    column_tiles_sql = "sequence(pmod(handle, width), height * width - 1, width)"
    left_summaries, right_summaries = _build_set_summaries(n_cells, left, right)
    return assign_tiles(left_summaries, -1, row_tiles_sql).unionByName(
        assign_tiles(right_summaries, 1, column_tiles_sql)
    )


def _screened(
    tiles: DataFrame, n_cells: int, key_length: int, *loads: JoinLoadEstimate
) -> DataFrame:
    """Screen each tile for candidate pairs. Each cell gets a task, and its extra tiles are assigned round-robin.

    There are at least as many tasks as cells, so tile IDs are unique within a task.
    """
    has_skew = any(load.buckets is not None for load in loads)
    n_tasks = (
        max(n_cells, get_shuffle_partitions(tiles.sparkSession))
        if has_skew
        else n_cells
    )
    key_reader = (
        partial(CombinedKeys, key_length, n_cells) if key_length > 1 else ListedKeys
    )
    return (
        tiles.selectExpr("*", f"int(pmod(cell + tile, {n_tasks})) AS task")
        .repartitionById(n_tasks, "task")
        .drop("task")
        .sortWithinPartitions(F.expr("shiftleft(bigint(tile), 31) + size"))
        .mapInArrow(
            partial(screen_tiles, key_reader),
            "handle_a bigint, handle_b bigint, side_a int",
        )
    )


def _choose_cell_count(*sides: KeyedSets) -> int:
    """Choose the fewest cells that task memory allows, since each extra cell increases sketch replication."""
    n_leads = sum(side.load.n_leads for side in sides)
    n_sets = sum(side.n_sets for side in sides)
    growth_factor = min(
        max(n_leads / max(n_sets, 1) / LEADS_PER_SET, 1), MAX_CELL_GROWTH
    )
    n_cells = compute_num_tasks(
        sides[0].rows.sparkSession,
        n_leads,
        KEYS_PER_CELL * (1 if sides[0].mostly_lone else growth_factor),
    )
    return (
        n_cells
        if sides[0].key_length == 1
        else math.ceil(n_cells / CELL_ALIGNMENT) * CELL_ALIGNMENT
    )


def _find_candidates_within(sets: KeyedSets) -> DataFrame:
    n_cells = _choose_cell_count(sets)
    candidates = _screened(
        _build_tiles_within(sets, n_cells), n_cells, sets.key_length, sets.load
    )
    return (
        candidates.filter("handle_a != handle_b")
        .select("handle_a", "handle_b")
        .distinct()
    )


def _find_candidates_across(left: KeyedSets, right: KeyedSets) -> DataFrame:
    n_cells = _choose_cell_count(left, right)
    candidates = _screened(
        _build_tiles_across(left, right, n_cells),
        n_cells,
        left.key_length,
        left.load,
        right.load,
    )
    left_first = (
        "if(side_a < 0, handle_a, handle_b) AS handle_a",
        "if(side_a < 0, handle_b, handle_a) AS handle_b",
    )
    return candidates.selectExpr(*left_first).distinct()


def _with_side(rows: DataFrame, sets: DataFrame, side: str) -> DataFrame:
    suffixed_columns = (
        f"{name} AS {name}_{side}"
        for name in sets.columns
        if name not in _SCREENING_COLUMNS
    )
    return rows.join(
        force_shuffle_join(
            sets.selectExpr(f"{_HANDLE_EXPR} AS handle_{side}", *suffixed_columns)
        ),
        f"handle_{side}",
    )


def _with_sets(candidates: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Join each candidate pair to both of its sets."""
    return _with_side(_with_side(candidates, left, "a"), right, "b").drop(
        "handle_a", "handle_b"
    )


def _with_bundled_sets(
    candidates: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Like :func:`_with_sets`, but bundle right-side sets by minimum ``handle_a``, which a cluster tends to share."""
    min_neighbors = materialize(
        candidates.groupBy("handle_b").agg(F.min("handle_a").alias("hub"))
    )
    bundle_sql = f"hub ^ pmod(handle_b, ceil(count / {BUNDLE_SETS})) AS bundle"
    bundles = materialize(
        join_group_aggregates(
            min_neighbors, min_neighbors.groupBy("hub").count(), "hub"
        ).selectExpr("handle_b", bundle_sql)
    )
    left_by_bundle = (
        candidates.join(bundles, "handle_b")
        .repartition("handle_a")
        .groupBy("handle_a", "bundle")
    )
    left_by_bundle = _with_side(
        left_by_bundle.agg(F.collect_list("handle_b").alias("partners")), left, "a"
    )
    pairs = left_by_bundle.join(
        force_shuffle_join(_with_side(bundles, right, "b")), "bundle"
    )
    return pairs.filter("array_contains(partners, handle_b)").drop(
        "bundle", "partners", "handle_a", "handle_b"
    )


def _filter_candidate_sets(
    sets: DataFrame, candidates: DataFrame, n_candidates: int, *handle_columns: str
) -> DataFrame:
    """Keep the sets that appear in a candidate pair. Small handle lists are broadcast to filter during the scan."""
    handles = broadcast_if_small(
        candidates.select(F.explode(F.array(*handle_columns)).alias("hit")),
        len(handle_columns) * n_candidates,
    )
    return sets.join(handles, F.expr(f"{_HANDLE_EXPR} = hit"), "left_semi")


def _verify_candidates(
    candidates: DataFrame,
    n_candidates: int,
    left: DataFrame,
    right: DataFrame,
    inclusive: bool,
) -> DataFrame:
    join_sets = (
        _with_bundled_sets if n_candidates >= MIN_BUNDLED_CANDIDATES else _with_sets
    )
    pairs = with_jaccard_distance(
        join_sets(candidates, left, right), "elements_a", "elements_b"
    )
    # A plain scope equality filter would become a join key in one join, so the two joins could not share a shuffle.
    within_threshold = f"jaccard_dist {'<=' if inclusive else '<'} if(scope_a = scope_b, max_distance_a, -1)"
    return pairs.filter(within_threshold).drop("max_distance_a", "max_distance_b")


def join_within(sets: KeyedSets, inclusive: bool) -> DataFrame:
    """Return the unordered pairs of distinct sets that share a key and are within their ``max_distance``.

    Each row has the columns of both sets, suffixed ``_a`` and ``_b``, plus ``n_common``, ``n_union`` and
    ``jaccard_dist``.
    """
    candidates, n_candidates = materialize_and_count(_find_candidates_within(sets))
    candidate_sets = _filter_candidate_sets(
        sets.rows, candidates, n_candidates, "handle_a", "handle_b"
    )
    return _verify_candidates(
        candidates, n_candidates, candidate_sets, candidate_sets, inclusive
    )


def join_across(left: KeyedSets, right: KeyedSets, inclusive: bool) -> DataFrame:
    """Like :func:`join_within`, but join ``left`` (side ``a``) to ``right``, including pairs of identical sets.

    If ``left`` is much smaller, such as a streaming micro-batch, ``right`` is scanned but only its rows with matching
    keys are shuffled.
    """
    if right.n_keys > max(KEYS_PER_CELL, LOOKUP_RATIO * left.n_keys):
        lookup_keys = broadcast_if_small(
            *materialize_and_count(left.rows.selectExpr("explode(keys) AS key"))
        )
        # The lookup matches individual keys, so neither side shuffles chains.
        left = replace(left, key_length=1)
        right = replace(right, wanted_keys=lookup_keys, key_length=1)
    candidates, n_candidates = materialize_and_count(
        _find_candidates_across(left, right)
    )
    left_sets = _filter_candidate_sets(left.rows, candidates, n_candidates, "handle_a")
    right_sets = _filter_candidate_sets(
        right.rows, candidates, n_candidates, "handle_b"
    )
    return _verify_candidates(
        candidates, n_candidates, left_sets, right_sets, inclusive
    )


def find_pairs_sharing_key(
    sets: DataFrame, keys: Column, n_sets: int, n_keys: int
) -> DataFrame:
    """Return all unordered pairs of distinct sets that share any of their ``keys``, without computing distances."""
    keyed_rows = sets.withColumn("keys", keys).selectExpr(
        "*",
        "1.0D AS max_distance",
        "array(0L) AS sketch",
        f"array_repeat({UNLIMITED_REACH}, size(keys)) AS reaches",
    )
    return _with_sets(
        _find_candidates_within(KeyedSets(keyed_rows, n_sets, n_keys)), sets, sets
    )
