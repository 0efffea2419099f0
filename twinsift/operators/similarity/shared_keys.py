"""Prune join keys that add no candidate pairs (most keys) before larger payloads are shuffled with them.

Most keys occur in only one set, and the many keys shared by a few near duplicates all have the same member sets. Small
buckets are therefore rekeyed by a hash of their members, which merges identical buckets. The new cell is derived from
the smallest member ID, so the buckets of a family are colocated in a few cells regardless of the total cell count.

During pruning, each key is shuffled as six bytes: the 32 bits that do not determine its cell, and the offset of its set
in a run of consecutively numbered sets. A collision in those bits within a cell can add candidates but never lose any.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.frames import force_shuffle_join
from twinsift.functions.ragged import (
    VALUES_PER_BATCH,
    pack,
    mix64,
    batch_slices,
    unpack,
)
from twinsift.operators.similarity.prefixes import LEAD_SHIFT
from twinsift.runtime import materialize, releasing_memory

# Buckets with at most this many sets can be reassigned without overloading the target cell.
SMALL_BUCKET_LIMIT = 1024
# A key with more occurrences than this in a single batch slice is treated as a large bucket.
MAX_REPEATS = 16
# Sized so that an offset within a run fits in a smallint.
SETS_PER_RUN = 32_768

_KEY_BATCH_SCHEMA = "task int, cell bigint, run bigint, large boolean, keys array<int>, places array<smallint>"


def _group_by_address(
    *key_columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order that groups rows by the key columns, and each group's first row index and size."""
    order = np.lexsort(key_columns)
    is_group_start = np.arange(len(key_columns[0])) == 0
    for column in key_columns:
        is_group_start[1:] |= np.diff(column[order]) != 0
    return (
        order,
        order[is_group_start],
        np.diff(np.flatnonzero(is_group_start), append=len(order)),
    )


@releasing_memory
def _route_keys(
    n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route keys to their cell's task. To avoid skew, hot keys are salted except for one entry per batch slice."""
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in batch_slices(unpack(full_batch["keys"])[1])
    ):
        (keys, lengths), row_ids = unpack(batch["keys"]), batch["handle"].to_numpy()
        runs, offsets = np.divmod(np.repeat(row_ids, lengths), SETS_PER_RUN)
        _, first_indices, inverse_indices, counts = np.unique_all(keys)
        cells = (keys >> LEAD_SHIFT) % n_cells
        is_large = counts[inverse_indices] > MAX_REPEATS
        tasks = ((cells + is_large * (mix64(row_ids[:1]) % n_cells)) % n_cells).astype(
            np.int32
        )
        tasks[first_indices] = cells[first_indices]
        routing_columns = {"task": tasks, "cell": cells, "run": runs, "large": is_large}
        order, first_indices, counts = _group_by_address(*routing_columns.values())
        payload_columns = {
            "keys": keys.astype(np.int32),
            "places": offsets.astype(np.int16),
        }
        yield pa.record_batch(
            {name: values[first_indices] for name, values in routing_columns.items()}
            | {
                name: pack(values[order], counts)
                for name, values in payload_columns.items()
            }
        )


def _unpack_entries(
    batch: pa.RecordBatch, shard: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cell-prefixed key, the set's row ID and the large-bucket flag for each entry in a shard."""
    (keys, lengths), (offsets, _) = unpack(batch["keys"]), unpack(batch["places"])
    indices = np.flatnonzero(keys.view(np.uint32) % n_shards == shard)
    keys = keys[indices]
    offsets = offsets[indices]
    batch_rows = np.searchsorted(np.cumsum(lengths), indices, "right")
    cells, runs, is_large = (
        np.asarray(batch[name])[batch_rows] for name in ("cell", "run", "large")
    )
    return (
        cells << LEAD_SHIFT | keys.view(np.uint32),
        runs * SETS_PER_RUN + offsets,
        is_large,
    )


def _collect_shared_keys(
    keys: np.ndarray, row_ids: np.ndarray, is_large: np.ndarray
) -> pa.RecordBatch:
    """Collect the shared keys of each set. Large buckets stay in their cell, whose tiles are sized to fit them."""
    _, bucket, counts = np.unique(keys, return_inverse=True, return_counts=True)
    counts[bucket[is_large]] += SMALL_BUCKET_LIMIT
    member_hashes = np.zeros(len(counts), np.int64)
    min_row_ids = np.full(len(counts), np.iinfo(np.int64).max)
    np.add.at(member_hashes, bucket, mix64(~row_ids))
    np.minimum.at(min_row_ids, bucket, row_ids)
    new_keys = mix64(min_row_ids) << LEAD_SHIFT | member_hashes.astype(np.uint32)
    is_shared = counts[bucket] > 1
    keys = np.where(counts[bucket] > SMALL_BUCKET_LIMIT, keys, new_keys[bucket])[
        is_shared
    ]
    row_ids = row_ids[is_shared]
    order, first_indices, lengths = _group_by_address(row_ids)
    return pa.record_batch(
        {"number": row_ids[first_indices], "keys": pack(keys[order], lengths)}
    )


@releasing_memory
def _filter_shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield shared keys, buffering the batches in packed form and building buckets one key shard at a time."""
    batches = list(batches)
    n_shards = math.ceil(
        sum(len(batch["keys"].flatten()) for batch in batches) / VALUES_PER_BATCH
    )
    for shard in range(n_shards):
        entries = (_unpack_entries(batch, shard, n_shards) for batch in batches)
        yield _collect_shared_keys(*map(np.concatenate, zip(*entries)))


def with_shared_keys_only(keyed_dfs: list[DataFrame], n_cells: int) -> list[DataFrame]:
    """Prune ``keys`` without losing candidate pairs, and give each remaining key the maximum of its row's ``reaches``.

    Rows that share no key with another row in any of the DataFrames are dropped.
    """
    keyed_dfs = [
        materialize(
            df.withColumn("number", F.monotonically_increasing_id() + (side << 60))
        )
        for side, df in enumerate(keyed_dfs)
    ]
    row_keys = reduce(DataFrame.union, keyed_dfs).selectExpr("number AS handle", "keys")
    routed = row_keys.mapInArrow(
        partial(_route_keys, n_cells), _KEY_BATCH_SCHEMA
    ).repartitionById(n_cells, "task")
    shared = (
        routed.mapInArrow(_filter_shared_keys, "number bigint, keys array<bigint>")
        .repartition("number")
        .groupBy("number")
    )
    shared = force_shuffle_join(
        shared.agg(
            F.expr("sort_array(array_distinct(flatten(collect_list(keys)))) AS keys")
        )
    )
    return [
        df.selectExpr("* EXCEPT (keys, reaches)", "get(reaches, 0) AS reach")
        .join(shared, "number")
        .selectExpr(
            "* EXCEPT (number, reach)", "array_repeat(reach, size(keys)) AS reaches"
        )
        for df in keyed_dfs
    ]
