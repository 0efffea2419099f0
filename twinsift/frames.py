"""DataFrame helpers for reshaping, filtering and joining, shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.sets import jaccard_distance, intersection_size, union_size
from twinsift.runtime import materialize_and_count, materialize

MAX_BROADCAST_KEYS = 2_000_000
FILTER_WORDS = 2_000_000


def require_columns(rows: DataFrame, names: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise ValueError(
            f"the input lacks the columns {missing}; it has {rows.columns}"
        )


def with_column_suffix(rows: DataFrame, suffix: str) -> DataFrame:
    """Append ``_<suffix>`` to every column name, for use as one side of a pair."""
    return rows.toDF(*(f"{name}_{suffix}" for name in rows.columns))


def with_both_sides(pairs: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to each side of the pairs, on ``<key>_a`` and ``<key>_b``."""
    return pairs.join(with_column_suffix(rows, "a"), f"{key}_a").join(
        with_column_suffix(rows, "b"), f"{key}_b"
    )


def with_jaccard_distance(rows: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Add ``n_common``, ``n_union`` and ``jaccard_dist`` for the sets in two columns."""
    n_common = F.col("n_common")
    # Wrap the intersection in a generator so that downstream filters do not recompute it.
    return (
        rows.withColumn("n_common", F.explode(F.array(intersection_size(col_a, col_b))))
        .withColumn("n_union", union_size(col_a, col_b, n_common))
        .withColumn("jaccard_dist", jaccard_distance(n_common, F.col("n_union")))
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. Records map column names to expressions or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def create_values_df(
    spark: SparkSession, name: str, values: Iterable[int | str]
) -> DataFrame:
    """Create a single-column DataFrame from a few literals, so reports can include groups with no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("latest")
    )
    return latest_df.select(
        *(name if name in keys else f"latest.{name}" for name in rows.columns)
    )


def split_unique_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split materialised rows into those with a unique ``key`` and the rest. The key must be non-null.

    Only keys are shuffled. The first DataFrame needs no grouping by that key, and is empty if there are too many
    duplicate keys to broadcast.
    """
    duplicate_keys_df, n_duplicate_keys = materialize_and_count(
        rows.groupBy(key).count().filter("count > 1").select(key)
    )
    if n_duplicate_keys > MAX_BROADCAST_KEYS:
        return rows.limit(0), rows
    return rows.join(F.broadcast(duplicate_keys_df), key, "left_anti"), rows.join(
        F.broadcast(duplicate_keys_df), key, "left_semi"
    )


def broadcast_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    """Add a hint for joining ``keys`` (at most ``n_keys`` rows of a few fixed-width columns) to a much larger table.

    Up to ``MAX_BROADCAST_KEYS`` distinct rows are broadcast, so that the large table is scanned but not shuffled.
    Larger inputs fall back to a shuffle join. Duplicate rows may be dropped.
    """
    if n_keys > MAX_BROADCAST_KEYS:
        keys, n_keys = materialize_and_count(keys.distinct())
    return (
        F.broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else force_shuffle_join(keys)
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Semi-join ``rows`` with at most ``n_keys`` keys. The key columns must match in name and type.

    If there are too many keys to broadcast, a bounded-size Bloom filter is broadcast instead. Only the rows that
    pass the filter are shuffled for the join.
    """
    if n_keys > MAX_BROADCAST_KEYS:
        keys, n_keys = materialize_and_count(keys.distinct())
    if n_keys <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    hash_expr = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 6), {FILTER_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({hash_expr} & 63))")
    bloom_filter_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(F.broadcast(bloom_filter_df), might_contain, "left_semi").join(
        force_shuffle_join(keys), keys.columns, "left_semi"
    )


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that the next join with this DataFrame shuffles both sides.

    Spark's size estimates assume one element per array, and that a Python function's output is as large as its
    input. Without the hint, it would broadcast data far above the broadcast threshold.
    """
    return rows.hint("merge")


def join_group_aggregates(
    rows: DataFrame, aggregates_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group aggregates when the join keys may be skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. An
    aggregate does not, so it is materialised first. Do not group the result by the same keys immediately
    afterwards, as that also prevents the split.
    """
    return rows.join(materialize(aggregates_df), keys, how)
