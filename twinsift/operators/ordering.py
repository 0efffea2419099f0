"""Distributed row numbering and lag that avoid moving a whole table or a large group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.frames import force_shuffle_join
from twinsift.runtime import materialize

# monotonically_increasing_id() uses this many low bits for the row index, and the upper bits for the partition ID.
_PARTITION_BIT = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global 0-based row number, ordered by ``order_by``.

    Rows are range-partitioned and numbered within each partition. Only partition sizes are collected to the driver.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_column, _PARTITION_BIT).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return numbered.withColumn(
        output_column, offset + F.col(output_column) % (1 << _PARTITION_BIT)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_columns: Sequence[str],
) -> DataFrame:
    """Add the previous row's ``lag_columns`` as ``previous_<name>`` per ``keys`` group, dropping its first row."""
    numbered = number_rows(df, [*keys, *order_by], "_place")
    previous = numbered.selectExpr(
        *keys,
        "_place + 1 AS _place",
        *(f"{name} AS previous_{name}" for name in lag_columns),
    )
    return numbered.join(force_shuffle_join(previous), [*keys, "_place"]).drop("_place")


def split_into_ordered_batches(
    df: DataFrame, order_column: str, n_batches: int
) -> list[DataFrame]:
    """Split rows into roughly equal batches by ascending ranges of a non-null timestamp or integer column."""
    value = F.col(order_column).cast("long")
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        df.agg(F.percentile_approx(value, quantiles)).first()[0] if quantiles else None
    ) or []
    return [
        df.filter(
            F.lit(low is None or value > low) & F.lit(high is None or value <= high)
        )
        for low, high in pairwise([None, *sorted(set(boundaries)), None])
    ]
