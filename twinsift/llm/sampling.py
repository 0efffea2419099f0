"""Bounded samples for fitting models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.runtime import materialize_and_count


def distinct_sample(df: DataFrame, key: Column | str, size: int) -> DataFrame:
    """Return one row for each of the ``size`` distinct keys with the smallest hashes, adding the hash as ``draw``.

    The sample is independent of row order and partitioning. Hashes are uniformly distributed, so only those below
    a conservative threshold need to be sorted.
    """
    df = df.withColumn("draw", F.xxhash64(key))
    hash_col = F.col("draw")
    hashes, n_hashes = materialize_and_count(df.select("draw").distinct())
    candidates = hashes.filter(
        hash_col <= 2.0**64 * ((2 * size + 100) / max(n_hashes, 1) - 0.5)
    )
    max_hash = candidates.orderBy("draw").limit(size).agg(F.max("draw")).first()[0]
    return df.filter(hash_col <= F.lit(max_hash)).dropDuplicates(["draw"])
