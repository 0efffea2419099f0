"""Generate, save and apply MinHash functions."""

import random
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.ragged import apply_in_batches, pack, starts, unpack

# Each hash function maps an index to ((index + 1) * coef_a + coef_b) mod PRIME, as in Spark MLlib.
PRIME = 2038074743
MODEL_SCHEMA = "function_no bigint, coef_a bigint, coef_b bigint"


class HashFunction(NamedTuple):
    function_no: int
    coef_a: int
    coef_b: int


def _compute_signatures(sets: pa.Array, coefficients: np.ndarray) -> pa.Array:
    values, lengths = unpack(sets)
    shifted = values.astype(np.int64) % PRIME + 1
    offsets = starts(lengths)[lengths > 0]
    min_hashes = np.empty((len(offsets), len(coefficients)), np.int64)
    hashes = np.empty_like(shifted)
    for i, (coef_a, coef_b) in enumerate(coefficients):
        np.multiply(shifted, coef_a, out=hashes)
        hashes += coef_b
        hashes %= PRIME
        min_hashes[:, i] = np.minimum.reduceat(hashes, offsets)
    return pack(min_hashes.ravel(), (lengths > 0) * len(coefficients))


@dataclass(frozen=True)
class MinHashModel:
    """An ordered list of hash functions."""

    functions: tuple[HashFunction, ...]

    @classmethod
    def draw(cls, count: int, seed: int) -> "MinHashModel":
        """Generate hash functions from the seed alone. For a given seed, a smaller model is a prefix of a larger one."""
        rng = random.Random(seed)
        return cls(
            tuple(
                HashFunction(i, rng.randrange(1, PRIME), rng.randrange(PRIME))
                for i in range(count)
            )
        )

    @classmethod
    def from_table(cls, functions_df: DataFrame, count: int) -> "MinHashModel":
        """Build a model from the first ``count`` functions in a table of ``function_no``, ``coef_a`` and ``coef_b``."""
        rows = (
            functions_df.select(*HashFunction._fields)
            .orderBy("function_no")
            .take(count)
        )
        if len(rows) < count:
            raise ValueError(
                f"the model has {len(rows)} hash functions, but {count} are needed"
            )
        return cls(tuple(HashFunction(*row) for row in rows))

    @classmethod
    def load(cls, spark: SparkSession, path: str, count: int) -> "MinHashModel":
        """Load the first ``count`` hash functions of a model written by :meth:`save`."""
        return cls.from_table(spark.read.schema(MODEL_SCHEMA).parquet(path), count)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the hash functions to a new Parquet directory."""
        self.to_table(spark).write.parquet(path)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per hash function."""
        columns = (self.values_of(field).alias(field) for field in HashFunction._fields)
        return spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(*columns)))

    def values_of(self, field: str) -> Column:
        """Return the given field of every hash function as an array literal."""
        return F.lit([getattr(function, field) for function in self.functions]).cast(
            "array<bigint>"
        )

    def signature(self, elements: Column | str) -> Column:
        """Compute a set's MinHash signature, one minimum per hash function. An empty set has an empty signature."""
        coefficients = np.array(
            [(function.coef_a, function.coef_b) for function in self.functions]
        )

        @F.arrow_udf("array<bigint>")
        def signature(sets: pa.Array) -> pa.Array:
            return apply_in_batches(
                lambda batch: _compute_signatures(batch, coefficients), sets
            )

        return signature(elements)


def signature_matches(signature_a: Column | str, signature_b: Column | str) -> Column:
    """Compare two signatures element-wise, returning one equality flag per hash function."""
    return F.zip_with(signature_a, signature_b, lambda a, b: a == b)
