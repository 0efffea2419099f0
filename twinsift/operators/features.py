"""Hash tokens into binary features and extract feature indices from stored vectors."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructType

from twinsift.frames import require_columns
from twinsift.functions.text import tokens
from twinsift.settings import MIN_TOKEN_LENGTH, NUM_FEATURES

VECTOR_KINDS = ("sparse", "dense")


def with_feature_vector(
    df: DataFrame, terms: Column, num_features: int, output_col: str = "features"
) -> DataFrame:
    """Add a binary MLlib vector of ``terms``. Each term's index is its MurmurHash3 modulo ``num_features``."""
    hasher = HashingTF(
        inputCol="_strings", outputCol=output_col, numFeatures=num_features, binary=True
    )
    return hasher.transform(df.withColumn("_strings", terms)).drop("_strings")


def with_hashed_indices(
    df: DataFrame, terms: Column, num_features: int, output_col: str = "elements"
) -> DataFrame:
    """Add the non-zero indices of the :func:`with_feature_vector` output, in ascending order."""
    return with_feature_vector(df, terms, num_features, output_col).withColumn(
        output_col, F.unwrap_udt(output_col)["indices"]
    )


def fold_hashed_indices(indices: Column | str, num_features: int) -> Column:
    """Reduce hashed indices to ``num_features`` dimensions. The original dimension must be a multiple of it."""
    return F.sort_array(
        F.array_distinct(F.transform(indices, lambda index: index % num_features))
    )


def with_hashed_indices_by_size(
    df: DataFrame, terms: Column, sizes: Sequence[int]
) -> DataFrame:
    """Add :func:`with_hashed_indices` for each size as ``at_<size>``. A size that divides a larger one reuses its hashes."""
    for size in sorted(sizes, reverse=True):
        if (multiple := max(other for other in sizes if other % size == 0)) > size:
            df = df.withColumn(
                f"at_{size}", fold_hashed_indices(f"at_{multiple}", size)
            )
        else:
            df = with_hashed_indices(df, terms, size, f"at_{size}")
    return df


def featurize(
    df: DataFrame,
    num_features: int = NUM_FEATURES,
    min_token_length: int = MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Replace ``text`` with ``elements``, the set of its hashed token indices."""
    return with_hashed_indices(df, tokens("text", min_token_length), num_features).drop(
        "text"
    )


def _vector_parts(vectors: DataFrame) -> tuple[Column, Column, Column]:
    """Extract the kind, stored indices and weights from any supported representation of ``features``."""
    require_columns(vectors, ["features"])
    data_type = vectors.schema["features"].dataType
    features = F.col("features")
    if isinstance(data_type, VectorUDT):
        unwrapped = F.unwrap_udt(features)
        return (
            F.get(F.lit(list(VECTOR_KINDS)), unwrapped["type"]),
            unwrapped["indices"],
            unwrapped["values"],
        )
    if isinstance(data_type, StructType) and {"kind", "indices", "weights"} <= set(
        data_type.names
    ):
        return features["kind"], features["indices"], features["weights"]
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, IntegralType
    ):
        return (
            F.when(features.isNotNull(), "sparse"),
            features,
            F.lit(None).cast("array<double>"),
        )
    raise TypeError(
        f"features must be vectors or lists of indices, not {data_type.simpleString()}"
    )


def vectors_to_index_sets(vectors: DataFrame) -> DataFrame:
    """Replace ``features`` with ``elements``: stored indices for sparse vectors, non-zero indices for dense vectors.

    ``features`` may be an MLlib vector, a struct of ``kind``, ``indices`` and ``weights``, or an array of indices.
    Rows with a null vector or an unsupported kind are dropped; see :func:`unsupported_vectors`.
    """
    kind, indices, weights = _vector_parts(vectors)
    non_zero_indices = F.transform(
        weights, lambda weight, index: F.when(weight != 0, index)
    )
    active_indices = F.coalesce(
        F.when(kind == "sparse", indices).otherwise(non_zero_indices), F.array()
    )
    elements = F.sort_array(F.array_distinct(F.array_compact(active_indices)))
    return (
        vectors.filter(kind.isin(*VECTOR_KINDS))
        .withColumn("elements", elements)
        .drop("features")
    )


def unsupported_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows that :func:`vectors_to_index_sets` drops, with ``kind`` in place of the vector."""
    kind, _, _ = _vector_parts(vectors)
    return (
        vectors.filter(kind.isNull() | ~kind.isin(*VECTOR_KINDS))
        .withColumn("kind", kind)
        .drop("features")
    )
