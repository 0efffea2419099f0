"""Jaccard similarity and related expressions for arrays of distinct elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def intersection_size(a: Column | str, b: Column | str) -> Column:
    """Return the size of the intersection of two sets."""
    return F.size(F.array_intersect(a, b))


def union_size(a: Column | str, b: Column | str, n_common: Column) -> Column:
    """Return the size of the union of two sets, given their intersection size."""
    return F.size(a) + F.size(b) - n_common


def jaccard_similarity(n_common: Column, n_union: Column) -> Column:
    """Return intersection over union, or 1.0 for two empty sets."""
    return F.when(n_union == 0, 1.0).otherwise(n_common / n_union)


def jaccard_distance(n_common: Column, n_union: Column) -> Column:
    """Return one minus :func:`jaccard_similarity`, in double precision."""
    return 1.0 - jaccard_similarity(n_common, n_union)


def min_threshold_pct(n_common: Column, n_union: Column) -> Column:
    """Return the smallest integer percentage strictly above the distance, computed exactly; null for two empty sets."""
    return (
        F.call_function(
            "div", (n_union - n_common).cast("long") * 100, F.nullif(n_union, F.lit(0))
        )
        + 1
    )


def fingerprint(*values: Column | str) -> Column:
    """Return a 128-bit hash of the values. Sets must be sorted."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), *values)), 16, "0") for salt in (0, 1)
    )
    return F.unhex(F.concat(*hex_hashes))
