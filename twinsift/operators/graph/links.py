"""Links (undirected edges) between pages: ``low`` and ``high`` are the ordered page ids, ``dist`` is their distance."""

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Put the smaller id first in each stored pair, keeping ``extra_cols`` and dropping self-pairs."""
    return pairs.filter("page_id_a != page_id_b").selectExpr(
        *extra_cols,
        "least(page_id_a, page_id_b) AS low",
        "greatest(page_id_a, page_id_b) AS high",
        "jaccard_dist AS dist"
    )


def build_links(pairs: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate unordered pairs within ``group_cols``, keeping the minimum distance and dropping self-pairs."""
    return (
        normalize_pairs(pairs, *group_cols)
        .groupBy(*group_cols, "low", "high")
        .agg(F.min("dist").alias("dist"))
    )


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit each link in both directions, as ``node`` and ``partner``."""
    endpoints_expr = "inline(array(struct(low AS node, high AS partner), struct(high AS node, low AS partner)))"
    return links.selectExpr("*", endpoints_expr).drop("low", "high")


def build_adjacency_list(links: pd.DataFrame) -> dict[int, list[int]]:
    """Map each node to its neighbors within a single task's links."""
    adjacency = defaultdict(list)
    for low, high in zip(links["low"].tolist(), links["high"].tolist()):
        adjacency[low].append(high)
        adjacency[high].append(low)
    return adjacency
