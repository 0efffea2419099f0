"""Minimum spanning forest: the fewest links, with the lowest total distance, that keep every cluster connected.

Links are ranked by distance, then by their ids, so the forest is unique. ``tree_a`` and ``tree_b`` identify the
partial trees that a link would merge.
"""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.operators.graph.components import (
    ClusteredLinks,
    find_component_roots,
    solve_remaining_locally,
)
from twinsift.runtime import materialize_and_count, store

_LINK_COLUMNS = ["dist", "low", "high", "cluster_id"]
_LINK_SCHEMA = "dist double, low bigint, high bigint, cluster_id bigint"


def _build_forest_local(links: pd.DataFrame) -> pd.DataFrame:
    """Build the minimum spanning forest with Kruskal's algorithm."""
    sorted_links = links.sort_values(_LINK_COLUMNS)
    parent = {}
    in_forest = []

    def find_root(tree: int) -> int:
        while tree in parent:
            parent[tree] = parent.get(parent[tree], parent[tree])
            tree = parent[tree]
        return tree

    for endpoints in zip(
        sorted_links.get("tree_a", sorted_links["low"]).tolist(),
        sorted_links.get("tree_b", sorted_links["high"]).tolist(),
    ):
        root_a, root_b = map(find_root, endpoints)
        in_forest.append(root_a != root_b)
        if root_a != root_b:
            parent[root_b] = root_a
    return sorted_links.loc[in_forest, _LINK_COLUMNS]


def _build_forest_distributed(links: DataFrame, links_per_task: int) -> DataFrame:
    """Run Borůvka's algorithm: each pass selects every tree's shortest link, at least halving the number of trees."""
    min_link = F.min(F.struct(*_LINK_COLUMNS, "tree_a", "tree_b")).alias("link")
    links = links.selectExpr(*_LINK_COLUMNS, "low AS tree_a", "high AS tree_b")
    forest_dfs, n_remaining = [], links_per_task + 1
    while n_remaining > links_per_task:
        candidates = links.withColumn("tree", F.explode(F.array("tree_a", "tree_b")))
        selected, n_selected = materialize_and_count(
            candidates.groupBy("tree").agg(min_link).select("link.*").distinct(), store
        )
        forest_dfs.append(selected.select(_LINK_COLUMNS))
        tree_roots = find_component_roots(
            selected.selectExpr("tree_a AS low", "tree_b AS high"),
            n_selected,
            links_per_task,
        )
        for side in ("a", "b"):
            links = links.join(
                tree_roots.toDF(f"tree_{side}", f"merged_{side}"), f"tree_{side}"
            )
        cross_tree_links = links.filter("merged_a != merged_b").selectExpr(
            *_LINK_COLUMNS,
            "least(merged_a, merged_b) AS tree_a",
            "greatest(merged_a, merged_b) AS tree_b",
        )
        links, n_remaining = materialize_and_count(
            cross_tree_links.groupBy("tree_a", "tree_b").agg(min_link).select("link.*"),
            store,
        )
    return reduce(
        DataFrame.union,
        forest_dfs,
        solve_remaining_locally(links, _build_forest_local, _LINK_SCHEMA),
    )


def spanning_forest(clustered: ClusteredLinks) -> DataFrame:
    """Return the links of the minimum spanning forest as page pairs with their ``cluster_id``."""
    forest = clustered.solve(
        _build_forest_local, _build_forest_distributed, _LINK_SCHEMA
    )
    return forest.selectExpr(
        "low AS page_id_a", "high AS page_id_b", "dist AS jaccard_dist", "cluster_id"
    )
