"""Cluster cohesion metrics."""

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.operators.graph.components import (
    ClusteredLinks,
    apply_per_slice,
    assign_slices_by_chain,
)
from twinsift.operators.graph.links import build_adjacency_list, symmetrize_links
from twinsift.runtime import materialize, measured, store


def _compute_depths_local(links: pd.DataFrame) -> pd.DataFrame:
    adjacency = build_adjacency_list(links)
    depths = {}
    for cluster_id in links["cluster_id"].unique().tolist():
        prev_frontier, frontier, depth = set(), {cluster_id}, -1
        while frontier:
            next_frontier = (
                {neighbor for node in frontier for neighbor in adjacency[node]}
                - frontier
                - prev_frontier
            )
            prev_frontier, frontier, depth = frontier, next_frontier, depth + 1
        depths[cluster_id] = depth
    return pd.DataFrame(depths.items(), columns=["cluster_id", "depth"])


def _relax_depths(links: pd.DataFrame, reached: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm from the ``fresh`` nodes of one slice and return the nodes whose depth improved."""
    adjacency = build_adjacency_list(links)
    depths = dict(zip(reached["node"], reached["depth"]))
    updates = {}
    queue = sorted(
        zip(reached["depth"][reached["fresh"]], reached["node"][reached["fresh"]])
    )
    while queue:
        depth, node = heapq.heappop(queue)
        for neighbor in adjacency[node]:
            if depth + 1 < depths.get(neighbor, math.inf):
                depths[neighbor] = updates[neighbor] = depth + 1
                heapq.heappush(queue, (depth + 1, neighbor))
    return pd.DataFrame(updates.items(), columns=["node", "depth"])


def _compute_depths_distributed(links: DataFrame, links_per_task: int) -> DataFrame:
    """Compute depths iteratively. Each pass traverses whole slices, so passes scale with slice crossings, not hops."""
    links = assign_slices_by_chain(
        links.select("cluster_id", "low", "high"), links_per_task
    )
    node_slices = materialize(
        symmetrize_links(links).select("node", "slice", "cluster_id").distinct()
    )
    reached = links.selectExpr(
        "cluster_id AS node", "0 AS depth", "true AS fresh"
    ).distinct()
    n_updated = 1
    while n_updated:
        active_slices = (
            node_slices.join(reached.filter("fresh"), "node", "left_semi")
            .select("slice")
            .distinct()
        )
        nodes = node_slices.join(active_slices, "slice", "left_semi").join(
            reached, "node"
        )
        updates = apply_per_slice(
            links, nodes, _relax_depths, "node bigint, depth int"
        ).selectExpr("*", "true AS fresh")
        merged = updates.union(reached.selectExpr("node", "depth", "false")).groupBy(
            "node"
        )
        merged = merged.agg(
            F.min("depth").alias("depth"), F.max("fresh").alias("fresh")
        )
        reached, metrics = measured(merged, store, n_fresh=F.count_if("fresh"))
        n_updated = metrics["n_fresh"]
    return (
        node_slices.join(reached, "node")
        .groupBy("cluster_id")
        .agg(F.max("depth").alias("depth"))
    )


def cohesion(clustered: ClusteredLinks) -> DataFrame:
    """Compute each cluster's size, density, mean distance and ``depth`` (hops from its lowest id to the farthest page)."""
    cluster_stats = (
        symmetrize_links(clustered.links)
        .groupBy("cluster_id")
        .agg(
            F.expr("count(DISTINCT node) AS n_pages"),
            F.expr("count(*) div 2 AS n_links"),
            F.expr("avg(dist) AS avg_dist"),
        )
    )
    depths = clustered.solve(
        _compute_depths_local,
        _compute_depths_distributed,
        "cluster_id bigint, depth int",
    )
    return cluster_stats.join(depths, "cluster_id").selectExpr(
        "cluster_id",
        "n_pages",
        "n_links",
        "n_links / (n_pages * (n_pages - 1.0D) / 2) AS density",
        "avg_dist",
        "depth",
    )
