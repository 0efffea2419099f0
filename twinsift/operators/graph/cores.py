"""K-core decomposition. A page's core number is the largest k for which it is in a subgraph of minimum degree k."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinsift.frames import broadcast_if_small
from twinsift.operators.graph.components import (
    ClusteredLinks,
    apply_per_slice,
    assign_slices_by_chain,
)
from twinsift.operators.graph.links import build_adjacency_list, symmetrize_links
from twinsift.runtime import materialize_and_count, materialize, measured, store


def _compute_cores_local(links: pd.DataFrame) -> pd.DataFrame:
    """Compute core numbers by repeatedly removing the nodes with the lowest remaining degree."""
    adjacency = build_adjacency_list(links)
    records = []
    degrees = {node: len(neighbors) for node, neighbors in adjacency.items()}
    while degrees:
        core_number = min(degrees.values())
        to_remove = [node for node, degree in degrees.items() if degree == core_number]
        while to_remove:
            node = to_remove.pop()
            del degrees[node]
            records.append((node, len(adjacency[node]), core_number))
            for neighbor in adjacency[node]:
                if neighbor in degrees:
                    degrees[neighbor] -= 1
                    if degrees[neighbor] == core_number:
                        to_remove.append(neighbor)
    return pd.DataFrame(records, columns=["page_id", "n_partners", "core_number"])


def _compute_core_bounds(directed_links: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute each node's h-index: the largest k such that k of its neighbors have a bound of at least k.

    Neighbors are pre-aggregated by bound, so a node's window has one row per distinct bound, not per neighbor.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("bound"))
    )
    return (
        directed_links.join(bounds.selectExpr("node AS partner", "bound"), "partner")
        .groupBy("node", "bound")
        .count()
        .select("node", F.least("bound", cumulative_count).alias("supported"))
        .groupBy("node")
        .agg(F.max("supported").alias("supported"))
    )


def _find_affected_nodes(
    directed_links: DataFrame, bounds: DataFrame, n_lowered: int
) -> DataFrame:
    """Find nodes that may need an update because a neighbor's bound has just dropped below their own."""
    lowered = bounds.filter("bound < earlier").selectExpr(
        "node AS partner", "bound", "earlier"
    )
    neighbor_changes = (
        directed_links.join(broadcast_if_small(lowered, n_lowered), "partner")
        .groupBy("node")
        .agg(F.max("earlier").alias("fell_from"), F.min("bound").alias("fell_to"))
    )
    return (
        neighbor_changes.join(bounds, "node")
        .filter("fell_to < bound AND bound <= fell_from")
        .select("node")
    )


def _converge_slice_bounds(links: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """Tighten the bounds of nodes whose neighbors are all in this slice, until convergence."""
    adjacency = build_adjacency_list(links)
    bounds = dict(zip(nodes["node"], nodes["bound"]))
    lowered = {}
    interior_nodes = {
        node
        for node, degree in zip(nodes["node"], nodes["n_partners"])
        if degree == len(adjacency[node])
    }
    worklist = set(interior_nodes)
    while worklist:
        node = worklist.pop()
        neighbor_bounds = sorted(
            (bounds[neighbor] for neighbor in adjacency[node]), reverse=True
        )
        if (
            h_index := sum(bound > rank for rank, bound in enumerate(neighbor_bounds))
        ) < bounds[node]:
            bounds[node] = lowered[node] = h_index
            worklist.update(
                neighbor
                for neighbor in adjacency[node]
                if neighbor in interior_nodes and bounds[neighbor] > h_index
            )
    return pd.DataFrame(lowered.items(), columns=["node", "supported"])


def _compute_cores_distributed(links: DataFrame, links_per_task: int) -> DataFrame:
    """Lower each node's bound to the h-index of its neighbors' bounds until convergence (Montresor et al., 2013).

    Within a slice, an update propagates along an entire chain in one pass.
    """
    links = assign_slices_by_chain(links.select("low", "high"), links_per_task)
    directed_links = active_links = symmetrize_links(links)
    node_slices = active_node_slices = materialize(
        directed_links.select("node", "slice").distinct()
    )
    bounds = store(
        directed_links.groupBy("node")
        .count()
        .selectExpr("node", "count AS n_partners", "count AS bound")
    )
    while True:
        local_bounds = apply_per_slice(
            links,
            active_node_slices.join(bounds, "node"),
            _converge_slice_bounds,
            "node bigint, supported bigint",
        )
        candidate_bounds = (
            local_bounds.union(_compute_core_bounds(active_links, bounds))
            .groupBy("node")
            .agg(F.min("supported"))
        )
        updated_bounds = bounds.join(
            candidate_bounds.toDF("node", "supported"), "node", "left"
        ).selectExpr(
            "node", "n_partners", "bound AS earlier", "least(supported, bound) AS bound"
        )
        bounds, metrics = measured(
            updated_bounds, store, n_lowered=F.expr("count_if(bound < earlier)")
        )
        if not metrics["n_lowered"]:
            return bounds.selectExpr(
                "node AS page_id", "n_partners", "int(bound) AS core_number"
            )
        affected_nodes, n_affected = materialize_and_count(
            _find_affected_nodes(directed_links, bounds, metrics["n_lowered"])
        )
        active_links = directed_links.join(
            broadcast_if_small(affected_nodes, n_affected), "node", "left_semi"
        )
        active_node_slices = node_slices.join(
            active_links.select("slice").distinct(), "slice", "left_semi"
        )


def core_numbers(clustered: ClusteredLinks) -> DataFrame:
    """Return each page with its degree (``n_partners``) and ``core_number``."""
    return clustered.solve(
        _compute_cores_local,
        _compute_cores_distributed,
        "page_id bigint, n_partners bigint, core_number int",
    )
