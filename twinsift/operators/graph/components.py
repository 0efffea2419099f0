"""Connected components by iterative local contraction.

Links are partitioned into slices of bounded size. Each task contracts every component within its slice to a single
root. A node that appears in several slices connects their roots, and those connections form the links of the next,
smaller level. New random priorities at each level eliminate a constant fraction of the nodes, regardless of
chain length (Łącki, Mirrokni and Włodarczyk, 2018). With large slices, two or three levels are typical.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.frames import broadcast_if_small, join_group_aggregates
from twinsift.operators.graph.links import symmetrize_links
from twinsift.runtime import (
    materialize_and_count,
    materialize,
    releasing_memory,
    store,
    compute_num_tasks,
)

LINKS_PER_TASK = 1_000_000
# Each merge scans all nodes seen so far in the slice, so merge several batches at once to amortize the cost.
BATCHES_PER_MERGE = 5
# Maximum degree for a node to count as part of a long chain.
MAX_CHAIN_PARTNERS = 16

_log = logging.getLogger(__name__)


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node, indexed from 0, with the smallest index in its connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


@releasing_memory
def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a slice to the lowest-priority node of its component within that slice.

    Links are merged incrementally, so a task keeps the slice's nodes in memory but not its links.
    """
    nodes = priorities = roots = np.empty(0, np.int64)
    for links in map(pa.Table.from_batches, batched(batches, BATCHES_PER_MERGE)):
        endpoints = np.concatenate([links["low"], links["high"]])
        batch_nodes, first_idx, inverse_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        insert_idx = np.searchsorted(nodes, batch_nodes)
        is_new = insert_idx == np.searchsorted(nodes, batch_nodes, "right")
        incoming = (
            batch_nodes,
            np.concatenate([links["low_priority"], links["high_priority"]])[first_idx],
            batch_nodes,
        )
        nodes, priorities, roots = (
            np.insert(existing, insert_idx[is_new], values[is_new])
            for existing, values in zip((nodes, priorities, roots), incoming)
        )
        root_idx = np.searchsorted(nodes, roots)
        labels = label_components(
            *np.split(root_idx[np.searchsorted(nodes, batch_nodes)][inverse_idx], 2),
            len(nodes),
        )
        roots = nodes[labels[root_idx]]
    if len(nodes):
        order = np.argsort(priorities)
        _, first_idx, inverse_idx = np.unique(
            roots[order], return_index=True, return_inverse=True
        )
        yield pa.record_batch(
            {"node": nodes[order], "root": nodes[order[first_idx]][inverse_idx]}
        )


def _contract_graph(links: DataFrame, n_slices: int, level: int) -> DataFrame:
    """Return ``node`` and ``root`` per slice. Range partitioning co-locates a node's links unless they exceed a slice."""
    priorities = (
        f"xxhash64({level}, {endpoint}) AS {endpoint}_priority"
        for endpoint in ("low", "high")
    )
    max_priority = F.greatest("low_priority", "high_priority")
    min_priority = F.least("low_priority", "high_priority")
    slices = links.selectExpr("low", "high", *priorities).repartitionByRange(
        n_slices, max_priority, min_priority
    )
    return slices.mapInArrow(_find_local_roots, "node bigint, root bigint")


def find_component_roots(
    links: DataFrame, n_links: int, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` to a ``root``, an arbitrary representative of its component. ``links`` must be materialized."""
    levels = []
    n_slices = compute_num_tasks(links.sparkSession, n_links, links_per_task)
    while n_slices > 1:
        local_roots = materialize(_contract_graph(links, n_slices, len(levels)))
        parents = local_roots.groupBy("node").agg(F.min("root").alias("parent"))
        root_links = (
            local_roots.join(parents, "node")
            .filter("root != parent")
            .selectExpr("parent AS low", "root AS high")
        )
        links, n_links = materialize_and_count(root_links.distinct(), store)
        levels.append(parents)
        _log.info(
            "contraction %d in %d slices left %d links", len(levels), n_slices, n_links
        )
        n_slices = math.ceil(n_links / links_per_task)
    roots = _contract_graph(links, 1, len(levels))
    for parents in reversed(levels):
        resolved = parents.join(
            roots.withColumnRenamed("node", "parent"), "parent", "left"
        )
        roots = materialize(
            resolved.selectExpr("node", "coalesce(root, parent) AS root")
        )
    return roots


def _assign_cluster_ids(roots: DataFrame) -> DataFrame:
    cluster_stats = roots.groupBy("root").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_group_aggregates(roots, cluster_stats, "root").drop("root")


def clusters(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return each linked ``node`` with its ``cluster_id`` (the lowest id in its component) and ``cluster_size``."""
    return _assign_cluster_ids(
        find_component_roots(
            *materialize_and_count(links.select("low", "high")), links_per_task
        )
    )


@dataclass(frozen=True)
class ClusteredLinks:
    """Links with their ``cluster_id``, split by whether the cluster fits in a single task.

    Nearly all clusters are small and can be processed with one shuffle. Those with more than ``links_per_task`` links
    are ``oversized`` (``None`` if there are none) and require an iterative distributed algorithm.
    """

    links: DataFrame
    fitting: DataFrame
    oversized: DataFrame | None
    n_links: int
    links_per_task: int

    @classmethod
    def of(
        cls, links: DataFrame, links_per_task: int = LINKS_PER_TASK
    ) -> "ClusteredLinks":
        """Assign links to clusters and split them by cluster size."""
        links, n_links = materialize_and_count(links)
        nodes = _assign_cluster_ids(
            find_component_roots(links, n_links, links_per_task)
        )
        links = materialize(
            links.join(nodes.selectExpr("node AS low", "cluster_id"), "low")
        )
        if n_links > links_per_task:
            large_clusters, n_large = materialize_and_count(
                links.groupBy("cluster_id")
                .count()
                .filter(F.col("count") > links_per_task)
            )
            if n_large:
                fitting, oversized = (
                    links.join(large_clusters, "cluster_id", how)
                    for how in ("left_anti", "left_semi")
                )
                return cls(links, fitting, store(oversized), n_links, links_per_task)
        return cls(links, links, None, n_links, links_per_task)

    def solve(
        self,
        local_fn: Callable[[pd.DataFrame], pd.DataFrame],
        distributed_fn: Callable[[DataFrame, int], DataFrame],
        schema: str,
    ) -> DataFrame:
        """Apply ``local_fn`` to buckets of whole clusters that fit in a task and ``distributed_fn`` to oversized ones."""
        n_tasks = compute_num_tasks(
            self.links.sparkSession, self.n_links, self.links_per_task
        )
        bucketed = self.fitting.withColumn(
            "bundle", F.pmod(F.hash("cluster_id"), F.lit(n_tasks))
        )
        result = (
            bucketed.repartitionById(n_tasks, "bundle")
            .groupBy("bundle")
            .applyInPandas(local_fn, schema)
        )
        return (
            result
            if self.oversized is None
            else result.unionByName(distributed_fn(self.oversized, self.links_per_task))
        )


def solve_remaining_locally(
    remaining_links: DataFrame,
    local_fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``local_fn`` per cluster to the links left after distributed passes. The caller must check they fit in a task."""
    return remaining_links.groupBy("cluster_id").applyInPandas(local_fn, schema)


def assign_slices(
    links: DataFrame, n_links: int, links_per_task: int, *order_cols: str
) -> DataFrame:
    """Range-partition links by ``order_cols`` into task-sized partitions and add the partition id as ``slice``."""
    partitioned = links.repartitionByRange(
        math.ceil(n_links / links_per_task), *order_cols
    )
    return store(partitioned.withColumn("slice", F.spark_partition_id()))


def assign_slices_by_chain(links: DataFrame, links_per_task: int) -> DataFrame:
    """Partition links so that each chain spans as few slices as its length allows, regardless of node ids.

    A task can then traverse a whole chain in one pass. The densely connected remainder needs few passes anyway.
    """
    low_degree_nodes = materialize(
        symmetrize_links(links)
        .groupBy("node")
        .count()
        .filter(F.col("count") <= MAX_CHAIN_PARTNERS)
    )
    chain_links = links.select("low", "high")
    for endpoint in ("low", "high"):
        chain_links = chain_links.join(
            low_degree_nodes.selectExpr(f"node AS {endpoint}"), endpoint, "left_semi"
        )
    chains = materialize(
        find_component_roots(*materialize_and_count(chain_links, store), links_per_task)
    )
    labeled = links.join(chains.toDF("low", "a"), "low", "left").join(
        chains.toDF("high", "b"), "high", "left"
    )
    labeled = labeled.selectExpr(*links.columns, "coalesce(a, b) AS chain")
    return assign_slices(
        *materialize_and_count(labeled), links_per_task, "chain", "low", "high"
    ).drop("chain")


def apply_per_slice(
    links: DataFrame,
    nodes: DataFrame,
    local_fn: Callable[..., pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Cogroup ``links`` and ``nodes`` by slice and apply ``local_fn``, skipping slices with no rows in ``nodes``."""
    nodes = materialize(nodes)
    active_links = links.join(
        broadcast_if_small(*materialize_and_count(nodes.select("slice").distinct())),
        "slice",
        "left_semi",
    )
    nodes = nodes.toDF(*nodes.columns)
    return (
        active_links.groupBy("slice")
        .cogroup(nodes.groupBy("slice"))
        .applyInPandas(local_fn, schema)
    )
