"""Incrementally update and merge duplicate clusters from a stream of pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.frames import broadcast_if_small
from twinsift.operators.graph.components import clusters
from twinsift.operators.graph.links import symmetrize_links, normalize_pairs
from twinsift.runtime import run_concurrently, materialize_and_count, materialize
from twinsift.sources.stored_tables import AppendTable, UpsertTable
from twinsift.streaming.job import StreamJob

PAIR_ID_SCHEMA = "page_id_a bigint, page_id_b bigint, jaccard_dist double"


class ClusterStream(StreamJob):
    """Maintains a page-to-cluster mapping.

    Each batch clusters only its new links, with each existing cluster contracted to a single node.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.links = AppendTable(spark, f"{folder}/links", "low bigint, high bigint")
        self.pages = UpsertTable(
            spark, f"{folder}/pages", "page_id bigint, cluster_id bigint", ["page_id"]
        )

    def process(self, batch: DataFrame, version: int) -> None:
        new_links, n_new_links = materialize_and_count(
            self.links.unseen(
                normalize_pairs(batch).drop("dist"), ["low", "high"], version
            )
        )
        if n_new_links:
            run_concurrently(
                self.spark,
                lambda: self.links.commit(new_links, version),
                lambda: self.pages.commit(
                    self._reassigned(new_links, 2 * n_new_links, version), version
                ),
            )

    def _reassigned(
        self, links: DataFrame, n_endpoints: int, version: int
    ) -> DataFrame:
        """Return cluster assignments for new pages and for pages whose cluster merges into one with a smaller ID."""
        endpoints = symmetrize_links(links).selectExpr("node AS page_id")
        existing_assignments = materialize(
            self.pages.lookup(endpoints, n_endpoints, version)
        )
        for endpoint_col in ("low", "high"):
            links = links.join(
                existing_assignments.toDF(endpoint_col, f"{endpoint_col}_cluster"),
                endpoint_col,
                "left",
            )
        contracted_links = links.selectExpr(
            "coalesce(low_cluster, low) AS low", "coalesce(high_cluster, high) AS high"
        )
        components = materialize(clusters(contracted_links).drop("cluster_size"))
        existing_clusters = existing_assignments.selectExpr(
            "cluster_id AS node"
        ).distinct()
        new_pages = components.join(existing_clusters, "node", "left_anti").selectExpr(
            "node AS page_id", "cluster_id"
        )
        relabeled_clusters, n_relabeled = materialize_and_count(
            components.filter("node != cluster_id").join(existing_clusters, "node")
        )
        if not n_relabeled:
            return new_pages
        # A page changes cluster only when its old cluster ID is retired, so this lookup cannot match stale rows.
        reassigned_pages = self.pages.lookup(
            relabeled_clusters.selectExpr("node AS cluster_id"), n_relabeled, version
        ).toDF("page_id", "node")
        return (
            reassigned_pages.join(
                broadcast_if_small(relabeled_clusters, n_relabeled), "node"
            )
            .drop("node")
            .union(new_pages)
        )

    def result(self) -> DataFrame:
        """Return the page and link counts for each cluster."""
        link_counts = self.links.read().groupBy(F.col("low").alias("page_id")).count()
        pages = self.pages.read().join(link_counts, "page_id", "left")
        return pages.groupBy("cluster_id").agg(
            F.count("*").alias("n_pages"), F.sum("count").alias("n_links")
        )
