"""Queries on the clusters (connected components) formed by the stored pairs of all runs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.operators.graph.cohesion import cohesion
from twinsift.operators.graph.components import ClusteredLinks, clusters
from twinsift.operators.graph.cores import core_numbers
from twinsift.operators.graph.forest import spanning_forest
from twinsift.operators.graph.leaders import leaders
from twinsift.operators.graph.links import build_links
from twinsift.runtime import run_concurrently, materialize
from twinsift.sources.tables import read_table

DISTANCE_THRESHOLDS = (0.1, 0.2, 0.3)


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_links(read_table(spark, data_dir, "run_pairs"))


def pair_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paired page to its near-duplicate cluster."""
    return clusters(_read_links(spark, data_dir)).withColumnRenamed("node", "page_id")


def cluster_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pages at several distance thresholds to show how clusters grow as the threshold increases."""
    links = materialize(_read_links(spark, data_dir))

    def cluster_at_threshold(max_distance: float) -> DataFrame:
        filtered_links = links.filter(F.col("dist") < max_distance)
        return clusters(filtered_links).select(
            F.lit(max_distance).alias("max_distance"), "*"
        )

    levels = run_concurrently(
        spark,
        *(
            partial(cluster_at_threshold, max_distance)
            for max_distance in DISTANCE_THRESHOLDS
        )
    )
    return reduce(DataFrame.union, levels).withColumnRenamed("node", "page_id")


def cluster_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's density and depth to distinguish dense clusters from long chains."""
    return cohesion(ClusteredLinks.of(_read_links(spark, data_dir)))


def cluster_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select leader pages so that every other page is a direct near duplicate of a leader."""
    return leaders(ClusteredLinks.of(_read_links(spark, data_dir)))


def pair_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's k-core number to distinguish bulk-generated pages from one-off copies."""
    return core_numbers(ClusteredLinks.of(_read_links(spark, data_dir)))


def pair_review_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in the minimum spanning forest of the clusters, for manual review."""
    return spanning_forest(ClusteredLinks.of(_read_links(spark, data_dir)))
