"""Queries on the near duplicates among the site's articles."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators import duplicate_counts, near_duplicates
from twinsift.operators.accuracy import measure_hashing_drift
from twinsift.operators.articles import extract_articles, first_contributor
from twinsift.operators.excerpts import find_excerpts
from twinsift.operators.verdicts import score_thresholds
from twinsift.plans.classifier import train_and_score
from twinsift.queries.inputs import read_site_articles
from twinsift.runtime import new_output_path
from twinsift.settings import FEATURE_SIZE_CHOICES, THRESHOLD_PCT_CHOICES, ArticleFilter
from twinsift.sources.tables import read_repartitioned, read_table


def exact_token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all near-duplicate pairs on unhashed tokens, and list the differing tokens for editors to review."""
    return near_duplicates.pairs_with_differences(read_site_articles(spark, data_dir))


def namespace_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near duplicates within each namespace, including templates, categories and file pages."""
    pages = extract_articles(
        read_repartitioned(spark, data_dir, "raw_pages"),
        ArticleFilter(namespace=None),
        ["ns"],
    )
    return near_duplicates.pairs_within(pages, "ns")


def nearest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each article's five nearest neighbours."""
    return near_duplicates.nearest_neighbours(read_site_articles(spark, data_dir))


def article_excerpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles nearly contained in a longer one, which the pair search misses because their lengths differ."""
    return find_excerpts(read_site_articles(spark, data_dir))


def equal_token_set_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles with identical token sets (distance zero) instead of listing all their pairs."""
    return near_duplicates.equal_set_groups(read_site_articles(spark, data_dir))


def article_merge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate articles and propose a merge target for each group."""
    return near_duplicates.merge_proposals(read_site_articles(spark, data_dir))


def form_family_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens shared within large groups to distinguish template-generated pages from diverging copies."""
    return near_duplicates.shared_wording(read_site_articles(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs and affected articles at increasing distance thresholds, up to 0.5."""
    return duplicate_counts.sweep_thresholds(
        read_site_articles(spark, data_dir), range(5, 51, 5)
    )


def shard_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs within and across shards to show what single-shard runs would miss."""
    return duplicate_counts.compute_shard_matrix(
        read_site_articles(spark, data_dir, "shard")
    )


def contributor_duplicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute near-duplicate rates per contributor to distinguish template-driven bots from users who copy."""
    return duplicate_counts.compute_contributor_shares(
        read_site_articles(spark, data_dir, first_contributor())
    )


def feature_size_pair_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairs that hashing adds or loses versus unhashed tokens, at preset sizes and an undersized one."""
    return measure_hashing_drift(
        read_site_articles(spark, data_dir), (4096, *FEATURE_SIZE_CHOICES)
    )


def threshold_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distance threshold against manual review labels and flag the best one."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    return score_thresholds(
        reviews, read_site_articles(spark, data_dir), THRESHOLD_PCT_CHOICES
    )


def duplicate_pair_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier and score every labelled pair. Save the model and its held-out precision, recall and F1."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    folder = new_output_path(spark, "classifier", output_dir)
    articles = read_site_articles(spark, data_dir, first_contributor())
    return train_and_score(
        reviews, articles, f"{folder}/model", f"{folder}/held_out.json"
    )
