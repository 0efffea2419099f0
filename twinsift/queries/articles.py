"""Queries that extract articles, tokens and features from the site's pages, plus statistics for sizing a search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.text import tokens
from twinsift.operators import estimates
from twinsift.operators.articles import (
    extract_articles,
    compute_filter_funnel,
    build_nested_samples,
)
from twinsift.operators.features import (
    featurize,
    vectors_to_index_sets,
    with_feature_vector,
)
from twinsift.operators.vocabulary import (
    profile_hash_collisions,
    compute_token_frequencies,
)
from twinsift.queries.inputs import read_site_articles
from twinsift.runtime import store_output
from twinsift.settings import (
    FEATURE_SIZE_CHOICES,
    HASH_TABLE_CHOICES,
    NUM_FEATURES,
    THRESHOLD_PCT_CHOICES,
)
from twinsift.sources.tables import read_table


def article_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract articles: main-namespace pages with text, excluding stubs and redirects."""
    return extract_articles(read_table(spark, data_dir, "raw_pages"))


def page_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and characters removed by each article filter condition, per shard."""
    return compute_filter_funnel(read_table(spark, data_dir, "raw_pages"), "shard")


def article_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reproducible, nested random samples of the articles for trial runs."""
    return build_nested_samples(
        article_extract(spark, data_dir).drop("text"), (0.01, 0.05, 0.1, 0.5, 1.0)
    )


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's tokens in text order, and its distinct token count."""
    tokenized = read_site_articles(spark, data_dir).select(
        "page_id", tokens("text").alias("tokens")
    )
    return tokenized.withColumn("n_distinct", F.size(F.array_distinct("tokens")))


def article_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each article's hashed token set to the feature table and read it back."""
    features = featurize(read_site_articles(spark, data_dir)).withColumnRenamed(
        "elements", "features"
    )
    return store_output(features, "features", output_dir).withColumnRenamed(
        "features", "feature_indices"
    )


def article_vector_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the features as MLlib vectors for use with other MLlib tools, and read them back as index sets."""
    vectors = with_feature_vector(
        read_site_articles(spark, data_dir), tokens("text"), NUM_FEATURES
    ).drop("text")
    stored_vectors = store_output(vectors, "feature-vectors", output_dir)
    return vectors_to_index_sets(stored_vectors).withColumnRenamed(
        "elements", "feature_indices"
    )


def token_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's document frequency; the most frequent tokens make unrelated articles collide."""
    return compute_token_frequencies(read_site_articles(spark, data_dir))


def feature_collision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens with hash collisions at each preset feature space size."""
    return profile_hash_collisions(
        read_site_articles(spark, data_dir), FEATURE_SIZE_CHOICES
    )


def vocabulary_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct token count per shard and overall, for sizing the feature space."""
    return estimates.estimate_vocabulary_sizes(
        read_site_articles(spark, data_dir, "shard"), "shard"
    )


def set_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the token set sizes, which drive a search's memory usage and verification cost."""
    return estimates.estimate_size_quantiles(
        read_site_articles(spark, data_dir), (1, 10, 25, 50, 75, 90, 99, 100)
    )


def pair_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of output pairs at each preset threshold."""
    return estimates.estimate_pair_counts(
        read_site_articles(spark, data_dir), THRESHOLD_PCT_CHOICES
    )


def candidate_share_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of all pairs that become LSH candidates with 1 to 20 hash tables of one function each."""
    return estimates.estimate_candidate_shares(
        read_site_articles(spark, data_dir), HASH_TABLE_CHOICES
    )
