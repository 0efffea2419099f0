"""Queries over stored feature vectors and the saved MinHash model."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.functions.minhash import MinHashModel
from twinsift.operators import signatures
from twinsift.operators.features import unsupported_vectors
from twinsift.operators.similarity.corpus import Corpus, expand_set_pairs
from twinsift.operators.similarity.exact import exact_pairs
from twinsift.queries.inputs import load_minhash_model, read_stored_sets
from twinsift.runtime import new_output_path, store_output
from twinsift.settings import HASH_TABLE_CHOICES, MAX_DISTANCE, NUM_HASH_TABLES, SEED
from twinsift.sources.tables import read_repartitioned, read_table

SIGNATURE_LENGTH = 64


def vector_index_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert sparse and dense vectors to index sets. Other rows are quarantined along with their vector type."""
    store_output(
        unsupported_vectors(read_table(spark, data_dir, "page_features")),
        "unsupported-vectors",
        output_dir,
    )
    index_sets_df = read_stored_sets(spark, data_dir)
    return index_sets_df.selectExpr(
        "page_id", "elements AS feature_indices", "size(elements) AS n_indices"
    )


def minhash_model_fit(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    num_hash_tables: int = NUM_HASH_TABLES,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate and save a random MinHash model, then hash the vectors with the reloaded model."""
    path = new_output_path(spark, "minhash-model", output_dir)
    MinHashModel.draw(num_hash_tables, seed).save(spark, path)
    return signatures.compute_hash_values(
        read_stored_sets(spark, data_dir),
        MinHashModel.load(spark, path, num_hash_tables),
    )


def minhash_signatures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each page's signature with the saved model, write the signature table and read it back."""
    model = load_minhash_model(spark, data_dir, SIGNATURE_LENGTH)
    return store_output(
        signatures.signatures(read_stored_sets(spark, data_dir), model),
        "signatures",
        output_dir,
    )


def lsh_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the bucket skew and resulting comparison count for each of the first 20 hash functions."""
    model = load_minhash_model(spark, data_dir, max(HASH_TABLE_CHOICES))
    return signatures.profile_buckets(read_stored_sets(spark, data_dir), model)


def lsh_banded_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate pairs using 8 bands of 8 rows and estimate their similarity from signatures alone."""
    model = load_minhash_model(spark, data_dir, SIGNATURE_LENGTH)
    return signatures.find_banded_candidates(
        read_stored_sets(spark, data_dir), model, rows_per_band=8
    )


def lsh_pairs_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a reproducible LSH search that returns exactly the pairs found by the first five saved hash functions."""
    model = load_minhash_model(spark, data_dir, NUM_HASH_TABLES)
    return signatures.find_model_pairs(
        read_repartitioned(spark, data_dir, "page_features"), model
    )


def exact_feature_pairs(
    spark: SparkSession, data_dir: str, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Compute the ground truth: all vector pairs with a Jaccard distance of at most ``max_distance``."""
    corpus = Corpus.of(read_stored_sets(spark, data_dir), "page_id", keep_empty=True)
    return expand_set_pairs(exact_pairs(corpus, max_distance), corpus.members()).select(
        "page_id_a", "page_id_b", "jaccard_dist"
    )


def lsh_pair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which true pairs a low-cost search (two hash tables, threshold 0.25) finds, and why it misses the rest."""
    return signatures.classify_pair_outcomes(
        read_stored_sets(spark, data_dir),
        load_minhash_model(spark, data_dir, 2),
        max_distance=0.25,
    )


def recall_by_hash_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measured and expected recall for 1 to 20 hash tables."""
    model = load_minhash_model(spark, data_dir, max(HASH_TABLE_CHOICES))
    return signatures.compute_recall_by_tables(read_stored_sets(spark, data_dir), model)


def band_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recall and comparison cost for five LSH band layouts."""
    model = load_minhash_model(spark, data_dir, SIGNATURE_LENGTH)
    return signatures.compare_band_layouts(
        read_stored_sets(spark, data_dir), model, layouts=(1, 2, 4, 8, 16)
    )


def signature_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure similarity estimation error by signature length, to show whether verification could be skipped."""
    model = load_minhash_model(spark, data_dir, SIGNATURE_LENGTH)
    return signatures.measure_estimation_errors(
        read_stored_sets(spark, data_dir),
        model,
        lengths=(5, 10, 20, 64),
        max_distance=0.5,
    )
