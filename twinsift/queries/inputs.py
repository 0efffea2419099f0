"""Input helpers shared across queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from twinsift.functions.minhash import MinHashModel
from twinsift.operators.articles import extract_articles
from twinsift.operators.features import vectors_to_index_sets
from twinsift.operators.ordering import split_into_ordered_batches
from twinsift.sources.dump_writer import write_dump_files
from twinsift.sources.tables import read_repartitioned, read_table

# Number of batches used to merge or replay a stored feed.
N_BATCHES = 3


def read_site_articles(
    spark: SparkSession, data_dir: str, *extra_columns: Column | str
) -> DataFrame:
    """Read the articles from ``raw_pages``."""
    return extract_articles(
        read_repartitioned(spark, data_dir, "raw_pages"), extra=extra_columns
    )


def read_stored_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``page_id`` and index set of each valid vector in ``page_features``."""
    return vectors_to_index_sets(
        read_repartitioned(spark, data_dir, "page_features").drop("title")
    )


def load_minhash_model(
    spark: SparkSession, data_dir: str, n_functions: int
) -> MinHashModel:
    """Load a MinHash model from the first ``n_functions`` entries of ``hash_functions``."""
    return MinHashModel.from_table(
        read_table(spark, data_dir, "hash_functions"), n_functions
    )


def export_dump(spark: SparkSession, data_dir: str, output_dir: str) -> list[str]:
    """Write ``dump_pages`` to a directory as plain and compressed dump files, and return their names."""
    return write_dump_files(read_table(spark, data_dir, "dump_pages"), output_dir)


def read_edit_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read ``page_edits`` in batches ordered by ``received_at``."""
    return split_into_ordered_batches(
        read_repartitioned(spark, data_dir, "page_edits"), "received_at", N_BATCHES
    )


def read_pair_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read ``run_pairs`` in batches ordered by ``run_id``, without splitting a run across batches."""
    return split_into_ordered_batches(
        read_table(spark, data_dir, "run_pairs"), "run_id", N_BATCHES
    )
