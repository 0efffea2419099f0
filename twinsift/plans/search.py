"""The main job: find near-duplicate pairs in a dump or an article table, write them, and report on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.frames import get_latest_per_key, require_columns
from twinsift.operators.articles import extract_articles, sample_articles
from twinsift.operators.features import featurize
from twinsift.operators.run_reports import get_top_pairs_with_totals
from twinsift.operators.similarity.corpus import Corpus, expand_set_pairs, with_set_id
from twinsift.operators.similarity.lsh import find_minhash_pairs
from twinsift.runtime import materialize_and_count, store
from twinsift.settings import MAX_REPORTED_PAIRS, ArticleFilter, SearchSettings
from twinsift.sources.dumps import naming_bad_files, read_dump
from twinsift.sources.files import is_within_folder
from twinsift.sources.pair_files import read_pairs, write_pairs, write_pairs_csv


def extract_article_versions(
    pages: DataFrame, article_filter: ArticleFilter = ArticleFilter()
) -> DataFrame:
    """Extract articles and their ``rev_id`` from dump pages. Repeated pages are not deduplicated."""
    return extract_articles(
        pages, article_filter, [F.col("first_revision.id").alias("rev_id")]
    ).filter("page_id IS NOT NULL")


def newest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by ``page_id``, keeping the version with the highest ``rev_id``."""
    return get_latest_per_key(versions, ["page_id"], ["rev_id"])


def take_sample(articles: DataFrame, settings: SearchSettings) -> DataFrame:
    """Sample articles at the configured fraction, and repartition if ``num_partitions`` is set."""
    sample = sample_articles(articles, settings.sample_fraction, settings.seed)
    return (
        sample.repartition(settings.num_partitions)
        if settings.num_partitions
        else sample
    )


def read_sample(
    spark: SparkSession, input_path: str, settings: SearchSettings
) -> DataFrame:
    """Read a dump and sample its article versions (see :func:`extract_article_versions`)."""
    return take_sample(
        extract_article_versions(read_dump(spark, input_path), settings.article_rule),
        settings,
    )


def build_latest_features(versions: DataFrame, settings: SearchSettings) -> DataFrame:
    """Build the feature set of each page's latest version. Hash before deduplicating to avoid shuffling text."""
    return newest_versions(
        featurize(versions, settings.num_features, settings.min_token_length)
    ).drop("rev_id")


def find_pairs(
    features: DataFrame,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "page_id",
) -> DataFrame:
    """Find near-duplicate pairs by ``elements``. Return all other columns of both rows, plus ``jaccard_dist``."""
    require_columns(features, [id_column, "elements"])
    passthrough_columns = [
        name for name in features.columns if name not in (id_column, "elements")
    ]
    # Materialize as Parquet so that column pruning skips the elements when reading ids and titles.
    corpus = Corpus.of_items(
        *materialize_and_count(with_set_id(features), store), id_column
    )
    pairs = expand_set_pairs(
        find_minhash_pairs(corpus, settings), corpus.members(*passthrough_columns)
    )
    return pairs.select(
        *(
            f"{name}_{side}"
            for side in "ab"
            for name in (id_column, *passthrough_columns)
        ),
        "jaccard_dist",
    )


def near_duplicates(
    articles: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find near-duplicate pairs in any DataFrame with a unique ``page_id`` and a ``text`` column."""
    require_columns(articles, ["page_id", "text"])
    sample = take_sample(articles, settings)
    return find_pairs(
        featurize(sample, settings.num_features, settings.min_token_length), settings
    )


@naming_bad_files()
def search_dump(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: SearchSettings = SearchSettings(),
) -> None:
    """Find the near-duplicate articles in a dump and overwrite a Parquet directory with the pairs."""
    if not output_path:
        raise ValueError("the pair search needs an output path")
    if input_path and is_within_folder(spark, input_path, output_path):
        raise FileExistsError(f"{output_path} holds the input, {input_path}")
    write_pairs(
        find_pairs(
            build_latest_features(read_sample(spark, input_path, settings), settings),
            settings,
        ),
        output_path,
    )


def report_pairs(
    spark: SparkSession,
    pairs_path: str,
    csv_path: str | None = None,
    count: int = MAX_REPORTED_PAIRS,
) -> DataFrame:
    """Return the closest stored pairs with totals over all pairs. If ``csv_path`` is set, export all pairs to CSV."""
    pairs = read_pairs(spark, pairs_path)
    if csv_path:
        write_pairs_csv(pairs, csv_path)
    return get_top_pairs_with_totals(pairs, count)
