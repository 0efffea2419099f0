"""Remove near-duplicate articles from a dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.operators.features import featurize
from twinsift.operators.graph.components import ClusteredLinks
from twinsift.operators.graph.leaders import leaders
from twinsift.operators.graph.links import normalize_pairs
from twinsift.operators.similarity.corpus import Corpus
from twinsift.operators.similarity.exact import exact_pairs
from twinsift.plans.search import extract_article_versions, newest_versions
from twinsift.runtime import materialize, store
from twinsift.settings import SearchSettings
from twinsift.sources.dump_writer import build_article_xml, write_dump_files
from twinsift.sources.dumps import naming_bad_files, read_dump
from twinsift.sources.files import list_names


def find_replacements(
    articles: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each duplicate's ``page_id``, the closest retained article as ``replaced_by``, and their distance.

    In ascending ID order, an article is retained unless an already retained one is strictly within the threshold.
    The search is exact, so no two retained articles are near duplicates. Among articles with identical sets, only
    the first can be retained, so only that one is searched.
    """
    features = featurize(
        articles.select("page_id", "text"),
        settings.num_features,
        settings.min_token_length,
    )
    corpus = Corpus.of(features, "page_id")
    set_pairs = exact_pairs(corpus, settings.max_distance, inclusive=False)
    set_pairs = materialize(
        set_pairs.selectExpr(
            "first_id_a AS page_id_a", "first_id_b AS page_id_b", "jaccard_dist"
        )
    )
    leader_assignments = leaders(ClusteredLinks.of(normalize_pairs(set_pairs)))
    ids_with_copies = set_pairs.filter("page_id_a = page_id_b").selectExpr(
        "page_id_a AS page_id"
    )
    mapping = leader_assignments.join(ids_with_copies, "page_id", "full").selectExpr(
        "page_id AS first_id",
        "nvl(leader_id, page_id) AS replaced_by",
        "nvl(leader_dist, 0) AS jaccard_dist",
    )
    mapping = mapping.join(corpus.sets.select("first_id", "set_id"), "first_id")
    return (
        corpus.members()
        .rows.join(mapping, "set_id")
        .filter("page_id != replaced_by")
        .drop("set_id", "first_id")
    )


@naming_bad_files()
def deduplicate_dump(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: SearchSettings = SearchSettings(),
) -> None:
    """Write retained articles to ``dump`` and :func:`find_replacements` output to ``dropped`` in a new directory."""
    if list_names(spark, output_path):
        raise FileExistsError(f"{output_path} is not empty")
    articles = store(
        newest_versions(
            extract_article_versions(
                read_dump(spark, input_path), settings.article_rule
            )
        ),
        "articles",
    )
    dropped = store(find_replacements(articles, settings), "dropped", output_path)
    retained = articles.join(dropped, "page_id", "left_anti").withColumn(
        "ns", F.lit(settings.article_rule.namespace or 0)
    )
    retained = retained.withColumn("page_xml", build_article_xml())
    records = retained.selectExpr(
        "page_id AS record_id", "'articles.xml.bz2' AS dump_file", "page_xml"
    )
    write_dump_files(records, f"{output_path}/dump")
