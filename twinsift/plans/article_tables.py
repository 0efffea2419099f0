"""Persistent article tables, loaded from dump files or updated from the change feed."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators.articles import is_article_edit
from twinsift.operators.dump_checks import validate_pages
from twinsift.operators.edits import EDIT_ORDER
from twinsift.plans.search import extract_article_versions
from twinsift.runtime import run_concurrently, materialize
from twinsift.settings import ArticleFilter
from twinsift.sources.dumps import list_dump_files, parse_pages, read_listed_files
from twinsift.sources.stored_tables import AppendTable, UpsertTable

FILES_PER_STEP = 1000


def validate_dump(
    records: DataFrame, pages_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid parsed pages to a new table, quarantine invalid records, and return all validation results."""
    pages = materialize(
        parse_pages(records.select("record_id", "page_xml")).drop("page_xml")
    )
    results = materialize(validate_pages(pages))
    rejected = results.filter("verdict != 'ok'")
    valid = pages.join(rejected, "record_id", "left_anti").drop("well_formed")
    invalid = records.join(rejected, "record_id")
    run_concurrently(
        records.sparkSession,
        lambda: valid.write.parquet(pages_path),
        lambda: invalid.write.parquet(quarantine_path),
    )
    return results


class DumpArticleTable:
    """Articles ingested once from a dump so that later runs can skip XML parsing."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        article_filter: ArticleFilter = ArticleFilter(),
    ):
        self.spark, self.rule = spark, article_filter
        schema = "page_id bigint, title string, rev_id bigint, text string"
        self.articles = UpsertTable(spark, f"{base_path}/articles", schema, ["page_id"])
        self.loaded_files = AppendTable(
            spark, f"{base_path}/loaded_files", "path string"
        )

    def load_step(self, input_path: str, max_files: int = FILES_PER_STEP) -> int:
        """Upsert articles from up to ``max_files`` pending files and return the number of files loaded.

        Files are marked as loaded after their articles are committed. A step that fails in between is safe to retry,
        because the upsert is idempotent.
        """
        pending = list_dump_files(self.spark, input_path).join(
            self.loaded_files.read(), "path", "left_anti"
        )
        batch = pending.orderBy("path").limit(max_files).toArrow()
        if len(batch):
            versions = extract_article_versions(
                read_listed_files(self.spark, batch["path"].to_pylist()), self.rule
            )
            self.articles.commit(self.articles.newer(versions, ["rev_id"]))
            self.loaded_files.commit(self.spark.createDataFrame(batch).coalesce(1))
        return len(batch)

    def load(self, input_path: str, files_per_step: int = FILES_PER_STEP) -> None:
        """Load all pending files in batches of ``files_per_step``."""
        while self.load_step(input_path, files_per_step) == files_per_step:
            pass

    def read(self) -> DataFrame:
        """Return the ``page_id``, ``title``, ``rev_id`` and ``text`` of each article."""
        return self.articles.read()


def articles_to_page_states(articles: DataFrame) -> DataFrame:
    """Convert articles to initial page states that any edit supersedes."""
    return articles.selectExpr(
        "*", "timestamp(NULL) AS edited_at", "bigint(NULL) AS rev_id", "true AS live"
    )


def edits_to_page_states(
    edits: DataFrame, article_filter: ArticleFilter = ArticleFilter()
) -> DataFrame:
    """Convert edits to page states. Removals become tombstones (not ``live``) to block late-arriving older edits."""
    flagged_edits = edits.withColumn("live", is_article_edit(article_filter))
    return flagged_edits.selectExpr(
        "page_id", "title", "if(live, text, NULL) AS text", *EDIT_ORDER, "live"
    )


class LiveArticleTable:
    """Articles updated from the change feed, tolerating out-of-order and duplicate delivery."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        article_filter: ArticleFilter = ArticleFilter(),
    ):
        self.rule = article_filter
        schema = "page_id bigint, title string, text string, edited_at timestamp, rev_id bigint, live boolean"
        self.pages = UpsertTable(spark, path, schema, ["page_id"])

    def start(self, articles: DataFrame) -> bool:
        """Write the articles of a dump, unless the table is already initialized."""
        return self.pages.commit(articles_to_page_states(articles), version=0)

    def merge(self, edits: DataFrame) -> bool:
        """Upsert or delete the pages whose latest edit is in ``edits``; return whether anything changed."""
        return self.pages.commit(
            self.pages.newer(edits_to_page_states(edits, self.rule), EDIT_ORDER)
        )

    def read(self) -> DataFrame:
        """Return the ``page_id``, ``title``, ``text`` and ``rev_id`` (null if never edited) of each article."""
        return (
            self.pages.read()
            .filter("live")
            .select("page_id", "title", "text", "rev_id")
        )
