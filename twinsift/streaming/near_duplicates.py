"""Streaming near-duplicate detection for dump files, edits against a dump, and newly created pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.text import token_codes
from twinsift.operators.articles import is_article_edit
from twinsift.operators.features import featurize
from twinsift.operators.similarity.corpus import (
    Corpus,
    Members,
    expand_across,
    order_pair_sides,
)
from twinsift.operators.similarity.lsh import find_minhash_matches
from twinsift.plans.pair_tables import PairTable
from twinsift.plans.search import extract_article_versions, take_sample
from twinsift.runtime import run_concurrently, measured
from twinsift.settings import SearchSettings
from twinsift.sources.dumps import naming_bad_files, read_listed_files
from twinsift.sources.stored_tables import AppendTable, UpsertTable
from twinsift.streaming.index import StoredIndex
from twinsift.streaming.job import StreamJob

_MICROS_PER_HOUR = 3_600_000_000


def _token_codes_column(settings: SearchSettings) -> Column:
    return token_codes("text", settings.min_token_length).alias("elements")


class DumpPairStream(StreamJob):
    """Finds near-duplicate pairs in a stream of parsed pages. A newer article revision invalidates its old pairs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: SearchSettings = SearchSettings(),
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.index = StoredIndex(spark, f"{folder}/index", "int", settings)
        self.pages = UpsertTable(
            spark,
            f"{folder}/pages",
            "page_id bigint, set_id binary, rev_id bigint",
            ["page_id"],
        )
        self.pairs = PairTable(spark, f"{folder}/pairs")

    def process(self, batch_df: DataFrame, version: int) -> None:
        articles_df = take_sample(
            extract_article_versions(batch_df, self.settings.article_rule).drop(
                "title"
            ),
            self.settings,
        )
        features_df = featurize(
            articles_df, self.settings.num_features, self.settings.min_token_length
        )
        changed_corpus = Corpus.of(
            self.pages.newer(features_df, ["rev_id"], version), "page_id"
        )
        if changed_corpus.n_items:
            run_concurrently(
                self.spark,
                lambda: self.pages.commit(changed_corpus.items, version),
                lambda: self.index.add(changed_corpus, version),
            )
            set_matches_df, n_matches = self.index.search(changed_corpus)
            matched_pages_df = self.pages.having(
                set_matches_df.selectExpr("set_id_b AS set_id"), n_matches
            )
            self.pairs.renew(
                changed_corpus,
                set_matches_df,
                Members.of(matched_pages_df.select("set_id", "page_id")),
                version,
            )

    def result(self) -> DataFrame:
        return self.pairs.read()


class DumpFileStream(DumpPairStream):
    """Finds near-duplicate pairs in the files listed by :func:`twinsift.sources.dumps.stream_dump_files`.

    Each micro-batch validates and reads its files the same way as the batch job. An unreadable file fails the
    stream with an error naming the file, before anything is committed. Once the file is downloaded again, the
    stream resumes from that micro-batch.
    """

    def process(self, batch_df: DataFrame, version: int) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            with naming_bad_files():
                super().process(read_listed_files(self.spark, paths), version)


class EditMatchStream(StreamJob):
    """Flags edits whose text is a near-duplicate of another article in the latest dump."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: SearchSettings = SearchSettings(),
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.index = StoredIndex(spark, f"{folder}/index", "bigint", settings)
        self.articles = AppendTable(
            spark, f"{folder}/articles", "set_id binary, page_id bigint"
        )
        schema = (
            "rev_id bigint, page_id bigint, matched_page_id bigint, jaccard_dist double"
        )
        self.matches = AppendTable(spark, f"{folder}/matches", schema)

    def index_articles(self, articles_df: DataFrame) -> None:
        """Index the dump's articles, unless a previous run already indexed them."""
        if not self.articles.next_version():
            corpus = Corpus.of(
                articles_df.select("page_id", _token_codes_column(self.settings)),
                "page_id",
            )
            self.index.add(corpus, version=0)
            self.articles.commit(corpus.items)

    def process(self, batch_df: DataFrame, version: int) -> None:
        article_edits_df = batch_df.filter(is_article_edit(self.settings.article_rule))
        tokenized_df = article_edits_df.select(
            "rev_id", "page_id", _token_codes_column(self.settings)
        )
        edit_corpus = Corpus.of(
            self.matches.unseen(tokenized_df, ["rev_id"], version), "rev_id"
        )
        if edit_corpus.n_sets:
            set_matches_df, n_matches = self.index.search(edit_corpus)
            article_members = Members.of(
                self.articles.lookup(
                    set_matches_df.selectExpr("set_id_b AS set_id"), n_matches
                )
            )
            matches_df = expand_across(
                set_matches_df, edit_corpus.members("page_id"), article_members
            ).filter("page_id_a != page_id_b")
            matches_df = matches_df.select(
                "rev_id_a", "page_id_a", "page_id_b", "jaccard_dist"
            )
            self.matches.commit(matches_df.toDF(*self.matches.columns), version)

    def result(self) -> DataFrame:
        return self.matches.read()


class NewPagePairStream(StreamJob):
    """Finds pairs of near-duplicate articles created within ``hours`` of each other.

    Event time is bucketed into tumbling windows of twice that duration, so all matches for a page fall within two
    windows. Each window is a search scope, and a micro-batch reads back only the range of windows it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: SearchSettings = SearchSettings(),
        hours: int = 24,
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.span = hours * _MICROS_PER_HOUR
        schema = "rev_id bigint, page_id bigint, at bigint, scope bigint, elements array<bigint>"
        self.created = AppendTable(spark, f"{folder}/created", schema)
        schema = "rev_id_a bigint, rev_id_b bigint, page_id_a bigint, page_id_b bigint, jaccard_dist double"
        self.pairs = AppendTable(spark, f"{folder}/pairs", schema)

    def _period(self, micros_expr: str) -> str:
        return f"(({micros_expr}) - pmod({micros_expr}, {2 * self.span})) div {2 * self.span}"

    def process(self, batch_df: DataFrame, version: int) -> None:
        create_events_df = batch_df.filter(
            (F.col("change_kind") == "create")
            & is_article_edit(self.settings.article_rule)
        )
        created_at = F.unix_micros("edited_at").alias("at")
        tokenized_df = create_events_df.select(
            "rev_id", "page_id", created_at, _token_codes_column(self.settings)
        )
        unseen_df = self.created.unseen(
            tokenized_df.withColumn("scope", F.expr(self._period("at"))),
            ["rev_id"],
            version,
        )
        new_pages_df, batch_stats = measured(
            unseen_df, n_rows=F.count("*"), first=F.min("scope"), last=F.max("scope")
        )
        if not batch_stats["n_rows"]:
            return
        first_window_expr = self._period(f"at - {self.span}")
        query_df = new_pages_df.withColumn(
            "scope",
            F.expr(f"explode(array({first_window_expr}, {first_window_expr} + 1))"),
        )
        scope_filter = F.col("scope").between(
            batch_stats["first"] - 1, batch_stats["last"] + 1
        )
        existing_pages_df = self.created.read(before=version).filter(scope_filter)
        query_corpus, candidate_corpus, _ = run_concurrently(
            self.spark,
            lambda: Corpus.of(query_df, "rev_id"),
            lambda: Corpus.of(existing_pages_df.unionByName(new_pages_df), "rev_id"),
            lambda: self.created.commit(new_pages_df, version),
        )
        set_matches_df = find_minhash_matches(
            query_corpus, candidate_corpus, self.settings
        )
        pairs_df = expand_across(
            set_matches_df,
            query_corpus.members("page_id", "at"),
            candidate_corpus.members("page_id", "at"),
        )
        valid_pairs_df = pairs_df.filter(
            f"page_id_a != page_id_b AND abs(at_a - at_b) <= {self.span}"
        )
        self.pairs.commit(
            order_pair_sides(valid_pairs_df, ["rev_id", "page_id"])
            .select(self.pairs.columns)
            .distinct(),
            version,
        )

    def result(self) -> DataFrame:
        return self.pairs.read()
