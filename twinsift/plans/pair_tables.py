"""Persistent pair tables: a site's current near-duplicate pairs, and pair history across runs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.text import token_codes
from twinsift.operators.edits import EDIT_ORDER
from twinsift.operators.graph.links import build_links
from twinsift.operators.similarity.corpus import (
    Corpus,
    Members,
    expand_set_pairs,
    expand_across,
    with_set_id,
)
from twinsift.operators.similarity.exact import find_exact_matches, exact_pairs
from twinsift.plans.article_tables import articles_to_page_states, edits_to_page_states
from twinsift.runtime import run_concurrently, materialize_and_count
from twinsift.settings import MAX_DISTANCE, ArticleFilter
from twinsift.sources.stored_tables import AppendTable, UpsertTable


class PairTable(UpsertTable):
    """Table of page pairs and their Jaccard distance, with the smaller page ID first."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "page_id_a bigint, page_id_b bigint, jaccard_dist double"
        super().__init__(spark, path, schema, ["page_id_a", "page_id_b"])

    def renew(
        self,
        changed: Corpus,
        matches: DataFrame,
        all_members: Members,
        version: int | None = None,
    ) -> bool:
        """Replace all pairs of the ``changed`` pages, given their set-level ``matches`` against ``all_members``."""
        page_pairs = expand_across(matches, changed.members(), all_members).select(
            self.columns
        )
        new_pairs = build_links(page_pairs).toDF(*self.columns)
        changed_ids = changed.items.select("page_id")
        old_pairs_a, old_pairs_b = (
            self.lookup(changed_ids.toDF(key), changed.n_items, version)
            for key in self.keys
        )
        return self.replace(
            old_pairs_a.union(old_pairs_b).distinct(), new_pairs, version
        )


class LivePairTable:
    """Incrementally maintained table of a site's near-duplicate pairs, found by exact search.

    A refresh searches only for pages whose token set changed. It scans the stored sets, which are already
    deduplicated, and shuffles only those that share a join key with a changed set.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        max_distance: float = MAX_DISTANCE,
        article_filter: ArticleFilter = ArticleFilter(),
    ):
        self.spark = spark
        self.max_distance = max_distance
        self.rule = article_filter
        self.sets = AppendTable(
            spark,
            f"{base_path}/sets",
            "set_id binary, scope int, elements array<bigint>, size int",
        )
        schema = "page_id bigint, set_id binary, edited_at timestamp, rev_id bigint"
        self.pages = UpsertTable(spark, f"{base_path}/token_sets", schema, ["page_id"])
        self.pairs = PairTable(spark, f"{base_path}/pairs")

    def _token_sets(self, states: DataFrame) -> DataFrame:
        """Compute each page's token set. A deleted page has no text, so its set is empty and matches nothing."""
        return with_set_id(
            states.select("page_id", *EDIT_ORDER, token_codes("text").alias("elements"))
        )

    def _remember(self, corpus: Corpus) -> None:
        self.sets.commit(
            self.sets.unseen(corpus.sets, ["set_id"]).withColumn(
                "size", F.size("elements")
            )
        )

    def start(self, articles: DataFrame) -> None:
        """Write the token sets and pairs of a dump's articles, unless the table is already initialized."""
        if not self.pages.next_version():
            corpus = Corpus.of(
                self._token_sets(articles_to_page_states(articles)), "page_id"
            )
            set_pairs = exact_pairs(corpus, self.max_distance, inclusive=False)
            pairs = expand_set_pairs(set_pairs, corpus.members())
            run_concurrently(
                self.spark,
                lambda: self.pairs.commit(pairs, version=0),
                lambda: self._remember(corpus),
            )
            self.pages.commit(corpus.items)

    def refresh(self, edits: DataFrame) -> bool:
        """Insert, update and delete pairs to reflect the edits; return whether any pair changed.

        Pages are committed last, so a refresh that fails before then is safe to retry.
        """
        edited, n_edited = materialize_and_count(
            self.pages.newer(
                self._token_sets(edits_to_page_states(edits, self.rule)), EDIT_ORDER
            )
        )
        if not n_edited:
            return False
        previous_states = self.pages.lookup(edited.select("page_id"), n_edited)
        changed = Corpus.of(
            edited.join(previous_states, ["page_id", "set_id"], "left_anti"), "page_id"
        )
        self._remember(changed)
        n_sets, n_elements = self.sets.read().agg(F.count("*"), F.sum("size")).first()
        stored_corpus = replace(
            changed,
            sets=self.sets.read().drop("size"),
            n_sets=n_sets,
            n_elements=n_elements or 0,
        )
        matches = find_exact_matches(
            changed, stored_corpus, self.max_distance, inclusive=False
        )
        matches, n_matches = materialize_and_count(
            matches.select("set_id_a", "set_id_b", "jaccard_dist")
        )
        candidates = self.pages.having(
            matches.selectExpr("set_id_b AS set_id"), n_matches
        )
        candidates = candidates.join(edited, "page_id", "left_anti").union(
            edited.select(self.pages.columns)
        )
        pairs_changed = self.pairs.renew(
            changed, matches, Members.of(candidates.select("set_id", "page_id"))
        )
        self.pages.commit(edited)
        return pairs_changed

    def changes_since(self, version: int) -> DataFrame:
        """Compare the pairs before ``version`` with the current pairs, returning both distances and a ``status``."""
        old = self.pairs.read(before=version).withColumnRenamed(
            "jaccard_dist", "old_dist"
        )
        new = self.pairs.read().withColumnRenamed("jaccard_dist", "new_dist")
        status = """CASE WHEN old_dist IS NULL THEN 'added' WHEN new_dist IS NULL THEN 'removed'
                         WHEN old_dist = new_dist THEN 'same' ELSE 'changed' END"""
        return old.join(new, self.pairs.keys, "full").withColumn(
            "status", F.expr(status)
        )


class PairHistory:
    """Track when each pair was first and last seen. Runs may be merged out of order, in parts, or more than once.

    ``sightings`` records which runs have already been counted for each pair.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        run_type = "struct<started_at: timestamp, run_id: bigint, closeness: double>"
        history_schema = (
            f"low bigint, high bigint, first {run_type}, last {run_type}, n_runs bigint"
        )
        sightings_schema = (
            "low bigint, high bigint, run_id bigint, started_at timestamp, dist double"
        )
        unmatched_schema = "run_id bigint, page_id_a bigint, title_a string, page_id_b bigint, title_b string, jaccard_dist double"
        self.history = UpsertTable(
            spark, f"{base_path}/history", history_schema, ["low", "high"]
        )
        self.sightings = AppendTable(spark, f"{base_path}/sightings", sightings_schema)
        self.unknown_runs = AppendTable(
            spark, f"{base_path}/unknown_runs", unmatched_schema
        )

    def merge(self, pairs: DataFrame, runs: DataFrame) -> bool:
        """Merge a batch of pairs, quarantining those from unlogged runs; return whether the history changed."""
        return run_concurrently(
            self.spark,
            lambda: self._merge_known(pairs, runs),
            lambda: self._set_aside(pairs, runs),
        )[0]

    def _set_aside(self, pairs: DataFrame, runs: DataFrame) -> None:
        unmatched, n_unmatched = materialize_and_count(
            pairs.join(runs, "run_id", "left_anti").select(self.unknown_runs.columns)
        )
        if n_unmatched:
            self.unknown_runs.commit(
                unmatched.exceptAll(
                    self.unknown_runs.lookup(unmatched.select("run_id"), n_unmatched)
                )
            )

    def _merge_known(self, pairs: DataFrame, runs: DataFrame) -> bool:
        """Reaggregate the affected pairs. ``sightings`` is committed last, so a failed merge is safe to retry."""
        incoming, n_incoming = materialize_and_count(
            build_links(pairs, "run_id")
            .join(runs, "run_id")
            .select(self.sightings.columns)
        )
        existing = self.sightings.lookup(incoming.select("low", "high"), n_incoming)
        new_records, n_new = materialize_and_count(incoming.subtract(existing))
        if not n_new:
            return False
        run = F.expr("struct(started_at, run_id, -dist AS closeness)")
        aggregated = (
            new_records.withColumn("fresh", F.lit(True))
            .unionByName(existing, allowMissingColumns=True)
            .groupBy("low", "high")
            .agg(
                F.min(run).alias("first"),
                F.max(run).alias("last"),
                F.count_distinct("run_id").alias("n_runs"),
                F.max("fresh").alias("fresh"),
            )
        )
        self.history.commit(aggregated.filter("fresh"))
        return self.sightings.commit(new_records)

    def read(self) -> DataFrame:
        """Return each pair's first and last run, run count, and minimum distance in the last run."""
        return self.history.read().selectExpr(
            "low AS page_id_a",
            "high AS page_id_b",
            "first.run_id AS first_run_id",
            "last.run_id AS last_run_id",
            "n_runs",
            "abs(last.closeness) AS last_dist",
        )
