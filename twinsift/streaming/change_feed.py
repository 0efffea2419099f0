"""Streaming jobs that maintain feature, hourly count and revert tables from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.frames import (
    broadcast_if_small,
    get_latest_per_key,
    join_group_aggregates,
)
from twinsift.functions.sets import fingerprint
from twinsift.operators.articles import is_article_edit
from twinsift.operators.edits import EDIT_ORDER, find_reverts, number_versions, versions
from twinsift.operators.features import featurize
from twinsift.plans.article_tables import edits_to_page_states
from twinsift.runtime import run_concurrently, materialize_and_count, materialize
from twinsift.settings import ArticleFilter, SearchSettings
from twinsift.sources.stored_tables import AppendTable, UpsertTable
from twinsift.streaming.job import EDIT_SCHEMA, StreamJob


class FeatureStream(StreamJob):
    """Maintains features for the latest edit of each page that still qualifies as an article."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: SearchSettings = SearchSettings(),
    ):
        super().__init__(spark, folder)
        self.settings = settings
        schema = "page_id bigint, title string, elements array<int>, edited_at timestamp, rev_id bigint, live boolean"
        self.features = UpsertTable(spark, f"{folder}/features", schema, ["page_id"])

    def process(self, batch: DataFrame, version: int) -> None:
        latest_states = self.features.newer(
            edits_to_page_states(batch, self.settings.article_rule), EDIT_ORDER, version
        )
        self.features.commit(
            featurize(
                latest_states,
                self.settings.num_features,
                self.settings.min_token_length,
            ),
            version,
        )

    def result(self) -> DataFrame:
        live_articles = self.features.read().filter("live")
        return live_articles.selectExpr(
            "page_id", "rev_id", "title", "elements AS feature_indices"
        )


class HourlyEditCountStream(StreamJob):
    """Counts edits per UTC hour. Edits arriving more than ``late_hours`` late are counted and stored separately."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        article_filter: ArticleFilter = ArticleFilter(),
        late_hours: int = 24,
    ):
        super().__init__(spark, folder)
        self.rule = article_filter
        self.late_hours = late_hours
        schema = "rev_id bigint, page_id bigint, hour_start timestamp, late boolean, qualifies boolean"
        self.seen = AppendTable(spark, f"{folder}/seen", schema)
        self.late_edits = AppendTable(spark, f"{folder}/late_edits", EDIT_SCHEMA)
        schema = "hour_start timestamp, n_edits bigint, n_qualifying bigint, n_pages bigint, n_late bigint"
        self.counts = UpsertTable(spark, f"{folder}/counts", schema, ["hour_start"])

    def process(self, batch: DataFrame, version: int) -> None:
        flagged_edits = batch.withColumn(
            "qualifies", is_article_edit(self.rule)
        ).selectExpr(
            "rev_id",
            "page_id",
            "timestamp_seconds(unix_seconds(edited_at) - pmod(unix_seconds(edited_at), 3600)) AS hour_start",
            f"unix_micros(received_at) - unix_micros(edited_at) > {self.late_hours} * 3600000000 AS late",
            "qualifies",
            f"if(late, struct({', '.join(self.late_edits.columns)}), NULL) AS late_edit",
        )
        new_edits, n_new_edits = materialize_and_count(
            self.seen.unseen(flagged_edits, ["rev_id"], version)
        )
        affected_hour_edits = self.seen.lookup(
            new_edits.select("hour_start"), n_new_edits, version
        ).unionByName(new_edits.drop("late_edit"))
        hourly_counts = affected_hour_edits.groupBy("hour_start").agg(
            F.expr("count_if(NOT late) AS n_edits"),
            F.expr("count_if(qualifies AND NOT late) AS n_qualifying"),
            F.expr("count(DISTINCT if(late, NULL, page_id)) AS n_pages"),
            F.expr("count_if(late) AS n_late"),
        )
        run_concurrently(
            self.spark,
            lambda: self.seen.commit(new_edits, version),
            lambda: self.late_edits.commit(
                new_edits.filter("late").select("late_edit.*"), version
            ),
            lambda: self.counts.commit(hourly_counts, version),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class RevertStream(StreamJob):
    """Detects edits that revert a page to an earlier token set.

    Each batch recomputes a page's history only from its earliest new edit onward, so a late-arriving edit corrects
    the reverts that follow it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "page_id bigint, edited_at timestamp, rev_id bigint, set_id binary, version_no bigint"
        self.versions = UpsertTable(
            spark, f"{folder}/versions", schema, ["page_id", *EDIT_ORDER]
        )
        schema = (
            "rev_id bigint, page_id bigint, restored_rev_id bigint, n_undone bigint"
        )
        self.reverts = UpsertTable(
            spark, f"{folder}/reverts", schema, ["rev_id", "page_id"]
        )

    def process(self, batch: DataFrame, version: int) -> None:
        incoming_versions = (
            versions(batch)
            .withColumn("set_id", fingerprint("elements"))
            .drop("elements")
        )
        new_versions, n_new_versions = materialize_and_count(
            self.versions.unseen(incoming_versions, ["page_id", "rev_id"], version)
        )
        if not n_new_versions:
            return
        sort_key = F.struct(*EDIT_ORDER)
        earliest_new_edits, n_pages = materialize_and_count(
            new_versions.groupBy("page_id").agg(F.min(sort_key).alias("start"))
        )
        history = self.versions.ever(
            earliest_new_edits.select("page_id"), n_pages, version
        ).select(self.versions.columns)
        history = history.join(
            broadcast_if_small(earliest_new_edits, n_pages), "page_id"
        )
        earlier_versions = history.filter(sort_key < F.col("start"))
        later_versions = history.filter(sort_key > F.col("start"))

        # A page version's version_no never decreases, so its maximum stored value is the current one.
        version_offsets = earlier_versions.groupBy("page_id").agg(
            F.expr("max(version_no) + 1 AS n_earlier")
        )
        renumbered = number_versions(
            later_versions.select(new_versions.columns).distinct().union(new_versions)
        )
        renumbered = join_group_aggregates(
            renumbered, version_offsets, "page_id", "left"
        )
        renumbered, n_renumbered = materialize_and_count(
            renumbered.selectExpr(
                *new_versions.columns, "version_no + nvl(n_earlier, 0) AS version_no"
            )
        )
        join_keys = ["page_id", "set_id"]
        revert_targets = earlier_versions.join(
            broadcast_if_small(renumbered.select(join_keys), n_renumbered),
            join_keys,
            "left_semi",
        )
        revert_targets = get_latest_per_key(
            revert_targets.drop("start"), join_keys, ["version_no"]
        )
        reverts = find_reverts(materialize(revert_targets.unionByName(renumbered)))
        existing_reverts = self.reverts.lookup(
            renumbered.select("rev_id"), n_renumbered, version
        )
        run_concurrently(
            self.spark,
            lambda: self.versions.commit(renumbered, version),
            lambda: self.reverts.replace(existing_reverts, reverts, version),
        )

    def result(self) -> DataFrame:
        return self.reverts.read()
