"""Test stored tables and their jobs for idempotency, out-of-order input and failure recovery."""

import random
from datetime import UTC, datetime
from unittest.mock import patch

import pytest

from tests.awkward_tables import build_dump_xml, numbered_tokens, page_xml
from tests.compare import assert_same_rows, collect_rows
from tests.failures import InjectedFailure, failing_commit
from twinsift.operators.similarity import buckets
from twinsift.plans.article_tables import DumpArticleTable, LiveArticleTable
from twinsift.plans.pair_tables import LivePairTable, PairHistory
from twinsift.sources import stored_tables
from twinsift.sources.stored_tables import DELETED_COLUMN, AppendTable, UpsertTable
from twinsift.streaming.job import EDIT_SCHEMA

TEXT = numbered_tokens("one", 0, 10)
OTHER_TEXT = numbered_tokens("two", 0, 10)


def edits(spark, *changes):
    """Build a change feed DataFrame from ``(day, page_id, change_kind, text)`` tuples."""
    timestamps = {day: datetime(2024, 1, day, tzinfo=UTC) for day, *_ in changes}
    rows = [
        (
            day * 100 + page_id,
            page_id,
            change_kind,
            0,
            None,
            None,
            timestamps[day],
            timestamps[day],
            text,
        )
        for day, page_id, change_kind, text in changes
    ]
    return spark.createDataFrame(rows, EDIT_SCHEMA)


def articles(spark, *texts):
    return spark.createDataFrame(
        [(page_id, "Title", text) for page_id, text in enumerate(texts)],
        "page_id long, title string, text string",
    )


@pytest.mark.parametrize("rows_per_bucket", [1000, 3])
def test_upserts_and_compaction_match_reference_dict(
    spark, tmp_path, monkeypatch, rows_per_bucket
):
    monkeypatch.setattr(stored_tables, "ROWS_PER_BUCKET", rows_per_bucket)
    monkeypatch.setattr(stored_tables, "MAX_FOLDERS", 3)
    table = UpsertTable(spark, str(tmp_path), "key long, value long", ["key"])
    rng = random.Random(1)
    snapshots = [{}]
    for _ in range(8):
        batch = [
            (key, rng.choice((None, 1, 2)), rng.random() < 0.3)
            for key in rng.sample(range(9), 4)
        ]
        assert table.commit(
            spark.createDataFrame(
                batch, f"key long, value long, {DELETED_COLUMN} boolean"
            )
        )
        snapshots.append(
            snapshots[-1] | {key: (value, deleted) for key, value, deleted in batch}
        )
    for version, snapshot in enumerate(snapshots):
        expected = [
            (key, value) for key, (value, deleted) in snapshot.items() if not deleted
        ]
        assert_same_rows(table.read(before=version), expected)
        assert_same_rows(
            table.lookup(spark.range(4).toDF("key"), 4, version),
            [row for row in expected if row[0] < 4],
        )
    assert_same_rows(
        table.having(spark.range(1, 2).toDF("value"), 1),
        [row for row in expected if row[1] == 1],
    )


def test_compaction_does_not_rewrite_large_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_FOLDERS", 3)
    table = UpsertTable(spark, str(tmp_path), "id long, value long", ["id"])
    table.commit(spark.range(20_000).selectExpr("id", "xxhash64(id) AS value"))
    base_files = set(table.read().inputFiles())
    for key in range(5):
        table.commit(
            spark.range(key, key + 1, numPartitions=1).selectExpr(
                "id", "0 AS value", f"true AS {DELETED_COLUMN}"
            )
        )
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) < len(base_files) + 3
    )
    assert table.read().count() == 19_995


def test_replayed_empty_and_failed_commits_leave_table_unchanged(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/numbers", "id long")
    assert table.commit(spark.range(2), version=3)
    assert not table.commit(spark.range(5), version=3)
    assert not table.commit(spark.range(0))
    with failing_commit("numbers"), pytest.raises(InjectedFailure):
        table.commit(spark.range(9))
    assert (table.next_version(), table.read().count()) == (4, 2)


def test_load_resumes_with_unprocessed_files(spark, tmp_path):
    (tmp_path / "dump").mkdir()
    for file_name, rev_id in (("a [1].xml", 2), ("b%20c.xml", 3), ("d.xml", 1)):
        (tmp_path / "dump" / file_name).write_bytes(
            build_dump_xml(
                page_xml(1, TEXT + file_name, rev_id), page_xml(10 + rev_id, TEXT)
            )
        )
    table = DumpArticleTable(spark, f"{tmp_path}/table")
    dump_dir = f"{tmp_path}/dump"
    assert table.load_step(dump_dir, max_files=1) == 1
    with failing_commit("loaded_files"), pytest.raises(InjectedFailure):
        table.load(dump_dir, files_per_step=1)
    assert [table.load_step(dump_dir), table.load_step(dump_dir)] == [2, 0]
    assert_same_rows(
        table.read().select("page_id", "text"),
        [(1, TEXT + "b%20c.xml"), (11, TEXT), (12, TEXT), (13, TEXT)],
    )


def test_late_arriving_edit_does_not_restore_deleted_article(spark, tmp_path):
    table = LiveArticleTable(spark, str(tmp_path))
    table.start(articles(spark, TEXT, TEXT))
    delete_df = edits(spark, (5, 0, "delete", None))
    assert table.merge(delete_df)
    assert not table.merge(delete_df)
    assert not table.merge(edits(spark, (4, 0, "edit", OTHER_TEXT)))
    assert collect_rows(table.read()) == [(1, "Title", TEXT, None)]


def test_failed_refresh_can_be_retried(spark, tmp_path):
    table = LivePairTable(spark, str(tmp_path))
    table.start(articles(spark, TEXT, TEXT, OTHER_TEXT))
    edits_df = edits(spark, (2, 1, "edit", OTHER_TEXT))
    with failing_commit("token_sets"), pytest.raises(InjectedFailure):
        table.refresh(edits_df)
    assert not table.refresh(edits_df)
    assert not table.refresh(edits_df)
    assert_same_rows(
        table.changes_since(1),
        [(0, 1, 0.0, None, "removed"), (1, 2, None, 0.0, "added")],
    )


def test_refresh_does_not_shuffle_unrelated_pages(spark, tmp_path, monkeypatch):
    table = LivePairTable(spark, str(tmp_path))
    table.start(
        articles(
            spark, TEXT, *(numbered_tokens(f"page{n}_", 0, 10) for n in range(300))
        )
    )
    monkeypatch.setattr(buckets, "KEYS_PER_CELL", 500)
    with patch.object(buckets, "_route", wraps=buckets._route) as route_spy:
        assert table.refresh(edits(spark, (2, 7, "edit", f"{TEXT} more")))
    assert [
        call.args[0].select("handle").distinct().count()
        for call in route_spy.call_args_list
    ] == [1, 2]


def test_history_merge_is_order_independent_and_idempotent(spark, tmp_path):
    runs_df = spark.range(3).selectExpr(
        "id AS run_id", "timestamp_seconds(-id) AS started_at"
    )
    rows = [
        (0, 2, "B", 1, "A", 0.2),
        (2, 1, "A", 2, "B", 0.0),
        (0, 1, "A", 2, "B", 0.1),
        (7, 1, "A", 2, None, 0.3),
    ]
    for scenario, ordered_rows in (
        ("forwards", rows),
        ("backwards and again", rows[::-1] + rows[2:]),
    ):
        history = PairHistory(spark, f"{tmp_path}/{scenario}")
        for row in ordered_rows:
            history.merge(
                spark.createDataFrame([row], history.unknown_runs.read().schema),
                runs_df,
            )
        assert collect_rows(history.read()) == [(1, 2, 2, 0, 2, 0.1)]
        assert collect_rows(history.unknown_runs.read()) == rows[3:]
