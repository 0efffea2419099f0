"""Test physical plan properties that only matter at scale and are not visible in query results."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import build_dump_xml, page_xml
from tests.compare import collect_rows
from twinsift import frames
from twinsift.operators.ordering import number_rows, with_previous
from twinsift.operators.similarity import buckets, exact
from twinsift.operators.similarity.corpus import Corpus
from twinsift.operators.similarity.lsh import find_minhash_pairs
from twinsift.plans import evaluation, tuning
from twinsift.plans.search import build_latest_features, read_sample
from twinsift.queries import articles, runs
from twinsift.settings import SearchSettings
from twinsift.sources import stored_tables


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def cramped(spark):
    """Return a session with auto-broadcast disabled and AQE size thresholds of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


@pytest.fixture
def skewed(cramped):
    return cramped.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )


def max_partition_share(df) -> float:
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_join_group_aggregates_splits_skewed_partition(skewed):
    joined_df = frames.join_group_aggregates(
        skewed, skewed.groupBy("key").count(), "key"
    )
    assert "skew=true" in executed_plan(joined_df)


def test_with_previous_distributes_hot_key_across_partitions(skewed):
    lagged_df = with_previous(skewed, ["key"], ["id"], ["id"])
    assert collect_rows(
        lagged_df.filter("key = -1").groupBy(F.expr("id - previous_id")).count()
    ) == [(3, 29_999)]
    assert max_partition_share(lagged_df) < 0.1


def test_number_rows_distributes_rows_across_partitions(skewed):
    numbered_df = number_rows(skewed, [F.desc("id")], "place")
    assert numbered_df.filter("place != 89999 - id").isEmpty()
    assert max_partition_share(numbered_df) < 0.1


@pytest.mark.parametrize(
    ("n_keys", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_key_limit(
    cramped, skewed, monkeypatch, n_keys, join
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 10)
    keys_df = frames.broadcast_if_small(
        cramped.range(100).selectExpr(f"id % {n_keys} AS key"), 100
    )
    assert join in executed_plan(skewed.join(keys_df, "key", "left_semi"))


def test_filter_by_keys_prefilters_rows_before_shuffle_join(cramped, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(frames, "FILTER_WORDS", 100)
    matched_df = frames.filter_by_keys(
        cramped.range(90_000), cramped.range(-450, 450, 9), 100
    )
    assert re.search(
        r"(?s)SortMergeJoin .*?Exchange hashpartitioning.*?BroadcastHashJoin",
        executed_plan(matched_df),
    )
    assert sorted(collect_rows(matched_df)) == [(key,) for key in range(0, 450, 9)]


def test_article_scan_uses_predicate_pushdown_and_column_pruning(cramped, data_dir):
    plan = (
        articles.article_tokens(cramped, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualNullSafe(ns,0)" in plan
    assert (
        "ReadSchema: struct<id:bigint,ns:int,revision:array<struct<text:string>>>"
        in plan
    )


def test_top_pairs_query_applies_partial_limit_before_shuffle(cramped, data_dir):
    assert (
        "100, Partial"
        in runs.pair_run_top100(cramped, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_pages_are_parsed_and_tokenized_once(cramped, tmp_path):
    (tmp_path / "dump.xml").write_bytes(build_dump_xml(page_xml(1, "word " * 20)))
    plan = executed_plan(
        build_latest_features(
            read_sample(cramped, str(tmp_path), SearchSettings()), SearchSettings()
        )
    )
    assert (
        plan.count("from_xml"),
        plan.count("regexp_extract_all"),
        plan.count("Python"),
    ) == (1, 1, 0)
    assert plan.count("MapInArrow") == 1


@pytest.fixture
def mostly_unrelated(cramped):
    """Return a corpus of 2000 sets in which only the first 20 form near-duplicate pairs."""
    start_expr = "if(id < 20, id div 2, id) * 100"
    elements_expr = f"sequence({start_expr}, {start_expr} + 40 + id % 2) AS elements"
    return Corpus.of(cramped.range(2000).selectExpr("id", elements_expr), "id")


def test_elements_are_shuffled_once_and_only_for_candidate_sets(mostly_unrelated):
    with patch.object(buckets, "_with_sets", wraps=buckets._with_sets) as with_sets_spy:
        plan = executed_plan(find_minhash_pairs(mostly_unrelated))
    assert with_sets_spy.call_args.args[1].count() == 20
    assert re.search("BroadcastHashJoin .* LeftSemi", plan) and re.search(
        r"ReusedExchange \[handle_b", plan
    )


def test_sketches_are_shuffled_only_for_shared_keys_with_many_cells(
    mostly_unrelated, monkeypatch
):
    monkeypatch.setattr(buckets, "KEYS_PER_CELL", 4000)
    with patch.object(buckets, "_route", wraps=buckets._route) as route_spy:
        assert find_minhash_pairs(mostly_unrelated).count() == 10
    assert route_spy.call_args.args[0].count() == 20


def test_near_duplicates_sharing_many_bands_are_compared_in_one_bucket(
    mostly_unrelated, monkeypatch
):
    monkeypatch.setattr(buckets, "KEYS_PER_CELL", 4000)
    with patch.object(buckets, "_screened", wraps=buckets._screened) as screened_spy:
        assert find_minhash_pairs(mostly_unrelated).count() == 10
    assert screened_spy.call_args.args[0].count() == 20


def test_set_is_shuffled_once_per_candidate_bundle(spark):
    corpus = Corpus.of(
        spark.range(500).selectExpr(
            "id", "array_append(sequence(-30L, -1L), id) AS elements"
        ),
        "id",
    )
    with patch.object(buckets, "_with_side", wraps=buckets._with_side) as with_side_spy:
        assert exact.exact_pairs(corpus).count() == 500 * 499 // 2
    assert sum(call.args[0].count() for call in with_side_spy.call_args_list) < 500 * 10


def test_deduplication_shuffles_only_duplicate_sets(spark):
    df = spark.range(12_000).selectExpr("id", "array(greatest(id, 2)) AS elements")
    with patch.object(
        type(df), "groupBy", autospec=True, side_effect=type(df).groupBy
    ) as group_by_spy:
        sets_df = Corpus.of(df, "id").sets
    assert group_by_spy.call_args.args[0].count() == 3
    expected = [(0, 3, 2)] + [(key, 1, key) for key in range(3, 12_000)]
    assert (
        sorted(collect_rows(sets_df.selectExpr("first_id", "copies", "elements[0]")))
        == expected
    )


def test_sampling_shuffles_only_pages_with_multiple_versions(spark):
    versions_df = spark.createDataFrame(
        [(1, "a", 1), (2, "b", 2), (2, "c", 3)],
        "page_id long, text string, rev_id long",
    )
    with patch.object(
        evaluation, "newest_versions", wraps=evaluation.newest_versions
    ) as newest_versions_spy:
        sample_df, n_docs = evaluation.draw_sample(versions_df, SearchSettings())
    assert sorted(collect_rows(sample_df)) == [(1, "a"), (2, "c")] and n_docs == 2
    assert collect_rows(newest_versions_spy.call_args.args[0].select("page_id")) == [
        (2,),
        (2,),
    ]


def test_trials_with_same_partition_count_repartition_texts_once(spark, tmp_path):
    (tmp_path / "dump.xml").write_bytes(build_dump_xml(page_xml(1, "some words " * 9)))
    dataframe_cls = type(spark.range(0))
    grid = tuning.build_settings_grid(num_hash_tables=(1, 2), num_partitions=(3,))
    with patch.object(
        dataframe_cls,
        "repartition",
        autospec=True,
        side_effect=dataframe_cls.repartition,
    ) as repartition_spy:
        assert tuning.tune_search(spark, str(tmp_path), grid, (1.0,), 0.9).count() == 2
    assert [
        call.args[1:]
        for call in repartition_spy.call_args_list
        if "text" in call.args[0].columns
    ] == [(3,)]


def test_composite_keys_keep_sketch_replication_low(cramped, monkeypatch):
    monkeypatch.setattr(buckets, "KEYS_PER_CELL", 400)
    monkeypatch.setattr(exact, "KEY_LENGTHS", [3])
    corpus = Corpus.of(
        cramped.range(60).selectExpr("id", "sequence(id * 9, id * 9 + 39) AS elements"),
        "id",
    )
    with patch.object(buckets, "_screened", wraps=buckets._screened) as screened_spy:
        assert exact.exact_pairs(corpus, 0.5).count() == 59
    assert screened_spy.call_args.args[0].count() < 60 * 25


def test_large_sets_are_routed_to_fewer_cells(cramped, monkeypatch):
    n_cores = cramped.sparkContext.defaultParallelism
    monkeypatch.setattr(buckets, "KEYS_PER_CELL", 40 * 300 // (6 * n_cores))
    corpus = Corpus.of(
        cramped.range(40).selectExpr(
            "id", "sequence(id * 150, id * 150 + 599) AS elements"
        ),
        "id",
    )
    with patch.object(buckets, "_route", wraps=buckets._route) as route_spy:
        assert exact.exact_pairs(corpus, 0.5).count() == 39
    assert route_spy.call_args.args[1] <= 3 * n_cores


def test_lookup_prunes_partitions_by_hash_bucket(cramped, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "ROWS_PER_BUCKET", 100)
    table = stored_tables.AppendTable(cramped, str(tmp_path), "id long")
    table.commit(cramped.range(2000))
    matched_df = table.lookup(cramped.range(7, 9), 2)
    assert re.search(
        r"PartitionFilters: \[hash_bucket#\d+ IN \(\d+,\d+\)\]",
        executed_plan(matched_df),
    )
    assert (
        sorted(collect_rows(matched_df)) == [(7,), (8,)]
        and table.read().count() == 2000
    )
