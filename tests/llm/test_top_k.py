"""Tests for histogram-based top-k selection, checked against a full sort of all scores."""

import math
import random

import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import with_conflicting_columns
from twinsift.llm.top_k import (
    MAX_BROADCAST_BYTES,
    MAX_SCORE,
    _meetings,
    quantize_vector,
    top_k,
)

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_matches = sorted(
            (-max(-MAX_SCORE, min(MAX_SCORE, score)), vec_id)
            for score, vec_id in scores
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        )


def search(spark, queries, candidates, k, **options):
    dfs = (
        with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA), "score")
        for rows in (queries, candidates)
    )
    return top_k(*dfs, k, **options)


@pytest.mark.parametrize(
    "plan", [{}, {"n_bins": 8, "block_components": 40}], ids=["default", "tiny blocks"]
)
def test_handles_ties_and_duplicate_vectors(spark, plan):
    rng = random.Random(1)
    rows = [
        (n, [3, 3, 3, 3] if n % 3 == 0 else rng.choices(range(-4, 5), k=4))
        for n in range(-100, 200)
    ]
    assert_same_rows(
        search(spark, rows[::7], rows, 5, **plan), brute_force_top_k(rows[::7], rows, 5)
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [(MAX_BROADCAST_BYTES, "BroadcastHashJoin"), (100, "SortMergeJoin")],
)
def test_broadcasts_only_small_query_batches(spark, monkeypatch, limit, join):
    def capture_plan(*args):
        joined_df = _meetings(*args)
        plans.append(joined_df._jdf.queryExecution().executedPlan().toString())
        return joined_df

    plans = []
    rows = [(n, [n % 5 - 2, n % 3]) for n in range(30)]
    monkeypatch.setattr("twinsift.llm.top_k._meetings", capture_plan)
    monkeypatch.setattr("twinsift.llm.top_k.MAX_BROADCAST_BYTES", limit)
    assert_same_rows(
        search(spark, rows[::3], rows, 4, block_components=20),
        brute_force_top_k(rows[::3], rows, 4),
    )
    assert plans and all(join in plan for plan in plans)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, []),
        (2, [0, 0]),
        (3, [5]),
        (4, [-2, 1, 9]),
        (5, [2**40 + 1, 2**20 + 1]),
        (6, [-(2**63), 2**40 + 3]),
    ]
    rows = [
        *valid_rows,
        valid_rows[2],
        (3, [4]),
        (None, [1]),
        (7, None),
        (8, [1, None]),
    ]
    assert_same_rows(
        search(spark, rows, rows, 9), brute_force_top_k(valid_rows, valid_rows, 9)
    )


@pytest.mark.parametrize(
    ("queries", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_for_empty_input_or_self_match(spark, queries, candidates):
    assert search(spark, queries, candidates, 5).isEmpty()


def test_quantize_vector(spark):
    cases = [([0.5, -0.001, 1e30], [128, -1, MAX_SCORE]), ([], [])]
    cases += [(vector, None) for vector in (None, [1.0, None], [math.nan], [-math.inf])]
    df = spark.createDataFrame(
        [(n, case[0]) for n, case in enumerate(cases)], "n int, embedding array<float>"
    )
    assert_same_rows(
        df.select("n", quantize_vector("embedding")),
        [(n, case[1]) for n, case in enumerate(cases)],
    )
