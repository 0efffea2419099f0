"""Tests that estimates and classifier scores stay within their stated error bounds of the ground truth."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.brute_force import jaccard_distance, load_article_texts, table, tokens
from tests.compare import collect_rows
from tests.folders import require_test_data_dir
from twinsift.operators.articles import first_contributor
from twinsift.operators.estimates import estimate_pair_counts
from twinsift.plans.classifier import train_and_score
from twinsift.queries import articles, duplicates
from twinsift.queries.inputs import read_site_articles
from twinsift.sources.tables import read_table


@cache
def all_distances(data_dir):
    """Return the number of articles with tokens and their pair counts by (symmetric difference size, union size)."""
    token_sets = list(filter(None, map(tokens, load_article_texts(data_dir).values())))
    sizes = ((len(a) + len(b), len(a & b)) for a, b in combinations(token_sets, 2))
    return len(token_sets), Counter(
        (size_sum - 2 * overlap, size_sum - overlap) for size_sum, overlap in sizes
    )


def test_vocabulary_sizes(spark, data_dir):
    shard_by_page_id = {
        page["id"]: page["shard"] for page in table(data_dir, "raw_pages")
    }
    token_sets_by_shard = defaultdict(list, {None: []})
    for page_id, text in load_article_texts(data_dir).items():
        for shard in (shard_by_page_id[page_id], None):
            token_sets_by_shard[shard].append(tokens(text))
    rows = collect_rows(articles.vocabulary_size_estimate(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(
        (shard, len(token_sets)) for shard, token_sets in token_sets_by_shard.items()
    )
    for shard, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set().union(*token_sets_by_shard[shard])), rel=0.05
        )


def test_size_quantiles(spark, data_dir):
    sizes = sorted(len(tokens(text)) for text in load_article_texts(data_dir).values())
    rows = sorted(collect_rows(articles.set_size_quantiles(spark, data_dir)))
    n_articles = len(sizes)
    assert [row[:2] for row in rows] == [
        (pct, n_articles) for pct in (1, 10, 25, 50, 75, 90, 99, 100) if sizes
    ]
    assert [size for pct, _, size in rows if pct == 100] == sizes[-1:]
    for pct, _, size in rows:
        rank_tolerance = 0.002 * n_articles + 1
        assert size in sizes
        assert (
            bisect_left(sizes, size) + 1 - rank_tolerance
            <= n_articles * pct / 100
            <= bisect_right(sizes, size) + rank_tolerance
        )


def test_pair_counts(spark, data_dir):
    n_articles, distances = all_distances(data_dir)
    rows = sorted(collect_rows(articles.pair_count_estimate(spark, data_dir)))
    assert [row[:2] for row in rows] == [(pct, n_articles) for pct in range(5, 101, 5)]
    estimates = [0, *(row[2] for row in rows), math.comb(n_articles, 2)]
    assert estimates == sorted(estimates)
    for pct, _, estimate in rows:
        n_true = sum(
            n
            for (diff_size, union_size), n in distances.items()
            if diff_size * 100 < pct * union_size
        )
        assert estimate == pytest.approx(n_true, rel=0.25, abs=n_articles / 2)


def test_candidate_shares(spark, data_dir):
    n_articles, distances = all_distances(data_dir)
    rows = sorted(collect_rows(articles.candidate_share_estimate(spark, data_dir)))
    assert [row[:2] for row in rows] == [(k, n_articles) for k in range(1, 21)]
    for k, _, estimate in rows:
        expected_candidates = sum(
            n * (1 - (diff_size / union_size) ** k)
            for (diff_size, union_size), n in distances.items()
        )
        assert estimate == (
            pytest.approx(expected_candidates / math.comb(n_articles, 2), abs=0.02)
            if n_articles > 1
            else None
        )
    assert rows == sorted(
        collect_rows(articles.candidate_share_estimate(spark, data_dir))
    )


def compute_roc_auc(positive_scores, negative_scores):
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    return u_statistic / len(positive_scores) / len(negative_scores)


def test_classifier(spark, data_dir):
    token_sets = {
        page_id: tokens(text) for page_id, text in load_article_texts(data_dir).items()
    }
    labels = {}
    for review in sorted(
        table(data_dir, "pair_reviews"),
        key=lambda review: (review["reviewed_at"], review["review_id"]),
    ):
        a, b = sorted((review["page_id_a"], review["page_id_b"]))
        if (
            a != b
            and a in token_sets
            and b in token_sets
            and review["is_duplicate"] is not None
        ):
            labels[a, b] = (review["is_duplicate"], review["review_id"] % 5 == 0)
    rows = sorted(collect_rows(duplicates.duplicate_pair_classifier(spark, data_dir)))
    assert [row[:4] for row in rows] == sorted(
        pair + label for pair, label in labels.items()
    )
    assert all(0 <= row[4] <= 1 for row in rows)


def test_classifier_outperforms_jaccard_baseline_on_held_out_pairs(spark, tmp_path):
    data_dir = require_test_data_dir("sf0.1")
    reviews = read_table(spark, data_dir, "pair_reviews")
    pages = read_site_articles(spark, data_dir, first_contributor())
    rows = sorted(
        collect_rows(
            train_and_score(
                reviews, pages, f"{tmp_path}/model", f"{tmp_path}/scores.json"
            )
        )
    )
    token_sets = {
        page_id: tokens(text) for page_id, text in load_article_texts(data_dir).items()
    }
    held_out_by_class = [
        [row for row in rows if row[2:4] == (label, True)] for label in (True, False)
    ]
    model_auc = compute_roc_auc(
        *([row[4] for row in held_out] for held_out in held_out_by_class)
    )
    baseline_auc = compute_roc_auc(
        *(
            [
                -jaccard_distance(token_sets[row[0]], token_sets[row[1]])
                for row in held_out
            ]
            for held_out in held_out_by_class
        )
    )
    assert min(map(len, held_out_by_class)) >= 100 and model_auc > baseline_auc
    metrics = json.loads((tmp_path / "scores.json").read_text())
    assert metrics["recall"] == sum(row[4] > 0.5 for row in held_out_by_class[0]) / len(
        held_out_by_class[0]
    )

    flipped_reviews = reviews.withColumn(
        "is_duplicate", F.expr("is_duplicate != (review_id % 5 = 0)")
    )
    rescored_rows = sorted(
        collect_rows(
            train_and_score(flipped_reviews, pages, f"{tmp_path}/second model", None)
        )
    )
    assert [row[4] for row in rescored_rows] == [
        row[4] for row in rows
    ], "held-out labels must not reach the model"


def test_classifier_returns_neutral_score_without_both_classes(
    spark, data_dir, tmp_path
):
    reviews = read_table(spark, data_dir, "pair_reviews").filter("is_duplicate")
    scored = train_and_score(
        reviews,
        read_site_articles(spark, data_dir, first_contributor()),
        str(tmp_path),
        None,
    )
    assert scored.filter("score != 0.5").isEmpty()


def test_estimates_pair_counts_from_small_sample(spark):
    """Articles form groups of five, with Jaccard distance 1/3 within a group and 8/9 between groups."""
    text_expr = "concat_ws(' ', 'the', 'own' || id, transform(sequence(1, 3), n -> concat('group', id div 5, '_', n)))"
    articles_df = spark.range(20_000).selectExpr(
        "id AS page_id", f"{text_expr} AS text"
    )
    counts = [
        row[2]
        for row in sorted(collect_rows(estimate_pair_counts(articles_df, [30, 35, 90])))
    ]
    assert counts == [0, pytest.approx(40_000, rel=0.25), math.comb(20_000, 2)]
