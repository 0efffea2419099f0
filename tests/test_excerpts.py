"""Tests for excerpt detection on synthetic texts with a vocabulary so small that no token is rare."""

import random
from itertools import permutations
from unittest.mock import patch

import pytest

from tests.compare import assert_same_rows
from twinsift.operators import excerpts


@pytest.mark.parametrize(("min_tokens", "containment_pct"), [(20, 90), (1, 100)])
def test_prunes_false_positive_candidates_within_each_task(
    spark, monkeypatch, min_tokens, containment_pct
):
    monkeypatch.setattr(excerpts, "BLOCK_TOKENS", 3000)
    rng = random.Random(2)
    token_sets = [
        set(rng.sample(range(600), rng.choice((25, 60, 200)))) for _ in range(200)
    ]
    token_sets += [
        {*rng.sample(sorted(host), rng.choice((2, 17, 18, 24))), *range(i % 4)}
        for i, host in enumerate(token_sets)
    ]
    expected = [
        (a, b)
        for (a, excerpt), (b, host) in permutations(enumerate(token_sets), 2)
        if len(excerpt) >= min_tokens
        and containment_pct * len(excerpt)
        <= 100 * len(excerpt & host)
        <= 70 * len(excerpt | host)
    ]
    texts = [
        (page_id, " ".join(f"w{word}" for word in words))
        for page_id, words in enumerate(token_sets)
    ]
    articles = spark.createDataFrame(texts, "page_id long, text string")
    with patch.object(
        excerpts, "with_both_sides", wraps=excerpts.with_both_sides
    ) as join_spy:
        actual = excerpts.find_excerpts(articles, min_tokens, containment_pct)
    assert_same_rows(actual.select("page_id", "host_page_id"), expected)
    assert join_spy.call_args.args[0].count() < 2 * len(expected)
