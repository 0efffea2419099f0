"""Tests for pairs gained or lost through feature hashing, on synthetic texts with frequent hash collisions."""

import random
from unittest.mock import patch

from pyspark.sql import functions as F

from tests.brute_force import find_similar_pairs
from tests.compare import assert_same_rows
from twinsift.operators import accuracy
from twinsift.operators.features import with_hashed_indices_by_size


def test_hashing_drift_matches_brute_force_and_searches_most_sets_once(spark):
    rng = random.Random(3)
    texts = []
    sizes = (256, 1024, 4096)
    for group_id, length in enumerate([14] * 30 + [55, 55, 55, 200, 600]):
        for _ in range(6):
            words = (
                f"w{group_id}_{i}_{rng.randrange(9999) * (rng.random() < 0.1)}"
                for i in range(length)
            )
            texts.append(" ".join(words))
    # These pairs are just under the distance threshold; one hash collision among their shared tokens pushes them over.
    texts += [
        " ".join(f"v{pair}_{i}" for i in range(offset, offset + 12))
        for pair in range(40)
        for offset in (0, 2)
    ]
    articles = spark.createDataFrame(
        list(enumerate(texts + texts[-2:])), "page_id long, text string"
    )
    rows = with_hashed_indices_by_size(articles, F.split("text", " "), sizes).collect()
    token_pairs = set(
        find_similar_pairs({row.page_id: frozenset(row.text.split()) for row in rows})
    )
    hashed_pair_sets = [
        set(
            find_similar_pairs(
                {row.page_id: frozenset(row[f"at_{size}"]) for row in rows}
            )
        )
        for size in sizes
    ]
    expected = [
        (
            size,
            len(token_pairs),
            len(hashed_pairs),
            len(hashed_pairs - token_pairs),
            len(token_pairs - hashed_pairs),
        )
        for size, hashed_pairs in zip(sizes, hashed_pair_sets)
    ]
    assert all(expected[0])
    with patch.object(
        accuracy, "exact_pairs", wraps=accuracy.exact_pairs
    ) as exact_pairs_spy:
        assert_same_rows(accuracy.measure_hashing_drift(articles, sizes), expected)
    assert sum(
        call.args[0].n_sets for call in exact_pairs_spy.call_args_list
    ) < 2 * len(texts)
