"""Tests for repetition metrics, checked against a pure-Python reference."""

import random

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.definitions import (
    words_in_repeated_ngrams,
    compute_repetition_metrics,
    words,
)
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from twinsift.llm.quality import (
    RepetitionRules,
    drop_repetitive,
    with_repetition_metrics,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    noisy_texts = [
        "".join(rng.choices(["a", "bé", "|", " ", " ", "\n"], k=rng.randrange(300)))
        for _ in range(300)
    ]
    rows = edge_case_documents() + list(enumerate(noisy_texts + noisy_texts[:5], 100))

    def coverage(text, n):
        return sum(map(len, words_in_repeated_ngrams(text, n))) / max(
            1, sum(map(len, words(text)))
        )

    result = with_repetition_metrics(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1)
    )
    expected = [
        (
            doc_id,
            *compute_repetition_metrics(text),
            coverage(text, 2),
            coverage(text, 7),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        result.select("doc_id", *BASE_METRIC_COLUMNS, "coverage_2", "coverage_7"),
        expected,
    )


def test_flags_short_and_repetitive_texts(spark):
    ngram = "v w x y z"
    long_words = " ".join(letter * 30 for letter in "abcde")
    cases = {
        prose(1, 10): (False, True),
        prose(1, 9): (True, False),
        f"{ngram} {prose(2, 40)} {ngram}": (False, True),
        f"{ngram} {prose(2, 39)} {ngram}": (True, False),
        f"{long_words} {prose(3, 60)} {long_words}": (False, False),
        "".join(f"{prose(n, 4)}\nNavigationsleiste\n" for n in range(20)): (
            False,
            False,
        ),
    }
    docs = spark.createDataFrame([(text,) for text in cases], "text string")
    result = with_repetition_metrics(docs).select("text", "base_failed", "kept")
    assert_same_rows(result, [(text, *flags) for text, flags in cases.items()])


def test_rejects_keyword_stuffing_and_keeps_incidental_repeats(spark):
    def repeat_phrase(phrase, n_repeats, gap_words):
        return " ".join(f"{phrase} {prose(n, gap_words)}" for n in range(n_repeats))

    # Synthetic spam phrases.
    phrases = {"cheap watches": 2, "buy cheap watches": 3, "buy cheap watches now": 5}
    cases = {
        repeat_phrase(phrase, n, gap_words): False
        for phrase, gap_words in phrases.items()
        for n in (6, 60)
    }
    cases[repeat_phrase("buy cheap watches now", 1000, 5)] = False
    cases[repeat_phrase("at the same time", 2, 4)] = True
    cases[repeat_phrase("rather than", 2000, 2)] = True
    result = with_repetition_metrics(
        spark.createDataFrame(list(enumerate(cases)), DOCUMENT_SCHEMA)
    )
    expected = [(n, False, is_kept) for n, is_kept in enumerate(cases.values())]
    assert_same_rows(result.select("doc_id", "base_failed", "kept"), expected)


def test_preserves_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        spark.createDataFrame([(1, prose(1, 30)), (2, None)], DOCUMENT_SCHEMA), "Kept"
    )
    assert_columns_preserved(with_repetition_metrics(docs))
    assert collect_rows(drop_repetitive(docs)) == collect_rows(
        docs.filter("doc_id = 1")
    )
    assert with_repetition_metrics(docs.limit(0)).isEmpty()


def test_rejects_single_word_window():
    with pytest.raises(ValueError, match="two words"):
        RepetitionRules(window=1)
