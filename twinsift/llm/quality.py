"""Repetition-based quality filters that measure the fraction of a text in duplicate n-grams and lines."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twinsift.functions import ragged
from twinsift.llm.columns import with_batch_columns
from twinsift.llm.hashing import xxh64
from twinsift.llm.texts import (
    Spans,
    Texts,
    byte_lookup_table,
    segment_sums,
    words_per_line,
)

SYMBOLS = byte_lookup_table(b"#*$%&|<>")
ROLLING_BASE = 0x9E3779B97F4A7C13


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for filtering out repetitive text.

    The base rule requires at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    windows of ``window`` words. ``max_coverage`` lists, per n-gram length, the maximum fraction of word characters
    in n-grams that occur more than once. First occurrences are counted, so the defaults for n >= 5 are twice those
    of Rae et al. (2021).

    Short phrases have stricter thresholds that apply only when they cover more than ``chance_words`` words, because
    a single repeated phrase can dominate a short text. Each ``max_phrase_coverage`` entry contains the n-gram length,
    the threshold for texts of up to ``short_words`` words, and the increase per doubling of text length beyond that,
    since long prose naturally repeats short n-grams.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    max_coverage: tuple[tuple[int, float], ...] = (
        (2, 0.95),
        (3, 0.7),
        (4, 0.5),
        (5, 0.3),
        (7, 0.26),
        (10, 0.2),
    )
    max_line_coverage: float = 0.2
    max_phrase_coverage: tuple[tuple[int, float, float], ...] = (
        (2, 0.35, 0.08),
        (3, 0.28, 0.04),
        (4, 0.26, 0.01),
    )
    chance_words: int = 8
    short_words: int = 250

    def __post_init__(self) -> None:
        if min(self.lengths) < 2:
            raise ValueError("n-grams and windows need at least two words")

    @property
    def lengths(self) -> set[int]:
        """The n-gram lengths used by any rule."""
        return {
            self.window,
            *dict(self.max_coverage),
            *(n for n, _, _ in self.max_phrase_coverage),
        }


def _hashes_and_salts(texts: Texts, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's hash and a per-text salt that prevents identical spans in different texts from matching."""
    salts = ragged.mix64(np.arange(len(spans.per_text))).view(np.uint64)
    return xxh64(texts.data, spans.starts, spans.lengths), np.repeat(
        salts, spans.per_text
    )


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    match_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[match_indices]] = is_duplicate[order[match_indices + 1]] = True
    return is_duplicate


def _repeated_ngram_masks(
    texts: Texts, words: Spans, ngram_lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with a mask of the words covered by an n-gram that repeats within its text.

    The rolling hash is extended by one word per length, and only where the shorter n-gram was repeated.
    """
    hashes, salts = _hashes_and_salts(texts, words)
    text_ends = np.repeat(np.cumsum(words.per_text), words.per_text)
    starts = np.arange(len(hashes))
    rolling_hashes = hashes + salts
    for n in range(2, max(ngram_lengths) + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * ROLLING_BASE + hashes[starts + n - 1]
        )
        is_duplicate = _duplicate_mask(rolling_hashes)
        starts = starts[is_duplicate]
        rolling_hashes = rolling_hashes[is_duplicate]
        if n in ngram_lengths:
            is_covered = np.zeros(len(hashes), bool)
            for offset in range(n):
                is_covered[starts + offset] = True
            yield n, is_covered


def _duplicate_line_mask(texts: Texts, lines: Spans) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same text."""
    is_duplicate = np.ones(len(lines.starts), bool)
    is_duplicate[
        np.unique(np.add(*_hashes_and_salts(texts, lines)), return_index=True)[1]
    ] = False
    return is_duplicate


def _compute_repetition_metrics(
    rules: RepetitionRules, values: pa.Array
) -> dict[str, np.ndarray]:
    texts = Texts.of(values)
    words, lines = texts.words(), texts.lines()
    chars_per_word = words.lengths - words.holding(
        np.flatnonzero((texts.data & 0xC0) == 0x80)
    )
    line_chars = segment_sums(chars_per_word, words_per_line(words, lines))
    is_duplicate_line = _duplicate_line_mask(texts, lines) & (line_chars > 0)
    ngram_masks = dict(_repeated_ngram_masks(texts, words, rules.lengths))

    n_words = words.per_text
    word_chars = segment_sums(chars_per_word, words.per_text)
    n_repeat_words = segment_sums(ngram_masks[rules.window], n_words)
    line_coverage = segment_sums(
        line_chars * is_duplicate_line, lines.per_text
    ) / np.maximum(word_chars, 1)
    coverage = {
        n: segment_sums(chars_per_word * ngram_masks[n], n_words)
        / np.maximum(word_chars, 1)
        for n in rules.lengths
    }
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    violations = [
        line_coverage > rules.max_line_coverage,
        *(coverage[n] > threshold for n, threshold in rules.max_coverage),
    ]
    doublings = np.log2(np.maximum(n_words / rules.short_words, 1))
    for n, threshold, increment in rules.max_phrase_coverage:
        rule_applies = segment_sums(ngram_masks[n], n_words) > rules.chance_words
        violations.append(
            rule_applies & (coverage[n] > threshold + increment * doublings)
        )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": texts.per_text(np.flatnonzero(SYMBOLS[texts.data])),
        "n_dup_lines": segment_sums(is_duplicate_line, lines.per_text),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~np.any([base_failed, *violations], axis=0),
        "line_coverage": line_coverage,
    } | {f"coverage_{n}": coverage[n] for n, _ in rules.max_coverage}


def with_repetition_metrics(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics for each full ``text`` and a boolean ``kept`` column, without a shuffle.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_dup_lines`` and
    ``line_coverage`` measure non-blank lines that duplicate an earlier line. ``n_symbols`` counts markup characters
    for use in custom filters. Null or blank texts get zero for every metric and are not kept. Texts exactly at a
    threshold are kept. Duplicate rows get the same result. Sequences are compared by 64-bit hashes.
    """
    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    coverage_fields = ", ".join(
        [
            "line_coverage double",
            *(f"coverage_{n} double" for n, _ in rules.max_coverage),
        ]
    )
    schema = f"{count_fields}, base_failed boolean, kept boolean, {coverage_fields}"
    return with_batch_columns(
        docs, "text", schema, lambda: partial(_compute_repetition_metrics, rules)
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that ``with_repetition_metrics`` marks as ``kept``, with the input columns unchanged."""
    return (
        with_repetition_metrics(docs.selectExpr("text", "struct(*) AS row"), rules)
        .filter("kept")
        .select("row.*")
    )
