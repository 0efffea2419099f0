"""Tests for template line removal on synthetic documents, checked against a pure-Python reference."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows
from tests.llm.definitions import words
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from twinsift.llm.line_templates import (
    LEAF_LOAD_BOUNDS,
    TemplateRules,
    drop_template_lines,
)


def positional_token_keys(line):
    tokens = words(line)
    masked = [None if re.search("[0-9]", token) else token for token in tokens]
    tokens = masked if 2 * masked.count(None) <= len(tokens) else tokens
    return [
        (len(tokens), *tokens[:2], position, token)
        for position, token in enumerate(tokens)
    ]


def find_shared_passage_lines(rows, passage_tokens):
    """Return (row, line number) pairs in passages longer than ``passage_tokens`` shared by at least two documents."""
    lines_by_row, occurrences, shared_lines = {}, defaultdict(set), set()
    for row in rows:
        lines = [
            (n, tuple(positional_token_keys(line)))
            for n, line in enumerate((row[1] or "").split("\n"))
            if words(line)
        ]
        for start, (_, tokens) in enumerate(lines):
            occurrences[(tokens,)].add((row, start))
        lines_by_row[row] = lines
    while occurrences := {
        run: starts
        for run, starts in occurrences.items()
        if len({row for row, _ in starts}) > 1
    }:
        extended_runs = defaultdict(set)
        for run, starts in occurrences.items():
            for row, start in starts:
                if sum(map(len, run)) > passage_tokens:
                    shared_lines |= {
                        (row, n) for n, _ in lines_by_row[row][start : start + len(run)]
                    }
                if start + len(run) < len(lines_by_row[row]):
                    extended_runs[*run, lines_by_row[row][start + len(run)][1]].add(
                        (row, start)
                    )
        occurrences = extended_runs
    return shared_lines


def reference_drop_template_lines(rows, passage_tokens):
    def get_min_docs(line):
        return 2 if len(words(line)) > passage_tokens else 5

    lines = [
        (row, line)
        for row in rows
        for line in (row[1] or "").split("\n")
        if words(line)
    ]
    support = Counter(
        token for _, line in lines for token in positional_token_keys(line)
    )
    template_by_line = {}
    docs_by_template = defaultdict(set)
    for row, line in lines:
        tokens, min_docs = positional_token_keys(line), get_min_docs(line)
        line_support = sorted(map(support.get, tokens))[
            -math.ceil(70 * len(tokens) / 100)
        ]
        if line_support >= min_docs:
            template_by_line[line] = tuple(
                t[-1] if support[t] >= max(min_docs, line_support / 2) else None
                for t in tokens
            )
            docs_by_template[template_by_line[line]].add(row)
    shared_lines = find_shared_passage_lines(rows, passage_tokens)
    for doc_id, text in rows:
        kept_lines = [
            line
            for n, line in enumerate((text or "").split("\n"))
            if ((doc_id, text), n) not in shared_lines
        ]
        kept_lines = [
            line
            for line in kept_lines
            if len(docs_by_template[template_by_line.get(line)]) < get_min_docs(line)
        ]
        yield doc_id, text and "\n".join(kept_lines), (text or "").count(
            "\n"
        ) + 1 - len(kept_lines)


@pytest.mark.parametrize(
    "load_bounds", [LEAF_LOAD_BOUNDS, (300, 300)], ids=["in tasks", "also aggregated"]
)
def test_matches_reference_regardless_of_load_bounds(spark, load_bounds):
    rng = random.Random(1)

    def generate_line():
        return " ".join(
            rng.choices(
                ["a", "b", "c", "7", "x9", prose(rng.random(), 1)], k=rng.randrange(7)
            )
        )

    rows = edge_case_documents() + [
        (n, "\n".join(generate_line() for _ in range(rng.randrange(30))))
        for n in range(100, 400)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    docs = session.createDataFrame(rows, DOCUMENT_SCHEMA)
    result = drop_template_lines(
        docs, TemplateRules(keep_first=False, passage_tokens=5), load_bounds=load_bounds
    )
    expected = list(reference_drop_template_lines(rows, passage_tokens=5))
    assert_same_rows(result, expected)
    assert sum(row[2] for row in expected) > 500


def test_generalises_variable_fields_and_keeps_first_document(spark):
    def make_boilerplate(n):
        return (
            f"Posted by {prose(-n - 1000, 1)} in the general forum\nPage {n} of {n * 7}"
        )

    rows = [
        (n, f"{prose(n, 24)}\n\n{make_boilerplate(n)}\n{n} {n + 1} {n + 2}")
        for n in range(8)
    ]
    result = drop_template_lines(
        with_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), "n_dropped_lines"
        )
    )
    expected = [
        (*rows[0], 0),
        *((n, text.replace(f"\n{make_boilerplate(n)}", ""), 2) for n, text in rows[1:]),
    ]
    assert_same_rows(result.select("doc_id", "text", "n_dropped_lines"), expected)
    assert_columns_preserved(result)


def test_template_requires_minimum_document_frequency(spark):
    rows = [
        (1, "again and again\n" * 9),
        *[(2, "one row repeated")] * 9,
        *((n, "only four") for n in range(3, 7)),
    ]
    template_rows = [(doc_id, "just five") for doc_id in (None, 10, 11, 12, 13)]
    expected = [(*row, 0) for row in (*rows, template_rows[1])] + [
        (doc_id, "", 1) for doc_id in (None, 11, 12, 13)
    ]
    assert_same_rows(
        drop_template_lines(
            spark.createDataFrame(rows + template_rows, DOCUMENT_SCHEMA)
        ),
        expected,
    )


def test_deduplicates_long_line_shared_by_two_documents(spark):
    passage = prose(1, 51, 51)
    short_passage = prose(2, 50, 50)
    repeated_line = prose(3, 60, 60)
    rows = [
        (1, f"{passage}\n{short_passage}"),
        (2, f"Own words\n{passage}\n{short_passage}"),
        (3, f"{repeated_line}\n{repeated_line}"),
    ]
    rows.append((4, f"{passage}\nOther words\n{short_passage}"))
    expected = [
        (*rows[0], 0),
        (2, "Own words", 2),
        (*rows[2], 0),
        (4, f"Other words\n{short_passage}", 1),
    ]
    assert_same_rows(
        drop_template_lines(spark.createDataFrame(rows, DOCUMENT_SCHEMA)), expected
    )


def test_deduplicates_multiline_passage_shared_by_two_documents(spark):
    passage = prose(1, 51, 10)
    short_passage = prose(2, 50, 10)
    long_passage = prose(3, 254, 7)
    double_spaced = long_passage.replace("\n", "\n\n")
    reversed_passage = "\n".join(reversed(passage.split("\n")))
    rows = [
        (1, f"{passage}\nOne\n{short_passage}\nTwo\n{long_passage}"),
        (2, f"Head\n{passage}\nMiddle\n{short_passage}"),
    ]
    rows += [(3, f"{double_spaced}\nTail"), (4, reversed_passage)]
    expected = [
        (*rows[0], 0),
        (2, f"Head\nMiddle\n{short_passage}", 6),
        (3, "\n" * 36 + "Tail", 37),
        (*rows[3], 0),
    ]
    assert_same_rows(
        drop_template_lines(spark.createDataFrame(rows, DOCUMENT_SCHEMA)), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n \n")]])
def test_handles_empty_null_and_blank_input(spark, rows):
    assert_same_rows(
        drop_template_lines(spark.createDataFrame(rows, DOCUMENT_SCHEMA)),
        [(*row, 0) for row in rows],
    )
