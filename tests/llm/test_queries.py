"""Tests for the built-in queries on full tables, checked against SQL, pure-Python references or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pytest

from tests.brute_force import table
from tests.compare import assert_same_rows, collect_rows
from tests.folders import require_test_data_dir
from tests.llm import definitions
from twinsift.llm import queries, queries_sql
from twinsift.llm.token_chunks import BYTE_TOKENIZER


@pytest.fixture(scope="module")
def folder():
    return require_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return [(row["doc_id"], row["text"]) for row in table(folder, "documents")]


def sha256(value: bytes) -> str:
    return hashlib.sha256(value).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["nearest embeddings", "archived pages"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as conn:
        for name in ("embeddings", "pages"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = query(spark, folder)
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_secret_spans(spark, folder, texts):
    def build_expected_row(text):
        spans = definitions.find_strong_secrets(text, group=0)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(spans_str.count(kind) for kind in definitions.STRONG_SECRET_PATTERNS),
            sha256(spans_str.encode()),
            spans_str,
        )

    assert_same_rows(
        queries.secret_spans(spark, folder),
        [(doc_id, *build_expected_row(text)) for doc_id, text in texts],
    )


def test_assignment_span_includes_name_and_value(spark, tmp_path):
    # Fake credential for testing.
    rows = [(1, f"😀 user=ann Token = '{'0a' * 12}'")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = "assign:11:44,hex:20:44"
    expected = [(1, 1, 0, 1, sha256(base_spans.encode()), f"user:7:10,{base_spans}")]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)


def test_page_main_texts(spark, folder):
    def build_expected_row(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        queries.page_main_texts(spark, folder),
        map(build_expected_row, table(folder, "pages")),
    )


def test_packed_pieces(spark, folder, texts):
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in definitions.pieces(texts)
    ]
    packed = queries.packed_pieces(spark, folder)
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    n_sequences = definitions.validate_and_count_sequences(
        collect_rows(packed.select("sequence_id", "offset", "length"))
    )
    assert n_sequences <= definitions.count_best_fit_decreasing_bins(
        [piece[3] for piece in expected], 2048
    )


def test_toxicity_on_held_out_labels(spark):
    folder = require_test_data_dir("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in table(folder, "labels")}
    rows = queries.toxicity_scores(spark, folder).collect()
    assert len(rows) == len(table(folder, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_pos) > 0.9
        and true_pos / (true_pos + false_neg) > 0.75
    )


def test_held_out_labels_do_not_leak_into_training(spark, folder, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    flip_held_out_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr(
        "doc_id", flip_held_out_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        collect_rows(queries.toxicity_scores(spark, folder)),
    )


def test_simhash_groups(spark, folder, texts):
    assert_same_rows(
        queries.simhash_groups(spark, folder), definitions.simhash_groups(texts)
    )


def test_token_round_trips(spark, folder, texts):
    def build_expected_row(text):
        ids = (
            definitions.tokenizer(BYTE_TOKENIZER)
            .encode(text, add_special_tokens=False)
            .ids
        )
        return len(ids), sha256(definitions.pack_token_ids(ids)), sha256(text.encode())

    expected = [(doc_id, *build_expected_row(text or "")) for doc_id, text in texts]
    assert_same_rows(queries.token_round_trips(spark, folder), expected)


def test_repetition_verdicts(spark, folder, texts):
    result = queries.repetition_verdicts(spark, folder)
    expected = [
        (doc_id, *definitions.compute_repetition_metrics(text))
        for doc_id, text in texts
    ]
    assert_same_rows(result.select(result.columns[:7]), expected)
    high_quality_ids = {
        row["doc_id"] for row in table(folder, "labels") if row["quality"]
    }
    kept_flags = [
        row.kept
        for row in result.collect()
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert (
        sum(kept_flags) > 0.99 * len(kept_flags)
        and result.filter("kept AND base_failed").isEmpty()
    )


def test_deduplicates_frequent_lines_and_keeps_unique_lines(spark, folder, texts):
    before = {doc_id: set(text.split("\n")) for doc_id, text in texts}
    after = {
        row.doc_id: set(row.text.split("\n"))
        for row in queries.texts_without_templates(spark, folder).collect()
    }
    counts_before, counts_after = (
        Counter(line for lines in docs.values() for line in lines)
        for docs in (before, after)
    )
    assert before.keys() == after.keys()
    assert {
        counts_after[line]
        for line, count in counts_before.items()
        if count >= 5 and line.strip()
    } <= {0, 1}
    unique_lines = [line for line, count in counts_before.items() if count == 1]
    assert sum(counts_after[line] for line in unique_lines) > 0.99 * len(unique_lines)
