"""Tests for the corpus pipeline, using synthetic documents and a fake credential."""

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows
from tests.llm.definitions import fingerprint, validate_and_count_sequences, pieces
from tests.llm.samples import (
    assert_columns_preserved,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "Last changed on {} by the editors"


def documents(spark, rows):
    return spark.createDataFrame(
        [(doc_id, text, None, "a", text and len(text) or 0) for doc_id, text in rows],
        SCHEMA,
    )


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_applies_all_stages(spark, tmp_path, empty):
    expected_texts = {n: prose(n, 80) for n in range(7)} | {
        7: prose(7, 3000),
        8: f"{prose(8, 40)} token=[REDACTED]",
    }
    raw_texts = {n: f"{expected_texts[n]}\n{NOTICE.format(n)}" for n in range(7)} | {
        7: expected_texts[7],
        9: expected_texts[7] + " more",
    }
    raw_texts |= {
        8: expected_texts[8].replace("[REDACTED]", "madeup123"),
        10: "spam " * 50,
        11: None,
        12: "short",
    }
    expected_texts[0] = raw_texts[0]
    expected = pieces(expected_texts.items())
    documents(
        spark, [] if empty else [*raw_texts.items(), (3, raw_texts[3])]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert_same_rows(
        packed.select("doc_id", "piece", "start", "length", "token_ids"),
        [] if empty else expected,
    )
    assert validate_and_count_sequences(
        collect_rows(packed.select("sequence_id", "offset", "length"))
    ) < len(expected)


def test_line_dedup_keeps_one_of_many_duplicates(spark):
    docs = documents(spark, [(n, prose(1, 40)) for n in range(9)] + [(9, "")])
    assert_same_rows(
        corpus_pipeline.line_dedup(spark, docs, ""),
        collect_rows(docs.filter("doc_id IN (0, 9)")),
    )


def test_line_dedup_leaves_infrequent_duplicates_for_near_dedup(spark):
    docs = documents(spark, [(n, prose(1, 80, 60)) for n in range(4)])
    assert_same_rows(corpus_pipeline.line_dedup(spark, docs, ""), collect_rows(docs))


def run_dedup_stages(spark, rows):
    cleaned = corpus_pipeline.line_dedup(spark, documents(spark, rows), "")
    return cleaned.select("doc_id", "text"), corpus_pipeline.near_dedup(
        spark, cleaned, ""
    ).select("doc_id", "text")


def linked(text_a, text_b):
    return (fingerprint(text_a) ^ fingerprint(text_b)).bit_count() <= 3


def test_removes_shared_passage_and_cleans_duplicates_identically(spark):
    passage = prose(1, 60, 60)
    duplicate_text = f"{prose(2, 24)}\n{NOTICE.format(1)}"
    unchanged_rows = [
        (0, duplicate_text),
        (1, duplicate_text),
        (2, f"{prose(3, 80)}\n{passage}"),
    ]
    clean_rows = [(n, prose(n + 1, 80)) for n in range(3, 8)]
    raw_rows = [
        (n, f"{text}\n{passage if n == 3 else NOTICE.format(n)}")
        for n, text in clean_rows
    ]
    line_deduped, near_deduped = run_dedup_stages(spark, unchanged_rows + raw_rows)
    assert_same_rows(line_deduped, unchanged_rows + clean_rows)
    assert_same_rows(near_deduped, [unchanged_rows[0], unchanged_rows[2], *clean_rows])


def test_drops_near_duplicate_entirely_without_losing_shared_passage(spark):
    shared_text = prose(1, 9000, 9000)
    body = prose(2, 12)
    passage = prose(3, 51, 51)
    original = f"{shared_text}\n{body}"
    variants = (f"{original}\n{prose(seed, 12)}\n{passage}" for seed in range(10, 99))
    near_duplicate = next(text for text in variants if linked(text, original))
    other_rows = [
        (0, f"{prose(4, 9000, 9000)}\n{shared_text}"),
        (3, f"{prose(5, 80)}\n{passage}"),
    ]
    assert_same_rows(
        run_dedup_stages(spark, [*other_rows, (1, original), (2, near_duplicate)])[1],
        [*other_rows, (1, body)],
    )


def test_packing_stage_handles_edge_case_documents(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents()),
        "piece",
        "length",
        "offset",
        "token_ids",
    )
    packed = corpus_pipeline.packing(spark, docs, "")
    assert_same_rows(
        packed.select("doc_id", "piece", "start", "length", "token_ids"),
        pieces(edge_case_documents()),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_clean_text_on_edge_cases(spark, name, stage):
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents()), "kept", "secrets", "n_dropped_lines"
    )
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert collect_rows(result.filter("doc_id = 50")) == collect_rows(
        docs.filter("doc_id = 50")
    )
    assert_columns_preserved(result)
