"""Tests for secret scanning. All credentials in this file are fake."""

import random

from tests.compare import assert_same_rows, collect_rows
from tests.llm.definitions import find_strong_secrets
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from twinsift.llm.credentials import redact_secrets, with_secrets

MAX_LINK_DISTANCE = 256
ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
OPAQUE_SECRET = "madeUp/Secret+0" * 2
HEX_SECRET = "0123456789abcdef" * 2


def test_strong_findings_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abcd",
        "AKIA",
        "Z" * 8,
    ]
    fragments.append(HEX_SECRET[:12])
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)] + [
        "token=token = abcdefg",
        ACCESS_KEY_ID[:-1],
    ]
    rows = (
        edge_case_documents()
        + list(enumerate(texts))
        + [(None, f"é token='{HEX_SECRET}' " * 20_000)]
    )
    strong_findings_expr = "transform(filter(secrets, s -> s.linked_to IS NULL), s -> concat_ws(':', s.kind, s.start, s.end))"
    result = with_secrets(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).selectExpr(
        "doc_id", strong_findings_expr
    )
    expected = [
        (doc_id, [":".join(map(str, span)) for span in find_strong_secrets(text)])
        for doc_id, text in rows
    ]
    assert_same_rows(result, expected)


def test_weak_findings_require_nearby_counterpart_in_same_scope(spark):
    cases = {
        "user=ann": [],
        "pwd=abc!": [],
        f"see https://docs.example.org/d/{OPAQUE_SECRET}": [],
        "user=ann host=db.example.org": [],
        "user=ann\npwd=abc!\nhost=db.example.org:5432.": [
            "user ann",
            "password abc!",
            "host db.example.org:5432",
        ],
        "user=ann\n\npwd=abc!": [],
        "[one]\nuser=ann\n[two]\npwd=abc!\n": [],
        f"user=ann{' ' * (MAX_LINK_DISTANCE - 4)}pwd=abc!": [
            "user ann",
            "password abc!",
        ],
        f"user=ann{' ' * (MAX_LINK_DISTANCE - 3)}pwd=abc!": [],
        f"{OPAQUE_SECRET}, {ACCESS_KEY_ID}": [
            f"opaque {OPAQUE_SECRET}",
            f"access {ACCESS_KEY_ID}",
        ],
        "db://ann:pw@db.example.org/x": [
            "url_user ann",
            "url_password pw",
            "url_host db.example.org",
        ],
        "login: ann password: madeup1": ["user ann", "assign madeup1"],
    }
    kind_and_value_expr = "transform(secrets, s -> s.kind || ' ' || substr(text, s.start + 1, s.end - s.start))"
    docs = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_same_rows(
        with_secrets(docs, MAX_LINK_DISTANCE).selectExpr("text", kind_and_value_expr),
        cases.items(),
    )
    cases[f"user=ann{' ' * (MAX_LINK_DISTANCE - 3)}pwd=abc!"] = [
        "user ann",
        "password abc!",
    ]
    result = with_secrets(docs)
    assert_same_rows(result.selectExpr("text", kind_and_value_expr), cases.items())
    assert collect_rows(
        result.filter("text LIKE 'login%'").select("secrets.linked_to")
    ) == [((21, None),)]
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_findings_link_at_any_distance_within_scope(spark):
    settings = "retries=3\n" * 3000
    cases = {
        f"[db]\nuser=admin\n{settings[:300]}pwd=abc123xyz": f"[db]\nuser=#\n{settings[:300]}pwd=#",
        f"pwd=abc!\n{settings}host=db.example.org": f"pwd=#\n{settings}host=#",
        f"user=ann\n{settings}[two]\npwd=abc!": f"user=ann\n{settings}[two]\npwd=abc!",
        "user=ann pwd=abc! " * 10_000: "user=# pwd=# " * 10_000,
    }
    docs = spark.createDataFrame(list(enumerate(cases)), DOCUMENT_SCHEMA)
    assert_same_rows(redact_secrets(docs, "#"), list(enumerate(cases.values())))


def test_finding_links_to_nearest_counterpart(spark):
    text = f"user=ann{' ' * 900}pwd=abc!{' ' * 400}user=bob"
    result = with_secrets(spark.createDataFrame([(1, text)], DOCUMENT_SCHEMA)).select(
        "secrets.linked_to"
    )
    assert collect_rows(result) == [(tuple(map(text.index, ["abc!", "bob", "abc!"])),)]


def test_redacts_secrets_and_preserves_other_columns(spark):
    filler = "😀﻿" + prose(1, 400)
    cases = {
        None: None,
        "": "",
        filler: filler,
        HEX_SECRET: "#",
        f"{filler} token='x{HEX_SECRET}y' {filler} {HEX_SECRET}{ACCESS_KEY_ID}": f"{filler} token='#' {filler} #",
        f"{HEX_SECRET} é " * 5000: "# é " * 5000,
    }
    docs = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(cases)) * 2, DOCUMENT_SCHEMA), "secrets"
    )
    redacted = redact_secrets(docs, "#")
    assert redacted.columns == docs.columns
    assert_same_rows(
        redacted.select("doc_id", "text"), list(enumerate(cases.values())) * 2
    )
    assert_columns_preserved(redacted)


def test_empty_input_returns_no_rows(spark):
    assert with_secrets(
        with_conflicting_columns(spark.createDataFrame([], DOCUMENT_SCHEMA), "secrets")
    ).isEmpty()
