"""Synthetic documents shared across the operator tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Unrelated input columns whose names collide with the operators' temporary or output columns.
CONFLICTING_COLUMNS = [
    "key",
    "KEY_",
    "row",
    "item",
    "numbers",
    "new_fields",
    "first",
    "root",
    "leaf",
    "odd.name",
]


def prose(seed: int, n_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abdeghilmnorstué", k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, n_words, words_per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul straße ΟΔΟΣ é. ǰ, J̌",
    "no break wide \x1cseparator \x00 nul \x85 next   line ﻿",
    "😀 漢字かな 👩‍👩‍👧 ٣٤٥ ½ it's we'LL   three\n\n \n  spaces ",
    "a <|endoftext|> b<|endoftext|>.<|startoftext|><|ENDOFTEXT|>  <|endoftext|",
    "x" * 5000 + " y, " + "é" * 40,
    "line\r\nline\r\nline\n\nline\n# * $ % & | < >",
    "Stop... a.,b 3.14, (c).",
]


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a text longer than one slice, a duplicate row, a duplicate id and null ids."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, prose(1, 170_000)), (-51, prose(2, 40))]
    return [*rows, rows[-1], (-51, prose(3, 40)), (None, prose(4, 40)), (None, None)]


def with_conflicting_columns(df, *extra_columns: str):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_columns_preserved(df) -> None:
    values = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert values == [("mine",) * len(CONFLICTING_COLUMNS)]
    assert len({name.lower() for name in df.columns}) == len(df.columns)
