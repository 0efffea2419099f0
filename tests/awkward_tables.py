"""Small edge-case tables for the tests. All data is synthetic, including the malformed XML and JSON."""

import bz2
import json
import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
REAL = pa.float64()
TIME = pa.timestamp("us", "UTC")
CONTRIBUTOR = pa.struct({"username": TEXT, "id": LONG, "ip": TEXT})
REVISION = pa.struct(
    {
        "id": LONG,
        "saved_at": TIME,
        "contributor": CONTRIBUTOR,
        "summary": TEXT,
        "text": TEXT,
    }
)
VECTOR = pa.struct(
    {"kind": TEXT, "dim": INT, "indices": pa.list_(INT), "weights": pa.list_(REAL)}
)
SCHEMAS = {
    "dump_pages": {"record_id": LONG, "dump_file": TEXT, "page_xml": TEXT},
    "dump_files": {"file_id": LONG, "file_name": TEXT, "file_bytes": pa.binary()},
    "raw_pages": {
        "id": LONG,
        "title": TEXT,
        "ns": INT,
        "redirect_title": TEXT,
        "revision": pa.list_(REVISION),
        "shard": TEXT,
    },
    "page_edits": {
        "rev_id": LONG,
        "page_id": LONG,
        "change_kind": TEXT,
        "ns": INT,
        "title": TEXT,
        "contributor": TEXT,
        "edited_at": TIME,
        "received_at": TIME,
        "text": TEXT,
    },
    "page_features": {"page_id": LONG, "title": TEXT, "features": VECTOR},
    "hash_functions": {"function_no": LONG, "coef_a": INT, "coef_b": INT},
    "job_runs": {
        "run_id": LONG,
        "started_at": TIME,
        "job_kind": TEXT,
        "input_uri": TEXT,
        "sample_fraction": REAL,
        "num_features": INT,
        "num_hash_tables": INT,
        "max_distance": REAL,
        "baseline_run_id": LONG,
        "metrics_json": TEXT,
    },
    "run_pairs": {
        "run_id": LONG,
        "page_id_a": LONG,
        "title_a": TEXT,
        "page_id_b": LONG,
        "title_b": TEXT,
        "jaccard_dist": REAL,
    },
    "text_pairs": {"request_id": LONG, "text_a": TEXT, "text_b": TEXT},
    "pasted_docs": {
        "doc_id": LONG,
        "batch_id": LONG,
        "max_distance": REAL,
        "text": TEXT,
    },
    "pair_reviews": {
        "review_id": LONG,
        "page_id_a": LONG,
        "page_id_b": LONG,
        "reviewed_at": TIME,
        "is_duplicate": pa.bool_(),
    },
    "documents": {"doc_id": LONG, "text": TEXT},
}

START = datetime(2024, 1, 1, tzinfo=UTC)
EDGE_CASE_METRICS = [
    '{"skipped":true}], "x":[1',
    '{"scaling_runs":[{"n_docs":1,"n_docs":2,"sample_fraction":1.0E-2,"time_total_sec":0.25}, 7, {"n_docs":"1"}]}',
    '{"precision": 0.5, "precision": 1, "recall": 0.00005, "F1": 1, "reason": {"a": 1, "a": [[[[2]]]]}}',
]
EXTREME_IDS = [-(2**63), -7, 0, 2**63 - 1]
TITLES = [
    *(
        None,
        "",
        " ",
        "  padded  ",
        "plain",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "#hash",
        "null",
    ),
    *(
        "line\nbreak",
        "carriage\rreturn",
        "both\r\nkinds",
        "\n",
        "tab\t",
        "Zürich",
        "\uffee",
        "😀",
        "\ufeffmark",
        "1984 Games",
    ),
]
SHORT_TEXTS = [
    *(
        None,
        "",
        "  ",
        "\u00a0\u3000\x1c\x85",
        "a",
        "A a",
        "a b",
        "b\ta\nc",
        "a\u2003b\u200bc",
        "a,b a, b",
    ),
    *(
        "ΟΔΟΣ οδος",
        "İstanbul istanbul",
        "😀 \uffee z",
        "apple banana cherry",
        "cherry fig apple",
    ),
]


def numbered_tokens(prefix: str, start: int, end: int) -> str:
    """Return space-separated tokens from ``<prefix><start>`` (inclusive) to ``<prefix><end>`` (exclusive)."""
    return " ".join(f"{prefix}{number:03d}" for number in range(start, end))


def page_xml(
    page_id,
    text: str | None,
    rev_id: int = 1,
    title: str | None = "Title",
    ns=0,
    more: str = "",
) -> str:
    """Build a ``<page>`` element, inserting the raw XML in ``more`` after the first revision."""

    def build_element(name: str, value, attributes: str = "") -> str:
        return (
            ""
            if value is None
            else f"<{name}{attributes}>{escape(str(value), {chr(13): '&#13;'})}</{name}>\n"
        )

    body = (
        build_element("text", text, ' xml:space="preserve"' * (rev_id % 2))
        or '<text bytes="0"/>'
    )
    contributor = "<contributor><username>U</username><id>9</id></contributor>"
    revision = f"<revision><id>{rev_id}</id>{contributor}{body}</revision>"
    return f"<page>\n{build_element('title', title)}{build_element('ns', ns)}{build_element('id', page_id)}{revision}{more}</page>"


def build_dump_xml(*pages: str) -> bytes:
    """Wrap page elements in a complete XML dump file."""
    header = '<?xml version="1.0"?>\n<export xmlns="http://dumps.example/"><siteinfo><sitename>S</sitename></siteinfo>\n'
    return (header + "\n".join(pages) + "\n</export>\n").encode()


def _generate_texts(rng: random.Random) -> list[str | None]:
    boundary_cases = [
        numbered_tokens("limit", 0, end) for end in (10, 14, 15, 20, 28, 40)
    ]
    chain = [numbered_tokens("chain", 2 * step, 2 * step + 20) for step in range(12)]
    templated = [
        f"{{{{Form}}}} {numbered_tokens('form', 0, 30)} {numbered_tokens(f'own{n}_', 0, rng.randrange(1, 12))}"
        for n in range(20)
    ]
    duplicates = [
        " ".join(rng.sample(numbered_tokens("Copy", 0, 12).split() * 2, 24))
        for _ in range(25)
    ]
    duplicates.append(numbered_tokens("copy", 0, 13))
    without_tokens = ["?!" * 30, "é " * 40, "a " * 40]
    min_length_cases = [
        None,
        "",
        "x" * 49 + "  ",
        " " + "y" * 50,
        "😀" * 49,
        "\t" + "z" * 49,
    ]
    redirects = [
        prefix + numbered_tokens("target", 0, 9)
        for prefix in ("#REDIRECT ", "  #ReDirect ", "\n#REDIRECT ", "x #REDIRECT ")
    ]
    with_markup = [
        f"<ref>&amp; ]]> Café \u212aelvin İİ_x\r\n{numbered_tokens('mark', 0, end)}"
        for end in (9, 10)
    ]
    long_texts = [numbered_tokens("long", 0, 6000), numbered_tokens("long", 500, 6200)]
    return (
        boundary_cases
        + chain
        + templated
        + duplicates
        + without_tokens
        + min_length_cases
        + redirects
        + with_markup
        + long_texts
    )


def _generate_raw_pages(rng: random.Random, texts: dict) -> list[tuple]:
    contributors = [
        None,
        (None, None, None),
        ("Bot", 1, None),
        ("bot", 2, None),
        (None, None, "192.0.2.1"),
        ("", 3, "192.0.2.1"),
    ]
    pages = []
    for page_id, text in texts.items():
        revisions = [
            (5, START, rng.choice(contributors), None, text),
            (9, START, None, None, numbered_tokens("later", 0, 20)),
        ]
        pages.append(
            (
                page_id,
                rng.choice(TITLES),
                0,
                None,
                revisions[: rng.choice((1, 2))],
                rng.choice("aaaBé"),
            )
        )
        if rng.random() < 0.4:
            pages.append(
                (
                    5000 + len(pages),
                    rng.choice(TITLES),
                    rng.choice((None, -1, 10)),
                    "Elsewhere",
                    revisions,
                    "other",
                )
            )
    return pages + [
        (9000 + n, "Hollow", 0, None, revisions, "a")
        for n, revisions in enumerate((None, [], [None]))
    ]


def _generate_dump_pages(rng: random.Random, texts: dict) -> list[tuple]:
    valid_text = numbered_tokens("copy", 0, 12)
    pages = [
        page_xml(page_id, text, 10 + n, rng.choice(TITLES))
        for n, (page_id, text) in enumerate(texts.items())
    ]
    pages += rng.sample(pages, 5)
    pages += [
        page_xml(page_id, rng.choice(list(texts.values())), 1000 + n)
        for n, page_id in enumerate(rng.sample(list(texts), 25))
    ]
    pages += [
        page_xml(invalid_id, valid_text)
        for invalid_id in (None, "p1", "1.0", "", 2**63)
    ]
    pages += [
        page_xml(7000 + n, valid_text, ns=non_article_ns)
        for n, non_article_ns in enumerate((None, "main", 2**31, 4))
    ]
    pages += [
        page_xml(
            7010, valid_text, more="<revision><id>2</id><text>short</text></revision>"
        )
    ]
    pages += [
        page_xml(7011, valid_text).replace("<username>U</username><id>9</id>", ""),
        "<page><ns>0</ns><id>7012</id></page>",
    ]
    nested_page = page_xml(7019, valid_text)
    pages += [
        page_xml(7013, valid_text).replace(
            "<page>", '<page xml:lang="en" xmlns:x="urn:x" x:n=" -5 ">'
        ),
        page_xml(7014, valid_text).replace("page>", "page\n>"),
        page_xml(7015, valid_text).replace(
            "</text>", f"<![CDATA[ <page> {nested_page} ]]></text>"
        ),
        page_xml(7016, valid_text, more=f"<!-- </page> {nested_page} -->"),
        page_xml(
            7017,
            valid_text,
            more="<pagecount>3</pagecount><source><page>12</page><page/></source>",
        ),
        "<page/>",
    ]
    valid_page = page_xml(7020, valid_text)
    pages += [
        valid_page[:-7],
        valid_page[:90],
        valid_page.replace("copy003", "a & b"),
        valid_page.replace("</revision>", "</revison>"),
        "",
        "<other/>",
    ]
    rng.shuffle(pages)
    file_names = ("one.xml", "one.xml", "one.xml.bz2", "_two words, [x].xml.bz2")
    return [(n - 3, rng.choice(file_names), xml) for n, xml in enumerate(pages)]


def _generate_dump_files(records: list[tuple]) -> list[tuple]:
    pages = [xml for _, _, xml in records]
    first_dump = build_dump_xml(*pages[:70])
    second_dump = build_dump_xml(*pages[70:])
    compressed = bz2.compress(second_dump)
    files = {
        "plain.xml": first_dump,
        "again.xml": first_dump,
        "packed.xml.bz2": compressed,
        "streams.xml.bz2": b"".join(
            bz2.compress(first_dump[start : start + 999])
            for start in range(0, len(first_dump), 999)
        ),
        "cut.xml": build_dump_xml(*pages[:9], page_xml(1, "ééé"))[:-38],
        "cut.xml.bz2": compressed[:-10],
        "second-cut.xml.bz2": compressed + compressed[:50],
        "not-packed.xml.bz2": first_dump,
        "bad-byte.xml": build_dump_xml(
            page_xml(1, "here"), page_xml(2, " \n ")
        ).replace(b"here", b"\xff"),
        "no-pages.xml": build_dump_xml(),
        "nothing.xml.bz2": bz2.compress(b""),
        "null.xml": None,
        "empty.xml": b"",
        "empty.xml.bz2": b"",
    }
    return [(-n, name, content) for n, (name, content) in enumerate(files.items())]


def _generate_page_edits(rng: random.Random, texts: dict) -> list[tuple]:
    text_pool, edits = list(texts.values()), []
    for rev_id in rng.sample(range(1000), 240):
        is_hot_key = rng.random() < 1 / 3
        page_id = 3 if is_hot_key else rng.choice([*texts, *range(2000, 2040)])
        edited_at = START + timedelta(
            hours=12 * rng.randrange(12), microseconds=rng.choice((0, 0, 1))
        )
        received_at = edited_at + timedelta(
            hours=rng.choice((0, 0, 0, 24, 70)), microseconds=rng.choice((0, 1))
        )
        change_kind = rng.choice(("create", "create", "edit", "edit", "move", "delete"))
        ns = rng.choice((*[0] * 8, 1, None))
        text = rng.choice(("", "?", None, *text_pool[:3]) if is_hot_key else text_pool)
        edits.append(
            (
                rev_id,
                page_id,
                change_kind,
                ns,
                rng.choice(TITLES),
                None,
                edited_at,
                received_at,
                text,
            )
        )
    return edits + rng.sample(edits, 15)


def _generate_page_features(rng: random.Random) -> list[tuple]:
    index_lists = [list(range(end)) for end in (3, 4, 7, 10, 14, 20)]
    index_lists += [list(range(100 + n, 130 + n)) for n in range(15)]
    index_lists += [rng.sample(range(200, 210), 10) for _ in range(15)]
    index_lists += [[], None, [None], [2, None, 1, 1, 0], [2**31 - 1]]
    vectors = [("sparse", 8, indices, [0.0]) for indices in index_lists]
    vectors += [
        ("dense", 8, [9], weights)
        for weights in ([1.0, -2.0, 0.5, 0.0, None], [0.0, -0.0], [], None)
    ]
    vectors += [None, (None, 8, [1], [1.0]), ("Sparse", 8, [1], [1.0])]
    return [
        (page_id, rng.choice(TITLES), vector)
        for page_id, vector in zip(_generate_ids(rng, len(vectors)), vectors)
    ]


def _generate_metrics_files(rng: random.Random) -> list[str | None]:
    def generate_scaling_run(fraction: float) -> dict:
        timings = {
            f"time_{stage}_sec": rng.uniform(1, 9)
            for stage in ("ingest_sample", "lsh_join", "total")
        }
        return {
            "sample_fraction": fraction,
            "n_docs": rng.choice((0, 10, 10, 500, 9000)),
            "n_candidate_pairs": rng.randrange(9),
            **timings,
        }

    scaling_metrics = [
        {
            "input": "dump",
            "scaling_runs": [
                generate_scaling_run(rng.choice((0.1, 0.5, 1))) for _ in range(n % 6)
            ],
        }
        for n in range(14)
    ]
    scaling_metrics.append(
        {
            "input": 5,
            "scaling_runs": [
                None,
                7,
                {},
                {"n_docs": 2.5, "sample_fraction": "1"},
                {"n_docs": 4, "time_featurize_sec": 2},
            ],
        }
    )
    other_metrics = [
        {
            "skipped": False,
            "n_docs": 9,
            "precision": 1,
            "recall": 2 / 3,
            "f1": 8e-1,
            "tp": 2,
            "fp": 0,
            "fn": 1,
        },
        {"skipped": False, "precision": None, "tp": 0, "fp": 0, "fn": 4},
        {
            "skipped": False,
            "precision": "1",
            "recall": True,
            "f1": 1e-30,
            "tp": 1.0,
            "fp": 3,
            "fn": 2**63,
            "reason": 5,
        },
        {"skipped": True, "reason": 'too "large"\n', "n_docs": 500, "tp": 9},
        {
            "skipped": "true",
            "Precision": 0.5,
            "nested": {"precision": 1},
            "scaling_runs": {},
        },
        {"precision": 0.5, "scaling_runs": []},
        *({}, [], [{"precision": 1}], None, 5),
    ]
    malformed_json = [
        None,
        "",
        " ",
        '{"skipped": true, "n_docs": 5',
        '{"skipped": true} x',
        '{"tp": 1}, {"tp": 2}',
        "{}{}",
        "{'tp': 1}",
        '{"tp": 1,}',
    ]
    return [
        json.dumps(content, indent=2) for content in scaling_metrics + other_metrics
    ] + malformed_json


def _generate_job_runs(rng: random.Random) -> list[tuple]:
    return [
        (
            run_id,
            START + timedelta(days=rng.randrange(3)),
            rng.choice(("pairs", "Pairs", "scaling")),
            *(
                "dump",
                (None, 0.1, 0.04, 0.0001, 0.0005, 0.0125, 0.11, 0.0, 1.5)[run_id % 9],
                None,
            ),
            rng.choice((None, 5, 2, 9, 0)),
            rng.choice((None, 0.3, 0.1)),
            rng.choice((None, 0, 1, 2, run_id, 99)),
            metrics_json,
        )
        for run_id, metrics_json in enumerate(
            [*_generate_metrics_files(rng), *EDGE_CASE_METRICS]
        )
    ]


def _generate_run_pairs(rng: random.Random) -> list[tuple]:
    shuffled_ids = rng.sample(range(300, 360), 60)
    edges = [(150, leaf) for leaf in range(100, 200)] + [
        (n, n + 1) for n in range(400, 430)
    ]
    edges += [(rng.randrange(12), rng.randrange(12)) for _ in range(60)]
    edges += [(500, 500), *pairwise(shuffled_ids), *pairwise(EXTREME_IDS)]
    distances = (0.0, 1e-9, 0.05, 0.1, 0.15, 0.2, 0.3, 1 - 0.7, 1.0)
    rows = [
        (
            rng.choice((0, 0, 0, 1, 2, 3, 99)),
            a,
            rng.choice(TITLES),
            b,
            rng.choice(TITLES),
            rng.choice(distances),
        )
        for a, b in edges * 2
    ]
    return rows + rng.sample(rows, 20)


def _generate_pair_reviews(rng: random.Random, texts: dict) -> list[tuple]:
    page_ids, reviews = [*texts, 12345], []
    for review_id in range(-20, 280):
        index = rng.randrange(len(page_ids))
        pair = rng.sample((page_ids[index], page_ids[index - rng.randrange(3)]), 2)
        reviews.append(
            (
                review_id,
                *pair,
                START + timedelta(days=rng.randrange(2)),
                rng.choice((True, False, None)),
            )
        )
    return reviews


def _generate_ids(rng: random.Random, count: int) -> list[int]:
    return rng.sample([*EXTREME_IDS, *range(1, count - 3)], count)


def _generate_hash_functions(rng: random.Random) -> list[tuple]:
    return [
        (function_no, rng.randrange(1, 2**31), rng.randrange(2**31))
        for function_no in rng.sample(range(-9, 200), 70)
    ]


def _write_tables(folder: Path, tables: dict[str, list[tuple]]) -> None:
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )


def write_awkward_tables(folder: Path) -> None:
    """Write all tables with nulls, duplicates, extreme ids, hot keys and boundary values."""
    rng = random.Random(1)
    text_pool = _generate_texts(rng)
    texts = dict(zip(_generate_ids(rng, len(text_pool)), text_pool))
    records = _generate_dump_pages(rng, texts)
    thresholds = {
        0: (None, 1.5, -1.0, float("nan")),
        1: (0.0,),
        2: (1.0, 0.2),
        3: (0.25, None),
        -4: (0.95,),
    }
    pasted_docs = [
        (batch_id, rng.choice(thresholds[batch_id]), text)
        for batch_id in thresholds
        for text in SHORT_TEXTS + rng.sample(text_pool, 15)
    ]
    pasted_docs += [(5, 1.0, None), (5, 1.0, " "), (6, None, "alone")]
    tables = {
        "dump_pages": records,
        "dump_files": _generate_dump_files(records),
        "raw_pages": _generate_raw_pages(rng, texts),
        "page_edits": _generate_page_edits(rng, texts),
        "page_features": _generate_page_features(rng),
        "hash_functions": _generate_hash_functions(rng),
        "job_runs": _generate_job_runs(rng),
        "run_pairs": _generate_run_pairs(rng),
        "text_pairs": [
            (100 * n + m, a, b)
            for n, a in enumerate(SHORT_TEXTS)
            for m, b in enumerate(SHORT_TEXTS)
        ],
        "pasted_docs": [
            (doc_id, *row)
            for doc_id, row in zip(_generate_ids(rng, len(pasted_docs)), pasted_docs)
        ],
        "pair_reviews": _generate_pair_reviews(rng, texts),
        "documents": [*texts.items(), *enumerate(SHORT_TEXTS, 1000)],
    }
    _write_tables(folder, tables)


def write_empty_tables(folder: Path) -> None:
    """Write all tables with no rows, except for the saved model in ``hash_functions``."""
    _write_tables(
        folder, {"hash_functions": _generate_hash_functions(random.Random(1))}
    )
