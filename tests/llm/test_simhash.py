"""Tests for SimHash fingerprints and groups, checked against ``xxhash`` and brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.brute_force import ReferenceGraph
from tests.compare import assert_same_rows, collect_rows
from tests.llm import definitions
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from twinsift.llm.hashing import xxh64
from twinsift.llm.simhash import (
    TILE_SIZE,
    TILES_PER_BUCKET,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
    build_bucket_masks,
    with_fingerprint,
)

FINGERPRINT_HEX_EXPR = "lower(lpad(hex(fingerprint), 16, '0'))"


def test_xxh64_matches_xxhash_across_input_lengths():
    data = random.Random(1).randbytes(100)
    spans = [(start, length) for length in range(70) for start in (0, 3, 100 - length)]
    expected = [
        xxhash.xxh64_intdigest(data[start : start + length], 42)
        for start, length in spans
    ]
    assert xxh64(np.frombuffer(data, np.uint8), *np.array(spans).T).tolist() == expected


def test_groups_match_reference_on_edge_cases_and_overlapping_texts(spark):
    words = prose(5, 700).split()
    windows = [" ".join(words[shift : shift + 500]) for shift in range(0, 200, 2)]
    rows = edge_case_documents() + list(
        enumerate([*windows, windows[0].upper().replace("É", "é")], 100)
    )
    groups = near_duplicate_groups(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), tile_size=4
    )
    expected = definitions.simhash_groups(rows)
    assert_same_rows(
        groups.selectExpr("doc_id", FINGERPRINT_HEX_EXPR, "component_id"), expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) / 2


@pytest.mark.parametrize("size", [1, 5])
def test_supports_custom_shingle_sizes(spark, size):
    rows = [(n, prose(n, n)) for n in (0, 1, 4, 5, 6, 259, 260)]
    result = with_fingerprint(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), size
    ).selectExpr("doc_id", FINGERPRINT_HEX_EXPR)
    assert_same_rows(
        result, [(n, f"{definitions.fingerprint(text, size):016x}") for n, text in rows]
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 2048), (3, 4), (6, 4), (0, 4)])
def test_tiling_and_bucketing_preserve_connected_components(spark, radius, tile_size):
    rng, values = random.Random(radius), {0, 7, 2**63, 2**64 - 1}
    while len(values) < 900:
        value = rng.getrandbits(64)
        values |= {
            value,
            value
            ^ sum(1 << bit for bit in rng.sample(range(64), radius + rng.randrange(2))),
        }
    signed_values = [value - 2**63 for value in values]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    edges = collect_rows(
        fingerprint_links(fingerprints_df, len(signed_values), radius, tile_size)
    )
    components = {value: value for value in signed_values} | ReferenceGraph(
        (a, b, 0) for a, b in edges
    ).cluster_of
    assert components == definitions.fingerprint_components(signed_values, radius)


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("per_mask", [1, 100, 10**6, 10**9])
def test_fingerprints_within_radius_match_on_at_least_one_mask(radius, per_mask):
    differences = np.array(
        list(map(sum, combinations([1 << bit for bit in range(64)], radius))), np.uint64
    )
    masks = np.array(build_bucket_masks(radius, per_mask), np.uint64)
    assert ((differences[:, None] & masks) == 0).any(axis=1).all()


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**6, 4), (10**9, 4), (10**11, 10), (10**13, 20)]
)
def test_bucket_size_stays_bounded_as_input_grows(n_fingerprints, n_masks):
    bucket_size = TILES_PER_BUCKET * TILE_SIZE
    masks = build_bucket_masks(3, math.ceil(n_fingerprints / bucket_size))
    assert len(masks) == n_masks and all(
        n_fingerprints >> mask.bit_count() <= bucket_size for mask in masks
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    rows = [
        (None, text_a),
        (4, text_a),
        (3, text_a),
        (3, text_a),
        (4, text_b),
        (None, text_c),
        (None, text_c),
        (9, ""),
        (8, None),
    ]
    deduped = drop_near_duplicates(
        with_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), "fingerprint"
        )
    )
    assert_same_rows(
        deduped.select("doc_id", "text"),
        [(3, text_a), (4, text_b), (None, text_c), (8, None)],
    )
    assert_columns_preserved(deduped)


def test_deduplication_shuffles_text_only_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    deduped = drop_near_duplicates(
        session.createDataFrame([(1, "text")], DOCUMENT_SCHEMA)
    )
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("Scan ExistingRDD")[0].count("Exchange") == 1


def test_handles_empty_input(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCUMENT_SCHEMA)).isEmpty()
