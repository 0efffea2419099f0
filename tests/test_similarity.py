"""Test set similarity joins against all-pairs comparison, lowering limits to exercise the large-input code paths."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force import ReferenceGraph, find_similar_pairs, jaccard_distance
from tests.compare import assert_high_recall, assert_same_rows, collect_rows
from twinsift import frames
from twinsift.operators.similarity import buckets, corpus, exact, screening, spanning
from twinsift.operators.similarity.corpus import (
    Corpus,
    expand_set_pairs,
    expand_across,
    with_pair_count,
)
from twinsift.operators.similarity.exact import find_exact_matches, exact_pairs
from twinsift.operators.similarity.lsh import (
    Banding,
    find_minhash_matches,
    find_minhash_pairs,
)
from twinsift.operators.similarity.prefixes import prefix_keys
from twinsift.settings import SearchSettings


def random_sets(seed: int, count: int) -> dict[int, frozenset]:
    """Generate clusters of similar sets of widely varying sizes over a skewed vocabulary; a third of the sets are identical."""
    rng = random.Random(seed)
    sets = [frozenset()] * 2 + [frozenset(range(9))] * (count // 3)
    while len(sets) < count:
        cluster_rng = random.Random(rng.randrange(25))
        elements = {
            int(cluster_rng.paretovariate(0.25)) % 5000
            for _ in range(cluster_rng.choice((1, 3, 12, 40, 90, 400)))
        }
        sampled_elements = {
            element for element in elements if rng.random() > rng.choice((0, 0.1, 0.5))
        }
        sets.append(
            frozenset(
                sampled_elements | {rng.randrange(60) for _ in range(rng.randrange(4))}
            )
        )
    return dict(zip(rng.sample(range(-count, count), count), sets))


def make_corpus(spark, sets, **options) -> Corpus:
    df = spark.createDataFrame(
        [(set_id, sorted(elements)) for set_id, elements in sets.items()],
        "id long, elements array<long>",
    )
    return Corpus.of(df, "id", **options)


def select_pair_columns(pairs_df):
    return pairs_df.select("id_a", "id_b", "jaccard_dist")


@pytest.fixture(params=["default limits", "tiny limits"])
def limits(request, monkeypatch):
    if request.param == "tiny limits":
        monkeypatch.setattr(buckets, "TILE_SETS", 16)
        monkeypatch.setattr(buckets, "LOAD_SAMPLING", 2)
        monkeypatch.setattr(buckets, "KEYS_PER_CELL", 300)
        monkeypatch.setattr(corpus, "COPIES_PER_BLOCK", 4)
        monkeypatch.setattr(exact, "MAX_SLOT_BITS", 7)
        monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 5)
        monkeypatch.setattr(screening, "COMPARISONS_PER_STEP", 50)
        monkeypatch.setattr(screening, "MAX_WORDS", 4)


@pytest.mark.usefixtures("limits")
@pytest.mark.parametrize(
    ("limit", "inclusive"),
    [
        (0.0, True),
        (0.0, False),
        (0.25, True),
        (0.25, False),
        (0.5, True),
        (0.9, True),
        (1.0, True),
        (1.0, False),
    ],
)
def test_exact_search_matches_brute_force(spark, limit, inclusive):
    sets = random_sets(1, 180)
    input_corpus = make_corpus(spark, sets, keep_empty=True)
    all_pairs = (
        (a, b, jaccard_distance(sets[a], sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    expected = [
        pair
        for pair in all_pairs
        if pair[2] < limit or (inclusive and pair[2] == limit)
    ]
    assert_same_rows(
        select_pair_columns(
            expand_set_pairs(
                exact_pairs(input_corpus, limit, inclusive=inclusive),
                input_corpus.members(),
            )
        ),
        expected,
    )


@pytest.mark.parametrize("length", [1, 2, 3])
@pytest.mark.parametrize("limit", [0.0, 0.1, 0.3, 0.5, 0.8])
def test_similar_sets_share_prefix_key_when_rarest_elements_differ(length, limit):
    """Cover the worst case for prefix filtering: shared elements sort last and overlap is the minimum the threshold allows."""
    rng, paired_sets = random.Random(7), []
    for _ in range(1500):
        n_common = rng.choice(
            (rng.randrange(1, 7), rng.randrange(1, 30 if limit > 0.5 else 150))
        )
        n_differing = int(n_common * limit / (1 - limit) + 1e-9)
        elements = sorted(rng.sample(range(10**6), n_differing + n_common))
        split_index = rng.choice((0, rng.randint(0, n_differing)))
        paired_sets += [
            elements[:split_index] + elements[n_differing:],
            elements[split_index:],
        ]
    salts = np.zeros(len(paired_sets), np.int64)
    max_distances = np.full(len(paired_sets), limit)
    prefixes = prefix_keys(
        pa.array(paired_sets), salts, max_distances, np.ones(1, np.uint8), length
    )

    def get_eligible_keys(index, other_index):
        keys, max_match_sizes = (
            prefixes[index][name].values.to_numpy() for name in ("keys", "reaches")
        )
        assert (np.diff(max_match_sizes) <= 0).all()
        return keys[max_match_sizes >= len(paired_sets[other_index])]

    for i in range(0, len(paired_sets), 2):
        assert np.isin(
            get_eligible_keys(i, i + 1), get_eligible_keys(i + 1, i), assume_unique=True
        ).any()


@pytest.mark.usefixtures("limits")
@pytest.mark.parametrize(("length", "limit"), [(2, 0.3), (3, 0.5)])
def test_exact_search_with_composite_keys(spark, monkeypatch, length, limit):
    monkeypatch.setattr(exact, "KEY_LENGTHS", [length])
    sets = random_sets(6, 240)
    input_corpus = make_corpus(spark, sets)
    expected = [
        (*pair, distance) for pair, distance in find_similar_pairs(sets, limit).items()
    ]
    assert_same_rows(
        select_pair_columns(
            expand_set_pairs(
                exact_pairs(input_corpus, limit, inclusive=False),
                input_corpus.members(),
            )
        ),
        expected,
    )


@pytest.mark.parametrize(("vocabulary", "lengthened"), [(300, True), (10**6, False)])
def test_composite_keys_are_used_when_buckets_are_large(
    spark, monkeypatch, vocabulary, lengthened
):
    monkeypatch.setattr(exact, "MIN_SETS_FOR_LONG_KEYS", 0)
    elements_expr = f"sort_array(array_distinct(transform(sequence(1, 30), n -> pmod(hash(id div 2, n), {vocabulary}))))"
    df = spark.range(20_000).selectExpr(
        "id", f"slice({elements_expr}, 1 + id % 2, 30) AS elements"
    )
    with patch.object(exact, "join_within", wraps=exact.join_within) as join_spy:
        assert exact_pairs(Corpus.of(df, "id")).count() == 10_000
    assert (join_spy.call_args.args[0].load.n_keys > 20_000 * 15) == lengthened


@pytest.mark.usefixtures("limits")
@pytest.mark.parametrize("n_left", [12, 150])
def test_exact_and_approximate_search_across_corpora(spark, n_left):
    sets_a = random_sets(2, n_left)
    sets_b = random_sets(3, 300)
    left = make_corpus(spark, sets_a)
    right = make_corpus(spark, sets_b)
    expected = [
        (a, b, distance)
        for a, b in product(sets_a, sets_b)
        if sets_a[a] and (distance := jaccard_distance(sets_a[a], sets_b[b])) < 0.3
    ]
    members = left.members(), right.members()
    assert_same_rows(
        select_pair_columns(
            expand_across(
                find_exact_matches(left, right, 0.3, inclusive=False), *members
            )
        ),
        expected,
    )
    assert_high_recall(
        select_pair_columns(expand_across(find_minhash_matches(left, right), *members)),
        expected,
    )


@pytest.mark.usefixtures("limits")
@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(),
        SearchSettings(rows_per_band=1),
        SearchSettings(max_distance=0.6, num_hash_tables=15),
    ],
)
def test_approximate_search_has_high_recall(spark, settings):
    sets = random_sets(4, 240)
    input_corpus = make_corpus(spark, sets, keep_empty=True)
    expected = [
        (*pair, distance)
        for pair, distance in find_similar_pairs(sets, settings.max_distance).items()
    ]
    assert_high_recall(
        select_pair_columns(
            expand_set_pairs(
                find_minhash_pairs(input_corpus, settings), input_corpus.members()
            )
        ),
        expected,
    )


def test_key_prefiltering_and_set_bundling_preserve_results(spark, monkeypatch):
    """The near-duplicate cluster produces buckets that are large within one task, large only across tasks, and small."""
    cluster_sets = {
        1000 + i: frozenset([*range(6000, 6020), -i - 1, 7000 + i % 9])
        for i in range(150)
    }
    rows = [
        (set_id, sorted(elements))
        for set_id, elements in (random_sets(4, 240) | cluster_sets).items()
    ]
    rows, settings = spark.createDataFrame(
        rows, "id long, elements array<long>"
    ), SearchSettings(num_hash_tables=1)

    def run_search():
        full_corpus = Corpus.of(rows, "id")
        subset_corpus = Corpus.of(rows.filter("id % 3 = 0"), "id")
        self_join_df = expand_set_pairs(
            find_minhash_pairs(full_corpus, settings), full_corpus.members()
        )
        cross_corpus_df = expand_across(
            find_minhash_matches(subset_corpus, full_corpus, settings),
            subset_corpus.members(),
            full_corpus.members(),
        )
        return [
            Counter(collect_rows(select_pair_columns(pairs_df)))
            for pairs_df in (self_join_df, cross_corpus_df)
        ]

    expected = run_search()
    for name, value in {
        "MIN_SIFTED_KEYS": 0,
        "MIN_BUNDLED_CANDIDATES": 0,
        "BUNDLE_SETS": 5,
        "TILE_SETS": 64,
    }.items():
        monkeypatch.setattr(buckets, name, value)
    monkeypatch.setattr(corpus, "MIN_ITEMS_LEFT_IN_PLACE", 0)
    assert all(expected) and run_search() == expected


@pytest.mark.parametrize(("limit", "expected"), [(0.0, []), (1.0, [(1, 2, 0.0)])])
def test_approximate_search_at_boundary_thresholds(spark, limit, expected):
    input_corpus = make_corpus(spark, {1: {5}, 2: {5}, 3: {6}})
    pairs_df = find_minhash_pairs(input_corpus, SearchSettings(max_distance=limit))
    assert_same_rows(
        select_pair_columns(expand_set_pairs(pairs_df, input_corpus.members())),
        expected,
    )


def test_threshold_is_inclusive_for_exact_and_exclusive_for_approximate_search(spark):
    input_corpus = make_corpus(spark, {1: {0, 1, 2}, 2: {0, 1, 2, 3}})
    assert exact_pairs(input_corpus, 0.25).count() == 1
    assert (
        find_minhash_pairs(input_corpus, SearchSettings(max_distance=0.25)).count() == 0
    )


def test_duplicate_pairs_are_counted_without_expansion(spark):
    df = spark.range(200_000).selectExpr(
        "id", "sequence(0, if(id < 150000, 9, 10)) AS elements"
    )
    pairs_df = with_pair_count(exact_pairs(Corpus.of(df, "id")))
    assert collect_rows(pairs_df.agg(F.count("*"), F.sum("n_pairs"))) == [
        (3, 200_000 * 199_999 // 2)
    ]


def test_pairs_of_heavily_duplicated_set_are_distributed_across_partitions(spark):
    input_corpus = Corpus.of(
        spark.range(5000).selectExpr("id", "array(1L) AS elements"), "id"
    )
    partition_counts = dict(
        expand_set_pairs(exact_pairs(input_corpus), input_corpus.members())
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(partition_counts.values()) == 5000 * 4999 // 2
    assert max(partition_counts.values()) < sum(partition_counts.values()) / 3


@pytest.mark.parametrize("n_families", [0, 1, 5])
def test_spanning_links_preserve_connected_components(spark, monkeypatch, n_families):
    """Adjacent clusters are connected by a single pair of boundary members that are not close to any cluster leader."""
    monkeypatch.setattr(spanning, "LARGE_FAMILY", 100)
    sets = random_sets(5, 90)
    for cluster_index, size in enumerate([150] * n_families + [80]):
        start = 10_000 + 34 * cluster_index + 50 * (cluster_index > 2)
        members = [
            {*range(start, start + 100), -start * 1000 - member}
            for member in range(size)
        ]
        members += [
            set(range(start + offset, start + offset + 100))
            for offset in (-10, -5, 5, 10)
        ]
        sets |= dict(enumerate(map(frozenset, members), 1000 * (cluster_index + 1)))
    edges = collect_rows(spanning.find_spanning_links(make_corpus(spark, sets), 0.3))
    pairs = find_similar_pairs(sets)
    first_ids = {sets[set_id]: set_id for set_id in sorted(sets, reverse=True)}
    expected = {
        set_id: component
        for set_id, component in ReferenceGraph(
            (*pair, 0) for pair in pairs
        ).cluster_of.items()
        if set_id in first_ids.values()
    }
    assert {a: a for a, _ in edges} | ReferenceGraph(
        (a, b, 0) for a, b in edges
    ).cluster_of == expected
    assert len(edges) < len(pairs) / 2 or not n_families


@pytest.mark.parametrize("limit", [0.05, 0.3, 0.5, 0.7, 0.95])
def test_banding_preserves_recall_of_configured_hash_tables(limit):
    for n_tables in (1, 5, 20):
        banding = Banding.of(
            SearchSettings(max_distance=limit, num_hash_tables=n_tables)
        )
        assert banding.miss_chance(limit) <= limit**n_tables * (1 + 1e-4)


def test_unrelated_sets_do_not_affect_results(spark):
    df = spark.range(2000).selectExpr(
        "id", "sequence(id div 2 * 200, id div 2 * 200 + 70 + id % 2 * 29) AS elements"
    )
    padded_corpus = Corpus.of(
        df.union(spark.range(-9000, 0).selectExpr("id", "array(id)")), "id"
    )
    baseline_pairs, padded_pairs = (
        sorted(
            collect_rows(
                select_pair_columns(
                    expand_set_pairs(
                        find_minhash_pairs(
                            input_corpus, SearchSettings(num_hash_tables=1)
                        ),
                        input_corpus.members(),
                    )
                )
            )
        )
        for input_corpus in (Corpus.of(df, "id"), replace(padded_corpus, n_sets=10**8))
    )
    assert baseline_pairs == padded_pairs and 500 < len(baseline_pairs) < 900


@pytest.mark.parametrize("rows_per_band", [1, 4, 8])
def test_minhash_recall_matches_theoretical_rate(spark, rows_per_band):
    """Use consecutive integers, the worst-case input for simple hash functions."""
    df = spark.range(8000).selectExpr(
        "id", "sequence(id div 2 * 50, id div 2 * 50 + 29 + id % 2 * 10) AS elements"
    )
    settings = SearchSettings(
        num_hash_tables=1, rows_per_band=rows_per_band, max_distance=0.26
    )
    n_found = find_minhash_pairs(Corpus.of(df, "id"), settings).count()
    assert n_found / 4000 == pytest.approx(
        1 - Banding.of(settings).miss_chance(0.25), abs=0.025
    )


def test_results_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(600).selectExpr(
        "id", "sequence(id div 2 * 50, id div 2 * 50 + 29 + id % 2 * 10) AS elements"
    )

    def run_search(n_partitions, seed):
        input_corpus = Corpus.of(df.repartition(n_partitions), "id")
        pairs_df = find_minhash_pairs(
            input_corpus, SearchSettings(num_hash_tables=1, seed=seed)
        )
        return Counter(
            collect_rows(
                select_pair_columns(expand_set_pairs(pairs_df, input_corpus.members()))
            )
        )

    assert run_search(1, seed=42) == run_search(7, seed=42) != run_search(7, seed=43)


def test_rejects_out_of_range_distance_threshold(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_pairs(make_corpus(spark, {1: {1}}), 1.5)
