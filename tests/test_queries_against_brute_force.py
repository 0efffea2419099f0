"""Test feature hashing, approximate search and graph queries against pure-Python reference implementations."""

from collections import Counter
from itertools import permutations

import pytest

from tests.brute_force import (
    ReferenceGraph,
    find_similar_pairs,
    features,
    first_revision_text,
    is_article,
    murmur3,
    load_article_texts,
    table,
    tokens,
)
from tests.compare import assert_high_recall, assert_same_rows, collect_rows
from twinsift.functions.minhash import PRIME, MinHashModel
from twinsift.queries import articles, clusters, duplicates, vectors


def qualifies(edit):
    return edit["change_kind"] != "delete" and is_article(edit["ns"], edit["text"])


@pytest.mark.parametrize(
    "query", [articles.article_features, articles.article_vector_table]
)
def test_article_features(spark, data_dir, query):
    titles = {page["id"]: page["title"] for page in table(data_dir, "raw_pages")}
    expected = [
        (page_id, titles[page_id], sorted(features(text)))
        for page_id, text in load_article_texts(data_dir).items()
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_feature_collision_profile(spark, data_dir):
    all_texts = load_article_texts(data_dir).values()
    expected = []
    vocabulary = set().union(*map(tokens, all_texts))
    for n_features in (65536, 131072, 262144, 524288):
        bucket_counts = Counter(murmur3(token) % n_features for token in vocabulary)
        n_lost = sum(
            len(tokens(text)) - len(features(text, n_features)) for text in all_texts
        )
        expected.append(
            (
                n_features,
                len(vocabulary),
                len(bucket_counts),
                sum(n for n in bucket_counts.values() if n > 1),
                n_lost,
            )
        )
    assert_same_rows(articles.feature_collision_profile(spark, data_dir), expected)


def test_feature_size_pair_drift(spark, data_dir):
    texts_by_id = load_article_texts(data_dir)
    expected = []
    token_pairs = find_similar_pairs(
        {page_id: tokens(text) for page_id, text in texts_by_id.items()}
    ).keys()
    for n_features in (4096, 65536, 131072, 262144, 524288):
        hashed_pairs = find_similar_pairs(
            {
                page_id: features(text, n_features)
                for page_id, text in texts_by_id.items()
            }
        ).keys()
        expected.append(
            (
                n_features,
                len(token_pairs),
                len(hashed_pairs),
                len(hashed_pairs - token_pairs),
                len(token_pairs - hashed_pairs),
            )
        )
    assert_same_rows(duplicates.feature_size_pair_drift(spark, data_dir), expected)


def test_minhash_model_fit(spark, data_dir):
    hash_functions = MinHashModel.draw(5, 42).functions
    assert len({hash_function[1:] for hash_function in hash_functions}) == 5
    assert all(0 < a < PRIME and 0 <= b < PRIME for _, a, b in hash_functions)
    expected = [
        (
            page_id,
            function_id,
            a,
            b,
            min(((index + 1) * a + b) % 2038074743 for index in indices),
        )
        for page_id, indices, _ in collect_rows(
            vectors.vector_index_sets(spark, data_dir)
        )
        for function_id, a, b in hash_functions
        if indices
    ]
    assert_same_rows(vectors.minhash_model_fit(spark, data_dir), expected)


def test_namespace_near_duplicates(spark, data_dir):
    pages = {
        page["id"]: page
        for page in table(data_dir, "raw_pages")
        if is_article(0, first_revision_text(page))
    }
    expected = []
    for ns in {page["ns"] for page in pages.values()} - {None}:
        token_sets = {
            page_id: tokens(first_revision_text(page))
            for page_id, page in pages.items()
            if page["ns"] == ns
        }
        expected += [
            (ns, a, pages[a]["title"], b, pages[b]["title"], distance)
            for (a, b), distance in find_similar_pairs(token_sets).items()
        ]
    assert_high_recall(duplicates.namespace_near_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "answer"),
    [
        (clusters.cluster_cohesion, ReferenceGraph.cohesion),
        (clusters.cluster_leaders, ReferenceGraph.leaders),
        (clusters.pair_core_numbers, ReferenceGraph.cores),
        (clusters.pair_review_forest, ReferenceGraph.forest),
    ],
)
def test_graph_query(spark, data_dir, query, answer):
    graph = ReferenceGraph(
        (row["page_id_a"], row["page_id_b"], row["jaccard_dist"])
        for row in table(data_dir, "run_pairs")
    )
    assert_same_rows(query(spark, data_dir), answer(graph))


def test_article_excerpts(spark, data_dir):
    token_sets = {
        page_id: tokens(text) for page_id, text in load_article_texts(data_dir).items()
    }
    expected = []
    for a, b in permutations(token_sets, 2):
        size_a = len(token_sets[a])
        n_common = len(token_sets[a] & token_sets[b])
        n_union = size_a + len(token_sets[b]) - n_common
        if (
            size_a >= 20
            and 10 * n_common >= 9 * size_a
            and 10 * n_common <= 7 * n_union
        ):
            expected.append(
                (
                    a,
                    b,
                    size_a,
                    len(token_sets[b]),
                    n_common / size_a,
                    n_common / n_union,
                )
            )
    assert_same_rows(duplicates.article_excerpts(spark, data_dir), expected)
