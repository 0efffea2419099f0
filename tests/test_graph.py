"""Tests for the graph operators, with ``links_per_task`` low enough to exercise the oversized-cluster code paths."""

import random
import sys
from itertools import pairwise
from unittest.mock import patch

import pytest

from tests.brute_force import ReferenceGraph
from tests.compare import assert_same_rows
from twinsift.operators.graph.cohesion import cohesion
from twinsift.operators.graph.components import ClusteredLinks, clusters
from twinsift.operators.graph.cores import core_numbers
from twinsift.operators.graph.forest import spanning_forest
from twinsift.operators.graph.leaders import leaders
from twinsift.operators.graph.links import build_links
from twinsift.runtime import store


def links(spark, pairs):
    return build_links(
        spark.createDataFrame(
            pairs, "page_id_a long, page_id_b long, jaccard_dist double"
        )
    )


@pytest.fixture(scope="module")
def pairs():
    """Return edges for two large clusters of different depth (one with a hub, one with a dense core) and some small ones."""
    rng = random.Random(5)
    edges = [(40, leaf) for leaf in range(80)] + [
        (node, node + 1) for node in range(70, 84)
    ]
    edges += [(rng.randrange(100, 160), rng.randrange(100, 115)) for _ in range(130)]
    edges += [
        (offset + rng.randrange(5), offset + rng.randrange(5))
        for offset in range(200, 260, 10)
        for _ in range(6)
    ]
    return [(a, b, rng.randrange(5) / 10) for a, b in edges]


@pytest.fixture(scope="module")
def clustered(spark, pairs):
    return ClusteredLinks.of(links(spark, pairs), links_per_task=12)


@pytest.mark.parametrize(
    ("operator", "answer"),
    [
        (cohesion, ReferenceGraph.cohesion),
        (leaders, ReferenceGraph.leaders),
        (core_numbers, ReferenceGraph.cores),
        (spanning_forest, ReferenceGraph.forest),
    ],
)
def test_operators_match_reference_on_mixed_cluster_sizes(
    clustered, pairs, operator, answer
):
    assert clustered.oversized.select("cluster_id").distinct().count() == 2
    assert not clustered.fitting.isEmpty()
    assert_same_rows(operator(clustered), answer(ReferenceGraph(pairs)))


def test_connected_components_on_chains_exceeding_links_per_task(spark):
    shuffled_nodes = random.Random(6).sample(range(3000), 3000)
    chains = [
        (a, b, 0.0)
        for nodes in (shuffled_nodes, range(5000, 8000))
        for a, b in zip(nodes, nodes[1:])
    ]
    assert_same_rows(
        clusters(links(spark, chains), links_per_task=200),
        ReferenceGraph(chains).clusters(),
    )


@pytest.mark.parametrize(
    ("operator", "answer", "chain"),
    [
        (
            cohesion,
            ReferenceGraph.cohesion,
            random.Random(7).sample(range(1, 2000, 2), 300),
        ),
        (
            core_numbers,
            ReferenceGraph.cores,
            random.Random(7).sample(range(1, 2000, 2), 300),
        ),
        (leaders, ReferenceGraph.leaders, range(1, 4000, 2)),
    ],
    ids=["depth", "cores", "leaders"],
)
def test_oversized_cluster_with_long_chain_converges_in_few_iterations(
    spark, operator, answer, chain
):
    pairs = [
        (a, b, 0.1)
        for a, b in (*((0, leaf) for leaf in range(2, 2000, 2)), *pairwise([0, *chain]))
    ]
    clustered = ClusteredLinks.of(links(spark, pairs), links_per_task=500)
    with patch.object(
        sys.modules[operator.__module__], "store", wraps=store
    ) as store_spy:
        assert_same_rows(operator(clustered), answer(ReferenceGraph(pairs)))
    assert store_spy.call_count <= 10
