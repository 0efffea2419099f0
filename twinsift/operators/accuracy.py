"""Measure approximation error: pairs missed by the MinHash search, and pairs gained or lost through feature hashing."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.frames import (
    explode_records,
    broadcast_if_small,
    force_shuffle_join,
    with_both_sides,
    with_jaccard_distance,
)
from twinsift.functions.scores import outcome, scores
from twinsift.functions.text import codes, distinct_tokens
from twinsift.operators.features import fold_hashed_indices, with_hashed_indices_by_size
from twinsift.operators.similarity.corpus import (
    Corpus,
    expand_set_pairs,
    order_pair_sides,
    with_pair_count,
)
from twinsift.operators.similarity.exact import exact_pairs
from twinsift.operators.similarity.lsh import find_minhash_pairs
from twinsift.operators.similarity.screening import TOLERANCE
from twinsift.runtime import materialize_and_count, materialize
from twinsift.settings import MAX_DISTANCE, SearchSettings, validate_distance

_PLAIN_TOKENS = 0
# Sets above this token-to-feature ratio are treated as high-collision. This affects performance only, not results.
MAX_SQUEEZE = 1.1


def _classify_set_pairs(corpus: Corpus, settings: SearchSettings) -> DataFrame:
    """Label set pairs from either search with an ``outcome``: ``tp``, ``fp`` (MinHash only) or ``fn`` (exact only).

    The exact search includes pairs at the threshold, and empty sets if the corpus keeps them.
    """
    side_cols = ["set_id", "copies"]
    key_cols = [f"{name}_{side}" for name in side_cols for side in "ab"] + [
        "jaccard_dist"
    ]
    found = order_pair_sides(
        find_minhash_pairs(corpus, settings), side_cols
    ).selectExpr(*key_cols, "true AS found")
    expected = order_pair_sides(
        exact_pairs(corpus, settings.max_distance), side_cols
    ).selectExpr(*key_cols, "false AS found")
    return (
        found.union(expected).groupBy(key_cols).agg(outcome("found").alias("outcome"))
    )


def search_outcomes(
    corpus: Corpus, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return every page pair in the ground truth or the MinHash results, with its ``outcome``."""
    pairs = expand_set_pairs(_classify_set_pairs(corpus, settings), corpus.members())
    return pairs.select("page_id_a", "page_id_b", "jaccard_dist", "outcome")


def search_accuracy(
    corpus: Corpus, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return one row of counts and metrics for :func:`search_outcomes`, without expanding to page pairs."""
    counts = (
        f"coalesce(sum(n_pairs) FILTER (WHERE outcome = '{name}'), 0) AS {name}"
        for name in ("tp", "fp", "fn")
    )
    return (
        with_pair_count(_classify_set_pairs(corpus, settings))
        .selectExpr(*counts)
        .selectExpr("tp + fn AS n_ground_truth_pairs", "tp + fp AS n_lsh_pairs", "*")
        .withColumns(scores(F.col("tp"), F.col("fp"), F.col("fn")))
    )


def recall_on_tokens(
    token_pairs: DataFrame, corpus: Corpus, found_pairs: DataFrame
) -> DataFrame:
    """Return one row with the ground-truth pair count and the recall of ``found_pairs`` from a hashed ``corpus``.

    ``token_pairs`` holds token set pairs with counts. Equal sets hash identically, so the first page represents each.
    """
    hashed_set_ids = corpus.items.selectExpr("page_id AS first_id", "set_id")
    pair_key = "sort_array(array(set_id_a, set_id_b)) AS sets"
    return (
        with_both_sides(token_pairs, hashed_set_ids, "first_id")
        .selectExpr(pair_key, "n_pairs")
        .join(found_pairs.selectExpr(pair_key, "true AS found"), "sets", "left")
        .selectExpr(
            "coalesce(sum(n_pairs), 0) AS n_true",
            "sum(if(found, n_pairs, 0)) / sum(n_pairs) AS recall",
        )
    )


def _find_candidate_pairs(
    corpus: Corpus, encodings: dict[int, Column], max_distance: float
) -> DataFrame:
    """Return ``first_id_a`` and ``first_id_b`` for a superset of the token set pairs that match in any encoding.

    Hashing never grows the symmetric difference of two sets, and removes no more from their intersection than from
    either set. It therefore increases a distance at most by the factor by which it shrinks either set, so one search
    of a coarse encoding with a slightly relaxed threshold covers every encoding whose size is a multiple of it.
    Only pairs of two high-collision sets need a search in every encoding.
    """
    sizes = [size for size in encodings if size != _PLAIN_TOKENS]
    limit = min(max_distance * MAX_SQUEEZE + TOLERANCE, 1.0)
    coarsest_sizes = [
        size
        for size in sizes
        if not any(other < size and size % other == 0 for other in sizes)
    ]
    candidates, high_collision = [], []
    for size in coarsest_sizes:
        coarse = corpus.sets.withColumns(
            {"elements": encodings[size], "n_tokens": F.size("elements")}
        )
        coarse = materialize(
            coarse.select(
                "set_id", "scope", "elements", "copies", "first_id", "n_tokens"
            )
        )
        candidates.append(
            exact_pairs(replace(corpus, sets=coarse), limit).select(
                "first_id_a", "first_id_b"
            )
        )
        high_collision.append(
            coarse.filter(f"n_tokens > {MAX_SQUEEZE} * size(elements)").select(
                "first_id"
            )
        )
    high_collision, n_high_collision = materialize_and_count(
        reduce(DataFrame.union, high_collision)
    )
    if n_high_collision > 1:
        scopes = explode_records(
            {"scope": size, "elements": col.cast("array<bigint>")}
            for size, col in encodings.items()
        )
        subset = corpus.sets.join(
            broadcast_if_small(high_collision, n_high_collision),
            "first_id",
            "left_semi",
        )
        subset = Corpus.of(subset.select("first_id", scopes), "first_id")
        set_pairs = exact_pairs(subset, max_distance, inclusive=False).select(
            "set_id_a", "set_id_b"
        )
        candidates.append(
            expand_set_pairs(set_pairs, subset.members()).select(
                "first_id_a", "first_id_b"
            )
        )
    return order_pair_sides(
        reduce(DataFrame.union, candidates), ["first_id"]
    ).distinct()


def measure_hashing_drift(
    articles: DataFrame, sizes: Sequence[int], max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Count the pairs gained and lost by hashing at each feature space size, relative to plain token sets.

    An exact search finds every pair that could match as tokens or at any size, then each is measured in all encodings.
    """
    validate_distance(max_distance)
    finest = {
        size: max(other for other in sizes if other % size == 0) for size in sizes
    }
    hash_sizes = sorted(set(finest.values()))
    df = with_hashed_indices_by_size(
        articles.withColumn("tokens", distinct_tokens("text")),
        F.col("tokens"),
        hash_sizes,
    )
    hash_cols = [f"at_{size}" for size in hash_sizes]
    corpus = Corpus.of(
        df.select("page_id", codes("tokens").alias("elements"), *hash_cols),
        "page_id",
        per_set=hash_cols,
    )
    encodings = {_PLAIN_TOKENS: F.col("elements")} | {
        size: fold_hashed_indices(f"at_{finest[size]}", size) for size in sizes
    }

    pairs, n_pairs = materialize_and_count(
        _find_candidate_pairs(corpus, encodings, max_distance)
    )
    paired_ids = broadcast_if_small(
        pairs.selectExpr("explode(array(first_id_a, first_id_b)) AS first_id"),
        2 * n_pairs,
    )
    encoding_cols = (col.alias(f"form_{size}") for size, col in encodings.items())
    sets = corpus.sets.join(paired_ids, "first_id", "left_semi").select(
        "first_id", "set_id", "copies", *encoding_cols
    )
    pairs = with_pair_count(
        with_both_sides(pairs, force_shuffle_join(sets), "first_id")
    )
    for size in encodings:
        pairs = with_jaccard_distance(pairs, f"form_{size}_a", f"form_{size}_b")
        pairs = pairs.withColumn(f"close_{size}", F.col("jaccard_dist") < max_distance)

    def count_pairs(condition: str) -> Column:
        return F.expr(f"coalesce(sum(n_pairs) FILTER (WHERE {condition}), 0)")

    return pairs.select(
        explode_records(
            {
                "num_features": size,
                "n_token_pairs": count_pairs(f"close_{_PLAIN_TOKENS}"),
                "n_feature_pairs": count_pairs(f"close_{size}"),
                "n_gained": count_pairs(f"close_{size} AND NOT close_{_PLAIN_TOKENS}"),
                "n_lost": count_pairs(f"close_{_PLAIN_TOKENS} AND NOT close_{size}"),
            }
            for size in sizes
        )
    )
