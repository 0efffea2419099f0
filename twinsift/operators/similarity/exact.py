"""Exact similarity join: find all pairs within a distance threshold using the join keys from :mod:`.prefixes`.

The keys are only used to generate candidate pairs. Distances are always computed on the full sets.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.ragged import apply_in_batches
from twinsift.operators.similarity.buckets import (
    KEY_COST,
    KeyedSets,
    join_across,
    join_within,
)
from twinsift.operators.similarity.corpus import Corpus
from twinsift.operators.similarity.prefixes import prefix_chains, prefix_keys
from twinsift.operators.similarity.screening import UNLIMITED_REACH, sketch
from twinsift.settings import MAX_DISTANCE, validate_distance

# Elements are counted in a fixed number of hash slots, which caps the broadcast at 4 MiB for any vocabulary.
MAX_SLOT_BITS = 22
# Each extra element per key yields about KEY_GROWTH times as many keys and 10-100x fewer candidate pairs.
KEY_LENGTHS = (1, 2, 3)
KEY_GROWTH = 3
# Cost of generating and indexing one key in its cell, relative to comparing one candidate pair.
INDEXING_COST = 20
# Below this number of sets, longer keys are never worth the overhead.
MIN_SETS_FOR_LONG_KEYS = 100_000

# Salt applied to every element to keep counts and keys separate between scopes.
_SALT_EXPR = "xxhash64(scope)"


def _hash_to_slots(corpus: Corpus, n_slots: int) -> DataFrame:
    exploded = corpus.sets.selectExpr(
        f"{_SALT_EXPR} AS salt", "explode(elements) AS element"
    )
    return exploded.selectExpr(f"int((salt ^ element) & {n_slots - 1}) AS slot")


def broadcast_frequency_grades(
    corpus: Corpus, other: Corpus | None = None
) -> Broadcast:
    """Broadcast a one-byte grade per hash slot: its log-scaled number of potential pairs, where 0 means none."""
    n_elements = corpus.n_elements + (other.n_elements if other else 0)
    n_slots = 1 << min(n_elements.bit_length(), MAX_SLOT_BITS)
    slots = _hash_to_slots(corpus, n_slots)
    n_pairs = "count(*) * (count(*) - 1.0D)"
    if other:
        slots = slots.selectExpr("slot", "true AS own").union(
            _hash_to_slots(other, n_slots).selectExpr("slot", "false")
        )
        n_pairs = "1.0D * count_if(own) * count_if(NOT own)"
    slot_grades = slots.groupBy("slot").agg(
        F.expr(f"smallint(least(ceil(3 * log2(1 + {n_pairs})), 255)) AS grade")
    )
    shared_slots = slot_grades.filter("grade > 0").toArrow()
    grades = np.zeros(n_slots, np.uint8)
    grades[shared_slots["slot"].to_numpy()] = shared_slots["grade"].to_numpy()
    return corpus.sets.sparkSession.sparkContext.broadcast(grades)


def _keyed(
    corpus: Corpus,
    frequency_grades: Broadcast,
    max_distance: float | Column,
    length: int,
) -> KeyedSets:
    max_threshold = 1.0 if isinstance(max_distance, Column) else max_distance
    validate_distance(max_threshold)
    threshold = F.lit(max_distance).cast("double")

    def build_prefix_column(
        prefix_fn: Callable[..., pa.Array], key_type: str, scope_key: str
    ) -> Column:
        @F.arrow_udf(f"keys array<{key_type}>, reaches array<int>")
        def keys_and_reaches(
            sets: pa.Array, salts: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            batch_fn = partial(prefix_fn, grades=frequency_grades.value, length=length)
            return apply_in_batches(
                batch_fn, sets, salts.to_numpy(), thresholds.to_numpy()
            )

        # At a threshold of 1 even disjoint sets match, so the scope is the only join key.
        scope_prefix = F.expr(
            f"struct(array({scope_key}) AS keys, array({UNLIMITED_REACH}) AS reaches)"
        )
        return F.when(
            threshold < 1, keys_and_reaches("elements", F.expr(_SALT_EXPR), threshold)
        ).otherwise(scope_prefix)

    new_columns = {
        "max_distance": threshold,
        "sketch": sketch("elements", max_threshold),
    }
    if length > 1:
        new_columns["chains"] = build_prefix_column(prefix_chains, "int", "hash(scope)")
    rows = corpus.sets.withColumns(
        new_columns | {"prefix": build_prefix_column(prefix_keys, "bigint", _SALT_EXPR)}
    )
    n_keys = (int(corpus.n_elements * max_threshold) + corpus.n_sets) * KEY_GROWTH ** (
        length - 1
    )
    return KeyedSets(
        rows.selectExpr("* EXCEPT (prefix)", "prefix.*"),
        corpus.n_sets,
        n_keys,
        key_length=length,
    )


def _estimate_join_costs(sides: list[KeyedSets]) -> tuple[float, float, float]:
    """Estimate shuffle, indexing and comparison costs. Two-sided comparisons are approximated from each self-join."""
    loads = [side.load for side in sides]
    n_comparisons = math.prod(load.n_meetings for load in loads) ** (
        1 / len(sides)
    ) * len(sides)
    n_leads = sum(load.n_leads for load in loads)
    n_keys = sum(load.n_keys for load in loads)
    return KEY_COST * n_leads, INDEXING_COST * n_keys, n_comparisons


def _optimize_join_keys(
    max_distance: float | Column, *corpora: Corpus
) -> list[KeyedSets]:
    """Build the join inputs, increasing the key length while the cost estimated from a sample decreases."""
    frequency_grades = broadcast_frequency_grades(*corpora)
    plans = (
        [_keyed(corpus, frequency_grades, max_distance, length) for corpus in corpora]
        for length in KEY_LENGTHS
    )
    best_plan = next(plans)
    if min(corpus.n_sets for corpus in corpora) < MIN_SETS_FOR_LONG_KEYS:
        return best_plan
    for plan in plans:
        shuffle, indexing, comparison = _estimate_join_costs(best_plan)
        if (
            indexing + comparison <= KEY_GROWTH * indexing
            or shuffle + indexing + comparison <= sum(_estimate_join_costs(plan))
        ):
            break
        best_plan = plan
    return best_plan


def exact_pairs(
    corpus: Corpus,
    max_distance: float | Column = MAX_DISTANCE,
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Return all set pairs in a corpus within ``max_distance``, including self-pairs for duplicated sets.

    ``max_distance`` may be a column of ``corpus.sets`` that is constant within each scope.
    """
    pairs = join_within(*_optimize_join_keys(max_distance, corpus), inclusive)
    self_pairs = corpus.pairs_of_copies()
    return pairs.unionByName(
        self_pairs if inclusive else self_pairs.filter(F.lit(max_distance) > 0)
    )


def find_exact_matches(
    corpus: Corpus,
    other: Corpus,
    max_distance: float = MAX_DISTANCE,
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Return all set pairs between ``corpus`` (side ``a``) and ``other`` within ``max_distance``."""
    return join_across(*_optimize_join_keys(max_distance, corpus, other), inclusive)
