"""Find a subset of near-duplicate pairs that yields the same connected components as all pairs.

A million pages built from one template produce half a trillion pairs, but clustering needs only a million. Large
families of similar sets are therefore found first by comparing sets with a few random leaders. The exact search then
covers every pair that is not within a single family, so the clusters are exact regardless of the leaders chosen.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.frames import (
    broadcast_if_small,
    force_shuffle_join,
    with_both_sides,
    with_jaccard_distance,
)
from twinsift.operators.graph.components import clusters
from twinsift.operators.ordering import number_rows
from twinsift.operators.similarity.corpus import Corpus
from twinsift.operators.similarity.exact import find_exact_matches, exact_pairs
from twinsift.operators.similarity.lsh import Banding, with_band_keys
from twinsift.runtime import materialize_and_count, materialize, measured
from twinsift.settings import MAX_DISTANCE, SEED

# Below this size, comparing all pairs in a family is cheaper than handling it separately.
LARGE_FAMILY = 1024
# Leaders are drawn from a sample that contains about this many sets from a family of the minimum size.
SAMPLED_PER_FAMILY = 32
# Use long bands so that a large bucket indicates a family rather than pages that only share common words.
LEADER_BANDING = Banding(bands=16, rows=8)
# Higher distance thresholds give looser families, which need shorter bands or many members would match no leader.
WIDE_LEADER_BANDING = Banding(bands=24, rows=4)


def _to_links(set_pairs: DataFrame) -> DataFrame:
    return set_pairs.selectExpr("first_id_a AS low", "first_id_b AS high")


def _band_entries(sets: DataFrame, max_distance: float) -> DataFrame:
    banding = LEADER_BANDING if max_distance <= MAX_DISTANCE else WIDE_LEADER_BANDING
    return with_band_keys(sets, banding, SEED).selectExpr(
        "first_id", "explode(keys) AS key"
    )


def _link_to_leaders(corpus: Corpus, max_distance: float) -> DataFrame | None:
    """Return verified links from the sets in each large LSH bucket to its leader, or ``None`` if no bucket is large."""
    if corpus.n_sets < LARGE_FAMILY:
        return None
    leaders, n_leaders = materialize_and_count(
        _band_entries(
            corpus.sets.filter(
                f"pmod(hash(set_id), {LARGE_FAMILY}) < {SAMPLED_PER_FAMILY}"
            ),
            max_distance,
        )
        .groupBy("key")
        .agg(
            F.expr("min_by(first_id, xxhash64(key, first_id)) AS leader"),
            F.count("*").alias("n_sampled"),
        )
        .filter(F.col("n_sampled") >= SAMPLED_PER_FAMILY / 2)
    )
    if not n_leaders:
        return None
    assignments = _band_entries(corpus.sets, max_distance).join(
        broadcast_if_small(leaders, n_leaders), "key"
    )
    candidates = (
        assignments.filter("first_id != leader").select("first_id", "leader").distinct()
    )
    sets = force_shuffle_join(corpus.sets.select("first_id", "scope", "elements"))
    pairs = with_both_sides(
        candidates.toDF("first_id_a", "first_id_b"), sets, "first_id"
    ).filter("scope_a = scope_b")
    matches = with_jaccard_distance(pairs, "elements_a", "elements_b").filter(
        F.col("jaccard_dist") < max_distance
    )
    return materialize(_to_links(matches))


@dataclass(frozen=True)
class Families:
    """Large clusters of similar sets, with the ``links`` that connect them and each member's ``family`` ID."""

    links: DataFrame
    members: DataFrame
    count: int

    @classmethod
    def of(cls, corpus: Corpus, max_distance: float) -> "Families | None":
        """Find the families, or return ``None`` if there are no leaders. ``first_id`` must be unique across scopes."""
        links = _link_to_leaders(corpus, max_distance)
        if links is None:
            return None
        members = materialize(
            clusters(links).filter(F.col("cluster_size") >= LARGE_FAMILY)
        )
        family_ids = number_rows(
            members.select("cluster_id").distinct(), ["cluster_id"], "family"
        )
        members = members.join(family_ids, "cluster_id").join(
            corpus.sets.selectExpr("first_id AS node", "set_id"), "node"
        )
        members, metrics = measured(
            members.select("set_id", "family"), count=F.max("family") + 1
        )
        return cls(links, members, **metrics)

    def labelled(self, corpus: Corpus) -> Corpus:
        """Return the corpus with each set's ``family`` ID, or null for sets outside any family."""
        return replace(
            corpus, sets=materialize(corpus.sets.join(self.members, "set_id", "left"))
        )

    def splits(self) -> list[tuple[str, str]]:
        """Return predicate pairs that together separate each member from all sets outside its family, in some order."""
        # Any two distinct family IDs differ in at least one bit.
        bits = range(max(self.count - 1, 0).bit_length())
        splits = [
            (f"bit_get(family, {bit}) = 0", f"bit_get(family, {bit}) = 1")
            for bit in bits
        ]
        return [("family IS NULL", "family IS NOT NULL"), *splits] if self.count else []

    def pairs_outside(
        self, labelled: Corpus, max_distance: float, inclusive: bool
    ) -> DataFrame:
        """Return all exact pairs except those within a family. Cross-family pairs may appear more than once."""
        pair_dfs = [
            exact_pairs(
                labelled.part("family IS NULL"), max_distance, inclusive=inclusive
            )
        ]
        for left, right in self.splits():
            pair_dfs.append(
                find_exact_matches(
                    labelled.part(left),
                    labelled.part(right),
                    max_distance,
                    inclusive=inclusive,
                )
            )
        return reduce(DataFrame.unionByName, pair_dfs)


def find_spanning_links(corpus: Corpus, max_distance: float) -> DataFrame:
    """Return enough links between ``first_id`` values to connect all sets strictly within ``max_distance``.

    A set with exact duplicates gets a self-loop. Corpus IDs must be unique across scopes.
    """
    families = Families.of(corpus, max_distance)
    if families is None:
        return _to_links(exact_pairs(corpus, max_distance, inclusive=False))
    remaining_pairs = families.pairs_outside(
        families.labelled(corpus), max_distance, inclusive=False
    )
    return families.links.union(_to_links(remaining_pairs))
