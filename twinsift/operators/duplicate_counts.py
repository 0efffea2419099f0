"""Count near duplicates by threshold, shard and contributor.

All counts are exact and are computed on pairs of distinct sets, so pairs of exact duplicates are never enumerated.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.frames import explode_records
from twinsift.functions.sets import min_threshold_pct
from twinsift.operators.near_duplicates import token_corpus
from twinsift.operators.similarity.corpus import (
    Corpus,
    Members,
    expand_across,
    with_pair_count,
)
from twinsift.operators.similarity.exact import exact_pairs
from twinsift.operators.similarity.spanning import find_spanning_links
from twinsift.runtime import materialize
from twinsift.settings import MAX_DISTANCE


def sweep_thresholds(articles: DataFrame, threshold_pcts: Sequence[int]) -> DataFrame:
    """Count the pairs strictly below each distance threshold (in percent), and the articles in those pairs."""
    pairs = with_pair_count(
        exact_pairs(token_corpus(articles, "page_id"), max(threshold_pcts) / 100)
    )
    # Count articles on both sides of a pair, but assign the pair count to one side to avoid double counting.
    sides_sql = """array(
        struct(set_id_a AS set_id, copies_a AS copies, n_pairs),
        struct(set_id_b AS set_id, copies_b AS copies, 0L AS n_pairs)
    )"""
    pairs_below = (
        F.expr(f"sum(if(from_pct <= {pct}, n_pairs, 0)) AS below_{pct}")
        for pct in threshold_pcts
    )
    set_stats = (
        pairs.select(
            min_threshold_pct(F.col("n_common"), F.col("n_union")).alias("from_pct"),
            F.inline(F.expr(sides_sql)),
        )
        .groupBy("set_id", "copies")
        .agg(F.min("from_pct").alias("from_pct"), *pairs_below)
    )
    totals = explode_records(
        {
            "threshold_pct": pct,
            "n_pairs": F.sum(f"below_{pct}"),
            "n_articles": F.expr(f"sum(if(from_pct <= {pct}, copies, 0))"),
        }
        for pct in threshold_pcts
    )
    return set_stats.select(totals).fillna(0)


def compute_shard_matrix(
    articles: DataFrame, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Compute the near-duplicate pair count, mean distance and share of all pairs for each unordered ``shard`` pair."""
    corpus = token_corpus(articles, "page_id", "shard")
    shard_counts = Members.of(
        materialize(corpus.items.groupBy("set_id", "shard").count())
    )
    pairs = expand_across(
        exact_pairs(corpus, max_distance, inclusive=False), shard_counts, shard_counts
    )
    matrix = materialize(
        pairs.filter("set_id_a != set_id_b OR shard_a <= shard_b")
        .selectExpr(
            "least(shard_a, shard_b) AS shard_a",
            "greatest(shard_a, shard_b) AS shard_b",
            "if(set_id_a = set_id_b AND shard_a = shard_b, count_a * (count_a - 1) div 2, count_a * count_b) AS weight",
            "jaccard_dist",
        )
        .filter("weight > 0")
        .groupBy("shard_a", "shard_b")
        .agg(
            F.sum("weight").alias("n_pairs"),
            F.expr("sum(weight * jaccard_dist) / sum(weight) AS avg_dist"),
        )
    )
    return matrix.withColumn(
        "pair_share", F.col("n_pairs") / matrix.select(F.sum("n_pairs")).scalar()
    )


def _find_duplicated_items(corpus: Corpus, max_distance: float) -> DataFrame:
    """Return the items that have a near duplicate within their scope."""
    linked_ids = (
        find_spanning_links(corpus, max_distance)
        .selectExpr("explode(array(low, high)) AS first_id")
        .distinct()
    )
    return corpus.items.join(
        corpus.sets.join(linked_ids, "first_id", "left_semi"), "set_id", "left_semi"
    )


def compute_contributor_shares(
    articles: DataFrame, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Count articles per ``contributor`` (including null) and those with a near duplicate by any or the same author.

    Duplicates found by the first search are searched again, scoped by contributor.
    """
    corpus = token_corpus(articles, "page_id", "contributor")
    # Wrap the contributor in a struct so that null is treated as a regular scope value.
    duplicated = Corpus.of(
        _find_duplicated_items(corpus, max_distance).withColumn(
            "scope", F.struct("contributor")
        ),
        "page_id",
    )
    items_by_metric = {
        "n_articles": corpus.items,
        "n_duplicated": duplicated.items,
        "n_self_duplicated": _find_duplicated_items(duplicated, max_distance),
    }
    tagged = (
        df.select("contributor", F.lit(metric).alias("kind"))
        for metric, df in items_by_metric.items()
    )
    return (
        reduce(DataFrame.union, tagged)
        .groupBy("contributor")
        .agg(
            *(
                F.count_if(F.col("kind") == metric).alias(metric)
                for metric in items_by_metric
            )
        )
        .withColumn("duplicate_share", F.expr("n_duplicated / n_articles"))
    )
