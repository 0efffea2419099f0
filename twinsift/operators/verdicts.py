"""Convert manual reviews of article pairs into training labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.frames import (
    explode_records,
    broadcast_if_small,
    force_shuffle_join,
    with_both_sides,
    with_jaccard_distance,
)
from twinsift.functions.sets import min_threshold_pct
from twinsift.functions.text import token_codes
from twinsift.runtime import materialize_and_count, materialize


def labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict as ``label``, with its ``review_id``, per unordered pair of distinct pages."""
    return (
        reviews.filter("is_duplicate IS NOT NULL AND page_id_a != page_id_b")
        .groupBy(
            F.least("page_id_a", "page_id_b").alias("page_id_a"),
            F.greatest("page_id_a", "page_id_b").alias("page_id_b"),
        )
        .agg(
            F.expr(
                "max(struct(reviewed_at, review_id, is_duplicate AS label)) AS latest"
            )
        )
        .select("page_id_a", "page_id_b", "latest.label", "latest.review_id")
    )


def build_labelled_pairs(
    reviews: DataFrame, articles: DataFrame, *feature_cols: Column | str
) -> DataFrame:
    """Join labelled pairs to the ``feature_cols`` of both articles, computed for reviewed articles only."""
    pairs, n_pairs = materialize_and_count(labels(reviews))
    reviewed_ids = broadcast_if_small(
        pairs.selectExpr("explode(array(page_id_a, page_id_b)) AS page_id"), 2 * n_pairs
    )
    features = materialize(
        articles.join(reviewed_ids, "page_id", "left_semi").select(
            "page_id", *feature_cols
        )
    )
    return with_both_sides(pairs, force_shuffle_join(features), "page_id")


def score_thresholds(
    reviews: DataFrame, articles: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Score each percentage threshold against the labels; ``is_best`` marks the lowest one with the highest F1."""
    labelled = build_labelled_pairs(
        reviews, articles, token_codes("text").alias("elements")
    )
    pairs = with_jaccard_distance(labelled, "elements_a", "elements_b")
    by_distance = pairs.groupBy(
        min_threshold_pct(F.col("n_common"), F.col("n_union")).alias("from_pct"),
        "label",
    ).count()
    counts = explode_records(
        {
            "threshold_pct": pct,
            "tp": F.expr(f"sum(count) FILTER (WHERE label AND from_pct <= {pct})"),
            "fp": F.expr(f"sum(count) FILTER (WHERE NOT label AND from_pct <= {pct})"),
            "n_duplicates": F.expr("sum(count) FILTER (WHERE label)"),
        }
        for pct in threshold_pcts
    )
    return (
        by_distance.select(counts)
        .fillna(0)
        .selectExpr("threshold_pct", "tp", "fp", "n_duplicates - tp AS fn")
        .withColumn("f1", F.expr("if(tp + fp > 0, 2 * tp / (2 * tp + fp + fn), NULL)"))
        .withColumn(
            "is_best",
            F.expr(
                "f1 IS NOT NULL AND row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1"
            ),
        )
    )
