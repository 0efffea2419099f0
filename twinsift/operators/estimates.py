"""Low-cost estimates for tuning search parameters before running a search."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.ragged import parent_indices, unpack
from twinsift.functions.text import distinct_tokens, token_codes
from twinsift.runtime import materialize
from twinsift.settings import SEED

# 2 ** 14 registers give a standard error below 1%.
HLL_REGISTER_BITS = 14
QUANTILE_ACCURACY = 10_000
# This group size keeps the standard error below 5% when there are two matching pairs per article.
ARTICLES_PER_GROUP = 256
DISTANCE_BINS = 1000
_TOKENS_PER_MATMUL = 8192


def estimate_vocabulary_sizes(articles: DataFrame, group_col: str) -> DataFrame:
    """Count articles and estimate distinct tokens per ``group_col`` value, plus a grand total row with a null key."""
    group_sketches = materialize(
        articles.select(
            group_col,
            F.posexplode_outer(distinct_tokens("text")).alias("place", "token"),
        )
        .groupBy(group_col)
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS n_articles"),
            F.hll_sketch_agg("token", HLL_REGISTER_BITS).alias("sketch"),
        )
    )
    overall = group_sketches.selectExpr(
        "coalesce(sum(n_articles), 0) AS n_articles", "hll_union_agg(sketch) AS sketch"
    )
    sketches = group_sketches.unionByName(overall, allowMissingColumns=True)
    return sketches.selectExpr(
        group_col,
        "n_articles",
        "coalesce(hll_sketch_estimate(sketch), 0) AS est_tokens",
    )


def estimate_size_quantiles(
    articles: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the distinct token count per article. The 100th percentile is the exact maximum."""
    summary = articles.select(F.size(distinct_tokens("text")).alias("size")).agg(
        F.count("*").alias("n_articles"),
        F.max("size").alias("largest"),
        F.percentile_approx(
            "size", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    per_pct = summary.select(
        "*",
        F.inline(F.arrays_zip(F.lit(list(percentiles)), "quantiles")).alias(
            "pct", "quantile"
        ),
    )
    return per_pct.selectExpr(
        "pct", "n_articles", "if(pct = 100, largest, quantile) AS n_tokens"
    )


def _compute_group_histogram(panel: pa.Table) -> pa.Table:
    """Build one group's pairwise distance histogram, using binary matrix products for intersection sizes."""
    values, sizes = unpack(panel["elements"])
    _, token_indices, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = counts[token_indices] > 1
    rows = parent_indices(sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[token_indices[is_shared]]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for offset in range(0, np.count_nonzero(counts > 1), _TOKENS_PER_MATMUL):
        in_chunk = (columns >= offset) & (columns < offset + _TOKENS_PER_MATMUL)
        matrix = np.zeros(
            (len(sizes), columns[in_chunk].max() - offset + 1), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - offset] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    a, b = np.triu_indices(len(sizes), 1)
    unions = sizes[a] + sizes[b] - overlaps[a, b]
    bins, n_sampled = np.unique(
        (unions - overlaps[a, b]) * DISTANCE_BINS // unions, return_counts=True
    )
    return pa.table({"step": bins, "n_sampled": n_sampled})


def sample_pair_distances(
    articles: DataFrame, seed: int = SEED
) -> tuple[DataFrame, int]:
    """Return a distance histogram of randomly sampled pairs and the number of articles with at least one token.

    Articles are randomly assigned to small groups and compared pairwise within each group. Every pair is
    equally likely to be sampled, the cost is linear, and each article is shuffled once. The ``step`` column holds
    the bin index, floor(d * DISTANCE_BINS) for a distance d.
    """
    sets = materialize(
        articles.select("page_id", token_codes("text").alias("elements"))
    ).filter("size(elements) > 0")
    n_articles = sets.count()
    n_groups = max(n_articles // ARTICLES_PER_GROUP, 1)
    assigned = sets.selectExpr(
        f"pmod(xxhash64({seed}, page_id), {n_groups}) AS panel", "elements"
    )
    histograms = assigned.groupBy("panel").applyInArrow(
        _compute_group_histogram, "step bigint, n_sampled bigint"
    )
    return (
        histograms.groupBy("step").agg(F.sum("n_sampled").alias("n_sampled")),
        n_articles,
    )


def _average_over_histogram(
    histogram: DataFrame, param_col: str, param_values: Sequence[int], expr: str
) -> DataFrame:
    """Compute the ``mean`` of ``expr`` over the sampled pairs for each parameter value.

    The histogram has at most one row per bin. Summing it as a sorted array makes the floating-point result reproducible.
    """
    sum_template = "aggregate(steps, 0.0D, (total, s) -> total + s.n_sampled * {})"
    return (
        histogram.selectExpr(
            "sort_array(collect_list(struct(step, n_sampled))) AS steps"
        )
        .withColumn(param_col, F.explode(F.lit(list(param_values))))
        .selectExpr(
            param_col,
            f"try_divide({sum_template.format(expr)}, {sum_template.format(1)}) AS mean",
        )
    )


def estimate_pair_counts(
    articles: DataFrame, threshold_pcts: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Estimate the number of pairs strictly below each distance threshold, given as a percentage."""
    histogram, n_articles = sample_pair_distances(articles, seed)
    below_threshold = f"int(s.step * 100 < threshold_pct * {DISTANCE_BINS})"
    fractions = _average_over_histogram(
        histogram, "threshold_pct", threshold_pcts, below_threshold
    )
    estimate_expr = (
        f"coalesce(bigint(round(mean * {math.comb(n_articles, 2)}D)), 0) AS est_pairs"
    )
    return fractions.selectExpr(
        "threshold_pct", f"{n_articles}L AS n_articles", estimate_expr
    )


def estimate_candidate_shares(
    articles: DataFrame, table_counts: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Estimate the fraction of pairs that share an LSH bucket for each table count, with one hash function per table."""
    histogram, n_articles = sample_pair_distances(articles, seed)
    collision_prob = (
        f"(1 - pow(least((s.step + 0.5D) / {DISTANCE_BINS}, 1), num_hash_tables))"
    )
    fractions = _average_over_histogram(
        histogram, "num_hash_tables", table_counts, collision_prob
    )
    return fractions.selectExpr(
        "num_hash_tables", f"{n_articles}L AS n_articles", "mean AS est_share"
    )
