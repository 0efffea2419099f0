"""Reports on the pairs stored by previous runs. ``runs`` is the run log, with one row per ``run_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinsift.functions.scores import outcome, scores
from twinsift.operators.graph.links import (
    symmetrize_links,
    build_links,
    normalize_pairs,
)
from twinsift.runtime import materialize
from twinsift.settings import MAX_DISTANCE, MAX_REPORTED_PAIRS

PAIR_COLUMNS = ("page_id_a", "title_a", "page_id_b", "title_b", "jaccard_dist")
CLOSEST_FIRST = ("jaccard_dist", "page_id_a", "page_id_b", "title_a", "title_b")

_SUMMARY_AGGREGATES = (
    "count(*) AS total_pairs",
    "avg(jaccard_dist) AS avg_dist",
    "min(jaccard_dist) AS min_dist",
)
_VALIDATION_CHECKS = {
    "unknown_run": "logged IS NULL",
    "self": "page_id_a = page_id_b",
    "mirrored": "page_id_a > page_id_b",
    "repeated": "n_copies > 1",
    "over_limit": f"jaccard_dist >= coalesce(max_distance, {MAX_DISTANCE}D)",
}


def get_top_pairs_with_totals(
    pairs: DataFrame, count: int = MAX_REPORTED_PAIRS
) -> DataFrame:
    """Return one run's closest pairs ranked by ``pair_rank``, with summary statistics over all pairs on each row."""
    closest = pairs.orderBy(*CLOSEST_FIRST).limit(count)
    ranked = closest.select(
        F.row_number().over(Window.orderBy(*CLOSEST_FIRST)).alias("pair_rank"),
        *PAIR_COLUMNS,
    )
    totals = pairs.selectExpr(*_SUMMARY_AGGREGATES).select(F.struct("*")).scalar()
    return ranked.withColumn("totals", totals).select(*ranked.columns, "totals.*")


def summarize_runs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's stored row count and mean and minimum distance. Searches with no results get a count of 0."""
    search_runs = runs.filter("job_kind = 'pairs'").select("run_id")
    totals = pairs.groupBy("run_id").agg(*map(F.expr, _SUMMARY_AGGREGATES))
    return totals.join(search_runs, "run_id", "full").fillna(0, ["total_pairs"])


def get_top_pairs_per_run(
    pairs: DataFrame, count: int = MAX_REPORTED_PAIRS
) -> DataFrame:
    """Return each run's closest pairs ranked by ``pair_rank``. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(*CLOSEST_FIRST))
    return pairs.select("run_id", rank.alias("pair_rank"), *PAIR_COLUMNS).filter(
        F.col("pair_rank") <= count
    )


def compute_distance_histogram(pairs: DataFrame, n_bins: int = 20) -> DataFrame:
    """Count distinct pairs per run and distance bin, along with the cumulative count and fraction."""
    bin_no = F.expr(f"int(least(floor(dist * {n_bins}), {n_bins - 1})) AS bin_no")
    return (
        build_links(pairs, "run_id")
        .groupBy("run_id", bin_no)
        .agg(F.count("*").alias("n_pairs"))
        .withColumn(
            "n_up_to", F.expr("sum(n_pairs) OVER (PARTITION BY run_id ORDER BY bin_no)")
        )
        .withColumn(
            "share_up_to", F.expr("n_up_to / sum(n_pairs) OVER (PARTITION BY run_id)")
        )
    )


def profile_neighbors(pairs: DataFrame) -> DataFrame:
    """Return each page's neighbor count, nearest neighbor (ties broken by lowest ID) and run count across all runs."""
    return (
        symmetrize_links(normalize_pairs(pairs, "run_id"))
        .groupBy("node")
        .agg(
            F.count_distinct("partner").alias("n_partners"),
            F.min(F.struct("dist", "partner")).alias("closest"),
            F.count_distinct("run_id").alias("n_runs"),
        )
        .selectExpr(
            "node AS page_id",
            "n_partners",
            "closest.partner AS closest_page_id",
            "closest.dist AS closest_dist",
            "n_runs",
        )
    )


def validate_output(pairs: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate stored pairs against the invariants of the search output.

    Returns the violation counts per run, and the invalid rows with their failed checks listed in ``faults``.
    """
    pair_key = ["run_id", "low", "high"]
    keyed_pairs = pairs.selectExpr(
        "*",
        "least(page_id_a, page_id_b) AS low",
        "greatest(page_id_a, page_id_b) AS high",
    )
    run_log = runs.selectExpr("run_id", "max_distance", "true AS logged")
    pair_counts = materialize(
        keyed_pairs.groupBy(pair_key).agg(F.count("*").alias("n_copies"))
    )
    checks_sql = ", ".join(
        f"if({condition}, '{check}', NULL)"
        for check, condition in _VALIDATION_CHECKS.items()
    )
    invalid_pairs = materialize(
        keyed_pairs.join(
            pair_counts.filter(_VALIDATION_CHECKS["repeated"]), pair_key, "left"
        )
        .join(run_log, "run_id", "left")
        .selectExpr(*pairs.columns, f"array_compact(array({checks_sql})) AS faults")
        .filter("size(faults) > 0")
    )
    counted_checks = ("self", "mirrored", "over_limit")
    violation_counts = invalid_pairs.groupBy("run_id").agg(
        *(
            F.count_if(F.array_contains("faults", check)).alias(f"n_{check}")
            for check in counted_checks
        )
    )
    report = (
        pair_counts.groupBy("run_id")
        .agg(
            F.expr("sum(n_copies) AS n_rows"), F.expr("sum(n_copies - 1) AS n_repeats")
        )
        .join(violation_counts, "run_id", "left")
        .fillna(0)
        .join(run_log, "run_id", "left")
        .withColumn("known_run", F.col("logged").isNotNull())
        .select(
            "run_id",
            "known_run",
            "n_rows",
            "n_self",
            "n_mirrored",
            "n_repeats",
            "n_over_limit",
        )
        .withColumn(
            "is_valid",
            F.expr("known_run AND n_self + n_mirrored + n_repeats + n_over_limit = 0"),
        )
    )
    return report, invalid_pairs


def _runs_with_baseline(runs: DataFrame) -> DataFrame:
    return runs.filter("baseline_run_id IS NOT NULL").select(
        "run_id", "baseline_run_id"
    )


def diff_against_baseline(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Label each pair in a run or its baseline with an ``outcome``: ``tp`` (both), ``fp`` (run) or ``fn`` (baseline)."""
    links = normalize_pairs(pairs, "run_id").drop("dist")
    compared_runs = _runs_with_baseline(runs)
    run_pairs = links.join(compared_runs, "run_id")
    baseline_pairs = links.withColumnRenamed("run_id", "baseline_run_id").join(
        compared_runs, "baseline_run_id"
    )
    return (
        run_pairs.withColumn("found", F.lit(True))
        .unionByName(baseline_pairs.withColumn("found", F.lit(False)))
        .groupBy(
            "run_id",
            "baseline_run_id",
            F.col("low").alias("page_id_a"),
            F.col("high").alias("page_id_b"),
        )
        .agg(outcome("found").alias("outcome"))
    )


def score_against_baseline(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each run against its baseline run.

    Only the run's own pairs are looked up, so a baseline shared by many runs is not replicated for each of them.
    """
    links = materialize(normalize_pairs(pairs, "run_id").drop("dist").distinct())
    compared_runs = _runs_with_baseline(runs)
    baseline_pairs = links.selectExpr(
        "run_id AS baseline_run_id", "low", "high", "true AS expected"
    )
    match_counts = (
        links.join(compared_runs, "run_id")
        .join(baseline_pairs, ["baseline_run_id", "low", "high"], "left")
        .groupBy("run_id")
        .agg(F.count("expected").alias("tp"), F.count("*").alias("n_found"))
    )
    return (
        compared_runs.join(match_counts, "run_id", "left")
        .join(
            baseline_pairs.groupBy("baseline_run_id").agg(
                F.count("*").alias("n_expected")
            ),
            "baseline_run_id",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "run_id",
            "baseline_run_id",
            "tp",
            "n_found - tp AS fp",
            "n_expected - tp AS fn",
        )
        .withColumns(scores(F.col("tp"), F.col("fp"), F.col("fn")))
    )
