"""Aggregate and model metrics across previous runs. Inputs come from :mod:`twinsift.sources.metrics`."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.frames import explode_records, create_values_df
from twinsift.functions.scores import scores
from twinsift.runtime import materialize
from twinsift.settings import MAX_DISTANCE, NUM_HASH_TABLES, study_fractions

SCALING_METRICS = ("time_total_sec", "n_candidate_pairs")
STAGES = ("ingest_sample", "featurize", "lsh_join", "total")
# Two predictors are treated as collinear if their squared correlation is within this margin of 1.
COLLINEARITY_MARGIN = 1e-10


def compute_pooled_accuracy(metrics: DataFrame) -> DataFrame:
    """Compute micro-averaged precision and recall over all accuracy runs, per hash table count and threshold."""
    score_columns = scores(F.col("tp"), F.col("fp"), F.col("fn"))
    return (
        metrics.filter("skipped IS NOT NULL")
        .groupBy(
            F.coalesce("num_hash_tables", F.lit(NUM_HASH_TABLES)).alias(
                "num_hash_tables"
            ),
            F.coalesce("max_distance", F.lit(MAX_DISTANCE)).alias("max_distance"),
        )
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if("skipped").alias("n_skipped"),
            *(
                F.expr(f"sum(if(skipped, 0, coalesce({name}, 0))) AS {name}")
                for name in ("tp", "fp", "fn")
            ),
        )
        .withColumns({name: score_columns[name] for name in ("precision", "recall")})
    )


def fit_growth_curves(scaling_points: DataFrame) -> DataFrame:
    """Fit a power law in the sample fraction for each run and metric, and extrapolate it to the full dump."""
    return (
        scaling_points.unpivot(
            ["run_id", "sample_fraction"], list(SCALING_METRICS), "measure", "value"
        )
        .filter("value > 0 AND sample_fraction > 0")
        .groupBy("run_id", "measure")
        .agg(
            F.expr("int(count(*)) AS n_points"),
            F.expr("min(sample_fraction) < max(sample_fraction) AS varied"),
            F.expr("regr_slope(ln(value), ln(sample_fraction)) AS slope"),
            F.expr("regr_intercept(ln(value), ln(sample_fraction)) AS intercept"),
        )
        .filter("varied")
        .selectExpr(
            "run_id",
            "measure",
            "n_points",
            "round(slope, 6) AS exponent",
            "exp(intercept) AS full_estimate",
        )
    )


def fit_runtime_models(scaling_points: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(seconds) on ln(n_docs) and ln(num_hash_tables) for each stage.

    The coefficients and RMSE are null if there is no unique solution. The first pass computes the moments, which
    determine the fit. The second computes the residuals, since deriving them from the moments would suffer from
    catastrophic cancellation. Columns s, d and t hold the three logarithms; two-letter columns are their covariances.
    """
    stage_timings = explode_records(
        {"stage": stage, "seconds": F.col(f"time_{stage}_sec")} for stage in STAGES
    )
    samples = materialize(
        scaling_points.select(
            "n_docs",
            F.coalesce("num_hash_tables", F.lit(NUM_HASH_TABLES)).alias("n_tables"),
            stage_timings,
        )
        .filter("seconds > 0 AND n_docs > 0 AND n_tables > 0")
        .selectExpr("stage", "ln(seconds) AS s", "ln(n_docs) AS d", "ln(n_tables) AS t")
    )
    means = (F.avg(name).alias(f"mean_{name}") for name in "sdt")
    covariances = (
        F.covar_pop(*column_pair).alias(column_pair)
        for column_pair in ("dd", "tt", "dt", "ds", "ts")
    )
    coefficients = (
        samples.groupBy("stage")
        .agg(*means, *covariances)
        .filter(
            f"dd * tt - dt * dt > {COLLINEARITY_MARGIN} * dd * tt AND least(dd, tt) > {COLLINEARITY_MARGIN**2}"
        )
        .selectExpr(
            "stage",
            "(tt * ds - dt * ts) / (dd * tt - dt * dt) AS docs_exponent",
            "(dd * ts - dt * ds) / (dd * tt - dt * dt) AS tables_exponent",
            "mean_s - docs_exponent * mean_d - tables_exponent * mean_t AS intercept",
        )
    )
    residual = F.expr("s - intercept - docs_exponent * d - tables_exponent * t")
    return (
        samples.unionByName(
            create_values_df(scaling_points.sparkSession, "stage", STAGES),
            allowMissingColumns=True,
        )
        .join(F.broadcast(coefficients), "stage", "left")
        .groupBy(*coefficients.columns)
        .agg(F.count("s").alias("n_points"), F.sqrt(F.avg(residual**2)).alias("rmse"))
        .select(
            "stage", "n_points", "intercept", "docs_exponent", "tables_exponent", "rmse"
        )
    )


def build_study_plan(runs: DataFrame, scaling_points: DataFrame) -> DataFrame:
    """List the study fractions required by the runs of each ``input_uri``, with measurement count and mean runtime."""

    # Use a UDF to match the CLI: Spark would round a fraction's decimal representation instead of its binary value.
    @F.arrow_udf("array<double>")
    def compute_study_fractions(fractions: pa.Array) -> pa.Array:
        return pa.array(
            list(map(study_fractions, fractions.to_pylist())), pa.list_(pa.float64())
        )

    run_counts = runs.groupBy(
        "input_uri", F.expr("coalesce(sample_fraction, 1) AS fraction")
    ).count()
    run_counts = run_counts.filter("fraction > 0 AND fraction <= 1")
    planned = run_counts.withColumn(
        "study_fraction",
        F.explode(F.array_distinct(compute_study_fractions("fraction"))),
    )
    keys = ["input_uri", "study_fraction"]
    timings = scaling_points.withColumnRenamed(
        "sample_fraction", "study_fraction"
    ).groupBy(keys)
    timings = timings.agg(
        F.count("time_total_sec").alias("n_measured"),
        F.avg("time_total_sec").alias("avg_total_sec"),
    )
    return (
        planned.groupBy(keys)
        .agg(F.sum("count").alias("n_runs"))
        .join(timings, keys, "left")
        .fillna(0, "n_measured")
    )
