"""Queries over the pair output and metrics files of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators import metric_reports, metric_studies, run_reports
from twinsift.plans.pair_tables import PairHistory
from twinsift.queries.inputs import read_pair_batches
from twinsift.runtime import materialize, new_output_path, store_output
from twinsift.sources.metrics import (
    ACCURACY_FIELDS,
    parse_metrics,
    explode_scaling_runs,
)
from twinsift.sources.pair_files import (
    RUN_PAIR_SCHEMA,
    read_pairs,
    read_pairs_csv,
    write_pairs,
    write_pairs_csv,
)
from twinsift.sources.tables import read_repartitioned, read_table


def _read_pairs_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "run_pairs"), read_table(
        spark, data_dir, "job_runs"
    )


def _read_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_metrics(read_table(spark, data_dir, "job_runs"))


def pair_run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each run's pair count, mean distance and minimum distance from a multi-file pair directory."""
    path = new_output_path(spark, "run-pairs", output_dir)
    write_pairs(read_repartitioned(spark, data_dir, "run_pairs"), path)
    return run_reports.summarize_runs(
        read_pairs(spark, path, RUN_PAIR_SCHEMA),
        read_table(spark, data_dir, "job_runs"),
    )


def pair_run_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 closest pairs for each run."""
    return run_reports.get_top_pairs_per_run(read_table(spark, data_dir, "run_pairs"))


def pair_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all stored pairs to CSV, sorted by ascending distance, and read them back."""
    path = new_output_path(spark, "run-pairs-csv", output_dir)
    write_pairs_csv(
        read_table(spark, data_dir, "run_pairs").select(
            "run_id", *run_reports.PAIR_COLUMNS
        ),
        path,
    )
    return read_pairs_csv(spark, path, RUN_PAIR_SCHEMA)


def pair_output_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report violations of the search's output rules for each run and quarantine the invalid rows."""
    report_df, invalid_df = run_reports.validate_output(
        *_read_pairs_and_runs(spark, data_dir)
    )
    store_output(invalid_df, "pair-quarantine", output_dir)
    return report_df


def run_pair_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true positives, false positives and false negatives of each run against its baseline run."""
    return run_reports.diff_against_baseline(*_read_pairs_and_runs(spark, data_dir))


def run_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each run against its baseline run."""
    return run_reports.score_against_baseline(*_read_pairs_and_runs(spark, data_dir))


def pair_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's distance histogram, with the cumulative pair counts that lower thresholds would retain."""
    return run_reports.compute_distance_histogram(
        read_table(spark, data_dir, "run_pairs")
    )


def page_partner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page with its near-duplicate count and nearest neighbor."""
    return run_reports.profile_neighbors(read_table(spark, data_dir, "run_pairs"))


def pair_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge batches into a history of when each pair was first and last seen. The last batch is replayed as a no-op."""
    history = PairHistory(spark, new_output_path(spark, "pair-history", output_dir))
    runs_df = read_table(spark, data_dir, "job_runs")
    batches = read_pair_batches(spark, data_dir)
    for batch_df in (*batches, batches[-1]):
        history.merge(batch_df, runs_df)
    return history.read()


def metrics_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the type and accuracy metrics of each metrics file, and quarantine unreadable files."""
    unreadable_json_expr = (
        "if(status = 'unreadable', metrics_json, NULL) AS metrics_json"
    )
    metrics_df = materialize(
        _read_run_metrics(spark, data_dir).selectExpr(
            "run_id", "status", *ACCURACY_FIELDS, unreadable_json_expr
        )
    )
    unreadable_df = metrics_df.filter("status = 'unreadable'").select(
        "run_id", "metrics_json"
    )
    store_output(unreadable_df, "unreadable-metrics", output_dir)
    return metrics_df.drop("metrics_json")


def metrics_file_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored metrics file as the lines of a short report."""
    return metric_reports.build_report_lines(read_table(spark, data_dir, "job_runs"))


def scaling_study_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scaling fractions required by the logged runs and whether stored studies have measured them."""
    scaling_runs_df = explode_scaling_runs(
        _read_run_metrics(spark, data_dir), "input_uri"
    )
    return metric_studies.build_study_plan(
        read_table(spark, data_dir, "job_runs"), scaling_runs_df
    )


def scaling_metrics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each stored scaling study as a series of runtimes by document count."""
    return explode_scaling_runs(_read_run_metrics(spark, data_dir), "run_id")


def accuracy_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the stored accuracy results by number of hash tables and threshold."""
    return metric_studies.compute_pooled_accuracy(_read_run_metrics(spark, data_dir))


def scaling_extrapolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth curve to each scaling study and extrapolate runtime and pair count to the full dump."""
    return metric_studies.fit_growth_curves(scaling_metrics_load(spark, data_dir))


def runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each stage's runtime as a function of document and hash table counts, using all scaling studies."""
    return metric_studies.fit_runtime_models(
        explode_scaling_runs(_read_run_metrics(spark, data_dir), "num_hash_tables")
    )
