"""End-to-end jobs that read XML dump files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift import cli
from twinsift.operators.accuracy import search_outcomes
from twinsift.operators.dump_checks import audit_files, parse_file_pages
from twinsift.operators.dump_profile import profile_paths
from twinsift.operators.near_duplicates import pairs_across
from twinsift.operators.similarity.corpus import Corpus
from twinsift.plans.article_tables import DumpArticleTable, validate_dump
from twinsift.plans.search import (
    extract_article_versions,
    build_latest_features,
    newest_versions,
    read_sample,
    report_pairs,
)
from twinsift.plans.tuning import build_settings_grid, tune_search
from twinsift.queries.inputs import export_dump, read_site_articles
from twinsift.runtime import run_concurrently, materialize, new_output_path
from twinsift.settings import SearchSettings
from twinsift.sources.dumps import parse_pages, read_dump, read_page_xml
from twinsift.sources.files import emit_json
from twinsift.sources.metrics import (
    SCALING_POINT_FIELDS,
    read_metrics,
    explode_scaling_runs,
)
from twinsift.sources.pair_files import read_pairs
from twinsift.sources.tables import read_repartitioned


def _prepare_work_dir(
    spark: SparkSession, data_dir: str, purpose: str, output_dir: str | None = None
) -> str:
    """Create a working directory, export the dump files to its ``dump`` subdirectory, and return its path."""
    folder = new_output_path(spark, purpose, output_dir)
    export_dump(spark, data_dir, f"{folder}/dump")
    return folder


def _run_cli(spark: SparkSession, folder: str, *arguments: object) -> None:
    cli.run(
        spark, cli.parse_arguments(["--input", f"{folder}/dump", *map(str, arguments)])
    )


def dump_to_near_duplicate_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job on a dump and read the near-duplicate pairs back from its Parquet output."""
    folder = _prepare_work_dir(spark, data_dir, "search", output_dir)
    _run_cli(spark, folder, "--output", f"{folder}/pairs")
    return read_pairs(spark, f"{folder}/pairs")


def dump_sample_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search a 50% sample of a dump, write all pairs to Parquet and CSV, and return the closest 100 with totals."""
    folder = _prepare_work_dir(spark, data_dir, "sample-run", output_dir)
    _run_cli(spark, folder, "--output", f"{folder}/pairs", "--sample-fraction", 0.5)
    return report_pairs(spark, f"{folder}/pairs", f"{folder}/pairs-csv")


def _run_accuracy_job(
    spark: SparkSession, folder: str, fraction: float, max_docs: int
) -> DataFrame:
    metrics_path = f"{folder}/accuracy-{fraction}.json"
    sample_args = ("--sample-fraction", fraction, "--max-docs-bruteforce", max_docs)
    _run_cli(
        spark, folder, "--eval-accuracy", *sample_args, "--metrics-json", metrics_path
    )
    return read_metrics(spark, metrics_path).selectExpr(
        "*", f"{fraction}D AS sample_fraction", f"{max_docs} AS max_docs"
    )


def dump_accuracy_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the search's precision, recall and F1 against the exact pairs of the full dump."""
    metrics = _run_accuracy_job(
        spark,
        _prepare_work_dir(spark, data_dir, "accuracy", output_dir),
        fraction=1.0,
        max_docs=-1,
    )
    return metrics.select(
        "n_docs",
        "n_ground_truth_pairs",
        "n_lsh_pairs",
        "tp",
        "fp",
        "fn",
        "precision",
        "recall",
        "f1",
    )


def dump_accuracy_on_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the accuracy job on a small sample with a high document limit, and on the full dump with the default."""
    folder = _prepare_work_dir(spark, data_dir, "sample-accuracy", output_dir)
    sample_metrics, full_metrics = run_concurrently(
        spark,
        lambda: _run_accuracy_job(spark, folder, 0.05, 5000),
        lambda: _run_accuracy_job(spark, folder, 1.0, 400),
    )
    return sample_metrics.union(full_metrics).select(
        "sample_fraction",
        "max_docs",
        "n_docs",
        "skipped",
        "reason",
        "n_ground_truth_pairs",
        "n_lsh_pairs",
        "recall",
    )


def dump_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ground-truth pairs behind the accuracy metrics, and whether the search found or missed each."""
    dump_path = f"{_prepare_work_dir(spark, data_dir, 'outcomes')}/dump"
    settings = SearchSettings()
    features = build_latest_features(
        read_sample(spark, dump_path, settings).drop("title"), settings
    )
    return search_outcomes(Corpus.of(features, "page_id", keep_empty=True))


def dump_scaling_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure counts and runtime per search stage on increasingly large samples of a dump."""
    folder = _prepare_work_dir(spark, data_dir, "scaling", output_dir)
    metrics_path = f"{folder}/scaling.json"
    _run_cli(
        spark,
        folder,
        "--eval-scaling",
        "--scaling-fractions",
        "0.01,0.02,0.05,0.1",
        "--metrics-json",
        metrics_path,
    )
    return explode_scaling_runs(read_metrics(spark, metrics_path)).select(
        *SCALING_POINT_FIELDS
    )


def search_settings_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search feature, hash table and partition counts; ``recommended`` marks the fastest to reach 98% recall."""
    parallelism = spark.sparkContext.defaultParallelism
    grid = build_settings_grid(
        num_features=(65536, 262144),
        num_hash_tables=(2, 5),
        num_partitions=(0, parallelism),
    )
    folder = _prepare_work_dir(spark, data_dir, "tuning")
    return tune_search(
        spark, f"{folder}/dump", grid, fractions=(0.25, 1.0), target_recall=0.98
    )


def dump_to_article_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a dump into an article table incrementally: load half the files, resume, then rerun as a no-op."""
    folder = new_output_path(spark, "article-table", output_dir)
    dump_path = f"{folder}/dump"
    table_path = f"{folder}/table"
    n_files = len(export_dump(spark, data_dir, dump_path))
    DumpArticleTable(spark, table_path).load_step(dump_path, max_files=n_files // 2)
    DumpArticleTable(spark, table_path).load(dump_path)
    DumpArticleTable(spark, table_path).load(dump_path)
    return DumpArticleTable(spark, table_path).read()


def dump_pages_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a validation result per page element. Write valid pages in parsed form and quarantine the rest."""
    folder = new_output_path(spark, "validation", output_dir)
    return validate_dump(
        read_repartitioned(spark, data_dir, "dump_pages"),
        f"{folder}/pages",
        f"{folder}/quarantine",
    )


def dump_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded dump files into one typed row per well-formed page."""
    return parse_file_pages(read_repartitioned(spark, data_dir, "dump_files"))


def dump_files_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the status of each downloaded dump file, and write a list of incomplete files to download again."""
    files = read_repartitioned(spark, data_dir, "dump_files")
    audit = materialize(audit_files(files))
    incomplete_files = audit.filter("status != 'complete'").join(
        files.select("file_id", "file_name"), "file_id"
    )
    incomplete_files.select("file_id", "file_name", "status").write.parquet(
        new_output_path(spark, "files-to-fetch", output_dir)
    )
    return audit


def cross_dump_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles in the mirror's dump that are near duplicates of articles on the main site."""
    mirror_articles = newest_versions(
        extract_article_versions(
            parse_pages(read_repartitioned(spark, data_dir, "dump_pages"))
        ).drop("title")
    )
    return pairs_across(mirror_articles, read_site_articles(spark, data_dir)).toDF(
        "mirror_page_id", "page_id", "jaccard_dist"
    )


def dump_schema_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the XML elements and attributes of a dump's pages. Write well-formed and malformed counts to JSON."""
    folder = _prepare_work_dir(spark, data_dir, "profile", output_dir)
    page_elements = materialize(read_page_xml(spark, f"{folder}/dump"))
    counts = page_elements.agg(
        F.count("page_xml").alias("n_pages"),
        F.expr("count_if(page_xml IS NULL) AS n_malformed"),
    )
    emit_json(spark, counts.first().asDict(), f"{folder}/pages.json")
    return profile_paths(page_elements)


def dump_without_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated dump and return its articles, each with the number of near duplicates it replaces."""
    folder = _prepare_work_dir(spark, data_dir, "deduplication", output_dir)
    _run_cli(spark, folder, "--deduplicate", "--output", f"{folder}/clean")
    deduplicated = extract_article_versions(
        read_dump(spark, f"{folder}/clean/dump")
    ).drop("rev_id")
    replaced_counts = (
        spark.read.parquet(f"{folder}/clean/dropped").groupBy("replaced_by").count()
    )
    return deduplicated.join(
        replaced_counts.toDF("page_id", "n_replaced"), "page_id", "left"
    ).fillna(0, "n_replaced")
