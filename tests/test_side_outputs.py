"""Test the side outputs that queries write to the caller's output directory."""

import pytest

from tests.awkward_tables import write_awkward_tables
from tests.brute_force import table
from tests.compare import assert_same_rows, collect_rows
from twinsift.queries import dump_jobs, runs, vectors


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    write_awkward_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def outputs(spark, tables, tmp_path):
    """Provide a helper that runs a query and returns its result and the named side output, which must be non-empty."""

    def run_query(query, output_name):
        result_df = query(spark, tables, output_dir=str(tmp_path))
        side_output_df = spark.read.parquet(f"{tmp_path}/{output_name}")
        assert not side_output_df.isEmpty()
        return result_df, side_output_df

    return run_query


def test_pair_quarantine_matches_validation_report_counts(outputs):
    report_df, quarantine_df = outputs(runs.pair_output_validation, "pair-quarantine")
    for violation in ("self", "mirrored", "over_limit"):
        counts_df = (
            quarantine_df.filter(f"array_contains(faults, '{violation}')")
            .groupBy("run_id")
            .count()
        )
        assert_same_rows(
            counts_df,
            collect_rows(
                report_df.filter(f"n_{violation} > 0").select(
                    "run_id", f"n_{violation}"
                )
            ),
        )
    assert quarantine_df.filter("size(faults) = 0").isEmpty()


def test_incomplete_files_are_listed_for_refetch(outputs, tables):
    audit_df, refetch_df = outputs(dump_jobs.dump_files_audit, "files-to-fetch")
    file_names = {
        file["file_id"]: file["file_name"] for file in table(tables, "dump_files")
    }
    incomplete_files = audit_df.filter("status != 'complete'").collect()
    assert_same_rows(
        refetch_df,
        [
            (file.file_id, file_names[file.file_id], file.status)
            for file in incomplete_files
        ],
    )


def test_unreadable_metrics_are_quarantined_unchanged(outputs, tables):
    metrics_df, quarantine_df = outputs(runs.metrics_file_load, "unreadable-metrics")
    json_by_run_id = {
        run["run_id"]: run["metrics_json"] for run in table(tables, "job_runs")
    }
    unreadable_files = metrics_df.filter("status = 'unreadable'").collect()
    assert_same_rows(
        quarantine_df,
        [(file.run_id, json_by_run_id[file.run_id]) for file in unreadable_files],
    )


def test_every_vector_is_converted_or_quarantined(outputs, tables):
    converted_df, quarantine_df = outputs(
        vectors.vector_index_sets, "unsupported-vectors"
    )
    page_ids_df = converted_df.select("page_id").union(quarantine_df.select("page_id"))
    assert_same_rows(
        page_ids_df, [(page["page_id"],) for page in table(tables, "page_features")]
    )
