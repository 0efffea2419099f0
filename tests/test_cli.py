"""Tests for the CLI, using a small synthetic dump."""

import csv
import json

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import build_dump_xml, numbered_tokens, page_xml
from tests.compare import collect_rows
from twinsift import cli
from twinsift.plans.evaluation import timed
from twinsift.sources.metrics import read_metrics

PAIR_COLUMNS = ["page_id_a", "title_a", "page_id_b", "title_b", "jaccardDist"]


@pytest.fixture
def run(spark, tmp_path):
    texts = [
        numbered_tokens("word", 0, 8),
        numbered_tokens("word", 0, 10),
        numbered_tokens("WORD", 0, 10),
        "?" * 60,
        "!" * 60,
    ]
    (tmp_path / "dump.xml").write_bytes(
        build_dump_xml(
            *(page_xml(n, text, title=f'"Page", {n}') for n, text in enumerate(texts))
        )
    )
    return lambda *args: cli.run(
        spark, cli.parse_arguments(["--input", f"{tmp_path}/dump.xml", *map(str, args)])
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ([], "needs --output"),
        (["--output", "pairs", "--jaccard-distance-threshold", "2"], "between 0 and 1"),
        (["--eval-accuracy", "--num-hash-tables", "0"], "at least 1"),
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(["--input", "dump.xml", *arguments])
    assert message in capsys.readouterr().err


def test_search_writes_parquet_and_csv(run, tmp_path, capsys):
    run(
        "--output",
        tmp_path / "pairs",
        "--csv",
        tmp_path / "csv",
        "--report",
        "--num-partitions",
        2,
    )
    pairs_table = pq.read_table(tmp_path / "pairs")
    assert (pairs_table.column_names, len(pairs_table)) == (PAIR_COLUMNS, 3)
    csv_files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted((tmp_path / "csv").glob("*.csv"))
    ]
    assert all(lines[0] == PAIR_COLUMNS for lines in csv_files)
    rows = [row for lines in csv_files for row in lines[1:]]
    assert rows[0] == ["1", '"Page", 1', "2", '"Page", 2', "0.0"]
    assert [float(row[4]) for row in rows] == [0.0, 1 - 0.8, 1 - 0.8]
    assert "total_pairs" in capsys.readouterr().out


def test_rerun_overwrites_output_even_when_result_is_empty(run, tmp_path):
    run("--output", tmp_path / "pairs")
    run("--output", tmp_path / "pairs", "--min-text-length", 500, "--report")
    assert len(pq.read_table(tmp_path / "pairs")) == 0


def test_does_not_overwrite_directory_with_unrelated_files(run, tmp_path):
    with pytest.raises(FileExistsError, match="dump.xml"):
        run("--output", tmp_path)
    assert (tmp_path / "dump.xml").exists()


@pytest.mark.parametrize(
    "name", [".git", "_notes.txt", "part-1.xml", "part-00000-mine.parquet"]
)
def test_preserves_unrelated_file_in_previous_output(run, tmp_path, name):
    (tmp_path / "pairs").mkdir()
    for existing in ("_SUCCESS", name):
        (tmp_path / "pairs" / existing).touch()
    with pytest.raises(FileExistsError, match=name):
        run("--output", tmp_path / "pairs")
    assert (tmp_path / "pairs" / name).exists()


def test_show_metrics_prints_file_and_summary(spark, tmp_path, capsys):
    content = '{\n  "precision": 1, "recall": 0.75,\n  "scaling_runs": [{"sample_fraction": 5e-2, "n_docs": 12}]\n}'
    (tmp_path / "metrics.json").write_text(content)
    cli.run(spark, cli.parse_arguments(["--show-metrics", f"{tmp_path}/metrics.json"]))
    summary = "Precision: 1.0000\nRecall: 0.7500\nF1 Score: ?\n5e-2 fraction: 12 docs, ? pairs, ?s total"
    assert capsys.readouterr().out == f"{content}\n{summary}\n"
    with pytest.raises(FileNotFoundError, match="absent.json"):
        cli.run(
            spark, cli.parse_arguments(["--show-metrics", f"{tmp_path}/absent.json"])
        )


def test_per_sample_timings_exclude_shared_scan(run, capsys):
    _, seconds = timed(run, "--eval-scaling", "--scaling-fractions", "1,1,1")
    metrics = json.loads(capsys.readouterr().out)
    assert (
        metrics["time_scan_sec"]
        + sum(result["time_total_sec"] for result in metrics["scaling_runs"])
        <= seconds
    )


def test_accuracy_metrics_default_to_stdout(run, capsys):
    run("--eval-accuracy", "--max-docs-bruteforce", 5)
    counts = {
        "skipped": False,
        "n_docs": 5,
        "n_ground_truth_pairs": 4,
        "n_lsh_pairs": 3,
        "tp": 3,
        "fp": 0,
        "fn": 1,
    }
    assert json.loads(capsys.readouterr().out) == counts | {
        "precision": 1.0,
        "recall": 0.75,
        "f1": pytest.approx(6 / 7),
    }


def test_skipped_evaluation_records_only_reason_and_doc_count(run, spark, tmp_path):
    run(
        "--eval-accuracy",
        "--max-docs-bruteforce",
        4,
        "--metrics-json",
        tmp_path / "metrics.json",
    )
    expected = {
        "skipped": True,
        "reason": "sample size 5 > max_docs_for_bruteforce 4",
        "n_docs": 5,
    }
    assert json.loads((tmp_path / "metrics.json").read_text()) == expected
    assert collect_rows(
        read_metrics(spark, f"{tmp_path}/*.json").select("status", "n_docs")
    ) == [("skipped", 5)]


def test_eval_scaling_takes_precedence_over_eval_accuracy(run, tmp_path, capsys):
    run("--eval-accuracy", "--eval-scaling", "--scaling-fractions", "1, 0,")
    metrics = json.loads(capsys.readouterr().out)
    assert metrics["input"] == f"{tmp_path}/dump.xml"
    assert [tuple(result.values())[:3] for result in metrics["scaling_runs"]] == [
        (1.0, 5, 3),
        (0.0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("fraction", "expected"), [(0.08, [0.02, 0.04, 0.08]), (1, [0.01, 0.02, 0.05])]
)
def test_auto_scaling_fractions_derive_from_sample_fraction(
    run, capsys, fraction, expected
):
    run("--eval-scaling", "--scaling-fractions", "auto", "--sample-fraction", fraction)
    results = json.loads(capsys.readouterr().out)["scaling_runs"]
    assert [result["sample_fraction"] for result in results] == expected
