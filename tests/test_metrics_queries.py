"""Test the metrics file queries against Python's JSON parser and NumPy's least squares."""

import json
import math
from collections import defaultdict

import numpy as np

from tests.brute_force import table
from tests.compare import assert_same_rows
from twinsift.queries import runs

STAGES = ("ingest_sample", "featurize", "lsh_join", "total")
SCALING_POINT_TYPES = {
    "sample_fraction": float,
    "n_docs": int,
    "n_candidate_pairs": int,
} | {f"time_{s}_sec": float for s in STAGES}
METRIC_TYPES = {
    "reason": str,
    **dict.fromkeys(("n_docs", "n_ground_truth_pairs", "n_lsh_pairs"), int),
    **dict.fromkeys(("precision", "recall", "f1"), float),
    **dict.fromkeys(("tp", "fp", "fn"), int),
}


def content(run):
    try:
        parsed = json.loads(run["metrics_json"] or "")
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def get_typed_field(parsed, name, field_type):
    value = parsed.get(name) if isinstance(parsed, dict) else None
    if type(value) is int:
        return (
            field_type(value)
            if field_type is float or (field_type is int and abs(value) < 2**63)
            else None
        )
    return value if type(value) is field_type else None


def parse_scaling_points(run):
    entries = get_typed_field(content(run), "scaling_runs", list) or []
    return [
        {
            name: get_typed_field(entry, name, field_type)
            for name, field_type in SCALING_POINT_TYPES.items()
        }
        for entry in entries
    ]


def positive(rows):
    return np.array(
        [row for row in rows if all(value is not None and value > 0 for value in row)],
        float,
    )


def status(parsed):
    if parsed is None:
        return "unreadable"
    if get_typed_field(parsed, "precision", float) is not None:
        return "measured"
    if get_typed_field(parsed, "scaling_runs", list) is not None:
        return "scaling"
    return {True: "skipped", False: "no_pairs", None: "other"}[
        get_typed_field(parsed, "skipped", bool)
    ]


def test_metrics_file_load(spark, data_dir):
    expected = [
        (
            run["run_id"],
            status(content(run)),
            *(
                get_typed_field(content(run), name, field_type)
                for name, field_type in METRIC_TYPES.items()
            ),
        )
        for run in table(data_dir, "job_runs")
        if run["metrics_json"] is not None
    ]
    assert_same_rows(runs.metrics_file_load(spark, data_dir), expected)


def test_scaling_metrics_load(spark, data_dir):
    expected = [
        (
            run["run_id"],
            point_number,
            get_typed_field(content(run), "input", str),
            *point.values(),
        )
        for run in table(data_dir, "job_runs")
        for point_number, point in enumerate(
            sorted(
                parse_scaling_points(run),
                key=lambda p: (p["n_docs"] is None, p["n_docs"] or 0),
            ),
            1,
        )
    ]
    assert_same_rows(runs.scaling_metrics_load(spark, data_dir), expected)


def test_accuracy_by_setting(spark, data_dir):
    metrics_by_setting = defaultdict(list)
    expected = []
    for run in table(data_dir, "job_runs"):
        if get_typed_field(content(run), "skipped", bool) is not None:
            non_null_fields = {
                name: value for name, value in run.items() if value is not None
            }
            metrics_by_setting[
                non_null_fields.get("num_hash_tables", 5),
                non_null_fields.get("max_distance", 0.3),
            ].append(content(run))
    for setting, files in metrics_by_setting.items():
        evaluated = [file for file in files if not file["skipped"]]
        tp, fp, fn = (
            sum(get_typed_field(file, name, int) or 0 for file in evaluated)
            for name in ("tp", "fp", "fn")
        )
        precision_recall = (
            (tp / (tp + fp), tp / max(tp + fn, 1)) if tp + fp else (None, None)
        )
        expected.append(
            (
                *setting,
                len(files),
                len(files) - len(evaluated),
                tp,
                fp,
                fn,
                *precision_recall,
            )
        )
    assert_same_rows(runs.accuracy_by_setting(spark, data_dir), expected)


def test_scaling_extrapolation(spark, data_dir):
    expected = []
    for run in table(data_dir, "job_runs"):
        for metric in ("time_total_sec", "n_candidate_pairs"):
            valid_points = positive(
                (point["sample_fraction"], point[metric])
                for point in parse_scaling_points(run)
            )
            if len({row[0] for row in valid_points}) > 1:
                slope, intercept = np.polyfit(*np.log(valid_points).T, 1)
                expected.append(
                    (
                        run["run_id"],
                        metric,
                        len(valid_points),
                        round(float(slope), 6),
                        math.exp(intercept),
                    )
                )
    assert_same_rows(runs.scaling_extrapolation(spark, data_dir), expected)


def test_runtime_model(spark, data_dir):
    expected = []
    for stage in STAGES:
        valid_points = positive(
            (
                point[f"time_{stage}_sec"],
                math.e,
                point["n_docs"],
                5 if run["num_hash_tables"] is None else run["num_hash_tables"],
            )
            for run in table(data_dir, "job_runs")
            for point in parse_scaling_points(run)
        )
        log_points = np.log(valid_points).reshape(-1, 4)
        fit = [None] * 4
        coefficients, _, rank, _ = np.linalg.lstsq(log_points[:, 1:], log_points[:, 0])
        if rank == 3:
            fit = [
                *coefficients.tolist(),
                math.sqrt(
                    np.mean((log_points[:, 1:] @ coefficients - log_points[:, 0]) ** 2)
                ),
            ]
        expected.append((stage, len(valid_points), *fit))
    assert_same_rows(runs.runtime_model(spark, data_dir), expected)


def test_metrics_file_view(spark, data_dir):
    def iter_report_lines(run):
        raw_metrics = json.loads(
            run["metrics_json"], parse_int=str.encode, parse_float=str.encode
        )

        def format_field(parsed, name, fmt=None):
            value = get_typed_field(parsed, name, bytes)
            return (
                "?" if value is None else fmt % float(value) if fmt else value.decode()
            )

        if get_typed_field(raw_metrics, "precision", bytes):
            for label in ("Precision", "Recall", "F1 Score"):
                yield "accuracy", f"{label}: {format_field(raw_metrics, label.split()[0].lower(), '%.4f')}"
        for point in get_typed_field(raw_metrics, "scaling_runs", list) or []:
            fraction, docs, pairs = (
                format_field(point, name) for name in list(SCALING_POINT_TYPES)[:3]
            )
            seconds = format_field(point, "time_total_sec", "%.1f")
            yield "scaling", f"{fraction} fraction: {docs} docs, {pairs} pairs, {seconds}s total"

    readable_runs = filter(content, table(data_dir, "job_runs"))
    expected = [
        (run["run_id"], line_number, *line)
        for run in readable_runs
        for line_number, line in enumerate(iter_report_lines(run), 1)
    ]
    assert_same_rows(runs.metrics_file_view(spark, data_dir), expected)


def test_scaling_study_plan(spark, data_dir):
    run_counts = defaultdict(int)
    durations = defaultdict(list)
    for run in table(data_dir, "job_runs"):
        requested_fraction = (
            1.0 if run["sample_fraction"] is None else run["sample_fraction"]
        )
        if 0 < requested_fraction <= 1:
            for fraction in (
                (0.01, 0.02, 0.05)
                if requested_fraction > 0.1
                else {float(f"{requested_fraction / n:.4f}") for n in (4, 2, 1)}
            ):
                run_counts[run["input_uri"], fraction] += 1
        for point in parse_scaling_points(run):
            if point["time_total_sec"] is not None:
                durations[run["input_uri"], point["sample_fraction"]].append(
                    point["time_total_sec"]
                )
    mean_durations = {key: float(np.mean(values)) for key, values in durations.items()}
    expected = [
        (*key, count, len(durations[key]), mean_durations.get(key))
        for key, count in run_counts.items()
    ]
    assert_same_rows(runs.scaling_study_plan(spark, data_dir), expected)
