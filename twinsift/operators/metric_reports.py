"""Format metrics files as human-readable report lines."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.sources.metrics import RawJsonNumber, json_object

_SCORE_KEYS_BY_LABEL = {"Precision": "precision", "Recall": "recall", "F1 Score": "f1"}


def _format_metric(metrics: object, key: str, decimals: int | None = None) -> str:
    value = metrics.get(key) if isinstance(metrics, dict) else None
    if not isinstance(value, RawJsonNumber):
        return "?"
    return value if decimals is None else f"{float(value):.{decimals}f}"


def report_of(metrics_json: str | None) -> list[tuple[str, str]]:
    """Return ``(section, line)`` tuples for one metrics file: accuracy scores, if present, then scaling runs."""
    metrics = json_object(metrics_json) or {}
    lines = []
    if isinstance(metrics.get("precision"), RawJsonNumber):
        lines += [
            ("accuracy", f"{label}: {_format_metric(metrics, key, 4)}")
            for label, key in _SCORE_KEYS_BY_LABEL.items()
        ]
    if isinstance(metrics.get("scaling_runs"), list):
        for scaling_run in metrics["scaling_runs"]:
            values = (
                _format_metric(scaling_run, key)
                for key in ("sample_fraction", "n_docs", "n_candidate_pairs")
            )
            line = "{} fraction: {} docs, {} pairs, {}s total".format(
                *values, _format_metric(scaling_run, "time_total_sec", 1)
            )
            lines.append(("scaling", line))
    return lines


def build_report_lines(runs: DataFrame) -> DataFrame:
    """Apply :func:`report_of` to each run's ``metrics_json`` and return one row per report line.

    Uses a UDF because Spark's JSON reader does not preserve the original formatting of numbers.
    """

    @F.arrow_udf("array<struct<section: string, line: string>>")
    def format_reports(json_strings: pa.Array) -> pa.Array:
        line_type = pa.struct({"section": pa.string(), "line": pa.string()})
        return pa.array(
            list(map(report_of, json_strings.to_pylist())), pa.list_(line_type)
        )

    lines = runs.select("run_id", F.posexplode(format_reports("metrics_json")))
    return lines.selectExpr("run_id", "pos + 1 AS line_no", "col.*")
