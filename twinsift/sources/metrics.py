"""Read and parse the JSON metrics files written by accuracy and scaling jobs."""

import json
from collections.abc import Mapping
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.sources.files import require_input

# Expected schema: the top-level fields of a metrics file and the fields of each scaling_runs element.
ACCURACY_FIELDS = {
    "reason": "string",
    "n_docs": "bigint",
    "n_ground_truth_pairs": "bigint",
    "n_lsh_pairs": "bigint",
    "precision": "double",
    "recall": "double",
    "f1": "double",
    "tp": "bigint",
    "fp": "bigint",
    "fn": "bigint",
}
FILE_FIELDS = {
    "skipped": "boolean",
    **ACCURACY_FIELDS,
    "input": "string",
    "scaling_runs": "array<variant>",
}
SCALING_POINT_FIELDS = {
    "sample_fraction": "double",
    "n_docs": "bigint",
    "n_candidate_pairs": "bigint",
    "time_ingest_sample_sec": "double",
    "time_featurize_sec": "double",
    "time_lsh_join_sec": "double",
    "time_total_sec": "double",
}

# JSON value types accepted for each column type, as reported by schema_of_variant.
_ACCEPTED_VARIANT_TYPES = {
    "boolean": "BOOLEAN",
    "string": "STRING",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "array<variant>": "ARRAY",
}
_STATUS_EXPR = """CASE
    WHEN NOT readable THEN 'unreadable'
    WHEN precision IS NOT NULL THEN 'measured'
    WHEN scaling_runs IS NOT NULL THEN 'scaling'
    WHEN skipped THEN 'skipped'
    WHEN NOT skipped THEN 'no_pairs'
    ELSE 'other'
END"""


class RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def json_object(text: str | None) -> dict[str, Any] | None:
    """Parse ``text`` as one complete JSON object, or return ``None``. Duplicate keys keep their last value."""
    try:
        value = json.loads(
            text or "",
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _serialize_json(value: Any, max_depth: int = 3) -> str:
    """Serialize a value to JSON, emptying arrays and objects nested deeper than the expected schema."""
    if isinstance(value, dict):
        fields = (
            f"{json.dumps(name)}:{_serialize_json(field_value, max_depth - 1)}"
            for name, field_value in value.items()
            if max_depth
        )
        return f"{{{','.join(fields)}}}"
    if isinstance(value, list):
        return f"[{','.join(_serialize_json(element, max_depth - 1) for element in value if max_depth)}]"
    return value if isinstance(value, RawJsonNumber) else json.dumps(value)


def _build_typed_field_exprs(
    fields: Mapping[str, str], accessor_template: str
) -> list[str]:
    """Build SQL expressions casting each field to its declared type. Type mismatches yield null, without coercion."""
    return [
        f"if(schema_of_variant({field_expr}) RLIKE '^({_ACCEPTED_VARIANT_TYPES[data_type]})', try_cast({field_expr} AS {data_type}), NULL) AS `{name}`"
        for name, data_type in fields.items()
        for field_expr in [accessor_template.format(name)]
    ]


def parse_metrics(files: DataFrame) -> DataFrame:
    """Parse each non-null ``metrics_json`` and add the ``status`` and ``FILE_FIELDS`` columns.

    The status is ``unreadable`` (not one complete JSON object), ``measured``, ``scaling``, ``skipped``,
    ``no_pairs`` (evaluated, but the search found nothing) or ``other``.
    """

    # Validate and normalize first: Spark's parser ignores content after the first value and fails on duplicate keys.
    @F.arrow_udf("string")
    def normalize_json(json_strings: pa.Array) -> pa.Array:
        records = map(json_object, json_strings.to_pylist())
        return pa.array(
            [None if record is None else _serialize_json(record) for record in records],
            pa.string(),
        )

    parsed = F.from_json(
        normalize_json("metrics_json"),
        ", ".join(f"`{name}` variant" for name in FILE_FIELDS),
    )
    return (
        files.filter("metrics_json IS NOT NULL")
        .withColumn("file", F.explode(F.array(parsed)))
        .selectExpr(
            *files.columns,
            "file IS NOT NULL AS readable",
            *_build_typed_field_exprs(FILE_FIELDS, "file.`{}`"),
        )
        .withColumn("status", F.expr(_STATUS_EXPR))
        .drop("readable")
    )


def explode_scaling_runs(metrics: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed ``scaling_runs`` into one row per element, with ``point_no`` assigned by ascending ``n_docs``."""
    field_exprs = ", ".join(
        _build_typed_field_exprs(SCALING_POINT_FIELDS, "variant_get(element, '$.{}')")
    )
    points_expr = f"transform(scaling_runs, element -> struct({field_exprs}))"
    sorted_points_expr = f"sort_array(transform({points_expr}, (p, place) -> struct(p.n_docs IS NULL, p.n_docs, place, p AS point)))"
    return metrics.selectExpr(
        *passthrough_cols,
        "input",
        f"posexplode({sorted_points_expr}) AS (position, entry)",
    ).selectExpr(
        *passthrough_cols,
        "position + 1 AS point_no",
        "input AS input_path",
        "entry.point.*",
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read metrics from a file, folder or glob pattern, returning one parsed row per file with its ``file_path``."""
    require_input(spark, path)
    files = spark.read.text(path, wholetext=True)
    return parse_metrics(
        files.selectExpr("_metadata.file_path", "value AS metrics_json")
    )
