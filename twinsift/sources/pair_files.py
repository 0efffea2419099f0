"""Read and write pairs as Parquet and CSV.

The distance column is named ``jaccard_dist`` in DataFrames and ``jaccardDist`` in files.
"""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from twinsift.sources.files import list_names, require_input

PAIR_SCHEMA = "page_id_a bigint, title_a string, page_id_b bigint, title_b string, jaccardDist double"
RUN_PAIR_SCHEMA = f"run_id bigint, {PAIR_SCHEMA}"

# Spreadsheet-compatible CSV: preserve whitespace and escape embedded quotes by doubling them.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches Spark-generated output: part files, success markers, checksums and temporary data from aborted jobs.
_OUTPUT_FILE_PATTERN = re.compile(
    r"\.?(part-\d{5,}-[0-9a-f-]{36}[-.]c\d{3,}(\.\w+)?\.(parquet|csv)|_SUCCESS)(\.crc)?|_temporary"
)


def _create_overwrite_writer(pairs: DataFrame, path: str) -> DataFrameWriter:
    """Create an overwrite-mode writer. Reject paths containing non-Spark files to guard against a mistyped path."""
    unexpected_files = [
        name
        for name in list_names(pairs.sparkSession, path)
        if not _OUTPUT_FILE_PATTERN.fullmatch(name)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} is not the output of an earlier run: it holds {unexpected_files[0]}"
        )
    return pairs.withColumnRenamed("jaccard_dist", "jaccardDist").write.mode(
        "overwrite"
    )


def _rename_distance_column(pairs: DataFrame) -> DataFrame:
    return pairs.withColumnRenamed("jaccardDist", "jaccard_dist")


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Write pairs to a Parquet folder, overwriting previous output."""
    _create_overwrite_writer(pairs, path).parquet(path)


def read_pairs(spark: SparkSession, path: str, schema: str = PAIR_SCHEMA) -> DataFrame:
    """Read pairs from a Parquet folder. Return an empty DataFrame if it contains no files."""
    require_input(spark, path)
    return _rename_distance_column(spark.read.schema(schema).parquet(path))


def write_pairs_csv(pairs: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with pairs, sorted by ascending distance across part files in file name order."""
    _create_overwrite_writer(pairs.orderBy("jaccard_dist"), path).options(
        **_CSV_OPTIONS
    ).csv(path)


def read_pairs_csv(
    spark: SparkSession, path: str, schema: str = PAIR_SCHEMA
) -> DataFrame:
    """Read pairs written by :func:`write_pairs_csv`. Empty titles are read as null."""
    require_input(spark, path)
    return _rename_distance_column(
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(path, multiLine=True, mode="FAILFAST")
    )
