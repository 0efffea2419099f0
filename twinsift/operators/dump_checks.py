"""Data quality checks that validate page elements and fetched dump files before a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.frames import join_group_aggregates
from twinsift.runtime import materialize
from twinsift.sources.fetched_files import unpack_files

_VALIDATION_ERROR_SQL = """CASE
    WHEN NOT well_formed THEN 'malformed'
    WHEN id IS NULL THEN 'bad_id'
    WHEN ns IS NULL THEN 'bad_ns'
    WHEN coalesce(array_size(revision), 0) = 0 THEN 'no_revision'
END"""


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return ``record_id``, ``page_id`` and a ``verdict`` per parsed record: a validation error, ``repeat`` or ``ok``.

    Among a page's valid records, the one with the highest first revision id is ``ok``; ties go to the lowest record id.
    """
    checked = pages.selectExpr(
        "record_id",
        "id AS page_id",
        "get(revision, 0).id AS rev_id",
        f"{_VALIDATION_ERROR_SQL} AS fault",
    )
    latest = (
        checked.filter("fault IS NULL")
        .groupBy("page_id")
        .agg(
            F.max_by("record_id", F.struct("rev_id", F.bitwise_not("record_id"))).alias(
                "record_id"
            )
        )
        .select("record_id", F.lit("ok").alias("kept"))
    )
    verdict = F.coalesce("fault", "kept", F.lit("repeat"))
    return checked.join(latest, "record_id", "left").select(
        "record_id", "page_id", verdict.alias("verdict")
    )


def parse_file_pages(files: DataFrame) -> DataFrame:
    """Parse fetched files into one typed row per well-formed page, with the text of its first revision."""
    return (
        unpack_files(files)
        .filter("well_formed")
        .selectExpr(
            "file_id",
            "id AS page_id",
            "title",
            "ns",
            "coalesce(array_size(revision), 0) AS n_revisions",
            "get(revision, 0).text AS text",
        )
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's ``status``, valid and malformed page counts, and ``copy_of``, an earlier identical file."""
    counts = (
        unpack_files(files)
        .groupBy("file_id", "status")
        .agg(
            F.count_if("well_formed").alias("n_pages"),
            F.expr("count_if(tagged AND NOT well_formed) AS n_broken"),
        )
    )
    non_empty = files.filter("length(file_bytes) > 0")
    digests = materialize(
        non_empty.selectExpr("file_id", "sha2(file_bytes, 256) AS digest")
    )
    originals = digests.groupBy("digest").agg(
        F.min("file_id").alias("copy_of"), F.count("*").alias("n_files")
    )
    duplicates = join_group_aggregates(
        digests, originals.filter("n_files > 1"), "digest"
    ).filter("copy_of < file_id")
    return counts.join(duplicates.select("file_id", "copy_of"), "file_id", "left")
