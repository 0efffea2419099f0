"""Write XML page elements to dump files."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.runtime import run_concurrently, measured
from twinsift.sources.files import MAX_CONCURRENT_FILES, list_names, rename

HEADER = '<?xml version="1.0" encoding="UTF-8"?>\n<export>'
FOOTER = "</export>"
ARTICLE_TEMPLATE = "<page><title>%s</title><ns>%s</ns><id>%s</id><revision><id>%s</id><text>%s</text></revision></page>"
# Characters to escape in XML text; the ampersand must come first. Parsers normalize a bare carriage return to a line feed.
XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
CODECS = {".xml": "none", ".xml.bz2": "bzip2"}
MIN_PART_BYTES = 1 << 20
MAX_PART_BYTES = 1 << 28


def build_article_xml() -> Column:
    """Build an XML page element from an article's ``page_id``, ``title``, ``ns``, ``rev_id`` and ``text``."""

    def escape_xml(col_name: str) -> Column:
        text = F.coalesce(F.col(col_name).cast("string"), F.lit(""))
        for char, entity in XML_ESCAPES.items():
            text = F.replace(text, F.lit(char), F.lit(entity))
        return text

    return F.format_string(
        ARTICLE_TEMPLATE, *map(escape_xml, ("title", "ns", "page_id", "rev_id", "text"))
    )


def write_dump_files(records_df: DataFrame, folder: str) -> list[str]:
    """Write each ``page_xml`` to a part file of its ``dump_file`` in a new directory and return the file names.

    Large dump files are split into parts written by multiple tasks. Each part is a self-contained dump file named
    ``<stem>-p<number>.xml``, or compressed and suffixed ``.xml.bz2`` if ``dump_file`` ends in ``.bz2``.
    """
    spark = records_df.sparkSession
    file_name = F.col("dump_file")
    stem = F.regexp_replace(
        F.regexp_replace(file_name, r"(\.xml)?(\.bz2)?$", ""), r"^[_.]|[^\w.-]", "-"
    )
    extension = F.when(file_name.endswith(".bz2"), ".xml.bz2").otherwise(".xml")
    pages_df = records_df.select(
        stem.alias("stem"), extension.alias("extension"), "record_id", "page_xml"
    )

    file_sizes_df = pages_df.groupBy("stem", "extension").agg(
        F.sum(F.octet_length("page_xml") + 1).alias("n_bytes")
    )
    file_sizes_df, totals = measured(file_sizes_df, n_bytes=F.sum("n_bytes"))
    target_part_bytes = totals["n_bytes"] // (4 * spark.sparkContext.defaultParallelism)
    part_bytes = min(max(target_part_bytes, MIN_PART_BYTES), MAX_PART_BYTES)
    part_counts_df = file_sizes_df.select(
        "stem", "extension", F.ceil(F.col("n_bytes") / part_bytes).alias("n_parts")
    )

    # Safe to broadcast: with one row per dump file, the table is no larger than the returned list of file names.
    body_df = pages_df.join(
        F.broadcast(part_counts_df), ["stem", "extension"]
    ).withColumns(
        {"part": F.pmod(F.xxhash64("record_id"), "n_parts"), "section": F.lit(1)}
    )
    header_footer_df = part_counts_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    ).select(
        "*",
        F.stack(*map(F.lit, (2, 0, HEADER, 2, FOOTER))).alias("section", "page_xml"),
    )
    lines_df = body_df.unionByName(header_footer_df, allowMissingColumns=True)
    n_tasks = totals["n_bytes"] // part_bytes + 1
    names_per_codec = run_concurrently(
        spark,
        *(
            partial(_write_parts, lines_df, folder, extension, n_tasks)
            for extension in CODECS
        ),
    )
    return sorted(
        file_name for file_names in names_per_codec for file_name in file_names
    )


def _write_parts(
    lines: DataFrame, folder: str, extension: str, n_tasks: int
) -> list[str]:
    """Write the part files for one extension to a hidden staging directory, then move them to their final paths."""
    spark = lines.sparkSession
    staging_dir = f"{folder}/_staging/{CODECS[extension]}"
    (
        lines.filter(F.col("extension") == extension)
        .withColumn("name", F.format_string("%s-p%04d%s", "stem", "part", "extension"))
        .repartitionById(
            n_tasks, F.pmod(F.hash("stem") + F.col("part"), F.lit(n_tasks)).cast("int")
        )
        .sortWithinPartitions("name", "section", "record_id")
        .select("name", "page_xml")
        .write.partitionBy("name")
        .option("maxRecordsPerFile", 0)
        .text(staging_dir, compression=CODECS[extension])
    )
    file_names = [
        entry.removeprefix("name=")
        for entry in list_names(spark, staging_dir)
        if entry.startswith("name=")
    ]

    def publish_part(file_name: str) -> str:
        (part_file,) = list_names(spark, f"{staging_dir}/name={file_name}")
        rename(
            spark,
            f"{staging_dir}/name={file_name}/{part_file}",
            f"{folder}/{file_name}",
        )
        return file_name

    with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
        return list(pool.map(publish_part, file_names))
