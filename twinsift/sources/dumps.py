"""Read and parse plain or bzip2-compressed XML page dumps.

Spark's XML reader assigns a whole file to one task and drops the pages around a malformed one. Dumps are instead read
as text delimited at each potential page start tag, which makes both plain and compressed files splittable, and each
page is parsed independently. Malformed pages are skipped with a warning. An unreadable file fails the job.
"""

import logging
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark import Accumulator, AccumulatorParam, TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.ragged import batch_slices
from twinsift.sources.files import MAX_CONCURRENT_FILES, first_bytes, require_input
from twinsift.sources.page_elements import PAGE_DELIMITER, iter_page_elements

BATCH_BYTES = 1 << 22
BZIP2_MAGIC = b"BZh"
FILES_PER_BATCH = 1000

_log = logging.getLogger(__name__)

# Explicit page schema. Numeric fields are read as strings so that an invalid number is not treated as malformed XML.
PAGE_SCHEMA = """struct<
    title: string, ns: string, id: string, redirect: struct<_title: string>,
    revision: array<struct<
        id: string, timestamp: string, contributor: struct<username: string, id: string, ip: string>,
        comment: string, model: string, text: string
    >>
>"""
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "broken",
    "ignoreSurroundingSpaces": "false",
}
_READER_OPTIONS = {"lineSep": PAGE_DELIMITER.decode(), "recursiveFileLookup": "true"}
_SINGLE_PAGE_PATTERN = r"(?s)\A\s*<page(\s*/>|[\s>].*</page\s*>)\s*\z"

_PAGE_COLUMN_EXPRS = (
    "page IS NOT NULL AS well_formed",
    "try_cast(page.id AS bigint) AS id",
    "nullif(page.title, '') AS title",
    "try_cast(page.ns AS int) AS ns",
    "page.redirect._title AS redirect_title",
    """transform(page.revision, r -> named_struct(
        'id', try_cast(r.id AS bigint),
        'saved_at', try_cast(r.timestamp AS timestamp),
        'contributor', named_struct(
            'username', r.contributor.username, 'id', try_cast(r.contributor.id AS bigint), 'ip', r.contributor.ip
        ),
        'summary', r.comment,
        'model', r.model,
        'text', if(r.text = '', NULL, r.text)
    )) AS revision""",
)


def parse_pages(records_df: DataFrame) -> DataFrame:
    """Parse ``page_xml`` and add ``well_formed``, ``id``, ``title``, ``ns``, ``redirect_title`` and ``revision``.

    Missing values, empty values and invalid numbers become null, as do all parsed fields of a malformed page.
    """
    # The parser stops at the end of the root element, so wrap the page to expose any trailing content.
    wrapped_xml = F.concat(F.lit("<record>"), "page_xml", F.lit("</record>"))
    parsed = F.from_xml(
        wrapped_xml, f"page array<{PAGE_SCHEMA}>, broken string", _PARSER_OPTIONS
    )
    is_well_formed = F.expr("parsed.broken IS NULL AND size(parsed.page) = 1") & F.col(
        "page_xml"
    ).rlike(_SINGLE_PAGE_PATTERN)
    # The explode and inline generators ensure each page is parsed and converted once, regardless of downstream filters.
    return (
        records_df.withColumn("parsed", F.explode(F.array(parsed)))
        .withColumn("page", F.when(is_well_formed, F.get("parsed.page", 0)))
        .select(
            *records_df.columns,
            F.expr(f"inline(array(struct({', '.join(_PAGE_COLUMN_EXPRS)})))"),
        )
    )


class UnreadableDumpError(OSError):
    """Raised when a dump file is corrupt, truncated or not in the format its extension indicates."""


@contextmanager
def naming_bad_files() -> Iterator[None]:
    """Convert Spark file read failures into an :class:`UnreadableDumpError` that identifies the corrupt file."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if match := re.search(
            r"FAILED_READ_FILE.*? reading file (\S+?)\.(?:\s|$)", str(error)
        ):
            raise UnreadableDumpError(
                f"{unquote(match[1])} is damaged or cut short"
            ) from error
        raise


def _require_bzip2(spark: SparkSession, uris: Sequence[str]) -> None:
    """Validate the magic bytes of each ``.bz2`` file, since Spark would silently read a non-bzip2 file as empty."""
    paths = [unquote(uri) for uri in uris if uri.endswith(".bz2")]
    with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
        for path, magic_bytes in zip(
            paths, pool.map(partial(first_bytes, spark, count=len(BZIP2_MAGIC)), paths)
        ):
            if magic_bytes != BZIP2_MAGIC:
                raise UnreadableDumpError(f"{path} is not a bzip2 file")


class _MalformedPageAccumulator(AccumulatorParam):
    """Collect malformed page counts by file split and warn once per split, even if it is read multiple times."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, counts: dict, updates: dict) -> dict:
        if TaskContext.get() is None:
            for uri, offset in updates.keys() - counts.keys():
                _log.warning(
                    "skipped %d malformed pages in %s from byte %d",
                    updates[uri, offset],
                    unquote(uri),
                    offset,
                )
        counts.update(updates)
        return counts


def _assemble_page_batches(
    skipped: Accumulator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(
            pc.binary_length(batch[2]).to_numpy(), BATCH_BYTES
        )
    )
    rows = (
        row
        for chunk in chunks
        for row in zip(*(column.to_pylist() for column in chunk.columns))
    )
    pages = []
    n_bytes = 0
    malformed_counts = Counter()
    for (uri, offset), split_rows in groupby(rows, key=lambda row: row[:2]):
        fragments = (
            PAGE_DELIMITER + fragment if offset or index else fragment
            for index, (*_, fragment) in enumerate(split_rows)
        )
        for page in iter_page_elements(fragments):
            pages.append(page)
            n_bytes += len(page or PAGE_DELIMITER)
            malformed_counts[uri, offset] += page is None
            if n_bytes >= BATCH_BYTES:
                yield pa.record_batch({"page_xml": pa.array(pages, pa.string())})
                pages, n_bytes = [], 0
    skipped.add(dict(+malformed_counts))
    yield pa.record_batch({"page_xml": pa.array(pages, pa.string())})


def _extract_page_xml(fragments_df: DataFrame) -> DataFrame:
    spark = fragments_df.sparkSession
    _require_bzip2(spark, fragments_df.inputFiles())
    skipped = spark.sparkContext.accumulator({}, _MalformedPageAccumulator())
    with_metadata_df = fragments_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    return with_metadata_df.mapInArrow(
        partial(_assemble_page_batches, skipped), "page_xml string"
    )


def _parse_well_formed_pages(page_xml_df: DataFrame) -> DataFrame:
    return (
        parse_pages(page_xml_df).filter("well_formed").drop("page_xml", "well_formed")
    )


def read_page_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read each page of a dump into a ``page_xml`` column, which is null for malformed pages."""
    require_input(spark, path)
    return _extract_page_xml(spark.read.options(**_READER_OPTIONS).text(path))


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the well-formed pages from a dump file, directory or glob pattern, given as a path or URI."""
    return _parse_well_formed_pages(read_page_xml(spark, path))


def read_listed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the well-formed pages from files in a batch or streaming listing. Paths are literal, not glob patterns."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return _parse_well_formed_pages(
        _extract_page_xml(spark.read.options(**_READER_OPTIONS).text(escaped_paths))
    )


def stream_dump_files(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each file arriving in a directory, in bounded micro-batches, without opening the files."""
    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    files_df = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).load(input_dir)
    return files_df.select("path")


def list_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` of each file that :func:`read_dump` would read, without opening the files."""
    require_input(spark, path)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
    )
