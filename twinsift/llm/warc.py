"""A content-addressed archive of WARC records (ISO 28500).

A record consists of a *head* (the WARC and HTTP headers), a payload and two CRLFs. The archive stores heads byte
for byte in one table, and deduplicated payloads in another, keyed by SHA-256. A join reconstructs the records.
Payloads are compressed individually before the first shuffle and stay compressed until they are read.
"""

from dataclasses import dataclass

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.frames import force_shuffle_join, join_group_aggregates
from twinsift.llm.columns import BatchFunction, with_struct_fields, with_batch_columns
from twinsift.runtime import store

LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# The standard WARC profile for revisit records whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a UTF-8 header block, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(LINE_END, F.lit(first_line), *lines, F.lit(LINE_END)).cast(
        "binary"
    )


def warc_header(record: Column | str) -> Column:
    """Extract the WARC header from a record or head, decoded as ISO-8859-1 (one character per byte)."""
    return F.substring_index(F.decode(record, "ISO-8859-1"), BLANK_LINE, 1)


def header_field(header: Column | str, name: str) -> Column:
    """Return a field's value from a ``warc_header``, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(header, rf"\r\n(?i:{name}):[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def _record_id(page: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    return F.regexp_replace(
        page["name"], "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sanitize_uri(url_col: str) -> Column:
    uri = F.coalesce(F.nullif(url_col, F.lit("")), F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _value_or_raise(
    value: Column, is_valid: Column, message: str, digest: Column
) -> Column:
    return F.when(is_valid, value).otherwise(
        F.raise_error(F.concat(F.lit(f"{message}: "), digest))
    )


def _compress_distinct_payloads(payload: Column, df: DataFrame) -> DataFrame:
    def make_compressor() -> BatchFunction:
        compress = zstandard.ZstdCompressor().compress
        return lambda payloads: {"packed": list(map(compress, payloads.to_pylist()))}

    df = df.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
    return (
        with_batch_columns(df, "payload", "packed binary", make_compressor)
        .drop("payload")
        .dropDuplicates(["digest"])
    )


def _make_decompressor() -> BatchFunction:
    decompress = zstandard.ZstdDecompressor().decompress
    return lambda values: {
        "payload": [decompress(blob) if blob else None for blob in values.to_pylist()]
    }


@dataclass(frozen=True)
class Archive:
    """``headers`` stores each record's ``head``, its payload ``digest``, and whether it ``embeds`` that payload (false
    for revisits). ``payloads`` has one row per ``digest``, with the compressed bytes in ``packed``.
    """

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def of_pages(
        cls, pages: DataFrame, min_revisit_bytes: int = 100, date: str = UNKNOWN_DATE
    ) -> "Archive":
        """Build one record per row of ``page_id``, ``url`` and ``html``. The payload is the UTF-8 HTML, empty if null.

        For duplicate payloads of at least ``min_revisit_bytes``, the lowest id becomes the response and the rest become
        revisits. ``Page-ID`` and ``Refers-To-Page-ID`` hold the ids; a null id is omitted and sorts last. A missing URL
        defaults to ``about:blank``. Duplicate rows produce identical records. Other columns are ignored.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary")
        digest = F.sha2(payload, 256).alias("digest")
        size = F.length(payload).alias("size")
        metadata = store(
            pages.select("page_id", _sanitize_uri("url").alias("uri"), digest, size),
            "page-digests",
        )
        record_hash = F.md5(F.concat_ws(" ", "page_id", "uri", "digest")).alias("name")
        metadata = metadata.withColumn(
            "page",
            F.struct(F.isnull("page_id").alias("unnamed"), "page_id", record_hash),
        )
        originals = metadata.filter(F.col("size") >= min_revisit_bytes).groupBy(
            "digest"
        )
        originals = originals.agg(
            F.min("page").alias("first"), F.count("*").alias("n")
        ).filter("n > 1")

        page, original = F.col("page"), F.col("first")
        is_revisit = F.coalesce(page != original, F.lit(False))
        http_header = _build_header(
            "HTTP/1.1 200 OK",
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": F.col("size"),
            },
        )
        fields = {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(page),
            "WARC-Date": date,
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
            "Page-ID": page["page_id"],
            "Refers-To-Page-ID": F.when(is_revisit, original["page_id"]),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("size")),
        }
        head = F.concat(_build_header("WARC/1.1", fields), http_header).alias("head")
        headers = join_group_aggregates(metadata, originals, "digest", "left").select(
            head, "digest", (~is_revisit).alias("embeds")
        )
        return cls(headers, _compress_distinct_payloads(payload, pages))

    @classmethod
    def of_records(cls, records: DataFrame) -> "Archive":
        """Ingest complete WARC records of any type from the binary ``record`` column, skipping nulls.

        The job fails if a payload does not match the hexadecimal SHA-256 digest declared in its record.
        """
        records = records.dropna(subset="record").select(
            "record", warc_header("record").alias("header")
        )
        has_payload = ~header_field("header", "WARC-Type").eqNullSafe("revisit")
        is_http = header_field("header", "Content-Type").startswith("application/http")
        both_headers = F.substring_index(
            F.decode("record", "ISO-8859-1"), BLANK_LINE, 2
        )
        headers_end = F.length(
            F.when(is_http, both_headers).otherwise(F.col("header"))
        ) + len(BLANK_LINE)
        block_end = F.length("record") - len(BLANK_LINE)
        records = records.withColumns(
            {
                "embeds": has_payload,
                "cut": F.least(F.when(has_payload, headers_end), block_end),
            }
        )

        payload = F.substr("record", F.col("cut") + 1, block_end - F.col("cut"))
        declared = F.lower(header_field("header", "WARC-Payload-Digest"))
        declared = F.regexp_substr(declared, F.lit("(?<=^sha256:)[0-9a-f]{64}$"))
        actual = F.sha2(payload, 256)
        verified = _value_or_raise(
            actual,
            F.coalesce(declared, actual) == actual,
            "wrong payload digest",
            declared,
        )
        digest = F.when(F.col("embeds"), verified).otherwise(declared).alias("digest")
        headers = records.select(
            F.substr("record", F.lit(1), "cut").alias("head"), digest, "embeds"
        )
        return cls(
            headers, _compress_distinct_payloads(payload, records.filter("embeds"))
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Archive":
        """Load an archive saved by ``write``."""
        return cls(
            spark.read.parquet(f"{path}/headers"),
            spark.read.parquet(f"{path}/payloads"),
        )

    def write(self, path: str) -> None:
        """Write both tables to a new directory, payloads first so that no head references an unwritten payload."""
        self.payloads.write.parquet(f"{path}/payloads", compression="zstd")
        self.headers.write.parquet(f"{path}/headers", compression="zstd")

    def records(self) -> DataFrame:
        """Reconstruct each original ``record``, along with the full ``payload`` that it contains or references.

        The job fails if a payload is missing or does not match its digest. The payload is null only for revisits
        that refer to content outside the archive.
        """
        joined = self.headers.join(force_shuffle_join(self.payloads), "digest", "left")
        joined = with_batch_columns(
            joined, "packed", "payload binary", _make_decompressor
        )
        is_valid = F.coalesce(
            F.sha2("payload", 256) == F.col("digest"), ~F.col("embeds")
        )
        body = F.when(F.col("embeds"), F.col("payload")).otherwise(F.lit(b""))
        record_struct = F.struct(
            F.concat("head", body, F.lit(BLANK_LINE.encode())).alias("record"),
            "payload",
        )
        record_struct = _value_or_raise(
            record_struct, is_valid, "missing or damaged payload", F.col("digest")
        )
        return with_struct_fields(joined, record_struct, ["record", "payload"]).select(
            "record", "payload"
        )
