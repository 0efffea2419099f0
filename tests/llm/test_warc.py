"""Round-trip tests for WARC archives. All pages and records, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import re
import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import prose, with_conflicting_columns
from twinsift.llm.warc import Archive
from twinsift.llm.warc_files import read_warc, write_warc

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "WARC/1.1\r\nWARC-Type: revisit\r\n\r\n\x00😀\r\n\r\n"


def record(warc_type: str, block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:{warc_type}",
            *fields,
            f"Content-Length:  {len(block)}",
        ]
    )
    return b"\r\n\r\n".join([header.encode(), block, b""])


def parsed(raw_record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, rest = raw_record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert (
        header.startswith(b"WARC/1.1\r\n")
        and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    assert uuid.UUID(fields["WARC-Record-ID"][1:-1]).version == 3 and not re.search(
        r"\s", fields["WARC-Target-URI"]
    )
    return fields, rest[:-4].partition(b"\r\n\r\n")[2]


def stored(archive: Archive, output_dir) -> Archive:
    archive.write(f"{output_dir}/archive")
    return Archive.read(archive.headers.sparkSession, f"{output_dir}/archive")


def test_converts_pages_to_response_and_revisit_records(spark, tmp_path):
    medium_html = "é" * 50
    small_html = "x" * 99
    large_html = prose(1, 170_000)
    pages = [
        (n, f"http://example.org/{n}", html)
        for n, html in enumerate(
            [medium_html, medium_html, small_html, small_html, None, ""]
        )
    ]
    pages += [
        (None, None, medium_html),
        (7, "a b\r\nPage-ID: 0", WARC_LIKE_PAYLOAD),
        (-9, "", large_html),
        (8, "é", large_html),
        *pages[:2],
    ]
    archive = stored(
        Archive.of_pages(
            with_conflicting_columns(
                spark.createDataFrame(pages, PAGE_SCHEMA), "digest"
            )
        ),
        tmp_path,
    )
    assert archive.payloads.count() == 5

    records = [
        (*parsed(raw_record), payload)
        for raw_record, payload in collect_rows(archive.records())
    ]
    actual = []
    page_id_by_record_id = {
        fields["WARC-Record-ID"]: fields.get("Page-ID") for fields, *_ in records
    }
    for fields, body, payload in records:
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )
        expected = (
            ("revisit", b"") if "WARC-Refers-To" in fields else ("response", payload)
        )
        assert (fields["WARC-Type"], body) == expected
        actual.append(
            (
                fields.get("Page-ID", "None"),
                payload.decode(),
                page_id_by_record_id.get(fields.get("WARC-Refers-To")),
            )
        )
    refers_to = {1: "0", None: "0", 8: "-9"}
    assert sorted(actual) == sorted(
        (str(n), html or "", refers_to.get(n)) for n, _, html in pages
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    payload = bytes(range(256)) + WARC_LIKE_PAYLOAD.encode()
    content_type = "Content-Type: application/http; msgtype=response"
    digest = f"WARC-Payload-Digest: SHA256:{hashlib.sha256(payload).hexdigest()}"
    payload_by_record = {
        record("warcinfo", b"software: none\r\n"): b"software: none\r\n",
        record(
            "response",
            b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n" + payload,
            content_type,
            digest,
            "X-Name: é",
        ): payload,
        record("resource", payload): payload,
        record("revisit", b"HTTP/1.0 200 OK\r\n\r\n", content_type, digest): payload,
        record("revisit", b"", "WARC-Payload-Digest: sha1:ABC"): None,
        record("request", b"GET / HTTP/1.0", content_type): b"",
        record("metadata", b""): b"",
    }
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, payload_by_record))
    )
    archive = stored(
        Archive.of_records(read_warc(spark, f"{tmp_path}/a.warc.gz")), tmp_path
    )
    assert archive.payloads.count() == 3
    assert_same_rows(archive.records(), payload_by_record.items())
    write_warc(archive.records().coalesce(1), f"{tmp_path}/files", compression)
    assert_same_rows(
        read_warc(spark, f"{tmp_path}/files"),
        [(raw_record,) for raw_record in payload_by_record],
    )


def test_detects_corrupt_archives(spark, tmp_path):
    archive = Archive.of_pages(spark.createDataFrame([(1, "a", "one")], PAGE_SCHEMA))
    wrong_payloads = Archive.of_pages(
        spark.createDataFrame([(1, "a", "two")], PAGE_SCHEMA)
    ).payloads
    for payloads in (
        wrong_payloads,
        wrong_payloads.withColumn("digest", F.sha2(F.lit("one"), 256)),
    ):
        with pytest.raises(Exception, match="missing or damaged payload"):
            Archive(archive.headers, payloads).records().collect()
    bad_digest_record = record(
        "resource", b"text", f"WARC-Payload-Digest: sha256:{'0' * 64}"
    )
    with pytest.raises(Exception, match="wrong payload digest"):
        Archive.of_records(
            spark.createDataFrame([(bad_digest_record,), (None,)], "record binary")
        ).headers.collect()
    (tmp_path / "cut.warc").write_bytes(bad_digest_record[:-6])
    with pytest.raises(Exception, match="cannot read .*cut.warc"):
        read_warc(spark, str(tmp_path)).collect()


def test_skewed_payload_join_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    html_expr = "repeat(if(id % 3 = 0, 0, id) || ' ', 60) AS html"
    pages = session.range(9000, numPartitions=8).selectExpr(
        "id AS page_id", "'a' AS url", html_expr
    )
    records = stored(Archive.of_pages(pages), tmp_path).records()
    rows_per_partition = [
        count for _, count in records.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 9000 and max(rows_per_partition) < 1000


def test_handles_empty_input(spark, tmp_path):
    assert (
        stored(Archive.of_pages(spark.createDataFrame([], PAGE_SCHEMA)), tmp_path)
        .records()
        .isEmpty()
    )
