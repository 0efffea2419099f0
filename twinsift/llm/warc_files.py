"""Read and write WARC files to import and export archive records."""

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

GZIP_MAGIC = b"\x1f\x8b"
RECORD_END = b"\r\n\r\n"
BATCH_BYTES = 4 << 20


def _parse_records(content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    while version := stream.readline():
        lines = [version]
        while version.startswith(b"WARC/") and lines[-1].strip():
            lines.append(stream.readline())
        lengths = [
            int(line.partition(b":")[2])
            for line in lines[1:]
            if line.lower().startswith(b"content-length:")
        ]
        if not lengths:
            raise ValueError("a record has no WARC header with a length")
        block = stream.read(lengths[0])
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a record does not end where its length says")
        yield b"".join([*lines, block, RECORD_END])


def _split_into_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                for record in _parse_records(content.as_py()):
                    buffer.append(record)
                    buffered_bytes += len(record)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.record_batch({"record": buffer})
                        buffer, buffered_bytes = [], 0
            except (ValueError, OSError, EOFError) as error:
                raise ValueError(f"cannot read {path}: {error}") from error
    if buffer:
        yield pa.record_batch({"record": buffer})


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` from plain or gzipped WARC files, byte for byte. A corrupt file fails the job with its path.

    Each task loads a whole raw file, which must be under 2 GB, and decompresses it one record at a time.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(_split_into_records, "record binary")
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write each partition's ``record`` values as one WARC file in a new directory.

    Spark's text writer passes the bytes through unchanged and commits the output, so files get its ``part-*`` names.
    """
    unterminated = records.selectExpr(
        f"CAST(substr(record, 1, length(record) - {len(RECORD_END)}) AS string)"
    )
    unterminated.write.text(path, compression=compression, lineSep=RECORD_END.decode())
