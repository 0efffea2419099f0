"""Parse dump files stored as table rows with ``file_id``, ``file_name`` and ``file_bytes`` columns."""

import bz2
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.sources.dump_writer import FOOTER
from twinsift.sources.dumps import BATCH_BYTES, parse_pages

PAGE_START = "<page>"
PAGE_END = "</page>"

CHUNK_BYTES = 1 << 18
# Files with at most this many chunks are cached during validation to avoid decompressing them twice.
MAX_CACHED_CHUNKS = 16


def _iter_xml_chunks(file_name: str, content: pa.Buffer) -> Iterator[bytes]:
    """The XML of a file, a little at a time. Raises ``OSError`` if any bzip2 stream is damaged or cut short."""
    reader = pa.BufferReader(content)
    if not file_name.endswith(".bz2"):
        yield from iter(lambda: reader.read(CHUNK_BYTES), b"")
    while reader.tell() < reader.size():
        decompressor = bz2.BZ2Decompressor()
        while not decompressor.eof:
            if decompressor.needs_input and reader.tell() == reader.size():
                raise OSError("the stream is cut short")
            yield decompressor.decompress(
                reader.read(CHUNK_BYTES) if decompressor.needs_input else b"",
                CHUNK_BYTES,
            )
        reader.seek(reader.tell() - len(decompressor.unused_data))


def _split_on_page_tags(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the fragment after each ``<page>`` tag, extending at least to its end tag or the next start tag."""
    start_tag = PAGE_START.encode()
    end_tag = PAGE_END.encode()
    buffer, in_page = bytearray(), False
    for chunk in chunks:
        search_offset = max(len(buffer) - len(end_tag), 0)
        buffer += chunk
        if buffer.find(start_tag, search_offset) >= 0:
            *fragments, buffer = buffer.split(start_tag)
            yield from map(bytes, fragments[0 if in_page else 1 :])
            in_page, search_offset = True, 0
        if in_page and buffer.find(end_tag, search_offset) >= 0:
            yield bytes(buffer)
            in_page = False
        if not in_page:
            del buffer[: -len(start_tag)]
    if in_page:
        yield bytes(buffer)


def open_file(file_name: str, content: pa.Buffer | None) -> tuple[str, Iterator[bytes]]:
    """Return a file's status and an iterator over the fragments that follow its ``<page>`` tags.

    The first pass validates the file and the second yields its pages, so memory use does not grow with the
    decompressed size.
    """
    if not content:
        return "empty", iter(())
    footer = FOOTER.encode()
    cached_chunks = []
    tail = b""
    try:
        for chunk in _iter_xml_chunks(file_name, content):
            if len(cached_chunks) <= MAX_CACHED_CHUNKS:
                cached_chunks.append(chunk)
            trimmed = (tail := tail + chunk).rstrip()
            tail = tail[max(len(trimmed) - len(footer), 0) : len(trimmed) + 1]
    except OSError:
        return "unreadable", iter(())
    fragments = _split_on_page_tags(
        cached_chunks
        if len(cached_chunks) <= MAX_CACHED_CHUNKS
        else _iter_xml_chunks(file_name, content)
    )
    return "complete" if tail.rstrip() == footer else "cut", fragments


def _extract_page_xml(piece: Column) -> Column:
    """Extract the page XML from the fragment after a ``<page>`` tag, or null if it is unclosed or invalid UTF-8."""
    page_xml = F.concat(
        F.lit(PAGE_START), F.substring_index(piece, PAGE_END, 1), F.lit(PAGE_END)
    )
    return F.when(F.contains(piece, F.lit(PAGE_END)), F.try_validate_utf8(page_xml))


def _iter_fragment_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"file_id": pa.int64(), "status": pa.string(), "piece": pa.binary()}
    )
    rows, n_bytes = [], 0
    for batch in batches:
        for file_id, file_name, content in zip(*batch.columns):
            status, fragments = open_file(file_name.as_py(), content.as_buffer())
            for fragment in chain([next(fragments, None)], fragments):
                rows.append(
                    {"file_id": file_id.as_py(), "status": status, "piece": fragment}
                )
                n_bytes += len(fragment or status)
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def unpack_files(files: DataFrame) -> DataFrame:
    """Return one parsed row per ``<page>`` tag, with the ``file_id`` and ``status`` of its source file.

    The status is ``empty``, ``unreadable``, ``cut`` (truncated) or ``complete``. A file without pages produces one
    row with ``tagged`` set to false. Python only decompresses and splits the files; Spark parses the pages.
    """
    return parse_pages(
        files.select("file_id", "file_name", "file_bytes")
        .mapInArrow(
            _iter_fragment_batches, "file_id bigint, status string, piece binary"
        )
        .withColumns(
            {
                "tagged": F.col("piece").isNotNull(),
                "page_xml": _extract_page_xml(F.col("piece").cast("string")),
            }
        )
    ).drop("piece", "page_xml")
