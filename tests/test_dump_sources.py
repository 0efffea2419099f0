"""Tests for reading and writing dump files. All pages, including the malformed ones, are synthetic."""

import bz2
import random
import tracemalloc
from xml.etree import ElementTree

import pyarrow as pa
import pytest

from tests.awkward_tables import build_dump_xml, page_xml
from tests.compare import assert_same_rows, collect_rows
from twinsift.operators.dump_checks import audit_files
from twinsift.plans.article_tables import validate_dump
from twinsift.plans.search import search_dump
from twinsift.sources import dump_writer, fetched_files
from twinsift.sources.dumps import (
    UnreadableDumpError,
    parse_pages,
    read_dump,
    read_page_xml,
)

RECORD_SCHEMA = "record_id long, dump_file string, page_xml string"


def select_page_texts(pages):
    return pages.selectExpr("id", "revision[0].text")


@pytest.mark.parametrize("name", ["dump.xml", "dump.xml.bz2"])
def test_large_file_is_split_across_partitions(spark, tmp_path, name):
    rng = random.Random(1)
    texts = {
        page_id: f"<page> é\n{rng.randbytes(rng.randrange(600)).hex()}"
        for page_id in range(2000)
    }
    content = build_dump_xml(
        *(page_xml(page_id, text) for page_id, text in texts.items())
    )
    (tmp_path / name).write_bytes(
        bz2.compress(content, 1) if name.endswith(".bz2") else content
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50_001)
    pages = select_page_texts(read_dump(session, (tmp_path / name).as_uri()))
    assert pages.selectExpr("spark_partition_id()").distinct().count() > 8
    assert_same_rows(pages, texts.items())


def test_malformed_pages_do_not_affect_adjacent_pages(spark, tmp_path):
    malformed_pages = [page_xml(9, "cut off")[:length] for length in (6, 8, 60, -1, -7)]
    malformed_pages.append(page_xml(9, "x").replace(">x<", ">&<"))
    pages = [
        page
        for page_id, malformed in enumerate(malformed_pages)
        for page in (malformed, page_xml(page_id, "good"))
    ]
    (tmp_path / "a.xml").write_text("<export>" + "".join(pages) + malformed_pages[4])
    (tmp_path / "b.xml.bz2").write_bytes(
        b"".join(bz2.compress(page.encode()) for page in pages)
    )
    assert_same_rows(
        select_page_texts(read_dump(spark, f"{tmp_path}/*.xml*")),
        [(page_id, "good") for page_id in range(6)] * 2,
    )


def test_finds_pages_by_element_name_and_logs_malformed_count(spark, tmp_path, caplog):
    page = page_xml(1, "text")
    cdata_page = page.replace("text</", f"<![CDATA[{page}<page ]]></")
    valid = [
        page.replace("<page>", "<page\txml:lang='a>b'>"),
        page.replace("page>", "page >"),
        "<page />",
        cdata_page,
        page_xml(1, "text", more=f"<!--{page}--><pages><page>1</page></pages>"),
        page.replace("text</", "<![CDATA[x]]></"),
    ]
    malformed = [
        page[:-7],
        page[:40],
        "<page id='",
        page.replace("text</", "&</"),
        page[:-9],
        cdata_page.split("[<")[0] + "[",
    ]
    pages = [element for pair in zip(malformed, valid) for element in pair]
    (tmp_path / "dump.xml").write_bytes(
        build_dump_xml("<pagecount>6</pagecount>", *pages, f"<!-- {page} {page} -->")
    )
    assert_same_rows(
        read_page_xml(spark, str(tmp_path)),
        [(xml,) for xml in (*valid, *[None] * len(malformed))],
    )
    assert f"skipped 6 malformed pages in file:{tmp_path}/dump.xml" in caplog.text


@pytest.mark.parametrize("fault", ["not bzip2", "cut", "damaged"])
def test_unreadable_dump_error_includes_file_name(spark, tmp_path, fault):
    content = build_dump_xml(*(page_xml(n, f"text {n}") for n in range(50)))
    compressed = bz2.compress(content)
    content_by_fault = {
        "not bzip2": content,
        "cut": compressed[:-60],
        "damaged": compressed[:90] + bytes(20) + compressed[110:],
    }
    (tmp_path / "bad one.xml.bz2").write_bytes(content_by_fault[fault])
    with pytest.raises(UnreadableDumpError, match="bad one.xml.bz2 is"):
        search_dump(spark, str(tmp_path), f"{tmp_path}/pairs")


def test_fetched_file_fragments_are_independent_of_chunk_size(monkeypatch):
    rng = random.Random(2)
    for _ in range(500):
        monkeypatch.setattr(fetched_files, "CHUNK_BYTES", rng.choice((1, 5, 13, 999)))
        xml = b"<" + b"".join(
            rng.choices(
                [b"<page>", b"</page>", b"</export>", b"<pa", b"ge>", b" " * 11], k=12
            )
        )
        name, content = rng.choice(
            [("a.xml", xml), ("a.bz2", bz2.compress(xml[:20]) + bz2.compress(xml[20:]))]
        )
        status, fragments = fetched_files.open_file(name, pa.py_buffer(content))
        assert status == ("complete" if xml.rstrip().endswith(b"</export>") else "cut")
        expected = xml.split(b"<page>")[1:]
        assert [fragment.partition(b"</page>")[:2] for fragment in fragments] == [
            p.partition(b"</page>")[:2] for p in expected
        ]


def test_fetched_file_peak_memory_does_not_grow_with_file_size():
    stream = bz2.compress(page_xml(1, "word " * 2000).encode() * 100)
    peaks = []
    for n_streams in (8, 64):
        content = pa.py_buffer(stream * n_streams)
        tracemalloc.start()
        assert (
            sum(1 for _ in fetched_files.open_file("a.bz2", content)[1])
            == 100 * n_streams
        )
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.1 * peaks[0] < 16 << 20


def test_well_formed_requires_exactly_one_complete_page_element(spark):
    page = page_xml(1, "text")
    valid = [
        page,
        f"\n {page}\n",
        "<page/>",
        "<page><redirect>x</redirect><revision><contributor deleted='yes'/></revision></page>",
    ]
    valid += [
        "<page><revision><contributor>someone</contributor><text><![CDATA[</page>]]></text></revision></page>"
    ]
    malformed = [
        page + page,
        page + "junk",
        "junk" + page,
        page + "<more/>",
        "<pages></pages>",
        page.replace("text<", "&nbsp;<"),
    ]
    records = spark.createDataFrame(
        [(xml,) for xml in valid + malformed], "page_xml string"
    )
    assert_same_rows(
        parse_pages(records).select("page_xml", "well_formed"),
        [(xml, xml in valid) for xml in valid + malformed],
    )


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.xml"):
        read_dump(spark, str(tmp_path / "absent.xml"))


def test_large_dump_is_written_as_well_formed_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dump_writer, "MAX_PART_BYTES", 5000)
    records = [
        (n, "big.xml.bz2" if n > 3 else "small.xml", page_xml(n, f"text {n}"))
        for n in range(100)
    ]
    names = dump_writer.write_dump_files(
        spark.createDataFrame(records, RECORD_SCHEMA), str(tmp_path)
    )
    assert (
        names[0] == "big-p0000.xml.bz2"
        and names[-1] == "small-p0000.xml"
        and len(names) > 4
    )
    contents = [
        (bz2.decompress if name.endswith(".bz2") else bytes)(
            (tmp_path / name).read_bytes()
        )
        for name in names
    ]
    assert sum(len(ElementTree.fromstring(content)) for content in contents) == 100
    assert_same_rows(
        select_page_texts(read_dump(spark, str(tmp_path))),
        [(n, f"text {n}") for n in range(100)],
    )


def test_corruption_in_later_bz2_stream_marks_file_unreadable(spark):
    stream = bz2.compress(build_dump_xml(page_xml(1, "text")))
    files = [
        (1, "a.bz2", stream + stream[:20] + bytes(20) + stream[40:]),
        (2, "b.bz2", stream * 3),
    ]
    audit = audit_files(
        spark.createDataFrame(
            files, "file_id long, file_name string, file_bytes binary"
        )
    )
    assert_same_rows(
        audit, [(1, "unreadable", 0, 0, None), (2, "complete", 3, 0, None)]
    )


def test_validation_writes_valid_pages_and_quarantines_rejected_records(
    spark, tmp_path
):
    page = page_xml(
        5, "first", more="<revision><id>8</id><text>second</text></revision>"
    )
    records = spark.createDataFrame(
        [(1, "a.xml", page), (2, "b.xml", page), (3, "b.xml", "<page>")], RECORD_SCHEMA
    )
    validate_dump(records, f"{tmp_path}/pages", f"{tmp_path}/quarantine")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/pages").select("id", "revision.text")
    ) == [(5, ("first", "second"))]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "dump_file", "page_xml", "verdict"
    )
    assert_same_rows(
        quarantine, [("b.xml", page, "repeat"), ("b.xml", "<page>", "malformed")]
    )
