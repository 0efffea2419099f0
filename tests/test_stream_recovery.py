"""Streaming jobs produce the same result after a failure between two commits and with out-of-order input."""

import bz2

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_tables import (
    build_dump_xml,
    numbered_tokens,
    page_xml,
    write_awkward_tables,
)
from tests.compare import assert_same_rows, collect_rows
from tests.failures import failing_commit
from twinsift.plans.search import extract_article_versions, near_duplicates
from twinsift.queries.inputs import read_site_articles
from twinsift.settings import SearchSettings
from twinsift.sources.dumps import parse_pages, stream_dump_files
from twinsift.sources.tables import read_table
from twinsift.streaming.change_feed import (
    FeatureStream,
    HourlyEditCountStream,
    RevertStream,
)
from twinsift.streaming.clusters import ClusterStream
from twinsift.streaming.job import EDIT_SCHEMA
from twinsift.streaming.near_duplicates import (
    DumpFileStream,
    DumpPairStream,
    EditMatchStream,
    NewPagePairStream,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    write_awkward_tables(tables_dir)
    return str(tables_dir)


@pytest.mark.parametrize(
    ("job_type", "source", "doomed_table"),
    [
        (FeatureStream, "page_edits", "features"),
        (HourlyEditCountStream, "page_edits", "counts"),
        (RevertStream, "page_edits", "reverts"),
        (NewPagePairStream, "page_edits", "pairs"),
        (EditMatchStream, "page_edits", "matches"),
        (ClusterStream, "run_pairs", "pages"),
        (DumpPairStream, "dump_pages", "pairs"),
    ],
)
def test_job_recovers_from_failed_commit(
    spark, tables, tmp_path, job_type, source, doomed_table
):
    def create_job(name):
        job = job_type(spark, f"{tmp_path}/{name}")
        if job_type is EditMatchStream:
            job.index_articles(read_site_articles(spark, tables))
        return job

    source_df = read_table(spark, tables, source)
    source_df = (
        parse_pages(source_df).filter("well_formed")
        if source == "dump_pages"
        else source_df
    )
    schema = source_df.schema.toDDL()
    input_dir = f"{tmp_path}/inbox"
    expected = collect_rows(
        create_job("at once").replay([source_df], f"{tmp_path}/all", schema)
    )
    first_df, second_df = (
        source_df.withColumn("half", F.rand(1) < 0.5).filter(F.col("half") == half)
        for half in (True, False)
    )

    create_job("interrupted").replay([first_df], input_dir, schema)
    with failing_commit(doomed_table), pytest.raises(
        StreamingQueryException, match="InjectedFailure"
    ):
        create_job("interrupted").replay([second_df], input_dir, schema)
    assert expected
    assert_same_rows(
        create_job("interrupted").replay([first_df], input_dir, schema), expected
    )


def test_late_edits_are_stored_separately_and_deduplicated(spark, tables, tmp_path):
    job = HourlyEditCountStream(spark, str(tmp_path))
    edits_df = read_table(spark, tables, "page_edits")
    job.replay([edits_df, edits_df], f"{tmp_path}/inbox", EDIT_SCHEMA)
    assert_same_rows(
        job.late_edits.read(),
        collect_rows(
            edits_df.filter("received_at > edited_at + INTERVAL 24 HOURS").distinct()
        ),
    )


def test_existing_index_rejects_different_settings(spark, tmp_path):
    DumpPairStream(spark, str(tmp_path))
    with pytest.raises(ValueError, match="other settings"):
        DumpPairStream(spark, str(tmp_path), SearchSettings(seed=7))


def test_stream_matches_batch_job_including_false_negatives(spark, tmp_path):
    records = [
        (page_xml(n, numbered_tokens(f"pair{n // 2}_", 0, 100 if n % 2 else 71)),)
        for n in range(200)
    ]
    pages_df = parse_pages(spark.createDataFrame(records, "page_xml string"))
    settings = SearchSettings(num_hash_tables=1)
    expected = collect_rows(
        near_duplicates(
            extract_article_versions(pages_df).select("page_id", "text"), settings
        )
    )
    job = DumpPairStream(spark, f"{tmp_path}/job", settings)
    batches = pages_df.filter("id % 3 = 0"), pages_df.filter("id % 3 > 0")
    assert_same_rows(
        job.replay(batches, f"{tmp_path}/inbox", pages_df.schema.toDDL()), expected
    )
    assert 50 < len(expected) < 90


@pytest.mark.parametrize("fault", ["not a bzip2 file", "damaged or cut short"])
def test_corrupt_file_fails_running_stream_until_replaced(spark, tmp_path, fault):
    # The pages and the corruption are synthetic.
    content = build_dump_xml(
        *(page_xml(n, numbered_tokens("word", 0, 20)) for n in (1, 2))
    )
    compressed = bz2.compress(content)
    dump_path = tmp_path / "inbox" / "late [one].xml.bz2"
    dump_path.parent.mkdir()
    job = DumpFileStream(spark, f"{tmp_path}/job")
    files_df = stream_dump_files(spark, str(dump_path.parent))
    query = job.start(files_df)
    (tmp_path / "fetched").write_bytes(
        content if fault == "not a bzip2 file" else compressed[:-30]
    )
    (tmp_path / "fetched").rename(dump_path)
    with pytest.raises(
        StreamingQueryException, match=rf"late \[one\].xml.bz2 is {fault}"
    ):
        query.awaitTermination(120)
    dump_path.write_bytes(compressed)
    job.catch_up(files_df)
    assert collect_rows(job.result()) == [(1, 2, 0)]
