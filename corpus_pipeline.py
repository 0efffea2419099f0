"""Five-stage pipeline from raw documents to packed training sequences. Each stage is materialized before the next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.frames import broadcast_if_small
from twinsift.llm.columns import document_key, unique_column_name
from twinsift.llm.credentials import redact_secrets
from twinsift.llm.line_templates import drop_template_lines
from twinsift.llm.packing import pack_pieces, tokenize_into_pieces
from twinsift.llm.quality import drop_repetitive
from twinsift.llm.simhash import (
    find_duplicate_members,
    drop_near_duplicates,
    find_diverged_duplicates,
)
from twinsift.llm.token_chunks import WORD_TOKENIZER, read_tokenizer
from twinsift.runtime import materialize_and_count, store
from twinsift.sources.tables import read_repartitioned

SIMHASH = {"shingle_words": 3, "radius": 3}


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including those with null or empty text."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines and drop documents that contained only such lines.

    Removing lines changes fingerprints, so SimHash groups are computed first. Among group representatives and
    ungrouped documents, the one with the lowest id keeps a template's lines, as do its duplicates if there are few.
    A duplicate that no longer links to its representative is dropped here, since the next stage could otherwise
    treat it as unique. Null and blank texts are kept, and duplicate rows are handled identically.
    """
    key_col = unique_column_name(docs, "given_key")
    n_dropped_col = unique_column_name(docs, "n_dropped_lines")
    duplicates = find_duplicate_members(docs, **SIMHASH)
    cleaned = store(
        drop_template_lines(
            docs.withColumn(key_col, document_key()),
            output=n_dropped_col,
            copies=duplicates,
        )
    )
    diverged = find_diverged_duplicates(
        cleaned.select(F.col(key_col).alias("key"), "text"), duplicates, **SIMHASH
    ).toDF(key_col)
    cleaned = cleaned.join(
        broadcast_if_small(*materialize_and_count(diverged)), key_col, "left_anti"
    ).drop(key_col)
    return _refresh_n_chars(
        cleaned.filter((F.col(n_dropped_col) == 0) | F.col("text").rlike(r"\S")).drop(
            n_dropped_col
        )
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each SimHash group. Blank texts are grouped together, as are duplicate rows."""
    return drop_near_duplicates(docs, **SIMHASH)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No documents are dropped, and texts without findings are unchanged."""
    return _refresh_n_chars(redact_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their ``token_ids``, checksum and position in a packed sequence.

    A null or empty text yields one piece containing the end-of-text token id. Duplicate rows are packed separately.
    Other input columns are dropped.
    """
    pieces = tokenize_into_pieces(docs, read_tokenizer(WORD_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return pack_pieces(pieces).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
