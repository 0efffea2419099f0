"""Predefined queries that apply each training-data operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.frames import broadcast_if_small
from twinsift.llm.bpe import ByteVocabulary, with_round_trip
from twinsift.llm.credentials import RULES, STRONG_RULES, with_secrets
from twinsift.llm.html_extraction import with_main_text
from twinsift.llm.line_templates import drop_template_lines
from twinsift.llm.packing import pack_pieces, tokenize_into_pieces
from twinsift.llm.quality import with_repetition_metrics
from twinsift.llm.simhash import near_duplicate_groups
from twinsift.llm.token_chunks import (
    BYTE_TOKENIZER,
    ID_TYPE,
    WORD_TOKENIZER,
    read_tokenizer,
)
from twinsift.llm.top_k import quantize_vector, top_k
from twinsift.llm.toxicity import train_toxicity, with_toxicity
from twinsift.llm.warc import Archive, header_field, warc_header
from twinsift.runtime import materialize_and_count, new_scratch_path
from twinsift.sources.tables import read_repartitioned, read_table

QUERY_SAMPLE_INTERVAL = 50
N_NEIGHBOURS = 5
TOXICITY_THRESHOLD = 0.7


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every 50th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding").alias("vector")
    )
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        N_NEIGHBOURS,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong-rule findings, plus the spans of all its findings.

    A strong-rule span covers the full match, so the span of an assignment starts at the setting name.
    """

    def build_span(finding: Column) -> Column:
        start = F.when(
            finding["kind"].isin(strong_kinds), finding["match_start"]
        ).otherwise(finding["start"])
        rule_order = F.array_position(
            F.lit([rule.kind for rule in RULES]), finding["kind"]
        )
        return F.struct(
            start,
            rule_order,
            F.concat_ws(":", finding["kind"], start, finding["end"]).alias("spelled"),
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, build_span))["spelled"], ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    strong_kinds = [rule.kind for rule in STRONG_RULES]
    return with_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(read_repartitioned(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        _read_document_texts(spark, data_dir),
        read_tokenizer(WORD_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained with one third of the documents held out.

    Training documents labelled toxic are the positive examples, and all training documents serve as unlabelled data.
    Non-toxic labels are only used to estimate the class prior.
    """
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
        .dropna()
        .distinct()
    )
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    positive_ids = broadcast_if_small(
        *materialize_and_count(labels.filter("toxic = 1").select("doc_id"))
    )
    train_docs = read_table(spark, data_dir, "documents").filter(~held_out)
    model = train_toxicity(
        train_docs.join(positive_ids, "doc_id", "left_semi"), train_docs, prior
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = with_toxicity(_read_document_texts(spark, data_dir), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of each document."""
    groups = near_duplicate_groups(_read_document_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = ByteVocabulary.from_json(read_tokenizer(BYTE_TOKENIZER, tokenizer_dir))
    return with_round_trip(_read_document_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        F.floor(F.length("token_ids") / ID_TYPE.itemsize).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write each page as a WARC record, then read the archive back and return the record metadata."""
    archive_dir = archive_dir or new_scratch_path(spark, "archive")
    Archive.of_pages(read_repartitioned(spark, data_dir, "pages")).write(archive_dir)
    records = (
        Archive.read(spark, archive_dir)
        .records()
        .withColumn("header", warc_header("record"))
    )
    return records.select(
        header_field("header", "Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        header_field("header", "WARC-Type").alias("record_type"),
        header_field("header", "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return with_repetition_metrics(_read_document_texts(spark, data_dir)).drop("text")


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return drop_template_lines(_read_document_texts(spark, data_dir))
