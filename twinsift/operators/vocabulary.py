"""Vocabulary indexing, token frequencies and hash collision profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.frames import explode_records, force_shuffle_join, create_values_df
from twinsift.functions.text import distinct_tokens, words
from twinsift.operators.features import with_hashed_indices_by_size
from twinsift.operators.ordering import number_rows
from twinsift.runtime import materialize

# A word is common if it accounts for at least 1/N of all (document, word) entries, so at most N words qualify.
MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 128


def index_vocabulary(documents: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``word_index`` in code point order and its document frequency ``n_docs``."""
    counts = (
        documents.select(F.explode(words("text")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n_docs"))
    )
    return number_rows(counts, ["word"], "word_index").select(
        "word", "word_index", "n_docs"
    )


def encode_documents(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode the text of each ``doc_id`` as ``word_indices`` in ascending order.

    A few words occur in nearly every document and would skew a shuffle join. Common words, whose count and length
    are bounded, are therefore resolved with a broadcast join, and only the remaining words are shuffled.
    """
    n_entries = vocabulary.select(F.sum("n_docs")).scalar()
    is_common = (F.col("n_docs") * MAX_COMMON_WORDS >= n_entries) & (
        F.octet_length("word") <= MAX_COMMON_WORD_BYTES
    )
    common, rare = (
        vocabulary.filter(condition).select("word", "word_index")
        for condition in (is_common, ~is_common)
    )
    entries = documents.select("doc_id", F.explode_outer(words("text")).alias("word"))
    entries = entries.join(F.broadcast(common), "word", "left")
    is_resolved = F.col("word").isNull() | F.col("word_index").isNotNull()
    rare_entries = (
        entries.filter(~is_resolved)
        .drop("word_index")
        .join(force_shuffle_join(rare), "word", "left")
    )
    return (
        entries.filter(is_resolved)
        .unionByName(rare_entries)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("word_index")).alias("word_indices"))
    )


def compute_token_frequencies(articles: DataFrame) -> DataFrame:
    """Return the count and share of articles containing each token, and its rank by descending frequency."""
    # Append an empty sentinel token to every article to get the total article count in the same pass.
    entries = articles.select(
        F.explode(F.array_append(distinct_tokens("text"), "")).alias("token")
    )
    counts = materialize(entries.groupBy("token").agg(F.count("*").alias("n_articles")))
    total = counts.agg(F.max("n_articles")).first()[0]
    ranked = number_rows(
        counts.filter("token != ''"), [F.desc("n_articles"), "token"], "place"
    )
    return ranked.select(
        "token",
        "n_articles",
        (F.col("n_articles") / F.lit(total)).alias("article_share"),
        (F.col("place") + 1).alias("frequency_rank"),
    )


def profile_hash_collisions(articles: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Count used features, colliding tokens and article entries lost to collisions for each feature space size."""

    def hash_at_each_size(df: DataFrame) -> DataFrame:
        variants = (
            {"num_features": size, "features": F.col(f"at_{size}")} for size in sizes
        )
        hashed = with_hashed_indices_by_size(df, F.col("tokens"), sizes)
        return hashed.select(
            F.size("tokens").alias("n_tokens"), explode_records(variants)
        )

    token_sets = materialize(articles.select(distinct_tokens("text").alias("tokens")))
    vocabulary = (
        token_sets.selectExpr("explode(tokens) AS token")
        .distinct()
        .selectExpr("array(token) AS tokens")
    )
    usage = (
        hash_at_each_size(vocabulary)
        .groupBy("num_features", F.get("features", 0))
        .count()
        .selectExpr(
            "num_features",
            "count AS n_tokens",
            "1 AS n_used",
            "if(count > 1, count, 0) AS n_colliding",
        )
    )
    losses = hash_at_each_size(token_sets).selectExpr(
        "num_features", "n_tokens - size(features) AS n_entries_lost"
    )
    sizes_df = create_values_df(articles.sparkSession, "num_features", sizes)
    metrics = usage.unionByName(losses, allowMissingColumns=True).unionByName(
        sizes_df, allowMissingColumns=True
    )
    return (
        metrics.fillna(0)
        .groupBy("num_features")
        .agg(*(F.sum(name).alias(name) for name in metrics.columns[1:]))
    )
