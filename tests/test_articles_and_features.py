"""Tests for article filtering, tokenization and feature vectors on hand-written rows."""

import unicodedata

import pytest
from pyspark.ml.feature import HashingTF, MinHashLSH, RegexTokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.awkward_tables import numbered_tokens
from tests.compare import assert_same_rows, collect_rows
from twinsift.functions.minhash import MinHashModel
from twinsift.functions.scores import scores
from twinsift.functions.text import tokens, words
from twinsift.operators.articles import extract_articles, sample_articles
from twinsift.operators.features import (
    featurize,
    vectors_to_index_sets,
    unsupported_vectors,
    with_feature_vector,
    with_hashed_indices_by_size,
)
from twinsift.operators.signatures import find_model_pairs
from twinsift.plans.search import near_duplicates
from twinsift.settings import ArticleFilter, SearchSettings

BODY = numbered_tokens("word", 0, 10)


@pytest.mark.parametrize(
    ("kind", "revision"),
    [
        ("struct<text: string>", (BODY,)),
        ("array<struct<text: string>>", [(BODY,), ("a later text",)]),
        ("struct<text: struct<_VALUE: string, _bytes: int>>", ((BODY, 79),)),
    ],
)
def test_extracts_first_revision_text_for_each_schema(spark, kind, revision):
    pages = spark.createDataFrame(
        [("7", 1984, "0", revision)],
        f"id string, title int, ns string, revision {kind}",
    )
    assert collect_rows(extract_articles(pages)) == [(7, "1984", BODY)]


@pytest.mark.parametrize(
    ("columns", "message"),
    [("body string", r"\['revision'\].*'body'"), ("revision array<int>", "array<int>")],
)
def test_rejects_missing_or_invalid_revision_column(spark, columns, message):
    with pytest.raises(ValueError, match=message):
        extract_articles(
            spark.createDataFrame([], f"id long, title string, ns int, {columns}")
        )


@pytest.mark.parametrize(
    ("rule", "kept"),
    [
        (ArticleFilter(), [1]),
        (ArticleFilter(namespace=4), [2]),
        (ArticleFilter(namespace=None), [1, 2]),
        (ArticleFilter(min_text_length=49), [1, 4]),
        (ArticleFilter(drop_redirects=False), [1, 5]),
    ],
)
def test_article_filter_respects_parameters(spark, rule, kept):
    rows = [
        (1, 0, "x" * 50),
        (2, 4, BODY),
        (3, None, BODY),
        (4, 0, f" {'x' * 49} "),
        (5, 0, f" #redirect {BODY}"),
        (6, 0, None),
    ]
    pages = spark.createDataFrame(rows, "id long, ns int, text string").selectExpr(
        "id", "'' AS title", "ns", "struct(text) AS revision"
    )
    assert (
        sorted(row.page_id for row in extract_articles(pages, rule).collect()) == kept
    )


def test_sampling_respects_fraction_and_seed(spark):
    pages = spark.range(20_000).toDF("page_id")
    first_sample, second_sample = (sample_articles(pages, 0.1, seed) for seed in (1, 2))
    assert first_sample.count() == pytest.approx(2000, abs=200)
    assert first_sample.intersect(second_sample).count() == pytest.approx(200, abs=70)
    assert sample_articles(pages, 1.5) is pages


def test_min_token_length(spark):
    text = F.lit("Café Éléphant a b the_cat 42 x1")
    assert collect_rows(
        spark.range(1).select(tokens(text), tokens(text, 1), tokens(text, 4))
    ) == [
        (
            ("caf", "phant", "the_cat", "42", "x1"),
            ("caf", "l", "phant", "a", "b", "the_cat", "42", "x1"),
            ("phant", "the_cat"),
        )
    ]


def test_words_match_python_lower_and_split(spark):
    assigned_code_points = (
        code_point
        for code_point in range(0x3100)
        if unicodedata.category(chr(code_point)) != "Cn"
    )
    text = "".join(
        f"{code_point}{chr(code_point)}" for code_point in assigned_code_points
    )
    assert set(spark.range(1).select(words(F.lit(text))).first()[0]) == set(
        text.lower().split()
    )


@pytest.mark.parametrize("size", [16, 1000, 262144])
def test_features_match_mllib_regex_tokenizer_and_hashing_tf(spark, size):
    df = spark.createDataFrame([(f"The {BODY}, naïve; a_b c",), ("?",)], "text string")
    tokenized = RegexTokenizer(
        inputCol="text", outputCol="split", pattern=r"\W+", minTokenLength=2
    ).transform(df)
    hashed = HashingTF(
        inputCol="split", outputCol="vector", numFeatures=size
    ).transform(tokenized)
    expected = [(row.vector.indices.tolist(),) for row in hashed.collect()]
    assert_same_rows(featurize(df, size), expected)
    assert_same_rows(
        with_hashed_indices_by_size(df, tokens("text"), [16, 1000, 262144]).select(
            f"at_{size}"
        ),
        expected,
    )


def test_near_duplicates_match_mllib_approx_similarity_join(spark):
    texts = [
        (n, numbered_tokens(f"family{n % 5}_", n // 5, n // 5 + 30)) for n in range(50)
    ]
    articles = spark.createDataFrame(texts, "page_id long, text string")
    vectors = with_feature_vector(articles, tokens("text"), 262144)
    model = MinHashLSH(inputCol="features", numHashTables=12, seed=1).fit(vectors)
    joined = model.approxSimilarityJoin(vectors, vectors, 0.3).filter(
        "datasetA.page_id < datasetB.page_id"
    )
    expected = joined.select(
        "datasetA.page_id", "datasetB.page_id", "distCol"
    ).collect()
    assert_same_rows(
        near_duplicates(articles, SearchSettings(num_hash_tables=12, num_partitions=3)),
        expected,
    )


def test_converts_mllib_vectors_to_index_sets(spark):
    rows = [
        (1, Vectors.sparse(9, [2, 5], [1.0, 0.0])),
        (2, Vectors.dense([0.0, 3.0, 0.0, -1.0])),
        (3, None),
    ]
    vectors = spark.createDataFrame(rows, ["page_id", "features"])
    assert_same_rows(vectors_to_index_sets(vectors), [(1, [2, 5]), (2, [1, 3])])
    assert_same_rows(unsupported_vectors(vectors), [(3, None)])
    with pytest.raises(TypeError, match="string"):
        vectors_to_index_sets(vectors.withColumn("features", F.lit("text")))


def test_find_model_pairs_accepts_custom_id_column(spark):
    vectors = spark.createDataFrame(
        [(9, "A", [3, 1]), (4, None, [1, 3])],
        "key long, title string, features array<int>",
    )
    model = MinHashModel.draw(5, seed=1)
    assert collect_rows(find_model_pairs(vectors, model, id_column="key")) == [
        (4, None, 9, "A", 0.0)
    ]
    with pytest.raises(ValueError, match=r"\['page_id', 'title'\]"):
        find_model_pairs(vectors.drop("title"), model)


def test_minhash_model_save_load_round_trip(spark, tmp_path):
    MinHashModel.draw(8, seed=3).save(spark, str(tmp_path / "model"))
    loaded = MinHashModel.load(spark, str(tmp_path / "model"), 5)
    assert loaded == MinHashModel.draw(5, seed=3) != MinHashModel.draw(5, seed=4)
    with pytest.raises(ValueError, match="8 hash functions"):
        MinHashModel.load(spark, str(tmp_path / "model"), 9)


def test_scores_handle_zero_denominators(spark):
    counts = spark.createDataFrame(
        [(0, 0, 2), (1, 1, 1), (0, 1, 0)], "tp long, fp long, fn long"
    )
    expected = [
        (0, 0, 2, None, None, None),
        (1, 1, 1, 0.5, 0.5, 0.5),
        (0, 1, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(counts.withColumns(scores(*counts)), expected)
