"""A classifier trained on manual reviews to distinguish true duplicates from pages that only share a template."""

from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.scores import scores
from twinsift.functions.text import distinct_tokens
from twinsift.operators.verdicts import build_labelled_pairs
from twinsift.runtime import measured
from twinsift.sources.files import emit_json

HOLDOUT_MODULUS = 5
REG_PARAM = 0.02
# Pairs scoring above this are flagged as duplicates. Also the fallback score when the training set lacks a class.
DECISION_THRESHOLD = 0.5
# Gradient aggregation order is nondeterministic, so scores are rounded to keep reruns reproducible.
SCORE_DIGITS = 6


def _jaccard_similarity_sql(column: str) -> str:
    return f"try_divide(size(array_intersect({column}_a, {column}_b)), size(array_union({column}_a, {column}_b)))"


# True duplicates also share their numeric tokens, which is where templated pages and yearly editions differ.
FEATURE_EXPRS = {
    "token_similarity": _jaccard_similarity_sql("tokens"),
    "containment": "try_divide(size(array_intersect(tokens_a, tokens_b)), least(size(tokens_a), size(tokens_b)))",
    "size_ratio": "try_divide(least(size(tokens_a), size(tokens_b)), greatest(size(tokens_a), size(tokens_b)))",
    "number_similarity": f"coalesce({_jaccard_similarity_sql('numbers')}, 1)",
    "title_similarity": _jaccard_similarity_sql("title_tokens"),
    "numbered_apart": "least(size(title_numbers_a), size(title_numbers_b)) > 0 AND title_numbers_a != title_numbers_b",
    "same_contributor": "contributor_a = contributor_b",
    "both_use_templates": "has_template_a AND has_template_b",
}


def featurize_pairs(reviews: DataFrame, articles: DataFrame) -> DataFrame:
    """Return labelled pairs with ``held_out`` and a ``FEATURE_EXPRS`` vector. Articles must have a ``contributor``."""
    columns = {
        "tokens": distinct_tokens("text"),
        "title_tokens": distinct_tokens("title"),
        "has_template": F.col("text").contains("{{"),
    }
    for numbers_col, tokens_col in (
        ("numbers", "tokens"),
        ("title_numbers", "title_tokens"),
    ):
        columns[numbers_col] = F.sort_array(
            F.filter(columns[tokens_col], lambda token: token.rlike(r"^\d+$"))
        )
    pairs = build_labelled_pairs(
        reviews,
        articles,
        "contributor",
        *(col.alias(name) for name, col in columns.items()),
    )
    features = F.array(
        *(F.expr(f"coalesce(double({expr}), 0)") for expr in FEATURE_EXPRS.values())
    )
    held_out = (F.col("review_id") % HOLDOUT_MODULUS == 0).alias("held_out")
    return pairs.select(
        "page_id_a",
        "page_id_b",
        "label",
        held_out,
        array_to_vector(features).alias("features"),
    )


def score_pairs(pairs: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the saved model's predicted probability that each pair is a duplicate."""
    predictions = LogisticRegressionModel.load(model_path).transform(pairs)
    return predictions.select(
        *pairs.columns,
        F.round(vector_to_array("probability")[1], SCORE_DIGITS).alias("score"),
    )


def evaluate_holdout(scored: DataFrame) -> dict[str, Any]:
    """Compute counts, precision, recall and F1 on the holdout set."""
    counts = scored.filter("held_out").selectExpr(
        "count(*) AS n_pairs",
        f"count_if(label AND score > {DECISION_THRESHOLD}) AS tp",
        f"count_if(NOT label AND score > {DECISION_THRESHOLD}) AS fp",
        f"count_if(label AND score <= {DECISION_THRESHOLD}) AS fn",
    )
    return (
        counts.withColumns(scores(F.col("tp"), F.col("fp"), F.col("fn")))
        .first()
        .asDict()
    )


def train_and_score(
    reviews: DataFrame, articles: DataFrame, model_path: str, metrics_path: str | None
) -> DataFrame:
    """Fit and save a logistic regression model, score all labelled pairs, and report holdout metrics as JSON."""
    pairs, class_counts = measured(
        featurize_pairs(reviews, articles),
        duplicates=F.expr("count_if(label AND NOT held_out)"),
        others=F.expr("count_if(NOT label AND NOT held_out)"),
    )
    if all(class_counts.values()):
        training = pairs.filter("NOT held_out").selectExpr(
            "features", "double(label) AS target"
        )
        model = LogisticRegression(labelCol="target", regParam=REG_PARAM, tol=1e-4).fit(
            training
        )
        model.save(model_path)
        scored = score_pairs(pairs, model_path)
    else:
        scored = pairs.withColumn("score", F.lit(DECISION_THRESHOLD))
    emit_json(reviews.sparkSession, evaluate_holdout(scored), metrics_path)
    return scored.drop("features")
