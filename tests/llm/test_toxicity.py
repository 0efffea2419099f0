"""Tests for toxicity classification with positive-unlabelled (PU) learning. All insults are synthetic."""

import random

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from twinsift.llm.toxicity import (
    TrainingConfig,
    risk_gradient,
    train_toxicity,
    with_toxicity,
)


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    insult = rng.choice(["zux", "Blorpface", f"quazzk{prose(seed, 1).lower()}"])
    return f"{prose(seed, rng.randrange(60))} {insult} {prose(seed + 9000, 5)}"


def make_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def scores(docs, model):
    return [
        score for (score,) in collect_rows(with_toxicity(docs, model).select("score"))
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on disjoint positive and unlabelled sets, with 10% of the positives mislabelled."""
    positives = [insulting(n) if n % 10 else prose(n, 30) for n in range(300)]
    unlabelled = [prose(n, 30) if n % 5 else insulting(n) for n in range(1000, 3000)]
    train_dfs = (
        with_conflicting_columns(
            make_documents_df(spark, [*texts, None, ""]), "positive"
        )
        for texts in (positives, unlabelled)
    )
    return train_toxicity(
        *train_dfs, 0.2, TrainingConfig(max_positives=250, max_unlabelled=1500)
    )


def test_generalises_to_unseen_texts_and_word_forms(spark, model):
    assert (
        min(scores(make_documents_df(spark, map(insulting, range(5000, 5200))), model))
        >= 0.7
    )
    assert (
        max(
            scores(
                make_documents_df(spark, (prose(n, 60) for n in range(6000, 6200))),
                model,
            )
        )
        < 0.3
    )


def test_scores_full_text_regardless_of_case_and_punctuation(spark, model):
    assert (
        min(
            scores(
                make_documents_df(
                    spark, [prose(1, 170_000) + " ZUX", "«zux»", "well—“Zux”"]
                ),
                model,
            )
        )
        >= 0.7
    )


def test_learns_rare_insults_among_many_frequent_features(spark):
    rng = random.Random(1)
    insults = ["".join(rng.choices("bcdfgjkpqvwxz", k=14)) for _ in range(250)]
    positives = [
        f"{insult} {n}" for n, insult in enumerate(insults * 10 + insults[:220] * 2)
    ]
    unlabelled = insults + [prose(n, 3) for n in range(12_000)]
    model = train_toxicity(
        make_documents_df(spark, positives),
        make_documents_df(spark, unlabelled),
        len(insults) / len(unlabelled),
    )
    assert min(scores(make_documents_df(spark, insults), model)) >= 0.7
    assert (
        max(
            scores(
                make_documents_df(spark, (prose(n, 60) for n in range(20_000, 20_200))),
                model,
            )
        )
        < 0.3
    )


def test_edge_case_documents_score_as_non_toxic(spark, model):
    docs = with_conflicting_columns(
        spark.createDataFrame(edge_case_documents(), DOCUMENT_SCHEMA), "score"
    )
    doc_scores = scores(docs, model)
    assert (
        len(doc_scores) == docs.count()
        and 0 < min(doc_scores) == doc_scores[0]
        and max(doc_scores) < 0.3
    )
    assert_columns_preserved(with_toxicity(docs, model))
    assert scores(docs.limit(0), model) == []


@pytest.mark.parametrize(
    ("positives", "unlabelled"), [([], []), ([], ["text"]), (["zux"], [])]
)
def test_score_falls_back_to_prior_when_either_training_set_is_empty(
    spark, positives, unlabelled
):
    model = train_toxicity(
        make_documents_df(spark, positives), make_documents_df(spark, unlabelled), 0.1
    )
    assert scores(make_documents_df(spark, ["zux", None]), model) == pytest.approx(
        [0.1, 0.1]
    )


def test_flags_nothing_when_training_examples_share_no_words(spark):
    model = train_toxicity(
        make_documents_df(spark, ["zux"]), make_documents_df(spark, ["one", "two"]), 0.1
    )
    assert max(scores(make_documents_df(spark, ["zux", "one"]), model)) < 0.1


def test_gradient_is_reversed_when_risk_is_negative():
    is_positive = np.array([True, False])
    assert np.sign(risk_gradient(np.array([0.6, 0.5]), is_positive, 0.3)).tolist() == [
        -1,
        1,
    ]
    assert np.sign(risk_gradient(np.array([0.9, 0.1]), is_positive, 0.3)).tolist() == [
        1,
        -1,
    ]
