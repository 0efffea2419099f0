"""Evaluate predicted pairs against the ground truth: outcomes, precision, recall and F1."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def outcome(is_predicted_col: str) -> Column:
    """Aggregate a pair's rows into ``fp`` (predicted only), ``fn`` (ground truth only) or ``tp`` (both)."""
    return (
        F.when(F.every(is_predicted_col), "fp")
        .when(F.some(is_predicted_col), "tp")
        .otherwise("fn")
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 by name. All are null without predictions; otherwise a zero denominator gives 0."""
    precision = _ratio_or_zero(tp, tp + fp)
    recall = _ratio_or_zero(tp, tp + fn)
    f1 = _ratio_or_zero(2 * precision * recall, precision + recall)
    metrics = {"precision": precision, "recall": recall, "f1": f1}
    return {name: F.when(tp + fp > 0, score) for name, score in metrics.items()}
