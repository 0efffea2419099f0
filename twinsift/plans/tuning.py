"""Tune search settings with timed trials on increasingly large samples of a dump."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators.accuracy import recall_on_tokens
from twinsift.operators.near_duplicates import token_corpus
from twinsift.operators.similarity.corpus import Corpus, with_pair_count
from twinsift.operators.similarity.exact import exact_pairs
from twinsift.operators.similarity.lsh import find_minhash_pairs
from twinsift.plans.evaluation import (
    draw_sample,
    feature_corpus,
    read_largest_sample,
    timed,
)
from twinsift.runtime import run_concurrently, materialize
from twinsift.settings import SearchSettings
from twinsift.sources.dumps import naming_bad_files

TRIAL_SCHEMA = (
    "sample_fraction double, num_features int, num_hash_tables int, num_partitions int, n_docs bigint,"
    " n_true_pairs bigint, recall double, seconds double, reaches_target boolean, recommended boolean"
)


@dataclass(frozen=True)
class _Trial:
    settings: SearchSettings
    n_true_pairs: int
    recall: float | None
    seconds: float

    def shortfall(self, target_recall: float) -> float:
        """Return how far recall falls below the target, or 0 if the sample has no ground-truth pairs."""
        return 0.0 if self.recall is None else max(target_recall - self.recall, 0.0)


def build_settings_grid(
    base: SearchSettings = SearchSettings(), **param_grid: Sequence[int]
) -> list[SearchSettings]:
    """Return a copy of the base settings for every combination of the given parameter values."""
    return [
        replace(base, **dict(zip(param_grid, values)))
        for values in product(*param_grid.values())
    ]


def _run_search(
    sample: DataFrame, settings: SearchSettings
) -> tuple[Corpus, DataFrame]:
    corpus = feature_corpus(sample, settings)
    return corpus, materialize(
        find_minhash_pairs(corpus, settings).select("set_id_a", "set_id_b")
    )


def _run_trials(
    versions: DataFrame, fraction: float, contenders: Sequence[SearchSettings]
) -> tuple[list[_Trial], int]:
    """Run every candidate configuration on one sample and return the trials and the sample size.

    The sample is drawn once per partition count, and each trial's runtime includes that sampling time. Searches
    run sequentially so that resource contention does not distort the timings. Recall is computed afterwards.
    """
    samples, sampling_seconds = {}, {}
    for num_partitions in sorted(
        {0} | {settings.num_partitions for settings in contenders}
    ):
        sample_settings = replace(
            contenders[0], sample_fraction=fraction, num_partitions=num_partitions
        )
        (samples[num_partitions], n_docs), sampling_seconds[num_partitions] = timed(
            draw_sample, versions, sample_settings
        )
    ground_truth = exact_pairs(
        token_corpus(samples[0], "page_id"), contenders[0].max_distance, inclusive=False
    )
    ground_truth = materialize(
        with_pair_count(ground_truth).select("first_id_a", "first_id_b", "n_pairs")
    )
    search_results = [
        timed(_run_search, samples[settings.num_partitions], settings)
        for settings in contenders
    ]
    scoring_tasks = (
        recall_on_tokens(ground_truth, corpus, lsh_pairs).first
        for (corpus, lsh_pairs), _ in search_results
    )
    trials = [
        _Trial(settings, *score, sampling_seconds[settings.num_partitions] + seconds)
        for settings, score, (_, seconds) in zip(
            contenders,
            run_concurrently(versions.sparkSession, *scoring_tasks),
            search_results,
        )
    ]
    return trials, n_docs


@naming_bad_files()
def tune_search(
    spark: SparkSession,
    input_path: str,
    contenders: Sequence[SearchSettings],
    fractions: Sequence[float],
    target_recall: float,
) -> DataFrame:
    """Return one row per trial; ``recommended`` marks the fastest to reach the target recall on the largest sample.

    The candidate configurations differ in the number of features, hash tables and partitions. Each runs on every
    sample, after a single untimed warm-up search. Recall is measured against exact pairs of unhashed token sets, so
    it reflects losses from both feature hashing and LSH. If none reaches the target, the closest is recommended.
    """
    versions = read_largest_sample(spark, input_path, fractions, contenders[0])
    rows = []
    for fraction in sorted(set(map(float, fractions))):
        if not rows:
            warmup_sample, _ = draw_sample(
                versions,
                replace(contenders[0], sample_fraction=fraction, num_partitions=0),
            )
            _run_search(warmup_sample, contenders[0])
        trials, n_docs = _run_trials(versions, fraction, contenders)
        trials.sort(key=lambda trial: (trial.shortfall(target_recall), trial.seconds))
        for trial in trials:
            params = (
                trial.settings.num_features,
                trial.settings.num_hash_tables,
                trial.settings.num_partitions,
            )
            flags = not trial.shortfall(target_recall), trial is trials[
                0
            ] and fraction == max(fractions)
            rows.append(
                (
                    fraction,
                    *params,
                    n_docs,
                    trial.n_true_pairs,
                    trial.recall,
                    trial.seconds,
                    *flags,
                )
            )
    return spark.createDataFrame(rows, TRIAL_SCHEMA)
