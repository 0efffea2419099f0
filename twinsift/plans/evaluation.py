"""Jobs that evaluate the accuracy and scalability of the search on a dump."""

import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.frames import split_unique_keys
from twinsift.operators.accuracy import search_accuracy
from twinsift.operators.features import featurize
from twinsift.operators.similarity.corpus import Corpus, with_pair_count, with_set_id
from twinsift.operators.similarity.lsh import find_minhash_pairs
from twinsift.plans.search import (
    build_latest_features,
    newest_versions,
    read_sample,
    take_sample,
)
from twinsift.runtime import materialize, store
from twinsift.settings import MAX_EVALUATED_DOCS, SCALING_FRACTIONS, SearchSettings
from twinsift.sources.dumps import naming_bad_files

# Message written to the metrics file when an evaluation is skipped.
SKIP_REASON = "sample size {n_docs} > max_docs_for_bruteforce {max_docs}"


def timed(action: Callable[..., Any], *args: Any) -> tuple[Any, float]:
    """Call ``action`` and return its result and the elapsed time in seconds."""
    start_time = time.perf_counter()
    return action(*args), time.perf_counter() - start_time


@naming_bad_files()
def evaluate_accuracy(
    spark: SparkSession,
    input_path: str,
    settings: SearchSettings = SearchSettings(),
    max_docs: int | None = MAX_EVALUATED_DOCS,
) -> dict[str, Any]:
    """Score the search against the exact pairs of a sample, or report a skip if the sample exceeds ``max_docs``.

    The exact search is distributed, so the limit only caps compute cost; ``None`` disables it.
    """
    features = store(
        with_set_id(
            build_latest_features(
                read_sample(spark, input_path, settings).drop("title"), settings
            )
        )
    )
    n_docs = features.count()
    if max_docs is not None and n_docs > max_docs:
        return {
            "skipped": True,
            "reason": SKIP_REASON.format(n_docs=n_docs, max_docs=max_docs),
            "n_docs": n_docs,
        }
    metrics = search_accuracy(
        Corpus.of_items(features, n_docs, "page_id", keep_empty=True), settings
    )
    return {"skipped": False, "n_docs": n_docs} | metrics.first().asDict()


def read_largest_sample(
    spark: SparkSession,
    input_path: str,
    fractions: Sequence[float],
    settings: SearchSettings,
) -> DataFrame:
    """Read the article versions in the largest sample. Samples are nested, so smaller ones can be drawn from it."""
    sample_settings = replace(
        settings, sample_fraction=max(fractions, default=0.0), num_partitions=0
    )
    return store(
        read_sample(spark, input_path, sample_settings).drop("title"), "versions"
    )


def draw_sample(versions: DataFrame, settings: SearchSettings) -> tuple[DataFrame, int]:
    """Materialize the latest version of each sampled article and return the sample with its row count."""
    unique, duplicates = split_unique_keys(
        take_sample(versions, replace(settings, num_partitions=0)), "page_id"
    )
    latest = unique.unionByName(newest_versions(duplicates)).drop("rev_id")
    sample = materialize(take_sample(latest, replace(settings, sample_fraction=1.0)))
    return sample, sample.count()


def feature_corpus(sample: DataFrame, settings: SearchSettings) -> Corpus:
    """Build a corpus from the hashed token sets of the articles."""
    return Corpus.of(
        featurize(sample, settings.num_features, settings.min_token_length), "page_id"
    )


def _count_pairs(corpus: Corpus, settings: SearchSettings) -> int:
    return (
        with_pair_count(find_minhash_pairs(corpus, settings))
        .agg(F.sum("n_pairs"))
        .first()[0]
        or 0
    )


@naming_bad_files()
def study_scaling(
    spark: SparkSession,
    input_path: str,
    fractions: Sequence[float] = SCALING_FRACTIONS,
    settings: SearchSettings = SearchSettings(),
) -> dict[str, Any]:
    """Run the search for each sample fraction and record counts and per-stage timings in seconds.

    The dump is scanned once for all samples, reported as ``time_scan_sec``. A sample's ingest time covers sampling
    from that scan and selecting the latest version of each article.
    """
    versions, scan_sec = timed(
        read_largest_sample, spark, input_path, fractions, settings
    )

    def benchmark_sample(fraction: float) -> dict[str, Any]:
        (sample, n_docs), ingest_sec = timed(
            draw_sample, versions, replace(settings, sample_fraction=fraction)
        )
        corpus, featurize_sec = timed(feature_corpus, sample, settings)
        n_pairs, join_sec = timed(_count_pairs, corpus, settings)
        return {
            "sample_fraction": fraction,
            "n_docs": n_docs,
            "n_candidate_pairs": n_pairs,
            "time_ingest_sample_sec": ingest_sec,
            "time_featurize_sec": featurize_sec,
            "time_lsh_join_sec": join_sec,
            "time_total_sec": ingest_sec + featurize_sec + join_sec,
        }

    return {
        "input": input_path,
        "scaling_runs": list(map(benchmark_sample, fractions)),
        "time_scan_sec": scan_sec,
    }
