"""Exact top-k inner product search using histogram-based selection instead of sorting.

Each pair of query and candidate blocks is scored with a matrix product. Each pass builds an equal-width histogram
over the range known to contain a query's k-th best score. The merged counts identify the bin containing that score,
which becomes the range for the next pass. Once the k-th score is known, a final pass keeps matches at or above it.

Queries are processed in batches small enough to broadcast, so a pass does not need to shuffle the candidates.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinsift.frames import force_shuffle_join
from twinsift.functions import ragged
from twinsift.runtime import (
    materialize,
    measured,
    new_scratch_path,
    store,
    compute_num_tasks,
)

N_BINS = 1024
BLOCK_COMPONENTS = 1 << 20
SCORES_PER_BATCH = 1 << 19

# Query batch sizing. In addition to its vector, each query needs QUERY_STATE_BYTES for its id and score range.
QUERY_BLOCKS_PER_BATCH = 4
QUERY_STATE_BYTES = 80
MAX_BROADCAST_BYTES = 64 << 20

MAX_SCORE = 2**63 - 1
HISTOGRAM_SCHEMA = "query_id long, bin long, n long, least long, most long"
MATCH_SCHEMA = "query_id long, vec_id long, score long"

QueryState = dict[str, np.ndarray]
ScoreSummarizer = Callable[[QueryState, np.ndarray, np.ndarray], dict[str, np.ndarray]]


def quantize_vector(vector_col: str, scale: int = 256) -> Column:
    """Quantize components as ``floor(scale * x)``; null if the vector is null or has a null or non-finite component."""
    components = F.col(vector_col).cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values, sizes = ragged.unpack(vectors)
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _inner_products(
    queries: np.ndarray, candidates: np.ndarray, step: int
) -> Iterator[np.ndarray]:
    """Yield exact inner products, ``step`` queries at a time. Use doubles when lossless, otherwise Python integers."""
    n_dims = min(queries.shape[1], candidates.shape[1])
    score_bound = n_dims * math.prod(
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (queries, candidates)
    )
    exact_type = float if score_bound < 2**53 else object
    queries, candidates = (
        matrix[:, :n_dims].astype(exact_type) for matrix in (queries, candidates)
    )
    for start in range(0, len(queries), step):
        products = queries[start : start + step] @ candidates.T
        yield (
            products if exact_type is float else products.clip(-MAX_SCORE, MAX_SCORE)
        ).astype(np.int64)


def _score_block_pairs(
    summarise: ScoreSummarizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, candidates in zip(batch["queries"], batch["candidates"]):
            queries, candidates = queries.values, candidates.values
            state = {
                name: queries.field(name).to_numpy()[:, None]
                for name in ("query_id", "low", "high", "wanted")
            }
            step = max(1, SCORES_PER_BATCH // max(len(candidates), N_BINS))
            products = _inner_products(
                _to_matrix(queries.field("vector")),
                _to_matrix(candidates.field("vector")),
                step,
            )
            for start, scores in zip(range(0, len(queries), step), products):
                state_slice = {
                    name: values[start : start + step] for name, values in state.items()
                }
                yield pa.record_batch(
                    summarise(
                        state_slice, candidates.field("vec_id").to_numpy(), scores
                    )
                )


def _score_histograms(
    n_bins: int, queries: QueryState, ids: np.ndarray, scores: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each query's non-empty bins. Bins below the top ``wanted`` scores are irrelevant and are pruned."""
    eligible = (
        (scores >= queries["low"])
        & (scores <= queries["high"])
        & (ids != queries["query_id"])
    )
    low = queries["low"].view(np.uint64)
    high = queries["high"].view(np.uint64)
    bins = ((scores.view(np.uint64) - low) // ((high - low) // n_bins + 1)).view(
        np.int64
    )
    flat_bins = (bins + n_bins * np.arange(len(bins))[:, None])[eligible]
    scores = scores[eligible]
    counts = np.bincount(flat_bins, minlength=len(bins) * n_bins).reshape(-1, n_bins)
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    in_top_bins = (n_above < queries["wanted"]).ravel()[flat_bins]
    order = np.lexsort((scores[in_top_bins], flat_bins[in_top_bins]))
    flat_bins, starts, sizes = np.unique(
        flat_bins[in_top_bins][order], return_index=True, return_counts=True
    )
    scores = scores[in_top_bins][order]
    return {
        "query_id": queries["query_id"][flat_bins // n_bins, 0],
        "bin": flat_bins % n_bins,
        "n": sizes,
        "least": scores[starts],
        "most": scores[starts + sizes - 1],
    }


def _select_top_matches(
    queries: QueryState, ids: np.ndarray, scores: np.ndarray
) -> dict[str, np.ndarray]:
    """Select matches above the k-th score, plus the first ``wanted`` ties.

    Ids are sorted in ascending order, so later ties in this block cannot rank in the top k.
    """
    not_self = ids != queries["query_id"]
    tied = not_self & (scores == queries["low"])
    rows, columns = np.nonzero(
        not_self & (scores > queries["low"])
        | tied & (tied.cumsum(axis=1) <= queries["wanted"])
    )
    return {
        "query_id": queries["query_id"][rows, 0],
        "vec_id": ids[columns],
        "score": scores[rows, columns],
    }


def _group_into_blocks(df: DataFrame, name: str, n_blocks: int) -> DataFrame:
    """Hash-partition rows by their first column and collect each block into a sorted array."""
    block_col = f"{name}_block"
    partitioned = df.withColumn(
        block_col, F.pmod(F.hash(df.columns[0]), F.lit(n_blocks))
    ).repartition(n_blocks, block_col)
    return partitioned.groupBy(block_col).agg(
        F.sort_array(F.collect_list(F.struct(*df.columns))).alias(name)
    )


def _meetings(
    queries: DataFrame,
    n_query_blocks: int,
    blocks: DataFrame,
    n_blocks: int,
    broadcast: bool,
) -> DataFrame:
    """Cross join query and candidate blocks. Broadcast the queries if requested; otherwise shuffle both sides."""
    candidates = blocks.selectExpr(
        "*", f"explode(sequence(0, {n_query_blocks - 1})) AS queries_block"
    )
    if broadcast:
        return candidates.join(F.broadcast(queries), "queries_block")
    queries = queries.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS candidates_block"
    )
    join_keys = ["queries_block", "candidates_block"]
    queries, candidates = (
        df.repartition(n_blocks * n_query_blocks, *join_keys)
        for df in (queries, candidates)
    )
    return queries.join(force_shuffle_join(candidates), join_keys)


def _narrow_score_ranges(state: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each query's range to the bin containing its k-th score, or its lowest score if it has fewer than k."""
    bins = histograms.groupBy("query_id", "bin")
    bins = bins.agg(
        F.sum("n").alias("n"),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
    )
    window = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    bins = bins.withColumns(
        {
            "above": F.sum("n").over(window) - F.col("n"),
            "next": F.lead("bin").over(window),
        }
    )
    target_bins = bins.join(force_shuffle_join(state), "query_id")
    target_bins = target_bins.filter(
        "above < wanted AND (above + n >= wanted OR next IS NULL)"
    )
    return target_bins.selectExpr(
        "query_id", "vector", "least AS low", "most AS high", "wanted - above AS wanted"
    )


def _search_top_k(
    state: DataFrame, n_query_blocks: int, blocks: DataFrame, n_blocks: int, n_bins: int
) -> DataFrame:
    """Return the matches at or above each query's k-th score.

    Invariant: in ``state``, a query's k-th score is its ``wanted``-th best score between ``low`` and ``high``.
    """
    n_bytes = state.agg(F.sum(8 * F.size("vector") + QUERY_STATE_BYTES)).first()[0] or 0

    def scan_candidates(
        state: DataFrame, summarise: ScoreSummarizer, schema: str
    ) -> DataFrame:
        queries = _group_into_blocks(state, "queries", n_query_blocks)
        block_pairs = _meetings(
            queries, n_query_blocks, blocks, n_blocks, n_bytes <= MAX_BROADCAST_BYTES
        )
        return block_pairs.mapInArrow(partial(_score_block_pairs, summarise), schema)

    while True:
        histograms = scan_candidates(
            state, partial(_score_histograms, n_bins), HISTOGRAM_SCHEMA
        )
        state, metrics = measured(
            _narrow_score_ranges(state, histograms),
            store,
            n_open=F.count_if(F.expr("low < high")),
        )
        if not metrics["n_open"]:
            return scan_candidates(state, _select_top_matches, MATCH_SCHEMA)


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, dict]:
    """Store one valid vector per id with its ``norm``, and return the result with the metrics used to size blocks."""
    df = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    df = df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    df = df.selectExpr(
        "*", "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS norm"
    )
    return measured(
        df, store, size=F.count("*") * (F.max(F.size("vector")) + 1), norm=F.max("norm")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_bins: int = N_BINS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Self-matches are excluded, ties go to the smaller id, and
    all candidates are returned if there are fewer than ``k``. Rows with a null id, vector or component are dropped.
    Duplicate ids keep the greatest vector. Short or empty vectors are zero-padded, and scores that overflow 64 bits
    are clipped. Other columns are ignored. ``n_bins`` and ``block_components`` only affect the execution plan.
    """
    if k < 1 or n_bins < 2:
        raise ValueError(f"need k >= 1 and n_bins >= 2, got {k} and {n_bins}")
    spark = candidates.sparkSession
    (queries, query_metrics), (candidates, candidate_metrics) = _prepare_vectors(
        queries
    ), _prepare_vectors(candidates)
    n_blocks = compute_num_tasks(spark, candidate_metrics["size"], block_components)
    blocks = materialize(
        _group_into_blocks(candidates.drop("norm"), "candidates", n_blocks)
    )
    n_query_blocks = max(1, math.ceil(query_metrics["size"] / block_components))
    n_batches = math.ceil(n_query_blocks / QUERY_BLOCKS_PER_BATCH)

    # Scores are bounded by the product of the norms (Cauchy-Schwarz); the margin covers rounding error.
    score_bound = F.ceil(F.col("norm") * (candidate_metrics["norm"] * 1.001))
    state = queries.withColumns(
        {"low": -score_bound, "high": score_bound, "wanted": F.lit(k).cast("long")}
    )
    state = state.withColumnRenamed("vec_id", "query_id").drop("norm")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    output_dir = new_scratch_path(spark, "top-k")
    for batch_id in range(n_batches):
        batch_state = state.filter(
            F.pmod(F.xxhash64("query_id"), F.lit(n_batches)) == batch_id
        )
        matches = _search_top_k(
            batch_state, math.ceil(n_query_blocks / n_batches), blocks, n_blocks, n_bins
        )
        ranked = matches.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)
        ranked.write.mode("append").parquet(output_dir)
    return spark.read.schema(
        "query_id long, rank int, vec_id long, score long"
    ).parquet(output_dir)
