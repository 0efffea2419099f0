"""Spark session utilities for all jobs: shared scratch space, checkpointing and task sizing."""

import ctypes
import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Recommended for sessions that run these jobs; the results do not depend on them.
SESSION_SETTINGS = {
    # Clean up checkpoints once they are no longer referenced. Long-running streams need this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Small Arrow batches limit the Python worker memory used by the keys of long pages.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A streaming micro-batch generates more classes than the default cache size of 100, forcing recompiles every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_log = logging.getLogger(__name__)


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder inside the shared folder that ``spark.checkpoint.dir`` names.

    A temporary folder stands in only where the setting is absent and Spark runs in one process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="twinsift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, purpose: str, output_dir: str | None) -> str:
    """Return a path for job output under ``output_dir``, or a scratch path if no directory is given."""
    path = f"{output_dir}/{purpose}" if output_dir else new_scratch_path(spark, purpose)
    _log.info("writing %s to %s", purpose, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, name: str = "table", folder: str | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table under ``folder`` (default: the checkpoint root) and read it back.

    Iterative jobs persist their state this way: a checkpoint inherits its plan's size estimate, which repeated joins
    inflate without bound, whereas reading a table resets the estimate to the actual size.
    """
    path = f"{folder}/{name}" if folder else new_scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_output(rows: DataFrame, purpose: str, output_dir: str | None) -> DataFrame:
    """Like :func:`store`, but write the table to the path returned by :func:`new_output_path`."""
    parent_dir, _, name = new_output_path(
        rows.sparkSession, purpose, output_dir
    ).rpartition("/")
    return store(rows, name, parent_dir)


def measured(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    **figures: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and observe numeric aggregates in the same pass; aggregates over empty input are 0.

    The observed metrics are intended for sizing downstream stages and checking for empty input, not for results.
    """
    observation = Observation()
    materialized_df = materialize_fn(
        rows.observe(
            observation, *(agg_expr.alias(name) for name, agg_expr in figures.items())
        )
    )
    return materialized_df, {
        name: value or 0 for name, value in observation.get.items()
    }


def materialize_and_count(
    rows: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = measured(rows, materialize_fn, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


def compute_num_tasks(spark: SparkSession, amount: float, per_task: float) -> int:
    """Return the number of tasks needed to use all cores with at most ``per_task`` units of work per task."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(amount / per_task))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def release_memory() -> None:
    """Release unused memory to the operating system, where the allocators support it.

    Spark rotates through reused Python workers, and each would otherwise retain the peak memory of its largest task.
    """
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def releasing_memory(step: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch generator to call :func:`release_memory` once it is exhausted and its arrays are freed."""

    @wraps(step)
    def wrapper(*args: Any) -> Iterator:
        yield from step(*args)
        release_memory()

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
