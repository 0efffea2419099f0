"""Base class and shared schema for streaming jobs.

Jobs keep their state in stored tables rather than Spark's state store, so they need no watermark and never drop
late rows. Each micro-batch reads the table snapshots preceding its batch ID and commits with that ID as the version.
Retries are therefore idempotent: a rerun computes the same changes, and tables that already committed them skip them.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twinsift.sources.files import make_folder

EDIT_SCHEMA = (
    "rev_id bigint, page_id bigint, change_kind string, ns int, title string, contributor string,"
    " edited_at timestamp, received_at timestamp, text string"
)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under a single ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all processed batches."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query from its last checkpoint, with an optional ``trigger`` like ``processingTime="1 minute"``."""
        writer = stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def replay(
        self, batches: Iterable[DataFrame], input_dir: str, schema: str
    ) -> DataFrame:
        """Backfill from stored rows by appending each batch to ``input_dir`` and running the job until caught up."""
        make_folder(self.spark, input_dir)
        stream = self.spark.readStream.schema(schema).parquet(input_dir)
        for batch in batches:
            batch.select(stream.columns).write.mode("append").parquet(input_dir)
            self.catch_up(stream)
        return self.result()
