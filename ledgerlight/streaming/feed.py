"""Base class for all streaming jobs.

Ledger rows arrive weeks out of order and must not be dropped, so no watermark is safe, and Spark's
state stores would have to hold the full history on the executors. Feeds persist their state in
tables instead, and read only the time range affected by each micro-batch.

Every write uses its batch label as an idempotency key. After a restart, Spark replays the
uncommitted batch: tables that already committed it skip it and the rest apply it, which gives
exactly-once semantics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlight.storage.scratch import new_scratch_path


class Feed(ABC):
    """A resumable streaming job that stores its checkpoint and tables in a single directory."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "feed")

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and project the stream. Only filters applied here are pushed down to the source."""

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the latest micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(
                lambda df, batch_id: self.apply(df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        try:
            return self.read()
        except FileNotFoundError:
            # No data has arrived yet, so apply an empty batch to initialize the tables.
            self.apply(
                self.prepare(self.spark.read.schema(stream.schema).parquet()), "empty"
            )
            return self.read()
