"""Base classes for exactly-once streaming jobs that keep their checkpoint and tables in one folder."""

from abc import ABC, abstractmethod
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fillbook.session import configured


class StreamingJob(ABC):
    """A streaming job that maintains tables under ``folder`` and resumes from its checkpoint on restart.

    Spark replays an interrupted micro-batch with the same batch ID, and every table skips IDs it has
    already committed. No job uses a watermark, since late-arriving rows must still be processed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the raw input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. '1 minute'. If unset, process available data and stop.

        ``partitions`` overrides the session's shuffle partitions for this stream. Spark fixes the number
        of state stores to that value on the first run, and commits all of them in every micro-batch.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with configured(
            self.spark,
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {},
        ):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self._on_batch)
                .start()
            )

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all available data and block until it has been written."""
        self.start(*streams, partitions=partitions).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)


class AggregatingJob(StreamingJob):
    """A job that aggregates in Spark's state store. Each micro-batch contains only the updated groups."""

    output_mode = "update"

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # This coalesce merges no partitions. It drops the sort order, which Spark 4.1 fails to carry into a cache.
        batch_df = batch_df.coalesce(2**31 - 1).persist()
        # AQE is disabled in a stateful query's session, so pass the batch to the job's session via a global temp view.
        view = f"batch_{uuid4().hex}"
        batch_df.createGlobalTempView(view)
        try:
            # Stateful operators commit only once all their output is read, so read it even if the tables skip the batch.
            batch_df.write.format("noop").mode("append").save()
            self.store(
                self.spark.table(
                    f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
                ),
                batch_id,
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view)
            batch_df.unpersist()
