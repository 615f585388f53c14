"""Base class for streaming jobs, with a state directory, checkpoint and labelled micro-batches."""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.times import to_micros


class BatchId(NamedTuple):
    """Identifies a micro-batch. Spark retries a batch with the same ID and the same rows."""

    stream: str
    number: int

    @property
    def label(self) -> str:
        """The commit label for this batch's writes."""
        return f"{self.stream}-{self.number}"


class StreamJob(ABC):
    """A job that incrementally applies a stream to tables stored under `state_dir`.

    State is persisted in those tables rather than in executor memory, so the job needs no
    watermark to bound its memory use and never drops late data.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir

    @abstractmethod
    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Apply one batch idempotently. A retry after any failure completes the missing writes."""

    def start(
        self, stream: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. With no `trigger_interval`, stop after the available input."""
        writer = stream.writeStream.foreachBatch(self._write_micro_batch).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )
        if trigger_interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{to_micros(trigger_interval)} microseconds"
        ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all input that arrived since the last run, blocking until done."""
        self.start(stream).awaitTermination()

    def _write_micro_batch(self, rows: DataFrame, batch_number: int) -> None:
        # Batch numbers restart with a new checkpoint, so add the query ID to keep labels unique.
        query_id = (
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        )
        self.write_batch(rows, BatchId(query_id[:8], batch_number))
