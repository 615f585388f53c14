"""Streaming jobs that archive a raw CDC topic and count its records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.times import period_start, utc_date
from wakeline.operators.envelopes import RECORD_ID, with_operation
from wakeline.sinks.keyed import CounterTable
from wakeline.sinks.ledger import DeduplicatedTable
from wakeline.sinks.published import PublishedDeduplicatedTable
from wakeline.sources.tables import TOPIC_RECORD_SCHEMA
from wakeline.streaming.job import BatchId, StreamJob


class TopicArchivingJob(StreamJob):
    """Deduplicates and archives raw topic records without decoding them.

    Attributes:
        archive: The records as plain Parquet, partitioned by UTC `broker_date`.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        schema = f"{TOPIC_RECORD_SCHEMA}, broker_date date"
        self.archive = PublishedDeduplicatedTable(
            spark, f"{state_dir}/archive", schema, "broker_date", RECORD_ID, "broker_ts"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Append records that are not already in the archive."""
        self.archive.add(
            batch_df.withColumn("broker_date", utc_date("broker_ts")), batch_id.label
        )


class ChangeRateJob(StreamJob):
    """Counts distinct records by broker timestamp window and operation.

    Attributes:
        counts: The `record_count` for each `window_start` and `operation`.
    """

    def __init__(self, spark: SparkSession, state_dir: str, window_duration: timedelta):
        super().__init__(spark, state_dir)
        self.period = window_duration
        self.counts = CounterTable(
            spark,
            f"{state_dir}/counts",
            "window_start timestamp, operation string, record_count bigint",
            ["window_start", "operation"],
        )
        self._seen = DeduplicatedTable(
            spark,
            f"{state_dir}/seen",
            "partition_id bigint, record_offset bigint, broker_ts timestamp, operation string",
            RECORD_ID,
            "broker_ts",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Deduplicate against earlier batches and append counts for the new records."""
        self._seen.add(with_operation(batch_df), batch_id.label)
        window_start = period_start("broker_ts", self.period).alias("window_start")
        counts_df = (
            self._seen.written(batch_id.label)
            .groupBy(window_start, "operation")
            .count()
        )
        self.counts.append(
            counts_df.withColumnRenamed("count", "record_count"), batch_id.label
        )
