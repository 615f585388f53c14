"""Replication with per-batch metrics for dashboards and alerts."""

import time
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import cached
from wakeline.sinks.stored import StoredTable
from wakeline.streaming.job import BatchId
from wakeline.streaming.replication import ReplicationJob

PROGRESS_SCHEMA = (
    "batch_id bigint, finished_at timestamp, duration_ms bigint, input_rows bigint,"
    " tombstones bigint, rejects bigint, changes bigint, rows_per_second double,"
    " min_delay_ms bigint, median_delay_ms bigint, max_delay_ms bigint"
)


class InstrumentedReplicationJob(ReplicationJob):
    """A `ReplicationJob` that also writes one row of metrics per batch."""

    @cached_property
    def progress(self) -> StoredTable:
        """Per-batch metrics: row counts by record type, throughput and commit-to-index latency.

        Counts include duplicate deliveries, so `input_rows` is `tombstones + rejects + changes`.
        """
        return StoredTable(self.spark, f"{self.state_dir}/progress", PROGRESS_SCHEMA)

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Replicate the batch, then compute its metrics from the same decoded records."""
        start_time = time.monotonic()
        with cached(self.decode(rows)) as decoded:
            self.write_decoded(decoded, batch)
            elapsed_seconds = time.monotonic() - start_time
            finished_ms = F.lit(time.time_ns() // 1_000_000)
            input_rows = F.lit(rows.count()).cast("bigint")
            delay_ms = F.when(F.isnull("reason"), finished_ms - F.col("commit_ms"))
            metrics = decoded.select(
                F.lit(batch.number).cast("bigint").alias("batch_id"),
                F.timestamp_millis(finished_ms).alias("finished_at"),
                F.lit(int(elapsed_seconds * 1000)).cast("bigint").alias("duration_ms"),
                input_rows.alias("input_rows"),
                (input_rows - F.count("*")).alias("tombstones"),
                F.count("reason").alias("rejects"),
                F.count_if(F.isnull("reason")).alias("changes"),
                (input_rows / elapsed_seconds).alias("rows_per_second"),
                F.min(delay_ms).alias("min_delay_ms"),
                F.percentile_approx(delay_ms, 0.5).alias("median_delay_ms"),
                F.max(delay_ms).alias("max_delay_ms"),
            )
            self.progress.append(metrics, batch.label)
