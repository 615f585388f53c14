"""Keep a search index in sync with a database table by consuming its change topic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.operators import envelopes
from wakeline.operators.entries import build_versioned_documents
from wakeline.operators.envelopes import RECORD_ID, TOPIC_ORDER
from wakeline.operators.joins import salted_join
from wakeline.session import cached
from wakeline.sinks.index import DocumentIndex
from wakeline.sinks.ledger import DeduplicatedTable
from wakeline.sources.captured import PRODUCT_MAPPING, PRODUCTS, CapturedTable
from wakeline.sources.files import stream_table
from wakeline.sources.filesystem import is_file, touch
from wakeline.sources.tables import TOPIC_RECORD_SCHEMA
from wakeline.streaming.job import BatchId, StreamJob

AUDIT_SCHEMA = (
    "partition_id bigint, record_offset bigint, id string, write_action string, batch_id bigint,"
    " broker_ts timestamp"
)


def create_quarantine_table(spark: SparkSession, state_dir: str) -> DeduplicatedTable:
    """Create the table that stores a job's rejected records with their raw payloads."""
    return DeduplicatedTable(
        spark,
        f"{state_dir}/quarantine",
        envelopes.REJECT_SCHEMA,
        RECORD_ID,
        "broker_ts",
    )


class ReplicationJob(StreamJob):
    """Applies raw topic records to an index.

    Attributes:
        order: The columns that order changes to the same row: `TOPIC_ORDER` or `LOG_ORDER`. All
            writes to an index must use the same ordering.
        strict: Whether to fail on an invalid record before writing any of its batch.
        quarantine: Invalid records, each with a rejection reason.
        audit: One acknowledgement per change, written only after the change is indexed.
    """

    def __init__(
        self,
        table: CapturedTable,
        index: DocumentIndex,
        state_dir: str,
        order: Sequence[str] = TOPIC_ORDER,
        strict: bool = False,
    ):
        super().__init__(index.spark, state_dir)
        self.table = table
        self.index = index
        self.order = order
        self.strict = strict
        self.quarantine = create_quarantine_table(self.spark, state_dir)
        self.audit = DeduplicatedTable(
            self.spark, f"{state_dir}/audit", AUDIT_SCHEMA, RECORD_ID, "broker_ts"
        )

    def load_snapshot(self, rows: DataFrame) -> None:
        """Seed the index with a snapshot of the source table, unless one was already loaded."""
        # Use a marker file because compaction eventually removes the snapshot's own commit.
        marker_path = f"{self.index.path}/_snapshot_loaded"
        if not is_file(self.spark, marker_path):
            self.write_changes(
                envelopes.build_snapshot_changes(rows, self.table), "snapshot"
            )
            touch(self.spark, marker_path)

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Decode the records once and write them to the index, quarantine and audit tables."""
        with cached(self.decode(rows)) as decoded:
            self.write_decoded(decoded, batch)

    def decode(self, records: DataFrame) -> DataFrame:
        """Decode the records, dropping unused columns to avoid caching them."""
        return envelopes.decode(records, self.table).drop("before", "source_table")

    def write_decoded(self, decoded: DataFrame, batch: BatchId) -> None:
        """Write a batch of cached, decoded records."""
        changes = envelopes.filter_valid_changes(decoded)
        rejected = envelopes.rejects(decoded)
        if self.strict:
            envelopes.fail_on_rejects(rejected)
        self.write_changes(changes, batch.label)
        self.quarantine.add(rejected, batch.label)
        self.acknowledge(changes, batch)

    def write_changes(self, changes: DataFrame, label: str) -> None:
        """Apply change records to the index as upserts and deletes."""
        self.index.upsert(
            build_versioned_documents(changes, self.table, self.order), label
        )

    def acknowledge(self, changes: DataFrame, batch: BatchId) -> None:
        """Record the changes in the audit table. A redelivered change keeps its original entry."""
        acknowledgements = changes.select(
            *RECORD_ID,
            F.col("id").cast("string"),
            envelopes.write_action(),
            F.lit(batch.number).cast("bigint").alias("batch_id"),
            "broker_ts",
        )
        self.audit.add(acknowledgements, batch.label)

    def redrive(self) -> DataFrame:
        """Reprocess and index quarantined records that are only missing their payload wrapper.

        Records keep their offsets, so one superseded by a newer change has no effect. They are
        removed from quarantine last, so a retry completes an interrupted call. They are audited
        with batch number -1. Returns all records recovered so far, with `applied` true for those
        that are the current version in the index.
        """
        batch = BatchId(f"redrive-{self.quarantine.version()}", -1)
        with cached(
            envelopes.recover_unwrapped(self.quarantine.read(), self.table)
        ) as recoverable:
            path = f"{self.state_dir}/recovered"
            recovery_log = DeduplicatedTable(
                self.spark, path, recoverable.schema, RECORD_ID, "broker_ts"
            )
            if not recoverable.isEmpty():
                recovery_log.add(recoverable, batch.label)
                self.write_changes(recoverable, batch.label)
                self.acknowledge(recoverable, batch)
                self.quarantine.withdraw(recoverable, batch.label)

        recovered = recovery_log.read()
        with_string_id = recovered.withColumn("id", F.col("id").cast("string"))
        indexed_versions = self.index.lookup(with_string_id).select("id", "_version")
        joined = salted_join(
            with_string_id, indexed_versions, ["id"], spread_by=RECORD_ID
        )
        is_applied = F.col("_version") == F.array(*self.order)
        return joined.select(*recovered.columns, is_applied.alias("applied"))


def replicate(
    spark: SparkSession,
    source: str,
    index_dir: str,
    state_dir: str,
    table: CapturedTable = PRODUCTS,
    mapping: StructType = PRODUCT_MAPPING,
    order: Sequence[str] = TOPIC_ORDER,
    snapshot: DataFrame | None = None,
    every: timedelta | None = None,
) -> ReplicationJob:
    """Stream the topic files at `source` into the index at `index_dir`.

    Args:
        state_dir: Directory for the checkpoint, quarantine and audit tables. Reuse it to resume.
        table: The row schema and key column of the captured table.
        snapshot: Optional initial snapshot of the table, taken before the topic's first record.
        every: Trigger interval for a long-running job. By default, return once caught up.
    """
    job = ReplicationJob(
        table, DocumentIndex(spark, index_dir, mapping), state_dir, order
    )
    if snapshot is not None:
        job.load_snapshot(snapshot)
    job.start(
        stream_table(spark, source, TOPIC_RECORD_SCHEMA, spread=True), every
    ).awaitTermination()
    return job
