"""Jobs that consume database server logs: routing, table mirroring and transaction buffering."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import any_table, transactions
from wakeline.operators.capture import (
    IncludeLists,
    capture,
    surviving_writes,
    filter_table_changes,
)
from wakeline.operators.envelopes import (
    RECORD_ID,
    REJECT_SCHEMA,
    TOPIC_ORDER,
    write_action,
)
from wakeline.operators.joins import salted_join
from wakeline.operators.keyed import latest
from wakeline.operators.transactions import TRANSACTION_KEY
from wakeline.session import cached
from wakeline.sinks.keyed import KeyedTable
from wakeline.sinks.ledger import DeduplicatedTable, compute_covering_spans
from wakeline.sinks.published import PublishedDeduplicatedTable
from wakeline.sources.files import stream_table
from wakeline.sources.tables import SERVER_LOG, TOPIC_RECORD_SCHEMA
from wakeline.streaming.job import BatchId, StreamJob

ENTRY_ID = ("server_name", "log_pos")
_TOPIC_RECORD_ID = ("topic", *RECORD_ID)
ROUTED_SCHEMA = (
    "topic string, server_name string, log_pos bigint, op string, row_key string,"
    " before_json string, after_json string, commit_ts timestamp"
)
MIRROR_SCHEMA = (
    "topic string, row_key string, log_pos bigint, op string, row_json string"
)


class TopicRoutingJob(StreamJob):
    """Filters log entries to the included tables and routes each to its table's topic.

    Attributes:
        topics: The deduplicated log entries, partitioned by `topic`.
    """

    def __init__(self, spark: SparkSession, state_dir: str, include: IncludeLists):
        super().__init__(spark, state_dir)
        self.include = include
        self.topics = PublishedDeduplicatedTable(
            spark, f"{state_dir}/topics", ROUTED_SCHEMA, "topic", ENTRY_ID, "commit_ts"
        )

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Store the captured entries, skipping duplicates."""
        self.topics.add(capture(rows, self.include), batch.label)


class ChangePublishingJob(StreamJob):
    """Publishes log entries of the included tables as change envelopes, like a CDC connector.

    Attributes:
        topics: The deduplicated raw records, partitioned by `topic`. Any job that consumes a change
            topic can stream from one of these partition directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        include: IncludeLists,
        topics_dir: str,
    ):
        super().__init__(spark, state_dir)
        self.include = include
        self.topics = PublishedDeduplicatedTable(
            spark,
            topics_dir,
            TOPIC_RECORD_SCHEMA,
            "topic",
            _TOPIC_RECORD_ID,
            "broker_ts",
        )

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Publish the captured entries, skipping duplicates."""
        self.topics.add(
            any_table.encode_entries(capture(rows, self.include)), batch.label
        )


class TopicIndexingJob(StreamJob):
    """Replicates multiple topics at once, each into its own index of JSON documents.

    Attributes:
        quarantine: Invalid records and truncate events, each with a rejection reason.
        audit: One acknowledgement per change, written only after the change is indexed.
    """

    def __init__(self, spark: SparkSession, state_dir: str, indexes_dir: str):
        super().__init__(spark, state_dir)
        record_schema = (
            "topic string, partition_id bigint, record_offset bigint, id string"
        )
        latest_per_key = partial(latest, keys=["topic", "id"], order=TOPIC_ORDER)
        index_schema = f"{record_schema}, op string, document string"
        self._indexes = KeyedTable(
            spark, indexes_dir, index_schema, ["topic", "id"], latest_per_key, ["topic"]
        )
        self.quarantine, self.audit = (
            DeduplicatedTable(
                spark, f"{state_dir}/{name}", schema, _TOPIC_RECORD_ID, "broker_ts"
            )
            for name, schema in {
                "quarantine": f"topic string, {REJECT_SCHEMA}",
                "audit": f"{record_schema}, write_action string, broker_ts timestamp",
            }.items()
        )

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Upsert and delete the batch's documents, then acknowledge them."""
        with cached(any_table.decode_documents(rows)) as decoded:
            changes = decoded.filter(F.isnull("reason"))
            self._indexes.update(
                changes.select(*self._indexes.schema.names), batch.label
            )
            self.quarantine.add(decoded.filter(F.isnotnull("reason")), batch.label)
            self.audit.add(changes.select("*", write_action()), batch.label)

    def documents(self) -> DataFrame:
        """Return the live documents of all indexes. Filter on `topic` for partition pruning."""
        return self._indexes.read().filter(F.col("op") != "d")


def capture_and_replicate(
    server_log: DataFrame,
    include: IncludeLists,
    topics_dir: str,
    indexes_dir: str,
    state_dir: str,
) -> TopicIndexingJob:
    """Publish a server log stream to per-table topics, then replicate those topics.

    Each stage has its own checkpoint, and the second stage reads only the stored topics.
    """
    spark = server_log.sparkSession
    ChangePublishingJob(spark, f"{state_dir}/capture", include, topics_dir).catch_up(
        server_log
    )
    indexing_job = TopicIndexingJob(spark, state_dir, indexes_dir)
    indexing_job.catch_up(stream_table(spark, topics_dir, TOPIC_RECORD_SCHEMA))
    return indexing_job


class TableMirroringJob(StreamJob):
    """Mirrors all included tables in one job, applying both row changes and truncates.

    Each table has its own partition directories, created when its first log entry arrives.
    """

    def __init__(self, spark: SparkSession, state_dir: str, include: IncludeLists):
        super().__init__(spark, state_dir)
        self.include = include
        self._mirrors = KeyedTable(
            spark,
            f"{state_dir}/mirrors",
            MIRROR_SCHEMA,
            ["topic"],
            surviving_writes,
            ["topic"],
        )

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Apply the batch to all mirrors in a single write."""
        with cached(filter_table_changes(capture(rows, self.include))) as changes:
            self._mirrors.update(changes, batch.label)

    def rows(self) -> DataFrame:
        """Return the live rows of all mirrors. Filter on `topic` for partition pruning."""
        return self._mirrors.read().filter(~F.col("op").isin("d", "t")).drop("op")


class TransactionBufferingJob(StreamJob):
    """Buffers log entries until their transaction is complete.

    Attributes:
        released: The entries of complete transactions. Each transaction is released atomically.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._entries, self.released = (
            DeduplicatedTable(
                spark, f"{state_dir}/{name}", SERVER_LOG.schema, ENTRY_ID, "commit_ts"
            )
            for name in ("entries", "released")
        )
        self._summaries = KeyedTable(
            spark,
            f"{state_dir}/summaries",
            transactions.SUMMARY_SCHEMA,
            TRANSACTION_KEY,
            transactions.merge_summaries,
            for_lookups=True,
        )

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Update transaction summaries with the new entries and release completed transactions."""
        self._entries.add(rows, batch.label)
        new_entries = self._entries.written(batch.label)
        self._summaries.update(
            transactions.build_entry_summaries(new_entries), batch.label
        )

        updated_summaries = self._summaries.lookup(self._summaries.written(batch.label))
        with cached(
            updated_summaries.filter(transactions.is_complete())
        ) as complete_txns:
            entries_to_release = salted_join(
                self._entries.within(
                    compute_covering_spans(complete_txns, "first_ts", "commit_ts")
                ),
                complete_txns.select(*TRANSACTION_KEY),
                TRANSACTION_KEY,
                spread_by=["log_pos"],
                how="left_semi",
            )
            self.released.add(entries_to_release, batch.label)

    def transactions(self) -> DataFrame:
        """Return one summary per transaction seen so far, with a `complete` flag."""
        return self._summaries.read().select(
            *TRANSACTION_KEY,
            "entry_count",
            "expected",
            transactions.is_complete().alias("complete"),
            "first_pos",
            "last_pos",
            "commit_ts",
        )
