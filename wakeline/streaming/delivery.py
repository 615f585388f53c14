"""Replicate a table's snapshot and CDC topic to an external search service."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.operators import envelopes
from wakeline.operators.documents import build_documents, with_document_json
from wakeline.operators.envelopes import RECORD_ID, TOPIC_ORDER
from wakeline.operators.keyed import latest, anti_join_keys
from wakeline.session import cached
from wakeline.sinks import bulk
from wakeline.sinks.keyed import KeyedTable
from wakeline.sinks.ledger import DeduplicatedTable
from wakeline.sinks.spool import spool_requests
from wakeline.sources.captured import CapturedTable
from wakeline.sources.filesystem import is_file, touch
from wakeline.streaming.job import BatchId, StreamJob
from wakeline.streaming.replication import create_quarantine_table

_WRITE_ID = ("id", *RECORD_ID)
_WRITE_SCHEMA = (
    "id string, partition_id bigint, record_offset bigint, write_action string"
)
_OUTCOME_SCHEMA = (
    "outcome string, status int, attempts int, error string, action string"
)
_PASSTHROUGH_COLUMNS = (*_WRITE_ID, "write_action", "broker_ts", "fields")
_SNAPSHOT_BATCH_ID = BatchId("snapshot", -1)


class ServiceReplication(StreamJob):
    """Sends the latest write per document in each batch to a bulk endpoint.

    If no `endpoint` is given, requests are instead spooled to `requests_dir`, by default under the
    state directory. Spooled requests must be posted in directory name order.

    The service is last-write-wins, so ordering is enforced client-side: a write is dispatched only
    if it is newer than the last one dispatched for the same document.

    Attributes:
        receipts: One durable row per write, with its `fields` and `outcome`. The outcome is
            `delivered` or `dead_letter` depending on the service's response, `spooled` if the write
            is in a spooled request, or `superseded` if it was skipped in favor of a newer write.
        quarantine: The records that could not be decoded.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        table: CapturedTable,
        mapping: StructType,
        endpoint: bulk.Endpoint | None = None,
        policy: bulk.BulkPolicy | None = None,
        requests_dir: str | None = None,
    ):
        super().__init__(spark, state_dir)
        self.table = table
        self.mapping = mapping
        self.endpoint = endpoint
        self.policy = policy or bulk.BulkPolicy()
        self.requests_dir = requests_dir or f"{state_dir}/requests"
        self.quarantine = create_quarantine_table(spark, state_dir)
        schema = StructType.fromDDL(
            f"{_WRITE_SCHEMA}, broker_ts timestamp, {_OUTCOME_SCHEMA}"
        )
        self.receipts = DeduplicatedTable(
            spark,
            f"{state_dir}/receipts",
            schema.add("fields", mapping),
            _WRITE_ID,
            "broker_ts",
        )
        self._newest = KeyedTable(
            spark,
            f"{state_dir}/newest",
            f"{_WRITE_SCHEMA}, {_OUTCOME_SCHEMA}",
            ["id"],
            partial(latest, keys=["id"], order=TOPIC_ORDER),
            for_lookups=True,
        )

    def dead_letters(self) -> DataFrame:
        """Return the documents whose latest write was rejected, each with the `action` to retry."""
        return self._newest.read().filter(F.col("outcome") == "dead_letter")

    def load_snapshot(self, df: DataFrame) -> None:
        """Dispatch the source table's snapshot, unless it has already been loaded."""
        marker_path = f"{self.state_dir}/_snapshot_loaded"
        if not is_file(self.spark, marker_path):
            self._write(
                envelopes.build_snapshot_changes(df, self.table), _SNAPSHOT_BATCH_ID
            )
            touch(self.spark, marker_path)

    def write_batch(self, df: DataFrame, batch: BatchId) -> None:
        """Dispatch the batch's pending writes and store a receipt for each change."""
        with cached(envelopes.decode(df, self.table)) as decoded:
            self.quarantine.add(envelopes.rejects(decoded), batch.label)
            self._write(envelopes.filter_valid_changes(decoded), batch)

    def _write(self, changes: DataFrame, batch: BatchId) -> None:
        # Write each output before updating the state it derives from, so retries are deterministic.
        if not self.receipts.has(batch.label):
            with (
                self.receipts.unseen(self._writes(changes)) as new_writes,
                cached(new_writes) as writes,
                cached(self._due(writes)) as pending,
            ):
                superseded = anti_join_keys(writes, pending.select(*_WRITE_ID))
                receipts = self._hand_over(
                    pending, f"{batch.number + 1:012d}"
                ).unionByName(_with_unsent_outcome(superseded, "superseded"))
                self.receipts.append(receipts, batch.label)
        dispatched = self.receipts.written(batch.label).filter(
            "outcome != 'superseded'"
        )
        self._newest.append(dispatched, batch.label)

    def _writes(self, changes: DataFrame) -> DataFrame:
        metadata_cols = [*RECORD_ID, "broker_ts"]
        documents = build_documents(
            changes, self.table, *metadata_cols, envelopes.write_action()
        )
        fields = [
            name if name in documents.columns else F.lit(None)
            for name in self.mapping.names
        ]
        return documents.withColumn("fields", F.struct(*fields).cast(self.mapping))

    def _due(self, writes: DataFrame) -> DataFrame:
        position = F.struct(*TOPIC_ORDER)
        sent_positions = self._newest.lookup(writes).select(
            "id", position.alias("_sent")
        )
        pending = (
            latest(writes, ["id"], TOPIC_ORDER)
            .join(sent_positions, "id", "left")
            .filter(F.isnull("_sent") | (position > F.col("_sent")))
        )
        action = bulk.build_bulk_action("id", "is_deleted", "document").alias("action")
        return with_document_json(pending, self.mapping).select(
            *_PASSTHROUGH_COLUMNS, action
        )

    def _hand_over(self, writes: DataFrame, batch_name: str) -> DataFrame:
        if self.endpoint:
            return _with_delivery_outcome(
                bulk.send_actions(writes, self.endpoint, self.policy, batch_name)
            )
        spool_requests(writes, self.requests_dir, batch_name, self.policy.max_actions)
        return _with_unsent_outcome(writes, "spooled")


def _with_unsent_outcome(writes: DataFrame, outcome: str) -> DataFrame:
    null_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in StructType.fromDDL(_OUTCOME_SCHEMA)
    }
    return writes.select(*_PASSTHROUGH_COLUMNS).withColumns(
        null_cols | {"outcome": F.lit(outcome)}
    )


def _with_delivery_outcome(responses: DataFrame) -> DataFrame:
    status = F.col("status")
    is_already_deleted = (F.col("write_action") == "delete") & (status == 404)
    is_delivered = status.between(200, 299) | is_already_deleted
    return responses.withColumns(
        {
            "outcome": F.when(is_delivered, "delivered").otherwise("dead_letter"),
            "action": F.when(~is_delivered, F.col("action")),
        }
    )
