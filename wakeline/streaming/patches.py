"""Apply partial document updates from other writers to an index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.operators import envelopes
from wakeline.operators.entries import build_versioned_documents
from wakeline.operators.keyed import latest
from wakeline.operators.mapping import validate_patches, parse_json_fields
from wakeline.operators.ordered import with_window_measures, later_max
from wakeline.session import cached
from wakeline.sinks.index import DocumentIndex
from wakeline.sinks.keyed import KeyedTable
from wakeline.sinks.ledger import DeduplicatedTable
from wakeline.sources.captured import CapturedTable
from wakeline.streaming.job import BatchId, StreamJob
from wakeline.streaming.replication import create_quarantine_table

REJECTED_PATCH_SCHEMA = (
    "patch_seq bigint, doc_id string, patch_json string, sent_ts timestamp, status string,"
    " bad_field string"
)


class PartialUpdateJob(StreamJob):
    """Applies patches to an index as if in `patch_seq` order, regardless of arrival order.

    Patch sequence numbers are not comparable with topic offsets, so the index must be bulk-loaded
    rather than replicated from a topic. For a replicated index, see `TwoWriterIndexingJob`.

    Attributes:
        quarantine: Patches that violate the index mapping, with the reason in `status`.
    """

    def __init__(self, index: DocumentIndex, state_dir: str):
        super().__init__(index.spark, state_dir)
        self.index = index
        self.quarantine = DeduplicatedTable(
            self.spark,
            f"{state_dir}/quarantine",
            REJECTED_PATCH_SCHEMA,
            ["patch_seq"],
            "sent_ts",
        )

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Apply valid patches to the index and quarantine the rest."""
        is_valid = F.col("status") == "ok"
        with cached(validate_patches(rows, self.index.mapping)) as validated:
            patches = validated.filter(is_valid).withColumns(
                {
                    "id": F.col("doc_id"),
                    "_version": F.array("patch_seq"),
                    "_written_at": F.col("sent_ts"),
                }
            )
            self.index.patch(patches, batch.label)
            self.quarantine.add(validated.filter(~is_valid), batch.label)


class TwoWriterIndexingJob(StreamJob):
    """Maintains an index from a change topic and a second writer that owns one field.

    Changes never set that field, and patches set no other. The streams share no sequence, so they
    are compared by timestamp: a delete invalidates patches sent up to its broker time, and the
    highest remaining `patch_seq` wins. Run the job on `combined(records, patches)`.
    """

    def __init__(
        self, table: CapturedTable, index: DocumentIndex, state_dir: str, field: str
    ):
        super().__init__(index.spark, state_dir)
        self.table = table
        self.index = index
        self.field = index.mapping[field]
        self.quarantine = create_quarantine_table(self.spark, state_dir)
        schema = (
            "id string, at timestamp, is_delete boolean, patch_seq bigint,"
            f" value {self.field.dataType.simpleString()}"
        )
        self._claims = KeyedTable(
            self.spark,
            f"{state_dir}/claims",
            schema,
            ["id"],
            _prune_superseded_writes,
            for_lookups=True,
        )

    @staticmethod
    def combined(records: DataFrame, patches: DataFrame) -> DataFrame:
        """Union both streams so that they share a checkpoint and the index has a single writer."""
        return records.unionByName(patches, allowMissingColumns=True)

    def write_batch(self, rows: DataFrame, batch: BatchId) -> None:
        """Apply the changes, then resolve the owned field for each patched or deleted document."""
        with cached(envelopes.decode(rows, self.table)) as decoded:
            documents = build_versioned_documents(
                envelopes.filter_valid_changes(decoded), self.table
            )
            self.index.upsert(documents, batch.label, spare=[self.field.name])
            self.quarantine.add(envelopes.rejects(decoded), batch.label)
            self._claims.update(self._new_claims(rows, documents), batch.label)

        field_writes = self._claims.lookup(self._claims.written(batch.label))
        # The version is monotonic: the last delete time never decreases, nor its top `patch_seq`.
        last_delete_micros = F.max(F.when(F.col("is_delete"), F.unix_micros("at")))
        edits = field_writes.groupBy("id").agg(
            F.array(last_delete_micros, F.max("patch_seq")).alias("_version"),
            F.max_by("value", "patch_seq").alias(self.field.name),
        )
        self.index.edit(edits, f"{batch.label}-patches")

    def _new_claims(self, rows: DataFrame, documents: DataFrame) -> DataFrame:
        """Return deletes, plus patches that set the owned field to null or a value of its type."""
        patches = rows.filter(F.isnotnull("doc_id"))
        field_updates = (
            parse_json_fields(patches, "patch_json", StructType([self.field]))
            .filter(F.col("is_object") & F.isnull("bad_field") & (F.size("named") == 1))
            .select(
                F.col("doc_id").alias("id"),
                F.col("sent_ts").alias("at"),
                F.lit(False).alias("is_delete"),
                "patch_seq",
                F.col(self.field.name).alias("value"),
            )
        )
        deletes = documents.filter("is_deleted").select(
            "id", F.col("_written_at").alias("at"), F.lit(True).alias("is_delete")
        )
        return field_updates.unionByName(deletes, allowMissingColumns=True)


def _prune_superseded_writes(claims: DataFrame) -> DataFrame:
    """Keep writes with a higher priority than all later ones. Deletes take priority over patches.

    This retains a document's last delete and any later patches that currently win, or would win if
    a late-arriving delete invalidated the earlier ones. Usually only one patch remains.
    """
    priority = F.struct("is_delete", "patch_seq")
    deduplicated = latest(claims, ["id", "at"], ["is_delete", "patch_seq"])
    ranked = with_window_measures(
        deduplicated, ["id"], ["at"], later_rank=later_max(priority)
    )
    return ranked.filter(
        F.isnull("later_rank") | (priority > F.col("later_rank"))
    ).drop("later_rank")
