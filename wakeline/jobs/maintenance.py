"""Update, rebuild and clean up a stored index while its stream is stopped.

Every job takes a `label` that identifies the run. Rerunning a committed label is a no-op, so
retries are idempotent. Each run is atomic: readers never see partial results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.documents import build_documents
from wakeline.operators.entries import next_version
from wakeline.operators.envelopes import build_snapshot_changes
from wakeline.operators.search import Step, bool_must
from wakeline.sinks.index import DocumentIndex
from wakeline.sources.captured import CapturedTable


def update_by_query(
    index: DocumentIndex, clauses: Sequence[Column], step: Step, label: str
) -> None:
    """Apply `step` to the documents that match all clauses and write the changed fields.

    `step` must preserve the columns it does not modify. An update is versioned immediately after
    the version it is based on, so any later change from the source still overwrites it.
    """
    fields = index.mapping.names
    hits = bool_must(index.read(), clauses).withColumn("_stored", F.struct(*fields))
    changed_fields = [
        F.when(~F.col(name).eqNullSafe(F.col("_stored")[name]), name) for name in fields
    ]
    patches = hits.transform(step).withColumns(
        {
            "named": F.array_compact(F.array(*changed_fields)),
            "_version": next_version("_version"),
        }
    )
    index.patch(patches.filter(F.size("named") > 0), label)


def backfill(
    index: DocumentIndex, field: str, expected_value: Column, label: str
) -> DataFrame:
    """Set `field` to `expected_value` where it differs; return those documents before the update."""
    is_mismatch = ~F.col(field).eqNullSafe(expected_value)
    mismatched_df = index.documents().filter(is_mismatch)
    update_by_query(
        index, [is_mismatch], lambda hits: hits.withColumn(field, expected_value), label
    )
    return mismatched_df


def rebuild(
    index: DocumentIndex, snapshot: DataFrame, table: CapturedTable, label: str
) -> None:
    """Build a new version of the index from the source table and switch readers to it.

    Fields missing from the source are copied from the live documents. The previous version stays
    on disk and remains active if the rebuild fails. Rebuilt documents are ordered before all change
    events, so the stream must resume at or before the position at which `snapshot` was read.
    """
    rebuilt_df = build_documents(build_snapshot_changes(snapshot, table), table)
    index_only_fields = [
        name for name in index.mapping.names if name not in rebuilt_df.columns
    ]
    if index_only_fields:
        existing_df = (
            index.documents()
            .select("id", *index_only_fields)
            .dropna("all", subset=index_only_fields)
        )
        rebuilt_df = rebuilt_df.join(existing_df, "id", "left")
    index.load(rebuilt_df, label)


def purge_tombstones(index: DocumentIndex, cutoff: Column, label: str) -> None:
    """Rewrite the index without the tombstones whose `_written_at` is before `cutoff`.

    Only the tombstone prevents a stale change from recreating a deleted document, so choose a
    cutoff such that no earlier change can still arrive.
    """
    is_expired = F.col("is_deleted") & (F.col("_written_at") < cutoff)
    index.replace(index.read().filter(~is_expired.eqNullSafe(True)), label)
