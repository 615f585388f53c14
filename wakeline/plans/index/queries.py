"""Product index jobs. Jobs that modify the index operate on a stored copy."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.jobs import maintenance
from wakeline.jobs.search import export
from wakeline.operators.documents import compute_document_sizes, with_source_bytes
from wakeline.operators.entries import build_versioned_documents
from wakeline.operators.envelopes import decode, rejects, filter_valid_changes
from wakeline.operators.topics import retention_cutoff
from wakeline.plans import inputs
from wakeline.session import cached, resolve_work_folder
from wakeline.sinks.files import write_table
from wakeline.sinks.stored import generate_unique_label
from wakeline.sources.captured import PRODUCT_MAPPING, PRODUCTS, derived_value
from wakeline.sources.tables import DOC_PATCHES, INDEX_DOCS, PRODUCT_TOPIC
from wakeline.streaming.patches import PartialUpdateJob
from wakeline.streaming.replication import create_quarantine_table

MARKER_RETENTION = timedelta(hours=48)


def apply_partial_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the patch stream to the index, preserving the fields that a patch omits."""
    work_path = resolve_work_folder(spark, work_dir)
    job = PartialUpdateJob(
        inputs.open_index_copy(spark, data_dir, work_path), work_path
    )
    job.catch_up(DOC_PATCHES.stream(spark, data_dir, spread=True))
    return job.index.documents().drop("is_deleted")


def merge_changes_into_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the topic's backlog into the index, preserving other writers' notes.

    Every id that is live before or after the merge has an `outcome`: kept, updated, inserted or
    deleted. Conflicts are resolved by version, so merging the same backlog again leaves the
    documents unchanged.
    """
    work_path = resolve_work_folder(spark, work_dir)
    label = generate_unique_label("merge")
    index = inputs.open_index_copy(spark, data_dir, work_path)
    live_before = index.documents().select("id", F.lit(True).alias("was_live"))
    with cached(
        decode(PRODUCT_TOPIC.read(spark, data_dir, spread=True), PRODUCTS)
    ) as decoded:
        index.upsert(
            build_versioned_documents(filter_valid_changes(decoded), PRODUCTS), label
        )
        create_quarantine_table(spark, work_path).add(rejects(decoded), label)

    was_live = F.isnotnull("was_live")
    is_deleted = F.col("is_deleted").eqNullSafe(True)
    outcome = (
        F.when(is_deleted, "deleted")
        .when(F.isnull("_written_at"), "kept")
        .when(was_live, "updated")
        .otherwise("inserted")
    )
    return (
        index.read()
        .join(live_before, "id", "left")
        .filter(was_live | ~is_deleted)
        .select("id", outcome.alias("outcome"), *PRODUCT_MAPPING.names)
    )


def export_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the live documents to JSON files and read them back."""
    exported = export(
        spark,
        INDEX_DOCS.path(data_dir),
        f"{resolve_work_folder(spark, work_dir)}/export",
    )
    return exported.withColumnRenamed("timestamp", "iso_ts")


def document_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the string lengths of the field values in each document matching "product"."""
    hits = inputs.read_live_documents(spark, data_dir).filter(inputs.mentions_product())
    return compute_document_sizes(hits, PRODUCT_MAPPING)


def source_bytes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every live document with its JSON size in bytes as a queryable field."""
    documents_with_size = with_source_bytes(
        inputs.read_live_documents(spark, data_dir), PRODUCT_MAPPING, ["note"]
    )
    stored_documents = write_table(
        documents_with_size, f"{resolve_work_folder(spark, work_dir)}/documents"
    )
    return stored_documents.select("id", "source_bytes")


def _double_value(hits: DataFrame) -> DataFrame:
    doubled = F.col("value") * 2
    return hits.withColumns({"value": doubled, "derived": derived_value(doubled)})


def update_search_hits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Double the value of every document matching "product". Retries are idempotent."""
    index = inputs.open_index_copy(
        spark, data_dir, resolve_work_folder(spark, work_dir)
    )
    is_hit = inputs.mentions_product()
    maintenance.update_by_query(index, [is_hit], _double_value, "double-value")
    return index.documents().select(
        "id", is_hit.alias("hit"), "description", "value", "derived", "note"
    )


def backfill_derived_field(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill `derived` wherever it is not twice `value`, and return the corrections."""
    index = inputs.open_index_copy(
        spark, data_dir, resolve_work_folder(spark, work_dir)
    )
    expected = derived_value(F.col("value"))
    return maintenance.backfill(
        index, "derived", expected, generate_unique_label("backfill")
    ).select(
        "id",
        "value",
        F.col("derived").alias("old_derived"),
        expected.alias("new_derived"),
    )


def rebuild_index_and_switch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the index from the product table, preserve notes, and switch readers atomically."""
    index = inputs.open_index_copy(
        spark, data_dir, resolve_work_folder(spark, work_dir)
    )
    rows = inputs.read_product_table(spark, data_dir)
    maintenance.rebuild(index, rows, PRODUCTS, generate_unique_label("rebuild"))
    return index.documents().drop("is_deleted")


def purge_delete_markers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index the topic, purge tombstones older than 48 hours, and return the remaining entries."""
    index = inputs.open_product_index(spark, resolve_work_folder(spark, work_dir))
    changes = inputs.read_product_changes(spark, data_dir)
    index.upsert(
        build_versioned_documents(changes, PRODUCTS), generate_unique_label("merge")
    )
    cutoff = retention_cutoff(PRODUCT_TOPIC.read(spark, data_dir), MARKER_RETENTION)
    maintenance.purge_tombstones(index, cutoff, generate_unique_label("purge"))
    return index.read().select(
        "id",
        "is_deleted",
        F.get("_version", 0).alias("record_offset"),
        F.col("_written_at").alias("broker_ts"),
    )
