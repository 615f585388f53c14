"""Batch conversions between raw records, change records and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import envelopes
from wakeline.operators.documents import build_documents, with_document_json
from wakeline.operators.envelopes import RECORD_ID
from wakeline.operators.mapping import validate_patches
from wakeline.plans.inputs import read_product_changes, read_product_snapshot
from wakeline.session import checkpoint_dataframe, resolve_work_folder
from wakeline.sinks.files import write_json_lines, write_table
from wakeline.sources.captured import PRODUCT_MAPPING, PRODUCTS
from wakeline.sources.tables import DOC_PATCHES, PRODUCT_TOPIC


def decode_change_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the product topic into a typed table of changes: operation, source table and row."""
    changes = read_product_changes(spark, data_dir).select(
        *RECORD_ID,
        envelopes.operation_name("op").alias("operation"),
        "source_table",
        "id",
        "row.description",
        "row.value",
        F.col("row.timestamp").alias("timestamp_us"),
    )
    return write_table(
        changes.distinct(), f"{resolve_work_folder(spark, work_dir)}/changes"
    )


def rejected_records(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid product records with a reason; if `strict`, then fail if any exist."""
    records = PRODUCT_TOPIC.read(spark, data_dir, spread=True)
    rejected = envelopes.rejects(envelopes.decode(records, PRODUCTS))
    quarantine = write_table(
        rejected, f"{resolve_work_folder(spark, work_dir)}/quarantine"
    )
    if strict:
        envelopes.fail_on_rejects(quarantine)
    return quarantine.drop("broker_ts")


def build_index_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write an enriched document or tombstone for each product change as JSON Lines."""
    documents = build_documents(
        read_product_changes(spark, data_dir), PRODUCTS, *RECORD_ID
    )
    json_documents = with_document_json(
        checkpoint_dataframe(documents.distinct()), PRODUCT_MAPPING
    )
    write_json_lines(
        json_documents, "document", f"{resolve_work_folder(spark, work_dir)}/documents"
    )
    return json_documents.withColumnRenamed("timestamp", "iso_ts")


def table_snapshot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish product rows as snapshot records and return them with their parsed payloads."""
    records = envelopes.encode(read_product_snapshot(spark, data_dir), PRODUCTS)
    topic = write_table(records, f"{resolve_work_folder(spark, work_dir)}/topic")
    return topic.withColumn(
        "payload", envelopes.parse_encoded_payload(PRODUCTS)
    ).select(
        "payload.after.id",
        "payload.op",
        "payload.after.description",
        "payload.after.value",
        F.col("payload.after.timestamp").alias("timestamp_us"),
        "record_key",
        "record_value",
    )


def conform_to_mapping(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cast patches to the index's field types and quarantine those that fail validation."""
    work_path = resolve_work_folder(spark, work_dir)
    patches = DOC_PATCHES.read(spark, data_dir).select(
        "patch_seq", "doc_id", "patch_json"
    )
    validated = checkpoint_dataframe(
        validate_patches(patches.distinct(), PRODUCT_MAPPING)
    )
    is_valid = F.col("status") == "ok"
    write_table(
        validated.filter(is_valid).drop("patch_json", "status", "bad_field"),
        f"{work_path}/documents",
    )
    write_table(
        validated.filter(~is_valid).select(*patches.columns, "status", "bad_field"),
        f"{work_path}/rejects",
    )
    return validated.drop("patch_json", "named")
