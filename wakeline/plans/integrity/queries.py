"""Integrity checks for the product index and the change topics."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.screening import screen_and_index
from wakeline.operators import integrity
from wakeline.operators.documents import build_documents
from wakeline.plans import inputs
from wakeline.session import resolve_work_folder
from wakeline.sources.captured import CUSTOMER_MAPPING, PRODUCTS
from wakeline.sources.tables import INDEX_DOCS

_COMPARED_FIELDS = ("derived", "description", "ts", "value")


def reconcile_source_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the product table with the index to find missing, orphaned or stale documents."""
    expected = build_documents(inputs.read_product_snapshot(spark, data_dir), PRODUCTS)
    return integrity.find_index_differences(
        expected, INDEX_DOCS.read(spark, data_dir), _COMPARED_FIELDS
    )


def index_range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product table and index checksums across 4,096 id ranges, without a join."""
    expected = build_documents(inputs.read_product_snapshot(spark, data_dir), PRODUCTS)
    return integrity.compare_range_checksums(
        expected, INDEX_DOCS.read(spark, data_dir), _COMPARED_FIELDS, 3
    )


def resent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered product changes and classify them as duplicate or stale."""
    redelivered = integrity.find_resent_changes(
        inputs.read_product_changes(spark, data_dir)
    )
    return redelivered.withColumnsRenamed({"log_pos": "lsn", "seen_pos": "seen_lsn"})


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing changes from creates of existing products and writes to nonexistent ones."""
    changes = inputs.read_deduplicated_product_changes(spark, data_dir, carry=["op"])
    violations = integrity.find_lifecycle_violations(
        changes, inputs.read_product_snapshot(spark, data_dir)
    )
    return violations.withColumnRenamed("log_pos", "lsn")


def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing customer updates by comparing each before image with the previous change."""
    changes = inputs.read_customer_changes(spark, data_dir)
    return integrity.find_before_image_mismatches(
        changes, sorted(CUSTOMER_MAPPING.names)
    )


def flag_abnormal_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a baseline for product value changes, quarantine anomalies and index the rest.

    Returns the anomalies, each with its old and new value and a reason. The `held` table in
    `work_dir` contains all changes excluded from the index. Each run re-evaluates the whole topic.
    """
    work_path = resolve_work_folder(spark, work_dir)
    changes = inputs.read_product_changes(spark, data_dir)
    snapshot = inputs.read_product_snapshot(spark, data_dir)
    index = inputs.open_product_index(spark, work_path)
    return screen_and_index(changes, snapshot, PRODUCTS, "value", index, work_path)
