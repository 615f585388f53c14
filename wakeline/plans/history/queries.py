"""Change history and point-in-time queries for products and customers."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import history
from wakeline.operators.documents import build_documents
from wakeline.operators.key_changes import resolve_final_keys
from wakeline.operators.keyed import earliest
from wakeline.plans.inputs import (
    read_customer_changes,
    mentions_product,
    read_product_changes,
    read_deduplicated_product_changes,
    read_product_snapshot,
)
from wakeline.session import resolve_work_folder
from wakeline.sinks.files import write_table
from wakeline.sinks.published import DailyTable
from wakeline.sources.captured import CUSTOMER_MAPPING, PRODUCTS
from wakeline.sources.tables import CLICK_LOG

RESTORE_POINT = datetime(2024, 3, 10, 12, tzinfo=timezone.utc)


def product_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of all product versions and their validity intervals."""
    versions = history.build_row_versions(
        read_deduplicated_product_changes(spark, data_dir)
    ).select(
        "id",
        "version_number",
        "row.description",
        "row.value",
        "valid_from",
        "valid_to",
        "is_current",
    )
    return write_table(versions, f"{resolve_work_folder(spark, work_dir)}/history")


def index_as_of(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = RESTORE_POINT,
) -> DataFrame:
    """Restore the index to a separate table from the product table's state at `as_of`."""
    changes = read_deduplicated_product_changes(spark, data_dir)
    snapshot = read_product_snapshot(spark, data_dir)
    documents = build_documents(
        history.get_rows_as_of(changes, snapshot, as_of), PRODUCTS
    )
    return write_table(
        documents.drop("is_deleted"), f"{resolve_work_folder(spark, work_dir)}/restored"
    )


def net_changes_per_day(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Write one net insert, update or delete per product and day, for daily downstream loads.

    A rerun overwrites all dates on or after `since`. By default, every date is overwritten.
    """
    changes = read_deduplicated_product_changes(spark, data_dir)
    snapshot = read_product_snapshot(spark, data_dir)
    net_changes = history.compute_net_changes(
        changes, snapshot, ["description", "value"]
    ).select(
        "commit_date",
        "id",
        "net_op",
        F.col("old.value").alias("old_value"),
        F.col("new.value").alias("new_value"),
        F.col("new.description").alias("new_description"),
    )
    table = DailyTable(
        spark,
        f"{resolve_work_folder(spark, work_dir)}/net",
        net_changes.schema,
        "commit_date",
    )
    table.replace_from(net_changes, since)
    return table.read()


def clicks_with_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each click to the product's description and value as of its event time."""
    raw_clicks = CLICK_LOG.read(spark, data_dir).drop("visitor_id", "channel")
    clicks = (
        earliest(raw_clicks, ["click_id"], ["arrival_ts"]).drop("arrival_ts").dropna()
    )
    changes = read_deduplicated_product_changes(spark, data_dir)
    snapshot = read_product_snapshot(spark, data_dir)
    return history.join_version_as_of(
        clicks,
        changes,
        snapshot,
        key="product_id",
        time="event_ts",
        event_id="click_id",
    ).select(*clicks.columns, "status", "row.description", "row.value")


def search_result_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes that move a document into or out of the search results for "product"."""
    changes = read_product_changes(spark, data_dir)
    return history.find_result_transitions(changes, mentions_product("row.description"))


def suppress_unchanged_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce index writes by dropping product changes that leave their document unchanged."""
    writes = history.drop_noop_writes(read_product_changes(spark, data_dir), PRODUCTS)
    return writes.select(
        "partition_id",
        "record_offset",
        "id",
        "write_action",
        "description",
        "value",
        "ts",
    )


def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old and new values of each name or email field changed by a customer update."""
    return history.extract_field_changes(
        read_customer_changes(spark, data_dir), CUSTOMER_MAPPING.names
    )


def resolve_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each changed customer id to its final id, so that old ids can be redirected."""
    return resolve_final_keys(read_customer_changes(spark, data_dir))
