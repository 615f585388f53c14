"""Replication config for CDC source tables, with built-in product and customer definitions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from wakeline.functions.times import truncate_to_millis, wall_clock_micros


@dataclass(frozen=True)
class CapturedTable:
    """A database table whose change events arrive as JSON envelopes.

    Attributes:
        namespace: The table's database schema, or its database if the server has no schemas.
        name: The table name.
        row: The schema used to parse a row image. Other fields are ignored.
        key: The primary key field. Its string value becomes the document id.
        log_position: The field in an envelope's `source` that holds the database log position.
        enrich: Maps a row image to document fields. By default, all non-key fields are copied.
    """

    namespace: str
    name: str
    row: StructType
    key: str = "id"
    log_position: str = "lsn"
    enrich: Callable[[Column], dict[str, Column]] | None = None

    def document_fields(self, row: Column) -> dict[str, Column]:
        """Return the document fields to index for a row image."""
        if self.enrich:
            return self.enrich(row)
        return {name: row[name] for name in self.row.names if name != self.key}


def derived_value(value: Column) -> Column:
    """Compute a product document's `derived` field by doubling its value."""
    return value * 2


def _build_product_document(row: Column) -> dict[str, Column]:
    return {
        "description": row["description"],
        "value": row["value"],
        "ts": truncate_to_millis(row["timestamp"]),
        "derived": derived_value(row["value"]),
    }


def to_product_row_images(products: DataFrame) -> DataFrame:
    """Convert products to CDC row images, replacing `ts` with `timestamp` in epoch microseconds."""
    return products.withColumn("timestamp", wall_clock_micros("ts")).drop("ts")


PRODUCTS = CapturedTable(
    namespace="public",
    name="products",
    row=StructType()
    .add("id", StringType())
    .add("description", StringType())
    .add("value", DoubleType())
    .add("timestamp", LongType()),
    enrich=_build_product_document,
)

# Product index fields, excluding `id` and `is_deleted`. `note` is owned by another writer.
PRODUCT_MAPPING = (
    StructType()
    .add("description", StringType())
    .add("value", DoubleType())
    .add("ts", TimestampType(), metadata={"json_name": "timestamp"})
    .add("derived", DoubleType())
    .add("note", StringType())
)

CUSTOMER_MAPPING = (
    StructType()
    .add("first_name", StringType())
    .add("last_name", StringType())
    .add("email", StringType())
)

CUSTOMERS = CapturedTable(
    namespace="inventory",
    name="customers",
    row=StructType(StructType().add("id", LongType()).fields + CUSTOMER_MAPPING.fields),
    log_position="pos",
)
