"""Build index documents from change records and serialize them as JSON.

A document has the columns `id`, `is_deleted` and one per field of its index's mapping. A mapping
is a `StructType`; a field can override its JSON name with the `json_name` metadata key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from wakeline.functions.columns import ColumnOrName
from wakeline.functions.json_values import to_json_with_nulls
from wakeline.functions.sizes import json_bytes, values_length
from wakeline.functions.times import iso_timestamp
from wakeline.operators.envelopes import is_delete
from wakeline.sources.captured import CapturedTable


def live(documents: DataFrame) -> DataFrame:
    """Filter out delete markers. A null `is_deleted` is treated as false."""
    return documents.filter(~F.col("is_deleted").eqNullSafe(True))


def build_documents(
    changes: DataFrame, table: CapturedTable, *extra_cols: ColumnOrName
) -> DataFrame:
    """Build the enriched index document for each change, with `extra_cols` as leading columns.

    A delete produces a delete marker: `is_deleted` is true and all fields are null.
    """
    fields = table.document_fields(F.col("row"))
    return changes.select(
        *extra_cols,
        F.col("id").cast("string"),
        is_delete().alias("is_deleted"),
        *[F.when(~is_delete(), field).alias(name) for name, field in fields.items()],
    )


def json_name(field: StructField) -> str:
    """Return the name of a mapped field in JSON documents."""
    return field.metadata.get("json_name", field.name)


def to_json_columns(documents: DataFrame, mapping: StructType) -> DataFrame:
    """Rename mapped fields to their JSON names and format timestamps as ISO 8601 strings."""

    def convert_column(name: str) -> Column:
        if name not in mapping.names:
            return F.col(name)
        is_timestamp = isinstance(mapping[name].dataType, TimestampType)
        return (iso_timestamp(name) if is_timestamp else F.col(name)).alias(
            json_name(mapping[name])
        )

    return documents.select(*map(convert_column, documents.columns))


def _json_fields(json_df: DataFrame, mapping: StructType) -> list[StructField]:
    names = ["id", "is_deleted", *map(json_name, mapping)]
    return [json_df.schema[name] for name in names if name in json_df.columns]


def with_document_json(documents: DataFrame, mapping: StructType) -> DataFrame:
    """Apply `to_json_columns` and add the JSON as `document`. Delete markers omit mapped fields."""
    json_df = to_json_columns(documents, mapping)
    full_json = to_json_with_nulls(
        F.struct(*[field.name for field in _json_fields(json_df, mapping)])
    )
    marker_json = to_json_with_nulls(F.struct("id", "is_deleted"))
    return json_df.withColumn(
        "document", F.when(F.col("is_deleted"), marker_json).otherwise(full_json)
    )


def compute_document_sizes(documents: DataFrame, mapping: StructType) -> DataFrame:
    """Return each document's `id` and `document_size`, the total text length of non-null values."""
    json_df = to_json_columns(documents, mapping)
    size = values_length(_json_fields(json_df, mapping))
    return json_df.select("id", size.alias("document_size"))


def with_source_bytes(
    documents: DataFrame, mapping: StructType, optional_fields: Sequence[str] = ()
) -> DataFrame:
    """Add `source_bytes`, the size of the document's JSON.

    Nulls are serialized explicitly, except in `optional_fields`, which are omitted when null.
    """
    json_df = to_json_columns(documents.withColumn("_stored", F.struct("*")), mapping)
    fields = _json_fields(json_df, mapping)
    size = json_bytes([field for field in fields if field.name not in optional_fields])
    for field in fields:
        if field.name in optional_fields:
            # Subtract one byte: the standalone field's two braces become one comma in the document.
            size += F.when(F.isnull(field.name), 0).otherwise(json_bytes([field]) - 1)
    return json_df.select("_stored.*", size.alias("source_bytes"))
