"""Index entries: documents with version metadata that lets writes merge in any order.

Conflicts are resolved per field by last-write-wins. An upsert sets the fields it provides and
preserves the rest. A delete sets all fields to null and is retained as a delete marker, so a
late-arriving older write cannot restore the document.

In addition to the document columns, an entry has:

    _version          the version of its latest upsert or delete
    _written_at       when that write was sent
    _field_versions   per field, the version that set it; null if that is `_version`

A version is an array of numbers, such as [offset, partition]. Spark compares arrays element by
element, with nulls and shorter arrays first, so the empty array means "never set".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wakeline.functions.columns import ColumnOrName
from wakeline.operators.documents import build_documents
from wakeline.operators.envelopes import TOPIC_ORDER
from wakeline.sources.captured import CapturedTable

VERSION_TYPE = ArrayType(LongType())
METADATA_COLUMNS = ("_version", "_written_at", "_field_versions")


def entry_schema(mapping: StructType) -> StructType:
    """Return the storage schema for an index with this mapping."""
    field_versions = StructType(
        [StructField(name, VERSION_TYPE) for name in mapping.names]
    )
    return StructType(
        [
            StructField("id", StringType()),
            StructField("is_deleted", BooleanType()),
            *[StructField(field.name, field.dataType) for field in mapping],
            StructField("_version", VERSION_TYPE),
            StructField("_written_at", TimestampType()),
            StructField("_field_versions", field_versions),
        ]
    )


def min_version() -> Column:
    """Return the version that sorts before all others."""
    return F.array().cast(VERSION_TYPE)


def next_version(version: ColumnOrName) -> Column:
    """Return a version that sorts after `version` but before that of any later change."""
    return F.concat(version, F.array(F.lit(None).cast("bigint")))


def build_versioned_documents(
    changes: DataFrame, table: CapturedTable, order: Sequence[str] = TOPIC_ORDER
) -> DataFrame:
    """Build documents from change records, deriving `_version` from the `order` columns."""
    version = F.array(*order).alias("_version")
    return build_documents(
        changes, table, version, F.col("broker_ts").alias("_written_at")
    )


def build_initial_entries(documents: DataFrame, mapping: StructType) -> DataFrame:
    """Build entries that precede every change, without a shuffle. Document ids must be unique."""
    is_deleted = F.col("is_deleted").eqNullSafe(True)
    return _entries(
        documents.withColumns(
            {
                "_version": next_version(min_version()),
                "_written_at": F.lit(None).cast("timestamp"),
            }
        ),
        values={name: F.when(~is_deleted, F.col(name)) for name in mapping.names},
        versions={},
    )


def build_upsert_entries(
    documents: DataFrame, mapping: StructType, preserved_fields: Sequence[str] = ()
) -> DataFrame:
    """Reduce versioned documents, which all provide the same fields, to one entry per id.

    Mapped fields missing from the input are unaffected by upserts. Deletes clear them unless they
    are in `preserved_fields`.
    """
    provided = [name for name in mapping.names if name in documents.columns]
    latest = documents.groupBy("id").agg(
        F.max(F.struct("_version", "is_deleted", "_written_at", *provided)).alias(
            "_newest"
        ),
        F.max(F.when(F.col("is_deleted"), F.col("_version"))).alias("_last_delete"),
    )
    delete_version = F.coalesce("_last_delete", min_version())
    missing = [name for name in mapping.names if name not in provided]
    return _entries(
        latest.select("id", "_newest.*", "_last_delete"),
        values=_cast_mapped_fields(mapping, provided),
        versions={
            name: min_version() if name in preserved_fields else delete_version
            for name in missing
        },
    )


def build_patch_entries(patches: DataFrame, mapping: StructType) -> DataFrame:
    """Build one entry per versioned patch, setting the fields listed in its `named` array.

    A patch whose `is_deleted` is true is a delete; any other patch is an upsert.
    """
    is_deleted = F.col("is_deleted")
    is_set = {
        name: is_deleted | F.array_contains("named", name) for name in mapping.names
    }
    return _entries(
        patches.withColumn("is_deleted", is_deleted.eqNullSafe(True)),
        values={
            name: F.when(is_set[name] & ~is_deleted, F.col(name))
            for name in mapping.names
        },
        versions={
            name: F.when(is_set[name], F.col("_version")).otherwise(min_version())
            for name in mapping.names
        },
    )


def build_edit_entries(edits: DataFrame, mapping: StructType) -> DataFrame:
    """Build one entry per edit (`id`, `_version`, some fields). Edits never create a document."""
    provided = edits.columns
    placeholders = edits.withColumnRenamed("_version", "_edit").withColumns(
        {
            "is_deleted": F.lit(True),
            "_version": min_version(),
            "_written_at": F.lit(None).cast("timestamp"),
        }
    )
    versions = {
        name: F.col("_edit") if name in provided else min_version()
        for name in mapping.names
    }
    return _entries(placeholders, _cast_mapped_fields(mapping, provided), versions)


def merge_entries(entries: DataFrame, mapping: StructType) -> DataFrame:
    """Merge entries into one per id. Input order and duplicates do not affect the result."""

    def get_latest_value(name: str) -> Column:
        version = F.coalesce(F.col("_field_versions")[name], "_version")
        return F.max(
            F.struct(version.alias("version"), F.col(name).alias("value"))
        ).alias(name)

    merged = entries.groupBy("id").agg(
        F.max(F.struct("_version", "is_deleted", "_written_at")).alias("_newest"),
        *map(get_latest_value, mapping.names),
    )
    return _entries(
        merged.select("id", "_newest.*", *mapping.names),
        values={name: F.col(name)["value"] for name in mapping.names},
        versions={name: F.col(name)["version"] for name in mapping.names},
    )


def _cast_mapped_fields(
    mapping: StructType, provided: Sequence[str]
) -> dict[str, Column]:
    """Cast each mapped field to its declared type, using null for fields not in `provided`."""
    return {
        field.name: (F.col(field.name) if field.name in provided else F.lit(None)).cast(
            field.dataType
        )
        for field in mapping
    }


def _entries(
    df: DataFrame, values: dict[str, Column], versions: dict[str, Column]
) -> DataFrame:
    """Project rows to the entry schema. Fields not in `versions` inherit the row's `_version`."""
    overrides = dict.fromkeys(values, F.lit(None).cast(VERSION_TYPE))
    overrides |= {
        name: F.nullif(version, F.col("_version")) for name, version in versions.items()
    }
    field_versions = [version.alias(name) for name, version in overrides.items()]
    return df.select(
        "id",
        "is_deleted",
        *[value.alias(name) for name, value in values.items()],
        "_version",
        "_written_at",
        F.struct(*field_versions).alias("_field_versions"),
    )
