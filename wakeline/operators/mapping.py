"""Coerce JSON documents from other writers to the field types declared in an index mapping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from wakeline.functions.json_values import is_json_integer, json_type, parse_objects
from wakeline.functions.times import from_epoch_millis
from wakeline.operators.documents import json_name

_PLAIN_INTEGER = r"^-?\d+\z"
_PLAIN_DECIMAL = r"^-?\d+(\.\d+)?\z"
# ISO 8601 capture groups: date, hour and minute, seconds, UTC offset.
_ISO_8601 = (
    r"^(\d{4}-\d\d-\d\d)(?:T(\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def _as_text(sent: Column, kind: Column) -> Column:
    return F.when(kind == "string", sent.cast("string"))


def _as_boolean(sent: Column, kind: Column) -> Column:
    return F.when(kind == "boolean", sent.try_cast("boolean"))


def _as_long(sent: Column, kind: Column) -> Column:
    is_integer = is_json_integer(sent) | _as_text(sent, kind).rlike(_PLAIN_INTEGER)
    return F.when(is_integer, sent.try_cast("bigint"))


def _as_double(sent: Column, kind: Column) -> Column:
    is_numeric = (kind == "number") | _as_text(sent, kind).rlike(_PLAIN_DECIMAL)
    return F.when(is_numeric, sent.try_cast("double"))


def _as_timestamp(sent: Column, kind: Column) -> Column:
    text = _as_text(sent, kind)

    def extract(group: int, default: str = "") -> Column:
        matched = F.regexp_extract(text, _ISO_8601, group)
        return F.when(matched == "", default).otherwise(matched)

    normalized = F.concat(
        extract(1), F.lit("T"), extract(2, "00:00"), extract(3, ":00"), extract(4, "Z")
    )
    from_millis = from_epoch_millis(sent.try_cast("bigint"))
    return F.when(is_json_integer(sent), from_millis).when(
        text.rlike(_ISO_8601), normalized.try_cast("timestamp")
    )


# Each converter returns null for a value that cannot be coerced to its type.
_CONVERTERS = {
    StringType(): _as_text,
    BooleanType(): _as_boolean,
    LongType(): _as_long,
    DoubleType(): _as_double,
    TimestampType(): _as_timestamp,
}


def parse_json_fields(df: DataFrame, json_col: str, fields: StructType) -> DataFrame:
    """Parse the JSON object in `json_col` into one typed column per field, plus validation columns.

    Numbers may be plain decimal strings. Timestamps are epoch milliseconds or ISO 8601 dates or
    date-times, in UTC unless an offset is given. Null is valid for every field.

    The validation columns are `is_object`, `bad_field` (the alphabetically first field that fails
    conversion) and `named` (the fields that are present, even if null).
    """
    unsupported = [field.name for field in fields if field.dataType not in _CONVERTERS]
    if unsupported:
        raise ValueError(f"No JSON conversion for the type of {', '.join(unsupported)}")
    schema = StructType(
        [StructField(json_name(field), VariantType()) for field in fields]
    )
    variants = {field.name: F.col("parsed")[json_name(field)] for field in fields}
    json_types = {name: F.col(f"_{name}_kind") for name in variants}
    values = {
        name: _CONVERTERS[fields[name].dataType](variants[name], json_types[name])
        for name in variants
    }
    present_fields = [
        F.when(F.array_contains("_present", json_name(field)), field.name)
        for field in fields
    ]
    # Sharing a projection with `array_compact` keeps the conversions out of whole-stage code
    # generation, which would combine them into one method too large for the JVM to compile.
    converted = (
        parse_objects(df, json_col, schema)
        .withColumns(
            {f"_{name}_kind": json_type(value) for name, value in variants.items()}
        )
        .withColumn("_present", F.json_object_keys(json_col))
        .withColumns({**values, "named": F.array_compact(F.array(*present_fields))})
    )
    invalid_fields = [
        F.when(
            F.isnull(field.name) & (json_types[field.name] != "null"), json_name(field)
        )
        for field in sorted(fields, key=json_name)
    ]
    return converted.select(
        *df.columns,
        *fields.names,
        F.isnotnull("parsed").alias("is_object"),
        F.coalesce(*invalid_fields).alias("bad_field"),
        "named",
    )


def validate_patches(patches: DataFrame, mapping: StructType) -> DataFrame:
    """Validate patches (`doc_id`, `patch_json`) against a mapping and convert their fields.

    `status` is `missing_id`, `malformed`, `bad_field` or `ok`. Only `ok` patches have values,
    because patches are applied atomically. Fields outside the mapping are ignored.
    """
    fields = StructType([StructField("is_deleted", BooleanType()), *mapping])
    status = (
        F.when(F.isnull("doc_id"), "missing_id")
        .when(~F.col("is_object"), "malformed")
        .when(F.isnotnull("bad_field"), "bad_field")
        .otherwise("ok")
    )
    validated = parse_json_fields(patches, "patch_json", fields).withColumn(
        "status", status
    )
    return validated.select(
        *patches.columns,
        "status",
        F.when(F.col("status") == "bad_field", F.col("bad_field")).alias("bad_field"),
        *[
            F.when(F.col("status") == "ok", F.col(name)).alias(name)
            for name in fields.names
        ],
        "named",
    )
