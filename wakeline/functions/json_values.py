"""Strict JSON parsing against a declared schema, and JSON type detection for parsed values."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from wakeline.functions.columns import ColumnOrName, map_lookup

_SENTINEL_KEY = f"m{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Maps Spark variant type names to JSON types. Unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def to_json_with_nulls(struct_column: Column) -> Column:
    """Serialize a struct to JSON, keeping null fields so that they overwrite existing values."""
    return F.to_json(struct_column, {"ignoreNullFields": "false"})


def parse_objects(df: DataFrame, text: ColumnOrName, schema: StructType) -> DataFrame:
    """Parse one JSON object per row and add the columns `parsed` and `misfit`.

    `parsed` is null unless the text is exactly one valid JSON object. On a type mismatch, the
    affected field is null in `parsed`, and `misfit` holds all fields as strings. Rows that match
    the schema have a null `misfit` and are parsed once. Only the remaining rows are parsed again,
    to distinguish type mismatches from malformed JSON.
    """

    def build_parse_result(framed: Column) -> Column:
        matches_schema = _is_fully_parsed(framed)
        is_object = matches_schema | F.exists(
            F.array(_parse_with_sentinel(text, StructType())), _is_fully_parsed
        )
        return F.struct(
            F.when(
                is_object, F.get(framed[_SENTINEL_KEY], 0).dropFields(_SENTINEL_KEY)
            ).alias("parsed"),
            F.when(~matches_schema, F.from_json(text, _to_string_schema(schema))).alias(
                "misfit"
            ),
        )

    # Catalyst inlines a projected expression into every filter on its fields, but never pushes such
    # a filter below a generator. Exploding a one-element array forces a single evaluation.
    return df.select(
        "*",
        F.inline(
            F.transform(F.array(_parse_with_sentinel(text, schema)), build_parse_result)
        ),
    )


def _parse_with_sentinel(text: ColumnOrName, schema: StructType) -> Column:
    """Parse the text inside a wrapper to detect trailing content, which `from_json` ignores.

    The text is the first element of an array that must end with a sentinel object. The input can
    close the array early, but cannot forge the sentinel or reopen the array without knowing
    `_SENTINEL_KEY`.
    """
    element_schema = StructType([*schema, StructField(_SENTINEL_KEY, BooleanType())])
    wrapper_schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(element_schema))
        .add("error", StringType())
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    return F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)


def _is_fully_parsed(framed: Column) -> Column:
    values = framed[_SENTINEL_KEY]
    return (
        framed["error"].isNull()
        & F.get(values, 0).isNotNull()
        & F.get(values, 1)[_SENTINEL_KEY].isNotNull()
    )


def _to_string_schema(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return StringType()
    return StructType(
        [
            StructField(field.name, _to_string_schema(field.dataType))
            for field in data_type
        ]
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    return F.coalesce(map_lookup(spark_type, _JSON_TYPES), F.lit("number"))


def is_json_integer(value: ColumnOrName) -> Column:
    """Check whether a variant is a JSON integer. Integers beyond 64 bits are parsed as decimals."""
    return F.schema_of_variant(value).rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$")
