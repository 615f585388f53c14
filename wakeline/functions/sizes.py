"""Document size metrics: total length of field values and serialized JSON size in bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from wakeline.functions.columns import ColumnOrName, as_column
from wakeline.functions.json_values import to_json_with_nulls


def number_text(number: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip string, such as `21.0`, `5.0E-4` or `1.25E7`.

    Before Java 19, casting some large and small numbers produces extra digits: 2.0E23 becomes
    1.9999999999999998E23. For such numbers, 15 and then 16 significant digits are tried first.
    """
    number = as_column(number)
    default_text = number.cast("string")

    def format_if_lossless(decimals: int) -> Column:
        text = F.format_string(f"%.{decimals}E", number)
        normalized = F.regexp_replace(text, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
        return F.when(text.cast("double") == number, normalized)

    scientific = F.coalesce(
        format_if_lossless(14),
        format_if_lossless(15),
        format_if_lossless(16),
        default_text,
    )
    return F.when(default_text.contains("E"), scientific).otherwise(default_text)


def utf16_length(text: ColumnOrName) -> Column:
    """Return the string length in UTF-16 code units. Surrogate pairs (most emoji) count as two."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("bigint")


def values_length(fields: list[StructField]) -> Column:
    """Return the total UTF-16 length of the columns' non-null values, formatted as strings."""
    string_values = [
        (
            number_text(field.name)
            if _is_double(field)
            else F.col(field.name).cast("string")
        )
        for field in fields
    ]
    return utf16_length(F.concat_ws("", *string_values))


def json_bytes(fields: list[StructField]) -> Column:
    """Return the UTF-8 byte size of the columns as a compact JSON object, including null fields."""
    size = F.octet_length(
        to_json_with_nulls(F.struct(*[field.name for field in fields]))
    ).cast("bigint")
    for field in filter(_is_double, fields):
        extra_bytes = F.length(F.col(field.name).cast("string")) - F.length(
            number_text(field.name)
        )
        size = size - F.coalesce(extra_bytes, F.lit(0))
    return size


def _is_double(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType)
