"""Encode and decode change envelopes for tables without a declared row schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.json_values import (
    is_json_integer,
    to_json_with_nulls,
    json_type,
    parse_objects,
)
from wakeline.operators import envelopes

_KEYED_ROW_SCHEMA = "struct<id: variant>"


def encode_entries(captured: DataFrame) -> DataFrame:
    """Encode log entries as raw topic records in one partition, using log positions as offsets.

    A row image that is not a JSON object is encoded as a string, which preserves it without
    corrupting the envelope.
    """
    entries = captured
    schema = StructType.fromDDL(_KEYED_ROW_SCHEMA)
    for side in ("before", "after"):
        parsed = parse_objects(entries, f"{side}_json", schema)
        entries = parsed.withColumnRenamed("parsed", side).drop("misfit")

    def encode_image(side: str) -> Column:
        text = F.col(f"{side}_json")
        quoted = F.coalesce(F.to_json(text.cast("variant")), F.lit("null"))
        return F.when(F.isnotnull(side), text).otherwise(quoted)

    commit_ms = F.unix_millis("commit_ts").alias("ts_ms")
    source = F.struct(
        "connector",
        *[F.col(f"source_{part}").alias(part) for part in ("db", "schema", "table")],
        commit_ms,
        F.col("tx_id").alias("txId"),
        F.col("log_pos").alias("lsn"),
    )
    # Strip the opening brace so that these fields can be appended after the two row images.
    metadata = F.substr(
        to_json_with_nulls(F.struct(source.alias("source"), "op", commit_ms)), F.lit(2)
    )
    template = '{"payload":{"before":%s,"after":%s,%s}'
    row = envelopes.row_image(F.struct("op", "before", "after"))
    key = F.when(
        row["id"].isNotNull(), to_json_with_nulls(F.struct(row.alias("payload")))
    )
    return entries.select(
        F.lit(0).cast("bigint").alias("partition_id"),
        F.col("log_pos").alias("record_offset"),
        "topic",
        key.alias("record_key"),
        F.format_string(
            template, encode_image("before"), encode_image("after"), metadata
        ).alias("record_value"),
        F.col("commit_ts").alias("broker_ts"),
    )


def decode_documents(records: DataFrame) -> DataFrame:
    """Add each record's `op`, its row's `id` as a string, and the row as a JSON `document`.

    `reason` is null for a valid change, whose row is an object with an integer or string id.
    Tombstones are dropped.
    """
    schema = StructType.fromDDL(
        f"payload struct<op: string, before: {_KEYED_ROW_SCHEMA}, after: {_KEYED_ROW_SCHEMA}>"
    )
    key = envelopes.row_image(F.col("parsed.payload"))["id"]
    key_text = F.when(
        is_json_integer(key) | (json_type(key) == "string"), key.cast("string")
    )
    row = F.from_json("record_value", "payload struct<after: string>")["payload"][
        "after"
    ]
    decoded = parse_objects(
        envelopes.drop_tombstones(records), "record_value", schema
    ).withColumns({"op": F.col("parsed.payload.op"), "id": key_text, "row": row})
    return decoded.select(
        *records.columns,
        "op",
        "id",
        F.when(~envelopes.is_delete(), _mark_not_deleted(F.col("row"))).alias(
            "document"
        ),
        envelopes.reject_reason(has_mistyped_field=F.lit(False)).alias("reason"),
    )


def _mark_not_deleted(row: Column) -> Column:
    """Set `is_deleted` to false. The JSON is reserialized only if it already has that field."""
    fields = F.from_json(row, "map<string, variant>")
    without_flag = F.to_json(F.map_filter(fields, lambda name, _: name != "is_deleted"))
    has_flag = F.array_contains(F.json_object_keys(row), "is_deleted")
    return F.regexp_replace(
        F.when(has_flag, without_flag).otherwise(row), r"\}\z", ',"is_deleted":false}'
    )
