"""Convert between raw topic records and typed change records.

A change record has the columns:

    partition_id, record_offset, broker_ts   where and when the broker stored it
    op                                       `c` create, `u` update, `r` snapshot read, `d` delete
    id                                       the row's key
    row                                      the row after the change, or before it for a delete
    before                                   the row before the change, if the database sent it
    source_table, log_pos, commit_ms         where and when the database committed it
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wakeline.functions.columns import ColumnOrName, any_of, map_lookup
from wakeline.functions.json_values import to_json_with_nulls, parse_objects
from wakeline.functions.times import from_epoch_millis
from wakeline.operators.keyed import earliest
from wakeline.sources.captured import CapturedTable

# Maps envelope operation codes to their names.
OPERATION_NAMES = {
    "c": "create",
    "u": "update",
    "d": "delete",
    "r": "read (applies to only snapshots)",
    "t": "truncate",
    "m": "message",
}
ROW_OPS = ("c", "u", "d", "r")

RECORD_ID = ("partition_id", "record_offset")
# Sort orders for a key's changes. `LOG_ORDER` stays correct when a connector replays old changes.
TOPIC_ORDER = ("record_offset", "partition_id")
LOG_ORDER = ("log_pos", *TOPIC_ORDER)

CHANGE_COLUMNS = (
    *RECORD_ID,
    "broker_ts",
    "op",
    "id",
    "row",
    "before",
    "source_table",
    "log_pos",
    "commit_ms",
)
REJECT_SCHEMA = (
    "partition_id bigint, record_offset bigint, reason string, record_key string,"
    " record_value string, broker_ts timestamp"
)


class RejectedRecordError(ValueError):
    """Raised in strict mode when a record is neither a tombstone nor a valid change."""


def operation_name(op: ColumnOrName) -> Column:
    """Return the name of an operation code, or null if the code is unknown."""
    return map_lookup(op, OPERATION_NAMES)


def is_delete() -> Column:
    """Return whether a change record is a delete."""
    return F.col("op") == "d"


def has_commit_metadata() -> Column:
    """Return whether a change record has both a log position and a commit time."""
    return F.isnotnull("log_pos") & F.isnotnull("commit_ms")


def write_action() -> Column:
    """Return the index action for a change record: `delete` or `upsert`."""
    return F.when(is_delete(), "delete").otherwise("upsert").alias("write_action")


def row_image(payload: Column) -> Column:
    """Return a payload's row image: `before` for a delete, `after` otherwise."""
    return F.when(payload["op"] == "d", payload["before"]).otherwise(payload["after"])


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Drop tombstones, the null-valued records that follow deletes to enable topic compaction."""
    return records.filter(F.col("record_value").isNotNull())


def envelope_schema(*payload_fields: StructField) -> StructType:
    """Return an envelope schema that reads only the given payload fields."""
    return StructType().add("payload", StructType(list(payload_fields)))


def _change_schema(row_schema: StructType, log_position_field: str) -> StructType:
    source = (
        StructType()
        .add("table", StringType())
        .add("ts_ms", LongType())
        .add(log_position_field, LongType())
    )
    return envelope_schema(
        StructField("op", StringType()),
        StructField("before", row_schema),
        StructField("after", row_schema),
        StructField("source", source),
    )


def decode(
    records: DataFrame, table: CapturedTable, *extra_cols: ColumnOrName
) -> DataFrame:
    """Decode all non-tombstone records in a batch or streaming DataFrame, without a shuffle.

    The result has the change record columns, `extra_cols`, and a `reason`, which is null for a
    valid change. Rejected records also retain their raw `record_key` and `record_value`. Split the
    result with `filter_valid_changes` and `rejects`.
    """
    payload = F.col("parsed.payload")
    row = row_image(payload)
    schema = _change_schema(table.row, table.log_position)
    decoded = parse_objects(
        drop_tombstones(records), "record_value", schema
    ).withColumns(
        {
            "op": payload["op"],
            "id": row[table.key],
            "row": row,
            "before": payload["before"],
            "source_table": payload["source"]["table"],
            "log_pos": payload["source"][table.log_position],
            "commit_ms": F.unix_millis(from_epoch_millis(payload["source"]["ts_ms"])),
        }
    )
    is_reject = F.col("reason").isNotNull()
    reason = reject_reason(F.isnotnull("misfit") & _has_mistyped_field(table))
    return decoded.withColumn("reason", reason).select(
        *CHANGE_COLUMNS,
        *extra_cols,
        "reason",
        *[
            F.when(is_reject, F.col(raw)).alias(raw)
            for raw in ("record_key", "record_value")
        ],
    )


def reject_reason(has_mistyped_field: Column) -> Column:
    """Return the rejection reason for a `parsed` envelope with `op` and `id`, or null if valid."""
    op = F.col("op")
    return (
        F.when(F.isnull("parsed"), "malformed")
        .when(F.isnull("parsed.payload"), "missing_payload")
        .when(op.isNull() | ~op.isin(*OPERATION_NAMES), "unknown_op")
        .when(~op.isin(*ROW_OPS), "unsupported_op")
        .when(has_mistyped_field, "malformed")
        .when(F.isnull("id"), "missing_key")
    )


def _has_mistyped_field(table: CapturedTable) -> Column:
    """Return whether any row field is non-null as a string but null in its declared type."""
    raw_row = row_image(F.col("misfit.payload"))
    return any_of(
        F.col("row")[field.name].isNull() & raw_row[field.name].isNotNull()
        for field in table.row
        if field.dataType != StringType()
    )


def filter_valid_changes(decoded: DataFrame) -> DataFrame:
    """Return the valid changes among decoded records. Redelivered records are not deduplicated."""
    return decoded.filter(F.isnull("reason")).drop(
        "reason", "record_key", "record_value"
    )


def rejects(decoded: DataFrame) -> DataFrame:
    """Return the distinct rejected records, each with its raw text and rejection reason."""
    return (
        decoded.filter(F.isnotnull("reason"))
        .select(*RECORD_ID, "reason", "record_key", "record_value", "broker_ts")
        .distinct()
    )


def fail_on_rejects(rejected: DataFrame) -> None:
    """Enforce strict mode by raising `RejectedRecordError` if any record was rejected."""
    example = rejected.select(*RECORD_ID, "reason").first()
    if example:
        raise RejectedRecordError(
            f"Offset {example.record_offset} of partition {example.partition_id}: {example.reason}"
        )


def decode_changes(records: DataFrame, table: CapturedTable) -> DataFrame:
    """Decode a topic's valid change records, for jobs that do not quarantine rejects."""
    return filter_valid_changes(decode(records, table))


def deduplicate_changes(
    changes: DataFrame, carry: Sequence[str] = ("op", "row")
) -> DataFrame:
    """Deduplicate changes by id and log position, keeping the first delivery.

    Changes without a log position or a commit time cannot be ordered and are dropped. Only the
    key, position and timestamp columns and those in `carry` are shuffled and returned.
    """
    committed = changes.filter(has_commit_metadata())
    projected = committed.select(
        *RECORD_ID, "broker_ts", "id", "log_pos", "commit_ms", *carry
    )
    return earliest(projected, ["id", "log_pos"], TOPIC_ORDER)


def union_with_snapshot(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Union change records with the preceding snapshot records, using the columns of `changes`."""
    return changes.union(snapshot.select(*changes.columns))


def build_snapshot_changes(source_df: DataFrame, table: CapturedTable) -> DataFrame:
    """Convert each row of a source table to a snapshot read (`r`) change record.

    The records have no offset and no log position, so they precede all changes in either order.
    """
    null_bigint = F.lit(None).cast("bigint")
    return source_df.select(
        null_bigint.alias("partition_id"),
        null_bigint.alias("record_offset"),
        F.lit(None).cast("timestamp").alias("broker_ts"),
        F.lit("r").alias("op"),
        F.col(table.key).alias("id"),
        F.struct(*table.row.names).alias("row"),
        F.lit(None).cast(table.row).alias("before"),
        F.lit(table.name).alias("source_table"),
        null_bigint.alias("log_pos"),
        null_bigint.alias("commit_ms"),
    )


def encode(changes: DataFrame, table: CapturedTable) -> DataFrame:
    """Serialize change records to `record_key` and `record_value` for publishing."""
    source = F.struct(
        F.lit(table.namespace).alias("schema"),
        F.col("source_table").alias("table"),
        F.col("commit_ms").alias("ts_ms"),
        F.col("log_pos").alias(table.log_position),
    )
    after = F.when(~is_delete(), F.col("row"))

    def to_envelope(*fields: ColumnOrName) -> Column:
        return to_json_with_nulls(F.struct(F.struct(*fields).alias("payload")))

    return changes.select(
        to_envelope(F.col("id").alias(table.key)).alias("record_key"),
        to_envelope("before", after.alias("after"), source.alias("source"), "op").alias(
            "record_value"
        ),
    )


def parse_encoded_payload(table: CapturedTable) -> Column:
    """Parse the payload of a record written by `encode`. Unlike `decode`, this preserves NaN."""
    return F.from_json("record_value", _change_schema(table.row, table.log_position))[
        "payload"
    ]


def recover_unwrapped(rejected: DataFrame, table: CapturedTable) -> DataFrame:
    """Recover change records from rejects that contain a bare payload with no envelope."""
    candidates = rejected.filter(F.col("reason") == "missing_payload")
    raw_payload = F.from_json("record_value", "payload string")["payload"]
    wrapped = F.concat(F.lit('{"payload":'), "record_value", F.lit("}"))
    repaired = candidates.filter(raw_payload.isNull()).withColumn(
        "record_value", wrapped
    )
    return decode_changes(repaired, table)


def with_operation(records: DataFrame) -> DataFrame:
    """Label raw records with an `operation` name, `tombstone` or `unknown`. Skips row validation."""
    schema = envelope_schema(StructField("op", StringType()))
    operation = F.when(F.isnull("record_value"), "tombstone").otherwise(
        F.coalesce(operation_name("parsed.payload.op"), F.lit("unknown"))
    )
    parsed = parse_objects(records, "record_value", schema)
    return parsed.select(*records.columns, operation.alias("operation"))
