"""Filter a server's transaction log to the captured tables and compact it to their latest state."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.envelopes import ROW_OPS
from wakeline.operators.joins import dimension_join
from wakeline.operators.keyed import latest


@dataclass(frozen=True)
class IncludeLists:
    """The PostgreSQL schemas and MySQL databases to capture. Names must match exactly."""

    schemas: Sequence[str] = ()
    databases: Sequence[str] = ()


def capture(entries: DataFrame, include: IncludeLists) -> DataFrame:
    """Filter entries to the included tables and add `topic`: `<server>.<namespace>.<table>`."""
    connector, schema, database = map(
        F.col, ("connector", "source_schema", "source_db")
    )
    namespace = F.when(
        (connector == "postgresql") & schema.isin(*include.schemas), schema
    ).when((connector == "mysql") & database.isin(*include.databases), database)
    # Redundant with the `namespace` check, but allows predicate pushdown to the file scan.
    is_included = schema.isin(*include.schemas) | database.isin(*include.databases)
    return entries.filter(
        is_included & namespace.isNotNull() & F.isnotnull("source_table")
    ).withColumn("topic", F.concat_ws(".", "server_name", namespace, "source_table"))


def filter_table_changes(captured: DataFrame) -> DataFrame:
    """Return the entries that modify a table: keyed row changes, and truncates with a null key."""
    is_truncate = F.col("op") == "t"
    return captured.filter(
        is_truncate | (F.col("op").isin(*ROW_OPS) & F.isnotnull("row_key"))
    ).select(
        "topic",
        F.when(~is_truncate, F.col("row_key")).alias("row_key"),
        "log_pos",
        "op",
        F.col("after_json").alias("row_json"),
    )


def surviving_writes(writes: DataFrame) -> DataFrame:
    """Return each table's latest truncate, and each row's latest write unless truncated since."""
    truncates = writes.filter(F.col("op") == "t")
    latest_truncates = truncates.groupBy("topic").agg(
        F.max("log_pos").alias("emptied_at")
    )
    latest_writes = latest(writes, ["topic", "row_key"], ["log_pos"])
    return (
        dimension_join(
            latest_writes,
            latest_truncates,
            ["topic"],
            spread_by=["row_key"],
            how="left",
        )
        .filter(F.isnull("emptied_at") | (F.col("log_pos") >= F.col("emptied_at")))
        .drop("emptied_at")
    )
