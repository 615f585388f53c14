"""Builders for hand-written test input. All data is synthetic."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.sources.tables import TOPIC_RECORD_SCHEMA

# 2024-01-01T00:00:00.123999Z
ROW_MICROS = 1704067200123999
MIDNIGHT = datetime(2024, 1, 1)


def at(seconds: float) -> datetime:
    """Return `MIDNIGHT` plus `seconds` as a naive UTC datetime for comparison with results."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, treating naive datetimes as UTC."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, spark_schema)


def envelope(
    op, id, description=None, value=None, timestamp=ROW_MICROS, lsn=None, commit=0
) -> str:
    """Build the JSON envelope for a product change committed `commit` seconds after midnight."""
    row = {"id": id, "description": description, "value": value, "timestamp": timestamp}
    commit_ms = int(at(commit).replace(tzinfo=timezone.utc).timestamp() * 1000)
    payload = {
        "before": {"id": id} if op == "d" else None,
        "after": None if op == "d" else row,
        "source": {"table": "products", "lsn": lsn, "ts_ms": commit_ms},
        "op": op,
    }
    return json.dumps({"payload": payload})


def make_topic_rows(values: list[str | None], first_offset: int = 0) -> list[tuple]:
    """Build records for a single partition with consecutive offsets, one second apart."""
    offset_values = enumerate(values, first_offset)
    return [
        (0, offset, "topic", None, value, at(offset)) for offset, value in offset_values
    ]


def topic(
    spark: SparkSession, values: list[str | None], first_offset: int = 0
) -> DataFrame:
    """Return the records from `make_topic_rows` as a DataFrame."""
    return make_df(spark, make_topic_rows(values, first_offset), TOPIC_RECORD_SCHEMA)


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its Parquet scans."""

    def count_rows(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_rows(node.plan())
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        children = node.children()
        return sum(count_rows(children.apply(i)) for i in range(children.size()))

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan())
