"""JDBC reader for source table snapshots. Requires a JDBC driver on the classpath."""

import uuid
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from wakeline.sources.captured import CapturedTable


def read_source_table(
    spark: SparkSession,
    url: str,
    table: CapturedTable,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table partitioned by primary key range. String keys must be random UUIDs.

    Timestamps without a time zone are read as TIMESTAMP_NTZ, so that the session time zone does
    not shift them.
    """
    name = f"{table.namespace}.{table.name}"
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    if table.row[table.key].dataType == StringType():
        predicates = build_uuid_range_predicates(table.key, num_partitions)
        return spark.read.jdbc(url, name, predicates=predicates, properties=props)
    bounds_query = (
        f"(SELECT min({table.key}) AS low, max({table.key}) AS high FROM {name}) extent"
    )
    lo, hi = spark.read.jdbc(url, bounds_query, properties=props).first()
    return spark.read.jdbc(
        url, name, table.key, lo or 0, hi or 0, num_partitions, properties=props
    )


def build_uuid_range_predicates(key: str, count: int) -> list[str]:
    """Build SQL predicates that split the UUID key space into `count` equal ranges."""
    lower_bounds = [uuid.UUID(int=(i << 128) // count) for i in range(count)]
    predicates = [
        f"{key} >= '{lo}' AND {key} < '{hi}'" for lo, hi in pairwise(lower_bounds)
    ]
    return [*predicates, f"{key} >= '{lower_bounds[-1]}'"]
