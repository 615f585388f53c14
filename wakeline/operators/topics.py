"""Schema-independent operations on raw topic records and consumer offsets."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, VariantType

from wakeline.functions.columns import any_of
from wakeline.functions.json_values import json_type, parse_objects
from wakeline.functions.times import millis_between, shift_timestamp
from wakeline.operators.envelopes import RECORD_ID, envelope_schema
from wakeline.operators.joins import dimension_join
from wakeline.operators.keyed import latest
from wakeline.operators.ordered import (
    as_of_join_backward,
    with_window_measures,
    as_of_join_forward,
    previous,
)

MAX_PUSHED_OFFSETS = 1_024


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the records of several topics, tagging each with its `source_name`."""
    tagged = [
        records.withColumn("source_name", F.lit(name))
        for name, records in topics.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def retention_cutoff(records: DataFrame, retention: timedelta) -> Column:
    """Return the topic's latest broker timestamp minus `retention`."""
    return records.select(shift_timestamp(F.max("broker_ts"), -retention)).scalar()


def compacted(records: DataFrame, tombstone_retention: timedelta) -> DataFrame:
    """Return the latest record per partition and key, dropping expired tombstones."""
    keyed = records.filter(F.isnotnull("record_key"))
    latest_records = latest(keyed, ["partition_id", "record_key"], ["record_offset"])
    within_retention = F.col("broker_ts") >= retention_cutoff(
        records, tombstone_retention
    )
    return latest_records.filter(F.isnotnull("record_value") | within_retention)


def compute_partition_health(sources: DataFrame) -> DataFrame:
    """Compute size, key skew, redeliveries and missing offsets per partition.

    `sources` is the output of `union_topics`.
    """
    partition_cols = ["source_name", "partition_id"]
    value_bytes = F.octet_length("record_value").alias("value_bytes")
    records = sources.groupBy(
        *partition_cols, "record_offset", "record_key", value_bytes
    ).count()
    key_stats = records.groupBy(*partition_cols, "record_key").agg(
        F.count("*").alias("records"),
        F.sum("count").alias("deliveries"),
        F.min("record_offset").alias("first"),
        F.max("record_offset").alias("last"),
        F.count_if(F.isnull("value_bytes")).alias("tombstones"),
        F.sum("value_bytes").alias("value_bytes"),
    )
    record_count = F.sum("records")
    keyed_record_count = F.when(F.isnotnull("record_key"), F.col("records")).otherwise(
        0
    )
    return key_stats.groupBy(*partition_cols).agg(
        record_count.alias("record_count"),
        (F.sum("deliveries") - record_count).alias("redelivered"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") - F.min("first") + 1 - record_count).alias("missing_offsets"),
        F.sum("tombstones").alias("tombstones"),
        F.zeroifnull(F.sum("value_bytes")).alias("value_bytes"),
        F.count("record_key").alias("key_count"),
        F.max(keyed_record_count).alias("top_key_records"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the timestamps of the adjacent records."""
    offsets = records.select(*RECORD_ID, "broker_ts").distinct()
    prev_record = previous(F.struct("record_offset", "broker_ts"))
    offset = F.col("record_offset")
    prev_offset = F.col("below.record_offset")
    return (
        with_window_measures(
            offsets, ["partition_id"], ["record_offset"], below=prev_record
        )
        .filter(offset - prev_offset > 1)
        .select(
            "partition_id",
            (prev_offset + 1).alias("gap_start"),
            (offset - 1).alias("gap_end"),
            (offset - prev_offset - 1).alias("missing"),
            F.col("below.broker_ts").alias("before_ts"),
            F.col("broker_ts").alias("after_ts"),
        )
    )


def profile_row_field_types(sources: DataFrame) -> DataFrame:
    """Profile the fields and JSON types of `after` rows, with counts and first/last seen times.

    `sources` is the output of `union_topics`.
    """
    schema = envelope_schema(StructField("after", MapType(StringType(), VariantType())))
    field_types = F.transform(
        F.map_entries("parsed.payload.after"),
        lambda field: F.struct(
            field["key"].alias("field_name"),
            json_type(field["value"]).alias("json_type"),
        ),
    )
    return (
        parse_objects(sources, "record_value", schema)
        .select(
            "source_name",
            *RECORD_ID,
            "broker_ts",
            F.array_distinct(field_types).alias("shape"),
        )
        .distinct()
        .select("source_name", "broker_ts", F.inline_outer("shape"))
        .filter(F.isnotnull("field_name"))
        .groupBy("source_name", "field_name", "json_type")
        .agg(
            F.count("*").alias("record_count"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )


def get_committed_offsets(commits: DataFrame, group: str) -> DataFrame:
    """Return a consumer group's last committed offset per partition, even if it was a rewind."""
    group_commits = commits.filter(F.col("group_name") == group)
    return group_commits.groupBy("partition_id").agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def filter_unconsumed(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each partition's records at or after its `next_offset`, or all if it has none.

    Up to `MAX_PUSHED_OFFSETS` offsets are pushed down as a filter so the scan skips consumed files.
    Above that limit, a join is used instead.
    """
    start_offsets = offsets.select("partition_id", "next_offset").take(
        MAX_PUSHED_OFFSETS + 1
    )
    if len(start_offsets) <= MAX_PUSHED_OFFSETS:
        return (
            records.filter(_build_offset_filter(sorted(start_offsets)))
            if start_offsets
            else records
        )
    joined = dimension_join(
        records, offsets, ["partition_id"], ["record_offset"], how="left"
    )
    is_unconsumed = F.isnull("next_offset") | (
        F.col("record_offset") >= F.col("next_offset")
    )
    return joined.filter(is_unconsumed).drop("next_offset")


def _build_offset_filter(start_offsets: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate for unconsumed records from sorted (partition, offset) pairs.

    Unlisted partitions are matched by ranges because Parquet cannot skip data using NOT IN.
    """
    partition = F.col("partition_id")
    partition_ids = [pid for pid, _ in start_offsets]
    unconsumed = [
        (partition == pid) & (F.col("record_offset") >= start)
        for pid, start in start_offsets
    ]
    gaps = [
        (low + 1, high - 1) for low, high in pairwise(partition_ids) if high > low + 1
    ]
    out_of_range = [partition < partition_ids[0], partition > partition_ids[-1]]
    return any_of(
        [*unconsumed, *out_of_range, *[partition.between(*gap) for gap in gaps]]
    )


def advance_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each partition's `next_offset` after consuming all records. Offsets never decrease."""
    next_offsets = records.select(
        "partition_id", (F.col("record_offset") + 1).alias("next_offset")
    )
    return (
        next_offsets.unionByName(offsets)
        .groupBy("partition_id")
        .agg(F.max("next_offset").alias("next_offset"))
    )


def compute_consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the offset lag and time lag at each commit.

    `end_offset` is the partition's highest offset at commit time plus one. `time_lag_ms` is the age
    of the first unconsumed record. Broker timestamps need not increase with offsets.
    """
    by_time = records.select(
        "partition_id",
        F.col("broker_ts").alias("commit_ts"),
        (F.col("record_offset") + 1).alias("end_offset"),
    )
    by_offset = records.select(
        "partition_id",
        F.col("record_offset").alias("next_offset"),
        F.struct("record_offset", "broker_ts").alias("waiting"),
    )
    join_keys = ["partition_id"]
    joined = as_of_join_backward(
        commits, by_time, join_keys, "commit_ts", "end_offset", "commit_id"
    )
    joined = as_of_join_forward(
        joined, by_offset, join_keys, "next_offset", "waiting", "commit_id"
    )
    zero = F.lit(0)
    offset_lag = F.greatest(F.col("end_offset") - F.col("next_offset"), zero)
    time_lag = F.when(offset_lag > 0, millis_between("waiting.broker_ts", "commit_ts"))
    return joined.select(
        "commit_id",
        "group_name",
        "partition_id",
        "end_offset",
        offset_lag.alias("offset_lag"),
        F.greatest(time_lag, zero).alias("time_lag_ms"),
    )
