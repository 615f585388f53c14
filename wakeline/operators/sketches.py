"""Approximate statistics for a topic's keys, using sketches of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import utc_date

# 2^14 registers: about 8 kB per sketch and a standard error below 1%.
_HLL_LOG_SIZE = 14
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def build_daily_key_sketches(records: DataFrame) -> DataFrame:
    """Count keyed rows and build a HyperLogLog `sketch` of their keys per UTC `broker_date`."""
    return (
        records.filter(F.isnotnull("record_key"))
        .groupBy(utc_date("broker_ts").alias("broker_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("record_key"), _HLL_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate key cardinality per date, and overall (period `all`) from the merged sketches."""
    overall = sketches.select(
        F.lit("all").alias("period"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    daily = sketches.select(F.col("broker_date").cast("string"), "row_count", "sketch")
    return overall.union(daily).select(
        "period", "row_count", F.hll_sketch_estimate("sketch").alias("approx_keys")
    )


def find_hot_keys(records: DataFrame, share: float, error: float) -> DataFrame:
    """Find keys with at least `share` of the keyed rows, using a single-pass frequent-items sketch.

    No key below `share - error` is reported, and the absolute error of `approx_rows` is less than
    `error * total_rows`.
    """
    if not 0 < error < share:
        raise ValueError("The error must lie between 0 and the share")
    # The sketch's error is at most 3.5 / max_tracked, so this stays within half the allowed error.
    max_tracked = F.lit(math.ceil(8 / error))
    top_k = F.lit(math.ceil(1 / (share - error / 2)) + 1)
    partial_sketches = (
        records.filter(F.isnotnull("record_key"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", "record_key", max_tracked).alias(
                "sketch"
            ),
        )
    )
    # Without a grouping key, a task with no sketch would emit a state that cannot be merged.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
    )
    top_keys = F.call_function("approx_top_k_estimate", "sketch", top_k)
    return merged.select(
        F.inline(top_keys).alias("record_key", "approx_rows"), "total_rows"
    ).filter(F.col("approx_rows") >= (share - error / 2) * F.col("total_rows"))
