"""Measure change latency from the database commit to the broker."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import floor_div
from wakeline.functions.times import MILLISECOND, period_start
from wakeline.operators.envelopes import RECORD_ID
from wakeline.operators.joins import dimension_join
from wakeline.operators.ordered import earlier_max, with_window_measures
from wakeline.session import checkpoint_dataframe

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def _latency_ms() -> Column:
    return (F.unix_millis("broker_ts") - F.col("commit_ms")).alias("latency_ms")


def compute_latency_percentiles(
    changes: DataFrame, period: timedelta, accuracy: int = 1000
) -> DataFrame:
    """Estimate latency percentiles per commit-time window, with rank error up to 1 / `accuracy`."""
    window_start = period_start(F.timestamp_millis("commit_ms"), period).alias(
        "window_start"
    )
    estimates = F.percentile_approx("latency_ms", list(PERCENTILES.values()), accuracy)
    return (
        changes.filter(F.isnotnull("commit_ms"))
        .select(*RECORD_ID, window_start, _latency_ms())
        .distinct()
        .groupBy("window_start")
        .agg(
            F.count("*").alias("change_count"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
            F.max("latency_ms").alias("max_ms"),
        )
    )


def detect_stalls(
    committed: DataFrame, slow_above: timedelta, quiet_gap: timedelta
) -> DataFrame:
    """Sessionize slow changes into stalls, separated by commit-time gaps longer than `quiet_gap`.

    Commit times are grouped into bins of width `quiet_gap`. A bin cannot span two stalls, so only
    one row per bin needs to be sorted.
    """
    gap_ms = quiet_gap // MILLISECOND
    latencies = committed.select(
        "id",
        "log_pos",
        "commit_ms",
        _latency_ms(),
        floor_div("commit_ms", gap_ms).alias("bin"),
    )
    slow_changes = checkpoint_dataframe(
        latencies.filter(F.col("latency_ms") > slow_above // MILLISECOND)
    )
    bins = slow_changes.groupBy("bin").agg(
        F.min("commit_ms").alias("first_ms"), F.max("commit_ms").alias("last_ms")
    )
    is_same_stall = (F.col("first_ms") - F.col("quiet_since") <= gap_ms).eqNullSafe(
        True
    )
    flagged_bins = with_window_measures(
        bins, [], ["bin"], quiet_since=earlier_max("last_ms")
    ).select("bin", F.when(~is_same_stall, F.col("first_ms")).alias("opens"))
    stall_starts = with_window_measures(
        flagged_bins, [], ["bin"], opened=earlier_max("opens")
    ).select(
        "bin", F.timestamp_millis(F.coalesce("opens", "opened")).alias("stall_start")
    )
    return (
        dimension_join(slow_changes, stall_starts, ["bin"], spread_by=["id", "log_pos"])
        .groupBy("stall_start")
        .agg(
            F.timestamp_millis(F.max("commit_ms")).alias("stall_end"),
            F.count("*").alias("slow_changes"),
            F.count_distinct("id").alias("row_count"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )
