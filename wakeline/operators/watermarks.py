"""Analyze event lateness to choose a watermark delay. Events have `event_ts` and `arrival_ts`."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import (
    SECOND,
    to_micros,
    millis_between,
    period_start,
    shift_timestamp,
    utc_date,
)
from wakeline.operators.joins import dimension_join
from wakeline.operators.ordered import earlier_max, with_window_measures


def _drop_null_event_times(events: DataFrame) -> DataFrame:
    return events.filter(F.isnotnull("event_ts"))


def _window_end(size: timedelta) -> Column:
    return shift_timestamp(period_start("event_ts", size), size).alias("window_end")


def trace_watermark(events: DataFrame, size: timedelta, delay: timedelta) -> DataFrame:
    """Simulate the watermark of a stream whose batch interval and window duration are both `size`.

    Returns one row per batch, keyed by `arrival_start`: the row count, the `watermark_ts` after the
    batch, its lag behind the batch end, and the `late_rows` whose window the previous watermark had
    already closed.
    """
    buckets = (
        _drop_null_event_times(events)
        .groupBy(
            period_start("arrival_ts", size).alias("arrival_start"), _window_end(size)
        )
        .agg(F.count("*").alias("rows"), F.max("event_ts").alias("newest"))
    )
    with_running_max = _with_max_event_time(buckets, "arrival_start")
    is_late = F.col("window_end") <= shift_timestamp("front", -delay)
    watermark = shift_timestamp(F.max(F.greatest("front", "newest")), -delay)
    return with_running_max.groupBy("arrival_start").agg(
        F.sum("rows").alias("row_count"),
        watermark.alias("watermark_ts"),
        millis_between(watermark, shift_timestamp("arrival_start", size)).alias(
            "lag_ms"
        ),
        F.sum(F.when(is_late, F.col("rows")).otherwise(0)).alias("late_rows"),
    )


def _with_max_event_time(buckets: DataFrame, arrival_time: str) -> DataFrame:
    """Add `front`, the maximum event time seen before each (arrival time, window) bucket.

    The maximum includes earlier windows with the same arrival time. Their events precede the
    current window's end, so they can never close it.
    """
    return with_window_measures(
        buckets, [], [arrival_time, "window_end"], front=earlier_max("newest")
    )


def compute_losses_by_delay(
    events: DataFrame, size: timedelta, delays: Sequence[timedelta]
) -> DataFrame:
    """Count dropped rows and affected windows per delay, advancing the watermark on every row."""
    buckets = (
        _drop_null_event_times(events)
        .groupBy("arrival_ts", _window_end(size))
        .agg(F.count("*").alias("rows"), F.max("event_ts").alias("newest"))
    )
    lateness_micros = F.unix_micros("front") - F.unix_micros("window_end")
    delay_by_column = {f"dropped_{index}": delay for index, delay in enumerate(delays)}
    windows = (
        _with_max_event_time(buckets, "arrival_ts")
        .groupBy("window_end")
        .agg(
            F.sum("rows").alias("rows"),
            *[
                F.sum(F.when(lateness_micros >= to_micros(delay), F.col("rows"))).alias(
                    name
                )
                for name, delay in delay_by_column.items()
            ],
        )
    )
    losses = [
        F.struct(
            F.lit(delay // SECOND).alias("delay_seconds"),
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.zeroifnull(F.sum(name)).alias("dropped_rows"),
            F.count(name).alias("affected_windows"),
        )
        for name, delay in delay_by_column.items()
    ]
    return windows.select(F.array(*losses).alias("losses")).select(F.inline("losses"))


def split_waits_train_test(
    events: DataFrame, group: str
) -> tuple[DataFrame, DataFrame]:
    """Split latencies (`wait_ms`) into train and test, holding out the last UTC arrival date."""
    latency = F.greatest(millis_between("event_ts", "arrival_ts"), F.lit(0))
    latencies = _drop_null_event_times(events).select(
        group, latency.alias("wait_ms"), utc_date("arrival_ts").alias("arrival_date")
    )
    last_date = F.lit(latencies.agg(F.max("arrival_date")).first()[0])
    arrival_date = F.col("arrival_date")
    return latencies.filter(arrival_date < last_date), latencies.filter(
        arrival_date == last_date
    )


def learn_delays(
    latencies: DataFrame, group: str, coverage: float, accuracy: int = 1000
) -> DataFrame:
    """Estimate each group's `delay_ms` as the `coverage` quantile of its arrival latencies.

    The quantile's relative rank error is at most 1 / `accuracy`.
    """
    return latencies.groupBy(group).agg(
        F.count("*").alias("train_rows"),
        F.percentile_approx("wait_ms", coverage, accuracy).alias("delay_ms"),
    )


def score_delays(delays: DataFrame, latencies: DataFrame, group: str) -> DataFrame:
    """Add each group's test row count and the number of test latencies within its learned delay."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(group).alias("_group")
    joined = dimension_join(
        latencies.select(join_key, "wait_ms"),
        delays.select(join_key, "delay_ms"),
        ["_group"],
        ["wait_ms"],
    )
    scores = joined.groupBy("_group").agg(
        F.count("*").alias("test_rows"),
        F.count_if(F.col("wait_ms") <= F.col("delay_ms")).alias("test_covered"),
    )
    scored = delays.select("*", join_key).join(scores, "_group", "left")
    return scored.drop("_group").fillna(0, ["test_rows", "test_covered"])
