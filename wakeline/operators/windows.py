"""Event-time windows. All are epoch-aligned, with an inclusive start and an exclusive end.

Events with a null timestamp are not assigned to any window.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName
from wakeline.functions.times import (
    MILLISECOND,
    to_micros,
    period_start,
    shift_timestamp,
)
from wakeline.operators.ordered import earlier_sum, with_window_measures

WINDOW_COLUMNS = ("window_start", "window_end")


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def _window_bounds() -> list[Column]:
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def with_tumbling_window(events: DataFrame, time: str, size: timedelta) -> DataFrame:
    """Add the `window_start` and `window_end` of each event's tumbling window."""
    windowed = events.withColumn("window", F.window(time, _format_interval(size)))
    return windowed.select(*events.columns, *_window_bounds())


def window_last(window_end: ColumnOrName = "window_end") -> Column:
    """Return the timestamp of a window's last millisecond."""
    return shift_timestamp(window_end, -MILLISECOND)


def with_window_lag(events: DataFrame, time: str, size: timedelta) -> DataFrame:
    """Add the window bounds, `window_last` and `lag_ms` (event time minus `window_last`, <= 0)."""
    windowed = with_tumbling_window(events, time, size).withColumn(
        "window_last", window_last()
    )
    return windowed.withColumn(
        "lag_ms", F.unix_millis(time) - F.unix_millis("window_last")
    )


def count_by_window(
    events: DataFrame,
    time: str,
    size: timedelta,
    keys: Sequence[str] = (),
    name: str = "count",
) -> DataFrame:
    """Count batch or streaming events per tumbling window and, optionally, per key."""
    counts = events.groupBy(F.window(time, _format_interval(size)), *keys).count()
    return counts.select(*_window_bounds(), *keys, F.col("count").alias(name))


def count_with_watermark(
    events: DataFrame,
    time: str,
    size: timedelta,
    delay: timedelta,
    keys: Sequence[str] = (),
    name: str = "count",
) -> DataFrame:
    """Apply `count_by_window` to an append-mode stream using Spark's built-in watermark.

    A window is emitted once, when an event `delay` past its end has been seen. Its rows in later
    batches are dropped, so the result depends on micro-batch boundaries. The watermark starts at
    1970-01-01, so earlier events are late even in the first batch.
    """
    return count_by_window(
        events.withWatermark(time, _format_interval(delay)), time, size, keys, name
    )


def sliding_counts(
    events: DataFrame,
    time: str,
    size: timedelta,
    slide: timedelta,
    keys: Sequence[str],
    name: str,
) -> DataFrame:
    """Count events per key in sliding windows of `size` that start every `slide`.

    Events are pre-aggregated per slide, so only the counts are replicated across windows.
    """
    if size % slide:
        raise ValueError("The window size must be a whole number of slides")
    slide_counts = events.groupBy(
        period_start(time, slide).alias("_step"), *keys
    ).count()
    windows = slide_counts.groupBy(
        F.window("_step", _format_interval(size), _format_interval(slide)), *keys
    )
    return windows.agg(F.sum("count").alias(name)).select(
        *_window_bounds(), *keys, name
    )


def compute_window_totals(events: DataFrame, time: str, size: timedelta) -> DataFrame:
    """Compute each tumbling window's event count and time range, keyed by its last millisecond."""
    return (
        with_tumbling_window(events, time, size)
        .groupBy(window_last().alias("result_ts"))
        .agg(
            F.count("*").alias("event_count"),
            F.min(time).alias(f"first_{time}"),
            F.max(time).alias(f"last_{time}"),
        )
    )


def merge_sessions(
    sessions: DataFrame, key: str, gap: timedelta, count: str
) -> DataFrame:
    """Merge each key's sessions (`session_start`, `last_event_ts`) that are at most `gap` apart.

    A single event also counts as a session. Sessions starting in the same period of length `gap`
    always merge, so they are pre-aggregated before the shuffle. This reduces even a hot key to one
    row per period.
    """
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("last_event_ts").alias("last_event_ts"),
        F.sum(count).alias(count),
    ]
    period = period_start("session_start", gap).alias("_period")
    partial_sessions = sessions.groupBy(key, period).agg(*aggregations)
    key_window = Window.partitionBy(key).orderBy("_period")
    prev_end = F.max("last_event_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "_opens", F.col("session_start") > shift_timestamp(prev_end, gap)
        )
        .withColumn("_session", F.count_if("_opens").over(key_window))
        .groupBy(key, "_session")
        .agg(*aggregations)
        .drop("_session")
    )


def rollup_event_counts(
    events: DataFrame, time: str, element: str, grains: Mapping[str, timedelta]
) -> DataFrame:
    """Compute `event_count`, distinct `element_count` and `peak_count` per `grain` and period.

    The peak is measured at the finest grain, and all other grains must be multiples of it. Events
    are counted once per finest period and element, then rolled up to every grain.
    """
    finest_period = period_start(time, min(grains.values())).alias("_step")
    counts = events.filter(F.isnotnull(time)).groupBy(finest_period, element).count()
    periods = F.array(
        *[
            F.struct(
                F.lit(name).alias("grain"),
                period_start("_step", size).alias("window_start"),
            )
            for name, size in grains.items()
        ]
    )
    period_cols = ["grain", "window_start"]
    # Within each period, the grouping sets yield one row per finest-grain step and one per element.
    subtotals = (
        counts.select("*", F.inline(periods))
        .groupingSets(
            [[*period_cols, "_step"], [*period_cols, element]],
            *period_cols,
            "_step",
            element,
        )
        .agg(F.sum("count").alias("count"))
    )
    step_count = F.when(F.isnotnull("_step"), F.col("count"))
    return subtotals.groupBy(*period_cols).agg(
        F.sum(step_count).alias("event_count"),
        F.count(element).alias("element_count"),
        F.max(step_count).alias("peak_count"),
    )


def rank_top_elements(
    events: DataFrame,
    time: str,
    size: timedelta,
    element: str,
    event_id: str,
    top_n: int,
) -> DataFrame:
    """Return the `top_n` elements per window by distinct event count.

    `rank` is 1-based, with ties broken by byte order.
    """
    counts = (
        events.dropna(subset=[time, element])
        .groupBy(period_start(time, size).alias("window_start"), element)
        .agg(F.count_distinct(event_id).alias("event_count"))
    )
    # Spark also applies the row_number limit within each task, before the shuffle.
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("event_count"), element
    )
    ranked = counts.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= top_n)


def count_following_events(
    triggers: DataFrame, events: DataFrame, key: str, time: str, duration: timedelta
) -> DataFrame:
    """Add to each distinct trigger the `count` of its key's events in [`time`, `time + duration`).

    Both inputs have the columns `key` and `time`. A range join would pair every trigger of a hot
    key with all of that key's events. Instead, the count is the difference between the key's
    running totals at the interval's end and start, so the work is linear.
    """
    bounds = F.array(
        F.struct(F.col(time).alias("at"), F.lit(-1).alias("sign")),
        F.struct(shift_timestamp(time, duration).alias("at"), F.lit(1).alias("sign")),
    )
    boundary_rows = triggers.select(
        key, F.struct("*").alias("trigger"), F.inline(bounds)
    )
    event_counts = (
        events.dropna(subset=[key, time]).groupBy(key, F.col(time).alias("at")).count()
    )
    # Boundary rows have a null count, so they sort before events with the same timestamp.
    running_totals = with_window_measures(
        boundary_rows.unionByName(event_counts, allowMissingColumns=True),
        [key],
        ["at", "count", "trigger"],
        so_far=earlier_sum("count"),
    )
    return (
        running_totals.filter(F.isnotnull("sign"))
        .select("trigger.*", (F.col("sign") * F.col("so_far")).alias("count"))
        .groupBy(*triggers.columns)
        .agg(F.sum("count").alias("count"))
    )
