"""Batch jobs that apply tumbling windows to a stored event log."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.windows import count_by_window, with_window_lag
from wakeline.sinks.files import write_table
from wakeline.sources.files import read_table
from wakeline.sources.tables import CLICK_LOG


def count_clicks(
    spark: SparkSession,
    source_path: str,
    result_dir: str,
    size: timedelta,
    keys: Sequence[str] = (),
    counts_only: bool = False,
) -> DataFrame:
    """Write the `click_count` per tumbling window and key to `result_dir` and return the result.

    If `counts_only` is set, the window and key columns are omitted.
    """
    clicks = read_table(spark, source_path, CLICK_LOG.schema)
    counts = count_by_window(clicks, "event_ts", size, keys, "click_count")
    return write_table(
        counts.select("click_count") if counts_only else counts, result_dir
    )


def measure_lag(
    spark: SparkSession, source_path: str, result_dir: str, size: timedelta
) -> DataFrame:
    """Write each click's lag relative to the last millisecond of its window to `result_dir`."""
    lags = with_window_lag(
        read_table(spark, source_path, CLICK_LOG.schema), "event_ts", size
    )
    return write_table(
        lags.select("click_id", "event_ts", "window_start", "window_last", "lag_ms"),
        result_dir,
    )
