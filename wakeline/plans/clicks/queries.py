"""Windowing, sessionization and watermark queries on the click log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import DAY, HOUR, MINUTE
from wakeline.jobs.windows import count_clicks, measure_lag
from wakeline.operators import watermarks, windows
from wakeline.operators.envelopes import decode_changes
from wakeline.operators.joins import dimension_join
from wakeline.plans.inputs import read_live_documents, read_product_stream
from wakeline.session import checkpoint_dataframe, resolve_work_folder
from wakeline.sinks.files import write_table
from wakeline.sources.captured import PRODUCTS
from wakeline.sources.tables import CLICK_LOG
from wakeline.streaming import clicks

LAG_WINDOW = timedelta(seconds=2)
WATERMARK_DELAY = timedelta(seconds=3)
CANDIDATE_DELAYS = [timedelta(seconds=seconds) for seconds in (0, 3, 30, 300, 3600)]


def click_counts_per_minute(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count clicks per product in one-minute event-time windows."""
    result_dir = f"{resolve_work_folder(spark, work_dir)}/counts"
    return count_clicks(
        spark, CLICK_LOG.path(data_dir), result_dir, MINUTE, ["product_id"]
    )


def event_window_lag(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each click's signed lag from the last millisecond of its two-second window."""
    result_dir = f"{resolve_work_folder(spark, work_dir)}/lags"
    return measure_lag(spark, CLICK_LOG.path(data_dir), result_dir, LAG_WINDOW)


def window_end_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per two-second window, timestamped with the window's last millisecond."""
    return windows.compute_window_totals(
        CLICK_LOG.read(spark, data_dir), "event_ts", LAG_WINDOW
    )


def closed_window_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    input_ended: bool = False,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Emit each one-minute window's count once, on close, and store late clicks separately.

    A window that has closed by event time alone is returned, but is not persisted as final unless
    `input_ended` is true. Set `bytes_per_batch` if the files land in arrival order. Otherwise all
    files must be processed in a single batch to preserve that order.
    """
    job = clicks.ClosedWindowCounts(
        spark, resolve_work_folder(spark, work_dir), MINUTE, WATERMARK_DELAY
    )
    job.catch_up(CLICK_LOG.stream(spark, data_dir, bytes_per_batch=bytes_per_batch))
    if input_ended:
        job.finish()
    return job.counts()


def deduplicate_click_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once click stream into a table with one row per click."""
    job = clicks.ClickDeduplication(spark, resolve_work_folder(spark, work_dir))
    job.catch_up(CLICK_LOG.stream(spark, data_dir))
    return job.clicks.read()


def sliding_click_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain click counts per channel in five-minute windows that slide every minute."""
    job = clicks.SlidingCounts(
        spark, resolve_work_folder(spark, work_dir), 5 * MINUTE, MINUTE, ["channel"]
    )
    job.catch_up(CLICK_LOG.stream(spark, data_dir))
    return job.counts.read()


def click_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize the click stream by visitor, using a 30-minute inactivity gap."""
    job = clicks.Sessions(spark, resolve_work_folder(spark, work_dir), gap=30 * MINUTE)
    job.catch_up(CLICK_LOG.stream(spark, data_dir))
    return job.sessions.read()


def clicks_after_change(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count each product's clicks in the ten minutes after each of its creates and updates."""
    job = clicks.ClicksAfterChange(
        spark, resolve_work_folder(spark, work_dir), span=10 * MINUTE
    )
    changes = decode_changes(read_product_stream(spark, data_dir), PRODUCTS)
    job.catch_up(job.combined(changes, CLICK_LOG.stream(spark, data_dir)))
    return job.counts()


def click_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up click, product and peak per-minute counts by minute, hour and day."""
    grains = {"minute": MINUTE, "hour": HOUR, "day": DAY}
    return windows.rollup_event_counts(
        CLICK_LOG.read(spark, data_dir), "event_ts", "product_id", grains
    ).toDF("grain", "window_start", "click_count", "product_count", "peak_minute_count")


def top_products_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most clicked products per hour and join their descriptions from the index."""
    events = CLICK_LOG.read(spark, data_dir)
    top_products = checkpoint_dataframe(
        windows.rank_top_elements(events, "event_ts", HOUR, "product_id", "click_id", 5)
    )
    documents = read_live_documents(spark, data_dir).withColumnRenamed(
        "id", "product_id"
    )
    join_keys = ["product_id"]
    product_lookup = dimension_join(
        documents,
        top_products.select(*join_keys),
        join_keys,
        spread_by=join_keys,
        how="left_semi",
    )
    return top_products.join(product_lookup, join_keys, "left").select(
        "window_start",
        F.col("rank").alias("product_rank"),
        "product_id",
        F.col("event_count").alias("click_count"),
        "description",
    )


def watermark_lag_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watermark lag and the number of late rows per arrival minute."""
    trace = watermarks.trace_watermark(
        CLICK_LOG.read(spark, data_dir), MINUTE, WATERMARK_DELAY
    )
    return trace.withColumnRenamed("arrival_start", "arrival_minute")


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks and windows that would be lost with each candidate watermark delay."""
    return watermarks.compute_losses_by_delay(
        CLICK_LOG.read(spark, data_dir), MINUTE, CANDIDATE_DELAYS
    )


def learn_watermark_delay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a per-channel watermark delay covering 95% of clicks and evaluate it on the last day."""
    train_df, test_df = watermarks.split_waits_train_test(
        CLICK_LOG.read(spark, data_dir), "channel"
    )
    fitted_delays = watermarks.learn_delays(train_df, "channel", coverage=0.95)
    delays = write_table(
        fitted_delays, f"{resolve_work_folder(spark, work_dir)}/delays"
    )
    return watermarks.score_delays(delays, test_df, "channel").select(
        "channel", "train_rows", "test_rows", "delay_ms", "test_covered"
    )
