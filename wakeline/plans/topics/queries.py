"""Queries that archive and monitor the change topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import DAY, HOUR, MINUTE
from wakeline.operators import forecast, latency, sketches, topics
from wakeline.operators.envelopes import RECORD_ID
from wakeline.plans.inputs import (
    read_product_changes,
    read_deduplicated_product_changes,
)
from wakeline.session import checkpoint_dataframe, resolve_work_folder
from wakeline.sinks.files import write_sorted_table, write_table
from wakeline.sources.tables import CONSUMER_COMMITS, CUSTOMER_TOPIC, PRODUCT_TOPIC
from wakeline.streaming.topics import TopicArchivingJob, ChangeRateJob


def _read_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {"product": PRODUCT_TOPIC, "customer": CUSTOMER_TOPIC}
    return topics.union_topics(
        {name: tables[name].read(spark, data_dir) for name in tables}
    )


def archive_change_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the raw product topic for replay, deduplicated and partitioned by date."""
    job = TopicArchivingJob(spark, resolve_work_folder(spark, work_dir))
    job.catch_up(PRODUCT_TOPIC.stream(spark, data_dir))
    return job.archive.read()


def compact_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the product topic's latest record per key, dropping tombstones older than a day."""
    compacted = topics.compacted(
        PRODUCT_TOPIC.read(spark, data_dir), tombstone_retention=DAY
    )
    path = f"{resolve_work_folder(spark, work_dir)}/topic"
    return write_sorted_table(
        compacted, path, RECORD_ID, partition_by=["partition_id"]
    ).drop("topic")


def change_rate_per_minute(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally count the product topic's records per minute and operation."""
    job = ChangeRateJob(spark, resolve_work_folder(spark, work_dir), MINUTE)
    job.catch_up(PRODUCT_TOPIC.stream(spark, data_dir))
    return job.counts.read()


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, skew, redeliveries and missing offsets for every partition of both topics."""
    return topics.compute_partition_health(_read_both_topics(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the product topic so they can be backfilled."""
    return topics.find_offset_gaps(PRODUCT_TOPIC.read(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row fields and JSON types in both topics, and when each was observed."""
    return topics.profile_row_field_types(_read_both_topics(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag on the product topic at every offset commit."""
    commits = CONSUMER_COMMITS.read(spark, data_dir)
    return topics.compute_consumer_lag(commits, PRODUCT_TOPIC.read(spark, data_dir))


def capture_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when the commit-to-broker latency of product changes exceeded one minute."""
    changes = read_deduplicated_product_changes(spark, data_dir, carry=[])
    stalls = latency.detect_stalls(changes, slow_above=MINUTE, quiet_gap=10 * MINUTE)
    return stalls.withColumnRenamed("row_count", "product_count")


def capture_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of commit-to-broker latency."""
    return latency.compute_latency_percentiles(
        read_product_changes(spark, data_dir), HOUR
    )


def approx_changed_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct changed keys per day and overall, using stored daily sketches."""
    daily_sketches = sketches.build_daily_key_sketches(
        PRODUCT_TOPIC.read(spark, data_dir)
    )
    return sketches.estimate_distinct_keys(
        write_table(daily_sketches, f"{resolve_work_folder(spark, work_dir)}/sketches")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for at least 0.5% of the product topic, using bounded memory."""
    return sketches.find_hot_keys(
        PRODUCT_TOPIC.read(spark, data_dir), share=0.005, error=0.001
    )


def forecast_change_volume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit the topic's daily seasonality and forecast its last day's hourly volume per partition."""
    volume = checkpoint_dataframe(
        forecast.compute_hourly_volume(PRODUCT_TOPIC.read(spark, data_dir))
    )
    first_day, last_day = volume.agg(F.min("day"), F.max("day")).fillna(0).first()
    model = forecast.fit(volume, range(first_day, last_day))
    saved_model = write_table(model, f"{resolve_work_folder(spark, work_dir)}/model")
    return forecast.predict(saved_model, volume, last_day)
