"""Forecast a topic's hourly traffic per partition from its daily seasonality.

The model is multiplicative: the topic's baseline traffic for each hour of the day, times each
partition's share of it. The hourly profile is pooled across partitions, so low-volume partitions
benefit from the data of high-volume ones. It uses the median across dates, which makes it robust
to snapshot bursts and outages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import floor_div
from wakeline.functions.times import HOUR, to_micros
from wakeline.operators.envelopes import RECORD_ID
from wakeline.session import checkpoint_dataframe

HOURS_PER_DAY = 24
# Moving average weights for the previous, current and next hour.
_SMOOTHING_WEIGHTS = {-1: 0.2, 0: 0.6, 1: 0.2}


def compute_hourly_volume(records: DataFrame) -> DataFrame:
    """Return the `count` of distinct records per partition, epoch `day` and UTC `hour` of day."""
    epoch_hour = floor_div(F.unix_micros("broker_ts"), to_micros(HOUR)).alias(
        "epoch_hour"
    )
    return (
        records.select(*RECORD_ID, epoch_hour)
        .distinct()
        .groupBy(
            "partition_id",
            floor_div("epoch_hour", HOURS_PER_DAY).alias("day"),
            F.pmod("epoch_hour", F.lit(HOURS_PER_DAY)).alias("hour"),
        )
        .count()
    )


def fit(volume: DataFrame, days: range) -> DataFrame:
    """Fit on the given epoch days only and return `predicted` counts per partition and `hour`."""
    training = volume.filter(F.col("day").between(days.start, days.stop - 1))
    zero_counts = volume.sparkSession.range(
        days.start, days.stop, numPartitions=1
    ).select(F.col("id").alias("day"), _explode_hours(), F.lit(0).alias("count"))
    totals = checkpoint_dataframe(
        training.drop("partition_id")
        .unionByName(zero_counts)
        .groupBy("day", "hour")
        .agg(F.sum("count").alias("total"))
    )
    medians = dict(totals.groupBy("hour").agg(F.median("total")).take(HOURS_PER_DAY))
    baseline = [medians.get(hour, 0.0) for hour in range(HOURS_PER_DAY)]
    smoothed = [
        sum(
            weight * baseline[(hour + shift) % HOURS_PER_DAY]
            for shift, weight in _SMOOTHING_WEIGHTS.items()
        )
        for hour in range(HOURS_PER_DAY)
    ]

    # Bursts have an atypical partition distribution, so cap their weight at the hourly baseline.
    baseline_total = F.get(F.lit(baseline), F.col("hour").cast("int"))
    damping = F.least(F.try_divide(baseline_total + 1, "total"), F.lit(1.0))
    weights = (
        training.join(totals, ["day", "hour"])
        .groupBy("partition_id")
        .agg(F.sum(F.col("count") * damping).alias("weight"))
    )
    share = F.col("weight") / weights.select(F.sum("weight")).scalar()
    return weights.select(
        "partition_id",
        share.alias("share"),
        F.posexplode(F.lit(smoothed)).alias("hour", "usual"),
    ).select(
        "partition_id", "hour", (F.col("share") * F.col("usual")).alias("predicted")
    )


def predict(model: DataFrame, volume: DataFrame, day: int) -> DataFrame:
    """Return `actual` and `predicted` counts for every partition and hour of an epoch day."""
    join_keys = ["partition_id", "hour"]
    grid = (
        volume.select("partition_id")
        .distinct()
        .select("partition_id", _explode_hours())
    )
    epoch_hour = F.col("hour").cast("bigint") + day * HOURS_PER_DAY
    return (
        grid.join(volume.filter(F.col("day") == day), join_keys, "left")
        .join(model, join_keys, "left")
        .select(
            "partition_id",
            F.timestamp_micros(epoch_hour * to_micros(HOUR)).alias("hour_start"),
            F.zeroifnull("count").alias("actual"),
            F.zeroifnull("predicted").alias("predicted"),
        )
    )


def _explode_hours() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias("hour")
