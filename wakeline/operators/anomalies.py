"""Compute a baseline for changes to a numeric field and flag anomalous changes.

A value change takes the field from one finite value to another. Its magnitude is the absolute
log ratio of the two values, so halving and doubling have the same magnitude.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import finite_or_null
from wakeline.functions.times import MINUTE, period_start
from wakeline.operators.envelopes import RECORD_ID, union_with_snapshot, is_delete
from wakeline.operators.joins import dimension_join
from wakeline.operators.ordered import (
    as_of_join_backward,
    with_window_measures,
    previous,
)
from wakeline.session import checkpoint_dataframe

# A mass update changes many rows by the same ratio within a minute: at least this many rows, and
# at least this multiple of the median number of changes per minute.
MASS_UPDATE_MIN_ROWS = 10
MASS_UPDATE_FACTOR = 3
# An unusual jump exceeds this multiple of the 99th percentile change magnitude.
JUMP_THRESHOLD_FACTOR = 1.5
_DECIMAL_SHIFT_TOLERANCE = 1e-6


def get_value_changes(
    committed: DataFrame, snapshot: DataFrame, field: str
) -> DataFrame:
    """Return a field's value changes by log order, with `old_value`, `new_value` and `ratio`.

    `is_mass` flags the changes that are part of a mass update.
    """
    values = union_with_snapshot(committed, snapshot).select(
        *RECORD_ID,
        "id",
        "log_pos",
        F.timestamp_millis("commit_ms").alias("commit_ts"),
        F.when(~is_delete(), finite_or_null(F.col("row")[field])).alias("new_value"),
    )
    changes = checkpoint_dataframe(
        with_window_measures(
            values, ["id"], ["log_pos"], old_value=previous("new_value")
        )
        .filter(F.col("old_value") != F.col("new_value"))
        .withColumn("ratio", F.try_divide("new_value", "old_value"))
    )
    return _flag_mass_updates(changes)


def _flag_mass_updates(changes: DataFrame) -> DataFrame:
    minute = period_start("commit_ts", MINUTE).alias("minute")
    median_rate = (
        changes.groupBy(minute)
        .count()
        .select(F.percentile_approx("count", 0.5))
        .scalar()
    )
    batched = changes.withColumn(
        "batch", F.struct(minute, F.round("ratio", 3).alias("ratio"))
    )
    mass_updates = (
        batched.groupBy("batch")
        .agg(F.count_distinct("id").alias("rows"))
        .filter(
            F.col("rows")
            >= F.greatest(F.lit(MASS_UPDATE_MIN_ROWS), MASS_UPDATE_FACTOR * median_rate)
        )
    )
    joined = dimension_join(
        batched, mass_updates, ["batch"], spread_by=RECORD_ID, how="left"
    )
    return joined.select(*changes.columns, F.isnotnull("rows").alias("is_mass"))


def compute_change_baseline(changes: DataFrame) -> DataFrame:
    """Return one row with the median (`median_move`) and p99 (`wide_move`) change magnitudes.

    Mass updates and decimal shifts are excluded so that data errors do not distort the baseline.
    """
    quantiles = F.percentile_approx(_size(F.col("ratio")), [0.5, 0.99])
    normal_changes = changes.filter(~F.col("is_mass") & ~_is_decimal_shift())
    return normal_changes.select(
        quantiles[0].alias("median_move"), quantiles[1].alias("wide_move")
    )


def find_anomalous_changes(
    changes: DataFrame, p99_magnitude: float | None
) -> DataFrame:
    """Return the anomalous value changes, each with the first `reason` that applies.

    The reasons are `mass_update`, `decimal_slip`, `zeroed`, `turned_negative` and `unusual_jump`.
    A jump that reverts the row's previous anomaly is a correction and is not flagged.
    """
    new_value = F.col("new_value")
    magnitude = _size(F.col("ratio"))
    reason = (
        F.when(F.col("is_mass"), "mass_update")
        .when(_is_decimal_shift(), "decimal_slip")
        .when(new_value == 0, "zeroed")
        .when((new_value < 0) & (F.col("old_value") > 0), "turned_negative")
        .when(magnitude > JUMP_THRESHOLD_FACTOR * F.lit(p99_magnitude), "unusual_jump")
    )
    flagged = (
        changes.withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
        .drop("is_mass")
    )
    with_previous = with_window_measures(
        flagged, ["id"], ["log_pos"], last=previous(F.struct("old_value", "new_value"))
    )
    net_magnitude = _size(F.try_divide(new_value, "last.old_value"))
    is_correction = (F.col("old_value") == F.col("last.new_value")) & (
        net_magnitude < magnitude / 2
    )
    is_jump = F.col("reason").isin("decimal_slip", "unusual_jump")
    return with_previous.filter(~(is_jump & is_correction).eqNullSafe(True)).drop(
        "last"
    )


def screened(
    committed: DataFrame, value_changes: DataFrame, anomalies: DataFrame, field: str
) -> DataFrame:
    """Add the `reason` to exclude each change from the index, or null if there is none.

    Every change contains a full row image, so later changes are flagged as `repeats_suspect` for
    as long as they repeat the anomalous value.
    """
    flagged = value_changes.join(
        anomalies.select("id", "log_pos", "reason"), ["id", "log_pos"], "left"
    )
    history = flagged.withColumn(
        "last_move", F.struct("log_pos", "new_value", "reason")
    )
    last = F.col("last_move")
    repeats_anomaly = last["reason"].isNotNull() & (
        F.col("row")[field] == last["new_value"]
    )
    reason = F.when(last["log_pos"] == F.col("log_pos"), last["reason"]).when(
        repeats_anomaly & ~is_delete(), "repeats_suspect"
    )
    joined = as_of_join_backward(
        committed, history, ["id"], "log_pos", "last_move", "record_offset"
    )
    return joined.select(*committed.columns, reason.alias("reason"))


def _size(ratio: Column) -> Column:
    return F.abs(F.log(F.abs(ratio)))


def _is_decimal_shift() -> Column:
    """Return whether only the decimal point moved: the ratio is a power of ten other than 1."""
    exponent = F.log10("ratio")
    rounded = F.rint(exponent)
    return (
        (rounded != 0) & (F.abs(exponent - rounded) < _DECIMAL_SHIFT_TOLERANCE)
    ).eqNullSafe(True)
