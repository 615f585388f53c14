"""Skew-resistant window functions that can split one key's ordered rows across tasks.

`Window.partitionBy(key)` sorts all rows of a key in one task. Here the rows are first range
partitioned by (key, order) into even slices, so a skewed key spans as many slices as it needs. The
window then runs within each slice. The carry-over across slice boundaries is computed separately
from per-slice summaries and merged back in. Only the first and last key of a slice can cross a
boundary, so there are at most two summaries per slice, regardless of the data distribution.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, as_column
from wakeline.session import checkpoint_dataframe, get_shuffle_partitions

_SAMPLES_PER_SLICE = 60


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over the rows preceding or following the current row.

    Attributes:
        value: The input expression, evaluated for each row.
        look: The window function, applied to rows within a slice and to summaries across slices.
        summarize: Aggregates a slice's values, given a struct that orders them.
        combine: Merges the result within a slice with the carry-over from other slices.
        backward: Whether the rows are processed in descending order.
    """

    value: Column
    look: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def previous(value: ColumnOrName) -> WindowMeasure:
    """Build a lag measure: the value in the key's previous row, or null for its first row."""
    return _offset_measure(value, F.lag, F.max_by)


def following(value: ColumnOrName) -> WindowMeasure:
    """Build a lead measure: the value in the key's next row, or null for its last row."""
    return _offset_measure(value, F.lead, F.min_by)


def earlier_max(value: ColumnOrName) -> WindowMeasure:
    """Build a running maximum over the key's preceding rows."""
    return _running_measure(value, F.max, F.greatest)


def earlier_sum(value: ColumnOrName) -> WindowMeasure:
    """Build a running sum over the key's preceding rows, which is 0 if there are none."""
    return _running_measure(value, F.sum, _null_safe_add)


def later_sum(value: ColumnOrName) -> WindowMeasure:
    """Build a running sum over the key's following rows, which is 0 if there are none."""
    return _running_measure(value, F.sum, _null_safe_add, backward=True)


def later_max(value: ColumnOrName) -> WindowMeasure:
    """Build a running maximum over the key's following rows."""
    return _running_measure(value, F.max, F.greatest, backward=True)


def later_min(value: ColumnOrName) -> WindowMeasure:
    """Build a running minimum over the key's following rows."""
    return _running_measure(value, F.min, F.least, backward=True)


def _null_safe_add(near: Column, far: Column) -> Column:
    return F.zeroifnull(near) + F.zeroifnull(far)


def _offset_measure(
    value: ColumnOrName, offset_fn: Callable, summarize: Callable
) -> WindowMeasure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row.
    return WindowMeasure(
        value=F.struct(as_column(value).alias("value")),
        look=lambda column, window: offset_fn(column).over(window),
        summarize=summarize,
        combine=lambda near, far: F.coalesce(near, far)["value"],
    )


def _running_measure(
    value: ColumnOrName, agg_fn: Callable, combine: Callable, backward: bool = False
) -> WindowMeasure:
    def apply_window(column: Column, window: WindowSpec) -> Column:
        return agg_fn(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowMeasure(
        as_column(value),
        apply_window,
        lambda column, _: agg_fn(column),
        combine,
        backward,
    )


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed over each key's rows in ascending `order`.

    Nulls sort first, and null keys are equal. With no keys, the window is global. The input is
    checkpointed when this is called, because the slice boundaries are computed from a sample of
    it. It is then shuffled once.
    """
    keyed = checkpoint_dataframe(
        df.withColumn("_key", F.struct(*keys) if keys else F.lit(0))
    )
    sort_key = F.struct("_key", *order)
    boundaries = _compute_slice_boundaries(keyed, sort_key)
    sliced = _assign_slices(keyed, sort_key, boundaries).withColumns(
        {f"_{name}_value": measure.value for name, measure in measures.items()}
    )
    # Give each slice its own partition. Hash partitioning would put several in the same one.
    windowed = sliced.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    ).withColumns(
        {
            name: measure.look(
                F.col(f"_{name}_value"),
                _build_window_spec(["_slice", "_key"], order, measure),
            )
            for name, measure in measures.items()
        }
    )
    carry_over = F.broadcast(_carried(sliced, boundaries, order, measures))
    return windowed.join(carry_over, ["_slice", "_key"], "left").select(
        *df.columns,
        *[
            measure.combine(F.col(name), F.col(f"_{name}_carried")).alias(name)
            for name, measure in measures.items()
        ],
    )


def _compute_slice_boundaries(df: DataFrame, sort_key: Column) -> DataFrame:
    """Return one row with the ascending boundary `points` that split `df` into even slices."""
    num_slices = get_shuffle_partitions(df.sparkSession)
    sample_modulus = max(df.count() // (_SAMPLES_PER_SLICE * num_slices), 1)
    sampled_rows = df.filter(F.pmod(F.xxhash64(sort_key), sample_modulus) == 0)
    sorted_sample = sampled_rows.agg(
        F.sort_array(F.collect_set(sort_key)).alias("sample")
    )

    def get_boundary(slice_number: Column) -> Column:
        return F.get(
            "sample", (F.size("sample") * (slice_number / num_slices)).cast("int")
        )

    split_points = F.array_compact(
        F.transform(F.sequence(F.lit(1), F.lit(num_slices)), get_boundary)
    )
    return checkpoint_dataframe(sorted_sample.select(split_points.alias("points")))


def _assign_slices(df: DataFrame, sort_key: Column, boundaries: DataFrame) -> DataFrame:
    """Add `_slice`, the number of boundaries at or below a row's sort key, using binary search."""
    df = df.withColumn("_slice", F.lit(0))
    slice_id = F.col("_slice")
    split_points = boundaries.scalar()
    for power in reversed(
        range((get_shuffle_partitions(df.sparkSession) - 1).bit_length())
    ):
        should_advance = F.get(split_points, slice_id + (2**power - 1)) <= sort_key
        df = df.withColumn(
            "_slice", F.when(should_advance, slice_id + 2**power).otherwise(slice_id)
        )
    return df


def _carried(
    sliced: DataFrame,
    boundaries: DataFrame,
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute the carry-over into each slice. Only boundary keys can span multiple slices."""
    boundary_keys = F.broadcast(
        boundaries.select(F.explode("points._key").alias("_key"))
    )
    summaries = (
        sliced.join(boundary_keys, "_key", "left_semi")
        .groupBy("_key", "_slice")
        .agg(
            *[
                measure.summarize(F.col(f"_{name}_value"), F.struct(*order)).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    carry_over_cols = {
        f"_{name}_carried": measure.look(
            F.col(name), _build_window_spec(["_key"], ["_slice"], measure)
        )
        for name, measure in measures.items()
    }
    return summaries.withColumns(carry_over_cols).drop(*measures)


def _build_window_spec(
    partition_cols: Sequence[str], order: Sequence[str], measure: WindowMeasure
) -> WindowSpec:
    direction = F.desc if measure.backward else F.asc
    return Window.partitionBy(*partition_cols).orderBy(*map(direction, order))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a bigint column `name` with the 1-based row number per key, sorted by `order`."""
    numbered = with_window_measures(df, keys, order, **{name: earlier_sum(F.lit(1))})
    return numbered.withColumn(name, F.col(name) + 1)


def as_of_join_backward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    value_col: str,
    left_id: str,
) -> DataFrame:
    """As-of join each left row to the maximum `value_col` of its key's right rows at or before it.

    Both sides have the columns `keys` and `as_of_col`. They are unioned and scanned in order, which
    avoids join fan-out. `left_id` lets left rows that tie on these columns span multiple slices.
    """
    return _as_of_join(
        left, right, keys, as_of_col, value_col, left_id, earlier_max(value_col)
    )


def as_of_join_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    value_col: str,
    left_id: str,
) -> DataFrame:
    """As-of join each left row to the minimum `value_col` of its key's right rows at or after it."""
    return _as_of_join(
        left, right, keys, as_of_col, value_col, left_id, later_min(value_col)
    )


def _as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    value_col: str,
    left_id: str,
    measure: WindowMeasure,
) -> DataFrame:
    # On ties, right rows must be scanned before left rows so that exact matches are included.
    left_tiebreaker = -1 if measure.backward else 1
    combined = left.withColumn("_turn", F.lit(left_tiebreaker)).unionByName(
        right.select(*keys, as_of_col, value_col, F.lit(0).alias("_turn")),
        allowMissingColumns=True,
    )
    windowed = with_window_measures(
        combined, keys, [as_of_col, "_turn", left_id], _answer=measure
    )
    return windowed.filter(F.col("_turn") == left_tiebreaker).select(
        *left.columns, F.col("_answer").alias(value_col)
    )
