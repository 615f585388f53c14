"""Deduplicate and filter rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key, sorted by `order` with nulls first.

    Partial aggregation runs before the shuffle, so each task shuffles at most one row per key.
    """
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key, sorted by `order`. See `latest`."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order)).alias("_picked")
    )
    return deduplicated.select(
        *[name if name in keys else f"_picked.{name}" for name in rows.columns]
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that match a row of `keys` on all of its columns, using null-safe equality."""
    return _null_safe_join(rows, keys, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows with no match in `keys`. This is the complement of `semi_join_keys`."""
    return _null_safe_join(rows, keys, "left_anti")


def _null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed = keys.toDF(*[f"_key_{name}" for name in keys.columns])
    conditions = [
        F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys.columns
    ]
    return rows.join(renamed, conditions, how)
