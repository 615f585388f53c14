"""Joins that handle skewed keys by salting.

Adaptive query execution cannot split a join whose other side is an aggregate, nor one that is
skewed only in its output. These joins count the rows per key first and split each skewed key into
salt buckets. Only the top `MAX_SKEWED_KEYS` keys are salted, which bounds the broadcast; any other
key accounts for less than 1 / `MAX_SKEWED_KEYS` of the load and is joined normally.

A row's salt is a hash of columns that distinguish rows with the same key. It is deterministic, so
a retried task sends every row to the same partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.session import checkpoint_dataframe, get_shuffle_partitions

MAX_SKEWED_KEYS = 10_000
MAX_BROADCAST_ROWS = 200_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_part: int = 20_000,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed left side to a right side with few rows per key, replicated for each salt.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. `key_counts` holds `left_rows` per key.
    If omitted, `left` is read twice, once to count, so it should be cheap or checkpointed.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied right rows")
    if key_counts is None:
        key_counts = left.groupBy(*keys).agg(F.count("*").alias("left_rows"))
    salt_counts = _compute_salt_counts(
        key_counts.withColumn("right_rows", F.lit(1)), keys, rows_per_part
    )
    salted_left = _add_salt_columns(
        left, salt_counts, keys, _part=_hash_salt("_left_parts", spread_by)
    )
    replicated_right = _add_salt_columns(
        right, salt_counts, keys, _part=_explode_salts("_left_parts")
    )
    return salted_left.join(replicated_right, [*keys, "_part"], how).drop("_part")


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ids: Sequence[str],
    right_ids: Sequence[str],
    key_counts: DataFrame,
    rows_per_part: int = 2_000,
) -> DataFrame:
    """Inner join on keys that may be skewed on either or both sides.

    Both sides are salted and replicated, so each pair of left and right salt buckets gets its own
    join key. `key_counts` holds `left_rows` and `right_rows` per key.
    """
    salt_counts = _compute_salt_counts(key_counts, keys, rows_per_part)
    salted_left = _add_salt_columns(
        left,
        salt_counts,
        keys,
        _row=_hash_salt("_left_parts", left_ids),
        _column=_explode_salts("_right_parts"),
    )
    salted_right = _add_salt_columns(
        right,
        salt_counts,
        keys,
        _row=_explode_salts("_left_parts"),
        _column=_hash_salt("_right_parts", right_ids),
    )
    return salted_left.join(salted_right, [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def dimension_join(
    left: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join to a narrow dimension table that is usually small, such as one row per partition.

    The dimension is counted first. If it is small, it is broadcast and `left` is not shuffled;
    otherwise this falls back to `salted_join`.
    """
    dimension = checkpoint_dataframe(dimension)
    if dimension.count() <= max_broadcast_rows:
        return left.join(F.broadcast(dimension), list(keys), how)
    return salted_join(left, dimension, keys, spread_by, how)


def _compute_salt_counts(
    key_counts: DataFrame, keys: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Return the most skewed keys with the number of salt buckets for each side."""
    max_salts = F.lit(4 * get_shuffle_partitions(key_counts.sparkSession))
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    return F.broadcast(
        key_counts.filter(F.greatest(left_rows, right_rows) > rows_per_part)
        .orderBy((left_rows.cast("double") * right_rows).desc(), *keys)
        .limit(MAX_SKEWED_KEYS)
        .select(
            F.struct(*keys).alias("_busy_key"),
            F.least(F.ceil(left_rows / rows_per_part), max_salts).alias("_left_parts"),
            F.least(F.ceil(right_rows / rows_per_part), max_salts).alias(
                "_right_parts"
            ),
        )
    )


def _add_salt_columns(
    df: DataFrame, salt_counts: DataFrame, keys: Sequence[str], **salts: Column
) -> DataFrame:
    # Struct equality is null-safe, so null keys are salted too. They never match in the main join.
    joined = df.join(salt_counts, F.struct(*keys) == F.col("_busy_key"), "left")
    return joined.select(
        *df.columns, *[salt.alias(name) for name, salt in salts.items()]
    )


def _hash_salt(salt_count_col: str, id_cols: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*id_cols), F.coalesce(salt_count_col, F.lit(1)))


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(salt_count_col, F.lit(1)) - 1))
