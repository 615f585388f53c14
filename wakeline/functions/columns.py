"""Small helpers for building and comparing columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the query plan shallow."""
    operands = list(conditions)
    if len(operands) < 2:
        return operands[0] if operands else F.lit(False)
    return any_of(operands[: len(operands) // 2]) | any_of(
        operands[len(operands) // 2 :]
    )


def isin_with_pushdown(column: str, values: Iterable[int]) -> Column:
    """Build an `isin` predicate on a bigint column that supports Parquet page skipping.

    A long IN list is pushed down only as a min/max range, so the values are split into a binary
    search tree of short lists.
    """

    def build_predicate(subset: list[int]) -> str:
        if len(subset) <= 8:
            return f"{column} IN ({', '.join(f'{value}L' for value in subset)})"
        mid = len(subset) // 2
        left = build_predicate(subset[:mid])
        pivot = subset[mid]
        right = build_predicate(subset[mid:])
        return f"({column} < {pivot}L AND {left} OR {column} >= {pivot}L AND {right})"

    sorted_values = sorted(values)
    return F.expr(build_predicate(sorted_values)) if sorted_values else F.lit(False)


def map_lookup(key: ColumnOrName, mapping: Mapping[str, str | float]) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing.

    Unlike a CASE WHEN chain, this evaluates `key` only once.
    """
    map_column = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.try_element_at(map_column, key)


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers and round down, without the precision loss of floating-point division."""
    dividend = as_column(dividend)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def differing_fields(left: Column, right: Column, names: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs (null-safe)."""
    return F.concat_ws(
        ",", *[F.when(~left[name].eqNullSafe(right[name]), name) for name in names]
    )
