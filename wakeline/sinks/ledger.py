"""Append-only tables optimized for time range queries."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from wakeline.functions.columns import ColumnOrName, any_of, floor_div
from wakeline.operators.keyed import anti_join_keys
from wakeline.session import cached
from wakeline.sinks.stored import Commit, StoredTable
from wakeline.sources.files import Schema
from wakeline.sources.filesystem import child_names, touch

_MAX_SPANS = 64
_SHORT_SPAN_SECONDS = 3600


def compute_covering_spans(
    df: DataFrame, start_col: ColumnOrName, end_col: ColumnOrName
) -> list[range]:
    """Return a few epoch-second ranges that cover every row's `start_col` to `end_col` interval.

    With a single range, one outlier would pull in the entire gap between it and the other rows.
    `df` is read twice, so it should be cached or materialized.
    """
    total_span = _compute_total_span(df, start_col, end_col)
    if len(total_span) <= _SHORT_SPAN_SECONDS:
        return [total_span] if total_span else []
    bucket = floor_div(
        F.unix_seconds(start_col) - total_span.start, len(total_span) // _MAX_SPANS + 1
    )
    bucket_bounds = df.groupBy(bucket).agg(*_time_bounds(start_col, end_col)).collect()
    return [range(first, last + 1) for _, first, last in sorted(bucket_bounds)]


def _compute_total_span(
    df: DataFrame, start_col: ColumnOrName, end_col: ColumnOrName
) -> range:
    first, last = df.agg(*_time_bounds(start_col, end_col)).first()
    return range(0) if first is None else range(first, last + 1)


def _time_bounds(start_col: ColumnOrName, end_col: ColumnOrName) -> list[Column]:
    return [F.min(F.unix_seconds(start_col)), F.max(F.unix_seconds(end_col))]


def _ranges_overlap(left: range, right: range) -> bool:
    return max(left.start, right.start) < min(left.stop, right.stop)


class TimeRangeTable(StoredTable):
    """A table that supports range queries on its timestamp column `time`.

    Commits outside the range are pruned before file listing, and Parquet statistics skip most rows
    in the rest. Read cost therefore scales with the range rather than the table's history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema, time: str):
        super().__init__(spark, path, schema)
        self.time = time
        self._spans: dict[Commit, range] = {}

    def within(self, spans: Sequence[range]) -> DataFrame:
        """Return the rows whose timestamp falls in any of the given epoch-second ranges."""
        self._spans = {commit: self._span(commit) for commit in self._live()}
        overlapping = [
            commit
            for commit, commit_span in self._spans.items()
            if any(_ranges_overlap(commit_span, span) for span in spans)
        ]
        in_range = any_of(
            F.col("_second").between(span.start, span.stop - 1) for span in spans
        )
        candidates = self._scan(overlapping, StructField("_second", LongType()))
        return candidates.filter(in_range).drop("_second")

    def _span(self, commit: Commit) -> range:
        """Return a commit's time range, computed once and cached in an empty marker file's name."""
        if commit in self._spans:
            return self._spans[commit]
        if marker_files := child_names(self.spark, commit.path, "_seconds."):
            _, start, stop = marker_files[0].split(".")
            return range(int(start), int(stop))
        span = _compute_total_span(self._scan([commit]), self.time, self.time)
        touch(self.spark, f"{commit.path}/_seconds.{span.start}.{span.stop}")
        return span

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Spark's default timestamp encoding has no Parquet statistics, so also store epoch seconds.
        with_epoch_seconds = df.withColumn("_second", F.unix_seconds(self.time))
        return with_epoch_seconds.sortWithinPartitions("_second")


class DeduplicatedTable(TimeRangeTable):
    """A table that deduplicates by key, regardless of how late duplicates arrive.

    Duplicates share the same `time` value, so each batch is checked only against existing rows in
    its own time range. No keys are held in streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        time: str,
    ):
        super().__init__(spark, path, schema, time)
        self.keys = list(keys)

    def add(self, df: DataFrame, label: str) -> None:
        """Insert rows with new keys. Use `written(label)` to retrieve the inserted rows."""
        if not self.has(label):
            with self.unseen(df) as new_rows:
                self.append(new_rows, label)

    @contextmanager
    def unseen(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield a DataFrame with one row per key not yet stored, for use within the context."""
        deduplicated_df = df.dropDuplicates(self.keys)
        if self.is_new():
            yield deduplicated_df
        else:
            with cached(deduplicated_df):
                existing_df = self.within(
                    compute_covering_spans(deduplicated_df, self.time, self.time)
                )
                yield anti_join_keys(deduplicated_df, existing_df.select(*self.keys))

    def withdraw(self, df: DataFrame, label: str) -> None:
        """Delete the rows whose keys appear in `df` by rewriting the table."""
        self.replace(anti_join_keys(self.read(), df.select(*self.keys)), label)
