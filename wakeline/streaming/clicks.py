"""Streaming jobs for clickstream deduplication, sessionization and aggregation."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import to_micros, shift_timestamp
from wakeline.operators import windows
from wakeline.operators.envelopes import RECORD_ID
from wakeline.operators.keyed import earliest, anti_join_keys
from wakeline.operators.windows import WINDOW_COLUMNS
from wakeline.session import cached
from wakeline.sinks.keyed import CounterTable, KeyedTable
from wakeline.sinks.ledger import (
    DeduplicatedTable,
    TimeRangeTable,
    compute_covering_spans,
)
from wakeline.sinks.stored import StoredTable
from wakeline.sources.tables import CLICK_LOG
from wakeline.streaming.job import BatchId, StreamJob

_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"


class ClickDeduplication(StreamJob):
    """Deduplicates an at-least-once stream into a table with one row per click.

    Attributes:
        clicks: The row with the earliest `arrival_ts` for each `click_id`, across all batches.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        keep_earliest = partial(earliest, keys=["click_id"], order=["arrival_ts"])
        self.clicks = KeyedTable(
            spark, f"{state_dir}/clicks", CLICK_LOG.schema, ["click_id"], keep_earliest
        )

    def write_batch(self, df: DataFrame, batch: BatchId) -> None:
        """Merge the batch's clicks into the table."""
        self.clicks.update(df, batch.label)


class SlidingCounts(StreamJob):
    """Counts clicks per string key in sliding windows. Late clicks update their windows' counts.

    Attributes:
        counts: The `click_count` for each window and key.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        size: timedelta,
        slide: timedelta,
        keys: Sequence[str],
    ):
        super().__init__(spark, state_dir)
        self._count = partial(
            windows.sliding_counts, time="event_ts", size=size, slide=slide, keys=keys
        )
        key_columns = [f"{key} string" for key in keys]
        schema = ", ".join([_WINDOW_SCHEMA, *key_columns, "click_count bigint"])
        self.counts = CounterTable(
            spark, f"{state_dir}/counts", schema, [*WINDOW_COLUMNS, *keys]
        )

    def write_batch(self, df: DataFrame, batch: BatchId) -> None:
        """Add the batch's counts to the table."""
        self.counts.append(self._count(df, name="click_count"), batch.label)


class Sessions(StreamJob):
    """Groups each visitor's clicks into sessions. A late click may merge two sessions.

    Attributes:
        sessions: Per session: `visitor_id`, `session_start`, `last_event_ts` and `click_count`.
    """

    def __init__(self, spark: SparkSession, state_dir: str, gap: timedelta):
        super().__init__(spark, state_dir)
        self.sessions = KeyedTable(
            spark,
            f"{state_dir}/sessions",
            "visitor_id bigint, session_start timestamp, last_event_ts timestamp,"
            " click_count bigint",
            ["visitor_id"],
            partial(
                windows.merge_sessions, key="visitor_id", gap=gap, count="click_count"
            ),
        )

    def write_batch(self, df: DataFrame, batch: BatchId) -> None:
        """Merge each click in the batch into the table as a single-click session."""
        new_sessions = df.dropna(subset=["visitor_id", "event_ts"]).select(
            "visitor_id",
            F.col("event_ts").alias("session_start"),
            F.col("event_ts").alias("last_event_ts"),
            F.lit(1).alias("click_count"),
        )
        self.sessions.update(new_sessions, batch.label)


class ClosedWindowCounts(StreamJob):
    """Emits each tumbling window's click count once. Assumes batches are ordered by arrival time.

    A click is late if it arrives `delay` or more after its window ends. A window closes once both
    event time and arrival time are `delay` past its end. Spark's built-in watermark tracks only
    event time, so a sender whose clock runs ahead would cause on-time clicks to be dropped.

    Attributes:
        closed: The final `click_count` of each closed window.
        late: The late clicks excluded from the counts.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, size: timedelta, delay: timedelta
    ):
        super().__init__(spark, state_dir)
        self.size = size
        self.delay = delay
        schema = f"{_WINDOW_SCHEMA}, click_count bigint"
        self.closed = StoredTable(spark, f"{state_dir}/closed", schema)
        self.late = StoredTable(spark, f"{state_dir}/late", CLICK_LOG.schema)
        self._open = StoredTable(
            spark, f"{state_dir}/open", f"{schema}, event_ts timestamp"
        )

    def write_batch(self, df: DataFrame, batch: BatchId) -> None:
        """Route late clicks to `late`, count the rest and emit any newly closed windows."""
        clicks = windows.with_tumbling_window(df, "event_ts", self.size)
        closed_until = self._closed_until()
        exceeds_delay = F.col("arrival_ts") >= shift_timestamp("window_end", self.delay)
        # An out-of-order click may be on time but belong to a window that has already closed.
        is_late = exceeds_delay | _window_ends_by(closed_until)
        self.late.append(clicks.filter(is_late), batch.label)
        counts = (
            clicks.filter(~is_late)
            .select(*WINDOW_COLUMNS, F.lit(1).alias("click_count"), "event_ts")
            .unionByName(self._open.read())
            .groupBy(*WINDOW_COLUMNS)
            .agg(
                F.sum("click_count").alias("click_count"),
                F.max("event_ts").alias("event_ts"),
            )
        )
        with cached(counts):
            watermarks = [
                self._horizon(counts, "event_ts"),
                self._horizon(df, "arrival_ts"),
            ]
            watermark = None if None in watermarks else min(watermarks)
            self._emit(counts, closed_until, watermark, batch.label)

    def counts(self) -> DataFrame:
        """Return the `closed` windows, plus provisional counts for those `finish` would close."""
        open_windows = self._open.read().filter(~_window_ends_by(self._closed_until()))
        closable = open_windows.filter(
            _window_ends_by(self._horizon(open_windows, "event_ts"))
        )
        return self.closed.read().unionByName(closable.drop("event_ts"))

    def finish(self) -> None:
        """Signal the end of the stream and close windows using only the event-time watermark."""
        counts = self._open.read()
        watermark = self._horizon(counts, "event_ts")
        if not counts.filter(_window_ends_by(watermark)).isEmpty():
            self._emit(counts, self._closed_until(), watermark, f"finish-{watermark}")

    def _horizon(self, df: DataFrame, time: str) -> int | None:
        return df.select(F.unix_micros(F.max(time)) - to_micros(self.delay)).first()[0]

    def _closed_until(self) -> int | None:
        if self.closed.is_new():
            return None
        return self.closed.read().select(F.unix_micros(F.max("window_end"))).first()[0]

    def _emit(
        self,
        counts: DataFrame,
        closed_until: int | None,
        watermark: int | None,
        label: str,
    ) -> None:
        open_windows = counts.filter(~_window_ends_by(closed_until))
        self.closed.append(open_windows.filter(_window_ends_by(watermark)), label)
        self._open.replace(open_windows.filter(~_window_ends_by(watermark)), label)


def _window_ends_by(epoch_micros: int | None) -> Column:
    return (
        F.lit(False)
        if epoch_micros is None
        else F.unix_micros("window_end") <= epoch_micros
    )


class ClicksAfterChange(StreamJob):
    """Counts a product's clicks within `span` after each of its create and update events.

    Either side of the join may arrive arbitrarily late, so both are persisted, and each batch reads
    back only the time range it can match. Run the job on `combined(changes, clicks)`.
    """

    def __init__(self, spark: SparkSession, state_dir: str, span: timedelta):
        super().__init__(spark, state_dir)
        self.span = span
        schema = "partition_id bigint, record_offset bigint, id string, at timestamp"
        self._changes = DeduplicatedTable(
            spark, f"{state_dir}/changes", schema, RECORD_ID, "at"
        )
        self._clicks = TimeRangeTable(
            spark, f"{state_dir}/clicks", "id string, at timestamp", "at"
        )
        # `seen` sums to 1 per change, so that changes with no clicks are retained.
        self._counts = CounterTable(
            spark,
            f"{state_dir}/counts",
            f"{schema}, count bigint, seen bigint",
            [*RECORD_ID, "id", "at"],
        )

    @staticmethod
    def combined(changes: DataFrame, clicks: DataFrame) -> DataFrame:
        """Union create and update events with the clickstream. Click rows have a null offset."""
        upserts = changes.filter(F.col("op").isin("c", "u"))
        click_events = clicks.select(
            F.col("product_id").alias("id"), F.col("event_ts").alias("at")
        )
        return upserts.select(
            *RECORD_ID, "id", F.col("broker_ts").alias("at")
        ).unionByName(click_events.dropna(), allowMissingColumns=True)

    def write_batch(self, df: DataFrame, batch: BatchId) -> None:
        """Count all clicks for the new changes, and only new clicks for prior changes."""
        with cached(df):
            self._changes.add(df.filter(F.isnotnull("record_offset")), batch.label)
            self._clicks.append(df.filter(F.isnull("record_offset")), batch.label)
        changes = self._changes.written(batch.label)
        clicks = self._clicks.written(batch.label)

        lookahead_spans = compute_covering_spans(
            changes, "at", shift_timestamp("at", self.span)
        )
        deltas = self._count(changes, self._clicks.within(lookahead_spans), seen=1)
        if not self._counts.is_new():
            lookback_spans = compute_covering_spans(
                clicks, shift_timestamp("at", -self.span), "at"
            )
            prior = anti_join_keys(
                self._changes.within(lookback_spans), changes.select(*RECORD_ID)
            )
            deltas = deltas.union(
                self._count(prior, clicks, seen=0).filter("count > 0")
            )
        self._counts.append(deltas, batch.label)

    def counts(self) -> DataFrame:
        """Return `partition_id`, `record_offset`, `id`, `broker_ts`, `click_count` per change."""
        counts = self._counts.read().drop("seen")
        return counts.withColumnsRenamed({"at": "broker_ts", "count": "click_count"})

    def _count(self, changes: DataFrame, clicks: DataFrame, seen: int) -> DataFrame:
        counts = windows.count_following_events(changes, clicks, "id", "at", self.span)
        return counts.withColumn("seen", F.lit(seen).cast("bigint"))
