"""Tests for window boundaries, watermarks and the closing of streaming windows."""

from datetime import timedelta

from tests.compare import assert_equals_sql, query_duckdb_records, rows
from tests.odd_tables import append_rows
from tests.samples import at, make_df
from wakeline.functions.times import MINUTE, SECOND
from wakeline.operators import windows
from wakeline.plans.catalog import load_equivalent_sql
from wakeline.plans.clicks.queries import closed_window_counts
from wakeline.plans.steps.queries import window_close
from wakeline.sinks.stored import StoredTable
from wakeline.sources.tables import CLICK_LOG
from wakeline.streaming.clicks import ClosedWindowCounts
from wakeline.streaming.job import BatchId


def click(event_seconds: float, arrival_seconds: float = 0) -> tuple:
    return 1, "p", 1, "web", at(event_seconds), at(arrival_seconds)


def test_count_by_window_with_and_without_grouping_keys(spark):
    events = make_df(
        spark, [(key, at(0)) for key in range(100)], "key int, ts timestamp"
    )
    assert (
        rows(windows.count_by_window(events, "ts", MINUTE, ["key"]), "count")
        == [(1,)] * 100
    )
    assert rows(windows.count_by_window(events, "ts", MINUTE)) == [(at(0), at(60), 100)]


def test_lag_is_relative_to_last_millisecond_of_window(spark):
    timestamps = [(at(seconds),) for seconds in (0, 0.123999, 1.999, 2)] + [(None,)]
    lags = windows.with_window_lag(
        make_df(spark, timestamps, "ts timestamp"), "ts", 2 * SECOND
    )
    assert [lag for _, lag in rows(lags, "ts", "lag_ms")] == [-1999, -1876, 0, -1999]


def test_watermark_closes_window_once_and_drops_late_rows(spark, tmp_path):
    emitted = []
    for seconds in ([1, 130], [140], [5, 125], [400]):
        append_rows(tmp_path, CLICK_LOG, list(map(click, seconds)))
        counts = window_close(spark, str(tmp_path), str(tmp_path / "work"))
        emitted.append(rows(counts, "window_start", "click_count"))
    assert emitted == [[(at(0), 1)]] * 3 + [[(at(0), 1), (at(120), 3)]]


def test_clock_skew_does_not_drop_on_time_clicks(spark, tmp_path):
    job = ClosedWindowCounts(spark, str(tmp_path), MINUTE, 3 * SECOND)
    batches = [
        [click(10, 10), click(63, 61)],
        [click(59, 62.9)],
        [click(58, 63), click(123, 121)],
    ]
    emitted = []
    for batch_number, clicks in enumerate(batches):
        job.write_batch(
            make_df(spark, clicks, CLICK_LOG.schema), BatchId("test", batch_number)
        )
        emitted.append(rows(job.closed.read(), "window_start", "click_count"))
    assert emitted == [[], [], [(at(0), 2)]]
    job.finish()
    job.finish()
    assert rows(job.closed.read(), "window_start", "click_count") == [
        (at(0), 2),
        (at(60), 1),
    ]
    assert rows(job.late.read(), "event_ts") == [(at(58),)]


def test_closed_windows_are_correct_across_batches_and_retries(
    spark, odd_rows, tmp_path, monkeypatch
):
    clicks = sorted(odd_rows[CLICK_LOG], key=lambda row: row[-1])
    append_rows(tmp_path, CLICK_LOG, clicks)
    job = ClosedWindowCounts(
        spark, str(tmp_path / "work"), MINUTE, timedelta(seconds=3)
    )
    for batch_number, start in enumerate(range(0, len(clicks), 250)):
        batch_df = make_df(spark, clicks[start : start + 250], CLICK_LOG.schema)
        batch_id = BatchId("test", batch_number)
        # Simulate a crash after emitting closed windows but before persisting open-window state.
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "replace", lambda *_: None)
            job.write_batch(batch_df, batch_id)
        job.write_batch(batch_df, batch_id)
    job.finish()
    assert_equals_sql(
        job.closed.read(), load_equivalent_sql(closed_window_counts), tmp_path
    )
    late_sql = "FROM click_log WHERE epoch(arrival_ts) >= floor(epoch(event_ts) / 60) * 60 + 63"
    assert job.late.read().count() == len(query_duckdb_records(late_sql, tmp_path))
