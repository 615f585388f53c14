"""Tests that writes to stored tables are idempotent and atomic, and never delete files."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import rows
from tests.samples import at, executed_plan, make_df
from wakeline.sinks.files import write_table
from wakeline.sinks.keyed import CounterTable
from wakeline.sinks.ledger import DeduplicatedTable, compute_covering_spans
from wakeline.sinks.published import DailyTable
from wakeline.sinks.stored import StoredTable


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), "id bigint")


def test_append_is_idempotent_per_label(spark, table):
    assert rows(table.read()) == []
    table.append(spark.range(2), "first")
    table.append(spark.range(9), "first")
    table.append(spark.range(1), "second")
    assert rows(table.read()) == [(0,), (0,), (1,)]
    assert rows(table.written("second")) == [(0,)]


def test_failed_write_is_not_visible_and_can_be_retried(spark, table):
    table.append(spark.range(1), "old")
    failing_df = spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df, "new")
    before_retry_df = table.read()
    table.replace(spark.range(5, 6), "new")
    assert rows(before_retry_df) == [(0,)]
    assert rows(table.read()) == [(5,)]


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../outside")


def test_compaction_preserves_rows_and_skips_large_base(spark, table):
    table.fold_at = 3
    table.append(spark.range(100, 200_100), "base")
    for i in range(6):
        table.append(spark.range(i, i + 1), f"small-{i}")
    assert table.read().count() == 200_006
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    superseded = table.superseded_paths()
    assert superseded and not any(".base." in path for path in superseded)
    assert all(Path(path).exists() for path in superseded)


def test_small_updates_do_not_shuffle_large_base(spark, tmp_path):
    counters = CounterTable(spark, str(tmp_path), "id bigint, total bigint", ["id"])
    counters.large_bytes = 20_000
    base_df = spark.range(50_000).select(
        F.nullif("id", F.lit(0)).alias("id"), F.lit(1).alias("total")
    )
    counters.update(base_df, "base")
    counters.update(
        make_df(spark, [(None, 4), (1, -1), (-5, 2)], "id long, total long"), "update"
    )
    changed_df = counters.read().filter("total <> 1")
    assert "LeftAnti, BuildRight" in executed_plan(changed_df)
    assert rows(changed_df) == [(None, 5), (-5, 2)]
    assert counters.read().count() == 50_000
    counters.compact()
    assert "Exchange" not in executed_plan(counters.read().filter("total <> 1"))


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_lookup_merges_only_requested_keys(spark, tmp_path, broadcast_keys):
    counters = CounterTable(spark, str(tmp_path), "id bigint, total bigint", ["id"])
    counters.broadcast_keys = broadcast_keys
    for label in "ab":
        counters.update(
            make_df(spark, [(None, 1), (1, 2), (2, 3)], "id long, total long"), label
        )
    lookup_keys = make_df(spark, [(None,), (2,), (2,), (9,)], "id long")
    assert rows(counters.lookup(lookup_keys)) == [(None, 2), (2, 6)]


def test_deduplicated_table_drops_duplicate_keys_and_prunes_by_time_range(
    spark, tmp_path
):
    schema = "id bigint, seen timestamp"
    dedup_table = DeduplicatedTable(spark, str(tmp_path), schema, ["id"], "seen")
    dedup_table.add(
        make_df(spark, [(1, at(0.5)), (1, at(0.5)), (2, at(9.9))], schema), "a"
    )
    dedup_table.add(make_df(spark, [], schema), "b")
    dedup_table.add(make_df(spark, [(2, at(9.9)), (3, at(5))], schema), "c")
    assert rows(dedup_table.read(), "id") == [(1,), (2,), (3,)]
    assert rows(dedup_table.written("c"), "id") == [(3,)]
    reopened_table = DeduplicatedTable(spark, str(tmp_path), schema, ["id"], "seen")
    batch_df = make_df(spark, [(0, at(9))], schema)
    last_second_df = reopened_table.within(
        compute_covering_spans(batch_df, "seen", "seen")
    )
    assert rows(last_second_df, "id") == [(2,)]
    assert all(".a." in file for file in last_second_df.inputFiles())
    assert "GreaterThanOrEqual(_second" in executed_plan(last_second_df)


def test_late_record_does_not_trigger_scan_of_intervening_days(spark, tmp_path):
    schema = "id bigint, seen timestamp"
    dedup_table = DeduplicatedTable(spark, str(tmp_path), schema, ["id"], "seen")
    daily_rows = [(day, at(86_400 * day)) for day in range(3)]
    for row in daily_rows:
        dedup_table.add(make_df(spark, [row], schema), f"day{row[0]}")
    batch_df = make_df(spark, [daily_rows[0], daily_rows[2]], schema)
    scanned_df = dedup_table.within(compute_covering_spans(batch_df, "seen", "seen"))
    assert rows(scanned_df, "id") == [(0,), (2,)]
    assert not any(".day1." in file for file in scanned_df.inputFiles())


def test_daily_table_overwrites_date_range_including_dates_without_new_rows(
    spark, tmp_path
):
    schema = "day date, run int"
    daily_table = DailyTable(spark, str(tmp_path / "daily"), schema, "day")
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    daily_table.replace_from(make_df(spark, [(day1, 1), (day2, 1), (day3, 1)], schema))
    for run in (2, 3):
        daily_table.replace_from(
            make_df(spark, [(day1, run), (day2, run)], schema), since=day2
        )
    assert rows(daily_table.read()) == [(day1, 1), (day2, 3)]
    parquet_df = spark.read.parquet(daily_table.path)
    assert rows(parquet_df, "day", "run") == [(day1, 1), (day2, 3)]


def test_write_table_fails_if_output_exists(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path / "result"))
    with pytest.raises(PySparkException, match="already exists"):
        write_table(spark.range(2), str(tmp_path / "result"))
