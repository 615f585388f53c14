"""Batch and search costs scale with their own size, not with the age or size of the state."""

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_equals_sql, rows
from tests.odd_tables import append_rows
from tests.samples import (
    at,
    envelope,
    executed_plan,
    make_df,
    count_scanned_rows,
    topic,
    make_topic_rows,
)
from wakeline.operators import saved_queries, topics
from wakeline.operators.search import bool_must, in_range
from wakeline.plans.catalog import get_all_queries, load_equivalent_sql
from wakeline.plans.inputs import open_product_index
from wakeline.sinks import stored
from wakeline.sinks.keyed import CounterTable
from wakeline.sources.captured import PRODUCTS
from wakeline.sources.tables import (
    CONSUMER_COMMITS,
    CUSTOMER_TOPIC,
    PRODUCT_TOPIC,
    SAVED_QUERIES,
)
from wakeline.streaming.job import BatchId
from wakeline.streaming.replication import ReplicationJob
from wakeline.streaming.search import PercolationJob

QUERIES = get_all_queries()


def test_append_filesystem_calls_do_not_grow_with_commit_count(
    spark, tmp_path, monkeypatch
):
    fs_calls = []
    for name in ("child_names", "is_file", "total_bytes"):

        def record_call(*args, original=getattr(stored, name), name=name):
            fs_calls.append(name)
            return original(*args)

        monkeypatch.setattr(stored, name, record_call)

    calls_per_append = []
    for num_commits in (10, 500):
        for version in range(1, num_commits + 1):
            commit_dir = (
                tmp_path
                / str(num_commits)
                / f"commit={version:08d}.00000000.old-{version}.0"
            )
            commit_dir.mkdir(parents=True)
            (commit_dir / "_SUCCESS").touch()
        table = stored.StoredTable(spark, str(tmp_path / str(num_commits)), "id bigint")
        assert table.has("old-1")
        fs_calls.clear()
        table.append(spark.range(1), "new")
        calls_per_append.append(list(fs_calls))
    assert (
        calls_per_append[0] == calls_per_append[1]
        and "child_names" not in calls_per_append[0]
    )


def test_alternating_writers_see_each_others_commits(spark, tmp_path):
    writer_a, writer_b = (
        stored.StoredTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    for i, writer in enumerate([writer_a, writer_b, writer_a, writer_b]):
        writer.append(spark.range(i, i + 1), f"turn-{i}")
    writer_a.append(spark.range(9), "turn-3")
    assert rows(writer_a.read()) == rows(writer_b.read()) == [(0,), (1,), (2,), (3,)]


def test_search_pushes_filter_to_base_when_updates_exceed_broadcast_limit(
    spark, tmp_path
):
    job = ReplicationJob(
        PRODUCTS, open_product_index(spark, str(tmp_path)), str(tmp_path)
    )
    job.index.large_bytes = job.index.broadcast_keys = 0
    base = [envelope("c", str(i), value=float(i)) for i in range(20)]
    updates = [
        envelope("u", "1", value=99.0),
        envelope("u", "19", value=0.0),
        envelope("d", "18"),
    ]
    job.write_batch(topic(spark, base), BatchId("test", 0))
    job.write_batch(topic(spark, updates, 20), BatchId("test", 1))
    hits_df = bool_must(
        job.index.documents(), [F.col("value") >= 17, in_range("value")]
    )
    assert rows(hits_df, "id") == [("1",), ("17",)]
    assert "GreaterThanOrEqual(value,17.0)" in executed_plan(hits_df)


def test_large_base_is_compacted_when_updates_reach_size_threshold(spark, tmp_path):
    counters = CounterTable(spark, str(tmp_path), "id bigint, total bigint", ["id"])
    counters.large_bytes, counters.fold_at = 0, 4
    for i, size in enumerate([30_000, 9_000, 1, 1, 1]):
        counters.update(spark.range(size).withColumn("total", F.lit(1)), f"part-{i}")
    assert any(".part-0." in path for path in counters.superseded_paths())
    assert rows(counters.read().agg(F.count("*"), F.sum("total"))) == [(30_000, 39_003)]


def test_string_key_lookup_scan_does_not_grow_with_table_size(spark, tmp_path):
    def make_keyed_df(num_rows):
        return spark.range(num_rows).select(
            F.md5(F.bin("id")).alias("id"), F.lit(1).alias("total")
        )

    scanned_row_counts = []
    for size in (20_000, 200_000):
        path = str(tmp_path / str(size))
        schema = "id string, total bigint"
        table = CounterTable(spark, path, schema, ["id"], for_lookups=True)
        table.large_bytes = 0
        table.append(make_keyed_df(size), "all")
        matched_df = table.lookup(make_keyed_df(30))
        scanned_row_counts.append(count_scanned_rows(matched_df))
        assert matched_df.count() == 30
    assert scanned_row_counts[1] <= 1.3 * scanned_row_counts[0] < 10_000


def test_saved_queries_are_indexed_once_per_version(spark, tmp_path, monkeypatch):
    builds = []
    original_triggers = saved_queries.triggers
    monkeypatch.setattr(
        saved_queries, "triggers", lambda df: builds.append(1) or original_triggers(df)
    )
    for i, term in enumerate(["oak", "oak", "lamp"]):
        queries_df = make_df(spark, [(1, "team", [[term]])], SAVED_QUERIES.schema)
        job = PercolationJob(spark, str(tmp_path), PRODUCTS, "description", queries_df)
        job.write_batch(
            topic(spark, [envelope("c", "a", "Oak")], i), BatchId("test", i)
        )
    assert len(builds) == 2
    assert rows(job.alerts.read(), "record_offset") == [(0,), (1,)]


@pytest.mark.parametrize("pushed", [True, False])
def test_offset_pushdown_skips_consumed_files(spark, tmp_path, monkeypatch, pushed):
    monkeypatch.setattr(topics, "MAX_PUSHED_OFFSETS", 5 if pushed else 1)
    for first_offset in range(0, 1000, 100):
        append_rows(
            tmp_path, PRODUCT_TOPIC, make_topic_rows([None] * 100, first_offset)
        )
    append_rows(
        tmp_path,
        PRODUCT_TOPIC,
        [(partition, 0, "t", None, None, at(0)) for partition in (-1, 2, 4, 5)],
    )
    commits = [(1, "g", 0, 950, at(0)), (2, "g", 4, 1, at(0))]
    offsets = topics.get_committed_offsets(
        make_df(spark, commits, CONSUMER_COMMITS.schema), "g"
    )
    unconsumed_df = topics.filter_unconsumed(
        PRODUCT_TOPIC.read(spark, str(tmp_path)), offsets
    )
    assert count_scanned_rows(unconsumed_df) == (104 if pushed else 1004)
    assert rows(unconsumed_df.groupBy("partition_id").count()) == [
        (-1, 1),
        (0, 50),
        (2, 1),
        (5, 1),
    ]


def test_term_search_reads_only_the_stored_index(spark, data_dirs, tmp_path):
    search = QUERIES["search_term_index"]
    QUERIES["build_term_index"](spark, str(data_dirs["sample"]), str(tmp_path))
    for _ in range(2):
        hits_df = search(spark, str(tmp_path / "no documents"), str(tmp_path))
        assert_equals_sql(hits_df, load_equivalent_sql(search), data_dirs["sample"])


def test_replication_resumes_with_thousands_of_fields(spark, tmp_path):
    wide_row = {f"f{i}": i for i in range(5000)}
    batches = [
        [{"id": 1, **wide_row}, {"id": 2, "a": "old"}],
        [{"id": 2, "f7": "text", "Z z": True}],
    ]
    for i, batch_rows in enumerate(batches):
        changes = [
            json.dumps({"payload": {"op": "u", "after": row}}) for row in batch_rows
        ]
        append_rows(tmp_path, CUSTOMER_TOPIC, make_topic_rows(changes, 10 * i))
        fields_df = QUERIES["replicate_evolving_schema"](
            spark, str(tmp_path), str(tmp_path / "work")
        )
    expected = [(1, name, str(value)) for name, value in wide_row.items()]
    assert rows(fields_df) == sorted([*expected, (2, "f7", "text"), (2, "Z z", "true")])
