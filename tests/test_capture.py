"""Test change data capture from server logs through persisted topics to per-table indexes."""

import json
from collections import Counter

import pytest

from tests.compare import query_duckdb_records, records, rows
from tests.odd_tables import append_rows
from tests.samples import at
from wakeline.plans.catalog import load_equivalent_sql
from wakeline.plans.servers.queries import capture_and_route, capture_then_replicate
from wakeline.sources.tables import SERVER_LOG
from wakeline.streaming.replication import replicate
from wakeline.streaming.servers import TopicIndexingJob


def parse_valid_row(entry: dict) -> dict | None:
    try:
        row = json.loads(
            entry["before_json" if entry["op"] == "d" else "after_json"] or ""
        )
    except ValueError:
        return None
    has_id = isinstance(row, dict) and type(row.get("id")) in (int, str)
    return row if has_id and entry["op"] in ("c", "u", "r", "d") else None


def assert_equals_a_replay(result, data_dir, work_dir):
    entries = query_duckdb_records(load_equivalent_sql(capture_and_route), data_dir)
    expected, counts_by_validity = {}, Counter()
    for entry in sorted(entries, key=lambda entry: entry["log_pos"]):
        counts_by_validity[parse_valid_row(entry) is not None] += 1
        if row := parse_valid_row(entry):
            document = json.dumps(row | {"is_deleted": False}, sort_keys=True)
            expected[entry["topic"], str(row["id"])] = (
                entry["log_pos"],
                entry["op"],
                document,
            )
    actual = [
        (topic, id, position, op, json.dumps(json.loads(document), sort_keys=True))
        for topic, id, position, op, document in rows(result)
    ]
    assert actual == sorted(
        (*key, *state) for key, state in expected.items() if state[1] != "d"
    )
    job = TopicIndexingJob(result.sparkSession, str(work_dir), f"{work_dir}/indexes")
    assert job.audit.read().count() == counts_by_validity[True]
    assert job.quarantine.read().count() == counts_by_validity[False]


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_indexes_match_log_replay(spark, data_dirs, tmp_path, tables):
    result = capture_then_replicate(spark, str(data_dirs[tables]), str(tmp_path))
    assert_equals_a_replay(result, data_dirs[tables], tmp_path)


def test_declared_table_replicates_from_published_topic(spark, tmp_path):
    def make_entry(position, op, id, **fields):
        image = json.dumps({"id": id, **fields})
        images = (image, None) if op == "d" else (None, image)
        source = ("shop", "postgresql", "db", "public", "products")
        return position, *source, 1, 1, at(position), op, id, *images

    work_dir = tmp_path / "work"
    for batch in (
        [make_entry(1, "c", "a", value=1.5), make_entry(2, "c", "b")],
        [
            make_entry(4, "u", "a", value=3),
            make_entry(3, "d", "b"),
            make_entry(1, "c", "a", value=1.5),
        ],
    ):
        append_rows(tmp_path, SERVER_LOG, batch)
        capture_then_replicate(spark, str(tmp_path), str(work_dir))
        topic_path = f"{work_dir}/topics/topic=shop.public.products"
        job = replicate(spark, topic_path, f"{tmp_path}/index", f"{tmp_path}/state")
    assert rows(job.index.documents(), "id", "derived") == [("a", 6.0)]
    keys = [record["record_key"] for record in records(spark.read.parquet(topic_path))]
    assert sorted(json.loads(key)["payload"]["id"] for key in keys) == [
        "a",
        "a",
        "b",
        "b",
    ]
