"""Test bulk writes to a search service using fake endpoints, without network connections."""

import io
import json
import urllib.error
import urllib.request
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import functions as F

from tests.compare import assert_equals_sql, query_duckdb_records, rows
from tests.samples import envelope, topic
from wakeline.operators.envelopes import TOPIC_ORDER
from wakeline.operators.keyed import latest
from wakeline.plans.catalog import load_equivalent_sql
from wakeline.plans.replication.queries import (
    bootstrap_search_service,
    replicate_to_index,
    replicate_to_search_service,
    snapshot_then_follow,
    write_audit,
)
from wakeline.sinks.bulk import ActionResponse, BulkPolicy, HttpEndpoint
from wakeline.sinks.spool import spool_requests
from wakeline.sources.captured import PRODUCT_MAPPING, PRODUCTS
from wakeline.sources.tables import PRODUCT_TOPIC
from wakeline.streaming.delivery import ServiceReplication
from wakeline.streaming.job import BatchId

NO_BACKOFF_POLICY = BulkPolicy(max_actions=2, max_attempts=3, first_pause_seconds=0)


def replay_bulk_requests(requests_dir: Path) -> tuple[dict, int]:
    """Replay spooled bulk requests and return the resulting documents and the action count."""
    docs, n_actions = {}, 0
    for request_file in sorted(requests_dir.glob("*/part-*")):
        lines = map(json.loads, request_file.read_bytes().splitlines())
        for action in lines:
            n_actions += 1
            if "delete" in action:
                docs.pop(action["delete"]["_id"], None)
            else:
                docs.setdefault(action["update"]["_id"], {}).update(next(lines)["doc"])
    return docs, n_actions


def assert_every_write_has_its_receipt(receipts, data_dir, work_dir):
    changes_sql = load_equivalent_sql(write_audit)
    writes_sql = f"""
        SELECT id, partition_id, record_offset, write_action FROM ({changes_sql})
        UNION ALL SELECT id, NULL, NULL, 'upsert' FROM product_rows
    """
    assert_equals_sql(receipts.select(receipts.columns[:4]), writes_sql, data_dir)
    latest_df = latest(receipts, ["id"], TOPIC_ORDER)
    assert latest_df.filter("status != 'spooled'").isEmpty()
    index_sql = (
        f"SELECT * EXCLUDE origin FROM ({load_equivalent_sql(snapshot_then_follow)})"
    )
    upserts_df = latest_df.filter("write_action = 'upsert'")
    assert_equals_sql(
        upserts_df.select("id", "description", "value", "ts", "derived"),
        index_sql,
        data_dir,
    )

    docs, n_actions = replay_bulk_requests(work_dir / "requests")
    assert n_actions == receipts.filter("status = 'spooled'").count()
    expected = {
        row["id"]: row["description"]
        for row in query_duckdb_records(index_sql, data_dir)
    }
    assert {id: document["description"] for id, document in docs.items()} == expected


def test_failed_write_leaves_no_request_files(spark, tmp_path):
    actions = spark.range(8).withColumn("action", F.lit('{"delete":{"_id":"a"}}\n'))
    requests_dir = tmp_path / "requests"
    with pytest.raises(PySparkException):
        spool_requests(
            actions.filter("assert_true(id < 7) IS NULL"), str(requests_dir), "1", 1
        )
    assert not requests_dir.exists()
    for _ in range(2):
        spool_requests(actions, str(requests_dir), "1", 1)
    assert (
        len(list(requests_dir.glob("*/part-*")))
        == replay_bulk_requests(requests_dir)[1]
        == 8
    )


def test_retries_transient_errors_and_dead_letters_permanent_errors(spark, tmp_path):
    statuses_by_id = {
        "busy": [429, 503, 200],
        "fine": [201],
        "gone": [404],
        "refused": [400],
    }

    def fake_endpoint(name, actions):
        assert len(actions) <= 2
        headers = [json.loads(action.split("\n")[0]) for action in actions]
        targets = [target for header in headers for target in header.values()]
        return [
            ActionResponse(statuses_by_id[target["_id"]].pop(0)) for target in targets
        ]

    job = ServiceReplication(
        spark,
        str(tmp_path),
        PRODUCTS,
        PRODUCT_MAPPING,
        fake_endpoint,
        NO_BACKOFF_POLICY,
    )
    envelopes = [envelope("d" if id == "gone" else "c", id) for id in statuses_by_id]
    job.write_batch(topic(spark, envelopes), BatchId("test", 0))
    assert rows(job.receipts.read(), "id", "outcome", "attempts") == [
        ("busy", "delivered", 3),
        ("fine", "delivered", 1),
        ("gone", "delivered", 1),
        ("refused", "dead_letter", 1),
    ]
    assert (
        job.dead_letters().first().action.startswith('{"update":{"_id":"refused"}}\n')
    )


def test_outage_fails_batch_without_data_loss(spark, tmp_path):
    def offline_endpoint(name, actions):
        raise ConnectionError("no route")

    job = ServiceReplication(
        spark,
        str(tmp_path),
        PRODUCTS,
        PRODUCT_MAPPING,
        offline_endpoint,
        NO_BACKOFF_POLICY,
    )
    changes = topic(spark, [envelope("c", "a")])
    batch_id = BatchId("test", 0)
    with pytest.raises(PythonException, match="Gave up after 3 attempts"):
        job.write_batch(changes, batch_id)
    job.endpoint = lambda name, actions: [ActionResponse(200)] * len(actions)
    job.write_batch(changes, batch_id)
    assert rows(job.receipts.read(), "id", "outcome") == [("a", "delivered")]


@pytest.fixture
def http_endpoint(monkeypatch):
    def fake_urlopen(request, timeout):
        actions = request.data.decode().split()
        for action, status in {"locked": 401, "huge": 413, "overloaded": 429}.items():
            if action in actions:
                raise urllib.error.HTTPError(
                    request.full_url, status, "refused", {}, None
                )
        results = {
            "good": {"status": 200},
            "bad": {"status": 400, "error": {"type": "mapping"}},
        }
        items = [{"update": results[action]} for action in actions]
        return io.BytesIO(json.dumps({"items": items}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return HttpEndpoint("http://search.example/products/_bulk")


def test_oversized_request_is_split(http_endpoint):
    assert http_endpoint("name", ["good\n", "bad\n", "huge\n", "good\n"]) == [
        ActionResponse(200),
        ActionResponse(400, '{"type": "mapping"}'),
        ActionResponse(413, "refused"),
        ActionResponse(200),
    ]


@pytest.mark.parametrize(
    ("action", "error"), [("overloaded", OSError), ("locked", RuntimeError)]
)
def test_http_errors_are_classified_as_retryable_or_fatal(http_endpoint, action, error):
    with pytest.raises(error):
        http_endpoint("name", [action])
