"""Tests for replication of hand-written change logs and for the index maintenance jobs."""

import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import records, rows
from tests.samples import ROW_MICROS, at, envelope, make_df, topic, make_topic_rows
from wakeline.jobs import maintenance
from wakeline.operators.documents import compute_document_sizes, with_source_bytes
from wakeline.operators.envelopes import RejectedRecordError
from wakeline.plans.index.queries import merge_changes_into_index, update_search_hits
from wakeline.plans.inputs import open_product_index
from wakeline.sources.captured import PRODUCT_MAPPING, PRODUCTS
from wakeline.sources.tables import DOC_PATCHES, INDEX_DOCS, TOPIC_RECORD_SCHEMA
from wakeline.streaming.job import BatchId
from wakeline.streaming.patches import PartialUpdateJob
from wakeline.streaming.progress import InstrumentedReplicationJob
from wakeline.streaming.replication import ReplicationJob

ROW_SCHEMA = "id string, description string, value double, timestamp long"
# The invalid records are synthetic test data.
CHANGE_LOG = [
    envelope("r", "a", "Product A", 10.5),
    envelope("c", "b", "Product B", 20.75),
    envelope("u", "a", "Product A", 21.0),
    envelope("d", "b"),
    None,
    envelope("c", "b", "Product B2", 1.0),
    envelope("u", "a", None, 21.0),
    envelope("d", "z"),
    envelope("c", "c", "Product C", None, None),
    envelope("c", "d", "Product D", 8.99, -1500),
    '{"payload":{"op":"t"}}',
    '{"payload":{"op":"m"}}',
    envelope("x", "f", "Product F", 1.0),
    "{bad",
    '{"op":"c"}',
    envelope("c", None, "Product G", 1.0),
    envelope("c", "e", "Product E", 12.25),
    envelope("d", "e"),
    envelope("u", "a", "Product A", "oops"),
]


def batch(batch_number: int) -> BatchId:
    return BatchId("test", batch_number)


@pytest.fixture
def index(spark, tmp_path):
    return open_product_index(spark, str(tmp_path))


@pytest.fixture
def job(index, tmp_path):
    return ReplicationJob(PRODUCTS, index, str(tmp_path))


def test_replicates_out_of_order_and_duplicate_changes(spark, job):
    shuffled = random.Random(2).sample(
        make_topic_rows(CHANGE_LOG) * 2, 2 * len(CHANGE_LOG)
    )
    for i in range(3):
        job.write_batch(make_df(spark, shuffled[i::3], TOPIC_RECORD_SCHEMA), batch(i))
    assert rows(
        job.index.documents(), "id", "description", "value", "ts", "derived"
    ) == [
        ("a", None, 21.0, at(0.123), 42.0),
        ("b", "Product B2", 1.0, at(0.123), 2.0),
        ("c", "Product C", None, None, None),
        ("d", "Product D", 8.99, datetime(1969, 12, 31, 23, 59, 59, 999000), 17.98),
    ]
    assert dict(rows(job.quarantine.read(), "record_offset", "reason")) == {
        10: "unsupported_op",
        11: "unsupported_op",
        12: "unknown_op",
        13: "malformed",
        14: "missing_payload",
        15: "missing_key",
        18: "malformed",
    }
    first_batch_by_offset = {row[1]: n for n in (2, 1, 0) for row in shuffled[n::3]}
    written_offsets = [0, 1, 2, 3, 5, 6, 7, 8, 9, 16, 17]
    audit_rows = rows(job.audit.read(), "record_offset", "batch_id")
    assert audit_rows == [
        (offset, first_batch_by_offset[offset]) for offset in written_offsets
    ]


def test_replicates_snapshot_and_successive_bulk_updates(spark, job):
    values = {"A": 10.50, "B": 20.75, "C": 15.00, "D": 8.99, "E": 12.25}

    def write_changes(batch_number: int, op: str) -> None:
        log = [
            envelope(op, k * 36, f"Product {k}", v * 2**batch_number)
            for k, v in values.items()
        ]
        job.write_batch(
            topic(spark, log, first_offset=5 * batch_number), batch(batch_number)
        )

    write_changes(0, "r")
    snapshot_df = job.index.documents()
    write_changes(1, "u")
    write_changes(2, "u")
    assert [
        row[1] for row in rows(compute_document_sizes(snapshot_df, PRODUCT_MAPPING))
    ] == [82, 83, 82, 83, 83]
    source_bytes_df = with_source_bytes(snapshot_df, PRODUCT_MAPPING, ["note"])
    assert [row[-1] for row in rows(source_bytes_df)] == [157, 158, 157, 158, 158]
    derived_values = [row[1] for row in rows(job.index.documents(), "id", "derived")]
    assert derived_values == [84.0, 166.0, 120.0, 71.92, 98.0]
    assert job.audit.read().count() == 15


def test_extreme_records_do_not_stop_the_stream(spark, job):
    far_future_us = 9223372036825200000
    nested_json = "[" * 5000 + "]" * 5000
    log = [
        envelope("c", "far", value=1e308, timestamp=far_future_us).replace(
            "1704067200000", "9" * 18
        ),
        envelope("c", "long", "x" * 2_000_000, timestamp=-far_future_us),
        envelope("c", "beyond", timestamp=2**63),
        f'{{"payload": {nested_json}}}',
    ]
    job.write_batch(topic(spark, log), batch(0))
    indexed_df = job.index.documents().selectExpr(
        "unix_micros(ts)", "length(description)", "derived"
    )
    assert rows(indexed_df) == [
        (-far_future_us, 2_000_000, None),
        (far_future_us, None, float("inf")),
    ]
    assert rows(job.quarantine.read(), "reason") == [("malformed",)] * 2
    assert (
        len(rows(compute_document_sizes(job.index.documents(), PRODUCT_MAPPING))) == 2
    )


def test_envelope_with_trailing_text_is_malformed(spark, job):
    valid_json = envelope("c", "a")
    # These suffixes are crafted to close any brackets a parser might wrap around the input.
    suffixes = [
        '],"closed":true} junk',
        '],"x":[1',
        ',{}],"x":[1',
        f'],"values":[{valid_json}',
        ",null]}",
    ]
    job.write_batch(
        topic(spark, [valid_json + suffix for suffix in [*suffixes, f",{valid_json}"]]),
        batch(0),
    )
    assert rows(job.quarantine.read(), "reason") == [("malformed",)] * 6


def test_strict_mode_fails_before_writing(spark, job):
    job.strict = True
    with pytest.raises(RejectedRecordError, match="partition 0"):
        job.write_batch(topic(spark, CHANGE_LOG), batch(0))
    assert job.index.is_new()


def test_progress_metrics_account_for_every_row(spark, index, tmp_path):
    job = InstrumentedReplicationJob(PRODUCTS, index, str(tmp_path))
    late_log = [envelope("u", "a", commit=0), envelope("u", "a", commit=5)]
    for batch_number, log in [(0, CHANGE_LOG), (0, CHANGE_LOG), (1, late_log), (2, [])]:
        job.write_batch(topic(spark, log, 100 * batch_number), batch(batch_number))
    progress_df = job.progress.read()
    counts = rows(
        progress_df, "batch_id", "input_rows", "tombstones", "rejects", "changes"
    )
    assert counts == [(0, 19, 1, 7, 11), (1, 2, 0, 0, 2), (2, 0, 0, 0, 0)]
    (metrics,) = records(progress_df.filter("batch_id = 1"))
    assert metrics["max_delay_ms"] - metrics["min_delay_ms"] == 5000
    assert metrics["finished_at"] == at(metrics["max_delay_ms"] / 1000)
    assert metrics["rows_per_second"] == pytest.approx(
        2000 / metrics["duration_ms"], rel=0.02
    )


def test_redrive_skips_superseded_changes(spark, job):
    def make_payload(*args):
        return envelope(*args).removeprefix('{"payload": ').removesuffix("}")

    log = [
        make_payload("c", "a", "old"),
        envelope("u", "a", "new"),
        envelope("c", "b"),
        make_payload("d", "b"),
    ]
    job.write_batch(topic(spark, [*log, "{"]), batch(0))
    for _ in range(2):
        assert rows(job.redrive(), "record_offset", "applied") == [
            (0, False),
            (3, True),
        ]
    assert rows(job.index.documents(), "id", "description") == [("a", "new")]
    assert rows(job.quarantine.read(), "record_value") == [("{",)]
    assert job.audit.read().count() == 4


def test_patches_in_reverse_order_update_only_specified_fields(spark, index, tmp_path):
    history = [
        '{"description": "Product A", "value": 10.5}',
        '{"note": "sale"}',
        '{"description": null}',
        '{"is_deleted": true}',
        '{"value": 1.0}',
    ]
    job = PartialUpdateJob(index, str(tmp_path))
    # Document n receives patches 0 through n.
    for step in reversed(range(5)):
        patch_rows = [
            (10 * step + n, str(n), "desk", history[step], at(step))
            for n in range(step, 5)
        ]
        job.write_batch(make_df(spark, patch_rows, DOC_PATCHES.schema), batch(step))
    assert rows(index.documents(), "id", "description", "value", "note") == [
        ("0", "Product A", 10.5, None),
        ("1", "Product A", 10.5, "sale"),
        ("2", None, 10.5, "sale"),
        ("4", None, 1.0, None),
    ]


def test_update_by_query_overrides_current_version_but_not_later_changes(spark, job):
    def increment_and_tag(hits_df):
        return hits_df.withColumns(
            {"value": F.col("value") + 1, "note": F.lit("tagged")}
        )

    job.load_snapshot(
        make_df(spark, [(doc_id, "x", 1.0, ROW_MICROS) for doc_id in "ab"], ROW_SCHEMA)
    )
    for label in ("first", "first", "second"):
        maintenance.update_by_query(job.index, [], increment_and_tag, label)
    job.write_batch(topic(spark, [envelope("u", "b", "y", 9.0)]), batch(0))
    assert rows(job.index.documents(), "value", "note") == [
        (3.0, "tagged"),
        (9.0, "tagged"),
    ]


def test_backfill_repairs_all_rows_in_one_run(spark, index, data_dirs):
    index.load(INDEX_DOCS.read(spark, str(data_dirs["odd"])), "load")
    before_df = index.read().select("id", "description", "value", "ts", "note")
    derived_expr = F.col("value") * 2
    assert maintenance.backfill(index, "derived", derived_expr, "first").count() > 0
    assert maintenance.backfill(index, "derived", derived_expr, "second").count() == 0
    assert index.read().select(*before_df.columns).exceptAll(before_df).count() == 0


def test_failed_rebuild_keeps_previous_version_active(spark, job):
    job.write_batch(topic(spark, [envelope("c", "old")]), batch(0))
    source_df = make_df(spark, [("new", "x", 1.0, 0)], ROW_SCHEMA)
    invalid_df = source_df.repartition(2).withColumn(
        "value", F.col("description").cast("double")
    )
    with pytest.raises(PySparkException):
        maintenance.rebuild(job.index, invalid_df, PRODUCTS, "rebuild")
    assert rows(job.index.documents(), "id") == [("old",)]
    maintenance.rebuild(job.index, source_df, PRODUCTS, "rebuild")
    assert rows(job.index.documents(), "id") == [("new",)]


@pytest.mark.parametrize("query", [merge_changes_into_index, update_search_hits])
def test_index_updates_are_idempotent(spark, index, tmp_path, data_dirs, query):
    versions = []
    for _ in range(2):
        query(spark, str(data_dirs["odd"]), str(tmp_path))
        versions.append(index.documents())
    assert versions[0].count() == versions[1].count()
    assert versions[0].exceptAll(versions[1]).count() == 0
