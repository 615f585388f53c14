"""Tests for the intermediate tables and other outputs that the built-in queries persist."""

import json

import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from tests.samples import at, envelope, make_df, topic
from wakeline.jobs.takeover import take_over
from wakeline.operators.envelopes import RejectedRecordError
from wakeline.plans.catalog import get_all_queries
from wakeline.sources.captured import CUSTOMERS, PRODUCTS
from wakeline.sources.tables import (
    CONSUMER_COMMITS,
    PRODUCT_ROWS,
    PRODUCT_TOPIC,
    SERVER_LOG,
)
from wakeline.streaming.evolving import SchemaEvolvingReplicationJob
from wakeline.streaming.job import BatchId

QUERIES = get_all_queries()


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("replicate_all_tables", "topic"),
        ("compact_topic", "partition_id"),
    ],
)
def test_output_is_partitioned_by_column(spark, data_dirs, tmp_path, name, column):
    result = QUERIES[name](spark, str(data_dirs["sample"]), str(tmp_path))
    partition_dirs = {path.name for path in tmp_path.rglob(f"{column}=*")}
    assert partition_dirs == {f"{column}={value}" for (value,) in rows(result, column)}


def test_valid_and_rejected_patches_are_stored_separately(spark, data_dirs, tmp_path):
    validated_df = QUERIES["conform_to_mapping"](
        spark, str(data_dirs["odd"]), str(tmp_path)
    )
    for subdir, condition in {
        "documents": "status = 'ok'",
        "rejects": "status <> 'ok'",
    }.items():
        stored_df = spark.read.parquet(str(tmp_path / subdir))
        assert (
            rows(stored_df, "patch_seq")
            == rows(validated_df.filter(condition), "patch_seq")
            != []
        )


def test_strict_validation_fails_on_any_rejected_record(spark, data_dirs):
    QUERIES["rejected_records"](spark, str(data_dirs["empty"]), strict=True)
    with pytest.raises(RejectedRecordError):
        QUERIES["rejected_records"](spark, str(data_dirs["odd"]), strict=True)


def test_takeover_advances_offsets_past_tombstones_and_rejected_records(
    spark, tmp_path
):
    records = topic(spark, [envelope("c", "a"), envelope("d", "b"), None, "{"])
    commit_rows = [(1, "g", 0, 3, at(0)), (2, "g", 0, 1, at(0)), (3, "g", 7, 9, at(0))]
    commits = make_df(spark, commit_rows, CONSUMER_COMMITS.schema)
    for _ in range(2):
        pending_writes, offsets = take_over(
            records, commits, "g", PRODUCTS, str(tmp_path)
        )
        assert rows(pending_writes, "id", "write_action") == [("b", "delete")]
        assert rows(offsets) == [(0, 4), (7, 9)]


def test_schema_evolution_adds_and_widens_columns_without_data_loss(spark, tmp_path):
    job = SchemaEvolvingReplicationJob(spark, str(tmp_path), CUSTOMERS)
    source_rows = [
        {"id": 1, "postcode": 11016, "fax": "f", "age": None},
        {"id": 2, "postcode": "007", "opt_in": True, "age": 30},
    ]
    schemas = []
    for batch_number, row in enumerate(source_rows):
        change = json.dumps({"payload": {"op": "c", "after": row}})
        job.write_batch(
            topic(spark, [change], batch_number), BatchId("test", batch_number)
        )
        schemas.append(job.rows().schema.simpleString())
    assert schemas == [
        "struct<id:bigint,age:string,fax:string,postcode:bigint>",
        "struct<id:bigint,age:bigint,fax:string,postcode:string,opt_in:boolean>",
    ]
    assert rows(job.rows()) == [
        (1, None, "f", "11016", None),
        (2, 30, None, "007", True),
    ]
