"""Source reader tests. The broker, database and search service are mocked with synthetic data."""

import random
import uuid
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.compare import rows
from tests.odd_tables import append_rows
from tests.samples import at, envelope, executed_plan, make_df, make_topic_rows
from wakeline.jobs.search import search_service
from wakeline.plans.inputs import open_product_index
from wakeline.sources.broker import as_topic_records
from wakeline.sources.captured import PRODUCTS
from wakeline.sources.database import read_source_table
from wakeline.sources.files import stream_table
from wakeline.sources.service import scan_service, build_terms_query
from wakeline.sources.tables import PRODUCT_TOPIC, TOPIC_RECORD_SCHEMA
from wakeline.streaming.replication import ReplicationJob


def test_broker_messages_are_converted_to_topic_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = as_topic_records(
        make_df(spark, [("é".encode(), None, "t", 3, 9, at(1))], schema)
    )
    assert records_df.schema == make_df(spark, [], TOPIC_RECORD_SCHEMA).schema
    assert rows(records_df) == [(3, 9, "t", "é", None, at(1))]


def test_only_single_file_tables_are_repartitioned(spark, data_dirs):
    def is_shuffled(dataset: str) -> bool:
        records_df = PRODUCT_TOPIC.read(spark, str(data_dirs[dataset]), spread=True)
        return "Exchange" in executed_plan(records_df.select("partition_id"))

    assert is_shuffled("sample") and not is_shuffled("odd")


def test_byte_limit_splits_backlog_into_multiple_batches(spark, tmp_path):
    for offset in range(2):
        append_rows(
            tmp_path, PRODUCT_TOPIC, make_topic_rows([envelope("c", "a")], offset)
        )
    job = ReplicationJob(
        PRODUCTS, open_product_index(spark, str(tmp_path)), str(tmp_path)
    )
    job.catch_up(
        stream_table(
            spark, PRODUCT_TOPIC.path(tmp_path), TOPIC_RECORD_SCHEMA, bytes_per_batch=1
        )
    )
    assert rows(job.audit.read(), "batch_id") == [(0,), (1,)]


@pytest.mark.parametrize("count", [1, 7])
def test_every_uuid_matches_exactly_one_partition_predicate(spark, count):
    uuid_ints = [
        0,
        2**128 - 1,
        2**128 // 7,
        *[random.Random(n).getrandbits(128) for n in range(99)],
    ]
    ids_df = make_df(
        spark, [(str(uuid.UUID(int=value)),) for value in uuid_ints], "id string"
    )
    mock_spark = Mock()
    read_source_table(
        mock_spark, "jdbc:postgresql://db.example/shop", PRODUCTS, count, {}
    )
    predicates = mock_spark.read.jdbc.call_args.kwargs["predicates"]
    assert len(predicates) == count
    match_count = sum(F.expr(predicate).cast("int") for predicate in predicates)
    assert rows(ids_df.select(match_count.alias("hits")).distinct()) == [(1,)]


def make_scroll_client(failed_shards: int = 0):
    def handle_request(method, path, body):
        if "query" in body:
            assert body["query"] == {
                "bool": {"must": [{"terms": {"description": ["product"]}}]}
            }
            slice_spec = body.get("slice", {"id": 0, "max": 1})
            remaining_ids, page_size = (
                range(slice_spec["id"], 250, slice_spec["max"]),
                body["size"],
            )
        else:
            remaining_ids, page_size = body["scroll_id"]
        return {
            "_scroll_id": (remaining_ids[page_size:], page_size),
            "timed_out": False,
            "_shards": {"failed": failed_shards},
            "hits": {
                "hits": [
                    {"_id": str(n), "_source": {"value": n}}
                    for n in remaining_ids[:page_size]
                ]
            },
        }

    return handle_request


@pytest.mark.parametrize("slices", [1, 2])
def test_scroll_returns_all_hits_across_pages(spark, slices):
    query = build_terms_query("description", [["product"]])
    hits_df = scan_service(spark, make_scroll_client(), "products", query, slices)
    assert rows(hits_df) == sorted((str(n), f'{{"value": {n}}}') for n in range(250))


def test_search_service_applies_transform_to_hits(spark, tmp_path):
    def filter_and_double(hits_df):
        return hits_df.filter("value >= 100").select(
            "id", (F.col("value") * 2).alias("twice")
        )

    query = build_terms_query("description", [["product"]])
    result_dir = str(tmp_path / "hits")
    search_service(
        spark,
        make_scroll_client(),
        "products",
        query,
        result_dir,
        filter_and_double,
        tasks=2,
    )
    assert rows(spark.read.parquet(result_dir)) == [
        (str(n), 2.0 * n) for n in range(100, 250)
    ]


def test_scan_fails_on_partial_response(spark):
    query = build_terms_query("description", [["product"]])
    with pytest.raises(PythonException, match="only a part"):
        scan_service(
            spark, make_scroll_client(failed_shards=1), "products", query, 1
        ).collect()
