"""Command-line interface for running the core jobs on custom paths and built-in queries by name."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.search import search, search_service
from wakeline.jobs.windows import count_clicks, measure_lag
from wakeline.operators.envelopes import LOG_ORDER, TOPIC_ORDER
from wakeline.operators.search import has_term
from wakeline.plans.catalog import get_all_queries
from wakeline.session import build_session
from wakeline.sinks.bulk import HttpEndpoint
from wakeline.sinks.files import write_table
from wakeline.sinks.index import DocumentIndex
from wakeline.sources.broker import RECORDS_PER_BATCH, stream_topic
from wakeline.sources.captured import (
    CUSTOMER_MAPPING,
    CUSTOMERS,
    PRODUCT_MAPPING,
    PRODUCTS,
    CapturedTable,
    to_product_row_images,
)
from wakeline.sources.database import read_source_table
from wakeline.sources.files import read_table, stream_table
from wakeline.sources.service import HttpClient, build_terms_query
from wakeline.sources.tables import PRODUCT_ROWS, TOPIC_RECORD_SCHEMA
from wakeline.streaming.delivery import ServiceReplication
from wakeline.streaming.progress import InstrumentedReplicationJob

_TABLES = {
    "products": (PRODUCTS, PRODUCT_MAPPING),
    "customers": (CUSTOMERS, CUSTOMER_MAPPING),
}
_ORDERINGS = {"offset": TOPIC_ORDER, "log": LOG_ORDER}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if options.command == "replicate" and not options.index:
        if options.strict or options.order != "offset":
            parser.error("--strict and --order apply to --index only")
    spark = SparkSession.getActiveSession() or build_session(options.master)
    options.run(spark, options).show(truncate=40)


def _replicate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table, mapping = _TABLES[options.table]
    if options.index:
        index = DocumentIndex(spark, options.index, mapping)
        order = _ORDERINGS[options.order]
        job = InstrumentedReplicationJob(
            table, index, options.state, order, options.strict
        )
    else:
        endpoint = HttpEndpoint(options.service) if options.service else None
        job = ServiceReplication(
            spark,
            options.state,
            table,
            mapping,
            endpoint,
            requests_dir=options.requests,
        )
    if options.snapshot:
        job.load_snapshot(_read_snapshot(spark, options.snapshot, table))
    if options.brokers:
        records = stream_topic(
            spark, options.brokers, options.source, options.batch_records
        )
    else:
        records = stream_table(spark, options.source, TOPIC_RECORD_SCHEMA, spread=True)
    job.start(records, options.every).awaitTermination()
    if options.index:
        return job.progress.read().orderBy("finished_at", ascending=False)
    return job.receipts.read().groupBy("outcome").count()


def _read_snapshot(
    spark: SparkSession, location: str, table: CapturedTable
) -> DataFrame:
    """Read a table snapshot from Parquet or JDBC as CDC row images."""
    if location.startswith("jdbc:"):
        df = read_source_table(
            spark, location, table, spark.sparkContext.defaultParallelism
        )
    else:
        df = read_table(
            spark, location, PRODUCT_ROWS.schema if table is PRODUCTS else table.row
        )
    return to_product_row_images(df) if table is PRODUCTS else df


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    mapping = _TABLES[options.table][1]
    step = (lambda hits: hits.selectExpr(*options.select)) if options.select else None
    if options.service:
        client = HttpClient(options.service)
        query = build_terms_query(options.field, options.any_of)
        return search_service(
            spark,
            client,
            options.index,
            query,
            options.output,
            step,
            mapping,
            options.tasks,
        )
    clauses = [has_term(options.field, terms) for terms in options.any_of]
    return search(spark, options.index, clauses, options.output, step, mapping)


def _count(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return count_clicks(
        spark,
        options.source,
        options.output,
        options.window,
        options.by,
        options.counts_only,
    )


def _lag(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return measure_lag(spark, options.source, options.output, options.window)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = get_all_queries()[options.query]
    accepts_work_dir = "work_dir" in inspect.signature(query).parameters
    result = query(
        spark, options.data, **({"work_dir": options.work} if accepts_work_dir else {})
    )
    return write_table(result, options.output) if options.output else result


def _seconds(text: str) -> timedelta:
    duration = timedelta(seconds=float(text))
    if duration <= timedelta(0):
        raise argparse.ArgumentTypeError("must be above 0")
    return duration


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Change data capture on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made query on a folder of input tables"
    )
    run_parser.set_defaults(run=_run)
    run_parser.add_argument("query", choices=get_all_queries(), metavar="query")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--work", help="where the query stores its tables; give it again to resume"
    )
    run_parser.add_argument("--output", help="a new folder for the result")

    replicate_parser = subparsers.add_parser(
        "replicate", help="follow a change topic into an index"
    )
    replicate_parser.set_defaults(run=_replicate)
    replicate_parser.add_argument(
        "--source", required=True, help="topic files, or a topic with --brokers"
    )
    replicate_parser.add_argument("--brokers", help="Kafka bootstrap servers")
    replicate_parser.add_argument(
        "--batch-records",
        type=int,
        default=RECORDS_PER_BATCH,
        help="the most in a Kafka batch",
    )
    replicate_parser.add_argument(
        "--snapshot", help="the table's earlier rows: Parquet files or a JDBC URL"
    )
    sink_group = replicate_parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--index", help="the folder of the stored index")
    sink_group.add_argument(
        "--service", help="the bulk URL of an outside search service"
    )
    sink_group.add_argument(
        "--requests", help="a folder that takes the bulk requests as files"
    )
    replicate_parser.add_argument(
        "--state", required=True, help="the folder for checkpoint and quarantine"
    )
    replicate_parser.add_argument("--table", choices=_TABLES, default="products")
    replicate_parser.add_argument(
        "--order", choices=_ORDERINGS, default="offset", help="which change is later"
    )
    replicate_parser.add_argument(
        "--strict", action="store_true", help="fail on an unusable record"
    )
    replicate_parser.add_argument(
        "--every", type=_seconds, help="keep running; seconds between batches"
    )

    search_parser = subparsers.add_parser(
        "search", help="find the documents that meet all clauses"
    )
    search_parser.set_defaults(run=_search)
    search_parser.add_argument(
        "--index", required=True, help="a stored index, or a table of documents"
    )
    search_parser.add_argument(
        "--service", help="the URL of a search service; --index is then a name there"
    )
    search_parser.add_argument(
        "--tasks", type=int, default=8, help="how many tasks read from the service"
    )
    search_parser.add_argument(
        "--output", required=True, help="a new folder for the hits"
    )
    search_parser.add_argument("--table", choices=_TABLES, default="products")
    search_parser.add_argument(
        "--field", default="description", help="the text field to search"
    )
    search_parser.add_argument(
        "--any-of", nargs="+", action="append", default=[], help="a clause's terms"
    )
    search_parser.add_argument(
        "--select", nargs="+", help="SQL expressions to pass each hit through"
    )

    count_parser = subparsers.add_parser("count", help="count clicks in fixed windows")
    count_parser.set_defaults(run=_count)
    count_parser.add_argument(
        "--by", nargs="*", default=[], help="the columns to count by"
    )
    count_parser.add_argument(
        "--counts-only", action="store_true", help="leave out windows and keys"
    )
    lag_parser = subparsers.add_parser(
        "lag", help="measure each click's distance from its window's end"
    )
    lag_parser.set_defaults(run=_lag)
    for subparser, default_seconds in ((count_parser, "60"), (lag_parser, "2")):
        subparser.add_argument("--source", required=True, help="the click log")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.add_argument(
            "--window", type=_seconds, default=default_seconds, help="in seconds"
        )
    return parser
