"""Change data capture jobs on the combined log of both database servers."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.capture import IncludeLists
from wakeline.operators.transactions import assign_replay_groups
from wakeline.session import resolve_work_folder
from wakeline.sources.tables import SERVER_LOG
from wakeline.streaming.servers import (
    TableMirroringJob,
    TopicRoutingJob,
    TransactionBufferingJob,
    capture_and_replicate,
)

INCLUDE_LISTS = IncludeLists(schemas=("public",), databases=("inventory",))


def capture_and_route(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    include: IncludeLists = INCLUDE_LISTS,
) -> DataFrame:
    """Route changes from the included schemas and databases to per-table topics."""
    job = TopicRoutingJob(spark, resolve_work_folder(spark, work_dir), include)
    job.catch_up(SERVER_LOG.stream(spark, data_dir))
    return job.topics.read().drop("commit_ts")


def capture_then_replicate(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    include: IncludeLists = INCLUDE_LISTS,
) -> DataFrame:
    """Publish each captured table's changes to its topic, and replicate each topic to an index."""
    work_path = resolve_work_folder(spark, work_dir)
    log_stream = SERVER_LOG.stream(spark, data_dir)
    job = capture_and_replicate(
        log_stream, include, f"{work_path}/topics", f"{work_path}/indexes", work_path
    )
    return job.documents().selectExpr(
        "topic", "id", "record_offset AS log_pos", "op", "document"
    )


def replicate_all_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    include: IncludeLists = INCLUDE_LISTS,
) -> DataFrame:
    """Mirror every captured table in one streaming job, including truncate operations."""
    job = TableMirroringJob(spark, resolve_work_folder(spark, work_dir), include)
    job.catch_up(SERVER_LOG.stream(spark, data_dir))
    return job.rows()


def assemble_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Buffer the log stream by transaction, emit the complete ones, and list all transactions."""
    job = TransactionBufferingJob(spark, resolve_work_folder(spark, work_dir))
    job.catch_up(SERVER_LOG.stream(spark, data_dir))
    return job.transactions()


def transaction_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transactions into groups that can be replayed in parallel."""
    return assign_replay_groups(SERVER_LOG.read(spark, data_dir))
