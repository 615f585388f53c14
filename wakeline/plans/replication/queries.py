"""Replication of the product and customer topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.jobs.takeover import take_over
from wakeline.operators.documents import live
from wakeline.operators.envelopes import LOG_ORDER, RECORD_ID
from wakeline.operators.search import bool_must
from wakeline.plans.inputs import (
    mentions_product,
    open_product_index,
    read_product_stream,
    read_product_table,
)
from wakeline.session import resolve_work_folder
from wakeline.sinks.bulk import Endpoint
from wakeline.sources.captured import (
    CUSTOMER_MAPPING,
    CUSTOMERS,
    PRODUCT_MAPPING,
    PRODUCTS,
)
from wakeline.sources.files import InputTable
from wakeline.sources.tables import (
    CONSUMER_COMMITS,
    CUSTOMER_TOPIC,
    DOC_PATCHES,
    PRODUCT_TOPIC,
)
from wakeline.streaming.delivery import ServiceReplication
from wakeline.streaming.evolving import SchemaEvolvingReplicationJob
from wakeline.streaming.patches import TwoWriterIndexingJob
from wakeline.streaming.progress import InstrumentedReplicationJob
from wakeline.streaming.replication import ReplicationJob, replicate

_REPLICATED_FIELDS = ("description", "value", "ts", "derived")


def _replicate_topic(
    spark: SparkSession,
    topic: InputTable,
    data_dir: str,
    work_dir: str | None,
    **options,
) -> ReplicationJob:
    work_path = resolve_work_folder(spark, work_dir)
    return replicate(
        spark, topic.path(data_dir), f"{work_path}/index", work_path, **options
    )


def replicate_to_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate the product topic into an empty index and return its live documents."""
    return (
        _replicate_topic(spark, PRODUCT_TOPIC, data_dir, work_dir)
        .index.documents()
        .drop("note")
    )


def replicate_then_search(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate the product topic, then search the index for documents matching "product"."""
    index = _replicate_topic(spark, PRODUCT_TOPIC, data_dir, work_dir).index
    return bool_must(index.documents(), [mentions_product()]).select(
        "id", *_REPLICATED_FIELDS
    )


def snapshot_then_follow(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bootstrap an index from a product table snapshot, then apply the topic's changes.

    `origin` indicates whether a document was last written by the `snapshot` or by a `change`.
    """
    snapshot_rows = read_product_table(spark, data_dir)
    index = _replicate_topic(
        spark, PRODUCT_TOPIC, data_dir, work_dir, snapshot=snapshot_rows
    ).index
    origin = F.when(F.isnull("_written_at"), "snapshot").otherwise("change")
    return live(index.read()).select("id", *_REPLICATED_FIELDS, origin.alias("origin"))


def replicate_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate the customer table, which has its own schema and a numeric key."""
    job = _replicate_topic(
        spark,
        CUSTOMER_TOPIC,
        data_dir,
        work_dir,
        table=CUSTOMERS,
        mapping=CUSTOMER_MAPPING,
    )
    return job.index.documents().drop("is_deleted")


def replay_by_log_position(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate in database log order, so a redelivered change never overwrites a newer one."""
    index = _replicate_topic(
        spark, PRODUCT_TOPIC, data_dir, work_dir, order=LOG_ORDER
    ).index
    return live(index.read()).select(
        "id", F.get("_version", 0).alias("lsn"), *_REPLICATED_FIELDS
    )


def write_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate the product topic and return the audit record of every written change."""
    audit = _replicate_topic(spark, PRODUCT_TOPIC, data_dir, work_dir).audit.read()
    return audit.select(*RECORD_ID, "id", "write_action", "broker_ts")


def redrive_rejected_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reprocess quarantined records whose only defect is a missing payload wrapper.

    `applied` is true if a record is its document's latest change and so is reflected in the index.
    """
    recovered = _replicate_topic(spark, PRODUCT_TOPIC, data_dir, work_dir).redrive()
    return recovered.select(
        *RECORD_ID, "op", "id", "row.description", "row.value", "applied"
    )


def live_replication_progress(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate products and return per-batch row and reject counts, throughput and latency."""
    work_path = resolve_work_folder(spark, work_dir)
    job = InstrumentedReplicationJob(
        PRODUCTS, open_product_index(spark, work_path), work_path
    )
    job.catch_up(read_product_stream(spark, data_dir))
    return job.progress.read()


def replicate_to_search_service(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    endpoint: Endpoint | None = None,
) -> DataFrame:
    """Send the product changes as bulk requests and return a delivery receipt for each change.

    Without an `endpoint`, no service is contacted. The requests are spooled to `work_dir` instead,
    and their receipts are marked `spooled` with a null status.
    """
    work_path = resolve_work_folder(spark, work_dir)
    job = ServiceReplication(spark, work_path, PRODUCTS, PRODUCT_MAPPING, endpoint)
    job.catch_up(read_product_stream(spark, data_dir))
    return job.receipts.read().drop("broker_ts", "action", "fields")


def bootstrap_search_service(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    endpoint: Endpoint | None = None,
) -> DataFrame:
    """Load the product snapshot and then its topic into a search service, and list every write."""
    work_path = resolve_work_folder(spark, work_dir)
    job = ServiceReplication(spark, work_path, PRODUCTS, PRODUCT_MAPPING, endpoint)
    job.load_snapshot(read_product_table(spark, data_dir))
    job.catch_up(read_product_stream(spark, data_dir))
    fields = [f"fields.{name}" for name in _REPLICATED_FIELDS]
    status = F.col("outcome").alias("status")
    return job.receipts.read().select("id", *RECORD_ID, "write_action", *fields, status)


def replicate_evolving_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate customers with schema evolution and list string, integer and boolean values."""
    job = SchemaEvolvingReplicationJob(
        spark, resolve_work_folder(spark, work_dir), CUSTOMERS
    )
    job.catch_up(CUSTOMER_TOPIC.stream(spark, data_dir))
    is_included_type = F.col("kind").isin("string", "integer", "big_integer", "boolean")
    return job.field_values().filter(is_included_type).drop("kind")


def two_writer_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain one index from both the product topic and a second writer's `note` patches."""
    work_path = resolve_work_folder(spark, work_dir)
    job = TwoWriterIndexingJob(
        PRODUCTS, open_product_index(spark, work_path), work_path, field="note"
    )
    job.catch_up(
        job.combined(
            read_product_stream(spark, data_dir), DOC_PATCHES.stream(spark, data_dir)
        )
    )
    return job.index.documents().select("id", "description", "value", "derived", "note")


def resume_from_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    group: str = "indexer",
) -> DataFrame:
    """Resume from a stopped consumer group's offsets and return its pending index writes."""
    records = PRODUCT_TOPIC.read(spark, data_dir)
    offset_commits = CONSUMER_COMMITS.read(spark, data_dir)
    pending_writes, _ = take_over(
        records, offset_commits, group, PRODUCTS, resolve_work_folder(spark, work_dir)
    )
    return pending_writes.select(
        "id", *RECORD_ID, "write_action", "description", "value", "derived"
    )
