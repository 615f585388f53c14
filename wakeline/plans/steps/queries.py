"""Individual replication, search and windowing steps, each run on a full table.

They expose a job's intermediate results, which helps when tracing a record through the pipeline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import times
from wakeline.jobs.search import scan_index
from wakeline.jobs.search import search as run_search
from wakeline.jobs.windows import count_clicks
from wakeline.operators import entries, envelopes, search, terms, windows
from wakeline.operators.capture import capture
from wakeline.operators.documents import (
    build_documents,
    to_json_columns,
    with_document_json,
)
from wakeline.operators.envelopes import RECORD_ID
from wakeline.operators.mapping import parse_json_fields
from wakeline.plans import inputs
from wakeline.plans.clicks.queries import LAG_WINDOW, WATERMARK_DELAY
from wakeline.plans.servers.queries import INCLUDE_LISTS
from wakeline.session import resolve_work_folder
from wakeline.sinks.files import append_stream
from wakeline.sinks.index import DocumentIndex
from wakeline.sinks.stored import generate_unique_label
from wakeline.sources import captured
from wakeline.sources.captured import PRODUCT_MAPPING, PRODUCTS
from wakeline.sources.tables import (
    CLICK_LOG,
    DOC_PATCHES,
    INDEX_DOCS,
    PRODUCT_TOPIC,
    SERVER_LOG,
)


def change_stream_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the raw product topic into a table from the earliest offset, including duplicates."""
    return append_stream(
        PRODUCT_TOPIC.stream(spark, data_dir), resolve_work_folder(spark, work_dir)
    )


def capture_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination topic of each log entry that matches the include lists."""
    routed = capture(SERVER_LOG.read(spark, data_dir), INCLUDE_LISTS)
    return routed.select("server_name", "log_pos", "topic").distinct()


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out tombstones (records with a null value) from the product topic."""
    return envelopes.drop_tombstones(PRODUCT_TOPIC.read(spark, data_dir))


def operation_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each product record with its operation name."""
    labelled = envelopes.with_operation(PRODUCT_TOPIC.read(spark, data_dir))
    return labelled.select(*RECORD_ID, "operation")


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the customer envelopes: operation, key, source table, log position and commit time."""
    changes = inputs.read_customer_changes(spark, data_dir)
    return changes.select(
        *RECORD_ID, "op", "id", "source_table", "log_pos", "commit_ms"
    )


def row_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each customer change's before image for deletes, and its after image otherwise."""
    return inputs.read_customer_changes(spark, data_dir).select(
        *RECORD_ID, "op", "row.*"
    )


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each product's timestamp to milliseconds and format it as ISO 8601."""
    iso_ts = times.iso_timestamp(times.truncate_to_millis("timestamp"))
    return inputs.read_product_table(spark, data_dir).select(
        "id", iso_ts.alias("iso_ts")
    )


def derived_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's derived field."""
    derived = captured.derived_value(F.col("value"))
    return inputs.read_product_table(spark, data_dir).select(
        "id", "value", derived.alias("derived")
    )


def build_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six-field index document for each product row."""
    documents = build_documents(inputs.read_product_snapshot(spark, data_dir), PRODUCTS)
    return to_json_columns(documents, PRODUCT_MAPPING)


def delete_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product delete event to an index delete marker."""
    documents = build_documents(
        inputs.read_product_changes(spark, data_dir), PRODUCTS, *RECORD_ID
    )
    markers = with_document_json(documents.filter("is_deleted"), PRODUCT_MAPPING)
    return markers.select(*RECORD_ID, "id", "document")


def index_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each patch field to its mapped type. Values that cannot be cast become null."""
    parsed = parse_json_fields(
        DOC_PATCHES.read(spark, data_dir), "patch_json", PRODUCT_MAPPING
    )
    return parsed.select("patch_seq", *PRODUCT_MAPPING.names)


def _apply_to_index_copy(
    spark: SparkSession, data_dir: str, work_dir: str | None, changes: DataFrame
) -> DocumentIndex:
    index = inputs.open_index_copy(
        spark, data_dir, resolve_work_folder(spark, work_dir)
    )
    index.upsert(
        entries.build_versioned_documents(changes, PRODUCTS),
        generate_unique_label("changes"),
    )
    return index


def index_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply only the topic's upserts to the index, updating their fields and preserving notes."""
    upserts = inputs.read_product_changes(spark, data_dir).filter(
        ~envelopes.is_delete()
    )
    return (
        _apply_to_index_copy(spark, data_dir, work_dir, upserts)
        .documents()
        .drop("is_deleted")
    )


def index_delete(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply only the topic's deletes to the index and return the remaining documents."""
    deletes = inputs.read_product_changes(spark, data_dir).filter(envelopes.is_delete())
    return _apply_to_index_copy(spark, data_dir, work_dir, deletes).documents()


def index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all live documents from the index."""
    return scan_index(spark, INDEX_DOCS.path(data_dir))


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each live document's description into distinct terms."""
    return terms.analyze_text(
        inputs.read_live_documents(spark, data_dir), "description"
    )


def terms_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain any of the terms "kettle", "lamp" or "bench"."""
    clause = search.has_term("description", ["kettle", "lamp", "bench"])
    return (
        inputs.read_live_documents(spark, data_dir)
        .filter(clause)
        .select("id", "description")
    )


def bool_must(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain both "product" and "steel"."""
    clauses = [inputs.mentions_product(), search.has_term("description", ["steel"])]
    return search.bool_must(INDEX_DOCS.read(spark, data_dir), clauses).select(
        "id", "description"
    )


def map_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply a transformation, here JSON formatting, to the search hits for "product"."""
    return run_search(
        spark,
        INDEX_DOCS.path(data_dir),
        [inputs.mentions_product()],
        f"{resolve_work_folder(spark, work_dir)}/hits",
        step=lambda hits: to_json_columns(hits, PRODUCT_MAPPING),
    )


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each click to a one-minute tumbling window."""
    clicks = CLICK_LOG.read(spark, data_dir).select("click_id", "event_ts")
    return windows.with_tumbling_window(clicks, "event_ts", times.MINUTE)


def window_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count clicks per minute and product, returning only the counts."""
    source = CLICK_LOG.path(data_dir)
    result_dir = f"{resolve_work_folder(spark, work_dir)}/counts"
    return count_clicks(
        spark, source, result_dir, times.MINUTE, ["product_id"], counts_only=True
    )


def window_end_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per channel and two-second window, timestamped with its last millisecond."""
    clicks = CLICK_LOG.read(spark, data_dir)
    counts = windows.count_by_window(
        clicks, "event_ts", LAG_WINDOW, ["channel"], "click_count"
    )
    return counts.select(
        windows.window_last().alias("result_ts"), "channel", "click_count"
    )


def window_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between each product record and the end of its two-second window."""
    lags = windows.with_window_lag(
        PRODUCT_TOPIC.read(spark, data_dir), "broker_ts", LAG_WINDOW
    )
    return lags.select(*RECORD_ID, "broker_ts", "lag_ms")


def window_close(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream click counts per minute and product, emitting each window as the watermark passes it.

    Set `bytes_per_batch` only if the files land in arrival order. Otherwise one micro-batch's
    watermark would drop on-time clicks in the next, so by default a backlog runs as a single batch.
    """
    clicks = CLICK_LOG.stream(spark, data_dir, bytes_per_batch=bytes_per_batch)
    counts = windows.count_with_watermark(
        clicks, "event_ts", times.MINUTE, WATERMARK_DELAY, ["product_id"], "click_count"
    )
    return append_stream(counts, resolve_work_folder(spark, work_dir))
