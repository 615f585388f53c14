"""Input tables of the CDC pipeline: two databases, their topics, a search index and a click log."""

from wakeline.sources.files import InputTable

# A raw CDC topic record, identified by partition and offset. A null value is a tombstone.
TOPIC_RECORD_SCHEMA = (
    "partition_id bigint, record_offset bigint, topic string, record_key string,"
    " record_value string, broker_ts timestamp"
)
_ORDER_ROW_TYPE = (
    "struct<customer_id: bigint, product_id: string, quantity: int, order_date: date>"
)

PRODUCT_TOPIC = InputTable("product_topic", TOPIC_RECORD_SCHEMA)
CUSTOMER_TOPIC = InputTable("customer_topic", TOPIC_RECORD_SCHEMA)

# Snapshot of the product table just before the first record of its topic.
PRODUCT_ROWS = InputTable(
    "product_rows", "id string, description string, value double, ts timestamp_ntz"
)

# Snapshot of the search index at the same time. A document is active unless `is_deleted` is true.
INDEX_DOCS = InputTable(
    "index_docs",
    "id string, is_deleted boolean, description string, value double, ts timestamp,"
    " derived double, note string",
)

# Partial document updates that other writers send to the index, as JSON objects.
DOC_PATCHES = InputTable(
    "doc_patches",
    "patch_seq bigint, doc_id string, writer string, patch_json string, sent_ts timestamp",
)

# Saved search queries. Clauses are combined with AND, and the terms within a clause with OR.
SAVED_QUERIES = InputTable(
    "saved_queries", "query_id bigint, subscriber string, clauses array<array<string>>"
)

# The typed change log of the orders table.
ORDER_CHANGES = InputTable(
    "order_changes",
    "log_pos bigint, order_id bigint, op string, commit_ts timestamp,"
    f" before_row {_ORDER_ROW_TYPE}, after_row {_ORDER_ROW_TYPE}",
)

# Server-wide transaction log entries, before any capture filter is applied.
SERVER_LOG = InputTable(
    "server_log",
    "log_pos bigint, server_name string, connector string, source_db string,"
    " source_schema string, source_table string, tx_id bigint, tx_size int,"
    " commit_ts timestamp, op string, row_key string, before_json string, after_json string",
)

# Offsets committed by consumers of the product topic. `next_offset` is the first unread offset.
CONSUMER_COMMITS = InputTable(
    "consumer_commits",
    "commit_id bigint, group_name string, partition_id bigint, next_offset bigint,"
    " commit_ts timestamp",
)

# Clicks with the sender's event time (`event_ts`) and the collector's arrival time (`arrival_ts`).
CLICK_LOG = InputTable(
    "click_log",
    "click_id bigint, product_id string, visitor_id bigint, channel string,"
    " event_ts timestamp, arrival_ts timestamp",
)

# A corpus of long text documents.
LONG_TEXTS = InputTable("documents", "doc_id bigint, text string")
