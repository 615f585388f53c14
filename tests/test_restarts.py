"""Streaming jobs produce the same result regardless of batch boundaries or restart points."""

from pathlib import Path

import pytest

from tests.compare import assert_equals_sql, query_duckdb_records, rows
from tests.odd_tables import append_rows
from tests.samples import at
from tests.test_capture import assert_equals_a_replay
from tests.test_delivery import assert_every_write_has_its_receipt
from wakeline.plans.catalog import get_all_queries, load_equivalent_sql
from wakeline.sinks.keyed import KeyedTable
from wakeline.sinks.stored import StoredTable
from wakeline.sources import tables
from wakeline.streaming.replication import create_quarantine_table
from wakeline.streaming.servers import TransactionBufferingJob

QUERIES = get_all_queries()
STREAMING_INPUTS = {
    "apply_partial_updates": [tables.DOC_PATCHES],
    "archive_change_topic": [tables.PRODUCT_TOPIC],
    "assemble_transactions": [tables.SERVER_LOG],
    "bootstrap_search_service": [tables.PRODUCT_TOPIC],
    "capture_and_route": [tables.SERVER_LOG],
    "capture_then_replicate": [tables.SERVER_LOG],
    "change_rate_per_minute": [tables.PRODUCT_TOPIC],
    "change_stream_source": [tables.PRODUCT_TOPIC],
    "click_sessions": [tables.CLICK_LOG],
    "clicks_after_change": [tables.PRODUCT_TOPIC, tables.CLICK_LOG],
    "closed_window_counts": [tables.CLICK_LOG],
    "deduplicate_click_stream": [tables.CLICK_LOG],
    "live_order_documents": [tables.ORDER_CHANGES, tables.PRODUCT_TOPIC],
    "live_order_totals": [tables.ORDER_CHANGES],
    "maintain_term_index": [tables.PRODUCT_TOPIC],
    "percolate_changes": [tables.PRODUCT_TOPIC],
    "redrive_rejected_records": [tables.PRODUCT_TOPIC],
    "replay_by_log_position": [tables.PRODUCT_TOPIC],
    "replicate_all_tables": [tables.SERVER_LOG],
    "replicate_customers": [tables.CUSTOMER_TOPIC],
    "replicate_evolving_schema": [tables.CUSTOMER_TOPIC],
    "replicate_to_index": [tables.PRODUCT_TOPIC],
    "sliding_click_counts": [tables.CLICK_LOG],
    "snapshot_then_follow": [tables.PRODUCT_TOPIC],
    "two_writer_index": [tables.PRODUCT_TOPIC, tables.DOC_PATCHES],
    "write_audit": [tables.PRODUCT_TOPIC],
}
CHECKS_WITHOUT_SQL = {
    "bootstrap_search_service": assert_every_write_has_its_receipt,
    "capture_then_replicate": assert_equals_a_replay,
}
NUM_BATCHES = 3
STOP_MESSAGE = "stopped by the test"


def get_batch_rows(
    input_rows: list[tuple], batch_number: int, query_name: str
) -> list[tuple]:
    """Return one round-robin batch, or an arrival-ordered one as closed_window_counts requires."""
    if query_name != "closed_window_counts":
        return input_rows[batch_number::NUM_BATCHES]
    size = len(input_rows) // NUM_BATCHES + 1
    return sorted(input_rows, key=lambda click: click[-1])[
        batch_number * size : (batch_number + 1) * size
    ]


@pytest.fixture(scope="module")
def fragile_folders():
    """Yield a set of directories; a job fails right after each commit under any of them."""
    failure_dirs: set[Path] = set()
    original_commit = StoredTable._commit

    def commit_then_fail(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if failure_dirs & set(Path(table.path).parents):
            raise InterruptedError(STOP_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_commit", commit_then_fail)
        patch.setattr(StoredTable, "fold_at", 2)
        patch.setattr(KeyedTable, "large_bytes", 0)
        yield failure_dirs


def check_each_reject_is_quarantined_once(spark, data_dir, work_dir):
    quarantined_df = create_quarantine_table(spark, work_dir).read().drop("broker_ts")
    assert_equals_sql(
        quarantined_df, load_equivalent_sql(QUERIES["rejected_records"]), data_dir
    )


def check_only_complete_transactions_are_released(spark, data_dir, work_dir):
    expected = query_duckdb_records(
        "SELECT server_name, log_pos FROM (SELECT DISTINCT * FROM server_log)"
        " QUALIFY count(*) OVER (PARTITION BY server_name, tx_id) >= tx_size ORDER BY ALL",
        data_dir,
    )
    released_df = TransactionBufferingJob(spark, work_dir).released.read()
    assert rows(released_df, "server_name", "log_pos") == [
        tuple(row.values()) for row in expected
    ]


SIDE_TABLE_CHECKS = {
    "replicate_to_index": check_each_reject_is_quarantined_once,
    "two_writer_index": check_each_reject_is_quarantined_once,
    "assemble_transactions": check_only_complete_transactions_are_released,
}


def test_on_time_click_is_counted_after_restart(spark, tmp_path):
    counts = []
    for batch_times in ([(10, 10), (63, 61)], [(59, 62)]):
        append_rows(
            tmp_path,
            tables.CLICK_LOG,
            [(1, "p", 1, "web", *map(at, pair)) for pair in batch_times],
        )
        closed_windows_df = QUERIES["closed_window_counts"](
            spark, str(tmp_path), str(tmp_path / "work")
        )
        counts.append(rows(closed_windows_df, "window_start", "click_count"))
    assert counts == [[(at(0), 1)], [(at(0), 2)]]
