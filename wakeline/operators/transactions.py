"""Summarize and group the transactions in a server's log, keyed by `server_name` and `tx_id`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.graph import connected_components
from wakeline.operators.joins import dimension_join, salted_join
from wakeline.operators.ordered import earlier_sum, with_window_measures, later_sum
from wakeline.session import checkpoint_dataframe

TRANSACTION_KEY = ("server_name", "tx_id")
SUMMARY_SCHEMA = (
    "server_name string, tx_id bigint, entry_count bigint, expected int, first_pos bigint,"
    " last_pos bigint, first_ts timestamp, commit_ts timestamp"
)


def build_entry_summaries(entries: DataFrame) -> DataFrame:
    """Convert each log entry to a single-entry transaction summary. Entries must be distinct."""
    return entries.select(
        *TRANSACTION_KEY,
        F.lit(1).alias("entry_count"),
        F.col("tx_size").alias("expected"),
        F.col("log_pos").alias("first_pos"),
        F.col("log_pos").alias("last_pos"),
        F.col("commit_ts").alias("first_ts"),
        "commit_ts",
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per transaction."""
    return summaries.groupBy(*TRANSACTION_KEY).agg(
        F.sum("entry_count").alias("entry_count"),
        F.max("expected").alias("expected"),
        F.min("first_pos").alias("first_pos"),
        F.max("last_pos").alias("last_pos"),
        F.min("first_ts").alias("first_ts"),
        F.max("commit_ts").alias("commit_ts"),
    )


def is_complete() -> Column:
    """Return a predicate that checks whether a summary has reached its expected entry count."""
    return F.col("entry_count") >= F.col("expected")


def assign_replay_groups(entries: DataFrame) -> DataFrame:
    """Group the transactions that must be replayed in order; different groups are independent.

    Two transactions conflict if they write the same row, or if one truncates a table in which the
    other has an entry. Each transaction gets its group's minimum id as `group_tx`, the `group_size`
    and a 1-based `replay_order`.
    """
    tx_key = F.struct(*TRANSACTION_KEY)
    last_positions = entries.groupBy(*TRANSACTION_KEY).agg(
        F.max("log_pos").alias("last_pos")
    )
    grouped = (
        last_positions.withColumn("node", tx_key)
        .join(connected_components(_build_conflict_edges(entries)), "node", "left")
        .select(
            *TRANSACTION_KEY,
            "last_pos",
            F.coalesce("component.tx_id", "tx_id").alias("group_tx"),
        )
    )
    one = F.lit(1)
    with_counts = with_window_measures(
        grouped,
        ["server_name", "group_tx"],
        ["last_pos"],
        ahead=earlier_sum(one),
        behind=later_sum(one),
    )
    return with_counts.select(
        *TRANSACTION_KEY,
        "group_tx",
        (F.col("ahead") + 1 + F.col("behind")).alias("group_size"),
        (F.col("ahead") + 1).alias("replay_order"),
    )


def _build_conflict_edges(entries: DataFrame) -> DataFrame:
    """Link each transaction to the minimum `tx_id` per conflict key, avoiding all-pairs edges.

    The conflict key identifies a row, or the whole table if any transaction truncates it, since
    all of the table's writers then conflict with the truncating transaction.
    """
    table = F.struct("server_name", "source_db", "source_schema", "source_table").alias(
        "table"
    )
    writes = entries.select(table, "row_key", "op", "tx_id")
    truncated = writes.filter(F.col("op") == "t").select(
        "table", F.lit(True).alias("whole")
    )
    salt_cols = ["row_key", "tx_id"]
    flagged = dimension_join(
        writes, truncated.distinct(), ["table"], salt_cols, how="left"
    )
    conflict_key = F.when(F.isnull("whole"), F.col("row_key")).otherwise("")
    write_sets = checkpoint_dataframe(
        flagged.filter(conflict_key.isNotNull())
        .select("table", conflict_key.alias("thing"), "tx_id")
        .distinct()
    )
    min_tx_ids = write_sets.groupBy("table", "thing").agg(F.min("tx_id").alias("owner"))

    def build_node(tx_id: str) -> Column:
        return F.struct(F.col("table.server_name"), F.col(tx_id).alias("tx_id"))

    return salted_join(
        write_sets, min_tx_ids, ["table", "thing"], spread_by=["tx_id"]
    ).select(build_node("tx_id").alias("left"), build_node("owner").alias("right"))
