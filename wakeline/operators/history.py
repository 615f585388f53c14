"""Reconstruct a table's history from its change records.

Functions that take `committed` expect the output of `envelopes.deduplicate_changes`. Those that
take `snapshot` expect `envelopes.build_snapshot_changes` of the table before the first change.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.times import utc_date
from wakeline.operators.documents import build_documents
from wakeline.operators.envelopes import (
    RECORD_ID,
    TOPIC_ORDER,
    union_with_snapshot,
    is_delete,
    write_action,
)
from wakeline.operators.keyed import latest
from wakeline.operators.ordered import (
    earlier_sum,
    following,
    as_of_join_backward,
    with_window_measures,
    previous,
)
from wakeline.sources.captured import CapturedTable


def _row_after_change() -> Column:
    """Return the after image of a change, which is null for a delete."""
    return F.when(~is_delete(), F.col("row"))


def build_row_versions(committed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every row, with validity intervals in commit time.

    A no-op change does not create a version. Columns: `id`, `version_number`, `row`,
    `valid_from`, `valid_to` and `is_current`.
    """
    states = committed.select(
        "id",
        "log_pos",
        _row_after_change().alias("row"),
        F.timestamp_millis("commit_ms").alias("valid_from"),
    )
    transitions = (
        with_window_measures(states, ["id"], ["log_pos"], old_row=previous("row"))
        .filter(~F.col("row").eqNullSafe(F.col("old_row")))
        .drop("old_row")
    )
    is_new_version = F.isnotnull("row")
    intervals = with_window_measures(
        transitions,
        ["id"],
        ["log_pos"],
        versions_before=earlier_sum(is_new_version.cast("int")),
        valid_to=following("valid_from"),
    )
    return intervals.filter(is_new_version).select(
        "id",
        (F.col("versions_before") + 1).alias("version_number"),
        "row",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def get_rows_as_of(
    committed: DataFrame, snapshot: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the latest change record up to `as_of` for each row that existed at that time."""
    if as_of.tzinfo is None:
        raise ValueError("The moment needs a time zone")
    changes_as_of = committed.filter(F.col("commit_ms") <= F.unix_millis(F.lit(as_of)))
    return latest(
        union_with_snapshot(changes_as_of, snapshot), ["id"], ["log_pos"]
    ).filter(~is_delete())


def compute_net_changes(
    committed: DataFrame, snapshot: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute one net `insert`, `update` or `delete` per row and UTC `commit_date`.

    Only `fields` are compared. `old` and `new` hold those fields before and after the date, or
    null if the row does not exist.
    """
    tracked_fields = F.struct(*[F.col("row")[name].alias(name) for name in fields])
    states = union_with_snapshot(committed, snapshot).select(
        "id",
        utc_date(F.timestamp_millis("commit_ms")).alias("commit_date"),
        "log_pos",
        F.when(~is_delete(), tracked_fields).alias("new"),
    )
    # Even a hot key has only one end-of-day state per date. The snapshot's null date sorts first.
    end_of_day_states = latest(states, ["id", "commit_date"], ["log_pos"])
    previous_state = F.lag("new").over(Window.partitionBy("id").orderBy("commit_date"))
    net_op = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        end_of_day_states.withColumn("old", previous_state)
        .filter(F.isnotnull("commit_date") & ~F.col("new").eqNullSafe(F.col("old")))
        .select("commit_date", "id", net_op.alias("net_op"), "old", "new")
    )


def join_version_as_of(
    events: DataFrame,
    committed: DataFrame,
    snapshot: DataFrame,
    key: str,
    time: str,
    event_id: str,
) -> DataFrame:
    """Join each event to the `row` version for its `key` as of its `time`.

    The match is the change with the highest log position among those committed by then. `status`
    is `live`, `deleted` or `unknown`; `row` is null unless the status is `live`.
    """
    versions = union_with_snapshot(committed, snapshot).select(
        F.col("id").alias(key),
        F.col("commit_ms").alias("_millis"),
        F.struct("log_pos", _row_after_change().alias("row")).alias("_version"),
    )
    timed_events = events.withColumn("_millis", F.unix_millis(time))
    status = (
        F.when(F.isnull("_version"), "unknown")
        .when(F.isnull("_version.row"), "deleted")
        .otherwise("live")
    )
    return as_of_join_backward(
        timed_events, versions, [key], "_millis", "_version", event_id
    ).select(*events.columns, status.alias("status"), "_version.row")


def find_result_transitions(changes: DataFrame, predicate: Column) -> DataFrame:
    """Find changes that make a row `enter` or `leave` the results of a predicate on `row`."""
    is_hit = (~is_delete() & predicate).eqNullSafe(True)
    states = changes.select(
        "id", *RECORD_ID, "broker_ts", is_hit.alias("is_hit")
    ).distinct()
    transition = F.when(F.col("is_hit"), "enter").otherwise("leave")
    return (
        with_window_measures(states, ["id"], TOPIC_ORDER, was_hit=previous("is_hit"))
        .filter(F.col("is_hit") != F.col("was_hit").eqNullSafe(True))
        .select("id", *RECORD_ID, "broker_ts", transition.alias("transition"))
    )


def drop_noop_writes(changes: DataFrame, table: CapturedTable) -> DataFrame:
    """Drop index writes that leave their document unchanged. The resulting index is the same."""
    documents = build_documents(changes, table, *RECORD_ID, write_action()).distinct()
    content = F.struct("is_deleted", *table.document_fields(F.col("row")))
    with_previous = with_window_measures(
        documents, ["id"], TOPIC_ORDER, old_content=previous(content)
    )
    return with_previous.filter(~content.eqNullSafe(F.col("old_content"))).drop(
        "old_content"
    )


def extract_field_changes(changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per update and changed field, with `old_value` and `new_value` as strings.

    Updates without a `before` image cannot be compared and are skipped.
    """

    def build_field_diff(name: str) -> Column:
        old = F.col("before")[name]
        new = F.col("row")[name]
        entry = F.struct(
            F.lit(name).alias("field_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), entry)

    field_diffs = F.array_compact(F.array(*map(build_field_diff, fields)))
    updates = changes.filter((F.col("op") == "u") & F.isnotnull("before"))
    return updates.select(
        *RECORD_ID, "id", F.inline(field_diffs), "broker_ts"
    ).distinct()
