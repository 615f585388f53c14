"""Resume processing from a stopped consumer's committed offsets."""

from pyspark.sql import DataFrame

from wakeline.operators import topics
from wakeline.operators.documents import build_documents
from wakeline.operators.envelopes import (
    RECORD_ID,
    TOPIC_ORDER,
    decode_changes,
    write_action,
)
from wakeline.operators.keyed import latest
from wakeline.session import cached, checkpoint_dataframe
from wakeline.sinks.stored import overwrite_stored_table
from wakeline.sources.captured import CapturedTable


def take_over(
    records: DataFrame,
    commits: DataFrame,
    group_id: str,
    table: CapturedTable,
    result_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Resume from a group's committed offsets; store and return its pending writes and new offsets.

    The topic is scanned once. Offsets are stored last, so they never advance past a write that
    has not been persisted.
    """
    offsets = checkpoint_dataframe(topics.get_committed_offsets(commits, group_id))
    with cached(topics.filter_unconsumed(records, offsets)) as unconsumed_df:
        documents = build_documents(
            decode_changes(unconsumed_df, table), table, *RECORD_ID, write_action()
        )
        pending_writes = overwrite_stored_table(
            latest(documents, ["id"], TOPIC_ORDER), f"{result_dir}/writes"
        )
        new_offsets = topics.advance_offsets(unconsumed_df, offsets)
        return pending_writes, overwrite_stored_table(
            new_offsets, f"{result_dir}/offsets"
        )
