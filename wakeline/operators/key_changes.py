"""Resolve primary-key changes, which appear as a delete and a create at the same log position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.envelopes import is_delete
from wakeline.operators.graph import find_roots
from wakeline.operators.ordered import as_of_join_forward
from wakeline.session import checkpoint_dataframe


def resolve_final_keys(changes: DataFrame) -> DataFrame:
    """Return every key change (`log_pos`, `old_id`, `new_id`) with its row's `final_id`.

    `hops` counts the key changes up to the final id, including this one. Ids can be reused, so
    chains link log positions rather than ids: a row's next key change is the next delete of its
    new id, provided that delete is itself part of a key change.
    """
    creates_and_deletes = changes.filter(
        F.col("op").isin("c", "d") & F.isnotnull("log_pos")
    )
    operations = checkpoint_dataframe(
        creates_and_deletes.select("log_pos", "op", "id").distinct()
    )
    key_changes = operations.groupBy("log_pos").agg(
        _single_id_for_op("d").alias("old_id"), _single_id_for_op("c").alias("id")
    )
    lookups = key_changes.filter(F.col("old_id") != F.col("id")).withColumn(
        "since", F.col("log_pos") + 1
    )
    deletes = operations.filter(is_delete()).select(
        "id", F.col("log_pos").alias("since"), F.col("log_pos").alias("next_delete")
    )
    key_changes = checkpoint_dataframe(
        as_of_join_forward(lookups, deletes, ["id"], "since", "next_delete", "log_pos")
    )

    target_ids = key_changes.select(
        F.col("log_pos").alias("target"), F.col("id").alias("final_id")
    )
    edges = key_changes.select(
        F.col("log_pos").alias("node"), F.col("next_delete").alias("target")
    )
    roots = find_roots(edges.join(target_ids, "target", "left_semi"))
    return (
        key_changes.join(roots.withColumnRenamed("node", "log_pos"), "log_pos", "left")
        .withColumn("target", F.coalesce("target", "log_pos"))
        .join(target_ids, "target")
        .select(
            "log_pos",
            "old_id",
            F.col("id").alias("new_id"),
            "final_id",
            (F.zeroifnull("hops") + 1).alias("hops"),
        )
    )


def _single_id_for_op(op: str) -> Column:
    """Return the group's id for `op`, or null unless there is exactly one distinct id."""
    ids = F.when(F.col("op") == op, F.col("id"))
    return F.when(F.min(ids) == F.max(ids), F.min(ids))
