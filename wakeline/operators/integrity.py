"""Integrity checks that detect lost, duplicated and misapplied changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import differing_fields
from wakeline.functions.json_values import to_json_with_nulls
from wakeline.operators.documents import live
from wakeline.operators.envelopes import (
    RECORD_ID,
    TOPIC_ORDER,
    union_with_snapshot,
    is_delete,
)
from wakeline.operators.ordered import earlier_max, with_window_measures, previous


def find_resent_changes(changes: DataFrame) -> DataFrame:
    """Find changes at or below `seen_pos`, the highest log position already seen for their row.

    `kind` is `repeat` for the same position, which is harmless, and `stale` for an older one,
    which overwrites newer data in any consumer that applies changes in offset order.
    """
    positions = (
        changes.filter(F.isnotnull("log_pos"))
        .select(*RECORD_ID, "id", "log_pos")
        .distinct()
    )
    log_pos = F.col("log_pos")
    seen_pos = F.col("seen_pos")
    return (
        with_window_measures(
            positions, ["id"], TOPIC_ORDER, seen_pos=earlier_max(log_pos)
        )
        .filter(log_pos <= seen_pos)
        .withColumn("kind", F.when(log_pos == seen_pos, "repeat").otherwise("stale"))
    )


def find_lifecycle_violations(committed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Detect lost changes via creates of existing rows and updates or deletes of missing rows."""
    operations = union_with_snapshot(committed, snapshot).select("id", "log_pos", "op")
    op = F.col("op")
    existed = F.col("existed").eqNullSafe(True)
    violation = (
        F.when((op == "c") & existed, "create_existing")
        .when((op == "u") & ~existed, "update_missing")
        .when((op == "d") & ~existed, "delete_missing")
    )
    return (
        with_window_measures(
            operations, ["id"], ["log_pos"], existed=previous(~is_delete())
        )
        .select("id", "log_pos", violation.alias("violation"))
        .filter(F.isnotnull("violation"))
    )


def find_before_image_mismatches(
    changes: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Find changes whose `before` image differs from the previous after image in `fields`.

    A redelivered change is not compared with its original delivery.
    """
    images = changes.select(
        *RECORD_ID, "id", "op", "log_pos", "before", "row"
    ).distinct()
    after_image = F.when(~is_delete(), F.struct("record_offset", "log_pos", "row"))
    is_resend = (F.col("log_pos") == F.col("last.log_pos")).eqNullSafe(True)
    return (
        with_window_measures(images, ["id"], TOPIC_ORDER, last=previous(after_image))
        .filter(F.col("op").isin("u", "d") & F.isnotnull("before"))
        .filter(F.isnotnull("last") & ~is_resend)
        .select(
            *RECORD_ID,
            "id",
            F.col("last.record_offset").alias("previous_offset"),
            differing_fields(F.col("before"), F.col("last.row"), fields).alias(
                "fields"
            ),
        )
        .filter(F.col("fields") != "")
    )


def find_index_differences(
    expected: DataFrame, stored: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Find ids whose live document is `missing`, `stray` or `stale`, with the stale `fields`."""
    expected_docs = expected.select("id", F.struct(*fields).alias("wanted"))
    stored_docs = live(stored).select("id", F.struct(*fields).alias("found"))
    problem = (
        F.when(F.isnull("found"), "missing")
        .when(F.isnull("wanted"), "stray")
        .otherwise("stale")
    )
    stale_fields = differing_fields(F.col("wanted"), F.col("found"), fields)
    return (
        expected_docs.join(stored_docs, "id", "full")
        .filter(~F.col("wanted").eqNullSafe(F.col("found")))
        .select(
            "id",
            problem.alias("problem"),
            F.when(problem == "stale", stale_fields).alias("fields"),
        )
    )


def compare_range_checksums(
    expected: DataFrame, stored: DataFrame, fields: Sequence[str], hex_digits: int
) -> DataFrame:
    """Return both sides' document counts and an `in_sync` flag per `id_range` of hashed ids.

    Each task pre-aggregates its document hashes, so it shuffles only one row per range. That makes
    this a cheap routine check, and `find_index_differences` is needed only where it fails.
    """

    def hash_documents(documents: DataFrame, is_stored: bool) -> DataFrame:
        return documents.select(
            F.substring(F.md5("id"), 1, hex_digits).alias("id_range"),
            F.lit(is_stored).alias("is_stored"),
            F.xxhash64(to_json_with_nulls(F.struct("id", *fields))).alias("content"),
        )

    # Ids are unique on each side, so the hashes of matching documents cancel out under XOR.
    return (
        hash_documents(expected, False)
        .union(hash_documents(live(stored), True))
        .groupBy("id_range")
        .agg(
            F.count_if(~F.col("is_stored")).alias("source_rows"),
            F.count_if("is_stored").alias("index_rows"),
            (F.bit_xor("content") == 0).alias("in_sync"),
        )
    )
