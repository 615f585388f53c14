"""Index a table's changes and quarantine the anomalous ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators import anomalies
from wakeline.operators.entries import build_upsert_entries, build_versioned_documents
from wakeline.operators.envelopes import (
    LOG_ORDER,
    union_with_snapshot,
    deduplicate_changes,
    has_commit_metadata,
)
from wakeline.session import checkpoint_dataframe
from wakeline.sinks.index import DocumentIndex
from wakeline.sinks.stored import generate_unique_label, overwrite_stored_table
from wakeline.sources.captured import CapturedTable


def screen_and_index(
    changes: DataFrame,
    snapshot: DataFrame,
    table: CapturedTable,
    field: str,
    index: DocumentIndex,
    result_dir: str,
) -> DataFrame:
    """Rebuild the index, excluding anomalous changes to `field`, and return the anomalies.

    Every change is either indexed or quarantined with a reason in the `held` table. Changes that
    cannot be evaluated are quarantined as `no_log_position`. The `model`, `suspects` and `held`
    tables are stored under `result_dir`, and every run writes a new version of each.
    """
    changes = checkpoint_dataframe(changes.drop("before", "source_table"))
    deduplicated_df = checkpoint_dataframe(deduplicate_changes(changes))
    value_changes = anomalies.get_value_changes(deduplicated_df, snapshot, field)
    baseline = overwrite_stored_table(
        anomalies.compute_change_baseline(value_changes), f"{result_dir}/model"
    ).first()
    anomalies_df = anomalies.find_anomalous_changes(value_changes, baseline.wide_move)
    anomalies_df = overwrite_stored_table(anomalies_df, f"{result_dir}/suspects")

    screened_df = checkpoint_dataframe(
        anomalies.screened(deduplicated_df, value_changes, anomalies_df, field)
    )
    missing_position_df = (
        changes.filter(~has_commit_metadata())
        .distinct()
        .withColumn("reason", F.lit("no_log_position"))
    )
    overwrite_stored_table(
        screened_df.dropna(subset="reason").unionByName(missing_position_df),
        f"{result_dir}/held",
    )
    valid_df = union_with_snapshot(
        screened_df.filter(F.isnull("reason")).drop("reason"), snapshot
    )
    documents = build_versioned_documents(valid_df, table, LOG_ORDER)
    index.replace(
        build_upsert_entries(documents, index.mapping),
        generate_unique_label("screened"),
    )
    return anomalies_df
