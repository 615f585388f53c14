"""Spool bulk requests to files for a service that is unreachable from the cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sinks.stored import generate_unique_label
from wakeline.sources.filesystem import exists, move


def spool_requests(
    actions: DataFrame, spool_dir: str, batch_name: str, max_actions: int
) -> None:
    """Write the `action` column to `<spool_dir>/<batch_name>`, one request per file.

    The write is skipped if that path exists. Requests are staged and then moved into place
    atomically, so a failed write leaves no partial output.
    """
    spark = actions.sparkSession
    if not exists(spark, f"{spool_dir}/{batch_name}"):
        staging_dir = f"{spool_dir}_staging/{generate_unique_label(batch_name)}"
        # Strip the trailing newline because the text writer appends its own.
        lines = actions.select(F.rtrim("action", F.lit("\n")))
        lines.write.option("maxRecordsPerFile", max_actions).text(staging_dir)
        move(spark, staging_dir, f"{spool_dir}/{batch_name}")
