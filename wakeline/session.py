"""Spark session setup and shared storage for intermediate job results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings reduce runtime and storage use. They do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("wakeline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions before adaptive execution coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(int(initial or 0), int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder accessible to all executors.

    On a cluster, it must be configured through `spark.checkpoint.dir`. Only local mode, which runs
    on a single machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="wakeline-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def resolve_work_folder(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return `work_dir` if provided, otherwise a unique path under the shared folder."""
    return (
        work_dir
        or f"{get_shared_folder(spark).rstrip('/')}/wakeline-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared folder and delete it recursively on exit."""
    folder = resolve_work_folder(spark)
    try:
        yield folder
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back. Prefer this to `checkpoint_dataframe` in loops.

    A checkpoint inherits its plan's size estimate. Joins multiply those estimates, so in a loop
    they grow large enough to take minutes to compute. A Parquet table reports its actual size.

    The table is not cleaned up unless it is written under a `scratch_folder`.
    """
    path = (
        f"{scratch}/{uuid.uuid4().hex}"
        if scratch
        else resolve_work_folder(rows.sparkSession)
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist them on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
