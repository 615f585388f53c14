"""Batch and streaming readers for Parquet tables. Schemas are always explicit, never inferred."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.sources.filesystem import is_file, count_row_groups

Schema = StructType | str

# Split a large backlog into several micro-batches, so that a failure reprocesses at most one.
BYTES_PER_BATCH = 1 << 40


def read_table(
    spark: SparkSession, path: str, schema: Schema, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory.

    Set `spread` if the rows are expensive to process. A single file with too few row groups to keep
    the cores busy is then repartitioned across all cores. Directories and large files are never
    shuffled.
    """
    df = spark.read.schema(schema).parquet(path)
    return _repartition_if_needed(df, path) if spread and is_file(spark, path) else df


def stream_table(
    spark: SparkSession,
    path: str,
    schema: Schema,
    spread: bool = False,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet file or landing directory from the beginning.

    Args:
        spread: See `read_table`.
        bytes_per_batch: The maximum bytes per micro-batch, or None to read all available files.
    """
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if not is_file(spark, path):
        return reader.parquet(path)
    # The file stream source requires a directory or a glob, so wrap the file name in a glob.
    df = reader.parquet(re.sub(r"([^/]+)$", r"{\1}", path))
    return _repartition_if_needed(df, path) if spread else df


def _repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if 2 * count_row_groups(df.sparkSession, path) < cores
        else df
    )


@dataclass(frozen=True)
class InputTable:
    """A table stored under a data directory as `<name>.parquet`, either a file or a directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> DataFrame:
        """Read the whole table. See `read_table`."""
        return read_table(spark, self.path(data_dir), self.schema, spread)

    def stream(self, spark: SparkSession, data_dir: str, **options) -> DataFrame:
        """Read the table as a stream, passing `options` to `stream_table`."""
        return stream_table(spark, self.path(data_dir), self.schema, **options)
