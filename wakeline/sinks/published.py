"""Plain Parquet tables for downstream systems, partitioned by a single column.

Each write is committed to a sibling staging table before its files are moved into place. Readers
need no knowledge of the commit protocol and never see duplicate or partially written rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.sinks.ledger import DeduplicatedTable
from wakeline.sinks.stored import StoredTable, generate_unique_label
from wakeline.sources.files import Schema, read_table
from wakeline.sources.filesystem import child_names, move, touch


class PublishedTable:
    """A table at `path` with Hive-style `<column>=<value>` partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, partition_col: str
    ):
        self.spark = spark
        self.path = path
        self.column = partition_col
        self._staging = StoredTable(spark, f"{path}_staging", schema, [partition_col])
        self.schema = self._staging.schema
        touch(spark, f"{path}/_created")

    def read(self) -> DataFrame:
        """Return the published rows."""
        return read_table(self.spark, self.path, self.schema).select(*self.schema.names)

    def _folders(self, parent: str) -> list[str]:
        return child_names(self.spark, parent, f"{self.column}=")


class PublishedDeduplicatedTable(PublishedTable):
    """Deduplicates by key like `DeduplicatedTable`. Append-only, so it can be read as a stream."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_col: str,
        keys: Sequence[str],
        time: str,
    ):
        super().__init__(spark, path, schema, partition_col)
        key_schema = StructType([self.schema[name] for name in (*keys, time)])
        self._keys = DeduplicatedTable(spark, f"{path}_keys", key_schema, keys, time)

    def add(self, df: DataFrame, label: str) -> None:
        """Publish rows with new keys. Retrying with the same label resumes an interrupted write."""
        if not self._staging.has(label):
            with self._keys.unseen(df) as new_rows:
                self._staging.replace(new_rows, label)
        if not self._keys.has(label):
            self._keys.append(self._staging.written(label), label)
        staging_dir = self._staging.folder_of(label)
        for partition in self._folders(staging_dir):
            for file in child_names(self.spark, f"{staging_dir}/{partition}", "part-"):
                move(
                    self.spark,
                    f"{staging_dir}/{partition}/{file}",
                    f"{self.path}/{partition}/{file}",
                )


class DailyTable(PublishedTable):
    """A date-partitioned table where each run overwrites all partitions from a given date on."""

    def replace_from(self, df: DataFrame, since: date = date.min) -> None:
        """Overwrite partitions from `since` onward, one at a time, dropping any absent from `df`.

        Replaced partitions are retained under `_replaced` in the run's staging folder. An
        interrupted run can safely be rerun.
        """
        label = generate_unique_label("run")
        self._staging.replace(df.filter(F.col(self.column) >= since.isoformat()), label)
        staging_dir = self._staging.folder_of(label)
        new_partitions = set(self._folders(staging_dir))
        # Years after 9999 are formatted with a leading "+", which sorts before digits.
        start_partition = f"{self.column}={since}"
        old_partitions = {
            name
            for name in self._folders(self.path)
            if name >= start_partition or "=+" in name
        }
        for partition in sorted(old_partitions | new_partitions):
            if partition in old_partitions:
                move(
                    self.spark,
                    f"{self.path}/{partition}",
                    f"{staging_dir}/_replaced/{partition}",
                )
            if partition in new_partitions:
                move(
                    self.spark, f"{staging_dir}/{partition}", f"{self.path}/{partition}"
                )
