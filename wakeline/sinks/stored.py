"""Parquet tables with exactly-once micro-batch writes.

Spark may replay a micro-batch after a failure, and plain Parquet has no transactions. Each write
therefore goes to its own directory, named after a label such as the batch id, and is committed only
once Spark has written `_SUCCESS` there. A write whose label is already committed is skipped. Files
are never modified, renamed or deleted, so writes are atomic for readers, even on object stores.

A table supports one writer at a time and any number of readers. Each caches the directory listing
and refreshes it only if a marker file shows that another instance has since started a write. The
cost of a write therefore does not grow with the table's commit history.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wakeline.sources.files import Schema
from wakeline.sources.filesystem import child_names, is_file, total_bytes, touch

_LABEL_PATTERN = r"[A-Za-z0-9_-]+"
_COMMIT_FOLDER_PATTERN = re.compile(rf"commit=(\d+)\.(\d+)\.({_LABEL_PATTERN})\.\w+")


def generate_unique_label(prefix: str) -> str:
    """Generate a unique commit label, for writes that are safe to repeat."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


class Commit(NamedTuple):
    """A completed write. It supersedes the commits from `replaces_from` up to its own `number`."""

    number: int
    replaces_from: int
    label: str
    path: str


class StoredTable:
    """A Parquet table made up of its active commits, i.e. those not superseded by a later one.

    Attributes:
        fold_at: The number of commits that triggers compaction of the most recent ones.
        sealed_bytes: Commits of at least this size are excluded from automatic compaction.
        file_options: Options passed to the Parquet writer.
    """

    fold_at = 16
    sealed_bytes: float = 1 << 30
    file_options: Mapping[str, object] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._by_label: dict[str, Commit] = {}
        self._current: list[Commit] = []
        self._sizes: dict[Commit, int] = {}

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._combine(self._live())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self._commits()

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._commits()

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self._live()), default=0)

    def was_started(self) -> bool:
        """Return whether the path contains any commit directory, even an incomplete one."""
        return bool(child_names(self.spark, self.path, "commit="))

    def written(self, label: str) -> DataFrame:
        """Read the rows committed under this label."""
        return self._scan([self._by_label[label]] if self.has(label) else [])

    def folder_of(self, label: str) -> str:
        """Return the directory of the commit with this label."""
        return self._commits()[label].path

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows, unless this label is already committed."""
        if not self.has(label):
            self._fold_if_due()
            self._commit(df, label)

    def replace(self, df: DataFrame, label: str) -> None:
        """Atomically overwrite the table with `df`, unless this label is already committed."""
        if not self.has(label):
            self._commit(df, label, replaces_from=0)

    def compact(self) -> None:
        """Compact all active commits into one to minimize read cost."""
        self._fold(self._live())

    def superseded_paths(self) -> list[str]:
        """List the directories a retention job may delete once no reader or retry needs them."""
        active = set(self._live())
        return [
            commit.path for commit in self._commits().values() if commit not in active
        ]

    def _commits(self) -> dict[str, Commit]:
        """Return all commits keyed by label, oldest first."""
        if not self._current or is_file(
            self.spark, self._marker(self._current[-1].number + 1)
        ):
            self._list()
        return self._by_label

    def _live(self) -> list[Commit]:
        self._commits()
        return list(self._current)

    def _list(self) -> None:
        cached_version = self._current[-1].number if self._current else 0
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch,
            child_names(self.spark, self.path, "commit="),
        )
        attempts = [
            Commit(int(match[1]), int(match[2]), match[3], f"{self.path}/{match[0]}")
            for match in matches
            if match and int(match[1]) > cached_version
        ]
        for attempt in sorted(attempts):
            if is_file(self.spark, f"{attempt.path}/_SUCCESS"):
                self._remember(attempt)

    def _remember(self, commit: Commit) -> None:
        active = self._current
        if active and active[-1].number == commit.number:
            self._current = []
            raise RuntimeError(f"Two writers made {active[-1].path} and {commit.path}")
        while active and active[-1].number >= commit.replaces_from:
            self._sizes.pop(active.pop(), None)
        active.append(commit)
        self._by_label[commit.label] = commit

    def _marker(self, commit_number: int) -> str:
        return f"{self.path}/_begun/{commit_number:08d}"

    def _size(self, commit: Commit) -> int:
        if commit not in self._sizes:
            self._sizes[commit] = total_bytes(self.spark, commit.path)
        return self._sizes[commit]

    def _commit(
        self, df: DataFrame, label: str, replaces_from: int | None = None
    ) -> None:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label has only letters, digits, '-' and '_': {label!r}"
            )
        number = self.version() + 1
        start = number if replaces_from is None else replaces_from
        # The random suffix stops a retry from reusing the directory of a failed attempt.
        commit_dir = f"{self.path}/commit={number:08d}.{start:08d}.{label}.{uuid.uuid4().hex[:8]}"
        writer = self._arrange(self._conform(df)).write.options(**self.file_options)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        touch(self.spark, self._marker(number))
        writer.parquet(commit_dir, partitionBy=self.partition_by)
        self._remember(Commit(number, start, label, commit_dir))

    def _fold_if_due(self) -> None:
        """Run size-tiered compaction if needed, so that each row is rewritten O(log n) times."""
        active = self._live()
        if len(active) < self.fold_at:
            return
        sizes_newest_first = map(self._size, reversed(active))
        sizes = list(
            takewhile(lambda size: size < self.sealed_bytes, sizes_newest_first)
        )
        if len(sizes) < self.fold_at:
            return
        num_commits = 2
        while num_commits < len(sizes) and sizes[num_commits] <= 2 * sum(
            sizes[:num_commits]
        ):
            num_commits += 1
        self._fold(active[-num_commits:])

    def _fold(self, commits: list[Commit]) -> None:
        if len(commits) > 1:
            label = f"fold-{commits[-1].number}"
            self._commit(self._combine(commits), label, commits[0].replaces_from)

    def _scan(self, commits: list[Commit], *extra_fields: StructField) -> DataFrame:
        """Read the rows as stored, including the given `extra_fields` added by `_arrange`."""
        schema = StructType([*self.schema, *extra_fields])
        if not commits:
            empty_df = self.spark.range(1).filter("false")
            return empty_df.select(F.lit(None).cast(schema).alias("row")).select(
                "row.*"
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[commit.path for commit in commits]).select(
            *schema.names
        )

    def _combine(self, commits: list[Commit]) -> DataFrame:
        """Merge the given commits into a single DataFrame."""
        return self._scan(commits)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of `df` to match the table schema."""
        return df.select(*self.schema.names).to(self.schema)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Order the rows for storage. A no-op unless overridden."""
        return df


def overwrite_stored_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored table at `path` with `df` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df, generate_unique_label("version"))
    return table.read()
