"""Merge-on-read tables that are updated by key.

Each batch is reduced by key and appended without rewriting the table, so write cost scales with
batch size rather than table size. The same reduction merges commits on read and during compaction.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wakeline.functions.columns import all_of, any_of, isin_with_pushdown
from wakeline.operators.keyed import semi_join_keys, anti_join_keys
from wakeline.sinks.stored import Commit, StoredTable
from wakeline.sources.files import Schema

_PLACE = StructField("_place", LongType())
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 200,
    "parquet.block.size": 16 << 20,
}


class KeyedTable(StoredTable):
    """A table that combines rows with the same key using `merge`.

    `merge` must be associative and commutative so results do not depend on batch boundaries.

    Attributes:
        for_lookups: Cluster rows by key hash in small Parquet pages. This adds a shuffle to each
            write but lets `lookup` read only the pages that contain the requested keys.
        large_bytes: Size threshold at which pruning rows from a scan or shuffle is worthwhile.
        broadcast_keys, broadcast_bytes: Maximum count and total size of keys to broadcast.
        pushed_keys: Maximum number of keys that a lookup pushes down to the file scan.
        max_update_share: Update-to-base size ratio that triggers full compaction of a large base.
    """

    sealed_bytes = math.inf
    large_bytes = 32 << 20
    broadcast_keys = 1_000_000
    broadcast_bytes = 64 << 20
    pushed_keys = 2_000
    max_update_share = 0.25

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        for_lookups: bool = False,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = list(keys)
        self.merge = merge
        self.for_lookups = for_lookups
        if for_lookups:
            self.file_options = _SMALL_PAGE_OPTIONS

    def update(self, df: DataFrame, label: str) -> None:
        """Merge `df` into the table, unless `label` is already committed."""
        self.append(self.merge(df), label)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`, which should be cached or materialized.

        Small key sets use the Parquet page index, so their cost is independent of table size.
        Larger sets require a scan, limited to the requested min/max range for numeric keys. The
        keys are broadcast if they fit the broadcast limits; otherwise the join uses a shuffle.
        """
        live_commits = self._live()
        if not live_commits:
            return self._scan(live_commits)
        keys = keys_df.select(*self.keys).to(
            StructType([self.schema[key] for key in self.keys])
        )
        numeric_keys = [
            key for key in self.keys if self.schema[key].dataType == LongType()
        ]
        bound_exprs = [F.struct(F.min(key), F.max(key)) for key in numeric_keys]
        can_broadcast, *bounds = keys.agg(self._are_few(), *bound_exprs).first()
        predicate = all_of(
            F.isnull(key) | F.col(key).between(*bound)
            for key, bound in zip(numeric_keys, bounds)
        )
        if self.for_lookups and sum(map(self._size, live_commits)) >= self.large_bytes:
            key_hashes = (
                keys.select(F.xxhash64(*self.keys))
                .distinct()
                .take(self.pushed_keys + 1)
            )
            if len(key_hashes) <= self.pushed_keys:
                predicate &= F.isnull(_PLACE.name) | isin_with_pushdown(
                    _PLACE.name, [row[0] for row in key_hashes]
                )
        candidates = (
            self._scan(live_commits, _PLACE).filter(predicate).drop(_PLACE.name)
        )
        distinct_keys = (
            F.broadcast(keys.distinct()) if can_broadcast else keys.distinct()
        )
        return self.merge(semi_join_keys(candidates, distinct_keys))

    def _are_few(self) -> Column:
        """Return an aggregate expression that checks whether the keys fit the broadcast limits."""
        key_bytes = F.sum(F.octet_length(F.concat_ws("", *self.keys)))
        return (F.count("*") <= self.broadcast_keys) & (
            F.zeroifnull(key_bytes) <= self.broadcast_bytes
        )

    def _combine(self, commits: list[Commit]) -> DataFrame:
        if len(commits) < 2:
            return self._scan(commits)
        base = self._scan(commits[:1])
        updates = self._scan(commits[1:])
        if self._size(commits[0]) < self.large_bytes:
            return self.merge(base.unionByName(updates))
        # Merge only updated keys so filters on the remaining rows push down to the base scan.
        updated_keys = updates.select(*self.keys).distinct()
        if updates.agg(self._are_few()).first()[0]:
            updated_keys = F.broadcast(updated_keys)
        merged = self.merge(semi_join_keys(base, updated_keys).unionByName(updates))
        return anti_join_keys(base, updated_keys).unionByName(merged)

    def _fold_if_due(self) -> None:
        live_commits = self._live()
        if len(live_commits) >= self.fold_at:
            base_size, *update_sizes = map(self._size, live_commits)
            if (
                base_size >= self.large_bytes
                and sum(update_sizes) >= self.max_update_share * base_size
            ):
                self._fold(live_commits)
        super()._fold_if_due()

    def _arrange(self, df: DataFrame) -> DataFrame:
        if not self.for_lookups:
            return df.sortWithinPartitions(*self.keys)
        # The full-row hash acts as a salt, spreading a hot key's rows across multiple files.
        hashed_df = df.withColumn(_PLACE.name, F.xxhash64(*self.keys))
        partitioned_df = hashed_df.repartitionByRange(
            _PLACE.name, F.xxhash64(*df.columns)
        )
        return partitioned_df.sortWithinPartitions(_PLACE.name)


class CounterTable(KeyedTable):
    """A table of sums by key. Deltas may be negative; keys whose sums are all zero are dropped."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, schema, keys, self._add_up, **options)

    def _add_up(self, df: DataFrame) -> DataFrame:
        counter_cols = [name for name in df.columns if name not in self.keys]
        sums = df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in counter_cols]
        )
        return sums.filter(any_of(F.col(name) != 0 for name in counter_cols))
