"""Mix sources to target weights by allocating a token budget hierarchically.

Each level of the tree, such as domain, language and source, splits its parent's budget by weight. A
node can supply its tokens up to `max_epochs` times. Any shortfall is reallocated to its siblings,
and to its ancestors' siblings only once those are all exhausted. Each leaf then fills its budget
from epochs (seeded shuffles of its documents), truncating the last epoch at the budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, as_column, map_lookup
from wakeline.llm.corpus import stored, unique_column_name
from wakeline.operators.joins import dimension_join
from wakeline.operators.ordered import earlier_sum, with_window_measures


@dataclass(frozen=True)
class Level:
    """One level of the mixture tree: a grouping column and the relative weights of its values.

    Unlisted values, including null, get the `default` weight. A weight of 0 excludes a value.
    """

    column: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"A weight of {self.column} is negative")

    def weight(self, value: Column) -> Column:
        """Look up the weight of a column value, falling back to `default`."""
        configured_weight = (
            map_lookup(value, self.weights) if self.weights else F.lit(None)
        )
        return F.coalesce(configured_weight, F.lit(self.default)).cast("double")


def content_key() -> Column:
    """Return a hash key of `doc_id` and `text`. Exact duplicates share the same key."""
    return F.xxhash64("doc_id", "text")


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling a weighted mixture of training data.

    Attributes:
        levels: The levels of the tree, from the root's children to the leaves.
        budget_share: The token budget, as a multiple of the total token count. If it exceeds the
            available supply, everything with a positive weight is repeated `max_epochs` times.

    The result depends only on the input rows and the seed. Duplicate rows are included or excluded
    together, and null or negative token counts are treated as 0. Documents are never truncated,
    regardless of length. Leaves without tokens and empty inputs produce no rows. An existing
    `epoch` column is overwritten; all others pass through unchanged.
    """

    levels: Sequence[Level]
    budget_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def mix(
        self, docs: DataFrame, n_tokens: Column, key: Column | None = None
    ) -> DataFrame:
        """Return each row once per `epoch` in which it is sampled, without shuffling the rows.

        `key` identifies a row and defaults to `content_key()`. Sort by `epoch` and `position(key)`
        to get the training order.
        """
        key = content_key() if key is None else key
        tokens = F.greatest(n_tokens.cast("bigint"), F.lit(0))
        token_counts = stored(
            docs.select(self._path(), key, tokens).toDF("path", "key", "tokens")
        )
        path_col, plan_col, key_col = (
            unique_column_name(docs, name) for name in ("path", "plan", "spread")
        )
        leaves = self._cutoffs(token_counts).select(
            F.col("path").alias(path_col), F.struct("epochs", "cutoff").alias(plan_col)
        )
        keyed_docs = docs.withColumns({path_col: self._path(), key_col: key})
        full_epochs = F.col(plan_col)["epochs"]
        cutoff = F.col(plan_col)["cutoff"]
        in_partial_epoch = (
            self.position(F.col(key_col), full_epochs) <= cutoff
        ).eqNullSafe(True)
        n_epochs = full_epochs + in_partial_epoch.cast("int")
        return (
            dimension_join(keyed_docs, leaves, [path_col], [key_col])
            .withColumn(
                "epoch",
                F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1))),
            )
            .drop(path_col, plan_col, key_col)
        )

    def position(self, key: Column, epoch: Column | str = "epoch") -> Column:
        """Return the seeded pseudorandom sort key of a row within an epoch."""
        return F.xxhash64(F.lit(self.seed), epoch, key)

    def budgets(self, leaves: DataFrame) -> DataFrame:
        """Add a token `budget` to `leaves`, which has one row per leaf with `path` and `tokens`."""
        path = F.col("path")
        weights = [level.weight(path[depth]) for depth, level in enumerate(self.levels)]
        supply = F.when(
            F.least(F.lit(1), *weights) > 0, F.col("tokens") * self.max_epochs
        )

        def aggregate_level(depth: int) -> DataFrame:
            nodes = leaves.groupBy(F.slice(path, 1, depth + 1).alias("path"))
            return (
                nodes.agg(F.sum(supply).alias("supply"))
                .filter("supply > 0")
                .withColumns(
                    {"weight": weights[depth], "parent": F.slice(path, 1, depth)}
                )
            )

        total_budget = leaves.select(F.sum("tokens") * self.budget_share).scalar()
        nodes = _allocate_budget(aggregate_level(0).withColumn("budget", total_budget))
        for depth in range(1, len(self.levels)):
            parents = nodes.withColumnRenamed("path", "parent")
            nodes = _allocate_budget(aggregate_level(depth).join(parents, "parent"))
        budget = F.round(F.zeroifnull("budget")).cast("bigint")
        return leaves.join(nodes, "path", "left").withColumn("budget", budget)

    def _path(self) -> Column:
        return F.array(
            *[as_column(level.column).cast("string") for level in self.levels]
        )

    def _cutoffs(self, token_counts: DataFrame) -> DataFrame:
        """Compute each leaf's number of full `epochs` and its partial epoch's `cutoff` position."""
        leaves = stored(
            token_counts.groupBy("path").agg(F.sum("tokens").alias("tokens"))
        )
        leaves = stored(
            self.budgets(leaves.filter("tokens > 0")).select(
                "path",
                F.expr("int(budget div tokens)").alias("epochs"),
                (F.col("budget") % F.col("tokens")).alias("rest"),
            )
        )
        partial_epoch = (
            dimension_join(token_counts, leaves.filter("rest > 0"), ["path"], ["key"])
            .groupBy(
                "path", "rest", self.position(F.col("key"), "epochs").alias("position")
            )
            .agg(F.sum("tokens").alias("tokens"))
        )
        running_totals = with_window_measures(
            partial_epoch, ["path"], ["position"], before=earlier_sum("tokens")
        )
        # Select the prefix closest to the budget, so rounding errors cancel out across leaves.
        selected = running_totals.filter("2 * before + tokens <= 2 * rest")
        cutoffs = selected.groupBy("path").agg(F.max("position").alias("cutoff"))
        return leaves.join(cutoffs, "path", "left")


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Allocate each parent's `budget` to its children by `weight`, capped at their `supply`.

    Uses water-filling: children with the lowest supply per weight are capped first. Capping each
    prefix in that order gives a candidate rate per unit of weight at which the other children share
    the remaining budget. The correct rate is the maximum of these candidates.
    """
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(F.col("supply") / F.col("weight"), "path")
    capped_supply = F.sum("supply").over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    desc_window = parent_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc("path")
    )
    rate = (F.col("budget") - F.zeroifnull(capped_supply)) / F.sum("weight").over(
        desc_window
    )
    budget = F.least("supply", F.col("weight") * F.max("rate").over(parent_window))
    return children.withColumn("rate", rate).select("path", budget.alias("budget"))
