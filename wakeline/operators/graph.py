"""Root finding and connected components, each in a logarithmic number of passes.

Every pass is materialized to the shared directory. No join takes an aggregate as input, which lets
adaptive query execution split the skewed partition of a node with a high in-degree.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import materialize_to_parquet

# Three pointer jumps quadruple the path length covered per pass, and 32 passes cover any bigint.
_JUMPS_PER_PASS = 3
_MAX_PASSES = 32


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow edges (`node`, `target`; one per node) to a root, a target with no outgoing edge.

    Returns each `node` with its root as `target` and the number of `hops` to it.
    """
    pointers = materialize_to_parquet(
        edges.select(
            "node",
            "target",
            F.lit(1).cast("bigint").alias("hops"),
            F.lit(True).alias("open"),
        )
    )
    for _ in range(_MAX_PASSES):
        active = pointers.filter("open")
        for _ in range(_JUMPS_PER_PASS):
            active = _jump_pointers(active, pointers)
        pointers = materialize_to_parquet(
            active.unionByName(pointers.filter("NOT open"))
        )
        if pointers.filter("open").isEmpty():
            return pointers.drop("open")
    raise ValueError("The links form a cycle")


def _jump_pointers(active: DataFrame, pointers: DataFrame) -> DataFrame:
    successors = pointers.select(
        F.col("node").alias("target"),
        F.struct("target", "hops", "open").alias("onward"),
    )
    return active.join(successors, "target", "left").select(
        "node",
        F.coalesce("onward.target", "target").alias("target"),
        F.try_add("hops", F.zeroifnull("onward.hops")).alias("hops"),
        F.col("onward.open").eqNullSafe(True).alias("open"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges (`left`, `right`) with their component's minimum node.

    Returns `node` and `component` for every node except the minimum of each component.

    Each pass links every node to its minimum neighbor, if smaller than itself, and contracts the
    resulting trees to their roots. A root with no children has a smaller neighbor in the next
    pass, so the node count at least halves every two passes, and the edge count never grows.
    """
    remaining = materialize_to_parquet(_orient_edges(edges))
    pass_roots = []
    while True:
        min_neighbors = remaining.groupBy("node").agg(F.min("target").alias("target"))
        roots = find_roots(min_neighbors).drop("hops")
        pass_roots.append(roots)
        contracted_edges = _contract_edges(remaining.toDF("left", "right"), roots)
        remaining = materialize_to_parquet(_orient_edges(contracted_edges))
        if remaining.isEmpty():
            break
    labels = (
        roots
        if len(pass_roots) == 1
        else find_roots(reduce(DataFrame.union, pass_roots))
    )
    return labels.select("node", F.col("target").alias("component"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges from the larger `node` to the smaller `target`, without self-loops."""
    return (
        edges.filter(F.col("left") != F.col("right"))
        .select(
            F.greatest("left", "right").alias("node"),
            F.least("left", "right").alias("target"),
        )
        .distinct()
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        joined = edges.join(roots.toDF(endpoint, "root"), endpoint, "left")
        edges = joined.withColumn(endpoint, F.coalesce("root", endpoint)).drop("root")
    return edges
