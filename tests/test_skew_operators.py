"""Skew-aware operators match their standard equivalents and spread hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import rows
from tests.samples import executed_plan, make_df
from wakeline.operators import ordered
from wakeline.operators.graph import connected_components, find_roots
from wakeline.operators.joins import dimension_join, salted_join, two_sided_salted_join
from wakeline.operators.keyed import latest


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with many small shuffle partitions and auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def skewed(wide):
    rng = random.Random(3)
    keys = ["hot"] * 30 + [None] * 20 + [f"k{i}" for i in range(40)]
    values = [None, None, *range(-50, 1000)]
    data = [
        (rng.choice(keys), position, rng.choice(values)) for position in range(3000)
    ]
    return make_df(
        wide, rng.sample(data, len(data)), "key string, place long, value long"
    )


def largest_partition_share(df) -> float:
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_standard_window(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    sparse_col = F.when(F.col("value") < 0, F.col("value"))
    cases = {
        "previous": (ordered.previous(sparse_col), F.lag(sparse_col).over(window)),
        "following": (ordered.following("value"), F.lead("value").over(window)),
        "earlier_max": (
            ordered.earlier_max(sparse_col),
            F.max(sparse_col).over(preceding),
        ),
        "earlier_sum": (
            ordered.earlier_sum("value"),
            F.zeroifnull(F.sum("value").over(preceding)),
        ),
        "later_sum": (
            ordered.later_sum("value"),
            F.zeroifnull(F.sum("value").over(following)),
        ),
        "later_max": (ordered.later_max("value"), F.max("value").over(following)),
        "later_min": (ordered.later_min(sparse_col), F.min(sparse_col).over(following)),
    }
    result_df = ordered.with_window_measures(
        skewed, keys, ["place"], **{name: cases[name][0] for name in cases}
    )
    assert rows(result_df) == rows(
        skewed.withColumns({name: cases[name][1] for name in cases})
    )


def test_row_number_spreads_hot_key_across_partitions(skewed):
    result_df = ordered.with_row_number(skewed, ["key"], ["place"], "number")
    assert largest_partition_share(result_df.filter("number > 0")) < 0.2


def test_as_of_joins_include_exact_matches(wide):
    probe_rows = [(1, "a", 4), (2, "a", 5), (3, "a", 8), (4, "b", 5)]
    probes_df = make_df(wide, probe_rows, "n int, k string, t int")
    facts_df = make_df(
        wide, [("a", 5, 30), ("a", 7, 20), ("c", 1, 99)], "k string, t int, v int"
    )
    backward_df = ordered.as_of_join_backward(probes_df, facts_df, ["k"], "t", "v", "n")
    forward_df = ordered.as_of_join_forward(probes_df, facts_df, ["k"], "t", "v", "n")
    assert rows(backward_df, "n", "v") == [(1, None), (2, 30), (3, 30), (4, None)]
    assert rows(forward_df, "n", "v") == [(1, 20), (2, 20), (3, None), (4, None)]


@pytest.fixture(scope="module")
def labels(wide):
    data = [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)]
    return make_df(wide, data, "key string, label int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(skewed, labels, how):
    joined_df = salted_join(skewed, labels, ["key"], ["place"], how, rows_per_part=20)
    assert rows(joined_df) == rows(skewed.join(labels, "key", how))


def test_salted_join_spreads_hot_and_null_keys(skewed, labels):
    joined_df = salted_join(
        skewed, labels, ["key"], ["place"], "left", rows_per_part=20
    )
    assert largest_partition_share(joined_df) < 0.15


def test_two_sided_salted_join_spreads_key_skewed_on_both_sides(skewed):
    left_df = skewed.filter("place < 400").select("key", "place")
    right_df = skewed.filter("place >= 2700").selectExpr("key", "place AS other")
    counts = [df.groupBy("key").count() for df in (left_df, right_df)]
    key_counts_df = (
        counts[0].join(counts[1], "key").toDF("key", "left_rows", "right_rows")
    )
    joined_df = two_sided_salted_join(
        left_df,
        right_df,
        ["key"],
        ["place"],
        ["other"],
        key_counts_df,
        rows_per_part=10,
    )
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.15


def test_salted_join_rejects_join_types_that_would_duplicate_rows(skewed, labels):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, labels, ["key"], ["place"], "full")


@pytest.mark.parametrize("limit", [4, 5])
def test_dimension_is_broadcast_only_within_row_limit(skewed, labels, limit):
    joined_df = dimension_join(
        skewed, labels, ["key"], ["place"], max_broadcast_rows=limit
    )
    assert ("SortMergeJoin" in executed_plan(joined_df)) == (limit < labels.count())
    assert rows(joined_df) == rows(skewed.join(labels, "key"))


def test_latest_uses_partial_aggregation_before_shuffle(skewed):
    assert "partial_max_by" in executed_plan(latest(skewed, ["key"], ["place"]))


def test_find_roots_resolves_long_and_merging_chains(spark):
    edges = [(node, node + 1) for node in range(1100)] + [(-1, 1099), (-2, -3)]
    expected = [
        (-2, -3, 1),
        (-1, 1100, 2),
        *[(node, 1100, 1100 - node) for node in range(1100)],
    ]
    assert rows(find_roots(make_df(spark, edges, "node long, target long"))) == expected


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(400), 400)
    star = [(2000, leaf) for leaf in range(1000, 1200)]
    edges_df = make_df(
        spark, [*zip(path, path[1:]), *star, *star, (-1, -1)], "left long, right long"
    )
    expected = [(node, 0) for node in range(1, 400)]
    expected += [(node, 1000) for node in [*range(1001, 1200), 2000]]
    assert rows(connected_components(edges_df)) == expected
