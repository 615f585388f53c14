"""Tests for weighted token budgets, shortfall redistribution and per-leaf prefix sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import records, rows
from tests.llm.samples import reference_token_ids
from tests.samples import make_df
from wakeline.llm import presets
from wakeline.llm.mixing import Level, Mixture, content_key
from wakeline.llm.queries import mixed_sources

LEVELS = [
    Level("domain", {"web": 1, "books": 1}, default=0),
    Level("lang", {"en": 1, "de": 3}, default=0.5),
    Level("source"),
]
SCHEMA = "doc_id bigint, text string, domain string, lang string, source string, tokens bigint"


def budgets(spark, mixture: Mixture, leaf_tokens: dict) -> dict:
    leaves_df = make_df(
        spark, list(leaf_tokens.items()), "path array<string>, tokens bigint"
    )
    return {
        tuple(row["path"]): row["budget"] for row in records(mixture.budgets(leaves_df))
    }


def reference_budget_allocation(
    mixture: Mixture, leaf_tokens: dict, budget: float, depth: int = 0
) -> dict:
    """Allocate a budget by weight, iteratively redistributing any excess over a child's capacity."""
    if depth == len(mixture.levels):
        return dict.fromkeys(leaf_tokens, budget)
    level, children, allocations = mixture.levels[depth], defaultdict(dict), {}
    for path, tokens in leaf_tokens.items():
        children[path[depth]][path] = tokens
    weights = {name: level.weights.get(name, level.default) for name in children}
    capacity = {
        name: mixture.max_epochs * sum(children[name].values()) for name in children
    }
    while unallocated := [name for name in children if name not in allocations]:
        rate = (budget - sum(allocations.values())) / (
            sum(map(weights.get, unallocated)) or 1
        )
        capped = {
            name: capacity[name]
            for name in unallocated
            if capacity[name] < rate * weights[name]
        }
        allocations |= capped or {name: rate * weights[name] for name in unallocated}
    subtree_budgets = [
        reference_budget_allocation(
            mixture, children[name], allocations[name], depth + 1
        )
        for name in children
    ]
    return {
        path: leaf_budget
        for subtree in subtree_budgets
        for path, leaf_budget in subtree.items()
    }


def test_shortfall_is_redistributed_to_siblings_first(spark):
    leaf_tokens = {
        ("web", "en", "a"): 10,
        ("web", "en", "b"): 990,
        ("web", "de", "a"): 3000,
        ("books", "en", "a"): 3900,
        ("books", "de", "a"): 100,
        ("spam", "en", "a"): 2000,
    }
    actual = budgets(spark, Mixture(LEVELS, budget_share=0.4), leaf_tokens)
    assert [actual[path] for path in leaf_tokens] == [20, 480, 1500, 1800, 200, 0]


def random_documents() -> list[tuple]:
    rng = random.Random(8)
    domains = ["web"] * 5 + ["books", None]
    languages = ["en"] * 6 + ["de", None]
    level_values = (domains, languages, ["hot"] * 4 + ["b", "c", None])
    return [
        (doc_id, "", *map(rng.choice, level_values), rng.randint(1, 40))
        for doc_id in range(900)
    ]


def leaf_sizes(docs: list[tuple]) -> Counter:
    leaf_tokens = Counter()
    for *_, domain, lang, source, tokens in docs:
        leaf_tokens[domain, lang, source] += tokens
    return leaf_tokens


@pytest.mark.parametrize("share", [0, 0.5, 1.4, 9])
def test_budgets_match_reference_allocation(spark, share):
    mixture = Mixture(LEVELS, share)
    leaf_tokens = leaf_sizes(random_documents())
    expected = reference_budget_allocation(
        mixture, leaf_tokens, share * leaf_tokens.total()
    )
    assert budgets(spark, mixture, leaf_tokens) == pytest.approx(expected, abs=0.51)


def test_each_leaf_samples_epoch_ordered_prefix_closest_to_budget(spark):
    input_rows = random_documents()
    mixture = Mixture(LEVELS, 1.1, max_epochs=3, seed=4)
    docs = make_df(spark, input_rows, SCHEMA).selectExpr(
        "*", "'x' AS epoch", "1 AS path", "2 AS plan"
    )
    positions_col = F.array(
        *[mixture.position(content_key(), F.lit(epoch)) for epoch in range(3)]
    )
    positions_by_id = dict(
        rows(docs.select("doc_id", positions_col.alias("positions")))
    )

    leaf_tokens, expected = leaf_sizes(input_rows), []
    for path, budget in reference_budget_allocation(
        mixture, leaf_tokens, 1.1 * leaf_tokens.total()
    ).items():
        leaf_docs = [(doc[0], doc[5]) for doc in input_rows if doc[2:5] == path]
        candidates = sorted(
            (epoch, positions_by_id[doc_id][epoch], doc_id, tokens)
            for doc_id, tokens in leaf_docs
            for epoch in range(3)
        )
        remaining_budget = round(budget)
        for epoch, _, doc_id, tokens in candidates:
            if tokens > 2 * remaining_budget:
                break
            expected.append((doc_id, epoch, 1, 2))
            remaining_budget -= tokens
    sampled_df = mixture.mix(docs.repartition(5), F.col("tokens"))
    assert rows(sampled_df, "doc_id", "epoch", "path", "plan") == sorted(expected)
    assert {row[1] for row in expected} == {0, 1, 2}


def test_handles_duplicate_rows_and_null_token_counts(spark):
    input_rows = [(1, "a", "web", "en", "s", 5)] * 2 + [
        (None, None, "web", "en", "s", None)
    ]
    sampled_df = Mixture(LEVELS, 2).mix(
        make_df(spark, input_rows, SCHEMA), F.col("tokens")
    )
    assert rows(sampled_df, "doc_id", "epoch") == [
        (None, 0),
        (None, 1),
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 1),
    ]


def test_default_mixture_meets_token_budget(spark, corpus_dir, texts):
    token_counts = [(doc_id, len(reference_token_ids(text))) for doc_id, text in texts]
    sampled_rows = rows(
        mixed_sources(spark, str(corpus_dir)), "doc_id", "n_tokens", "domain"
    )
    assert {row[:2] for row in sampled_rows} <= set(token_counts) and bool(
        sampled_rows
    ) == bool(texts)
    if len(texts) >= 1000:
        total_tokens = sum(row[1] for row in sampled_rows)
        assert total_tokens == pytest.approx(
            0.8 * sum(count for _, count in token_counts), rel=0.02
        )
        for domain, weight in presets.DOMAIN_WEIGHTS.items():
            share = (
                sum(row[1] for row in sampled_rows if row[2] == domain) / total_tokens
            )
            assert share == pytest.approx(weight, abs=0.05)
