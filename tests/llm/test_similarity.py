"""Test MinHash fingerprints and both similarity joins against a brute-force reference."""

from collections import Counter
from itertools import combinations
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.samples import make_df
from wakeline.llm.lsh_forest import LshForest
from wakeline.llm.minhash import MinHash
from wakeline.llm.queries import jaccard_classes


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard(left: frozenset, right: frozenset) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_clusters(corpus: list[tuple]) -> list[tuple]:
    """Return each row's `doc_id`, `class_id`, `n_links` and `copy_of` by comparing all pairs."""
    sets = [shingles(text) for _, text in corpus]
    clusters = [{i} for i in range(len(corpus))]
    link_counts = Counter()
    for left, right in combinations(range(len(corpus)), 2):
        sizes = sorted([len(sets[left]), len(sets[right])])
        if sizes[0] >= 0.79 * sizes[1] and jaccard(sets[left], sets[right]) >= 0.8:
            link_counts.update([left, right])
            for i in (merged := clusters[left] | clusters[right]):
                clusters[i] = merged

    def min_doc_id(members) -> int | None:
        return min(
            (corpus[i][0] for i in members if corpus[i][0] is not None), default=None
        )

    duplicates = [
        [j for j in clusters[i] if sets[j] == doc_set] for i, doc_set in enumerate(sets)
    ]
    return [
        (doc_id, min_doc_id(clusters[i]), link_counts[i], min_doc_id(duplicates[i]))
        for i, (doc_id, _) in enumerate(corpus)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build near-threshold and exact duplicates, a similarity chain and texts sharing a passage."""
    base = generate_text(150, 100)
    passage = generate_text(60, 101)
    chain = generate_text(400, 102).split(" ")
    texts = [replace_random_words(base, 1 + seed % 4, seed) for seed in range(70)]
    texts += [generate_text(30, 103)] * 60 + [
        generate_text(30, 103).upper().replace(" ", "  ")
    ]
    texts += [" ".join(chain[start : start + 120]) for start in range(0, 200, 10)]
    texts += [
        f"{passage} {generate_text(seed % 30 + 1, seed)}" for seed in range(200, 240)
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        replace_random_words(generate_text(40_000, 1), 300, 1),
    ]
    return [
        *EDGE_CASE_ROWS,
        *[(7919 * i % 1000 + 100, text) for i, text in enumerate(texts)],
    ]


@pytest.mark.parametrize(
    ("join", "options"),
    [
        (
            LshForest().join,
            {"block_texts": 9, "block_bytes": 30_000, "max_broadcast_keys": 0},
        ),
        (MinHash().near_duplicates, {}),
    ],
    ids=["forest in small tiles", "bands"],
)
def test_pairs_and_clusters_match_brute_force(spark, join, options):
    corpus = make_near_duplicate_corpus()
    docs = documents(spark, corpus).selectExpr(
        "*", "1 AS row", "2 AS node", "3 AS class_id"
    )
    joined = join(docs, **options)
    expected = brute_force_clusters(corpus)
    assert Counter(rows(joined.classes())) == Counter(expected)

    canonical_ids = {
        shingles(text): result[3] for (_, text), result in zip(corpus, expected)
    }
    pairs = [
        (*sorted([canonical_ids[left], canonical_ids[right]]), jaccard(left, right))
        for left, right in combinations(canonical_ids, 2)
        if jaccard(left, right) >= 0.8
    ]
    assert rows(joined.pairs()) == sorted(pairs) and 0.8 in {pair[2] for pair in pairs}

    deduplicated_df = joined.first_of_each_class()
    assert deduplicated_df.columns == docs.columns
    # ID 20 has two dissimilar texts, so both rows are retained.
    expected_ids = [*{class_id for _, class_id, _, _ in expected}, 20]
    assert Counter(id for (id,) in rows(deduplicated_df, "doc_id")) == Counter(
        expected_ids
    )


def test_jaccard_classes_matches_brute_force(spark, corpus_dir, texts):
    actual = rows(jaccard_classes(spark, str(corpus_dir)))
    assert Counter(actual) == Counter(brute_force_clusters(texts))


def test_search_stops_at_long_prefix_only_for_high_observed_similarity():
    forest = LshForest()

    def get_final_prefix(similarities: list[float]) -> int:
        recalls = {
            n: forest.estimated_recall(np.array(similarities), n) for n in range(1, 9)
        }
        return max(
            prefix for prefix, recall in recalls.items() if recall >= forest.recall
        )

    assert get_final_prefix([0.97] * 5000) == forest.depth
    assert (
        get_final_prefix([0.8] * 5000)
        == get_final_prefix([])
        == forest.shortest_prefix
        == 5
    )
    assert LshForest(recall=0.99).shortest_prefix == 8
    with pytest.raises(ValueError, match="too few"):
        assert LshForest(trees=2).shortest_prefix


def test_minhash_estimates_jaccard_similarity(spark):
    pairs = [
        (
            generate_text(300, seed),
            replace_random_words(generate_text(300, seed), seed, seed),
        )
        for seed in range(120)
    ]
    minhash = MinHash()
    similarity = minhash.likeness(*[minhash.fingerprint(F.col(side)) for side in "ab"])
    actual = rows(
        make_df(spark, pairs, "a string, b string").withColumn("likeness", similarity)
    )
    errors = [estimate - jaccard(shingles(a), shingles(b)) for a, b, estimate in actual]
    assert abs(mean(errors)) < 0.01 and max(map(abs, errors)) < 0.15


def test_fingerprints_match_if_and_only_if_shingles_match(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn("fingerprint", F.lit("old"))
    hashed_df = MinHash().with_fingerprints(docs)
    actual = {
        (shingles(text), value)
        for text, value in rows(hashed_df, "text", "fingerprint")
    }
    assert len(actual) == len(dict(actual)) == len({value for _, value in actual})
    null_similarity = MinHash().likeness(
        F.col("fingerprint"), F.lit(None).cast("binary")
    )
    assert rows(hashed_df.select(null_similarity.alias("likeness")).distinct()) == [
        (None,)
    ]
