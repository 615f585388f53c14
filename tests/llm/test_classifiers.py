"""Tests for the quality classifier and toxicity lexicon. All toxic examples are synthetic."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import query_duckdb_records, rows
from tests.llm.samples import documents, replace_random_words, generate_text
from tests.odd_tables import append_rows
from tests.samples import make_df
from wakeline.llm.corpus import LABELS
from wakeline.llm.quality_classifier import Ftrl, HashedNgrams, QualityClassifier
from wakeline.llm.queries import quality_scores, toxicity_scores
from wakeline.llm.toxicity import ToxicityLexicon
from wakeline.llm.training import sample_labelled_examples

TASKS = pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [(quality_scores, "quality", 5, 0, 0.3), (toxicity_scores, "toxic", 3, 1, 0.7)],
    ids=["quality", "toxicity"],
)


def is_in_fold(doc_id: int | None, folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


@TASKS
@pytest.mark.parametrize("corpus_dir", ["odd", "empty"], indirect=True)
def test_every_row_is_scored(
    spark, corpus_dir, texts, query, label, folds, fold, threshold
):
    actual = rows(query(spark, str(corpus_dir)))
    assert Counter(row[0] for row in actual) == Counter(doc_id for doc_id, _ in texts)
    for doc_id, held_out, score, predicted in actual:
        assert held_out == is_in_fold(doc_id, folds, fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)


@TASKS
def test_high_recall_and_low_false_positive_rate_on_held_out_rows(
    spark, data_root, query, label, folds, fold, threshold
):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(LABELS.read(spark, data_dir), "doc_id")
    )
    positive_rates = dict(rows(held_out_df.groupBy(label).avg("predicted")))
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.03


@TASKS
def test_held_out_labels_do_not_leak_into_training(
    spark, data_root, tmp_path, query, label, folds, fold, threshold
):
    data_dir = data_root / "sf0.001"
    labels = [
        tuple(row.values()) for row in query_duckdb_records("FROM labels", data_dir)
    ]
    flipped_labels = [
        (
            (doc_id, 1 - quality, 1 - toxic)
            if is_in_fold(doc_id, folds, fold)
            else (doc_id, quality, toxic)
        )
        for doc_id, quality, toxic in labels
    ]
    append_rows(tmp_path, LABELS, flipped_labels[::-1])
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert rows(query(spark, str(tmp_path))) == rows(query(spark, str(data_dir)))


def test_training_examples_are_deduplicated_and_capped(spark):
    docs = documents(spark, [(i % 50, f"text {i % 100}") for i in range(400)])
    labels_df = make_df(
        spark, [(i % 60, i % 2) for i in range(120)], "doc_id bigint, y int"
    )
    assert sample_labelled_examples(docs, labels_df, "y").count() == 50
    assert sample_labelled_examples(docs, labels_df, "y", max_examples=7).count() <= 7


def test_ftrl_updates_match_per_feature_reference():
    ngrams = HashedNgrams(bits=8)
    optimizer = Ftrl()
    labels = np.arange(30) % 2
    vectors = ngrams.vectors(pa.array([generate_text(i, i % 4) for i in range(30)]))
    grad_sums, grad_sq_sums = [0.0] * 256, [0.0] * 256
    for row, label in enumerate(labels):
        example = {
            f: value for row_index, f, value in zip(*vectors) if row_index == row
        }
        weights = {
            f: (abs(grad_sums[f]) > optimizer.l1)
            * (math.copysign(optimizer.l1, grad_sums[f]) - grad_sums[f])
            / (
                (optimizer.smoothing + math.sqrt(grad_sq_sums[f])) / optimizer.rate
                + optimizer.l2
            )
            for f in example
        }
        error = (
            1 / (1 + math.exp(-sum(weights[f] * example[f] for f in example))) - label
        )
        for f, value in example.items():
            new_sq_sum = grad_sq_sums[f] + (error * value) ** 2
            grad_sums[f] += (
                error * value
                - (new_sq_sum**0.5 - grad_sq_sums[f] ** 0.5)
                / optimizer.rate
                * weights[f]
            )
            grad_sq_sums[f] = new_sq_sum
    state = np.zeros((2, 256))
    optimizer.learn(state, vectors, labels)
    assert state == pytest.approx(np.array([grad_sums, grad_sq_sums]))


def test_sharded_training_learns_word_order_with_sparse_weights(spark):
    def make_examples(seeds: range) -> list[tuple]:
        bigrams = ("pear plum", "plum pear")
        return [
            (
                f"{generate_text(6, seed)} {bigrams[seed % 2]} {generate_text(6, -seed)}",
                seed % 2,
            )
            for seed in seeds
        ]

    schema = "text string, label int"
    model = QualityClassifier.train(
        make_df(spark, make_examples(range(900)), schema), examples_per_shard=300
    )
    held_out_df = make_df(spark, make_examples(range(900, 960)), schema).selectExpr(
        "*", "'x' AS score"
    )
    assert all(
        round(score) == label for _, label, score in rows(model.score(held_out_df))
    )
    train_features = (
        HashedNgrams()
        .vectors(pa.array([text for text, _ in make_examples(range(900))]))
        .features
    )
    assert np.count_nonzero(model.weights) < 0.8 * len(set(train_features))


def test_detects_obfuscated_terms_and_ignores_allowlisted_phrases(spark):
    expected = {
        "You IDIOT!": ["idiot"],
        "1d10t, $tup!d, 1o5er and a$$ho1e": ["asshole", "idiot", "loser", "stupid"],
        "іdіоt ｍｏｒｏｎ sc\u200bum dum\u0336b": ["dumb", "idiot", "moron", "scum"],
        "shut\n  up$$$ “jerk”": ["jerk", "shut up"],
        "An idiot-proof cure for pond scum.": [],
        "A knee jerk by that jerk": ["jerk"],
        "An oxymoron, a dumbbell and 10537 items.": [],
    }
    docs = documents(spark, list(enumerate(expected))).selectExpr(
        "*", "1 AS hits", "2 AS score"
    )
    actual = rows(ToxicityLexicon().score(docs), "doc_id", "hits.term", "hits.count")
    assert [row[1] for row in actual] == list(expected.values())
    assert {count for row in actual for count in row[2]} == {1}


def test_toxicity_score_decreases_with_text_length(spark):
    input_rows = [
        (num_words, f"{generate_text(num_words, 1)} stupid idiot")
        for num_words in (5, 500, 50_000)
    ]
    scores = dict(
        rows(ToxicityLexicon().score(documents(spark, input_rows)), "doc_id", "score")
    )
    assert scores[5] > 0.9 > scores[500] > 0.1 > scores[50_000]


def test_benign_words_in_toxic_near_duplicates_are_not_learned_as_toxic(spark):
    toxic_terms = ["grubnik", "snarfle", "blorth"]
    examples = [(generate_text(30, seed), 0) for seed in range(300)]
    examples += [
        (f"{generate_text(30, -seed)} {toxic_terms[seed % 3]}", 1)
        for seed in range(1, 91)
    ]
    examples += [
        (f"{replace_random_words('the teapot stood on a shelf', 1, seed)} grubnik", 1)
        for seed in range(30)
    ]
    lexicon = ToxicityLexicon(terms={}).learn(
        make_df(spark, examples, "text string, label int")
    )
    assert {term for term, weight in lexicon.terms.items() if weight > 0.6} == set(
        toxic_terms
    )
