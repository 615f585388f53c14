"""Logistic regression on hashed word n-grams, trained with Follow-the-Regularized-Leader (FTRL).

Updates use FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches"): each
feature has its own learning rate, and an L1 penalty keeps most weights at exactly 0. In each epoch,
shards of the examples are trained in parallel from the same state, and the results are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import map_text_batches, slices, sanitized_text
from wakeline.llm.training import sigmoid
from wakeline.llm.words import Hashes, ngram_hashes, word_hashes

_BIAS_FEATURE = 0
_REPEAT_MARKER = 1


class SparseRows(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Hashing vectorizer that maps n-grams of 1 to `longest` words to `2 ** bits` features.

    Tokenization is case-sensitive, and a run of punctuation or symbols is a separate word. A word
    equal to the previous one is replaced with a repeat marker, so repetition yields the same
    feature in any language.
    """

    longest: int = 2
    bits: int = 18

    @staticmethod
    def spaced(text: Column) -> Column:
        """Pad runs of punctuation and symbols with spaces, as preprocessing for `vectors`."""
        return F.regexp_replace(text, r"[\p{P}\p{S}]+", " $0 ")

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return square roots of relative n-gram frequencies (unit L2 norm) plus a bias feature."""
        words = word_hashes(texts)
        repeats = np.flatnonzero(
            (np.diff(words.values) == 0) & (np.diff(words.owners()) == 0)
        )
        words.values[repeats + 1] = _REPEAT_MARKER
        flat_indices = [np.arange(len(texts)) << self.bits | _BIAS_FEATURE]
        flat_indices += [
            self._cells(ngram_hashes(words, size + 1)) for size in range(self.longest)
        ]
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows = flat_indices >> self.bits
        features = flat_indices & ((1 << self.bits) - 1)
        freqs = counts / np.maximum(np.bincount(rows, counts) - 1, 1)[rows]
        return SparseRows(
            rows, features, np.where(features == _BIAS_FEATURE, 1, np.sqrt(freqs))
        )

    def _cells(self, ngrams: Hashes) -> np.ndarray:
        features = np.maximum(ngrams.values >> (64 - self.bits), _BIAS_FEATURE + 1)
        return ngrams.owners() << self.bits | features.astype(np.int64)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer.

    Its state has two rows: adjusted gradient sums (z) and sums of squared gradients (n).
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        sums, squares = state
        soft_thresholded = sums - np.clip(sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(squares)) / self.rate + self.l2
        )

    def learn(self, state: np.ndarray, vectors: SparseRows, labels: np.ndarray) -> None:
        """Update `state` in place, one example at a time."""
        row_offsets = np.searchsorted(vectors.rows, np.arange(len(labels) + 1))
        for label, (start, end) in zip(labels, pairwise(row_offsets)):
            features = vectors.features[start:end]
            values = vectors.values[start:end]
            sums, squares = feature_state = state.take(features, axis=1)
            weights = self.weights(feature_state)
            gradient = (sigmoid(weights @ values) - label) * values
            new_squares = squares + gradient**2
            sigma = (np.sqrt(new_squares) - np.sqrt(squares)) / self.rate
            state[0, features], state[1, features] = (
                sums + gradient - sigma * weights,
                new_squares,
            )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained logistic regression model with one weight per hashed feature."""

    ngrams: HashedNgrams
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        ngrams: HashedNgrams = HashedNgrams(),
        optimizer: Ftrl = Ftrl(),
        epochs: int = 3,
        examples_per_shard: int = 5_000,
    ) -> "QualityClassifier":
        """Train on distinct texts with a 0/1 `label`, as returned by `sample_labelled_examples`.

        The result is independent of row order. With no examples, every score is 0.5.
        """
        num_shards = max(-(-examples.count() // examples_per_shard), 1)
        partitioned = examples.repartitionById(
            num_shards, F.pmod(F.hash("text"), num_shards)
        )
        state = np.zeros((2, 1 << ngrams.bits))
        for epoch in range(epochs):
            shuffled = partitioned.sortWithinPartitions(
                F.xxhash64("text", F.lit(epoch))
            )
            preprocessed = shuffled.select(
                ngrams.spaced(sanitized_text()).alias("text"), "label"
            )
            state = (
                state
                + _sum_partition_updates(preprocessed, state, ngrams, optimizer)
                / num_shards
            )
        return cls(ngrams, optimizer.weights(state))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the predicted probability that the label is 1.

        Empty or null text is scored by the bias alone. The score depends only on a row's full text,
        so identical texts score the same, duplicate rows are preserved and empty input gives empty
        output. An existing `score` column is overwritten; all other columns pass through unchanged,
        including nulls.
        """
        ngrams = self.ngrams
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, features, values = ngrams.vectors(texts)
            return pa.array(
                sigmoid(np.bincount(rows, weights.value[features] * values))
            )

        text = ngrams.spaced(sanitized_text())
        return docs.withColumn(
            "score", map_text_batches(text, score_batch, pa.float64())
        )


def _sum_partition_updates(
    examples: DataFrame, state: np.ndarray, ngrams: HashedNgrams, optimizer: Ftrl
) -> np.ndarray:
    """Train on each partition starting from `state`, and return the sum of the state deltas."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in batches:
            texts = batch["text"]
            labels = batch["label"].to_numpy()
            for row_slice in slices(texts):
                optimizer.learn(
                    local_state, ngrams.vectors(texts[row_slice]), labels[row_slice]
                )
        updated_features = np.flatnonzero(
            (local_state != broadcast_state.value).any(axis=0)
        )
        sums, squares = (local_state - broadcast_state.value)[:, updated_features]
        yield pa.record_batch(
            {"feature": updated_features, "sums": sums, "squares": squares}
        )

    updates = examples.mapInArrow(
        train_partition, "feature bigint, sums double, squares double"
    )
    features, *totals = (
        updates.groupBy("feature").sum("sums", "squares").toArrow().columns
    )
    broadcast_state.unpersist()
    deltas = np.zeros_like(state)
    deltas[:, features.to_numpy()] = [total.to_numpy() for total in totals]
    return deltas
