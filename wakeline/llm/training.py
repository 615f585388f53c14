"""What the trained operators share: picking labelled examples, and small logistic models."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import stored, sanitized_text

MAX_EXAMPLES = 50_000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Store the `text` and `label` of at most `max_examples` documents, picked by hashed id.

    Labels other than 0 and 1 and null ids are ignored. An id or a text that occurs several times
    is one example, with the label of the majority and 1 in a tie.
    """
    majority = F.round(F.avg("label")).cast("int").alias("label")
    picked = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(majority)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(picked), "doc_id"
    )
    one_per_id = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return stored(one_per_id.groupBy("text").agg(majority))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Turn log odds into probabilities, without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def sigmoid_column(log_odds: Column) -> Column:
    """`sigmoid` for a column."""
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit a logistic model of few weights by Newton's method. Without rows it is the prior.

    Args:
        targets: The probability that each row is positive.
        counts: How many examples each row stands for.
        pull: The penalty on a weight's squared distance from its `prior`.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        misfit = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return misfit + pull / 2 * np.square(weights - prior).sum()

    weights = prior.astype(float)
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        slope = features.T @ (counts * (predicted - targets)) + pull * (weights - prior)
        curvature = (features.T * counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(curvature + pull * np.eye(len(prior)), slope)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
