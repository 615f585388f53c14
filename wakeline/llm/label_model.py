"""Estimate the reliability of weak labelers from their agreement, without ground truth labels.

Uses the one-coin Dawid-Skene model: unless it abstains, each labeler is correct with its own fixed
probability, independently of the others. Fitting requires only the count of each vote pattern.
"""

import numpy as np

from wakeline.llm.training import sigmoid

# The prior reliability is weighted as a fixed pseudo-count plus a fraction of the observed votes.
# The fraction keeps a corpus dominated by one unusual vote pattern from overwhelming the prior.
_GUESS_VOTES, _GUESS_SHARE = 20, 0.2
_LEAST, _MOST = 0.55, 0.99


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return P(label = 1) for each row of votes, where a vote is 1, -1 or 0 (abstain)."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate labeler reliabilities by running expectation-maximization until convergence."""
    n_votes = counts @ np.abs(votes)
    n_pseudo = _GUESS_VOTES + _GUESS_SHARE * n_votes
    reliabilities = prior
    for _ in range(1000):
        posteriors = compute_posteriors(votes, reliabilities)[:, None]
        n_correct = counts @ ((votes > 0) * posteriors + (votes < 0) * (1 - posteriors))
        previous = reliabilities
        reliabilities = np.clip(
            (n_correct + n_pseudo * prior) / (n_votes + n_pseudo), _LEAST, _MOST
        )
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities
