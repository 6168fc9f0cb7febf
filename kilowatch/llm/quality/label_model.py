"""Estimate rule accuracies from the agreement between rules, without ground-truth labels.

This is a Dawid-Skene model with a binary latent class, good or bad. Each rule has a separate
accuracy per class, since a rule that detects one kind of low-quality text passes all other kinds.
Abstentions carry no evidence. Expectation-maximisation (EM) needs only the document count for
each vote pattern.
"""

import logging
from dataclasses import dataclass

import numpy as np

log = logging.getLogger(__name__)

GOOD, ABSTAIN, BAD = 1, 0, -1

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-7

# The priors are weighted as a small fraction of the corpus, so that a clean corpus is not split
# into two classes by benign variation.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_BAD = 0.3
_PRIOR_DOCUMENTS = 20
_PRIOR_CORPUS_SHARE = 0.1


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and the per-class accuracy of each rule."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def evidence(self, vote: int) -> np.ndarray:
        """Return each rule's log-likelihood ratio for a `GOOD` or `BAD` vote."""
        if vote == GOOD:
            return np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        return np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each vote pattern."""
        evidence = sum((patterns == vote) @ self.evidence(vote) for vote in (GOOD, BAD))
        return 1 / (1 + np.exp(-self.prior_log_odds - evidence))


def _estimate_model(
    patterns: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
) -> LabelModel:
    """Estimate the model from the expected good and bad counts per vote pattern (the M-step)."""
    prior_weight = _PRIOR_DOCUMENTS + _PRIOR_CORPUS_SHARE * (
        good_counts.sum() + bad_counts.sum()
    )
    has_vote = patterns != ABSTAIN

    def estimate_rate(successes, trials, prior: float):
        return (successes + prior_weight * prior) / (trials + prior_weight)

    return LabelModel(
        estimate_rate(
            good_counts.sum(), good_counts.sum() + bad_counts.sum(), _PRIOR_GOOD_SHARE
        ),
        estimate_rate(
            good_counts @ (patterns == GOOD),
            good_counts @ has_vote,
            _PRIOR_ACCURACY_ON_GOOD,
        ),
        estimate_rate(
            bad_counts @ (patterns == BAD),
            bad_counts @ has_vote,
            _PRIOR_ACCURACY_ON_BAD,
        ),
    )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to distinct vote patterns and their counts using EM.

    A pattern is initialised as good only if no rule votes `BAD`.
    """
    posterior = (patterns != BAD).all(axis=1).astype(float)
    for _ in range(_MAX_ITERATIONS):
        model = _estimate_model(patterns, counts * posterior, counts * (1 - posterior))
        previous_posterior = posterior
        posterior = model.posterior(patterns)
        if np.abs(posterior - previous_posterior).max(initial=0) < _TOLERANCE:
            return model
    log.warning("the label model had not settled after %d rounds", _MAX_ITERATIONS)
    return model
