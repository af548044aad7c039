"""Estimate the accuracy of labelling rules from their agreement, without ground truth (Dawid and Skene, 1979).

A document's votes are encoded as one character per rule. Fitting only needs the count of each vote pattern.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, BAD, ABSTAIN = "+", "-", "."

# Priors, and their strength as a pseudo-count of documents. They assume that most documents are good, and that a
# rule rarely rejects a good document but detects only some kinds of bad ones.
_GOOD_SHARE = 0.85
_ACCURACY_ON_GOOD = 0.99
_ACCURACY_ON_BAD = 0.3
_PRIOR_DOCUMENTS = 20
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad ones, excluding abstentions."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[str, float]]:
        """Return the log-likelihood ratio (good versus bad) of each possible vote, per rule."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                BAD: math.log((1 - sensitivity) / specificity),
                ABSTAIN: 0.0,
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document with these ``votes`` is good."""
        log_odds = F.lit(self.prior_odds())
        for position, weights in enumerate(self.evidence(), start=1):
            vote = F.substring(votes, position, 1)
            log_odds += (
                F.when(vote == GOOD, weights[GOOD])
                .when(vote == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(patterns: Mapping[str, int], rule_count: int) -> LabelModel:
    """Fit the model by expectation-maximisation, given the document count for each vote pattern."""
    pattern_counts = sorted(patterns.items())
    model = LabelModel(
        _GOOD_SHARE, (_ACCURACY_ON_GOOD,) * rule_count, (_ACCURACY_ON_BAD,) * rule_count
    )
    posteriors = _expectation_step(model, pattern_counts)
    for _ in range(_MAX_ITERATIONS):
        model = _maximisation_step(pattern_counts, posteriors, rule_count)
        previous_posteriors, posteriors = posteriors, _expectation_step(
            model, pattern_counts
        )
        if all(
            abs(old - new) < 1e-6 for old, new in zip(previous_posteriors, posteriors)
        ):
            break
    return model


def _expectation_step(
    model: LabelModel, pattern_counts: list[tuple[str, int]]
) -> list[float]:
    evidence = model.evidence()
    prior = model.prior_odds()
    log_odds = (
        prior + sum(weights[vote] for weights, vote in zip(evidence, votes))
        for votes, _ in pattern_counts
    )
    return [0.5 + math.tanh(value / 2) / 2 for value in log_odds]


def _maximisation_step(
    pattern_counts: list[tuple[str, int]], posteriors: list[float], rule_count: int
) -> LabelModel:
    good_counts = [
        count * posterior for (_, count), posterior in zip(pattern_counts, posteriors)
    ]
    bad_counts = [
        count - good_count
        for (_, count), good_count in zip(pattern_counts, good_counts)
    ]

    def estimate_accuracy(
        rule: int, class_counts: list[float], correct_vote: str, prior: float
    ) -> float:
        vote_counts = {GOOD: 0.0, BAD: 0.0, ABSTAIN: 0.0}
        for (votes, _), weight in zip(pattern_counts, class_counts):
            vote_counts[votes[rule]] += weight
        return _smoothed_rate(
            vote_counts[correct_vote], vote_counts[GOOD] + vote_counts[BAD], prior
        )

    return LabelModel(
        _smoothed_rate(
            sum(good_counts), sum(good_counts) + sum(bad_counts), _GOOD_SHARE
        ),
        tuple(
            estimate_accuracy(rule, good_counts, GOOD, _ACCURACY_ON_GOOD)
            for rule in range(rule_count)
        ),
        tuple(
            estimate_accuracy(rule, bad_counts, BAD, _ACCURACY_ON_BAD)
            for rule in range(rule_count)
        ),
    )


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)
