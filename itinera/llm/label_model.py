"""A weak supervision label model that estimates labeler reliability without ground truth.

Labelers vote for or against a span, or abstain. They are assumed to be conditionally independent given
the true label (Dawid and Skene, 1979). Expectation-maximisation needs only the count of each vote
pattern, so its input stays small regardless of the number of spans.
"""

from dataclasses import dataclass

import numpy as np

from itinera.llm.logistic import sigmoid

ABSTAIN, IN_FAVOUR, AGAINST = range(3)
# Prior vote probabilities for negative and positive spans, and the prior's pseudo-count per class.
_EXPECTED_VOTES = np.array([[0.66, 0.04, 0.30], [0.43, 0.55, 0.02]])
_PRIOR_SPANS = 10
_MAX_STEPS = 500


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior and the vote probabilities (``reliabilities``) per labeler and true label."""

    prevalence: float
    reliabilities: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the span is positive, for each row of votes.

        The probability is zero if no labeler votes in favour. Otherwise, in a corpus with no positive
        spans, the model could label one of two clusters of negative spans as positive.
        """
        log_ratios = np.log(self.reliabilities[:, 1] / self.reliabilities[:, 0])
        logits = np.log(self.prevalence / (1 - self.prevalence)) + log_ratios[
            np.arange(len(log_ratios)), votes
        ].sum(axis=1)
        return sigmoid(logits) * (votes == IN_FAVOUR).any(axis=1)

    def training_labels(self, votes: np.ndarray) -> np.ndarray:
        """Return the posteriors, set to zero unless votes in favour outnumber votes against.

        Recurring boilerplate can make the model overconfident about spans with conflicting votes.
        """
        return self.posteriors(votes) * (
            (votes == IN_FAVOUR).sum(axis=1) > (votes == AGAINST).sum(axis=1)
        )

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to vote patterns (one row per pattern, one column per labeler), weighted by ``counts``."""
        one_hot_votes = np.eye(3)[votes]
        model = cls(0.5, np.tile(_EXPECTED_VOTES, (votes.shape[1], 1, 1)))
        for _ in range(_MAX_STEPS):
            posteriors = model.posteriors(votes)
            class_counts = np.stack([1 - posteriors, posteriors]) * counts
            vote_counts = (
                np.einsum("tr,rlv->ltv", class_counts, one_hot_votes)
                + _PRIOR_SPANS * _EXPECTED_VOTES
            )
            prevalence = (class_counts[1].sum() + _PRIOR_SPANS) / (
                counts.sum() + 2 * _PRIOR_SPANS
            )
            model = cls(
                prevalence, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            if np.allclose(model.posteriors(votes), posteriors, rtol=0, atol=1e-7):
                break
        return model
