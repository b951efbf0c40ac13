"""Weak supervision from labeling functions that vote 1, -1 or 0 (abstain), without hand-labeled data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PRIOR_RELIABILITY = 0.8
_PRIOR_VOTES = 20
_RELIABILITY_BOUNDS = (0.7, 0.99)
# A candidate's log odds when every labeling function abstains, and when the weighted votes are tied.
_LOG_ODDS_IF_NO_VOTES = -2.0
_LOG_ODDS_IF_TIED = -0.1


@dataclass(frozen=True)
class LabelModel:
    """A model of conditionally independent labeling functions, each with its own accuracy when it does not abstain."""

    reliabilities: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, iterations: int = 200
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on the distinct vote patterns and their counts.

        Reliabilities are estimated from agreement between labeling functions. A weak prior regularises those with
        little overlap. Each is assumed to be clearly better than chance, which rules out the label-flipped solution.
        """
        model = cls(np.full(votes.shape[1], _PRIOR_RELIABILITY))
        for _ in range(iterations):
            posterior = _sigmoid(votes @ model.weights)[:, None]
            correct_votes = (
                counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
                + _PRIOR_VOTES * _PRIOR_RELIABILITY
            )
            model = cls(
                np.clip(
                    correct_votes / (counts @ (votes != 0) + _PRIOR_VOTES),
                    *_RELIABILITY_BOUNDS,
                )
            )
        return model

    @property
    def weights(self) -> np.ndarray:
        return np.log(self.reliabilities / (1 - self.reliabilities))

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        return _sigmoid(
            np.where(
                votes.any(axis=1),
                votes @ self.weights + _LOG_ODDS_IF_TIED,
                _LOG_ODDS_IF_NO_VOTES,
            )
        )


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on the votes and on hashed features that the labeling functions do not use."""

    bias: float
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        label_model: LabelModel,
        votes: np.ndarray,
        features: np.ndarray,
        feature_count: int,
        l2_penalty: float = 4.0,
        steps: int = 150,
    ) -> SpanClassifier:
        """Fit to the label model's probabilities, initialising from its weights and regularising towards them.

        Each example is duplicated at half weight with its votes masked. This forces the features to be predictive on
        their own, so the classifier can recognise a candidate on which all labeling functions abstain.
        """
        targets = np.tile(label_model.probabilities(votes), 2)
        sample_weights = np.repeat([1, 0.5], len(votes))
        votes, features = np.vstack([votes, 0 * votes]).astype(float), np.vstack(
            [features, features]
        )

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                features.ravel(), values.repeat(features.shape[1]), feature_count
            )

        # Preconditioning with a curvature bound ensures each step descends, for both rare and frequent features.
        curvature = sample_weights * (np.abs(votes).sum(axis=1) + features.shape[1]) / 4
        preconditioner = (
            np.concatenate([curvature @ np.abs(votes), sum_by_feature(curvature)])
            + l2_penalty
        )
        weights = previous_weights = prior = np.concatenate(
            [label_model.weights, np.zeros(feature_count)]
        )
        for step in range(steps):
            lookahead = weights + step / (step + 3) * (weights - previous_weights)
            model = cls(_LOG_ODDS_IF_TIED, *np.split(lookahead, [votes.shape[1]]))
            errors = sample_weights * (model.probabilities(votes, features) - targets)
            gradient = np.concatenate(
                [errors @ votes, sum_by_feature(errors)]
            ) + l2_penalty * (lookahead - prior)
            previous_weights = weights
            weights = lookahead - gradient / preconditioner
        return cls(_LOG_ODDS_IF_TIED, *np.split(weights, [votes.shape[1]]))

    def probabilities(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            self.bias
            + votes @ self.vote_weights
            + self.feature_weights[features].sum(axis=1)
        )

    def probability_sql(self, votes: str, features: str) -> str:
        """Return the SQL equivalent of :meth:`probabilities` over two array expressions."""
        serialized_weights = " ".join(
            f"{weight:.6f}" for weight in self.feature_weights
        )
        weights_sql = f"CAST(split('{serialized_weights}', ' ') AS ARRAY<DOUBLE>)"
        terms = " + ".join(
            f"{weight:.6f}D * {votes}[{index}]"
            for index, weight in enumerate(self.vote_weights)
        )
        log_odds = f"aggregate({features}, {self.bias}D + {terms}, (sum, feature) -> sum + {weights_sql}[feature])"
        return f"1 / (1 + exp(-{log_odds}))"


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
