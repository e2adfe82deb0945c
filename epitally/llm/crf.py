"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

A tag sequence's score is the sum of its tagged tokens' emissions, plus a *coupling* term for each
adjacent pair of tagged tokens. With two tags, any transition matrix can be written in this form.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from epitally.llm.arrays import lengths_to_offsets, concat_ranges

STEPS = 300
TOKENS_PER_STEP = 15_000
LEARNING_RATE = 1.0

# Feature dropout rate during training. It forces subword features to compensate for missing word
# features, so the model generalizes to unseen word forms.
DROPOUT = 0.2

_MAX_EMISSION = 30.0


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return exact marginals per token: P(tagged) and P(both it and the previous token tagged).

    ``offsets`` split the tokens into independent sequences.
    """
    odds = np.exp(emissions.clip(-_MAX_EMISSION, _MAX_EMISSION), dtype=np.float64)
    has_prev = np.ones(len(odds) + 1, bool)
    has_prev[offsets] = False
    transition = np.where(has_prev, np.exp(coupling), 1.0)
    forward = _solve_odds_recurrence(odds * transition[:-1], odds, np.ones_like(odds))
    backward = _solve_odds_recurrence(
        (odds * transition[1:])[::-1], odds[::-1], np.ones_like(odds)
    )[::-1]
    prev_forward = np.roll(forward, 1)
    joint = prev_forward * transition[:-1] * backward
    unary = forward * backward
    return unary / (odds + unary), has_prev[:-1] * joint / (
        1 + prev_forward + backward + joint
    )


def _solve_odds_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``r[t] = (a[t] * r[t-1] + b[t]) / (c[t] * r[t-1] + 1)``, starting from 0.

    Two steps compose into one of the same form, so recursive halving replaces a sequential scan.
    """
    result = b.copy()
    if len(b) > 1:
        (a1, a2), (b1, b2), (c1, c2) = (
            (x[: len(b) // 2 * 2 : 2], x[1::2]) for x in (a, b, c)
        )
        scale = 1 / (c2 * b1 + 1)
        result[1::2] = _solve_odds_recurrence(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
        prev = result[1:-1:2]
        result[2::2] = (a[2::2] * prev + b[2::2]) / (c[2::2] * prev + 1)
    return result


@dataclass(frozen=True)
class ChainWeights:
    """CRF parameters: feature weights (plus a trailing 0 for unknown features), bias, coupling."""

    features: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        n_features: int,
        tags: np.ndarray,
        offsets: np.ndarray,
    ) -> ChainWeights:
        """Maximize the likelihood of ``tags`` with AdaGrad on seeded batches of whole sequences.

        ``features`` has one row of feature indices per token.
        """
        rng = np.random.default_rng(0)
        lengths = np.diff(offsets)
        weights = np.zeros(n_features + 2)
        sum_squared_grads = np.ones(n_features + 2)
        weights[-2] = np.log((tags.sum() + 0.001) / (len(tags) + 1))
        pair_tags = tags & np.roll(tags, 1) & (concat_ranges(0, lengths) > 0)
        for _ in range(STEPS if tags.any() else 0):
            order = rng.permutation(len(lengths))
            batch = order[
                : np.searchsorted(np.cumsum(lengths[order]), TOKENS_PER_STEP) + 1
            ]
            token_indices = concat_ranges(offsets[batch], lengths[batch])
            feature_ids = features[token_indices]
            mask = (rng.random(feature_ids.shape, np.float32) >= DROPOUT) / (
                1 - DROPOUT
            )
            emissions = np.einsum("ij,ij->i", weights[feature_ids], mask) + weights[-2]
            tag_probs, pair_probs = forward_backward(
                emissions, weights[-1], lengths_to_offsets(lengths[batch])
            )
            residuals = tags[token_indices] - tag_probs
            gradient = np.bincount(
                feature_ids.ravel(), (residuals[:, None] * mask).ravel(), len(weights)
            )
            gradient[-2:] = (
                residuals.sum(),
                pair_tags[token_indices].sum() - pair_probs.sum(),
            )
            sum_squared_grads += gradient**2
            weights += LEARNING_RATE * gradient / np.sqrt(sum_squared_grads)
        return cls(
            np.append(weights[:-2], 0).astype(np.float32), weights[-2], weights[-1]
        )

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute each token's emission score from its row of feature indices."""
        return self.features[features].sum(axis=1) + self.bias
