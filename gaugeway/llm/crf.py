"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from gaugeway.llm.optimize import minimize
from gaugeway.session import register_pickle_by_value

register_pickle_by_value(__name__)

Chain = Sequence[Sequence[str]]
"""The names of the active features at each position in a sequence."""


@dataclass(frozen=True)
class ChainModel:
    """A CRF that scores a label sequence by summing the feature ``weights`` at positive positions
    and ``transitions[a][b]`` for each transition from label ``a`` to ``b``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the highest-scoring labels using Viterbi decoding. Ties resolve to False."""
        (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions
        scores = [
            sum(self.weights.get(name, 0.0) for name in features) for features in chain
        ]
        if not scores:
            return []
        neg, pos, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (
                    pos + pos_to_neg > neg + neg_to_neg,
                    pos + pos_to_pos > neg + neg_to_pos,
                )
            )
            neg, pos = (
                max(neg + neg_to_neg, pos + pos_to_neg),
                max(neg + neg_to_pos, pos + pos_to_pos) + score,
            )
        labels = [pos > neg]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    examples: Sequence[tuple[Chain, Sequence[bool]]], penalty: float
) -> ChainModel:
    """Fit a CRF by maximizing the conditional log-likelihood with an L2 ``penalty``."""
    if not examples:
        return ChainModel({}, [[0.0, 0.0], [0.0, 0.0]])
    positions = [features for chain, _ in examples for features in chain]
    names, columns = np.unique(
        [name for active in positions for name in active], return_inverse=True
    )
    rows = np.repeat(np.arange(len(positions)), list(map(len, positions)))
    lengths = np.array([len(labels) for _, labels in examples])
    mask = np.arange(lengths.max()) < lengths[:, None]
    targets = np.zeros(mask.shape, int)
    targets[mask] = [label for _, labels in examples for label in labels]
    transition_counts = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
    )
    observed = np.append(np.bincount(columns, targets[mask][rows]), transition_counts)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.zeros(mask.shape)
        scores[mask] = np.bincount(rows, params[columns], len(positions))
        log_z, marginals, expected_transitions = _forward_backward(
            scores, mask, params[-4:].reshape(2, 2)
        )
        expected = np.append(
            np.bincount(columns, marginals[mask][rows]), expected_transitions
        )
        loss = log_z - observed @ params + penalty / 2 * (params @ params)
        return loss, expected - observed + penalty * params

    fitted = minimize(objective, np.zeros(len(observed)), tolerance=1e-3)
    return ChainModel(
        dict(zip(names.tolist(), fitted.tolist())), fitted[-4:].reshape(2, 2).tolist()
    )


def _forward_backward(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the scaled forward-backward algorithm, vectorized over all chains.

    Returns the sum of the log partition functions, the marginal probability of a positive label at
    each position, and the expected transition counts.
    """
    log_norm = np.logaddexp(0, scores.T)
    max_transition = transitions.max()
    emissions = np.exp(np.stack([-log_norm, scores.T - log_norm], axis=-1))
    exp_transitions = np.exp(np.maximum(transitions - max_transition, -300))
    forward = np.empty_like(emissions)
    scales = np.empty_like(log_norm)
    for t in range(len(emissions)):
        unscaled = emissions[t] * (forward[t - 1] @ exp_transitions if t else 1)
        scales[t] = unscaled[:, 0] + unscaled[:, 1]
        forward[t] = unscaled / scales[t, :, None]
    backward = np.ones_like(emissions)
    expected_transitions = np.zeros((2, 2))
    for t in range(len(emissions) - 1, 0, -1):
        active = mask[:, t]
        message = (emissions[t] * backward[t] / scales[t, :, None])[active]
        backward[t - 1, active] = message @ exp_transitions.T
        expected_transitions += exp_transitions * (forward[t - 1, active].T @ message)
    log_z = (log_norm + np.log(scales))[mask.T].sum() + max_transition * mask[
        :, 1:
    ].sum()
    return log_z, (forward * backward)[..., 1].T, expected_transitions.ravel()
