"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trisketch.llm.words import offsets

Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCrf:
    """Binary linear-chain CRF. A label sequence's score is the sum of the feature ``weights`` at
    positions labelled true, plus ``transitions[a][b]`` wherever label ``b`` follows label ``a``.
    """

    weights: dict[str, float]
    transitions: list[list[float]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        labels: Sequence[Sequence[bool]],
        l2_penalty: float = 0.3,
        steps: int = 200,
    ) -> "ChainCrf":
        """Maximize the L2-regularized conditional log-likelihood with full-batch Adam."""
        positions = [features for chain in chains for features in chain]
        if not positions:
            raise ValueError("there is nothing to learn from")
        names = sorted({name for features in positions for name in features})
        name_to_id = {name: i for i, name in enumerate(names)}
        feature_ids = np.array(
            [name_to_id[name] for features in positions for name in sorted(features)]
        )
        position_ids = np.repeat(
            np.arange(len(positions)), [len(features) for features in positions]
        )
        y_true = np.array([label for chain in labels for label in chain], np.int64)
        lengths = np.array([len(chain) for chain in chains])
        timesteps = [
            offsets(lengths)[:-1][lengths > t] + t for t in range(1, lengths.max() + 1)
        ]
        non_initial = np.concatenate(timesteps)
        observed_counts = np.bincount(
            2 * y_true[non_initial - 1] + y_true[non_initial], minlength=4
        )

        params, moment1, moment2 = np.zeros((3, len(names) + 4))
        for step in range(1, steps + 1):
            scores = np.bincount(position_ids, params[feature_ids], len(y_true))
            marginals, expected_counts = _forward_backward(
                scores, params[-4:].reshape(2, 2), timesteps
            )
            feature_gradient = np.bincount(
                feature_ids, (y_true - marginals)[position_ids], len(names)
            )
            gradient = (
                np.append(feature_gradient, observed_counts - expected_counts)
                - l2_penalty * params
            )
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.1 * (gradient**2 - moment2)
            params += (
                0.3 * (1 - step / (steps + 1)) * moment1 / (np.sqrt(moment2) + 1e-8)
            )
        return cls(
            dict(zip(names, params.tolist())), params[-4:].reshape(2, 2).tolist()
        )

    def decode(self, chain: Chain) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi. Ties resolve to false."""
        (stay_off, turn_on), (turn_off, stay_on) = self.transitions
        off, on, backpointers = 0.0, 0.0, []
        for position, features in enumerate(chain):
            if position:
                backpointers.append(
                    (on + turn_off > off + stay_off, on + stay_on > off + turn_on)
                )
                off, on = max(off + stay_off, on + turn_off), max(
                    off + turn_on, on + stay_on
                )
            on += math.fsum([self.weights.get(name, 0.0) for name in features])
        labels = [on > off] if chain else []
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward in log-odds space, vectorized across all chains.

    Return each position's marginal probability of being true and the expected count of each
    transition. ``timesteps[t]`` holds the flat indices of positions at offset ``t + 1`` in a chain.
    """

    def compute_message(log_odds: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        to_off, to_on = (
            np.logaddexp(matrix[0, to], log_odds + matrix[1, to]) for to in (0, 1)
        )
        return to_on - to_off

    forward, backward = scores.copy(), scores.copy()
    for indices in timesteps:
        forward[indices] += compute_message(forward[indices - 1], transitions)
    for indices in reversed(timesteps):
        backward[indices - 1] += compute_message(backward[indices], transitions.T)
    non_initial = np.concatenate(timesteps)
    alpha = forward[non_initial - 1]
    beta = backward[non_initial]
    joint = transitions.reshape(4, 1) + np.stack((0 * beta, beta, alpha, alpha + beta))
    joint = np.exp(joint - joint.max(axis=0))
    marginals = (1 + np.tanh((forward + backward - scores) / 2)) / 2
    return marginals, (joint / joint.sum(axis=0)).sum(axis=1)
