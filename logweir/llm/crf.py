"""A linear-chain conditional random field with binary labels and named binary features (Lafferty et al., 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

NUM_ITERATIONS = 150
LEARNING_RATE = 0.5

Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. ``weights`` score features for the true label; ``transitions[a][b]`` scores label b after a."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]] = ((0.0, 0.0), (0.0, 0.0))

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely labels by Viterbi decoding. Unknown features are ignored and ties resolve to false."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        emissions = [
            sum(map(self.weights.get, features, repeat(0.0))) for features in chain
        ]
        if not emissions:
            return []
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        labels = [score_1 > score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[bool]],
    prior: Mapping[str, float],
    penalty: float = 1e-3,
) -> LinearChainCRF:
    """Maximise the mean per-item log-likelihood with AdaGrad and an L2 ``penalty`` centred on the ``prior`` weights.

    Returns a model with the prior weights if there are no training items.
    """
    items = [features for chain in chains for features in chain]
    if not items:
        return LinearChainCRF(dict(prior))
    feature_index = {name: i for i, name in enumerate(sorted(set(prior).union(*items)))}
    feature_ids = np.array(
        [feature_index[name] for item in items for name in item], np.int64
    )
    item_ids = np.repeat(np.arange(len(items)), [len(item) for item in items])
    lengths = np.array([len(chain) for chain in chains])
    mask = np.arange(lengths.max()) < lengths[:, None]
    targets = np.zeros(mask.shape, np.int64)
    targets[mask] = [label for chain in labels for label in chain]
    observed_counts = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
    )

    # The last four parameters are the transition scores.
    prior_params = np.array(
        [*(prior.get(name, 0.0) for name in feature_index), 0, 0, 0, 0]
    )
    params = prior_params.copy()
    squared_grad_sum = np.full(len(prior_params), 1e-12)
    emissions = np.zeros(mask.shape)
    for _ in range(NUM_ITERATIONS):
        emissions[mask] = np.bincount(item_ids, params[feature_ids], len(items))
        marginals, expected_counts = compute_marginals(
            emissions, mask, params[-4:].reshape(2, 2)
        )
        feature_gradient = np.bincount(
            feature_ids, (targets - marginals)[mask][item_ids], len(feature_index)
        )
        gradient = np.append(
            feature_gradient, observed_counts - expected_counts.ravel()
        ) / len(items) - penalty * (params - prior_params)
        squared_grad_sum += gradient**2
        params += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return LinearChainCRF(
        dict(zip(feature_index, params.tolist())), params[-4:].reshape(2, 2).tolist()
    )


def compute_marginals(
    emissions: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on padded chains, returning each item's P(true) and the expected transition counts."""
    length = emissions.shape[1]
    emission_factors = np.stack(
        [np.ones(emissions.shape).T, np.exp(emissions).T], axis=1
    )
    transition_factors = np.exp(transitions)
    forward = emission_factors.copy()
    backward = np.ones(emission_factors.shape)
    for t in range(1, length):
        forward[t] *= transition_factors.T @ (
            forward[t - 1] / forward[t - 1].sum(axis=0)
        )
    expected_counts = np.zeros((2, 2))
    for t in range(length - 1, 0, -1):
        weighted_backward = emission_factors[t] * backward[t]
        prev_backward = transition_factors @ weighted_backward
        expected_counts += transition_factors * (
            (forward[t - 1] * mask[:, t] / (forward[t - 1] * prev_backward).sum(axis=0))
            @ weighted_backward.T
        )
        backward[t - 1] = np.where(
            mask[:, t], prev_backward / prev_backward.sum(axis=0), 1
        )
    joint = forward * backward
    return (joint[:, 1] / joint.sum(axis=1)).T, expected_counts
