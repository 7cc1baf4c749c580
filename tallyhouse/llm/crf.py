"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

A chain is a sequence of items, each with a list of feature names. The score of a label sequence is the sum of the
feature weights of all items labelled true, plus a transition weight for each adjacent pair. There is one transition
matrix per edge type; ``Chain.joints`` holds the type of the edge that links each item to the previous one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np


@dataclass(frozen=True)
class Chain:
    features: Sequence[Sequence[str]]
    joints: Sequence[int]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature ``weights`` and ``transitions[edge_type][previous_label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to false."""
        best_false = best_true = 0.0
        backpointers = []
        for features, edge_type in zip(chain.features, chain.joints):
            (stay_false, false_to_true), (true_to_false, stay_true) = (
                self.transitions[edge_type] if backpointers else ((0, 0), (0, 0))
            )
            to_false = (best_false + stay_false, best_true + true_to_false)
            to_true = (best_false + false_to_true, best_true + stay_true)
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            best_false = max(to_false)
            best_true = max(to_true) + sum(map(self.weights.get, features, repeat(0.0)))
        labels, label = [], best_true > best_false
        for pointers in reversed(backpointers):
            labels.append(label)
            label = pointers[label]
        return labels[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on concatenated non-empty chains, vectorised across chains.

    Takes each item's emission score for the true label and its 2 x 2 transition matrix from the previous item. Returns
    each item's marginal probability of being true, and its pairwise marginals with the previous item (zero for the
    first item of a chain).
    """
    chain_starts = np.cumsum(lengths) - lengths
    indices_by_step = [
        chain_starts[lengths > step] + step for step in range(1, lengths.max())
    ]
    emissions = np.column_stack([np.zeros(len(scores)), scores])
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    pair_marginals = np.zeros_like(transitions)
    for indices in indices_by_step:
        forward[indices] += np.logaddexp.reduce(
            forward[indices - 1, :, None] + transitions[indices], axis=1
        )
    for indices in reversed(indices_by_step):
        suffix_scores = (
            transitions[indices] + (emissions[indices] + backward[indices])[:, None, :]
        )
        backward[indices - 1] = np.logaddexp.reduce(suffix_scores, axis=2)
        pair_scores = forward[indices - 1, :, None] + suffix_scores
        exp_scores = np.exp(pair_scores - pair_scores.max(axis=(1, 2), keepdims=True))
        pair_marginals[indices] = exp_scores / exp_scores.sum(
            axis=(1, 2), keepdims=True
        )
    label_scores = forward + backward
    return np.exp(label_scores[:, 1] - np.logaddexp(*label_scores.T)), pair_marginals


def fit_crf(
    examples: Sequence[tuple[Chain, Sequence[bool]]],
    n_edge_types: int,
    n_steps: int = 60,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.3,
) -> ChainModel:
    """Fit a CRF by maximising the L2-regularised log-likelihood with full-batch Adam. Training is deterministic."""
    examples = [(chain, labels) for chain, labels in examples if labels]
    if not examples:
        raise ValueError("There is no labelled item to learn from")
    items = [features for chain, _ in examples for features in chain.features]
    vocab = {
        name: index
        for index, name in enumerate(sorted({name for item in items for name in item}))
    }
    feature_ids = np.array([vocab[name] for item in items for name in item], int)
    item_ids = np.repeat(np.arange(len(items)), [len(item) for item in items])
    edge_types = np.concatenate([chain.joints for chain, _ in examples])
    targets = np.concatenate([labels for _, labels in examples]).astype(int)
    lengths = np.array([len(labels) for _, labels in examples])

    target_pairs = np.zeros((len(items), 2, 2))
    target_pairs[np.arange(len(items)), np.roll(targets, 1), targets] = 1
    target_pairs[np.cumsum(lengths) - lengths] = 0
    transition_ids = (4 * edge_types[:, None] + np.arange(4)).ravel()

    parameters, momentum, variance = np.zeros((3, len(vocab) + 4 * n_edge_types))
    weights = parameters[: len(vocab)]
    transitions = parameters[len(vocab) :].reshape(n_edge_types, 2, 2)
    for step in range(1, n_steps + 1):
        marginals, pair_marginals = compute_marginals(
            np.bincount(item_ids, weights[feature_ids], len(items)),
            transitions[edge_types],
            lengths,
        )
        feature_grad = np.bincount(
            feature_ids, (targets - marginals)[item_ids], len(vocab)
        )
        transition_grad = np.bincount(
            transition_ids, (target_pairs - pair_marginals).ravel(), 4 * n_edge_types
        )
        gradient = (
            np.concatenate([feature_grad, transition_grad]) - l2_penalty * parameters
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.1 * (gradient**2 - variance)
        parameters += (
            learning_rate
            * (1 - step / (n_steps + 1))
            * momentum
            / np.sqrt(variance * (1 - 0.9**step) + 1e-12)
        )
    return ChainModel(dict(zip(vocab, weights.tolist())), transitions.tolist())
