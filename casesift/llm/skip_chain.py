"""Inference and training for a skip-chain conditional random field (Sutton and McCallum, 2004).

Label 0 is "outside any entity". In addition to edges between adjacent tokens, a graph has skip edges between distant
tokens that are identical or similar. These create cycles, so marginals are estimated by loopy belief propagation.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NEIGHBOURS, SAME, SIMILAR = range(3)
EXCLUDED_SCORE = -1e4

# The prior, used both for initialisation and as the regularisation target: a token with no known features is
# labelled outside, and tokens joined by a skip edge share a label.
_OUTSIDE_BONUS = 4.0
_DISAGREEMENT_PENALTY = -10.0
_PRIOR_VARIANCE = 10.0

_MAX_SWEEPS = 30
_DAMPING = 0.2
_TRAINING_STEPS = 40


class Graph(NamedTuple):
    """``features`` has one row of feature ids per token; ``edges`` has rows of (earlier token, later token, type)."""

    features: np.ndarray
    edges: np.ndarray

    @classmethod
    def union(cls, graphs: Sequence["Graph"]) -> "Graph":
        offsets = np.cumsum([0, *(len(graph.features) for graph in graphs)])
        edges = [
            graph.edges + [offset, offset, 0] for graph, offset in zip(graphs, offsets)
        ]
        return cls(
            np.concatenate([graph.features for graph in graphs]), np.concatenate(edges)
        )


class Weights(NamedTuple):
    """Log potentials: ``emissions`` is indexed by feature and label, ``pairs`` by edge type and both endpoint labels."""

    emissions: np.ndarray
    pairs: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, n_labels: int) -> "Weights":
        pairs = np.zeros((3, n_labels, n_labels))
        pairs[[SAME, SIMILAR]] = _DISAGREEMENT_PENALTY * (1 - np.eye(n_labels))
        return cls(np.zeros((n_features, n_labels)), pairs)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def _propagate_beliefs(
    graph: Graph, weights: Weights, evidence: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token marginals and each edge's cavity marginals (both endpoints, excluding that edge's message)."""
    unary_scores = weights.emissions[graph.features].sum(axis=1) + evidence
    unary_scores[:, 0] += _OUTSIDE_BONUS
    endpoints = graph.edges[:, :2].T
    edge_types = graph.edges[:, 2]
    potentials = [
        (np.flatnonzero(edge_types == edge_type), np.exp(weights.pairs[edge_type]))
        for edge_type in set(edge_types.tolist())
    ]

    beliefs = unary_scores
    messages = np.zeros((*endpoints.shape, unary_scores.shape[1]))
    for _ in range(_MAX_SWEEPS if len(edge_types) else 0):
        cavities = _softmax(beliefs[endpoints] - messages)
        new_messages = np.empty_like(messages)
        for edge_ids, potential in potentials:
            new_messages[0, edge_ids], new_messages[1, edge_ids] = (
                cavities[1, edge_ids] @ potential.T,
                cavities[0, edge_ids] @ potential,
            )
        delta = (
            np.log(new_messages / new_messages.sum(axis=-1, keepdims=True)) - messages
        )
        messages += (1 - _DAMPING) * delta
        beliefs = unary_scores.copy()
        np.add.at(beliefs, endpoints, messages)
        if np.abs(delta).max() < 1e-3:
            break
    return _softmax(beliefs), _softmax(beliefs[endpoints] - messages)


def compute_marginals(
    graph: Graph, weights: Weights, evidence: np.ndarray
) -> np.ndarray:
    """Return each token's label probabilities. ``evidence`` is 0 for an allowed label, else ``EXCLUDED_SCORE``."""
    return _propagate_beliefs(graph, weights, evidence)[0]


def _expected_counts(
    graph: Graph, weights: Weights, evidence: np.ndarray | float
) -> Weights:
    marginals, cavities = _propagate_beliefs(graph, weights, evidence)
    edge_types = graph.edges[:, 2]
    joint = (
        cavities[0][:, :, None]
        * np.exp(weights.pairs)[edge_types]
        * cavities[1][:, None, :]
    )
    counts = Weights(*map(np.zeros_like, weights))
    np.add.at(counts.emissions, graph.features, marginals[:, None, :])
    np.add.at(counts.pairs, edge_types, joint / joint.sum(axis=(1, 2), keepdims=True))
    return counts


def train(graph: Graph, evidence: np.ndarray, n_features: int) -> Weights:
    """Maximise the likelihood of the evidence with AdaGrad, marginalising over labels that it does not determine."""
    prior = Weights.untrained(n_features, evidence.shape[1])
    weights = Weights(*map(np.copy, prior))
    accumulators = Weights(*map(np.ones_like, prior))
    for _ in range(_TRAINING_STEPS):
        observed_counts = _expected_counts(graph, weights, evidence)
        expected_counts = _expected_counts(graph, weights, 0.0)
        for params, prior_mean, observed, expected, accumulator in zip(
            weights, prior, observed_counts, expected_counts, accumulators
        ):
            gradient = observed - expected - (params - prior_mean) / _PRIOR_VARIANCE
            accumulator += gradient**2
            params += gradient / np.sqrt(accumulator)
    return weights
