"""A skip-chain conditional random field (CRF), after Sutton and McCallum (2004).

In addition to the edges between adjacent tokens, skip edges connect all mentions of a word through a hub variable,
so a mention with an informative context ("Dr. Okafor") propagates its label to any number of mentions without one.
Skip edges create cycles, so marginals are approximated with loopy belief propagation, both for inference and for
the likelihood gradient. Score arrays have shape (labels, variables), with hubs last. Label 0 is "no entity".

Repetition alone should neither make a word an entity nor outweigh a single informative mention. To ensure this,
all mentions of a word share one prior against entities, features can only add evidence for an entity (their sum
goes through a softplus), edges can only penalise disagreement, and messages to a hub are down-weighted (see
`_mention_to_hub_messages`).
"""

from typing import NamedTuple

import numpy as np

from shelfline.llm.pii.graph import EDGE_KINDS, Graph

# A text has converged once a sweep changes none of its log messages by more than this.
_TOLERANCE = 1e-3
# After this many sweeps, updates are increasingly damped so that oscillating messages converge.
_UNDAMPED_SWEEPS = 50

# Prior log odds against an entity. Each mention holds its own share and receives the rest from its hub.
_PRIOR = 4.0
# Weak evidence is summed over up to roughly this many mentions of a word, and averaged beyond that.
_FEW_MENTIONS = 16
# Bias added to a token's feature sum, so that a context unseen in training contributes no evidence.
_NO_EVIDENCE_SCORE = -6.0


class Weights(NamedTuple):
    """CRF weights: `features` per (entity label, feature) and `edges` per (edge kind, label, label)."""

    features: np.ndarray
    edges: np.ndarray


def predict_labels(graph: Graph, weights: Weights) -> np.ndarray:
    """Return the label with the highest marginal for each token variable. Ties go to the lowest label."""
    beliefs, _ = run_belief_propagation(
        graph,
        _compute_node_scores(graph, _compute_evidence(graph, weights)),
        weights.edges,
    )
    return beliefs[:, : len(graph.variables)].argmax(axis=0)


def run_belief_propagation(
    graph: Graph, node_scores: np.ndarray, edge_scores: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return log beliefs and log messages. Messages `2k` and `2k + 1` go forward and backward on edges of kind `k`.

    Each text stops updating as soon as it converges, so its labels don't depend on other texts in the batch.
    """
    beliefs = node_scores.copy()
    text_ids = np.broadcast_to(graph.text, beliefs.shape[1])
    directions = [
        direction
        for (left, right), potential in zip(graph.edges, np.exp(edge_scores))
        for direction in ((left, right, potential.T), (right, left, potential))
    ]
    messages = [
        np.zeros((len(beliefs), len(source)), beliefs.dtype)
        for source, _, _ in directions
    ]
    active_edges = [np.arange(len(left)) for left, _ in graph.edges]
    # Messages from hubs go first, since mentions lack their full prior until then. Messages to hubs go last.
    from_hubs = range(3, len(directions), 2)
    to_hubs = range(2, len(directions), 2)
    sweep = 0
    while any(map(len, active_edges)):
        sweep += 1
        text_changed = np.zeros(text_ids.max() + 1, bool)
        for direction_idx in (*from_hubs, 0, 1, *to_hubs):
            (source, target, potential), edge_ids = (
                directions[direction_idx],
                active_edges[direction_idx // 2],
            )
            source, target = source[edge_ids], target[edge_ids]
            cavity_beliefs = beliefs.take(source, axis=1) - messages[
                direction_idx ^ 1
            ].take(edge_ids, axis=1)
            if (target >= len(graph.variables)).any():
                message = _mention_to_hub_messages(
                    cavity_beliefs,
                    potential,
                    node_scores.take(source, axis=1),
                    graph.mentions[source],
                )
            else:
                message = np.log(potential @ _softmax(cavity_beliefs))
            delta = (message - messages[direction_idx].take(edge_ids, axis=1)) * min(
                1, _UNDAMPED_SWEEPS / sweep
            )
            for label_beliefs, label_messages, label_delta in zip(
                beliefs, messages[direction_idx], delta
            ):
                label_messages[edge_ids] += label_delta
                np.add.at(label_beliefs, target, label_delta)
            text_changed[text_ids[target[np.abs(delta).max(axis=0) > _TOLERANCE]]] = (
                True
            )
        active_edges = [
            edge_ids[text_changed[text_ids[left[edge_ids]]]]
            for edge_ids, (left, _) in zip(active_edges, graph.edges)
        ]
    return beliefs, messages


def _mention_to_hub_messages(
    cavity_beliefs: np.ndarray,
    potential: np.ndarray,
    node_scores: np.ndarray,
    mention_counts: np.ndarray,
) -> np.ndarray:
    """Compute mention-to-hub messages, excluding the prior and clipped so they never count against an entity.

    A mention whose own evidence exceeds the prior gets full weight. Mentions without evidence each get a weight of
    `1 / mention_counts`, so together they count as at most one mention.
    """
    share = (1 / mention_counts).astype(cavity_beliefs.dtype)
    message = np.log(
        potential
        @ _softmax(np.vstack([cavity_beliefs[0] - _PRIOR * share, cavity_beliefs[1:]]))
    )
    weight = np.clip(
        np.maximum(node_scores + 1 - _PRIOR, node_scores * _FEW_MENTIONS * share),
        share,
        1,
    )
    return weight * np.maximum(message - message[0], 0)


def fit_weights(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    steps: int = 50,
    l2_penalty: float = 0.03,
) -> Weights:
    """Fit weights with Adam, maximising the log likelihood minus `l2_penalty` times half the squared weights."""
    used_features, compact_feature_ids = np.unique(graph.features, return_inverse=True)
    compact_graph = graph._replace(
        features=compact_feature_ids.reshape(graph.features.shape)
    )
    one_hot_labels = np.eye(n_labels, dtype=np.float32)[
        :, _append_hub_labels(graph, labels, n_labels)
    ]
    off_diagonal = 1 - np.eye(n_labels, dtype=np.float32)

    weights = Weights(
        np.zeros((n_labels - 1, len(used_features)), np.float32),
        np.array([-2 * off_diagonal] * len(EDGE_KINDS)),
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        for param, grad, first_moment, second_moment in zip(
            weights,
            _compute_gradients(compact_graph, weights, one_hot_labels),
            first_moments,
            second_moments,
        ):
            grad = grad - l2_penalty * param
            first_moment += (grad - first_moment) * 0.2
            second_moment += (grad**2 - second_moment) * 0.1
            param += (
                0.4
                * (1 - step / (steps + 1))
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
        np.minimum(weights.edges * off_diagonal, 0, out=weights.edges)

    all_feature_weights = np.zeros((n_labels - 1, graph.n_features), np.float32)
    all_feature_weights[:, used_features] = weights.features
    return weights._replace(features=all_feature_weights)


def _append_hub_labels(graph: Graph, labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Return the token labels followed by one label per hub: the most frequent label among its mentions."""
    counts = np.zeros((n_labels, graph.hubs), np.int64)
    for mention, hub in graph.edges[1:]:
        np.add.at(counts, (labels[mention], hub - len(labels)), 1)
    return np.append(labels, counts.argmax(axis=0))


def _compute_gradients(
    graph: Graph, weights: Weights, one_hot_labels: np.ndarray
) -> Weights:
    """Compute the log-likelihood gradient: observed counts minus expected counts under the marginals."""
    evidence = _compute_evidence(graph, weights)
    beliefs, messages = run_belief_propagation(
        graph, _compute_node_scores(graph, evidence), weights.edges
    )
    residuals = (one_hot_labels - _softmax(beliefs))[1:, : len(graph.variables)]
    errors = np.tile(residuals * -np.expm1(-evidence), len(graph.features))
    feature_grads = [
        np.bincount(graph.features.ravel(), error, weights.features.shape[1])
        for error in errors
    ]
    edge_grads = []
    for kind, ((left, right), potential) in enumerate(
        zip(graph.edges, np.exp(weights.edges))
    ):
        left_probs = _softmax(beliefs[:, left] - messages[2 * kind + 1])
        right_probs = _softmax(beliefs[:, right] - messages[2 * kind])
        normalizers = (left_probs * (potential @ right_probs)).sum(axis=0)
        edge_grads.append(
            one_hot_labels[:, left] @ one_hot_labels[:, right].T
            - potential * (left_probs / normalizers @ right_probs.T)
        )
    return Weights(
        np.reshape(feature_grads, weights.features.shape), np.array(edge_grads)
    )


def _compute_evidence(graph: Graph, weights: Weights) -> np.ndarray:
    logits = sum(
        (weights.features.take(feature_ids, axis=1) for feature_ids in graph.features),
        _NO_EVIDENCE_SCORE,
    )
    return np.where(graph.only_repeats, 0, np.logaddexp(0, logits))


def _compute_node_scores(graph: Graph, evidence: np.ndarray) -> np.ndarray:
    scores = np.pad(evidence, ((1, 0), (0, graph.hubs)))
    scores[0, : len(graph.variables)] = _PRIOR / graph.mentions
    for mention, hub in graph.edges[1:]:
        scores[0, hub] = _PRIOR - scores[0, mention]
    return scores


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
