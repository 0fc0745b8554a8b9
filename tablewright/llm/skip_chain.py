"""Skip-chain conditional random field (CRF) for token tagging (Sutton and McCallum 2004).

Skip edges connect distant mentions of the same word. They introduce cycles, so marginals are estimated with loopy
belief propagation, for both inference and training. Arrays have one row per label and one column per node or edge.
"""

from dataclasses import dataclass

import numpy as np

NUM_SWEEPS = 6


@dataclass(frozen=True)
class Graph:
    """Token graph. ``features`` has one row of feature ids per template. Each edge type is a pair of node arrays."""

    features: np.ndarray
    chains: list[tuple[np.ndarray, np.ndarray]]
    skips: list[tuple[np.ndarray, np.ndarray]]

    @property
    def edges(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return self.chains + self.skips


@dataclass(frozen=True)
class RandomField:
    """CRF log potentials: ``unary[label, feature]`` and ``pairwise[edge type, earlier label, later label]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        num_features: int,
        steps: int = 80,
        learning_rate: float = 0.25,
        l2: float = 0.3,
    ) -> "RandomField":
        """Maximise the Bethe approximation of the L2-regularised log likelihood using Adam."""
        one_hot = np.eye(labels.max() + 1, dtype=np.float32)[:, labels]
        shapes = (len(one_hot), num_features), (
            len(graph.edges),
            len(one_hot),
            len(one_hot),
        )
        model = cls(*(np.zeros(shape, np.float32) for shape in shapes))
        moments = [np.zeros((2, *shape)) for shape in shapes]
        for step in range(1, steps + 1):
            gradients = model._gradients(graph, one_hot)
            for weights, gradient, (mean, mean_square) in zip(
                (model.unary, model.pairwise), gradients, moments
            ):
                gradient -= l2 * weights
                mean += 0.2 * (gradient - mean)
                mean_square += 0.05 * (gradient**2 - mean_square)
                step_size = learning_rate * min(1, 2 * (1 - step / (steps + 1)))
                weights += (
                    step_size
                    * mean
                    / (1 - 0.8**step)
                    / (np.sqrt(mean_square / (1 - 0.95**step)) + 0.01)
                )
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        return _softmax(self._propagate(graph)[0])

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the log beliefs and, per edge type, the log messages to the earlier and later nodes."""
        unary_scores = sum(
            self.unary.take(feature_ids, axis=1) for feature_ids in graph.features
        )
        messages = [
            np.zeros((2, len(unary_scores), len(earlier)), np.float32)
            for earlier, _ in graph.edges
        ]
        receivers = np.concatenate(
            [nodes for endpoints in graph.edges for nodes in endpoints]
        )
        beliefs = unary_scores
        for _ in range(NUM_SWEEPS):
            for potential, endpoints, edge_messages in zip(
                np.exp(self.pairwise), graph.edges, messages
            ):
                earlier_cavity, later_cavity = _cavity_beliefs(
                    beliefs, endpoints, edge_messages
                )
                edge_messages[0], edge_messages[1] = np.log(
                    potential @ later_cavity
                ), np.log(potential.T @ earlier_cavity)
            incoming = np.hstack(
                [direction for edge_messages in messages for direction in edge_messages]
            )
            sums = [
                np.bincount(receivers, label_messages, unary_scores.shape[1])
                for label_messages in incoming
            ]
            beliefs = unary_scores + np.array(sums, np.float32)
        return beliefs, messages

    def _gradients(
        self, graph: Graph, one_hot: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the unary and pairwise gradients as observed minus expected counts."""
        beliefs, messages = self._propagate(graph)
        errors = np.tile(one_hot - _softmax(beliefs), len(graph.features))
        unary = np.array(
            [
                np.bincount(graph.features.ravel(), label_errors, self.unary.shape[1])
                for label_errors in errors
            ]
        )
        pairwise = []
        for potential, (earlier, later), edge_messages in zip(
            np.exp(self.pairwise), graph.edges, messages
        ):
            earlier_cavity, later_cavity = _cavity_beliefs(
                beliefs, (earlier, later), edge_messages
            )
            normalisers = (earlier_cavity * (potential @ later_cavity)).sum(axis=0)
            pairwise.append(
                one_hot[:, earlier] @ one_hot[:, later].T
                - potential * (earlier_cavity / normalisers @ later_cavity.T)
            )
        return unary, np.array(pairwise)


def _cavity_beliefs(
    beliefs: np.ndarray,
    endpoints: tuple[np.ndarray, np.ndarray],
    edge_messages: np.ndarray,
) -> list[np.ndarray]:
    """Return the normalised belief at each edge endpoint, excluding the message from the opposite endpoint."""
    return [
        _softmax(beliefs.take(nodes, axis=1) - incoming)
        for nodes, incoming in zip(endpoints, edge_messages)
    ]


def _softmax(log_values: np.ndarray) -> np.ndarray:
    values = np.exp(log_values - log_values.max(axis=0))
    return values / values.sum(axis=0)
