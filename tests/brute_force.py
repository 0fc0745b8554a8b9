"""Brute-force reference implementations of statistics that cannot be expressed in SQL."""

from statistics import NormalDist

import numpy as np


def normal_scores(n: int) -> np.ndarray:
    positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    positions[0], positions[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    return np.array([NormalDist().inv_cdf(position) for position in positions])


def probability_plot(values, num_points: int = 100) -> list[tuple]:
    values, scores = np.sort(values), normal_scores(len(values))
    fit_line = np.poly1d(np.polyfit(scores, values, 1))
    indices = [
        point * (len(values) - 1) // (num_points - 1) for point in range(num_points)
    ]
    return [
        (point, index + 1, values[index], scores[index], fit_line(scores[index]))
        for point, index in enumerate(indices)
    ]


def lowess(x: np.ndarray, y: np.ndarray, iterations: int = 3) -> dict:
    """Compute LOWESS by fitting a weighted regression on the unaggregated points at each distinct ``x``."""
    robustness_weights = np.ones(len(x))
    for _ in range(iterations + 1):
        curve = {}
        for centre in np.unique(x).tolist():
            distance = np.abs(x - centre)
            radius = np.sort(distance)[max(2 * len(x) // 3, 1) - 1]
            mask = (distance < radius) & (robustness_weights > 0)
            if len(set(x[mask])) < 2:
                curve[centre] = y[x == centre].mean()
            else:
                weights = (
                    1 - (distance[mask] / radius) ** 3
                ) ** 3 * robustness_weights[mask]
                curve[centre] = np.polyfit(
                    x[mask] - centre, y[mask], 1, w=np.sqrt(weights)
                )[1]
        residuals = np.abs(y - [curve[value] for value in x])
        scale = 6 * np.median(residuals)
        if scale == 0:
            break
        robustness_weights = np.where(
            residuals < scale, (1 - (residuals / scale) ** 2) ** 2, 0
        )
    return curve


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(
            (np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])) + 1)
            / 2
        )
    )


def fit_softmax_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise log loss plus half the squared L2 norm of the weights using Newton's method.

    Returns the weights, with intercepts in the last row. With two classes, the first class's weights are fixed at
    zero, which reduces the model to binary logistic regression.
    """
    design = np.c_[features, np.ones(len(features))]
    targets = np.eye(labels.max() + 1)[labels]
    trainable_classes = range(targets.shape[1] == 2, targets.shape[1])
    penalty = np.diag([*np.ones(features.shape[1]), 0])
    weights = np.zeros((design.shape[1], targets.shape[1]))
    for _ in range(60):
        probs = softmax(design @ weights)
        gradient = design.T @ (probs - targets) + penalty @ weights
        hessian = np.block(
            [
                [
                    design.T * (probs[:, a] * ((a == b) - probs[:, b])) @ design
                    + (a == b) * penalty
                    for b in trainable_classes
                ]
                for a in trainable_classes
            ]
        )
        step = np.linalg.lstsq(hessian, gradient[:, trainable_classes].T.ravel())[0]
        weights[:, trainable_classes] -= (
            0.5 * step.reshape(len(trainable_classes), -1).T
        )
    return weights


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
