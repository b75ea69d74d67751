"""One-versus-one linear support vector machines."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# The penalty on margin violations (C), assuming L2-normalized features.
PENALTY = 2.0
EPOCHS = 15

# Slope of the sigmoid that maps a margin to a confidence. A margin of 1 gives 0.98.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class OneVersusOne:
    """A multiclass classifier with one binary SVM per class pair. Predicts by plurality vote."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "OneVersusOne":
        """Train a binary SVM for each pair of classes on the rows of those two classes."""
        classes, weights = np.unique(labels), []
        for positive_class, negative_class in combinations(classes, 2):
            signs = (labels == positive_class).astype(int) - (labels == negative_class)
            weights.append(_fit_hyperplane(features, signs))
        return cls(
            classes, np.array(weights, np.float32).reshape(-1, features.shape[1])
        )

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and a confidence in [0, 1] from its minimum margin."""
        num_classes = len(self.classes)
        pos_indices, neg_indices = np.triu_indices(num_classes, 1)
        margins = np.full((len(features), num_classes, num_classes), np.inf)
        margins[:, pos_indices, neg_indices] = features @ self.weights.T
        margins[:, neg_indices, pos_indices] = -margins[:, pos_indices, neg_indices]
        confidence = 1 / (1 + np.exp(-_CONFIDENCE_SLOPE * margins.min(axis=2)))
        predicted = np.argmax((margins > 0).sum(axis=2) + confidence, axis=1)
        return self.classes[predicted], confidence[np.arange(len(features)), predicted]


def _fit_hyperplane(features: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Minimize the squared hinge loss by dual coordinate descent, skipping rows with sign 0."""
    weights = np.zeros(features.shape[1], np.float32)
    duals = [0.0] * len(features)
    ridge = 1 / (2 * PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in rng.permutation(np.flatnonzero(signs)).tolist():
            sample, sign = features[row], int(signs[row])
            gradient = sign * float(sample @ weights) - 1 + ridge * duals[row]
            step = max(-gradient / (1 + ridge), -duals[row])
            if step:
                duals[row] += step
                weights += step * sign * sample
    return weights
