"""Gated-attention multiple instance learning (Ilse, Tomczak and Welling, 2018) in NumPy."""

from typing import NamedTuple

import numpy as np

from mealmile.llm import arrays

HIDDEN_UNITS, ATTENTION_UNITS = 32, 16
TRAINING_STEPS = 600
BAGS_PER_STEP = 64
LEARNING_RATE = 0.004
WEIGHT_DECAY = 0.002


class Activations(NamedTuple):
    """Forward pass outputs. `pooled` and `scores` have one row per bag, the rest per instance."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class GatedAttention:
    """Binary classifier that scores each bag by the attention-weighted mean of its encoded instances.

    Bags are consecutive rows of a feature matrix, delimited by `bag_sizes`, and must not be empty.
    An untrained model scores every bag exactly 0.5.
    """

    def __init__(self, num_features: int, seed: int = 0):
        self.random = np.random.default_rng(seed)
        self.centre = np.float32(0)
        self.scale = np.float32(1)

        def init_weights(*shape: int) -> np.ndarray:
            return self.random.standard_normal(shape, np.float32) / shape[0] ** 0.5

        self.weights = {
            "encoder": init_weights(num_features, HIDDEN_UNITS) / 4,
            "encoder_bias": np.zeros(HIDDEN_UNITS, np.float32),
            "content": init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
            "gate": init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
            "attention": 4 * init_weights(ATTENTION_UNITS),
            "output": np.zeros(HIDDEN_UNITS, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

    def forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Score the bags and return the activations needed for backpropagation."""
        weights = self.weights
        starts = arrays.lengths_to_offsets(bag_sizes)[:-1]
        inputs = (features - self.centre) * self.scale
        encoded = np.maximum(inputs @ weights["encoder"] + weights["encoder_bias"], 0)
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        exp_logits = np.exp((content * gate) @ weights["attention"], dtype=np.float64)
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, starts), bag_sizes
        )
        attention = attention.astype(encoded.dtype)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(
            (pooled @ weights["output"] + weights["output_bias"]).astype(np.float64)
        )
        return Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the bags' mean cross-entropy loss for each entry in `weights`."""
        weights = self.weights
        bag_idx = arrays.parent_indices(bag_sizes)
        inputs, encoded, content, gate, attention, pooled, scores = self.forward(
            features, bag_sizes
        )
        errors = ((scores - labels) / len(labels)).astype(encoded.dtype)
        weighted_errors = errors[bag_idx] * attention
        grad_attn_logits = weighted_errors * (
            (encoded - pooled[bag_idx]) @ weights["output"]
        )
        grad_gated = np.outer(grad_attn_logits, weights["attention"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = np.outer(weighted_errors, weights["output"])
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoded *= encoded > 0
        return {
            "encoder": inputs.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_attn_logits @ (content * gate),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }

    def fit(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> None:
        """Train with Adam on one binary label per bag. Features are byte values from 0 to 255."""
        mean_squares = np.einsum(
            "ij,ij->j", features, features, dtype=np.float64
        ) / len(features)
        self.centre = features.mean(axis=0).astype(np.float32)
        # The variance floor keeps features that are near-constant in training from dominating a score.
        self.scale = (1 / np.sqrt(mean_squares - self.centre**2 + 24**2)).astype(
            np.float32
        )
        starts = arrays.lengths_to_offsets(bag_sizes)[:-1]
        first_moments = dict.fromkeys(self.weights, 0)
        second_moments = dict.fromkeys(self.weights, 0)
        for step in range(1, TRAINING_STEPS + 1):
            bags = self.random.choice(
                len(bag_sizes), min(len(bag_sizes), BAGS_PER_STEP), replace=False
            )
            rows = arrays.concat_ranges(starts[bags], bag_sizes[bags])
            lr = LEARNING_RATE * (1 - step / TRAINING_STEPS)
            lr *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for name, gradient in self.gradients(
                features[rows], bag_sizes[bags], labels[bags]
            ).items():
                if name in ("encoder", "output"):
                    gradient += WEIGHT_DECAY * self.weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
                )
