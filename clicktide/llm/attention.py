"""A gated attention network that classifies bags of instances.

See Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018). Instances are the rows of a matrix,
and a bag is a non-empty, contiguous range of rows.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from clicktide.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and hyperparameters for the Adam optimiser with L2 regularisation."""

    hidden: int = 32
    attention: int = 16
    steps: int = 1500
    bags_per_step: int = 64
    learning_rate: float = 0.01
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class ForwardPass:
    """Forward-pass activations. ``pooled`` and ``scores`` are per bag; the other fields are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, centre: np.ndarray, config: TrainingConfig) -> Self:
        """Initialise a network with a zeroed output layer, so every bag scores 0.5."""
        rng = np.random.default_rng(config.seed)

        def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

        weights = {
            "encoder": init_weights(len(centre), config.hidden),
            "encoder_bias": np.zeros(config.hidden),
            "content": init_weights(config.hidden, config.attention),
            "gate": init_weights(config.hidden, config.attention),
            "attention": init_weights(config.attention),
            "output": np.zeros(config.hidden),
            "output_bias": np.zeros(1),
        }
        return cls(centre, weights)

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> Self:
        """Train all layers on binary (0 or 1) bag-level labels."""
        network = cls.untrained(
            instances.sum(axis=0, dtype=np.float64) / max(len(instances), 1), config
        )
        rng = np.random.default_rng(config.seed)
        starts = lengths_to_offsets(bag_sizes)
        first_moments = dict.fromkeys(network.weights, 0.0)
        second_moments = dict.fromkeys(network.weights, 0.0)
        for step in range(1, config.steps + 1 if len(labels) else 0):
            batch = rng.integers(len(labels), size=config.bags_per_step)
            grads = network.gradients(
                instances[concat_ranges(starts[batch], bag_sizes[batch])],
                bag_sizes[batch],
                labels[batch],
            )
            step_size = (
                config.learning_rate
                * (1 - step / config.steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, weight in network.weights.items():
                grad = grads[name] + (
                    0 if name.endswith("bias") else config.penalty * weight
                )
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
                weight -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return network

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        weights = self.weights
        starts = lengths_to_offsets(bag_sizes)[:-1]
        bag_ids = lengths_to_segment_ids(bag_sizes)
        encoded = np.tanh(
            (instances - self.centre) @ weights["encoder"] + weights["encoder_bias"]
        )
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attn_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return ForwardPass(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag-level cross-entropy loss with respect to each weight."""
        weights = self.weights
        bag_ids = lengths_to_segment_ids(bag_sizes)
        outputs = self.forward(instances, bag_sizes)
        grad_logits = (outputs.scores - labels) / len(labels)
        grad_pooled = np.outer(grad_logits, weights["output"])[bag_ids]
        grad_attn_logits = outputs.attention * (
            grad_pooled * (outputs.encoded - outputs.pooled[bag_ids])
        ).sum(axis=1)
        grad_product = np.outer(grad_attn_logits, weights["attention"])
        grad_content = grad_product * outputs.gate * (1 - outputs.content**2)
        grad_gate = grad_product * outputs.content * outputs.gate * (1 - outputs.gate)
        grad_encoded = (
            outputs.attention[:, None] * grad_pooled
            + grad_content @ weights["content"].T
        )
        grad_encoder = (grad_encoded + grad_gate @ weights["gate"].T) * (
            1 - outputs.encoded**2
        )
        return {
            "encoder": (instances - self.centre).T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": outputs.encoded.T @ grad_content,
            "gate": outputs.encoded.T @ grad_gate,
            "attention": (outputs.content * outputs.gate).T @ grad_attn_logits,
            "output": outputs.pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
