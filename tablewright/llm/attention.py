"""Multiple instance learning with gated attention over bags of passages (Ilse, Tomczak and Welling, 2018)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import counts_to_offsets, owners, concat_ranges

_HIDDEN, _ATTENTION = 24, 12
_STEPS = 600
_BATCH_BAGS = 48
_LEARNING_RATE = 0.02
# Precision of the weights' Gaussian prior, i.e. an L2 penalty on the summed loss. Limits overfitting on small samples.
_PRIOR_PRECISION = 0.2


class Bags(NamedTuple):
    """Concatenated passage vectors and the number of passages in each bag, which must be at least one."""

    passages: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> Bags:
        """Return the bags at the given indices."""
        return Bags(
            self.passages[
                concat_ranges(
                    counts_to_offsets(self.counts)[indices], self.counts[indices]
                )
            ],
            self.counts[indices],
        )


class ForwardPass(NamedTuple):
    """Activations of a forward pass: per-passage values, followed by per-bag values."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """A passage encoder followed by gated attention pooling and a logistic output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @staticmethod
    def fit(bags: Bags, labels: np.ndarray, seed: int) -> AttentionNetwork:
        """Minimise log loss with Adam. If either class is absent, the model predicts the smoothed positive rate."""
        rng = np.random.default_rng(seed)
        input_dim = bags.passages.shape[1]
        network = AttentionNetwork(
            rng.normal(0, input_dim**-0.5, (input_dim, _HIDDEN)),
            np.zeros(_HIDDEN),
            *rng.normal(0, _HIDDEN**-0.5, (2, _HIDDEN, _ATTENTION)),
            rng.normal(0, _ATTENTION**-0.5, _ATTENTION),
            np.zeros(_HIDDEN),
            np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
        )
        if len(np.unique(labels)) < 2:
            return network
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        weight_decays = [
            0 if name.endswith("bias") else _PRIOR_PRECISION / len(labels)
            for name in network._fields
        ]
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_BAGS)
            gradients = network.gradients(
                bags.take(batch_indices), labels[batch_indices]
            )
            step_size = (
                _LEARNING_RATE
                * min(1, 2 - 2 * step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, gradient, m, v, weight_decay in zip(
                network, gradients, first_moments, second_moments, weight_decays
            ):
                gradient += weight_decay * weights
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-8)
        return network

    def forward(self, bags: Bags) -> ForwardPass:
        """Score the bags. Attention weights sum to 1 within each bag."""
        bag_starts = counts_to_offsets(bags.counts)[:-1]
        bag_ids = owners(bags.counts)
        encoded = np.tanh(bags.passages @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        attention_logits = (content * gate) @ self.attention
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        return ForwardPass(
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradients(self, bags: Bags, labels: np.ndarray) -> AttentionNetwork:
        """Compute the gradient of the mean log loss with respect to every parameter."""
        activations = self.forward(bags)
        bag_ids = owners(bags.counts)
        grad_logit = (activations.scores - labels) / len(labels)
        weighted_grad = grad_logit[bag_ids] * activations.attention
        grad_attention_logits = weighted_grad * (
            activations.encoded @ self.output
            - (activations.pooled @ self.output)[bag_ids]
        )
        gated_grad = np.outer(grad_attention_logits, self.attention) * activations.gate
        grad_content = gated_grad * (1 - activations.content**2)
        grad_gate = gated_grad * activations.content * (1 - activations.gate)
        grad_encoded = (
            np.outer(weighted_grad, self.output)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_encoded *= 1 - activations.encoded**2
        return AttentionNetwork(
            bags.passages.T @ grad_encoded,
            grad_encoded.sum(axis=0),
            activations.encoded.T @ grad_content,
            activations.encoded.T @ grad_gate,
            grad_attention_logits @ (activations.content * activations.gate),
            grad_logit @ activations.pooled,
            grad_logit.sum(keepdims=True),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
