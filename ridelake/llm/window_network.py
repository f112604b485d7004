"""A small neural network that predicts a word from a symmetric context window.

The context embeddings feed one tanh layer. The output is a two-level hierarchical softmax (Goodman, 2001): first
the word's group, then the word within that group, so a vocabulary of ``g * g`` words needs only ``2 g`` logits.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Up to this magnitude, exp() neither overflows nor underflows in float32.
_MAX_EXPONENT = 40


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. ``reach`` is the number of context words on each side.

    Ids below ``vocabulary`` are words, and the id ``vocabulary`` is the padding token used at text boundaries.
    """

    groups: int = 96
    reach: int = 2
    embedding: int = 16
    hidden: int = 32

    @property
    def vocabulary(self) -> int:
        return self.groups**2

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.vocabulary)

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        return {
            "embeddings": (self.vocabulary + 1, self.embedding),
            "hidden": (self.hidden, 2 * self.reach * self.embedding),
            "hidden_bias": (self.hidden, 1),
            "group": (self.groups, self.hidden),
            "group_bias": (self.groups, 1),
            "member": (self.groups, self.groups, self.hidden),
            "member_bias": (self.groups, self.groups, 1),
        }

    def split(self, flat_params: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter array into per-layer views."""
        parts = np.split(
            flat_params, np.cumsum([math.prod(shape) for shape in self.layers.values()])
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.layers.items(), parts)
        }


class WindowNetwork:
    """Context-window network whose ``weights`` are stored in one flat array, so that replicas are easy to average."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray) -> None:
        self.shape, self.weights = shape, weights

    @classmethod
    def from_counts(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise an untrained network that predicts the unigram distribution given by ``counts``."""
        weights = np.zeros(sum(map(math.prod, shape.layers.values())), np.float32)
        layers = shape.split(weights)
        rng = np.random.default_rng(seed)
        layers["embeddings"][:] = rng.normal(0, 0.3, layers["embeddings"].shape)
        layers["hidden"][:] = rng.normal(
            0, layers["hidden"].shape[1] ** -0.5, layers["hidden"].shape
        )
        grouped_counts = counts.reshape(shape.groups, shape.groups, 1) + 1e-6
        layers["group_bias"][:] = np.log(
            grouped_counts.sum(axis=1) / grouped_counts.sum()
        )
        layers["member_bias"][:] = np.log(
            grouped_counts / grouped_counts.sum(axis=1, keepdims=True)
        )
        return cls(shape, weights)

    def log_probabilities(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return ``log P(target | context)`` for each row.

        If given, ``gradient`` is overwritten with the gradient of the mean negative log-likelihood.
        """
        layers = self.shape.split(self.weights)
        n_groups = self.shape.groups
        # Sort by group, so that each group's logits come from a single matrix multiplication.
        order = np.argsort((targets // n_groups).astype(np.uint16), kind="stable")
        contexts, (group, member) = contexts.take(order, axis=0), np.divmod(
            targets[order], n_groups
        )
        embeddings = layers["embeddings"].take(contexts, axis=0).reshape(len(order), -1)
        hidden = embeddings @ layers["hidden"].T
        hidden += layers["hidden_bias"].T
        np.tanh(hidden, out=hidden)

        grads, hidden_grad = (
            (None, None)
            if gradient is None
            else (self.shape.split(gradient), np.zeros_like(hidden))
        )
        if grads:
            gradient[:] = 0
        log_probs = np.zeros(len(order), self.weights.dtype)
        for name, head_ids, labels in (
            ("group", np.zeros_like(group), group),
            ("member", group, member),
        ):
            layer_grads = grads and (
                *_get_output_layer_params(grads, name),
                hidden_grad,
            )
            log_probs[order] += _compute_log_probs(
                hidden,
                *_get_output_layer_params(layers, name),
                head_ids,
                labels,
                layer_grads,
            )
        if grads:
            hidden_grad *= 1 - hidden**2
            grads["hidden"][:], grads["hidden_bias"][:, 0] = (
                hidden_grad.T @ embeddings,
                hidden_grad.sum(axis=0),
            )
            flat_indices = contexts[:, :, None] * self.shape.embedding + np.arange(
                self.shape.embedding
            )
            np.add.at(
                grads["embeddings"].ravel(),
                flat_indices.ravel(),
                (hidden_grad @ layers["hidden"]).ravel(),
            )
            gradient /= len(order)
        return log_probs


def _get_output_layer_params(
    layers: dict[str, np.ndarray], name: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return an output layer's weights and biases, stacked by softmax head. The group layer has a single head."""
    n_outputs, hidden_size = layers[name].shape[-2:]
    return layers[name].reshape(-1, n_outputs, hidden_size), layers[
        f"{name}_bias"
    ].reshape(-1, n_outputs)


def _iter_group_slices(
    sorted_keys: np.ndarray, n_groups: int
) -> Iterator[tuple[int, slice]]:
    offsets = np.searchsorted(sorted_keys, np.arange(n_groups + 1)).tolist()
    return (
        (key, slice(start, end))
        for key, (start, end) in enumerate(itertools.pairwise(offsets))
        if start < end
    )


def _compute_log_probs(
    hidden: np.ndarray,
    weights: np.ndarray,
    biases: np.ndarray,
    head_ids: np.ndarray,
    labels: np.ndarray,
    grads: tuple[np.ndarray, np.ndarray, np.ndarray] | None,
) -> np.ndarray:
    """Return the log-probability of each row's label under its softmax head. Rows must be sorted by ``head_ids``.

    If given, ``grads`` receives the gradients of the summed negative log-likelihood with respect to the weights,
    the biases and ``hidden``.
    """
    head_slices = list(_iter_group_slices(head_ids, len(weights)))
    row_indices = np.arange(len(labels))
    scores = np.empty((len(labels), weights.shape[1]), hidden.dtype)
    exp_sums = np.empty(len(labels), hidden.dtype)
    for head, rows in head_slices:
        np.matmul(hidden[rows], weights[head].T, out=scores[rows])
    # Hidden activations lie in [-1, 1], so the weights alone bound the exponents.
    if (np.abs(weights) @ np.ones(hidden.shape[1], hidden.dtype)).max() > _MAX_EXPONENT:
        scores -= scores.max(axis=1, keepdims=True)
    # Applying the biases as factors in the softmax denominator saves two passes over all outputs.
    label_logits = scores[row_indices, labels] + biases[head_ids, labels]
    exp_biases = np.exp(biases)
    np.exp(scores, out=scores)
    for head, rows in head_slices:
        np.matmul(scores[rows], exp_biases[head], out=exp_sums[rows])
    if grads:
        (weight_grad, bias_grad, hidden_grad), ones = grads, np.ones_like(exp_sums)
        scores *= exp_biases[head_ids]
        scores /= exp_sums[:, None]
        scores[row_indices, labels] -= 1
        for head, rows in head_slices:
            weight_grad[head], bias_grad[head] = (
                scores[rows].T @ hidden[rows],
                ones[rows] @ scores[rows],
            )
            hidden_grad[rows] += scores[rows] @ weights[head]
    return label_logits - np.log(exp_sums)
