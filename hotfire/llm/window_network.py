"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. The softmax is factored by class
(Goodman, 2001): first the token's frequency class, then the token within it. Frequent tokens have the smallest
classes, so a prediction is exactly normalised while evaluating only about a hundred outputs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod

import numpy as np

from hotfire.llm.arrays import sizes_to_offsets, offsets_to_row_indices

_CLASS_GROWTH = 4
# Logits up to this magnitude can be exponentiated and summed in float32 without subtracting the maximum.
_MAX_SAFE_LOGIT = 60


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``reach`` context tokens per side, embedding size ``width``, and ``hidden`` units."""

    reach: int = 2
    width: int = 8
    hidden: int = 16


class WindowNetwork:
    """Predicts one of ``n_outputs`` tokens from a context window over a vocabulary of ``n_inputs`` symbols.

    Output tokens are ordered by descending frequency, and the last one has its own class. All parameters are views
    into the flat ``weights`` vector.
    """

    def __init__(
        self,
        n_inputs: int,
        n_outputs: int,
        shape: NetworkShape,
        weights: np.ndarray | None = None,
    ):
        self.inputs = n_inputs
        self.outputs = n_outputs
        self.shape = shape
        bounds = sizes_to_offsets(_CLASS_GROWTH * np.arange(1, n_outputs))
        self._bounds = np.append(
            bounds[bounds < n_outputs - 1], [n_outputs - 1, n_outputs]
        )
        self._class_of = offsets_to_row_indices(self._bounds).astype(np.uint16)
        self._shapes = {
            "embeddings": (n_inputs, shape.width),
            "hidden": (2 * shape.reach * shape.width, shape.hidden),
            # The last column of each output layer is the bias.
            "classes": (len(self._bounds) - 1, shape.hidden + 1),
            "tokens": (n_outputs, shape.hidden + 1),
        }
        self.weights = (
            np.zeros(sum(map(prod, self._shapes.values())), np.float32)
            if weights is None
            else weights
        )

    @classmethod
    def from_counts(
        cls, n_inputs: int, counts: np.ndarray, shape: NetworkShape, seed: int
    ) -> "WindowNetwork":
        """Initialise an untrained network that predicts the unigram distribution regardless of context."""
        network = cls(n_inputs, len(counts), shape)
        rng = np.random.default_rng(seed)
        params = network._parts(network.weights)
        params["embeddings"][:] = rng.normal(0, 0.3, params["embeddings"].shape)
        params["hidden"][:] = rng.normal(
            0, len(params["hidden"]) ** -0.5, params["hidden"].shape
        )
        class_counts = np.add.reduceat(counts + 1.0, network._bounds[:-1])
        params["classes"][:, -1] = np.log(class_counts / class_counts.sum())
        params["tokens"][:, -1] = np.log(
            (counts + 1.0) / class_counts[network._class_of]
        )
        return network

    def with_weights(self, weights: np.ndarray) -> "WindowNetwork":
        """Return a network with the same architecture and a copy of ``weights``."""
        return WindowNetwork(
            self.inputs, self.outputs, self.shape, weights.astype(np.float32)
        )

    def _parts(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        segments = np.split(
            vector, np.cumsum([prod(shape) for shape in self._shapes.values()])[:-1]
        )
        return {
            name: segment.reshape(shape)
            for (name, shape), segment in zip(
                self._shapes.items(), segments, strict=True
            )
        }

    def _activations(
        self, params: dict[str, np.ndarray], windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        embedded = params["embeddings"].take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.ones((len(windows), self.shape.hidden + 1), self.weights.dtype)
        hidden[:, :-1] = np.tanh(embedded @ params["hidden"])
        return embedded, hidden

    def _choices(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[str, slice, slice, np.ndarray]]:
        """Yield (layer, output slice, row slice, targets) for each softmax. ``tokens`` must be sorted by class."""
        classes = self._class_of[tokens]
        yield "classes", slice(None), slice(None), classes
        row_offsets = np.searchsorted(classes, np.arange(len(self._bounds))).tolist()
        bounds = self._bounds.tolist()
        for row_start, row_end, class_start, class_end in zip(
            row_offsets, row_offsets[1:], bounds, bounds[1:]
        ):
            if row_end > row_start and class_end - class_start > 1:
                yield "tokens", slice(class_start, class_end), slice(
                    row_start, row_end
                ), tokens[row_start:row_end] - class_start

    def _may_overflow(self, params: dict[str, np.ndarray]) -> bool:
        """Return whether any logit could exceed ``_MAX_SAFE_LOGIT`` in magnitude.

        Activations lie in [-1, 1], so each logit is bounded by the L1 norm of its weights.
        """
        ones = np.ones(self.shape.hidden + 1, self.weights.dtype)
        return any(
            (np.abs(params[layer]) @ ones).max() > _MAX_SAFE_LOGIT
            for layer in ("classes", "tokens")
        )

    def log_probabilities(self, windows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token given its context window."""
        order = np.argsort(self._class_of[tokens], kind="stable")
        params = self._parts(self.weights)
        _, hidden = self._activations(params, windows.take(order, axis=0))
        log_probs = np.zeros(len(tokens), self.weights.dtype)
        subtract_max = self._may_overflow(params)
        for layer, outputs, rows, targets in self._choices(tokens[order]):
            logits = params[layer][outputs] @ hidden[rows].T
            if subtract_max:
                logits -= logits.max(axis=0)
            target_logits = logits[targets, np.arange(len(targets))]
            log_probs[rows] += target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        result = np.empty_like(log_probs)
        result[order] = log_probs
        return result

    def gradient(self, windows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood with respect to ``weights``."""
        order = np.argsort(self._class_of[tokens], kind="stable")
        params = self._parts(self.weights)
        windows = windows.take(order, axis=0)
        gradient = np.zeros_like(self.weights)
        grads, (embedded, hidden) = self._parts(gradient), self._activations(
            params, windows
        )
        grad_hidden = np.zeros_like(hidden)
        subtract_max = self._may_overflow(params)
        for layer, outputs, rows, targets in self._choices(tokens[order]):
            grad_logits = params[layer][outputs] @ hidden[rows].T
            if subtract_max:
                grad_logits -= grad_logits.max(axis=0)
            np.exp(grad_logits, out=grad_logits)
            grad_logits *= 1 / grad_logits.sum(axis=0)
            grad_logits[targets, np.arange(len(targets))] -= 1
            np.matmul(grad_logits, hidden[rows], out=grads[layer][outputs])
            grad_hidden[rows] += grad_logits.T @ params[layer][outputs]
        grad_hidden = (grad_hidden * (1 - hidden * hidden))[:, :-1]
        np.matmul(embedded.T, grad_hidden, out=grads["hidden"])
        grad_embedded = (params["hidden"] @ grad_hidden.T).reshape(
            windows.shape[1], self.shape.width, -1
        )
        input_ids = windows.T.ravel()
        for dim in range(self.shape.width):
            grads["embeddings"][:, dim] = np.bincount(
                input_ids, grad_embedded[:, dim].ravel(), self.inputs
            )
        return gradient
