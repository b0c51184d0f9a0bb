"""A convolutional classifier for byte windows, with training and inference in NumPy.

The network consists of a byte embedding, 1D convolutions of several widths, global max pooling,
and a softmax layer that outputs class probabilities.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Windows per matrix multiplication, small enough for the activations to fit in the CPU cache.
WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    window_bytes: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 800
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class ByteNetwork:
    """A byte-level CNN. All filters share one weight matrix, with narrower filters zero-padded to the widest."""

    def __init__(self, num_classes: int, settings: NetworkSettings):
        self.settings = settings
        self.reach = max(settings.filter_widths)
        fan_in = (
            np.repeat(settings.filter_widths, settings.filters_per_width)
            * settings.embedding_size
        )
        self.within_width = (
            np.arange(self.reach * settings.embedding_size)[:, None] < fan_in
        )
        randn = np.random.default_rng(settings.seed).standard_normal
        weights = {
            "embedding": randn((256, settings.embedding_size)) * 0.3,
            "filters": randn(self.within_width.shape)
            * self.within_width
            / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": randn((len(fan_in), num_classes)) / np.sqrt(len(fan_in)),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded n-grams and filter activations, indexed by position and window."""
        ngrams = sliding_window_view(windows.T, self.reach, axis=0)
        embedded = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(-1, len(self.within_width))
        )
        shape = (*ngrams.shape[:2], -1)
        return embedded.reshape(shape), (embedded @ self.weights["filters"]).reshape(
            shape
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of a byte matrix."""
        starts = range(0, len(windows), WINDOWS_PER_BATCH)
        pooled = [
            self._convolve(windows[start : start + WINDOWS_PER_BATCH])[1].max(axis=0)
            for start in starts
        ]
        return self._classify(np.concatenate(pooled))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss. They flow only through each filter's argmax."""
        embedded, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.weights["output"].T) * (features > 0)
        argmax_bytes = sliding_window_view(windows, self.reach, axis=1)[
            rows, max_positions
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.weights["filters"].T).reshape(
            len(argmax_bytes), -1
        )
        return {
            "embedding": np.stack(
                [np.bincount(argmax_bytes, grad, 256) for grad in grad_embedded.T],
                axis=1,
            ),
            "filters": np.einsum(
                "wfi,wf->if", embedded[max_positions, rows], grad_pooled
            )
            * self.within_width,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def fit(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Train with Adam on class-balanced batches, randomly truncating some windows."""
        settings = self.settings
        rng = np.random.default_rng(settings.seed)
        inv_freq = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels),
            (settings.steps, settings.batch_size),
            p=inv_freq / inv_freq.sum(),
        )
        first_moment = dict.fromkeys(self.weights, 0.0)
        second_moment = dict.fromkeys(self.weights, 0.0)
        for step, batch in enumerate(batches, 1):
            lengths = rng.integers(1, 2 * settings.window_bytes, (len(batch), 1))
            truncated = windows[batch] * (np.arange(settings.window_bytes) < lengths)
            learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
            for name, grad in self.gradients(truncated, labels[batch]).items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
                scale = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
                self.weights[name] -= (
                    learning_rate * first_moment[name] / (1 - 0.9**step) / scale
                )
        return self
