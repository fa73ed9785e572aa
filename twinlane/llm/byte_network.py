"""A byte-level convolutional text classifier implemented in NumPy.

Text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, max pooling and a
small dense layer to produce a logit. The text's probability is the sigmoid of the mean chunk logit.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
FILTER_BYTES = 4

# The chunk overlap exceeds the filter width, so every convolution window is fully contained in at least one chunk.
_STRIDE = CHUNK_BYTES - 2 * FILTER_BYTES
_PADDING_BYTE = 0xFF
_EMBEDDING, _FILTERS, _HIDDEN = 8, 48, 32
_CHUNKS_PER_STEP = 32
_BATCH_TEXTS, _BATCH_CHUNKS = 64, 3
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.1


def split_into_chunks(text: bytes, max_chunks: int | None = None) -> np.ndarray:
    """Return evenly spaced chunks spanning ``text``. Short texts are padded with a byte that is invalid in UTF-8."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, bytes([_PADDING_BYTE])), np.uint8)
    last_start = len(data) - CHUNK_BYTES
    num_chunks = min(math.ceil(last_start / _STRIDE) + 1, max_chunks or len(data))
    return sliding_window_view(data, CHUNK_BYTES)[
        np.arange(num_chunks) * last_start // max(num_chunks - 1, 1)
    ]


class ByteNetwork:
    """A byte-level CNN and its weights. An untrained network predicts 0.5 for every text."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        init_specs = {
            "embedding": ((256, _EMBEDDING), 0.5),
            "filters": (
                (FILTER_BYTES * _EMBEDDING, _FILTERS),
                (FILTER_BYTES * _EMBEDDING) ** -0.5,
            ),
            "filter_bias": (_FILTERS, 0.0),
            "dense": ((_FILTERS, _HIDDEN), _FILTERS**-0.5),
            "dense_bias": (_HIDDEN, 0.0),
            "output": (_HIDDEN, 0.0),
            "output_bias": (1, 0.0),
        }
        self.weights = {
            name: self._random.normal(0, std, shape).astype(np.float32)
            for name, (shape, std) in init_specs.items()
        }

    def probability(self, text: bytes) -> float:
        chunks = split_into_chunks(text)
        batches = (
            chunks[start : start + _CHUNKS_PER_STEP]
            for start in range(0, len(chunks), _CHUNKS_PER_STEP)
        )
        maxima = np.concatenate(
            [self._convolve(batch).max(axis=0) for batch in batches]
        )
        return float(_sigmoid(self._head(maxima)[-1].mean(dtype=np.float64)))

    def fit(self, examples: list[np.ndarray], labels: np.ndarray, steps: int) -> None:
        """Train on chunked texts with AdamW. Each step samples a mini-batch of texts and a few chunks from each."""
        if not examples:
            return
        chunks = np.concatenate(examples)
        counts = np.array([len(example) for example in examples])
        offsets = np.cumsum(counts) - counts
        exp_avg = {name: np.zeros_like(weight) for name, weight in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        for step in range(1, steps + 1):
            text_idx = self._random.integers(len(examples), size=(_BATCH_TEXTS, 1))
            chunk_idx = offsets[text_idx] + self._random.integers(
                counts[text_idx], size=(_BATCH_TEXTS, _BATCH_CHUNKS)
            )
            learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, gradient in self.gradients(
                chunks[chunk_idx], labels[text_idx[:, 0]]
            ).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
                )
                self.weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * self.weights[name]
                )

    def gradients(self, batch: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss for a ``batch`` of shape (texts, chunks, bytes)."""
        weights, (num_texts, chunks_per_text, _) = self.weights, batch.shape
        chunks = batch.reshape(-1, CHUNK_BYTES)
        feature_maps = self._convolve(chunks)
        maxima = feature_maps.max(axis=0)
        pooled, hidden, logits = self._head(maxima)

        errors = (
            _sigmoid(logits.reshape(num_texts, chunks_per_text).mean(axis=1)) - labels
        )
        grad_logits = np.repeat(errors / len(chunks), chunks_per_text).astype(
            logits.dtype
        )
        grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - hidden**2)
        grad_pooled = grad_hidden @ weights["dense"].T * (pooled > 0)

        # Max pooling only propagates gradients to the bytes in each filter's argmax window.
        window_starts = np.arange(len(feature_maps), dtype=np.uint8)[:, None, None]
        positions = ((feature_maps == maxima) * window_starts).max(axis=0)[
            :, :, None
        ] + np.arange(FILTER_BYTES)
        argmax_bytes = chunks[np.arange(len(chunks))[:, None, None], positions]
        inputs = weights["embedding"][argmax_bytes].reshape(len(chunks), _FILTERS, -1)
        grad_inputs = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
            -1, _EMBEDDING
        )
        return {
            "embedding": np.stack(
                [
                    np.bincount(argmax_bytes.ravel(), column, 256)
                    for column in grad_inputs.T
                ],
                axis=1,
            ),
            "filters": np.einsum("cfi,cf->if", inputs, grad_pooled),
            "filter_bias": grad_pooled.sum(axis=0),
            "dense": pooled.T @ grad_hidden,
            "dense_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return feature maps of shape (positions, chunks, filters)."""
        windows = sliding_window_view(chunks.T, FILTER_BYTES, axis=0)
        inputs = (
            self.weights["embedding"]
            .take(windows, axis=0)
            .reshape(-1, FILTER_BYTES * _EMBEDDING)
        )
        return (inputs @ self.weights["filters"]).reshape(-1, len(chunks), _FILTERS)

    def _head(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = self.weights
        pooled = np.maximum(maxima + weights["filter_bias"], 0)
        hidden = np.tanh(pooled @ weights["dense"] + weights["dense_bias"])
        return pooled, hidden, hidden @ weights["output"] + weights["output_bias"]


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)
