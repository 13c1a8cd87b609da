"""A small byte-level convolutional network for text classification, in NumPy.

Each text is split into overlapping chunks. A chunk's bytes are embedded, convolved and max-pooled
per filter. A hidden layer maps the pooled features to the chunk's logit, and the text's logit is
the length-weighted mean over its chunks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from samefirm.functions.runs import offsets, concat_ranges
from samefirm.llm.training import Weights, sigmoid
from samefirm.llm.words import unpack

EMBEDDING_SIZE = 8
FILTER_WIDTH = 5
N_FILTERS = 32
N_HIDDEN = 32
CHUNK_STRIDE = 192
# Chunks overlap just enough for every filter window to fit entirely within one chunk.
CHUNK_BYTES = CHUNK_STRIDE + FILTER_WIDTH - 1

_PADDING = 256
# The activations for this many chunks fit in the CPU cache.
_CHUNKS_PER_PASS = 16
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 6
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.02


class _Chunks:
    """Overlapping byte chunks for a batch of texts. An empty text has one all-padding chunk."""

    def __init__(self, texts: pa.Array):
        data, sizes = unpack(texts)
        self.counts = np.maximum(-(-(sizes - FILTER_WIDTH + 1) // CHUNK_STRIDE), 1)
        self.text = np.repeat(np.arange(len(sizes)), self.counts)
        self.lengths = np.minimum(sizes, CHUNK_BYTES)[self.text]
        # Align the last chunk with the end of its text, so only short texts need padding.
        local_starts = np.minimum(
            concat_ranges(0, self.counts) * CHUNK_STRIDE,
            sizes[self.text] - self.lengths,
        )
        self._starts = offsets(sizes)[self.text] + local_starts
        self._from = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)

    def symbols(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return one padded row of byte values per selected chunk."""
        symbols = self._from[self._starts[indices]].astype(np.intp)
        symbols[np.arange(CHUNK_BYTES) >= self.lengths[indices, None]] = _PADDING
        return symbols


class _HeadOutput(NamedTuple):
    inputs: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


def predict(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text, using all of its chunks."""
    chunks = _Chunks(texts)
    batches = (
        slice(i, i + _CHUNKS_PER_PASS)
        for i in range(0, len(chunks.text), _CHUNKS_PER_PASS)
    )
    pooled = np.concatenate(
        [_convolve(weights, chunks.symbols(b)).max(axis=2) for b in batches]
    )
    logits = _forward_head(weights, pooled.astype(np.float64), chunks.lengths).logits
    return sigmoid(np.bincount(chunks.text, logits) / chunks.counts)


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> Weights:
    """Train all layers with Adam. With no training examples, the model always predicts 0.5.

    Each step samples a class-balanced batch and estimates each text's logit from chunks spaced
    evenly over its full length.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    if not len(labels):
        return weights
    chunks = _Chunks(texts)
    first_chunk = offsets(chunks.counts)
    sample_weight = 1 / np.bincount(labels)[labels]
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in weights.items()
    }
    batches = rng.choice(
        len(labels), (steps, _TEXTS_PER_STEP), p=sample_weight / sample_weight.sum()
    )
    for step, batch in enumerate(batches, start=1):
        positions = (
            np.arange(_CHUNKS_PER_TEXT) + rng.random((len(batch), 1))
        ) / _CHUNKS_PER_TEXT
        sampled = (
            (first_chunk[batch, None] + positions * chunks.counts[batch, None])
            .astype(int)
            .ravel()
        )
        grads = compute_gradients(
            weights, chunks.symbols(sampled), chunks.lengths[sampled], labels[batch]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for name, grad in grads.items():
            mean, mean_sq = moments[name]
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            update = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (update + _WEIGHT_DECAY * weights[name])
    return weights


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize the output layer to zero and all other layers randomly."""
    fan_in = FILTER_WIDTH * EMBEDDING_SIZE
    weights = {
        "embedding": rng.normal(0, 0.5, (_PADDING + 1, EMBEDDING_SIZE)),
        "filters": rng.normal(0, fan_in**-0.5, (N_FILTERS, fan_in)),
        "hidden": rng.normal(0, N_FILTERS**-0.5, (N_FILTERS + 2, N_HIDDEN)),
        "output": np.zeros(N_HIDDEN),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_gradients(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean log loss. All texts must have the same number of chunks."""
    batches = np.split(symbols, range(_CHUNKS_PER_PASS, len(symbols), _CHUNKS_PER_PASS))
    max_idx = np.concatenate(
        [_convolve(weights, batch).argmax(axis=2) for batch in batches]
    )
    chunk_idx = np.arange(len(symbols))[:, None]
    max_symbols = sliding_window_view(symbols, FILTER_WIDTH, axis=1)[chunk_idx, max_idx]
    windows = (
        weights["embedding"]
        .take(max_symbols, axis=0)
        .reshape(len(symbols), N_FILTERS, -1)
    )
    head = _forward_head(
        weights, np.einsum("cfw,fw->cf", windows, weights["filters"]), lengths
    )

    errors = sigmoid(head.logits.reshape(len(labels), -1).mean(axis=1)) - labels
    d_logits = np.repeat(errors / len(symbols), len(symbols) // len(labels))
    d_hidden = np.outer(d_logits, weights["output"]) * (head.hidden > 0)
    d_pooled = d_hidden @ weights["hidden"][:N_FILTERS].T
    d_windows = (d_pooled[:, :, None] * weights["filters"]).reshape(-1, EMBEDDING_SIZE)
    d_embedding = [
        np.bincount(max_symbols.ravel(), d, _PADDING + 1) for d in d_windows.T
    ]
    return {
        "embedding": np.column_stack(d_embedding),
        "filters": np.einsum("cf,cfw->fw", d_pooled, windows),
        "hidden": head.inputs.T @ d_hidden,
        "output": d_logits @ head.hidden,
        "bias": d_logits.sum(keepdims=True),
    }


def _convolve(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Embed and convolve the symbols, returning shape (chunks, filters, positions)."""
    embedded = np.ascontiguousarray(
        weights["embedding"].take(symbols, axis=0).transpose(0, 2, 1)
    )
    shifted = [
        embedded[:, :, shift : shift + CHUNK_STRIDE] for shift in range(FILTER_WIDTH)
    ]
    return weights["filters"] @ np.concatenate(shifted, axis=1)


def _forward_head(
    weights: Weights, pooled: np.ndarray, lengths: np.ndarray
) -> _HeadOutput:
    """Run the dense layers. Chunk length is a feature because max-pooled values grow with it."""
    log_length_ratio = np.log((CHUNK_BYTES + 1) / (lengths + 1))
    inputs = np.column_stack([pooled - 1, log_length_ratio, np.ones(len(pooled))])
    hidden = np.maximum(inputs @ weights["hidden"], 0)
    return _HeadOutput(inputs, hidden, hidden @ weights["output"] + weights["bias"])
