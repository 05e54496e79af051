"""A byte-level convolutional neural network (CNN) for quality classification, implemented in NumPy.

Each document is split into overlapping chunks that cover every byte. Convolution filters run over a
chunk's byte embeddings, and the activations are max-pooled over each half of the chunk. The sum of
the halves represents the chunk's content, and their absolute difference its variation. A hidden
layer maps both to a chunk logit, and the sigmoid of the mean logit is the document's probability.
The network needs no vocabulary, so it works for any language.

It is trained on a bounded sample and then scores all documents in one pass, without a shuffle.

Edge cases: null text is scored as an empty string, which is a single chunk of padding. Long texts
are processed in batches of chunks, without truncation. Every row's score depends only on its text,
so ids and other columns may be null, duplicated or arbitrarily named. Unless both classes are
present, every score is the smoothed positive rate, which is 0.5 if there are no labels at all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from quotelake.llm.batches import to_bytes_and_offsets, score_text_column
from quotelake.llm.training import (
    LabelledSample,
    Weights,
    optimize_with_adam,
    sample_labelled_documents,
    sigmoid,
)

CHUNK_BYTES = 64
CHUNK_STRIDE = 56
FILTER_BYTES = 5

_PADDING = 256
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
_CHUNKS_PER_BLOCK = 128
_DOCS_PER_STEP, _CHUNKS_PER_DOC = 64, 2


@dataclass(frozen=True)
class QualityNetwork:
    """The trained network, with about 4,000 parameters regardless of corpus size."""

    weights: Weights

    def score(self) -> Column:
        """Return a column with the probability that each row's ``text`` has label 1."""
        return score_text_column(self.probabilities)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(texts)
        doc_indices, starts, lengths = compute_chunk_spans(offsets)
        windows = _byte_windows(data)
        logits = np.empty(len(starts))
        for batch_start in range(0, len(starts), _CHUNKS_PER_BLOCK):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BLOCK)
            activations = self.weights["filters"] @ self._patches(
                _gather_padded_chunks(windows, starts[batch], lengths[batch])
            )
            logits[batch] = self._judge(_split_in_halves(activations).max(axis=1))[-1]
        return sigmoid(np.bincount(doc_indices, logits) / np.bincount(doc_indices))

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss over documents.

        Each document occupies the same number of consecutive columns in ``chunks``.
        """
        patches = self._patches(chunks)
        activations = self.weights["filters"] @ patches
        max_indices = _split_in_halves(activations).argmax(axis=1, keepdims=True)
        pooled = np.take_along_axis(_split_in_halves(activations), max_indices, axis=1)[
            :, 0
        ]
        features, hidden, logits = self._judge(pooled)

        errors = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        d_logits = np.repeat(errors, len(logits) // len(labels)) / len(logits)
        d_hidden = np.outer(self.weights["output"], d_logits) * (hidden > 0)
        d_sum, d_diff = np.split(self.weights["hidden"].T @ d_hidden, 2)
        d_diff *= np.sign(pooled[0] - pooled[1])
        d_activations = np.zeros_like(activations)
        np.put_along_axis(
            _split_in_halves(d_activations),
            max_indices,
            np.stack([d_sum + d_diff, d_sum - d_diff])[:, None],
            1,
        )
        d_patches = self.weights["filters"].T @ d_activations
        d_embedded = np.zeros((CHUNK_BYTES, _EMBEDDING, len(logits)), activations.dtype)
        for offset, grad in enumerate(np.split(d_patches, FILTER_BYTES, axis=1)):
            d_embedded[offset : offset + len(grad)] += grad
        d_embedding = [
            np.bincount(chunks.ravel(), grad.ravel(), _PADDING + 1)
            for grad in d_embedded.swapaxes(0, 1)
        ]
        return {
            "embedding": np.stack(d_embedding, axis=1),
            "filters": (d_activations @ patches.swapaxes(1, 2)).sum(axis=0),
            "hidden": d_hidden @ features.T,
            "hidden_bias": d_hidden.sum(axis=1, keepdims=True),
            "output": hidden @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _patches(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution input patches as a view indexed by (position, flattened patch embedding, chunk)."""
        embedded = (
            self.weights["embedding"]
            .take(chunks, axis=0)
            .swapaxes(1, 2)
            .reshape(-1, chunks.shape[1])
        )
        return sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING, axis=0)[
            ::_EMBEDDING
        ].swapaxes(1, 2)

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the classification head on the pooled chunk halves and return features, hidden activations and logits."""
        features = np.concatenate(
            [pooled[0] + pooled[1], np.abs(pooled[0] - pooled[1])]
        )
        hidden = np.maximum(
            self.weights["hidden"] @ features + self.weights["hidden_bias"], 0
        )
        return (
            features,
            hidden,
            self.weights["output"] @ hidden + self.weights["output_bias"],
        )


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 8192,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> QualityNetwork:
    """Train on a labelled sample capped at ``max_rows`` and ``max_bytes``; see ``sample_labelled_documents``."""
    return fit_network(
        sample_labelled_documents(docs, labels, max_rows, max_bytes, seed), seed=seed
    )


def fit_network(
    sample: LabelledSample, *, steps: int = 800, seed: int = 0
) -> QualityNetwork:
    """Fit the network with Adam. Each step estimates a document's mean logit from a few chunks at random offsets."""
    rng = np.random.default_rng(seed)
    network = QualityNetwork(_init_weights(rng, sample.log_odds))
    data, offsets = to_bytes_and_offsets(sample.texts)
    windows = _byte_windows(data)
    sizes = np.diff(offsets)

    def compute_batch_gradients() -> Weights:
        batch = rng.integers(len(sizes), size=_DOCS_PER_STEP)
        # Truncate some examples, since very short texts are too rare to train the padding embedding.
        max_lengths = np.minimum(
            rng.integers(8 * CHUNK_BYTES, size=len(batch)), CHUNK_BYTES
        )
        doc_indices, lengths = (
            np.repeat(values, _CHUNKS_PER_DOC)
            for values in (batch, np.minimum(sizes[batch], max_lengths))
        )
        starts = offsets[doc_indices] + rng.integers(sizes[doc_indices] - lengths + 1)
        # Augment half the batch by permuting the alphabet, to avoid overfitting to a small sample's vocabulary.
        unchanged, to_augment = np.split(
            _gather_padded_chunks(windows, starts, lengths), 2, axis=1
        )
        return network.gradients(
            np.hstack([unchanged, _permute_alphabet(rng)[to_augment]]),
            sample.labels[batch],
        )

    if sample.has_both_labels:
        optimize_with_adam(network.weights, compute_batch_gradients, steps, rate=0.01)
    return network


def compute_chunk_spans(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's document index, start offset and length. A document's last chunk is aligned to its end."""
    sizes = np.diff(offsets)
    last_starts = np.maximum(sizes - CHUNK_BYTES, 0)
    chunk_counts = -(-last_starts // CHUNK_STRIDE) + 1
    doc_indices = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices))
        - (chunk_counts.cumsum() - chunk_counts)[doc_indices]
    )
    starts = offsets[doc_indices] + np.minimum(
        chunk_indices * CHUNK_STRIDE, last_starts[doc_indices]
    )
    return doc_indices, starts, np.minimum(sizes, CHUNK_BYTES)[doc_indices]


def _byte_windows(data: np.ndarray) -> np.ndarray:
    return sliding_window_view(
        np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)]), CHUNK_BYTES
    )


def _gather_padded_chunks(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a matrix with one padded chunk per column."""
    return np.where(
        np.arange(CHUNK_BYTES)[:, None] < lengths, windows[starts].T, np.intp(_PADDING)
    )


def _permute_alphabet(rng: np.random.Generator) -> np.ndarray:
    byte_map = np.arange(_PADDING + 1)
    permutation = rng.permutation(26)
    for start in b"Aa":
        byte_map[start : start + 26] = start + permutation
    return byte_map


def _split_in_halves(activations: np.ndarray) -> np.ndarray:
    return activations.reshape(2, -1, *activations.shape[1:])


def _init_weights(rng: np.random.Generator, log_odds: float) -> Weights:
    patch_size = FILTER_BYTES * _EMBEDDING
    weights = {
        "embedding": rng.normal(0, 0.3, (_PADDING + 1, _EMBEDDING)),
        "filters": rng.normal(0, patch_size**-0.5, (_FILTERS, patch_size)),
        "hidden": rng.normal(0, 0.1, (_HIDDEN, 2 * _FILTERS)),
        "hidden_bias": np.zeros((_HIDDEN, 1)),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.array([log_odds]),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}
