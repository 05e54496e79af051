"""A toxicity classifier: a factorization machine over hashed terms.

A text's terms are its words and their stems, so unseen variants of a known insult still match.
Each term has a linear weight and a short vector of latent factors. The dot product of two terms'
factors models their interaction (Rendle, "Factorization Machines", 2010). This detects an insult
aimed at a group where neither word is toxic alone, which a linear model cannot do.

The model is trained on a bounded sample and then scores all documents in one pass, without a shuffle.

Edge cases: a null or empty text has no terms and is scored by the bias alone. Long texts are not
truncated, and repeated terms count once. Every row gets a score that depends only on its text, so
ids and other columns may be null, duplicated or arbitrarily named. Unless both classes have training
examples, every score is the smoothed positive rate, which is 0.5 if there are no labels.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from quotelake.llm.batches import score_text_column
from quotelake.llm.training import (
    LabelledSample,
    Weights,
    optimize_with_adam,
    sample_labelled_documents,
    sigmoid,
)

_WORD = re.compile(r"\w+")

# Stems are word prefixes of three to eight characters, hashed as a sum of code points times these multipliers.
_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_HASH_MULTIPLIERS = np.full(_LONGEST_STEM, 0x9E3779B97F4A7C15, np.uint64).cumprod()

# Terms that meet the minimum document frequency get factors and a weight. The weight is fitted before the
# interactions if the term is significantly associated with the label (G-test) or is among the most frequent.
_MIN_DOC_FREQUENCY = 2
_SIGNIFICANCE_THRESHOLD = 10.0
_COMMON_TERMS = 128
_DOCS_PER_STEP = 128
_PENALTY = 0.03

# Penalty per unit of a term vector's L2 norm, in summed log loss: the first plus the second / document frequency.
_LENGTH_PENALTY, _RARITY_PENALTY = 4.0, 100.0
_VECTOR_LEARNING_RATE = 0.12


def hash_terms(text: str) -> np.ndarray:
    """Return the sorted 32-bit hashes of a text's distinct case-folded words and stems."""
    words = list(set(_WORD.findall(text.casefold())))
    code_points = (
        np.array(words, f"U{_LONGEST_STEM + 1}")
        .view(np.uint32)
        .reshape(-1, _LONGEST_STEM + 1)
    )
    prefix_hashes = (
        (code_points[:, :-1] * _HASH_MULTIPLIERS).cumsum(axis=1) >> 32
    ).astype(np.uint32)
    stem_hashes = prefix_hashes[:, _SHORTEST_STEM - 1 :][
        code_points[:, _SHORTEST_STEM:] > 0
    ]
    hashes = np.sort(
        np.append(
            stem_hashes,
            np.fromiter(map(crc32, map(str.encode, words)), np.uint32, len(words)),
        )
    )
    return np.append(hashes[:1], hashes[1:][hashes[1:] > hashes[:-1]])


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: sorted term ``hashes`` with their ``linear`` weights and ``factors``."""

    hashes: np.ndarray
    weights: Weights

    def score(self) -> Column:
        """Return a column with the probability that each row's ``text`` has label 1."""
        return score_text_column(self.probabilities)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        logits = np.empty(len(texts))
        for row, text in enumerate(texts.to_pylist()):
            term_ids = self.known_terms(hash_terms(text))
            factors = self.weights["factors"][term_ids]
            interactions = 0.5 * (
                np.square(factors.sum(axis=0)).sum() - np.square(factors).sum()
            )
            logits[row] = (
                self.weights["bias"][0]
                + self.weights["linear"][term_ids].sum()
                + interactions
            )
        return sigmoid(logits)

    def known_terms(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to vocabulary indices, dropping out-of-vocabulary terms."""
        indices = np.searchsorted(self.hashes, hashes)
        in_bounds = indices < len(self.hashes)
        return indices[in_bounds][self.hashes[indices[in_bounds]] == hashes[in_bounds]]


class _SparseVectors:
    """Term vectors trained by regularized dual averaging with a group lasso penalty (Xiao, 2010).

    A vector is exactly zero while its mean gradient is within its penalty, and can become nonzero at
    any step. Spurious interactions therefore contribute nothing, and a step only touches the terms in its
    batch. The norm penalty warms up from zero, so interactions can grow from their random initialization.
    """

    def __init__(
        self,
        initial_vectors: np.ndarray,
        doc_freqs: np.ndarray,
        num_docs: int,
        steps: int,
    ):
        self._squares = np.full(len(initial_vectors), 1e-4, np.float32)
        self._pulls = (
            initial_vectors * np.sqrt(self._squares)[:, None] / _VECTOR_LEARNING_RATE
        )
        self._for_rarity = (_RARITY_PENALTY / doc_freqs / num_docs).astype(np.float32)
        self._rise = _LENGTH_PENALTY / num_docs / max(steps, 1)
        self._steps = 0

    def of(self, term_ids: np.ndarray) -> np.ndarray:
        neg_grad_sums = self._pulls.take(term_ids, axis=0)
        penalties = self._steps * (
            self._for_rarity[term_ids] + self._steps * self._rise
        )
        shrinkage = np.maximum(
            1 - penalties / np.sqrt(_squared_norms(neg_grad_sums) + 1e-20), 0
        )
        return (
            neg_grad_sums
            * (_VECTOR_LEARNING_RATE * shrinkage / np.sqrt(self._squares[term_ids]))[
                :, None
            ]
        )

    def step(self, term_ids: np.ndarray, gradients: np.ndarray) -> None:
        self._pulls[term_ids] = self._pulls.take(term_ids, axis=0) - gradients
        self._squares[term_ids] += _squared_norms(gradients)
        self._steps += 1


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 8192,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> FactorizationMachine:
    """Train on a labelled sample capped at ``max_rows`` and ``max_bytes``; see ``sample_labelled_documents``."""
    return fit_factorization_machine(
        sample_labelled_documents(docs, labels, max_rows, max_bytes, seed), seed=seed
    )


def fit_factorization_machine(
    sample: LabelledSample, *, rank: int = 8, steps: int = 1000, seed: int = 0
) -> FactorizationMachine:
    """Minimize regularized log loss in two stages: linear weights, then pairwise interactions on the residual.

    Regularization suppresses spurious terms, whose weights would otherwise add up in long non-toxic texts.
    """
    bias = np.array([sample.log_odds], np.float32)
    if not sample.has_both_labels:
        return FactorizationMachine(
            np.empty(0),
            {"bias": bias, "linear": np.empty(0), "factors": np.empty((0, rank))},
        )

    rng = np.random.default_rng(seed)
    doc_hashes = [hash_terms(text.as_py()) for text in sample.texts]
    hashes, doc_freqs, selected_terms, abs_log_ratios = _build_vocabulary(
        doc_hashes, sample.labels
    )
    weights = {
        "bias": bias,
        "linear": np.zeros(len(hashes), np.float32),
        "factors": rng.normal(0, 0.02, (len(hashes), rank)).astype(np.float32),
    }
    model = FactorizationMachine(hashes, weights)
    doc_terms = [model.known_terms(term_hashes) for term_hashes in doc_hashes]
    _fit_linear_terms(
        weights, doc_terms, sample.labels, selected_terms, abs_log_ratios, steps, rng
    )
    _fit_interactions(weights, doc_terms, sample.labels, doc_freqs, steps, rng)
    return model


def _fit_linear_terms(
    weights: Weights,
    doc_terms: list[np.ndarray],
    labels: np.ndarray,
    selected_terms: np.ndarray,
    abs_log_ratios: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Fit the bias and the weights of ``selected_terms``, with a lower L1 penalty for more discriminative terms.

    Each example gets feature dropout at a random rate, so that detecting one insult does not depend on others.
    """
    term_to_column = np.full(len(weights["linear"]), -1)
    term_to_column[selected_terms] = np.arange(len(selected_terms))
    doc_columns = [
        columns[columns >= 0] for columns in map(term_to_column.take, doc_terms)
    ]
    bias = weights["bias"]
    linear = weights["linear"][selected_terms]
    penalties = (
        _PENALTY / np.square(0.5 + abs_log_ratios) / np.sqrt(len(doc_terms))
    ).astype(np.float32)

    def compute_gradients() -> Weights:
        batch = rng.integers(len(doc_terms), size=_DOCS_PER_STEP)
        features = np.zeros((len(batch), len(selected_terms)), np.float32)
        for row, doc in zip(features, batch):
            row[doc_columns[doc]] = rng.random(len(doc_columns[doc])) < rng.random()
        errors = (sigmoid(bias + features @ linear) - labels[batch]) / len(batch)
        return {
            "bias": errors.sum(keepdims=True),
            "linear": errors @ features + penalties * np.sign(linear),
        }

    optimize_with_adam(
        {"bias": bias, "linear": linear}, compute_gradients, steps, rate=0.05
    )
    weights["linear"][selected_terms] = linear


def _fit_interactions(
    weights: Weights,
    doc_terms: list[np.ndarray],
    labels: np.ndarray,
    doc_freqs: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Fit each term's factors, together with a correction to its linear weight.

    Feature dropout applies here too, but not to the linear weights already fitted. Otherwise the factors
    would overfit to the non-toxic words around each dropped insult.
    """
    linear_scores = np.array(
        [weights["linear"][term_ids].sum() for term_ids in doc_terms]
    )
    # Scores without dropout need a lower bias, so fit a copy. The model keeps the bias at which one insult suffices.
    bias = weights["bias"].copy()
    initial_vectors = np.column_stack(
        [np.zeros_like(weights["linear"]), weights["factors"]]
    )
    vectors = _SparseVectors(initial_vectors, doc_freqs, len(doc_terms), steps)

    def compute_gradients() -> Weights:
        batch = rng.integers(len(doc_terms), size=_DOCS_PER_STEP)
        sampled_terms = [
            doc_terms[doc][rng.random(len(doc_terms[doc])) < rng.random()]
            for doc in batch
        ]
        doc_idx = np.repeat(
            np.arange(len(batch)), [len(term_ids) for term_ids in sampled_terms]
        )
        unique_terms, term_idx = _reindex_rows(
            np.concatenate(sampled_terms), len(doc_freqs)
        )
        errors, gradients = _compute_interaction_gradients(
            vectors.of(unique_terms),
            doc_idx,
            term_idx,
            bias + linear_scores[batch],
            labels[batch],
        )
        vectors.step(unique_terms, gradients)
        return {"bias": errors.sum(keepdims=True)}

    optimize_with_adam({"bias": bias}, compute_gradients, steps, rate=0.05)
    fitted = vectors.of(np.arange(len(doc_freqs)))
    weights["linear"] += fitted[:, 0]
    weights["factors"][:] = fitted[:, 1:]


def _compute_interaction_gradients(
    vectors: np.ndarray,
    doc_idx: np.ndarray,
    term_idx: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the mean log loss with respect to the document ``offsets`` and term ``vectors``.

    Each vector is a linear weight followed by factors. Document ``doc_idx[i]`` contains the term in row ``term_idx[i]``.
    """
    active = np.flatnonzero((_squared_norms(vectors) > 0)[term_idx])
    active_docs = doc_idx[active]
    active_terms = term_idx[active]
    sums = _sum_by_group(active_docs, vectors, active_terms, len(labels))
    self_interactions = np.bincount(
        active_docs, _squared_norms(vectors[:, 1:])[active_terms], len(labels)
    )
    logits = (
        offsets + sums[:, 0] + 0.5 * (_squared_norms(sums[:, 1:]) - self_interactions)
    )
    errors = (sigmoid(logits) - labels) / len(labels)
    sums[:, 0] = 1
    gradients = _sum_by_group(term_idx, errors[:, None] * sums, doc_idx, len(vectors))
    gradients[:, 1:] -= gradients[:, :1] * vectors[:, 1:]
    return errors, gradients


def _build_vocabulary(
    doc_hashes: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return term hashes, document frequencies, and the selected terms' indices and absolute class log ratios."""
    hashes, doc_freqs = np.unique(np.concatenate(doc_hashes), return_counts=True)
    positive_hashes = np.sort(
        np.concatenate(
            [term_hashes for term_hashes, label in zip(doc_hashes, labels) if label]
        )
    )
    positive_freqs = np.bincount(
        np.searchsorted(hashes, positive_hashes), minlength=len(hashes)
    )
    is_frequent = doc_freqs >= _MIN_DOC_FREQUENCY
    hashes = hashes[is_frequent]
    doc_freqs = doc_freqs[is_frequent]
    positive_freqs = positive_freqs[is_frequent]
    observed = np.stack([positive_freqs, doc_freqs - positive_freqs])
    class_priors = np.array([[labels.mean()], [1 - labels.mean()]])
    g_statistics = 2 * (
        observed * np.log(np.maximum(observed, 1) / (class_priors * doc_freqs))
    ).sum(axis=0)
    g_statistics[np.argsort(-doc_freqs, kind="stable")[:_COMMON_TERMS]] = np.inf
    selected_terms = np.flatnonzero(g_statistics >= _SIGNIFICANCE_THRESHOLD)
    rates = observed[:, selected_terms] / class_priors + 1
    return hashes, doc_freqs, selected_terms, np.abs(np.log(rates[0] / rates[1]))


def _reindex_rows(rows: np.ndarray, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the inverse mapping, like ``np.unique`` but without a sort."""
    seen = np.zeros(num_rows, bool)
    positions = np.empty(num_rows, np.intp)
    seen[rows] = True
    distinct = np.flatnonzero(seen)
    positions[distinct] = np.arange(len(distinct))
    return distinct, positions[rows]


def _sum_by_group(
    groups: np.ndarray, vectors: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum vectors by group, where ``vectors[rows[i]]`` belongs to ``groups[i]``."""
    sums = np.empty((num_groups, vectors.shape[1]), np.float32)
    for total, column in zip(sums.T, vectors.T):
        total[:] = np.bincount(groups, column.astype(float).take(rows), num_groups)
    return sums


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
