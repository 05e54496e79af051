"""Quality rules combined by weak supervision, without any labels.

Each rule votes "good" or "bad" on a document, or abstains. Expectation-maximisation uses the
agreement between rules to estimate each rule's accuracy on good and on bad documents (Dawid and
Skene, 1979). A document is then classified by its posterior probability of being good, so a single
negative vote from an unreliable rule does not drop it, as it would if all rules had to pass.

The estimate uses every document: Spark counts the distinct vote patterns, of which there are at
most ``3 ** len(rules)``, and only those counts are collected to the driver.

Edge cases: null and empty texts have no words and fail the base check. Long texts are not
truncated. Every row is scored, and duplicate rows count once per occurrence. Ids may be null, and
other columns are ignored. Empty input produces an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    map_texts,
)
from quotelake.llm.training import sigmoid
from quotelake.storage.scratch import materialize

WINDOW_WORDS = 5

# Hard filter: very short or highly repetitive documents are rejected regardless of the votes.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_stutters",
    "n_letterless_words",
    "n_capitals",
    "n_exclamations",
    "n_non_letters",
)

# The byte values that each metric counts. A UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - {*string.whitespace.encode()}
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_exclamations": b"!",
    "n_non_letters": (string.punctuation + string.digits).encode(),
}


class Rule(NamedTuple):
    """A labelling function defined by two SQL predicates on ``TEXT_METRICS``. It abstains if neither is true."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        return f"CASE WHEN n_words = 0 THEN 0 WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


# Some thresholds add a constant so that ordinary short texts, such as one with a phone number, are not flagged.
RULES = (
    Rule(
        "word_length",
        "word_chars / n_words BETWEEN 3 AND 10",
        "word_chars / n_words NOT BETWEEN 2 AND 15",
    ),
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters <= 0.1 * word_chars",
        "n_non_letters > 0.25 * word_chars + 40",
    ),
    Rule(
        "letterless_words",
        "n_letterless_words <= 0.05 * n_words",
        "n_letterless_words > 0.2 * n_words + 3",
    ),
    Rule(
        "capitals", "n_capitals <= 0.15 * word_chars", "n_capitals > 0.4 * word_chars"
    ),
    Rule(
        "exclamations",
        "n_exclamations <= 0.02 * n_words",
        "n_exclamations > 0.25 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines <= 0.1 * n_lines",
        "n_dup_lines > 0.3 * n_lines + 2",
    ),
    Rule(
        "repeated_passages",
        "n_repeat_words <= 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
    Rule("stutters", "n_stutters <= 0.05 * n_words", "n_stutters > 0.25 * n_words"),
    Rule(
        "vocabulary",
        "n_distinct_words >= 5 * sqrt(n_words)",
        "n_distinct_words < 2 * sqrt(n_words)",
    ),
)


class LabelModel(NamedTuple):
    """The class prior and each rule's accuracy on good and on bad documents, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """The prior log odds of being good, and the log-likelihood ratios of positive and negative votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, rules: Sequence[Rule]) -> Column:
        """Return the posterior probability that a document is good, given its metric columns."""
        prior, *weights = self.evidence
        terms = [
            f"CASE {rule.vote} WHEN 1 THEN {pos_weight:.17e} WHEN -1 THEN {neg_weight:.17e} ELSE 0 END"
            for rule, pos_weight, neg_weight in zip(rules, *weights)
        ]
        return 1 / (1 + F.exp(-prior - F.expr(" + ".join(terms))))


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each document's metrics, ``base_failed``, ``p_good``, failed rules (``objections``) and ``kept`` flag."""
    metrics = materialize(compute_text_metrics(docs), "measures")
    model = estimate_accuracies(metrics, rules)
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule.vote) < 0, rule.name) for rule in rules))
    )
    scored = metrics.withColumns(
        {
            "base_failed": F.expr(BASE_FAILED),
            "p_good": model.posterior(rules),
            "objections": failed_rules,
        }
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute ``TEXT_METRICS`` for each document, splitting words on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_repeat_words`` counts words
    covered by a repeated 5-gram, and ``n_stutters`` counts words equal to the previous word.
    """
    return map_texts(
        docs,
        _compute_batch_metrics,
        ", ".join(f"{name} bigint" for name in TEXT_METRICS),
    )


def estimate_accuracies(
    metrics: DataFrame, rules: Sequence[Rule] = RULES
) -> LabelModel:
    """Fit the label model to the votes on all documents."""
    votes = [
        F.expr(rule.vote).alias(f"vote_{index}") for index, rule in enumerate(rules)
    ]
    pattern_counts = np.array(
        sorted(metrics.groupBy(*votes).count().collect()), float
    ).reshape(-1, len(rules) + 1)
    return fit_label_model(pattern_counts[:, :-1], pattern_counts[:, -1])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Run expectation-maximisation over vote patterns, initially labelling those with any negative vote as bad.

    Each rule's accuracy is smoothed with pseudocounts and clamped to be no worse than chance.
    This prevents label switching and keeps a clean corpus from being split into two classes.
    """
    pos_votes = (votes > 0).astype(float)
    neg_votes = (votes < 0).astype(float)
    p_good = 1.0 - neg_votes.any(axis=1)
    for _ in range(max_steps):
        good_counts = counts * p_good
        bad_counts = counts * (1 - p_good)
        sensitivity = (good_counts @ pos_votes + 4) / (
            good_counts @ (pos_votes + neg_votes) + 4.2
        )
        specificity = (bad_counts @ neg_votes + 1) / (
            bad_counts @ (pos_votes + neg_votes) + 3
        )
        model = LabelModel(
            (good_counts.sum() + 2) / (counts.sum() + 3),
            sensitivity,
            np.maximum(specificity, 1 - sensitivity),
        )
        prior, pos_weights, neg_weights = model.evidence
        prev_p_good = p_good
        p_good = sigmoid(prior + pos_votes @ pos_weights + neg_votes @ neg_weights)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model


def _compute_batch_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    def count_per_doc(doc_indices: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, minlength=len(texts))

    words, word_doc_indices = _filter_non_blank(pc.ascii_split_whitespace(texts))
    lines, line_doc_indices = _filter_non_blank(pc.split_pattern(texts, "\n"))
    word_ids = _factorize_rows(word_doc_indices, words.indices)
    line_ids = _factorize_rows(line_doc_indices, lines.indices)
    has_letter = pc.match_substring_regex(words.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )

    data, offsets = to_bytes_and_offsets(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    return {
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _COUNTED_BYTES.items()
        },
        "n_words": count_per_doc(word_doc_indices),
        "n_distinct_words": count_per_doc(
            word_doc_indices[_is_first_occurrence(word_ids)]
        ),
        "n_repeat_words": count_per_doc(
            word_doc_indices[_in_repeated_window(word_ids)]
        ),
        "n_stutters": count_per_doc(
            word_doc_indices[1:][word_ids[1:] == word_ids[:-1]]
        ),
        "n_letterless_words": count_per_doc(
            word_doc_indices[~has_letter[words.indices.to_numpy()]]
        ),
        "n_lines": count_per_doc(line_doc_indices),
        "n_dup_lines": count_per_doc(line_doc_indices[~_is_first_occurrence(line_ids)]),
    }


def _filter_non_blank(
    token_lists: pa.ListArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded non-blank tokens and the document index of each."""
    tokens = token_lists.flatten()
    is_non_blank = pc.and_not(pc.not_equal(tokens, ""), pc.ascii_is_space(tokens))
    return (
        tokens.filter(is_non_blank).dictionary_encode(),
        token_lists.value_parent_indices().filter(is_non_blank).to_numpy(),
    )


def _factorize_rows(*columns: np.ndarray | pa.Array) -> np.ndarray:
    """Assign an id to each distinct row of the integer columns, in order of first appearance."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    return (
        from_bytes_and_offsets(rows, np.arange(len(rows) + 1) * 4 * len(columns))
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram.

    Documents never share word ids, so an n-gram that crosses a document boundary is never repeated.
    """
    num_ngrams = max(len(word_ids) - WINDOW_WORDS + 1, 0)
    ngram_ids = _factorize_rows(
        *(word_ids[offset : offset + num_ngrams] for offset in range(WINDOW_WORDS))
    )
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[offset : offset + num_ngrams] |= is_repeated
    return is_covered
