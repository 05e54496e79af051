import random
import re
from collections import Counter

import numpy as np
import pytest

from quotelake.llm import queries
from quotelake.llm.corpus import WORD_PATTERN, read_table
from quotelake.llm.quality_rules import (
    fit_label_model,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import values

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(4)
    texts = [
        "".join(
            rng.choices(["a ", "a ", "b\n", " \n", "é|", "\r"], k=rng.randrange(40))
        )
        for _ in range(600)
    ]
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]
    assert (
        values(compute_text_metrics(make_documents(spark, texts)), *BASE_COLUMNS)
        == expected
    )


def test_computes_metrics_and_quality_flags_for_edge_cases(spark):
    result_df = apply_quality_rules(make_edge_case_documents(spark))
    assert values(result_df, *BASE_COLUMNS) == sort_rows(
        (row[0], *reference_metrics(row[1] or "")) for row in make_edge_case_rows()
    )
    assert set(values(result_df.where("n_words < 10"), "base_failed", "kept")) == {
        (True, False)
    }
    assert set(values(result_df.where("n_words > 100"), "kept")) == {True}


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert values(apply_quality_rules(make_documents(spark, texts)), "kept") == [
        False
    ] * len(texts)


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(5)
    accuracy_on_good = np.array([0.98, 0.9, 0.8, 0.6, 0.95])
    accuracy_on_bad = np.array([0.6, 0.9, 0.7, 0.55, 0.85])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert [
        model.good_share,
        *model.accuracy_on_good,
        *model.accuracy_on_bad,
    ] == pytest.approx([0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.025)


def test_keeps_documents_that_fail_one_unreliable_rule(spark):
    clean_texts = [generate_text(seed) for seed in range(200)]
    repeated_line_texts = [
        generate_text(seed, 300) + "\nla" * 14 for seed in range(200, 215)
    ]
    # These texts are intentionally corrupted.
    corrupted_texts = [
        generate_text(seed).replace(" ", " | " if seed % 2 else "### ")
        for seed in range(300, 340)
    ]
    result_df = apply_quality_rules(
        make_documents(spark, [*clean_texts, *repeated_line_texts, *corrupted_texts])
    )
    assert values(result_df.where("kept"), "doc_id") == list(range(215))
    assert ["repeated_lines"] in values(result_df.where("kept"), "objections")


def test_query_agrees_with_unseen_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    result_df = queries.quality_rule_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    retention_rates = (
        result_df.where("n_words >= 10").toPandas().groupby("quality").kept.mean()
    )
    assert retention_rates[0] < 0.01 and retention_rates[1] > 0.99
