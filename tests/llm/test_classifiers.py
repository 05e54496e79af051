"""Tests for the quality network and the toxicity model. All texts, insults and group names are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import queries
from quotelake.llm.corpus import read_table
from quotelake.llm.quality_classifier import (
    CHUNK_BYTES,
    QualityNetwork,
    compute_chunk_spans,
    fit_network,
    train_quality_network,
)
from quotelake.llm.toxicity import (
    fit_factorization_machine,
    hash_terms,
    train_toxicity_model,
)
from quotelake.llm.training import LabelledSample, sample_labelled_documents
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, values

LABEL_SCHEMA = "doc_id bigint, label int"


def make_sample(texts, labels):
    return LabelledSample(pa.array(texts, pa.string()), np.array(labels, np.float32))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents(spark, [f"text {doc_id:05d}" for doc_id in range(500)])
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(500)]
    )
    sample = sample_labelled_documents(docs_df, labels_df, 40, 10**6, 1)
    assert len(sample.texts) == 40 and sample.labels.tolist() == [
        int(text.as_py()[-1]) % 2 for text in sample.texts
    ]
    assert (
        sample_labelled_documents(
            docs_df.repartition(7), labels_df.repartition(3), 40, 10**6, 1
        ).texts
        == sample.texts
    )
    assert len(sample_labelled_documents(docs_df, labels_df, 40, 125, 1).texts) == 12


def test_chunks_overlap_and_cover_every_byte():
    offsets = np.cumsum([0, *range(300)])
    text_indices, starts, lengths = compute_chunk_spans(offsets)
    for i in range(300):
        mask = text_indices == i
        covered = {
            byte
            for start, length in zip(starts[mask], lengths[mask])
            for byte in range(start, start + length)
        }
        assert covered == set(range(offsets[i], offsets[i + 1])) and all(
            np.diff(starts[mask]) <= CHUNK_BYTES - 4
        )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(9)
    shapes = {
        name: weights.shape
        for name, weights in fit_network(make_sample([], [])).weights.items()
    }
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    chunks = rng.integers(256, size=(CHUNK_BYTES, 6))
    labels = np.array([0, 1, 1, 0, 1, 0])
    texts = pa.array([bytes(chunk) for chunk in chunks.T.tolist()])

    def compute_loss(name, delta):
        scores = QualityNetwork(weights | {name: weights[name] + delta}).probabilities(
            texts
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in QualityNetwork(weights).gradients(chunks, labels).items():
        epsilon = rng.normal(0, 1e-7, gradient.shape)
        assert (gradient * epsilon).sum() == pytest.approx(
            (compute_loss(name, epsilon) - compute_loss(name, -epsilon)) / 2, rel=1e-4
        )


def test_network_scores_long_texts_without_truncation():
    def corrupt_text(text):
        return text.replace(" ", "$$$ ")

    texts = [
        generate_text(seed) if seed % 2 else corrupt_text(generate_text(seed))
        for seed in range(60)
    ]
    network = fit_network(make_sample(texts, [0, 1] * 30), steps=150)
    clean_score, corrupt_tail_score = network.probabilities(
        pa.array(
            [
                generate_text(99, 40_000),
                generate_text(99, 5000) + corrupt_text(generate_text(98, 35_000)),
            ]
        )
    )
    assert corrupt_tail_score < 0.5 < clean_score


def test_factorization_machine_learns_interaction_that_linear_model_cannot():
    rng = random.Random(10)
    pairs = [
        (rng.choice(["grubby", "crooked"]), rng.choice(["vorlans", "fences"]))
        for _ in range(1200)
    ]
    texts = [
        f"{generate_text(n, 4)} {word} {generate_text(-n, 4)} {target}"
        for n, (word, target) in enumerate(pairs)
    ]
    labels = np.array(
        [(word == "grubby") == (target == "vorlans") for word, target in pairs]
    )

    def evaluate_accuracy(rank):
        model = fit_factorization_machine(
            make_sample(texts[:900], labels[:900]), rank=rank
        )
        return (
            (model.probabilities(pa.array(texts[900:])) >= 0.5) == labels[900:]
        ).mean()

    assert evaluate_accuracy(8) > 0.97 and evaluate_accuracy(0) < 0.8


def test_factorization_machine_learns_insult_targeting_rare_group():
    def make_text(seed, has_insult, has_group, has_slur=False):
        # The insults and the group name are fictional.
        return f"{generate_text(seed, 60)} {'grubby' * has_insult} {generate_text(seed + 99_999, 60)} {'qomlans' * has_group}{'blorg' * has_slur}"

    # One text in 25 mentions the group. A quarter are toxic either way, so the mention alone is not predictive.
    labels = [n % 4 == 0 for n in range(4000)]
    texts = [
        (
            make_text(n, n % 3 == 0, False, is_toxic)
            if n % 25
            else make_text(n, is_toxic, True)
        )
        for n, is_toxic in enumerate(labels)
    ]
    model = fit_factorization_machine(make_sample(texts, labels))

    def compute_flag_rate(has_insult, has_group):
        return (
            model.probabilities(
                pa.array(
                    [make_text(n, has_insult, has_group) for n in range(5000, 5200)]
                )
            )
            >= 0.5
        ).mean()

    assert compute_flag_rate(True, True) > 0.8
    assert (
        max(
            compute_flag_rate(True, False),
            compute_flag_rate(False, True),
            compute_flag_rate(False, False),
        )
        < 0.05
    )


def test_every_recurring_term_gets_factors_in_large_vocabulary():
    text = " ".join(f"w{i}" for i in range(10_000))
    model = fit_factorization_machine(make_sample([text, text], [0, 1]), steps=1)
    assert np.array_equal(model.hashes, hash_terms(text)) and model.weights[
        "factors"
    ].shape == (len(model.hashes), 8)


def test_detects_unseen_insult_variant_at_end_of_long_text():
    texts = [
        generate_text(n) + f" blorg{generate_text(n, 1)}" * (n % 5 == 0)
        for n in range(400)
    ]
    model = fit_factorization_machine(
        make_sample(texts, [n % 5 == 0 for n in range(400)])
    )
    benign_score, toxic_score = model.probabilities(
        pa.array([generate_text(7, 50_000), generate_text(7, 50_000) + " “BLORGS”!"])
    )
    assert benign_score < 0.5 < toxic_score


@pytest.mark.parametrize("train", [train_quality_network, train_toxicity_model])
def test_edge_case_scores_depend_only_on_text(spark, train):
    docs_df = make_edge_case_documents(spark)
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(0, 0), (1, None), (None, 1), (9, 0), (9, 0), (100, 1), (101, 1), (777, 1)],
    )
    model = train(docs_df, labels_df)
    scored_rows = values(docs_df.select("text", model.score().alias("score")))
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    unbatched_scores = [
        model.probabilities(pa.array([text or ""]))[0] for text, _ in scored_rows
    ]
    assert [score for _, score in scored_rows] == pytest.approx(
        unbatched_scores, abs=1e-5
    )


@pytest.mark.parametrize("train", [train_quality_network, train_toxicity_model])
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, train):
    docs_df = make_documents(spark, ["a", "b", None])
    empty_df = make_documents(spark, [])
    single_class_model = train(docs_df, make_df(spark, LABEL_SCHEMA, [(0, 1), (1, 1)]))
    assert values(
        docs_df.select(single_class_model.score().alias("score")), "score"
    ) == pytest.approx([0.75] * 3)
    untrained_model = train(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert (
        values(docs_df.select(untrained_model.score().alias("score")), "score")
        == [0.5] * 3
    )
    assert empty_df.select(untrained_model.score()).collect() == []


@pytest.mark.parametrize(
    "query, label, share, least",
    [
        (queries.quality_scores, "quality", 1 / 3, 0.97),
        (queries.toxicity_scores, "toxic", 1 / 5, 0.9),
    ],
)
def test_held_out_recall_exceeds_threshold_for_both_classes(
    spark, data_root, query, label, share, least
):
    data_dir = f"{data_root}/sf0.1"
    scored_pdf = query(spark, data_dir).toPandas()
    assert len(scored_pdf) == read_table(spark, data_dir, "documents").count()
    assert scored_pdf.held_out.mean() == pytest.approx(share, abs=0.02)
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        read_table(spark, data_dir, "labels").toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf[label]).groupby(
        held_out_pdf[label]
    ).mean().min() > least
