"""Shared training utilities for the text classifiers: bounded sampling and an optimizer."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.llm.batches import valid_utf8_text
from quotelake.operators.skew import skew_join
from quotelake.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

Weights = dict[str, np.ndarray]


class LabelledSample(NamedTuple):
    """Untruncated texts and their binary (0 or 1) labels."""

    texts: pa.Array
    labels: np.ndarray

    @property
    def log_odds(self) -> float:
        """Log-odds of label 1, smoothed to be finite for any sample and 0 for an empty one."""
        return float(np.log((self.labels.sum() + 1) / ((1 - self.labels).sum() + 1)))

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> LabelledSample:
    """Collect a seeded sample of labelled documents, capped at ``max_rows`` rows and ``max_bytes`` of text.

    ``labels`` has columns ``doc_id`` and ``label``. Rows with a null in either are ignored, and an id with
    several labels takes the maximum. Texts are deduplicated per label. The sample does not depend
    on how the inputs are partitioned. Sampling is done on ids, so texts are read only once.
    """
    doc_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named_columns(label="max(int(boolean(label)))"))
    )
    with scratch_scope(docs.sparkSession):
        labelled_ids = skew_join(
            docs.select("doc_id"), doc_labels, ["doc_id"]
        ).distinct()
        candidates, metrics = materialize_with_metrics(
            labelled_ids, "labelled", count="count(*)"
        )
        # Take the k rows with the lowest hashes. Pre-filter so that each task does not emit its own bottom k.
        hashed_ids = candidates.selectExpr("*", f"xxhash64(doc_id, {seed}) AS draw")
        hashed_ids = hashed_ids.filter(
            F.col("draw") / 2.0**64 + 0.5
            <= (2 * max_rows + 100) / max(metrics["count"], 1)
        )
        sampled_docs = docs.select("doc_id", "text").join(
            F.broadcast(hashed_ids.orderBy("draw").limit(max_rows)), "doc_id"
        )
        texts = materialize(
            sampled_docs.groupBy(valid_utf8_text().alias("text"), "label").agg(
                *named_columns(draw="min(draw)")
            ),
            "sample",
        )

        selected_draws = []
        sizes = texts.groupBy("draw").agg(F.count("*"), F.sum(F.octet_length("text")))
        for draw, num_rows, num_bytes in sorted(sizes.collect()):
            if num_rows <= max_rows and num_bytes <= max_bytes:
                selected_draws.append(draw)
                max_rows, max_bytes = max_rows - num_rows, max_bytes - num_bytes
        selected_draws_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_draws, pa.int64())})
        )
        sample = texts.join(F.broadcast(selected_draws_df), "draw").toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    return LabelledSample(
        sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.float32)
    )


def optimize_with_adam(
    weights: Weights,
    compute_gradients: Callable[[], Weights],
    steps: int,
    rate: float,
    decay: dict[str, float] | None = None,
) -> None:
    """Update ``weights`` in place using Adam with decoupled weight ``decay``, annealing ``rate`` linearly to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        step_size = rate * (1 - (step - 1) / steps)
        for name, gradient in compute_gradients().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            direction = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= step_size * (
                direction + (decay or {}).get(name, 0.0) * weights[name]
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
