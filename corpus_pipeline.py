"""Pipeline that turns raw documents into the token ids of a training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. See the operator modules for edge case
handling; every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm import queries as production
from quotelake.llm.corpus import read_table
from quotelake.llm.exact_dedup import drop_exact_duplicates
from quotelake.llm.mixing import sample_mixture
from quotelake.llm.pieces import encode_pieces
from quotelake.llm.simhash import drop_near_duplicates
from quotelake.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality classifier score. Null text is scored as empty; without labels, all rows are kept."""
    return docs.filter(
        production.quality_score(spark, docs, sf_dir) >= production.SCORE_THRESHOLD
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep=production.DEDUP_KEEP_POLICY)


def deduplicate_simhash(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster, plus rows with a null id."""
    return drop_near_duplicates(
        docs,
        shingle_words=production.SHINGLE_WORDS,
        max_distance=production.MAX_HAMMING_DISTANCE,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the mixture. A document appears once per epoch that samples it; null names form a leaf group."""
    return sample_mixture(docs, production.MIXTURE, epoch_column=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, with a round-trip check. Null text produces no ids."""
    return encode_pieces(docs, production.get_tokenizer_path(production.PIECE_MODEL))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_simhash),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
