"""Query entry points ``(spark, data_dir)`` for the text operators, and their production settings."""

from __future__ import annotations

import os
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.corpus import read_table
from quotelake.llm.exact_dedup import find_exact_duplicates
from quotelake.llm.mixing import MixtureConfig, sample_mixture, word_count
from quotelake.llm.pieces import encode_pieces
from quotelake.llm.quality_classifier import train_quality_network
from quotelake.llm.quality_rules import apply_quality_rules
from quotelake.llm.sharding import shard_documents
from quotelake.llm.simhash import find_near_duplicates
from quotelake.llm.token_store import read_token_store, write_token_store
from quotelake.llm.toxicity import train_toxicity_model
from quotelake.storage.scratch import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 0

QUALITY_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
SCORE_THRESHOLD = 0.5

DEDUP_KEEP_POLICY = "largest"
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
NUM_SHARDS = 40

MIXTURE = MixtureConfig(
    domains={
        "web": tuple(f"src{index}" for index in range(12)),
        "news": tuple(f"src{index}" for index in range(12, 17)),
        "books": tuple(f"src{index}" for index in range(17, 20)),
    },
    domain_weights={"web": 50, "news": 25, "books": 20, "other": 5},
    language_weights={"en": 50, "de": 18, "fr": 18, "es": 14},
    source_weights={"src0": 3},
    budget_share=0.8,
    max_epochs=2,
    seed=7,
)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def quality_score(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Train the quality classifier on the labelled ``docs`` that are not held out, and return its score column."""
    return train_quality_network(
        docs, _read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    ).score()


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read it back with CRC32 checksums of the token ids."""
    path = new_scratch_path(spark, "token-store")
    docs = read_table(spark, data_dir, "documents")
    write_token_store(
        docs, path, get_tokenizer_path(BYTE_TOKENIZER), end_id=END_OF_DOCUMENT_ID
    )
    return read_token_store(spark, path, "ids_crc32 bigint", crc32)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    docs = read_table(spark, data_dir, "documents")
    return _score_documents(
        docs, quality_score(spark, docs, data_dir), QUALITY_HELD_OUT
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics and whether it passes the quality rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *metric_columns, "base_failed", "kept", "p_good", "objections"
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data mixture manifest, with one row per sampled document and epoch."""
    word_counts = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", word_count().alias("n_tokens")
    )
    return sample_mixture(
        materialize(word_counts, "word-counts"), MIXTURE, F.col("n_tokens")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep=DEDUP_KEEP_POLICY
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    clustered = find_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    )
    return _score_documents(docs, model.score(), TOXICITY_HELD_OUT)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size. Shards cannot be added incrementally."""
    assignments = shard_documents(
        read_table(spark, data_dir, "documents"), shards=NUM_SHARDS
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, held_out_expr: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .selectExpr("doc_id", f"{label_column} AS label")
        .filter(f"NOT ({held_out_expr})")
    )


def _score_documents(docs: DataFrame, score: Column, held_out_expr: str) -> DataFrame:
    scored = docs.select(
        "doc_id", F.expr(f"({held_out_expr}) IS TRUE AS held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
