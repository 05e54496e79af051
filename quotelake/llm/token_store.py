"""Compact binary storage for token ids, sorted by document id.

Token ids are replaced by their corpus-wide frequency rank, so that the 256 most frequent take one
byte, and are then encoded with ``varbyte``. A store is a directory with two tables:

- ``ranks``: ``rank``, ``token_id`` and ``occurrences`` for every token in the corpus.
- ``tokens``: per document ``doc_id``, ``start`` (global token offset), ``n_tokens``, and the two byte
  streams ``control`` and ``data``. Files sorted by name hold ascending ranges of ``doc_id``.

Parquet is only the container. It lets Spark commit the files on any file system, even after
executor loss, and lets a reader seek by ``doc_id`` or ``start`` using column statistics.

Edge cases: a null or empty text is stored as just the end token, and long texts are not truncated.
Duplicate rows are kept. Null ids sort first, and rows with equal ids are ordered by their encoded
bytes. Other columns are ignored. Empty input produces an empty store.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from quotelake.llm.batches import (
    CachedWordTokenizer,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    map_texts,
    broadcast_model,
)
from quotelake.llm.corpus import get_shuffle_partitions
from quotelake.llm.splitters import Splitters
from quotelake.llm.varbyte import pack, unpack
from quotelake.storage.scratch import new_scratch_path, scratch_scope

# Larger batches contain more repeated words, which only need to be tokenized once.
_SLICE_BYTES = 12 << 20
_MIN_ID = -(2**63)
_FAST_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

_BREAKS, _STOPS = " \n", ".,"
_NON_ASCII_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x80, 0x3001))))

# Limited to Latin, Greek and Cyrillic letters, which are stable across recent Unicode versions.
_PLAIN_WORD = r"^[ \n]?[^\PL\x{530}-\x{10FFFF}]+[.,]?$"

# A byte-level vocabulary maps visible bytes to themselves and the rest to code points starting at 256.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_CHARACTERS = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that returns identical ids, without adding special tokens.

    Byte-level BPE encodes each word independently, so words are cached and only cache misses reach
    the library, which is several times faster. Other tokenizer types encode whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_caching(json.loads(tokenizer_json))
        self._memo = CachedWordTokenizer(
            self._encode_words,
            _build_word_boundary_table(),
            never_after=_NON_ASCII_WHITESPACE,
        )
        vocabulary = self._tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        # In a byte-level vocabulary, each character of a token represents one byte.
        self._token_bytes = np.zeros(self.id_limit, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word:
            return self._memo.encode(texts)
        return pa.array(
            (self._ids(text.as_py()) for text in texts), pa.list_(pa.int32())
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        fallback_ids = pa.array(
            map(self._ids, words.filter(~is_plain).to_pylist()), pa.list_(pa.int32())
        )
        encoded = pa.concat_arrays(
            [fallback_ids, self._encode_plain(words.filter(is_plain))]
        )
        return encoded.take(is_plain.argsort(kind="stable").argsort())

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the BPE model, since runs of letters need no pre-tokenization."""
        data, offsets = to_bytes_and_offsets(words)
        mapped_text = _BYTE_CHARACTERS.take(data).tobytes().decode("utf-16-le")
        delimiter_offsets = np.flatnonzero(data == ord("\n")) + 1, np.flatnonzero(
            np.isin(data, list(_STOPS.encode()))
        )
        split_points = np.sort(np.concatenate([offsets, *delimiter_offsets])).tolist()
        tokens = map(
            self._tokenizer.model.tokenize,
            [mapped_text[start:end] for start, end in pairwise(split_points)],
        )
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(self._token_bytes[ids].cumsum(), offsets, "right"), ids
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    files: int | None = None,
) -> None:
    """Tokenize each text once, append ``end_id``, and write a store to ``path``, which must not already hold one.

    Only encoded ids are shuffled, never texts. ``files`` defaults to the session's shuffle partition count.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_bytes()
    id_dtype = np.min_scalar_type(
        max(TextEncoder(tokenizer_json).id_limit - 1, end_id)
    ).newbyteorder("<")
    with scratch_scope(spark):
        tokenized = _tokenize(
            docs, broadcast_model(spark, tokenizer_json, TextEncoder), end_id, id_dtype
        )
        tokenized.write.options(**_FAST_COMPRESSION_OPTIONS).parquet(
            scratch_path := new_scratch_path(spark, "token-ids")
        )
        tokenized = spark.read.schema(tokenized.schema).parquet(scratch_path)

        ranks = _rank_tokens_by_frequency(tokenized)
        spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{path}/ranks")
        encoded = _compress_token_ids(tokenized, ranks["token_id"].to_numpy(), id_dtype)
        ordered = _sort_and_assign_offsets(
            encoded,
            tokenized.select("doc_id", "n_tokens"),
            files or get_shuffle_partitions(spark),
        )
        ordered.write.options(**_FAST_COMPRESSION_OPTIONS).parquet(f"{path}/tokens")


def read_token_store(
    spark: SparkSession,
    path: str,
    column_ddl: str = "ids array<int>",
    transform: Callable[[np.ndarray], Any] = np.asarray,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and the decoded ``ids`` for each stored document.

    To return something smaller than the full ids, declare another column with ``column_ddl`` and compute it
    with ``transform``, which receives a document's ids as little-endian unsigned 32-bit integers.
    """
    rank_to_id = (
        spark.read.parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
        .astype("<u4")
    )
    schema = StructType.fromDDL(
        f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}"
    )
    derived_field = to_arrow_schema(schema).field(-1)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            encoded = zip(
                *(batch[name].to_pylist() for name in ("control", "data", "n_tokens"))
            )
            derived = pa.array(
                [transform(rank_to_id.take(unpack(*document))) for document in encoded]
            )
            yield batch.select(schema.names[:-1]).append_column(
                derived_field, derived.cast(derived_field.type)
            )

    return spark.read.parquet(f"{path}/tokens").mapInArrow(decode_batches, schema)


def _supports_word_caching(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and config["model"]["type"] == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in config["model"]["vocab"]) == 256
        and all(
            added_token["content"].isascii()
            and set(added_token["content"]).isdisjoint(_BREAKS + _STOPS)
            and not (added_token["lstrip"] or added_token["rstrip"])
            for added_token in config["added_tokens"]
        )
    )


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that byte-level BPE always splits.

    It splits before a space or newline that follows non-whitespace, and between a letter and a period or comma.
    """
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(_BREAKS.encode())] = True
    is_boundary[[byte for byte in range(0x80) if chr(byte).isspace()]] = False
    is_boundary[np.ix_(list(string.ascii_letters.encode()), list(_STOPS.encode()))] = (
        True
    )
    return is_boundary


def _tokenize(
    docs: DataFrame,
    get_encoder: Callable[[], TextEncoder],
    end_id: int,
    id_dtype: np.dtype,
) -> DataFrame:
    """Tokenize each document into a single binary ``ids`` value, avoiding per-element overhead in the JVM.

    The first row of each batch also holds the batch's token counts in ``occurrences``.
    """

    def tokenize_batch(texts: pa.Array) -> dict[str, Any]:
        ids = get_encoder().encode(texts)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        terminated_ids = np.insert(
            ids.values.to_numpy().astype(id_dtype), offsets[1:], end_id
        )
        offsets += np.arange(len(offsets))
        return {
            "n_tokens": np.diff(offsets),
            "ids": from_bytes_and_offsets(
                terminated_ids, offsets * id_dtype.itemsize
            ).cast(pa.binary()),
            "occurrences": [np.bincount(terminated_ids), *[None] * (len(texts) - 1)],
        }

    return map_texts(
        docs,
        tokenize_batch,
        "n_tokens bigint, ids binary, occurrences array<bigint>",
        _SLICE_BYTES,
    )


def _rank_tokens_by_frequency(tokenized: DataFrame) -> pa.Table:
    """Rank token ids by descending frequency, breaking ties by lowest id. Collects at most one row per id."""
    batch_counts = tokenized.selectExpr(
        "posexplode(occurrences) AS (token_id, occurrences)"
    ).where("occurrences > 0")
    totals = (
        batch_counts.groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    totals = totals.sort_by([("occurrences", "descending"), ("token_id", "ascending")])
    return totals.add_column(0, "rank", pa.array(np.arange(len(totals))))


def _compress_token_ids(
    tokenized: DataFrame, rank_to_id: np.ndarray, id_dtype: np.dtype
) -> DataFrame:
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, "<u4")
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            control, data = zip(
                *(
                    pack(id_to_rank.take(np.frombuffer(ids, id_dtype)))
                    for ids in batch["ids"].to_pylist()
                )
            )
            encoded = batch.select(["doc_id", "n_tokens"]).append_column(
                "control", pa.array(control)
            )
            yield encoded.append_column("data", pa.array(data))

    documents = tokenized.select("doc_id", "n_tokens", "ids")
    return documents.mapInArrow(
        encode_batches, "doc_id bigint, n_tokens bigint, control binary, data binary"
    )


def _sort_and_assign_offsets(
    encoded: DataFrame, doc_lengths: DataFrame, num_files: int
) -> DataFrame:
    """Range-partition and sort by ``doc_id``. ``start`` is the partition's offset plus a running sum within it."""
    unsigned_id = F.coalesce("doc_id", F.lit(_MIN_ID)).bitwiseXOR(_MIN_ID)
    sort_key = F.unhex(F.lpad(F.hex(unsigned_id), 16, "0"))
    splitters = Splitters.sample(doc_lengths, sort_key, num_files)
    partition_id = splitters.slice_of(sort_key).alias("slice")

    totals = doc_lengths.groupBy(partition_id).agg(F.sum("n_tokens").alias("total"))
    partition_offsets = totals.selectExpr(
        "slice", "sum(total) OVER (ORDER BY slice) - total AS slice_start"
    )
    sort_cols = ("doc_id", "control", "data")
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        encoded.select("*", partition_id)
        .join(F.broadcast(partition_offsets), "slice", "left")
        .repartitionById(splitters.slices, "slice")
        .withColumn(
            "start",
            F.col("slice_start")
            + F.sum("n_tokens").over(running_window)
            - F.col("n_tokens"),
        )
        .sortWithinPartitions("slice", *sort_cols)
        .select("doc_id", "start", "n_tokens", "control", "data")
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = 512
) -> Iterator[pa.RecordBatch]:
    """Split into small, non-empty batches, since decoded ids use several times more memory than encoded ones."""
    return (
        batch.slice(offset, max_rows)
        for batch in batches
        for offset in range(0, len(batch), max_rows)
    )
