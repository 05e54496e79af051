"""Helpers for running NumPy and Arrow code over whole texts in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.llm.corpus import text_or_empty

T = TypeVar("T")

SLICE_BYTES = 2 << 20

# Chunk size that keeps the working set within the CPU cache.
_CACHED_BYTES = 1 << 15


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    columns_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to the texts and return ``doc_id`` plus the ``columns_ddl`` columns for each document.

    Each call to ``compute`` receives whole texts totalling about ``slice_bytes``. Null texts are
    passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    schema = StructType.fromDDL(f"doc_id bigint, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slice_by_bytes(batch["text"], slice_bytes):
                output_columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    **compute(batch["text"][row_slice]),
                }
                yield pa.RecordBatch.from_pydict(output_columns, arrow_schema)

    return docs.select(
        F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    ).mapInArrow(process_batches, schema)


def score_text_column(score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return a column expression that scores each row's ``text``, so filtering on the score needs no join."""

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for row_slice in _slice_by_bytes(texts, SLICE_BYTES):
            scores[row_slice] = score_fn(texts[row_slice])
        return pa.array(scores)

    return F.arrow_udf(score_batch, "double")(valid_utf8_text())


def valid_utf8_text() -> Column:
    """Return ``text`` as non-null, valid UTF-8 so that Python can always decode it."""
    return F.make_valid_utf8(text_or_empty())


def broadcast_model(
    spark: SparkSession, model_bytes: bytes, load_model: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a serialized model and return a getter that loads it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"content": model_bytes})

    def get_model() -> T:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = load_model(cache["content"])
        return cache["model"]

    return get_model


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array backed by ``data``. Inverse of ``to_bytes_and_offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )


class CachedWordTokenizer:
    """Tokenizes texts word by word, calling ``encode`` only on cache misses.

    Texts are split between two bytes wherever ``can_split[prev_byte, next_byte]`` indicates that the
    tokenizer treats both sides independently, except after a non-ASCII character in ``never_after``.
    The result therefore matches tokenizing the whole text. When the cached words and ids exceed
    ``max_bytes``, the most recently added half is evicted, since it holds the rarer words.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        can_split: np.ndarray,
        max_bytes: int = 64 << 20,
        never_after: str = "",
    ):
        self._encode = encode
        self._may_cut = can_split
        self._max_bytes = max_bytes
        self._never_after = never_after
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = from_bytes_and_offsets(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
            ids.view(np.int32),
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(1, len(data), _CACHED_BYTES):
            chunk = data[start - 1 : start + _CACHED_BYTES].astype(np.uint16)
            is_boundary[start : start + len(chunk) - 1] = self._may_cut.take(
                chunk[:-1] << 8 | chunk[1:]
            )
        after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        for character in self._never_after:
            positions = after_non_ascii
            for lookback, byte in enumerate(reversed(character.encode()), 1):
                positions = positions[data[positions - lookback] == byte]
            is_boundary[positions] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as one binary value, which Arrow copies faster than a list."""
        # Build the hash table on the batch: it has fewer words than the cache, so it uses less memory.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        id_chunks = [self._ids]
        for start in range(0, len(new_words), 1024):
            ids = self._encode(new_words[start : start + 1024].cast(pa.large_string()))
            id_chunks.append(
                from_bytes_and_offsets(
                    ids.values.to_numpy(), 4 * ids.offsets.to_numpy().astype(np.int64)
                )
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays(id_chunks)
        packed_ids = self._ids.take(cache_indices)
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        return packed_ids


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Split rows into slices of similar byte size, each exceeding ``slice_bytes`` by at most its last text."""
    offsets = to_bytes_and_offsets(texts)[1]
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // slice_bytes + 1, endpoint=False
    )
    boundaries = sorted(
        {*np.searchsorted(offsets, target_offsets).tolist(), len(texts)}
    )
    return [slice(start, stop) for start, stop in pairwise(boundaries)]
