"""SentencePiece encoding and decoding of a corpus, in one pass and without a shuffle.

The ``sentencepiece`` library is only used to load the model and normalize text. Segmentation uses the
streaming search in ``viterbi_pieces``, which produces the same ids. All Viterbi paths converge between
two bytes that are never adjacent within a piece, such as at the start of a word. Each worker caches
the ids of the spans between these boundaries. Models with user-defined symbols are not supported.

Edge cases: null or empty text encodes to no ids, and a null or empty id list decodes to empty text.
Long texts are encoded in full, even without spaces. An out-of-vocabulary character falls back to its
bytes, or to the unknown id if the model has no byte pieces. A null or unknown id decodes as the
unknown piece, and invalid UTF-8 bytes as U+FFFD. Rows are processed independently, so document ids
may be null or duplicated, and other columns are ignored. Empty input gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from quotelake.llm.batches import (
    CachedWordTokenizer,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    map_texts,
    broadcast_model,
)
from quotelake.llm.viterbi_pieces import Segmenter

# The vocabulary's space marker. It is also treated as a space when it appears in input text.
_SPACE_MARK = "▁"

# Encoding uses about twenty times the text's size in memory.
_SLICE_BYTES = 4 << 20
_DECODE_BATCH_ROWS = 256


class SentencePieceCodec:
    """Encodes batches of texts to token ids and decodes them, using one serialized model."""

    def __init__(self, model_bytes: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_bytes)
        self._adds_space = model.normalize("a").startswith(_SPACE_MARK)
        self._byte_ids: dict[int, int] = {}
        pieces, surfaces = {}, []
        for piece_id in range(len(model)):
            text = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if model.is_byte(piece_id):
                self._byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(text[1:-1], 16)]))
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                pieces[piece_id] = (text, model.get_score(piece_id))
                surfaces.append(text.encode())
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._segmenter = Segmenter(
            pieces,
            scores_are_ranks=all(score.is_integer() for _, score in pieces.values()),
        )
        alphabet = "".join(text for text, _ in pieces.values() if len(text) == 1)
        self._foreign = re.compile(f"([^{re.escape(alphabet)}]+)")

        # Without byte fallback, a run of out-of-vocabulary characters maps to one id and must not be split.
        can_split = np.zeros((256, 256), bool)
        can_split[
            :, [*range(0x80), *range(0xC0, 0x100)] if self._byte_ids else ord(" ")
        ] = True
        for prev_byte, next_byte in {
            pair for text, _ in pieces.values() for pair in pairwise(text.encode())
        }:
            can_split[prev_byte, next_byte] = False
        self._memo = CachedWordTokenizer(self._encode_words, can_split)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = (
            self._model.normalize(text.as_py()).replace(_SPACE_MARK, " ").encode()
            for text in texts
        )
        return self._memo.encode(pa.array(normalized, pa.large_binary()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        chunks = [
            self._decode(ids[start : start + _DECODE_BATCH_ROWS])
            for start in range(0, len(ids), _DECODE_BATCH_ROWS)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            for index, span in enumerate(self._foreign.split(word)):
                if index % 2:
                    ids += (
                        map(self._byte_ids.get, span.encode())
                        if self._byte_ids
                        else [self._model.unk_id()]
                    )
                else:
                    for committed_ids in self._segmenter.commits(span):
                        ids += committed_ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unk_id(),
        )
        data, piece_offsets = to_bytes_and_offsets(self._surfaces.take(flat_ids))
        row_offsets = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        dummy_prefix = b" " * self._adds_space
        raw_texts = from_bytes_and_offsets(data, piece_offsets[row_offsets]).to_pylist()
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in raw_texts
            ],
            pa.string(),
        )


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is whether decoding restores the text. It is false only where the model is lossy,
    for example due to normalization.
    """
    get_codec = broadcast_model(
        docs.sparkSession, Path(model_file).read_bytes(), SentencePieceCodec
    )

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = get_codec().encode(texts)
        return {
            "ids": ids,
            "n_tokens": ids.value_lengths(),
            "round_trip": pc.equal(get_codec().decode(ids), texts),
        }

    return map_texts(
        docs, encode, "ids array<int>, n_tokens int, round_trip boolean", _SLICE_BYTES
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``."""
    get_codec = broadcast_model(
        encoded_df.sparkSession, Path(model_file).read_bytes(), SentencePieceCodec
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    typed_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return typed_df.mapInArrow(decode, "doc_id bigint, text string")
