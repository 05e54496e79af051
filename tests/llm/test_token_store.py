import random
import sys
from collections import Counter
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quotelake.llm import queries
from quotelake.llm.batches import CachedWordTokenizer
from quotelake.llm.token_store import TextEncoder, read_token_store, write_token_store
from quotelake.llm.varbyte import pack, unpack
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import values


@pytest.fixture(scope="module")
def vocabulary():
    return queries.get_tokenizer_path(queries.BYTE_TOKENIZER)


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_varbyte_stores_lengths_in_control_bytes_and_values_in_data_bytes():
    assert pack(np.array([1, 256, 65536, 2**24, 255])) == (
        bytes([0b11100100, 0]),
        b"\1\0\1\0\0\1\0\0\0\1\xff",
    )
    with pytest.raises(ValueError):
        unpack(b"\1", b"\7", 1)


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1001])
def test_pack_unpack_round_trip(count):
    rng = np.random.default_rng(count)
    numbers = rng.integers(2**32, size=count) >> rng.integers(33, size=count)
    assert unpack(*pack(numbers), count).tolist() == numbers.tolist()


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    whitespace_chars = [
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    ]
    parts = [
        *whitespace_chars,
        *" " * 30,
        *"aé1!.,\n\n'᠎​﻿한",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)),
    ]
    texts += [f"a{char}b {char}s\n{char}the" for char in map(chr, range(0x600))]
    tokenizer_path = queries.get_tokenizer_path(name)
    assert TextEncoder(Path(tokenizer_path).read_bytes()).encode(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(tokenizer_path, texts)


@pytest.mark.parametrize("max_bytes, calls", [(10**6, 5), (0, 8)])
def test_cache_eviction_does_not_change_token_ids(max_bytes, calls):
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words)
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    tokenizer = CachedWordTokenizer(
        encode_as_bytes, np.outer(np.arange(256) != 32, np.arange(256) == 32), max_bytes
    )
    for texts in (["a b b", "", " b  c"], ["a d b", " e"], [""], [" b"]):
        assert tokenizer.encode(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]
    assert len(cache_misses) == calls


def test_edge_cases_round_trip_in_doc_id_order(spark, tmp_path, vocabulary):
    write_token_store(
        make_edge_case_documents(spark),
        str(tmp_path),
        vocabulary,
        end_id=70_000,
        files=5,
    )
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    expected = Counter(
        (doc_id, *tokens, 70_000)
        for doc_id, tokens in zip(doc_ids, reference_token_ids(vocabulary, texts))
    )
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]

    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    written_offsets = [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ]
    assert len(files) == 5 and written_offsets == [row.start for row in stored_rows]
    token_counts = Counter(token for row in stored_rows for token in row.ids)
    tokens_by_rank = (
        pq.read_table(tmp_path / "ranks").sort_by("rank")["token_id"].to_pylist()
    )
    assert tokens_by_rank == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


@pytest.mark.parametrize("texts, expected", [([], []), ([None], [(0, 0, 1, [0])])])
def test_handles_empty_input_and_null_text(
    spark, tmp_path, vocabulary, texts, expected
):
    write_token_store(make_documents(spark, texts), str(tmp_path), vocabulary, end_id=0)
    assert values(read_token_store(spark, str(tmp_path))) == expected


def test_query_matches_reference_tokenizer(spark, data_root, vocabulary):
    docs = pq.read_table(f"{data_root}/sf0.01/documents.parquet").sort_by("doc_id")
    token_ids = [
        np.array([*tokens, 0], "<u4")
        for tokens in reference_token_ids(vocabulary, docs["text"].to_pylist())
    ]
    expected = zip(
        docs["doc_id"].to_pylist(),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(crc32, token_ids),
    )
    assert values(queries.stored_token_ids(spark, f"{data_root}/sf0.01")) == list(
        expected
    )
