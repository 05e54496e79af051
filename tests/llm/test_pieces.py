import random
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from quotelake.llm import queries
from quotelake.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces
from quotelake.llm.viterbi_pieces import Segmenter
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import make_df, values


@pytest.fixture(scope="module")
def model_file():
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def test_codec_matches_sentencepiece_on_random_texts(model_file, library):
    rng = random.Random(2)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(9))) for _ in range(4000)]
    texts += [
        "".join(rng.choices("aaa-=*. \n①", k=rng.randrange(80))) for _ in range(2000)
    ]
    texts += [*pieces, *(char * count + "x" for char in " a-=." for count in range(70))]
    assert SentencePieceCodec(Path(model_file).read_bytes()).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_unigram_segmentation_is_optimal():
    rng = random.Random(3)
    pieces = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(14)),
        }
    )
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    segmenter = Segmenter(dict(enumerate(scores.items())), scores_are_ranks=False)
    for _ in range(200):
        text, best_scores = "".join(rng.choices("ab", k=rng.randrange(60))), [0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[end - len(piece)] + scores[piece]
                    for piece in pieces
                    if text[:end].endswith(piece)
                )
            )
        segmentation = [
            pieces[piece_id] for piece_id in chain(*segmenter.commits(text))
        ]
        assert "".join(segmentation) == text and sum(
            map(scores.get, segmentation)
        ) == pytest.approx(best_scores[-1])


def test_segmenter_emits_ids_incrementally():
    segmenter = Segmenter(
        {0: ("a", -2.5), 1: ("b", -2.5), 2: ("ab", -1.5)}, scores_are_ranks=False
    )
    batches = list(segmenter.commits("ab" * 1000))
    assert list(chain(*batches)) == [2] * 1000 and max(map(len, batches)) <= 4


def test_edge_cases_round_trip(spark, model_file, library):
    encoded_df = encode_pieces(make_edge_case_documents(spark), model_file)
    expected = [
        (doc_id, ids := library.encode(text or ""), len(ids), True)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert values(encoded_df) == sort_rows(expected)
    assert values(decode_pieces(encoded_df, model_file)) == sort_rows(
        (row[0], row[1] or "") for row in make_edge_case_rows()
    )


def test_flags_lossy_encoding_and_replaces_invalid_input(spark, model_file, library):
    assert values(
        encode_pieces(make_documents(spark, ["a▁b"]), model_file), "round_trip"
    ) == [False]
    # The 0xFF byte and the token IDs below are intentionally invalid.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(unhex('61FF')) AS text")
    assert values(encode_pieces(invalid_utf8_df, model_file), "ids") == [
        library.encode("a�")
    ]
    rows = [
        (1, None),
        (2, [1, 2]),
        (3, [library.piece_to_id("<0xFF>")]),
        (4, [None, -1, 10**6]),
    ]
    decoded_df = decode_pieces(
        make_df(spark, "doc_id bigint, ids array<int>", rows), model_file
    )
    assert values(decoded_df) == [(1, ""), (2, ""), (3, "�"), (4, "⁇  ⁇  ⁇ ")]


@pytest.mark.parametrize("texts, expected", [([], []), ([None], [(0, "")])])
def test_handles_empty_input_and_null_text(spark, model_file, texts, expected):
    assert (
        values(
            decode_pieces(
                encode_pieces(make_documents(spark, texts), model_file), model_file
            )
        )
        == expected
    )


def test_query_matches_sentencepiece(spark, data_root, library):
    docs = pq.read_table(f"{data_root}/sf0.01/documents.parquet").sort_by("doc_id")
    actual = (
        queries.sentence_pieces(spark, f"{data_root}/sf0.01")
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual["ids"].to_pylist() == library.encode(
        docs["text"].to_pylist()
    ) and all(actual["round_trip"].to_pylist())
