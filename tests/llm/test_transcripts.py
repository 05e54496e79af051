"""Tests for chat transcript formatting. All conversations are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from quotelake.llm.speaker_model import (
    START_STATE,
    NUM_STATES,
    viterbi_decode,
    estimate_model,
    train_speaker_model,
)
from quotelake.llm.transcripts import format_transcripts
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import make_df, values

FRAGMENT_SCHEMA = "conv_id bigint, seq bigint, text string"
LABELLED_FRAGMENT_SCHEMA = f"{FRAGMENT_SCHEMA}, role string, content string"


@pytest.fixture(scope="module")
def untrained():
    return estimate_model(np.empty((0, 4), np.int64))


def make_conversations(conv_ids, num_turns):
    """Yield short questions and long answers separated by blank lines. About a third have no role marker."""
    rng = random.Random(conv_ids[0])
    for conv_id, seq in product(conv_ids, range(num_turns)):
        lines = [
            generate_text(rng.random(), 50).replace("\n", " ") + "."
            for _ in range(rng.randint(1, 3))
        ]
        lines += ["  User: like this", "And so on."] * (rng.random() < 0.2)
        role, marker, content = (
            ("assistant", "Bot: ", "\n".join(lines))
            if seq % 2
            else ("user", "Q: ", f"Why {seq}?")
        )
        yield conv_id, seq, f"{marker * (rng.random() < 0.67)}{content}\n", role, content


def test_viterbi_finds_highest_scoring_path():
    transition_scores = np.random.default_rng(11).normal(
        size=(3, NUM_STATES, NUM_STATES)
    )
    paths = [(START_STATE, *path) for path in product(range(NUM_STATES), repeat=3)]

    def score_path(path):
        return sum(
            scores[prev_state, next_state]
            for scores, prev_state, next_state in zip(transition_scores, path, path[1:])
        )

    assert tuple(viterbi_decode(transition_scores)) == max(paths, key=score_path)
    assert tuple(viterbi_decode(transition_scores, leave=4)) == max(
        (path for path in paths if path[-1] == 4), key=score_path
    )


def test_normalizes_mixed_marker_styles_to_canonical_turns(spark, untrained):
    text = "\n[system] Be brief.\r\n### Human:\nHi\n\nthere\n\n**AI:** Hello <|im_end|>\nNote: none\n<|tool|>\n  42\n"
    turns_df = format_transcripts(
        make_df(spark, FRAGMENT_SCHEMA, [(1, 0, text)]), untrained
    )
    assert values(turns_df, "turn", "rendered", "in_loss") == [
        (0, "<|im_start|>system\nBe brief.<|im_end|>\n", False),
        (1, "<|im_start|>user\nHi\n\nthere<|im_end|>\n", False),
        (2, "<|im_start|>assistant\nHello <im_end>\nNote: none<|im_end|>\n", True),
        (3, "<|im_start|>tool\n  42<|im_end|>\n", False),
    ]


def test_trained_model_recovers_unmarked_turns_and_ignores_quoted_markers(spark):
    model = train_speaker_model(
        make_df(spark, LABELLED_FRAGMENT_SCHEMA, make_conversations(range(100), 6))
    )
    held_out_df = make_df(
        spark, LABELLED_FRAGMENT_SCHEMA, make_conversations(range(100, 150), 6)
    )
    actual = values(
        format_transcripts(held_out_df, model), "conv_id", "turn", "role", "content"
    )
    assert (
        len(set(actual) & set(values(held_out_df, "conv_id", "seq", "role", "content")))
        >= 0.97 * 300
    )


def test_multi_block_parsing_matches_single_block(spark, untrained):
    lines = [""] * 7 + [
        line for turn in make_conversations([1], 50) for line in turn[2].split("\n")
    ]
    rows = [
        (conv_id, seq - 20, line)
        for conv_id in (None, 1)
        for seq, line in enumerate(lines)
    ]
    expected = values(
        format_transcripts(
            make_df(
                spark,
                FRAGMENT_SCHEMA,
                [(conv_id, 0, "\n".join(lines)) for conv_id in (None, 1)],
            ),
            untrained,
        )
    )
    assert (
        len(expected) > 30
        and values(
            format_transcripts(make_df(spark, FRAGMENT_SCHEMA, rows), untrained, 3)
        )
        == expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    long_text = "word " * 50_000 + "end"
    rows = [
        (1, None, "User: hi", "user", None),
        (1, 1, "AI: b", "assistant", None),
        (1, 1, "AI: b", "assistant", None),
        (1, 1, "AI: a", None, None),
        (1, 2, None, "user", None),
        (2, 0, " \n", "user", None),
        (None, 0, f"User: {long_text}", "narrator", None),
    ]
    fragments_df = with_clashing_columns(make_df(spark, LABELLED_FRAGMENT_SCHEMA, rows))
    turns = values(
        format_transcripts(fragments_df, train_speaker_model(fragments_df)),
        "conv_id",
        "turn",
        "role",
        "content",
    )
    assert turns == [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "a"),
        (1, 2, "assistant", "b"),
        (None, 0, "user", long_text),
    ]
    assert format_transcripts(
        fragments_df.limit(0), train_speaker_model(fragments_df.limit(0))
    ).isEmpty()
