"""Chat formatting: split plain transcripts into turns with Viterbi decoding and apply a chat template.

A transcript arrives as fragments of whole lines: rows of ``conv_id``, an integer ``seq`` and ``text``.
It may be a single fragment, or too large for one task. Long transcripts are split into blocks, each
block is reduced to one transition matrix, and the best path through those matrices gives each block's
entry and exit states. The result is the same as decoding all lines in a single pass.

Edge cases: null and blank texts add no turns, and long texts are not truncated. Fragments with a null
``conv_id`` form one transcript, and a null ``seq`` is treated as 0. Duplicate rows are dropped, and
different texts with the same ``seq`` are ordered by text. The template's control tokens are escaped
inside a turn. Other columns are ignored. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.functions import named_columns
from quotelake.llm.speaker_model import (
    SPEAKER_MARKER_PATTERN,
    OPENING,
    PHASES,
    ROLES,
    START_STATE,
    NUM_STATES,
    SpeakerModel,
    viterbi_decode,
    compose_steps,
    split_lines,
    encode_line_features,
)
from quotelake.operators.skew import skew_join, skew_semi_join
from quotelake.storage.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def format_transcripts(
    fragments: DataFrame, model: SpeakerModel, block_size: int = 128
) -> DataFrame:
    """Return one row per turn: ``conv_id``, zero-based ``turn``, ``role``, ``content``, ``rendered`` and ``in_loss``.

    A conversation's training text is its rendered turns concatenated. Only assistant turns count toward the loss.
    """
    if block_size < 2:
        raise ValueError("a block must span at least two fragments")
    fragments = fragments.where("text IS NOT NULL").select(
        *named_columns(
            conv="struct(conv_id)",
            seq="coalesce(bigint(seq), 0)",
            text="make_valid_utf8(text)",
        )
    )
    fragments = fragments.selectExpr("*", f"seq div {block_size} AS block")
    multi_block_convs = materialize(
        _find_multi_block_conversations(fragments), "long-transcripts"
    )
    turns = _extract_partial_turns(
        _build_blocks(skew_join(fragments, multi_block_convs, ["conv"], "left_anti")),
        model,
    ).drop("block")
    if not multi_block_convs.isEmpty():
        blocks = materialize(
            _build_blocks(skew_semi_join(fragments, multi_block_convs, ["conv"])),
            "transcript-blocks",
        )
        transitions = _compute_block_transitions(
            blocks.select("conv", "block", "symbols"),
            lambda row: model.steps(row["symbols"]),
        )
        partial_turns = _extract_partial_turns(
            blocks.join(
                _decode_block_states(transitions, block_size), ["conv", "block"]
            ),
            model,
        )
        turns = turns.unionByName(
            _merge_partial_turns(materialize(partial_turns, "turn-parts"))
        )

    content = F.ltrim(F.rtrim("content", F.lit(" \t\r\n")), F.lit("\n"))
    escaped = F.regexp_replace("content", r"<\|(im_start|im_end)\|>", "<$1>")
    return turns.select(
        "conv.conv_id", "turn", "role", content.alias("content")
    ).select(
        "*",
        F.concat(
            F.lit(TURN_START), "role", F.lit("\n"), escaped, F.lit(f"{TURN_END}\n")
        ).alias("rendered"),
        (F.col("role") == "assistant").alias("in_loss"),
    )


def _find_multi_block_conversations(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("conv")
        .agg(*named_columns(split="min(block) < max(block)"))
        .where("split")
        .select("conv")
    )


def _build_blocks(fragments: DataFrame) -> DataFrame:
    grouped = fragments.groupBy("conv", "block").agg(
        *named_columns(texts="sort_array(collect_set(struct(seq, text))).text")
    )
    return grouped.select(
        "conv", "block", split_lines(F.array_join("texts", "\n")).alias("lines")
    ).select(
        "*",
        F.transform("lines", encode_line_features).alias("symbols"),
        F.transform(
            "lines",
            lambda line: F.length(F.regexp_extract(line, SPEAKER_MARKER_PATTERN, 0)),
        ).alias("marker_lengths"),
    )


def _decode_block_states(transitions: DataFrame, block_size: int) -> DataFrame:
    """Return each block's ``entry`` and ``leave`` states on the best path.

    Blocks are grouped recursively until each conversation has only one.
    """

    def get_child_transitions(parent: dict) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(child["step"]).reshape(NUM_STATES, NUM_STATES)
            for child in parent["children"]
        )

    def decode_child_states(parent: dict) -> Iterable[tuple]:
        path = viterbi_decode(
            get_child_transitions(parent), parent.get("entry"), parent.get("leave")
        )
        return zip((child["block"] for child in parent["children"]), path, path[1:])

    children = transitions.select(
        "conv",
        *named_columns(block=f"block div {block_size}", child="struct(block, step)"),
    )
    parents = children.groupBy("conv", "block").agg(
        *named_columns(children="sort_array(collect_list(child))")
    )
    parents = materialize(parents, "steps")
    if not (multi_block_convs := _find_multi_block_conversations(parents)).isEmpty():
        parent_states = _decode_block_states(
            _compute_block_transitions(
                skew_semi_join(parents, multi_block_convs, ["conv"]),
                get_child_transitions,
            ),
            block_size,
        )
        parents = parents.join(parent_states, ["conv", "block"], "left")
    return _flat_map_blocks(
        parents, decode_child_states, "block bigint, entry int, leave int"
    )


def _compute_block_transitions(
    blocks: DataFrame, get_transitions: Callable[[dict], Iterable[np.ndarray]]
) -> DataFrame:
    def compose_transitions(block: dict) -> Iterator[tuple]:
        yield block["block"], compose_steps(get_transitions(block)).tobytes()

    return _flat_map_blocks(blocks, compose_transitions, "block bigint, step binary")


def _extract_partial_turns(blocks: DataFrame, model: SpeakerModel) -> DataFrame:
    """Extract each block's turns, numbered from 0. Turn -1 continues the previous block's last turn."""

    def extract_turns(block: dict) -> Iterator[tuple]:
        states = viterbi_decode(
            model.steps(block["symbols"]), block.get("entry"), block.get("leave")
        )[1:]
        start_flags = [
            state != START_STATE and state % PHASES == OPENING for state in states
        ]
        contents = [
            line[length * is_start :]
            for line, length, is_start in zip(
                block["lines"], block["marker_lengths"], start_flags
            )
        ]
        for turn_count, lines in groupby(
            zip(accumulate(start_flags), states, contents), key=lambda line: line[0]
        ):
            _, (state, *_), texts = zip(*lines)
            if state != START_STATE:
                yield block["block"], turn_count - 1, ROLES[state // PHASES], "\n".join(
                    texts
                )

    return _flat_map_blocks(
        blocks, extract_turns, "block bigint, turn bigint, role string, content string"
    )


def _merge_partial_turns(partial_turns: DataFrame) -> DataFrame:
    turn_counts = partial_turns.groupBy("conv", "block").agg(
        *named_columns(opened="max(turn) + 1")
    )
    turn_offset = F.sum("opened").over(
        Window.partitionBy("conv").orderBy("block")
    ) - F.col("opened")
    with_offsets = partial_turns.join(
        turn_counts.withColumn("earlier", turn_offset), ["conv", "block"]
    )
    content_expr = (
        "array_join(sort_array(collect_list(struct(block, content))).content, '\n')"
    )
    return with_offsets.groupBy(
        "conv", *named_columns(turn="earlier + turn"), "role"
    ).agg(*named_columns(content=content_expr))


def _flat_map_blocks(
    blocks: DataFrame, func: Callable[[dict], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over the blocks, prepending the block's ``conv`` to each output row."""
    schema = StructType(
        [blocks.schema["conv"], *StructType.fromDDL(schema_ddl)]
    ).toNullable()
    row_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), 256):
                rows = [
                    (block["conv"], *row)
                    for block in batch.slice(offset, 256).to_pylist()
                    for row in func(block)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return blocks.mapInArrow(map_batches, schema)
