"""A hidden Markov model (HMM) that assigns a speaker role to each line of a transcript.

A line's hidden state is a role plus whether the line opens a turn, continues it or is blank. The
observed features are its speaker marker, if any, and its length, prefix and suffix. Markers are not
hard constraints: the model can still detect an unmarked turn and ignore a marker that is only quoted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.storage.scratch import materialize, scratch_scope

# Lowercase aliases that transcripts use for each role.
SPEAKER_NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a"),
    "tool": ("tool", "function", "observation"),
}
ROLES = list(SPEAKER_NAMES)

# Matches "User:", "### User:", "**User:**", "[User]" or "<|user|>" at the start of a line.
SPEAKER_MARKER_PATTERN = r"^ {0,3}(?:#{1,4} ?|\*\*|\[|<\|?)?(\p{L}[\p{L}\d_]{0,19}(?: \d)?)(?::\*\*|\*\*:|\]:?|\|?>|:)(?: |$)"

OPENING, CONTINUING, BLANK = range(PHASES := 3)
START_STATE = PHASES * len(ROLES)
NUM_STATES = START_STATE + 1

# Marker categories in addition to the roles. Indented markers are usually quoted, so they get their own.
# Unknown names are hashed into buckets so that the model can learn corpus-specific aliases.
_NO_MARKER, _INDENTED, _FIRST_OTHER_NAME = range(len(ROLES), len(ROLES) + 3)
_NUM_OTHER_NAMES = 16

# The cardinality of each line feature. Blank lines use the first symbol after all feature combinations.
_FEATURE_CARDINALITIES = (_FIRST_OTHER_NAME + _NUM_OTHER_NAMES, 8, 4, 4)
_BLANK_SYMBOL = int(np.prod(_FEATURE_CARDINALITIES))


class SpeakerModel(NamedTuple):
    """Transition and emission log probabilities, indexed by (previous state, next state) and (symbol, state).

    Values are scaled by 1e6 and rounded to integers so that path scores do not depend on summation order.
    """

    transitions: np.ndarray
    emissions: np.ndarray

    def steps(self, symbols: Iterable[int]) -> Iterator[np.ndarray]:
        """Yield a state-to-state score matrix (transition plus emission) for each line."""
        return (self.transitions + self.emissions[symbol] for symbol in symbols)


def split_lines(text: Column) -> Column:
    return F.split(text, r"\r?\n")


def encode_line_features(line: Column) -> Column:
    """Encode a line's features as a single integer observation symbol."""
    name = F.lower(F.regexp_extract(line, SPEAKER_MARKER_PATTERN, 1))
    role_ids = {
        "": _NO_MARKER,
        **{
            name: role
            for role, names in enumerate(SPEAKER_NAMES.values())
            for name in names
        },
    }
    marker_role = F.try_element_at(
        F.map_from_arrays(F.lit([*role_ids]), F.lit([*role_ids.values()])), name
    )
    indented_marker = F.when(line.startswith(" ") & (name != ""), _INDENTED)
    features = (
        F.coalesce(
            indented_marker,
            marker_role,
            _FIRST_OTHER_NAME + F.pmod(F.hash(name), F.lit(_NUM_OTHER_NAMES)),
        ),
        F.least(F.log2(F.length(line) / 8 + 1).cast("int"), F.lit(7)),
        _first_match_index(
            line, r"^\p{Lu}", r"^\p{Ll}", r"^(?:\s|[-*>] |\d+[.)] |```)"
        ),
        _first_match_index(F.right(F.rtrim(line), F.lit(1)), r"\?", "[.!]", ":"),
    )
    symbol = reduce(
        lambda acc, pair: acc * pair[0] + pair[1],
        zip(_FEATURE_CARDINALITIES, features),
        F.lit(0),
    )
    return F.when(line.rlike(r"\S"), symbol).otherwise(_BLANK_SYMBOL)


def train_speaker_model(turns: DataFrame) -> SpeakerModel:
    """Train the HMM on all labelled turns, given ``conv_id``, consecutive ``seq``, ``role`` and raw transcript ``text``.

    Turns with blank text, a null ``conv_id`` or ``seq``, or an unknown role are ignored, and the rest are
    deduplicated on (``conv_id``, ``seq``). With no valid turns, the model falls back to the markers. The
    size of the collected counts is bounded by the numbers of states and symbols.
    """
    role = F.array_position(F.lit(ROLES), F.col("role")) - 1
    symbols = F.transform(
        split_lines(F.regexp_replace("text", r"^\s*\n", "")), encode_line_features
    )
    valid_turns = turns.filter((role >= 0) & F.col("text").rlike(r"\S")).dropna(
        subset=["conv_id", "seq"]
    )
    turn = F.struct(role.alias("role"), symbols.alias("symbols"))
    encoded = valid_turns.groupBy("conv_id", "seq").agg(F.max(turn).alias("turn"))
    phase = f"CASE WHEN symbol = {_BLANK_SYMBOL} THEN {BLANK} WHEN place = 0 THEN {OPENING} ELSE {CONTINUING} END"
    states = (
        f"transform(turn.symbols, (symbol, place) -> turn.role * {PHASES} + {phase})"
    )
    with scratch_scope(turns.sparkSession):
        encoded = materialize(
            encoded.select(
                "conv_id", "seq", "turn.symbols", *named_columns(states=states)
            ),
            "labelled-lines",
        )
        prev_turns = encoded.select(
            "conv_id",
            *named_columns(seq="try_add(seq, 1)", last_state="element_at(states, -1)"),
        )
        prev_state = (
            f"IF(place = 0, coalesce(last_state, {START_STATE}), states[place - 1])"
        )
        lines = encoded.join(prev_turns, ["conv_id", "seq"], "left").selectExpr(
            "*", "posexplode(symbols) AS (place, symbol)"
        )
        counts = (
            lines.groupBy(
                *named_columns(before=prev_state, state="states[place]"), "symbol"
            )
            .count()
            .collect()
        )
    return estimate_model(np.array(counts, np.int64).reshape(-1, 4))


def estimate_model(counts: np.ndarray) -> SpeakerModel:
    """Estimate smoothed HMM probabilities from (previous state, state, symbol, count) rows."""
    prev_state, state, symbol, count = counts.T
    roles, phases = np.divmod(np.arange(NUM_STATES), PHASES)
    phases[START_STATE] = BLANK
    is_opening = phases == OPENING
    transitions = np.where(is_opening, 0.5, 2.0 * (roles[:, None] == roles))
    np.add.at(transitions, (prev_state, state), count)

    feature_counts = [
        np.full((cardinality, NUM_STATES), 0.5)
        for cardinality in _FEATURE_CARDINALITIES
    ]
    feature_counts[0][: len(ROLES), is_opening] = 0.01 + 20 * np.eye(len(ROLES))
    feature_counts[0][_NO_MARKER, ~is_opening] = 40
    feature_counts[0][_FIRST_OTHER_NAME:] /= _NUM_OTHER_NAMES
    is_non_blank = symbol != _BLANK_SYMBOL
    for table, values in zip(
        feature_counts, np.unravel_index(symbol[is_non_blank], _FEATURE_CARDINALITIES)
    ):
        np.add.at(table, (values, state[is_non_blank]), count[is_non_blank])
    features = np.unravel_index(np.arange(_BLANK_SYMBOL), _FEATURE_CARDINALITIES)
    non_blank_probs = np.prod(
        [
            (table / table.sum(axis=0))[values]
            for table, values in zip(feature_counts, features)
        ],
        axis=0,
    )
    emissions = np.vstack([non_blank_probs * (phases != BLANK), phases == BLANK])
    with np.errstate(divide="ignore"):
        probabilities = (
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions,
        )
        return SpeakerModel(*(np.round(1e6 * np.log(table)) for table in probabilities))


def viterbi_decode(
    steps: Iterable[np.ndarray],
    initial_state: int | None = None,
    leave: int | None = None,
) -> list[int]:
    """Return the most likely state sequence from ``initial_state`` to the final state ``leave``.

    By default, the path begins at ``START_STATE`` and ends at the highest-scoring state.
    """
    scores = np.where(
        np.arange(NUM_STATES)
        == (START_STATE if initial_state is None else initial_state),
        0,
        -np.inf,
    )
    backpointers = []
    for step in steps:
        candidate_scores = scores[:, None] + step
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0)
    path = [int(scores.argmax()) if leave is None else leave]
    for backpointer in reversed(backpointers):
        path.append(int(backpointer[path[-1]]))
    return path[::-1]


def compose_steps(steps: Iterable[np.ndarray]) -> np.ndarray:
    """Return the max-plus product of the step matrices: the best path score for each initial and final state."""
    return reduce(lambda acc, step: (acc[:, :, None] + step).max(axis=1), steps)


def _first_match_index(text: Column, *patterns: str) -> Column:
    matches = [
        F.when(text.rlike(pattern), index) for index, pattern in enumerate(patterns)
    ]
    return F.coalesce(*matches, F.lit(len(patterns)))
