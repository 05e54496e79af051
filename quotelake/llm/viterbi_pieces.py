"""Streaming Viterbi segmentation into the pieces of a SentencePiece vocabulary.

For a unigram vocabulary, the best path maximizes the sum of piece scores. A BPE vocabulary has
merge ranks instead of probabilities, but its segmentation is the only one in which every pair of
adjacent pieces is reproduced by running BPE on their concatenation (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). For BPE, all pieces score 0 and other pairs are disallowed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import ahocorasick

_START = -1
_NO_MERGE = float("-inf")
_PAIR_CACHE_SIZE = 1 << 19

# A path is a list of its end offset, score, last piece and a backpointer to the previous path.
_END, _SCORE, _PIECE, _BEFORE = range(4)


class Segmenter:
    """Segments text into pieces. Every input character must itself be a piece in the vocabulary."""

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], *, scores_are_ranks: bool
    ):
        self._texts = {
            _START: "",
            **{piece_id: text for piece_id, (text, _) in pieces.items()},
        }
        self._ranks = dict(pieces.values()) if scores_are_ranks else None
        self._longest = max(map(len, self._texts.values()))
        self._verdicts: dict[int, bool] = {}
        self._matcher = ahocorasick.Automaton()
        stride = max(pieces) + 2
        for piece_id, (text, score) in pieces.items():
            self._matcher.add_word(
                text,
                (
                    len(text),
                    piece_id,
                    piece_id * stride,
                    0 if scores_are_ranks else score,
                ),
            )
        self._matcher.make_automaton()

    def commits(self, text: str) -> Iterator[list[int]]:
        """Yield the best path's piece ids in chunks, each once no later character can change it.

        Lookback is bounded by the maximum piece length, so only that many best paths are kept, in
        a ring buffer. Each time the buffer wraps around, the common prefix of those paths is
        committed and freed.
        """
        buffer_size = self._longest + 1
        pair_cache = self._verdicts
        latest_path = [0, 0, _START, None]
        ring_buffer = [latest_path] * buffer_size
        best_end_index = -1
        best_score = 0
        next_commit = buffer_size
        for end_index, (length, piece_id, pair_base, score) in self._matcher.iter(text):
            prev_path = ring_buffer[(end_index - length) % buffer_size]
            if end_index == best_end_index and prev_path[_SCORE] + score <= best_score:
                continue
            allowed = pair_cache.get(pair_key := pair_base + prev_path[_PIECE])
            if allowed is None:
                allowed = self._judge(pair_key, prev_path[_PIECE], piece_id)
            if not allowed:
                continue
            if end_index >= next_commit:
                yield _commit_path(_find_common_prefix(ring_buffer))
                next_commit = end_index + buffer_size
            best_end_index = end_index
            best_score = prev_path[_SCORE] + score
            latest_path = ring_buffer[end_index % buffer_size] = [
                end_index + 1,
                best_score,
                piece_id,
                prev_path,
            ]
        yield _commit_path(latest_path)

    def _judge(self, pair_key: int, left: int, right: int) -> bool:
        """Return whether piece ``right`` may follow ``left``, storing the result in a bounded cache."""
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        parts = [text for text in (self._texts[left], self._texts[right]) if text]
        self._verdicts[pair_key] = allowed = (
            self._ranks is None or self._merged("".join(parts)) == parts
        )
        return allowed

    def _merged(self, text: str) -> list[str]:
        symbols, get_rank = list(text), self._ranks.get
        ranks = [get_rank(left + right, _NO_MERGE) for left, right in pairwise(symbols)]
        while (best_rank := max(ranks, default=_NO_MERGE)) > _NO_MERGE:
            merge_index = ranks.index(best_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = get_rank(symbols[i] + symbols[i + 1], _NO_MERGE)
        return symbols


def _find_common_prefix(paths: list[list]) -> list:
    """Return the longest common prefix of the given paths."""
    prefix = paths[0]
    for path in paths:
        while path is not prefix:
            if path[_END] > prefix[_END]:
                path = path[_BEFORE]
            else:
                prefix = prefix[_BEFORE]
    return prefix


def _commit_path(path: list) -> list[int]:
    """Return a path's piece ids since the last commit, and clear its backpointer so earlier nodes can be freed."""
    ids, node = [], path
    while node[_BEFORE] is not None:
        ids.append(node[_PIECE])
        node = node[_BEFORE]
    path[_BEFORE] = None
    return ids[::-1]
