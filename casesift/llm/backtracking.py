"""Backtracking BPE tokenisation, which avoids applying merges to the whole text.

A token sequence is the BPE encoding of a text if and only if every pair of adjacent tokens, re-encoded from its
characters, yields the same two tokens. Each text has exactly one such sequence, which a left-to-right search finds.
"""

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

PAIR_CACHE_SIZE = 1 << 18


class BacktrackingSplitter:
    """Splits text into the same pieces as BPE that applies the highest-scoring merge first, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survives_merging)
        self._shorter = {
            piece: self._longest_proper_prefix(piece)
            for piece in scores
            if len(piece) > 1
        }
        self._automaton = ahocorasick.Automaton()
        for piece in self._shorter:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()

    def _longest_proper_prefix(self, piece: str) -> str:
        return next(
            piece[:end]
            for end in range(len(piece) - 1, 0, -1)
            if end == 1 or piece[:end] in self._scores
        )

    def _survives_merging(self, left: str, right: str) -> bool:
        """Return whether re-encoding two tokens yields the same tokens. ``left`` is empty at the start of a text."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])

    def split(self, text: str) -> list[str]:
        """Split a non-empty text into pieces. An out-of-vocabulary character becomes its own piece."""
        longest_matches = list(text)
        for last_idx, (offset, piece) in self._automaton.iter(text):
            longest_matches[last_idx - offset] = piece

        # Only one valid sequence can end at each position, so failed positions are recorded and never retried.
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens = [""]
        position = 0
        token = longest_matches[0]
        while True:
            end = position + len(token)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                if end == len(text):
                    return tokens[1:]
                position, token = end, longest_matches[end]
                continue
            while len(token) == 1:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
            token = self._shorter[token]
