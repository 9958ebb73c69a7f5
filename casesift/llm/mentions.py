"""Extract candidate entity tokens from a text, along with their features and the edges between them."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np

from casesift.llm.pii_patterns import Span, is_octet
from casesift.llm.skip_chain import NEIGHBOURS, SAME, SIMILAR

_TOKEN_PATTERN = re.compile(r"[+(]?\w++(?:[.@%+-]++\w++)*+\)?")
_RUN_PATTERN = re.compile(r"[0-9]+|[^\W\d_]+")
_NON_ALPHANUMERIC_PATTERN = re.compile(r"[\W_]+")
_CUE_CHARACTERS = 24
_MAX_SHAPE_LENGTH = 40
_IDENTIFYING_DIGITS = 7
_IDENTIFYING_CHARACTERS = 3


def _token_shapes(token: str) -> tuple[str, str]:
    """Return a token's coarse and fine word shapes. The fine shape includes the length of each digit run."""

    def letter_shape(run: str) -> str:
        return "A" if run[0].isupper() else "a"

    coarse = _RUN_PATTERN.sub(
        lambda run: (
            ("8" if is_octet(run[0]) else "9")
            if run[0].isdigit()
            else letter_shape(run[0])
        ),
        token,
    )
    fine = _RUN_PATTERN.sub(
        lambda run: str(len(run[0])) if run[0].isdigit() else letter_shape(run[0]),
        token,
    )
    return (coarse, fine) if len(fine) <= _MAX_SHAPE_LENGTH else ("long", "long")


def _token_match_key(token: str) -> str | None:
    """Return the key that similar tokens share: a mailbox name, a long number's suffix, or casefolded alphanumerics."""
    normalized = _NON_ALPHANUMERIC_PATTERN.sub("", token.partition("@")[0]).casefold()
    if normalized.isdigit():
        return (
            normalized[-_IDENTIFYING_DIGITS:]
            if len(normalized) >= _IDENTIFYING_DIGITS
            else None
        )
    return normalized if len(normalized) >= _IDENTIFYING_CHARACTERS else None


def _find_mailbox_repeats(
    text: str, tokens: Iterable[str], trigger_pattern: re.Pattern
) -> list[tuple[int, int]]:
    """Find repeats of mailbox names that contain no trigger. Single-part names such as ``info`` count as plain words."""
    mailboxes = (token.partition("@")[0] for token in tokens if "@" in token)
    mailbox_keys = {
        _token_match_key(name)
        for name in mailboxes
        if len(_RUN_PATTERN.findall(name)) > 1 and not trigger_pattern.search(name)
    } - {None}
    return (
        [
            match.span()
            for match in _TOKEN_PATTERN.finditer(text)
            if _token_match_key(match[0]) in mailbox_keys
        ]
        if mailbox_keys
        else []
    )


class Mentions:
    """Candidate tokens that contain one of ``trigger_chars`` (a regex character class body) or repeat a mailbox name.

    All other tokens are treated as non-entities. They break the linear chain and are used only as context features.
    """

    def __init__(self, text: str, trigger_chars: str):
        trigger_pattern = re.compile(f"[{trigger_chars}]")
        word_matches = re.finditer(
            rf"(?<!\S)[^\s{trigger_chars}]*+[{trigger_chars}]\S*+", text
        )
        token_matches = (
            match
            for word in word_matches
            for match in _TOKEN_PATTERN.finditer(text, *word.span())
        )
        spans = [
            match.span() for match in token_matches if trigger_pattern.search(match[0])
        ]
        spans = sorted(
            {
                *spans,
                *_find_mailbox_repeats(
                    text, (text[start:end] for start, end in spans), trigger_pattern
                ),
            }
        )
        self._text = text
        self.starts = [start for start, _ in spans]
        self.ends = [end for _, end in spans]
        self.tokens = [text[start:end] for start, end in spans]
        self.follows = [
            False,
            *(
                text[end:start] in ("", " ", "-")
                for end, start in zip(self.ends, self.starts[1:])
            ),
        ]

    def within(self, span: Span) -> slice:
        """Return the slice of tokens that overlap ``span``."""
        return slice(
            bisect_right(self.ends, span.start), bisect_left(self.starts, span.end)
        )

    def features(self) -> list[tuple[str, ...]]:
        """Return each token's feature names. All include the token's shape, so an unseen shape has no known features."""
        shapes = list(map(_token_shapes, self.tokens))
        token_features = []
        for i, (token, start, (coarse, fine)) in enumerate(
            zip(self.tokens, self.starts, shapes)
        ):
            prev_shape = shapes[i - 1][1] if self.follows[i] else ""
            next_shape = (
                shapes[i + 1][1] if i + 1 < len(shapes) and self.follows[i + 1] else ""
            )
            cues = (
                []
                if prev_shape
                else _RUN_PATTERN.findall(
                    self._text[max(start - _CUE_CHARACTERS, 0) : start].lower()
                )
            )
            context = (
                f"{fine} after {prev_shape}",
                f"{fine} before {next_shape}",
                f"{coarse} cued by {''.join(cues[-1:])}",
            )
            token_features.append(
                (fine, f"{coarse} with {sum(map(str.isdigit, token))} digits", *context)
            )
        return token_features

    def edges(self, is_known: Sequence[bool]) -> np.ndarray:
        """Return edges between adjacent tokens, plus skip edges to the previous similar token and to the group's hub.

        The hub of a group of similar tokens is the first with a known label, or the first token if there is none. This
        keeps every token within one edge of the evidence, while the edge count stays linear in the number of tokens.
        """
        indices_by_key = defaultdict(list)
        for i, token in enumerate(self.tokens):
            indices_by_key[_token_match_key(token)].append(i)
        indices_by_key.pop(None, None)

        skip_edges = set()
        for indices in indices_by_key.values():
            hub = next((i for i in indices if is_known[i]), indices[0])
            skip_edges.update(
                pairwise(indices),
                ((min(hub, i), max(hub, i)) for i in indices if i != hub),
            )
        edges = [
            (i - 1, i, NEIGHBOURS)
            for i, is_adjacent in enumerate(self.follows)
            if is_adjacent
        ]
        edges += [
            (a, b, SAME if self.tokens[a] == self.tokens[b] else SIMILAR)
            for a, b in sorted(skip_edges)
        ]
        return np.array(edges, np.int64).reshape(-1, 3)
