"""Regex-based PII detection with validation checks. Every search runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
SECRET_KIND = "secret"

# Every match requires a digit, an @ sign, or the opening quote of an assigned value.
PREFILTER_PATTERN = r"""[0-9@]|[=:][ \t]*["']"""

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_QUOTED_VALUE_PATTERN = re.compile(r"""[=:][ \t]*+(["'])([^\s"']{8,}+)\1""")
_SECRET_NAME_PATTERN = re.compile(
    r"""(?:token|secret|password|passwd|(?:api|access|secret)[_-]?key)["']?[ \t]*\Z""",
    re.I,
)
_NAME_LOOKBACK_CHARACTERS = 40
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[Span]:
    # Anchor on the @ sign to avoid retrying the match at every position in a long run of letters.
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) < 3 or len(significant) == 3 and significant <= "255"


def _passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _find_numbers(
    pattern: re.Pattern, text: str, min_digits: int, max_digits: int
) -> Iterator[tuple[str, tuple[int, int]]]:
    for match in pattern.finditer(text):
        if (
            min_digits
            <= len(digits := _NON_DIGIT_PATTERN.sub("", match[0]))
            <= max_digits
        ):
            yield digits, match.span()


def find_confirmed_spans(text: str) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches of each kind, sorted by start, then in ``PII_KINDS`` order.

    An IP address has four octets of at most 255, a card number has 14 to 19 digits and a valid Luhn checksum, and a
    phone number has a plus sign and 10 to 15 digits. Matches that fail validation are not searched for shorter ones.
    """
    spans = list(_find_emails(text))
    spans += [
        Span("ip", *match.span())
        for match in _IP_PATTERN.finditer(text)
        if all(map(is_octet, match[0].split(".")))
    ]
    spans += [
        Span("card", *bounds)
        for digits, bounds in _find_numbers(_CARD_PATTERN, text, 14, 19)
        if _passes_luhn(digits)
    ]
    spans += [
        Span("phone", *bounds)
        for _, bounds in _find_numbers(_PHONE_PATTERN, text, 10, 15)
    ]
    return sorted(spans, key=lambda span: span.start)


def find_secret_spans(text: str) -> list[Span]:
    """Return spans of quoted values of eight or more characters assigned to a name such as ``token`` or ``api_key``."""
    return [
        Span(SECRET_KIND, *match.span(2))
        for match in _QUOTED_VALUE_PATTERN.finditer(text)
        if _SECRET_NAME_PATTERN.search(
            text, max(match.start() - _NAME_LOOKBACK_CHARACTERS, 0), match.start()
        )
    ]


def find_ambiguous_spans(text: str) -> list[Span]:
    """Return card-like numbers that fail the Luhn check. They may be typos, so training leaves them unlabelled."""
    return [
        Span("card", *bounds)
        for digits, bounds in _find_numbers(_CARD_PATTERN, text, 14, 19)
        if not _passes_luhn(digits)
    ]
