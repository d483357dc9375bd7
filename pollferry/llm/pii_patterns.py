"""Detect PII in standard formats using regex patterns and validation checks."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A text span with code point offsets and an exclusive ``end``. ``kind`` is an index into ``KINDS``."""

    kind: int
    start: int
    end: int


# The first two patterns also consume a run of leading characters when the rest does not match. Skipping the whole run
# finds the same matches as retrying at each character, but keeps matching linear on very long words or numbers.
_PATTERNS = (
    re.compile(r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    re.compile(r"[0-9]+(?P<rest>\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    re.compile(r"[0-9](?P<rest>(?:[ -]?[0-9])+)"),
    re.compile(r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])"),
)
# A match must contain at least one of the characters listed for its kind.
_TRIGGER_CHARS = ("@", "0123456789", "0123456789", "+")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by kind, then by start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, trigger_chars) in enumerate(zip(_PATTERNS, _TRIGGER_CHARS))
        if any(char in text for char in trigger_chars)
        for match in pattern.finditer(text)
        if match["rest"] and is_valid(KINDS[kind], match[0])
    ]


def is_valid(kind: str, value: str) -> bool:
    """Return whether ``value`` passes validation for ``kind``, regardless of formatting."""
    if kind == "email":
        return bool(re.search(r"@|\Wat\W", value, re.IGNORECASE))
    numbers = re.findall("[0-9]+", value)
    if kind == "ip":
        return len(numbers) == 4 and all(
            int(number.lstrip("0")[:4] or 0) <= 255 for number in numbers
        )
    digits = [int(digit) for number in numbers for digit in number]
    return (
        16 <= len(digits) <= 19 and _passes_luhn(digits)
        if kind == "card"
        else 8 <= len(digits) <= 15
    )


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0
