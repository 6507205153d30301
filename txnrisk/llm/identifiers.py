"""PII detection for direct identifiers: email addresses, IPv4 addresses, card and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A text span given as code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


# Group 1 captures the identifier. The fallback alternative consumes runs in which no match can
# start, so a long run is scanned once instead of being rescanned from every character.
_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+"),
    "card": re.compile(r"([0-9](?:[\x20-]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"),
}
KINDS = tuple(_PATTERNS)

_DIGITS = "0123456789"
# A pattern can only match if the text contains at least one of these characters.
_PREFILTER_CHARS = {"email": "@", "ip": _DIGITS, "card": _DIGITS, "phone": "+"}


def find_identifiers(text: str) -> list[Span]:
    """Return the spans of valid identifiers, ordered by start offset and then kind.

    Candidates are each pattern's leftmost non-overlapping matches. A match that fails validation is
    discarded entirely. Spans of different kinds may overlap.
    """
    spans = [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if any(char in text for char in _PREFILTER_CHARS[kind])
        for match in pattern.finditer(text)
        if match[1] and _is_valid(kind, match[1])
    ]
    return sorted(spans, key=lambda span: span.start)


def canonical_entity(text: str, span: Span) -> str:
    """Return the identifier as a ``kind:value`` key with case and separators normalised."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
        return all(len(octet) == 3 and octet <= "255" for octet in octets)
    if kind == "card":
        return 14 <= len(_digits(value)) <= 19 and _passes_luhn(_digits(value))
    return kind == "email" or 10 <= len(_digits(value)) <= 15


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))
