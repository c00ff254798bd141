"""Detect PII with regexes and validators: e-mail and IP addresses, card and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """An entity span [start, end) in code points; `by_pattern` marks a regex match."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def passes_luhn(digits: str) -> bool:
    """Return whether the number ends in a valid Luhn check digit."""
    weighted_digits = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


# Maps each entity kind to (regex, validator). The first two regexes scan a long run of letters or
# digits only once, instead of retrying the match from every position in it.
_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each entity kind's leftmost non-overlapping matches, dropping any that are invalid."""
    if not any(char in text for char in "@0123456789"):
        return []
    return [
        Span(kind, *match.span(), by_pattern=True)
        for kind, (pattern, is_valid) in _RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def match_pattern_kinds(text: str) -> list[str]:
    """Return the entity kinds for which the entire text is a valid match."""
    rules = _RULES.items()
    return [
        kind
        for kind, (pattern, is_valid) in rules
        if pattern.fullmatch(text) and is_valid(text)
    ]
