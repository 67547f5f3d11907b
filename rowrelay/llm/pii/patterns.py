"""Regex patterns and validators for PII in standard formats. Each runs in linear time."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text range with end-exclusive code point offsets."""

    kind: str
    start: int
    end: int

    def shifted(self, offset: int) -> Span:
        return Span(self.kind, self.start + offset, self.end + offset)


class Rule(NamedTuple):
    """A detection rule. ``hint`` prefilters texts, and matches outside the pattern's first capture group are ignored."""

    hint: re.Pattern
    pattern: re.Pattern
    check: Callable[[str], bool]


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _is_ip(value: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 16 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


_AT, _DIGIT, _PLUS = map(re.compile, ("@", "[0-9]", r"\+"))
# A match that fails at the start of a run also fails later in it, so the second alternative consumes the whole run.
RULES = {
    "email": Rule(
        _AT,
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": Rule(
        _DIGIT, re.compile(r"(?=[0-9])(?:([0-9]++(?:\.[0-9]++){3})|[0-9]+)"), _is_ip
    ),
    "card": Rule(_DIGIT, re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card),
    "phone": Rule(_PLUS, re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _is_phone),
}


def pattern_spans(text: str, rules: Mapping[str, Rule] = RULES) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches in rule order, excluding those that fail validation."""
    matched_hints = {
        hint for hint in {rule.hint for rule in rules.values()} if hint.search(text)
    }
    return [
        Span(kind, *match.span())
        for kind, rule in rules.items()
        if rule.hint in matched_hints
        for match in rule.pattern.finditer(text)
        if match[1] and rule.check(match[1])
    ]
