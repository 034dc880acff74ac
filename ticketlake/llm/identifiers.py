"""Detect direct identifiers (PII) in text: email addresses, IPv4 addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the matches; it keeps the search linear on long runs of digits.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")


class Span(NamedTuple):
    """A text span in code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind that pass validation, ordered by kind and start."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def normalize_identifier(text: str, span: Span) -> str:
    """Return a canonical key shared by all mentions of the same identifier."""
    mention = text[span.start : span.end]
    return f"{span.kind}:{_NON_DIGIT_PATTERN.sub('', mention) if span.kind in ('card', 'phone') else mention.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each ``@``, since a forward search is quadratic on long words."""
    prev_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(prev_end, text.rfind("@", prev_end, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            prev_end = domain.end()
            yield Span("email", start, prev_end)


def _is_ip(mention: str) -> bool:
    octets = (octet.lstrip("0") for octet in mention.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(mention: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", mention)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(mention: str) -> bool:
    return 8 <= len(_NON_DIGIT_PATTERN.sub("", mention)) <= 15
