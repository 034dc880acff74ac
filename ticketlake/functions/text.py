"""Normalization of labels, codes and IDs, and tokenization of Spanish text."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.domain import UNKNOWN_CITY_CODE, UNKNOWN

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
CITY_CODE_WIDTH = 5
DEPARTMENT_CODE_WIDTH = 2

_LATIN_CODE_POINTS = range(0xC0, 0x1F00)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; SQL ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~F.rlike(text, F.lit(r"\P{IsWhite_Space}"))


def default_if_empty(text: Column | str, default: str | None = None) -> Column:
    """Replace null or empty text with ``default``."""
    value = F.nullif(text, F.lit(""))
    return value if default is None else F.coalesce(value, F.lit(default))


def label(text: Column | str, default: str = UNKNOWN) -> Column:
    """Trim a grouping label, preserving case. Return ``default`` if it is null or blank."""
    return default_if_empty(strip(text), default)


def truncate_to_width(text: Column | str, width: int) -> Column:
    """Truncate the text to ``width`` code points, preserving nulls."""
    return F.substring(text, 1, width)


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this never truncates a longer code."""
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def normalize_city_code(text: Column | str) -> Column:
    """Truncate a municipality code to five characters and restore missing leading zeros."""
    code = truncate_to_width(label(text, UNKNOWN_CITY_CODE), CITY_CODE_WIDTH)
    needs_padding = (F.length(code) < CITY_CODE_WIDTH) & code.rlike(r"^[0-9]+\z")
    return F.when(needs_padding, F.lpad(code, CITY_CODE_WIDTH, "0")).otherwise(code)


def map_to_constants(
    key: Column | str, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Map keys to constants by exact match, without a join. Return ``default`` for null or unmapped keys."""
    lookup_map = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def is_uuid(text: Column | str) -> Column:
    """Check whether the text is a UUID in 8-4-4-4-12 hexadecimal format, ignoring case."""
    return F.rlike(text, F.lit(r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"))


def normalize_uuid(text: Column | str) -> Column:
    """Return the lowercase, hyphenated form of a UUID, or null for invalid input.

    Accepts 32 hex digits with optional ``urn:``, ``uuid:``, outer braces and hyphens, but no whitespace.
    """
    stripped = F.btrim(
        F.replace(F.replace(text, F.lit("urn:")), F.lit("uuid:")), F.lit("{}")
    )
    hex_digits = F.translate(stripped, "ABCDEF-", "abcdef")
    hyphenated = F.regexp_replace(
        hex_digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return F.when(hex_digits.rlike(r"^[0-9a-f]{32}\z"), hyphenated)


def deterministic_uuid(namespace: str, name: Column | str) -> Column:
    """Derive a version 8 UUID (RFC 9562) from the SHA-256 of a namespaced name, so it is stable across reruns."""
    digest = F.sha2(F.concat(F.lit(f"{namespace}:"), name), 256)
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )


def fold_word(word: str) -> str:
    """Lowercase a word and remove its accents. Python equivalent of ``fold``, for building dictionaries."""
    decomposed = unicodedata.normalize("NFD", word.lower())
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the accented lowercase letters and their ASCII equivalents, as arguments for ``translate``."""
    letters = [
        char
        for char in map(chr, _LATIN_CODE_POINTS)
        if char.islower() and "a" <= fold_word(char) <= "z"
    ]
    return "".join(letters), "".join(map(fold_word, letters))


def fold(text: Column | str) -> Column:
    """Lowercase the text and remove its accents, whether composed or decomposed."""
    return F.regexp_replace(
        F.translate(F.lower(text), *_build_accent_mapping()), r"\p{Mn}", ""
    )


def words(*texts: Column | str) -> Column:
    """Split the texts into lowercase, unaccented alphanumeric tokens, in order. Null is treated as empty."""
    return F.regexp_extract_all(fold(F.concat_ws(" ", *texts)), F.lit("[a-z0-9]+"), 0)


def phrase(text: Column | str) -> Column:
    """Normalize a name for matching by joining its ``words`` with single spaces. Null is treated as empty."""
    return F.array_join(words(text), " ")
