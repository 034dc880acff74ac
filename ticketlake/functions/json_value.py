"""Typed JSON accessors that distinguish a missing key from an explicit null or a type mismatch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import getitem, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches from the end of the previous match through the next number, skipping string literals.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
# Numbers that round-trip through a parser unchanged: integers, and short decimals without redundant zeros.
_STABLE_NUMBER = r"0|-?[1-9]\d*+|\d\.(?:\d|(?!000)\d{1,3}[1-9])"
# Any other number in an object or array. False positives inside strings only affect performance.
_UNSTABLE_NUMBER = (
    rf"[:,\[]\s*+(?=[0-9-])(?!(?:{_STABLE_NUMBER})[\s,}}\]])[0-9.eE+-]++\s*+[,}}\]]"
)


def get_json_object_verbatim(document: Column | str, path: str) -> Column:
    """Like ``get_json_object``, but preserve number literals instead of reformatting them as doubles."""
    marker = make_number_marker(document)
    verbatim = unquote_numbers(
        F.get_json_object(quote_numbers(document, marker), path), marker
    )
    return F.when(F.rlike(document, F.lit(_UNSTABLE_NUMBER)), verbatim).otherwise(
        F.get_json_object(document, path)
    )


def make_number_marker(document: Column | str) -> Column:
    """Build a marker from the document's hash, so that it does not collide with any string in the document."""
    return F.concat(F.lit("#"), F.xxhash64(document).cast("string"), F.lit("#"))


def quote_numbers(document: Column | str, marker: Column) -> Column:
    """Convert each number to a string delimited by ``marker``, so that the JSON parser does not reformat it."""
    return F.regexp_replace(
        document,
        _NEXT_NUMBER,
        F.concat(F.lit('$1"'), marker, F.lit("$2"), marker, F.lit('"')),
    )


def unquote_numbers(text: Column, marker: Column) -> Column:
    """Restore the original number literals in text extracted from the output of ``quote_numbers``."""
    quote = F.lit('"')
    return F.replace(
        F.replace(F.replace(text, F.concat(quote, marker)), F.concat(marker, quote)),
        marker,
    )


@dataclass(frozen=True, eq=False)
class JsonValue:
    """A value at ``path`` in the variant column ``parsed``, and at ``source_path`` in the raw JSON ``source``.

    Access nested fields with ``value["data"]["role"]``. The typed accessors return null on a type
    mismatch; they never coerce.
    """

    parsed: Column | str
    path: str
    source: Column | str
    source_path: str

    def __getitem__(self, key: str) -> JsonValue:
        return replace(
            self, path=f"{self.path}.{key}", source_path=f"{self.source_path}.{key}"
        )

    def variant(self) -> Column:
        return self._get("variant")

    def is_absent(self) -> Column:
        return self.variant().isNull()

    def is_object(self) -> Column:
        return self._get("struct<>").isNotNull()

    def is_string(self) -> Column:
        return self._type() == "STRING"

    def is_integer(self) -> Column:
        """Check whether the value is an integer, including those beyond 64 bits, which are stored as decimals."""
        return self._type().rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))")

    def ascii_text(self) -> Column:
        """Faster alternative to ``text`` for values that must be ASCII to be valid, such as timestamps.

        Spark 4.1 decodes variant strings with the JVM's default charset, so an executor without
        a UTF-8 locale corrupts non-ASCII characters.
        """
        return self._get("string")

    def exact(self, ascii_text: Column) -> Column:
        """Return ``ascii_text``, or re-read the value from the raw JSON if it may have been decoded incorrectly."""
        has_non_ascii = F.octet_length(ascii_text) > F.length(ascii_text)
        return F.when(
            has_non_ascii, F.get_json_object(self.source, self.source_path)
        ).otherwise(ascii_text)

    def text(self) -> Column:
        """Return strings unchanged and other non-null values as JSON text, preserving number literals."""
        ascii_text = self.ascii_text()
        may_have_numbers = self._may_hold_numbers(ascii_text)
        return F.when(
            may_have_numbers, get_json_object_verbatim(self.source, self.source_path)
        ).otherwise(self.exact(ascii_text))

    def ascii_texts(self, keys: Sequence[str]) -> Column:
        """Return a struct with the ``ascii_text`` of each of this object's ``keys``, read in one pass."""
        return self._get(_string_struct_schema(keys))

    def reread(
        self, keys: Sequence[str], ascii_texts: Column, marker: Column
    ) -> Column:
        """Re-parse ``keys`` from the raw JSON in one pass, or return null if ``ascii_texts`` is already accurate.

        Numbers in the result may be wrapped by ``quote_numbers``; restore them with ``unquote_numbers``.
        """
        text_by_key = {key: ascii_texts[key] for key in keys}
        may_have_numbers = reduce(
            or_,
            (self[key]._may_hold_numbers(text) for key, text in text_by_key.items()),
        )
        concatenated = F.concat_ws("", *text_by_key.values())
        has_non_ascii = F.octet_length(concatenated) > F.length(concatenated)
        source = F.when(may_have_numbers, quote_numbers(self.source, marker)).when(
            has_non_ascii, F.concat(self.source)
        )
        path_parts = self.source_path.split(".")[1:]
        schema = reduce(
            lambda acc, part: f"struct<`{part}`: {acc}>",
            reversed(path_parts),
            _string_struct_schema(keys),
        )
        return reduce(getitem, path_parts, F.from_json(source, schema))

    def string(self) -> Column:
        return F.when(self.is_string(), self.exact(self.ascii_text()))

    def strings(self) -> Column:
        return F.when(
            self._type().startswith("ARRAY"),
            F.from_json(self.exact(self.ascii_text()), "array<string>"),
        )

    def integer(self) -> Column:
        return F.when(self._type() == "BIGINT", self._get("bigint"))

    def number(self) -> Column:
        return F.when(
            self._type().rlike("^(BIGINT|DECIMAL|DOUBLE)"), self._get("double")
        )

    def _may_hold_numbers(self, ascii_text: Column) -> Column:
        # The type lookup is slow, so check the first character first. Numbers that overflow are read as Infinity.
        return F.when(
            F.lit('-0123456789[{I"').contains(F.substring(ascii_text, 1, 1)),
            ~self.is_string(),
        )

    def _get(self, sql_type: str) -> Column:
        return F.try_variant_get(self.parsed, self.path, sql_type)

    def _type(self) -> Column:
        return F.schema_of_variant(self.variant())


def _string_struct_schema(keys: Sequence[str]) -> str:
    return f"struct<{', '.join(f'`{key}`: string' for key in keys)}>"
