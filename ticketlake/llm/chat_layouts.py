"""Normalise JSON records in various prompt, instruction and message layouts to canonical turns.

A record's schema *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. Each fingerprint
maps to one declarative ``Layout``, which only matches if it can read all the text under its paths. Each text field
is then parsed according to its own shape: a scalar, or a list of scalars and content parts with a ``text`` field.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.columns import clean_utf8_text, with_struct_fields
from ticketlake.llm.execution import use_small_batches

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_CONVERTED_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": pa.list_(_TURN_TYPE)}
)
_EMPTY_LIST = "[0]"
# Path suffixes allowed under a text field.
_TEXT_SHAPES = ("", "[]", "[].text", "[].type", _EMPTY_LIST)

Turns = list[tuple[str, str]]


@dataclass(frozen=True)
class TurnMapping:
    """Maps the field at ``path`` to one turn with a fixed role, appending any ``extra`` field after a blank line."""

    role: str
    path: str
    extra: str | None = None
    optional: bool = False
    """Whether the field may be missing. If true, a missing, null or empty text produces no turn."""

    def fits(self, paths: set[str]) -> bool:
        is_present_or_optional = self.optional or bool(_get_subpaths(self.path, paths))
        return is_present_or_optional and all(
            _is_text_field(path, paths) for path in (self.path, self.extra or self.path)
        )

    def turns(self, record: dict) -> Turns:
        text = _to_text(_get_field(record, self.path))
        extra = self.extra and _to_text(_get_field(record, self.extra))
        text = f"{text}\n\n{extra}" if extra else text
        return [(self.role, text)] if text or not self.optional else []


@dataclass(frozen=True)
class MessageListMapping:
    """Maps each element of the list at ``path`` to a turn. ``role`` and ``text`` are paths within the element."""

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    """Maps layout-specific role names to canonical ones. Unlisted roles are unchanged."""

    def fits(self, paths: set[str]) -> bool:
        if _get_subpaths(self.path, paths) == {_EMPTY_LIST}:
            return True
        required_paths = [f"{self.path}[].{name}" for name in (self.role, self.text)]
        is_object_list = all(
            suffix.startswith("[].") for suffix in _get_subpaths(self.path, paths)
        )
        return is_object_list and all(
            _get_subpaths(path, paths) and _is_text_field(path, paths)
            for path in required_paths
        )

    def turns(self, record: dict) -> Turns:
        messages = _get_field(record, self.path) or []
        raw_turns = (
            [_to_text(_get_field(message, path)) for path in (self.role, self.text)]
            for message in messages
        )
        return [(self.aliases.get(role, role), text) for role, text in raw_turns]


@dataclass(frozen=True)
class Layout:
    """A named record format whose ``parts`` are applied in order to extract turns."""

    name: str
    parts: Sequence[TurnMapping | MessageListMapping]

    def fits(self, paths: set[str]) -> bool:
        """Return whether ``paths`` includes every required field and all mapped fields contain only text."""
        return all(part.fits(paths) for part in self.parts)

    def turns(self, record: dict) -> Turns:
        """Extract the ``(role, text)`` pairs from a parsed record."""
        return [turn for part in self.parts for turn in part.turns(record)]


_SYSTEM_TURN = TurnMapping("system", "system", optional=True)
LAYOUTS = (
    Layout(
        "messages", [_SYSTEM_TURN, MessageListMapping("messages", "role", "content")]
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_TURN,
            MessageListMapping(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout(
        "contents",
        [
            _SYSTEM_TURN,
            MessageListMapping("contents", "role", "parts", {"model": "assistant"}),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            TurnMapping("user", "instruction", "input"),
            TurnMapping("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_context",
        [
            _SYSTEM_TURN,
            TurnMapping("user", "instruction", "context"),
            TurnMapping("assistant", "response"),
        ],
    ),
    Layout(
        "prompt",
        [
            _SYSTEM_TURN,
            TurnMapping("user", "prompt"),
            TurnMapping("assistant", "completion"),
        ],
    ),
    Layout(
        "question",
        [
            _SYSTEM_TURN,
            TurnMapping("user", "question"),
            TurnMapping("assistant", "answer"),
        ],
    ),
)


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the JSON in the ``record`` column, adding or replacing ``fingerprint``, ``layout`` and ``turns``.

    Each fingerprint uses its layout from ``pinned``, falling back to the first layout that matches its paths. Extra
    fields are ignored. If no layout matches, ``layout`` and ``turns`` are null; ``fingerprint`` is also null if the
    record is null or not a JSON object. No rows are dropped or shuffled. Null roles and texts become empty strings,
    and an empty message list produces no turns.
    """
    use_small_batches(records.sparkSession)
    layouts_by_name = {layout.name: layout for layout in layouts}
    if not layouts or not layouts_by_name.keys() >= set((pinned or {}).values()):
        raise ValueError("give at least one layout, and each that is pinned")

    def convert_batch(texts: pa.Array) -> pa.Array:
        layout_cache = {None: None, **(pinned or {})}
        rows = []
        for record, paths in map(_parse_record, texts.to_pylist()):
            fingerprint = (
                None
                if paths is None
                else xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
            )
            if fingerprint not in layout_cache:
                layout_cache[fingerprint] = next(
                    (layout.name for layout in layouts if layout.fits(paths)), None
                )
            layout_name = layout_cache[fingerprint]
            rows.append(
                (
                    fingerprint,
                    layout_name,
                    layout_name and layouts_by_name[layout_name].turns(record),
                )
            )
        return pa.array(rows, _CONVERTED_TYPE)

    convert_udf = F.arrow_udf(
        convert_batch, f"fingerprint string, layout string, turns {TURNS_SCHEMA}"
    )
    return with_struct_fields(records, convert_udf(clean_utf8_text("record")))


def build_layout_report(normalized_df: DataFrame) -> DataFrame:
    """Return the ``records`` count and shortest ``example`` per fingerprint and layout, to find unmapped schemas."""
    example = F.min_by("record", F.struct(F.length("record"), "record")).alias(
        "example"
    )
    return normalized_df.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records"), example
    )


def field_paths(value: Any, path: str = "") -> Iterator[str]:
    """Yield the path of every scalar and empty list in a JSON value, using ``[]`` for any list index."""
    if isinstance(value, dict):
        for key, child in value.items():
            yield from field_paths(child, f"{path}.{key}" if path else key)
    elif not isinstance(value, list):
        yield path
    elif not value:
        yield path + _EMPTY_LIST
    else:
        for child in value:
            yield from field_paths(child, f"{path}[]")


def _parse_record(text: str) -> tuple[dict, set[str]] | tuple[None, None]:
    """Parse a JSON object, keeping numbers as strings. Return it with its field paths, or two Nones if invalid."""
    try:
        record = json.loads(text, parse_int=str, parse_float=str, parse_constant=str)
        return (
            (record, set(field_paths(record)))
            if isinstance(record, dict)
            else (None, None)
        )
    except (ValueError, RecursionError):
        return None, None


def _get_subpaths(prefix: str, paths: set[str]) -> set[str]:
    """Return the suffix after ``prefix`` of each path that equals it or is nested under it."""
    return {
        path[len(prefix) :]
        for path in paths
        if path == prefix or path.startswith((f"{prefix}.", f"{prefix}["))
    }


def _is_text_field(path: str, paths: set[str]) -> bool:
    return _get_subpaths(path, paths).issubset(_TEXT_SHAPES)


def _get_field(value: Any, path: str) -> Any:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _to_text(value: Any) -> str:
    if isinstance(value, list):
        return "".join(
            _to_text(part.get("text") if isinstance(part, dict) else part)
            for part in value
        )
    if isinstance(value, str):
        # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
        return value.encode(errors="replace").decode()
    return json.dumps(value) if isinstance(value, bool) else ""
