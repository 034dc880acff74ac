"""Format canonical chat turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.rows import holds, record
from ticketlake.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from ticketlake.llm.columns import with_struct_fields
from ticketlake.llm.execution import use_small_batches

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``opening`` + role + ``separator`` + text + ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each special
    token, as in ``<\\/s>``. This prevents a text from injecting a turn, and is reversed by ``unescape``.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    """Additional strings to escape because a tokeniser would treat them as special tokens."""
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.opening, self.separator, self.closing)
        if any(len(token) < 2 or "\\" in token for token in markers + self.reserved):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if len(set(markers)) < 3 or any(
            marker[0] in other[1:] for marker in markers for other in markers
        ):
            raise ValueError(
                "markers must differ, and none may have another's first character further in"
            )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and special tokens, treating null as an empty string."""
        special_tokens = (self.opening, self.separator, self.closing, *self.reserved)
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), "|".join([r"\\", *patterns]), r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each row's ``turns``, adding or replacing ``text`` and ``loss_spans`` without a shuffle.

    Each turn whose role is in ``trained_roles`` gets a span (in code points, end exclusive) over its text, even if
    the text is empty. Null roles and texts are treated as empty strings. An empty ``turns`` array produces an empty
    text, and a null one produces nulls. Runs in time linear in the conversation length.
    """
    use_small_batches(chats_df.sparkSession)

    def escape_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening),
            template.escape(turn["role"]),
            F.lit(template.separator),
        )
        is_trained = holds(turn["role"].isin(*template.trained_roles))
        return record(
            head=header, body=template.escape(turn["text"]), is_trained=is_trained
        )

    def render_batch(turns: pa.Array) -> pa.Array:
        headers, bodies, trained_flags = turns.flatten().flatten()
        offsets = lengths_to_offsets(turns.value_lengths().fill_null(0).to_numpy())
        is_trained = np.asarray(trained_flags)
        turn_texts = pc.binary_join_element_wise(headers, bodies, template.closing, "")
        char_offsets = lengths_to_offsets(pc.utf8_length(turn_texts).to_numpy())
        starts = (
            char_offsets[:-1]
            - char_offsets[offsets][offsets_to_row_indices(offsets)]
            + pc.utf8_length(headers).to_numpy()
        ).astype(np.int32)
        ends = starts + pc.utf8_length(bodies).to_numpy()
        spans = pa.StructArray.from_arrays(
            [starts[is_trained], ends[is_trained]], ["start", "end"]
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, turn_texts, mask=turns.is_null()), ""
        )
        loss_spans = pa.ListArray.from_arrays(
            lengths_to_offsets(is_trained)[offsets], spans, mask=turns.is_null()
        )
        return pa.StructArray.from_arrays([texts, loss_spans], ["text", "loss_spans"])

    return with_struct_fields(
        chats_df,
        F.arrow_udf(render_batch, f"text string, loss_spans {_SPANS_SCHEMA}")(
            F.transform("turns", escape_turn)
        ),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse text produced by ``format_chats`` back into turns."""

    def parse_turn(segment: Column) -> Column:
        content = F.substr(segment, F.lit(len(template.opening) + 1))
        role, body = (
            template.unescape(F.substring_index(content, template.separator, count))
            for count in (1, -1)
        )
        return F.struct(role.alias("role"), body.alias("text"))

    return F.transform(
        F.filter(
            F.split(text, re.escape(template.closing)), lambda segment: segment != ""
        ),
        parse_turn,
    )


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span. Uses a UDF, as SQL's ``substr`` rescans from the start per span."""

    def slice_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        span_texts = [
            spans and [full_text[span["start"] : span["end"]] for span in spans]
            for full_text, spans in rows
        ]
        return pa.array(span_texts, pa.list_(pa.string()))

    return F.transform(
        F.arrow_udf(slice_spans, "array<string>")(text, loss_spans),
        ChatTemplate.unescape,
    )
