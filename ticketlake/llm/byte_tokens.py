"""Tokenisers that expose each token's bytes, loaded from byte-level BPE ``.json`` or SentencePiece ``.model`` files."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer

from ticketlake.llm import bpe
from ticketlake.llm.arrays import lengths_to_offsets
from ticketlake.llm.words import (
    NON_ASCII_SPACES,
    iter_text_chunks,
    strings_to_buffers,
    strings_from_buffers,
)

_WORDS_PER_TEXT = 64
_PROBE_TEXT = " a  b\n "

EncodeFn = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class ByteTokenizer:
    """A vocabulary file's content and the bytes of each token id. Holds at most ``bpe.MAX_PIECES`` ids."""

    is_sentencepiece: bool
    content: bytes
    pieces: pa.Array

    @classmethod
    def read(cls, path: str) -> ByteTokenizer:
        """Load a vocabulary file.

        Raises ValueError unless encoding the ``spaced_words`` separately gives the same ids as the whole text.
        """
        content = Path(path).read_bytes()
        if not path.endswith(".model"):
            vocabulary = bpe.pieces(path)
            indices = pc.index_in(
                np.arange(pc.max(vocabulary["id"]).as_py() + 1, dtype=np.int32),
                vocabulary["id"],
            )
            return cls(False, content, vocabulary["piece"].take(indices).fill_null(b""))

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        piece_strings = [
            model.id_to_piece(token_id).replace("▁", " ")
            for token_id in range(len(model))
        ]
        preserves_spaces = (
            model.normalize(_PROBE_TEXT).replace("▁", " ") == f" {_PROBE_TEXT}"
        )
        if (
            not preserves_spaces
            or len(piece_strings) > bpe.MAX_PIECES
            or any(re.search(r"\S ", piece) for piece in piece_strings)
        ):
            raise ValueError(
                f"{path} must add a space, keep the others, and have no piece that runs into a next word"
            )
        pieces = [
            bytes.fromhex(piece[3:5]) if model.is_byte(token_id) else piece.encode()
            for token_id, piece in enumerate(piece_strings)
        ]
        return cls(True, content, pa.array(pieces, pa.binary()))

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each token in a sequence."""
        return pc.binary_length(self.pieces).to_numpy().take(ids).cumsum(dtype=np.int64)

    def load(self) -> EncodeFn:
        """Return a function that encodes space-prefixed words, treating special token strings as plain text."""
        if self.is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda words: model.encode(
                [word[1:] for word in words], num_threads=1
            )
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda words: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    def encode(
        self, encoder: EncodeFn, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words' token ids, their offsets, and whether each word round-trips to its original bytes."""
        encoded_chunks = (
            self._encode_some(encoder, chunk)
            for chunk in iter_text_chunks(words, 1 << 15)
        )
        ids, lengths = map(np.concatenate, zip(*encoded_chunks, strict=True))
        (data, starts), offsets = self._bytes_of(ids), lengths_to_offsets(lengths)
        return (
            ids,
            offsets,
            pc.equal(strings_from_buffers(data, starts[offsets]), words).to_numpy(
                zero_copy_only=False
            ),
        )

    def _bytes_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return strings_to_buffers(self.pieces.take(ids).view(pa.string()))

    def _encode_some(
        self, encoder: EncodeFn, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a chunk of words, returning the concatenated token ids and the token count of each word.

        The encoder's per-text overhead is about the cost of one word, so a word ending in visible ASCII is concatenated
        with the next. Tokens are then mapped back to words by byte offset. If the encoder altered any bytes, this falls
        back to encoding each word separately. A lone space (from an empty text) is never concatenated, because
        SentencePiece only emits a token for it after another word.
        """
        data, starts = strings_to_buffers(words)
        last_bytes = data[starts[1:-1] - 1]
        is_lone_space = np.diff(starts[1:]) == 1
        is_boundary = np.concatenate(
            [[True], (last_bytes <= 0x20) | (last_bytes > 0x7E) | is_lone_space, [True]]
        )
        is_boundary[::_WORDS_PER_TEXT] = True
        ids = np.fromiter(
            chain.from_iterable(
                encoder(strings_from_buffers(data, starts[is_boundary]).to_pylist())
            ),
            np.int32,
        )
        decoded_bytes, token_starts = self._bytes_of(ids)
        if np.array_equal(decoded_bytes, data):
            return ids, np.diff(np.searchsorted(token_starts, starts))
        encoded = encoder(words.to_pylist())
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )


def spaced_words(texts: pa.Array) -> pa.LargeListArray:
    """Prepend a space to each text and split it before every space that follows a non-whitespace character.

    No token crosses these boundaries. A trailing space stays attached to the last word.
    """
    space = pa.scalar(" ", texts.type)
    empty_separator = pa.scalar("", texts.type)
    data, offsets = strings_to_buffers(
        pc.binary_join_element_wise(space, texts, empty_separator)
    )
    is_word_start = np.append(data == 0x20, True)
    is_word_start[1:-1] &= data[:-1] > 0x20
    starts_after_non_ascii = (
        np.flatnonzero(is_word_start[1:-1] & (data[:-1] > 0x7F)) + 1
    )
    for space_bytes in NON_ASCII_SPACES:
        preceding_bytes = data.take(
            starts_after_non_ascii[:, None] + np.arange(-len(space_bytes), 0),
            mode="clip",
        )
        is_word_start[
            starts_after_non_ascii[
                preceding_bytes.view(f"S{len(space_bytes)}")[:, 0] == space_bytes
            ]
        ] = False
    is_word_start[offsets[1:] - 1] = False
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(starts, offsets), strings_from_buffers(data, starts)
    )
