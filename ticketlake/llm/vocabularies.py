"""A common interface for public tokenizer vocabularies: SentencePiece ``.model`` and ``.tiktoken`` rank files."""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from ticketlake.llm.arrays import lengths_to_offsets
from ticketlake.llm.words import iter_text_chunks

SUFFIXES = (".model", ".tiktoken")

# Pre-tokenization regex for the byte-level rank files. Consuming whitespace 64 characters at a time gives the same
# matches and prevents a stack overflow in the regex engine on very long runs.
_PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64})*\s{1,64}(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    """A loaded tokenizer."""

    encode_words: Callable[[list[str]], list[list[int]]]
    is_fallback: np.ndarray
    """For each token id, whether it is a fallback token that represents raw bytes rather than whole characters."""

    @classmethod
    def load(cls, suffix: str, content: bytes) -> Vocabulary:
        """Load a vocabulary from the contents of a file whose extension is in ``SUFFIXES``."""
        if suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            is_fallback = [
                model.is_byte(token_id) or model.is_unknown(token_id)
                for token_id in range(len(model))
            ]
            return cls(
                lambda words: model.encode(words, num_threads=1), np.array(is_fallback)
            )

        ranks = {
            base64.b64decode(piece): int(rank)
            for piece, rank in map(bytes.split, content.splitlines())
        }
        encode = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary
        is_fallback = np.zeros(max(ranks.values()) + 1, bool)
        is_fallback[list(ranks.values())] = [
            piece.decode(errors="ignore").encode() != piece for piece in ranks
        ]
        return cls(lambda words: [encode(" " + word) for word in words], is_fallback)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word as if preceded by a space. Return the flattened token ids and per-word offsets."""
        ids, lengths = [np.empty(0, np.int32)], []
        for chunk in iter_text_chunks(words, 1 << 17):
            encoded = self.encode_words(chunk.to_numpy(zero_copy_only=False).tolist())
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            lengths += map(len, encoded)
        return np.concatenate(ids), lengths_to_offsets(lengths)
