"""Test merge-path token alignment against a reference that compares byte ranges of whole-text encodings."""

import hashlib
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.build import records, values
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.settings import changed_settings
from ticketlake.llm import alignment, bpe, merge_path
from ticketlake.llm.queries import (
    BPE_FILE,
    PIECE_FILE,
    read_corpus,
    token_alignment,
    get_tokenizer_path,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "ends with a space ",
    "two at the end  ",
    "a\u00a0 b\u0085  c\u3000 \nd\u2028  é à 🙂 e\x1c  f",
    "<s> and </s> are plain, <0x41> too",
    "the block ▁ comes back as a space",
    generate_text(1, 20_000),
    *(generate_text(seed, 40, "xb") for seed in range(30)),
]
ROWS = [{"doc_id": n, "text": text} for n, text in enumerate(TEXTS)]
ROWS += [ROWS[-1], {"doc_id": 3, "text": "same id"}, {"doc_id": None, "text": "no id"}]


@pytest.fixture(scope="module")
def pair(spark):
    return alignment.TokenizerPair.read(
        spark, get_tokenizer_path(BPE_FILE), get_tokenizer_path(PIECE_FILE)
    )


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
    tokenizer_a.encode_special_tokens = True
    a_bytes = dict(zip(*bpe.pieces(get_tokenizer_path(BPE_FILE)).to_pydict().values()))
    return (
        tokenizer_a,
        a_bytes,
        sentencepiece.SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_FILE)),
    )


def reference_tokens(text):
    """Encode the whole text with both tokenizers and return the ``(id, bytes)`` of each one's tokens."""
    tokenizer_a, a_bytes, tokenizer_b = libraries()

    def get_b_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    prefixed = f" {text or ''}"
    encodings = [(n, a_bytes[n]) for n in tokenizer_a.encode(prefixed).ids], [
        (n, get_b_bytes(n)) for n in tokenizer_b.encode(text or "")
    ]
    return (
        encodings
        if all(
            b"".join(data for _, data in tokens) == prefixed.encode()
            for tokens in encodings
        )
        else ([], [])
    )


def reference_alignment(rows):
    """Compute the expected alignment, linking two tokens if their byte ranges overlap."""
    results, pair_counts = [], Counter()
    for row in rows:
        a, b = reference_tokens(row["text"])
        links = sorted(
            set(
                zip(
                    *(
                        [n for n, (_, data) in enumerate(tokens) for _ in data]
                        for tokens in (a, b)
                    )
                )
            )
        )
        boundaries = [
            {
                end: n
                for n, end in enumerate(
                    accumulate((len(d) for _, d in tokens), initial=0)
                )
            }
            for tokens in (a, b)
        ]
        groups = [
            "|".join(
                ",".join(str(n) for n, _ in tokens[index[start] : index[stop]])
                for tokens, index in zip((a, b), boundaries)
            )
            for start, stop in pairwise(
                sorted(boundaries[0].keys() & boundaries[1].keys())
            )
        ]
        id_pairs = [(a[i][0], b[j][0]) for i, j in links]
        pair_counts.update(id_pairs)
        summary = (row["doc_id"], len(a), len(b), len(groups), len(links))
        results.append(
            (
                (
                    *summary,
                    [i for i, _ in links],
                    [j for _, j in links],
                    ";".join(groups),
                ),
                id_pairs,
            )
        )
    max_counts = {
        b_id: count
        for (_, b_id), count in sorted(pair_counts.items(), key=lambda entry: entry[1])
    }
    return [
        (
            *row,
            sum(pair_counts[pair] == max_counts[pair[1]] for pair in id_pairs),
            sum(map(pair_counts.get, id_pairs)),
        )
        for row, id_pairs in results
    ]


@settings(max_examples=300)
@given(st.sets(st.integers(1, 39)), st.sets(st.integers(1, 39)), st.integers(1, 90))
def test_finds_all_overlaps_and_groups_for_any_segment_size(
    a_boundaries, b_boundaries, steps
):
    a, b = ([0, *sorted(boundaries), 40] for boundaries in (a_boundaries, b_boundaries))
    overlaps = merge_path.find_overlaps(np.array(a[1:]), np.array(b[1:]), steps)
    spans = [list(enumerate(pairwise(offsets))) for offsets in (a, b)]
    expected = [
        (i, j)
        for i, a_span in spans[0]
        for j, b_span in spans[1]
        if a_span[0] < b_span[1] and b_span[0] < a_span[1]
    ]
    assert list(zip(overlaps.link_a, overlaps.link_b)) == expected
    shared_offsets = sorted(set(a) & set(b))
    assert (
        [a[n] for n in overlaps.group_offsets_a]
        == [b[n] for n in overlaps.group_offsets_b]
        == shared_offsets
    )


def test_diagonals_balance_work_when_one_token_overlaps_thousands():
    diagonals = np.arange(0, 5002, 100)
    crossings = merge_path.find_diagonal_crossings(
        np.array([2500, 5000]), np.arange(1, 5001), diagonals
    )
    assert crossings.tolist() == [int(diagonal >= 2500) for diagonal in diagonals]


@pytest.mark.parametrize(
    ("most_broadcast", "steps"), [(alignment.MAX_BROADCAST_PAIRS, 32), (-1, 3)]
)
def test_links_groups_and_counts_match_reference(
    spark, pair, monkeypatch, most_broadcast, steps
):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", most_broadcast)
    monkeypatch.setattr(alignment, "_BLOCK_BYTES", 2000)
    docs = documents(spark, ROWS).selectExpr(
        "*", "1 AS a_ids", "2 AS groups", "3 AS row"
    )
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        actual = values(
            alignment.align(
                alignment.tokenise(docs, pair), replace(pair, piece_steps=steps)
            )
        )
    assert sorted(actual, key=repr) == sorted(reference_alignment(ROWS), key=repr)
    untokenised = {TEXTS[row[0]] for row in actual if not row[1]}
    assert untokenised == {None, "", "the block ▁ comes back as a space"}


def test_marks_all_tied_pairs_as_best_and_handles_unseen_pairs(spark, pair):
    tokens_df = alignment.tokenise(documents(spark, ["a    b"]), pair)
    counts_df = alignment.count_token_pairs(tokens_df, pair)
    max_links = dict(values(counts_df.groupBy("b_id").max("links")))
    assert all(
        row["is_best"] == (row["links"] == max_links[row["b_id"]])
        for row in records(counts_df)
    )
    aligned_df = alignment.align(
        alignment.tokenise(documents(spark, ["a house"]), pair), pair, counts_df
    )
    assert values(aligned_df, "n_links", "n_best", "count_sum") == [(2, 1, 1)]


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, pair):
    assert alignment.align(
        alignment.tokenise(documents(spark, []), pair), pair
    ).isEmpty()
    null_text_df = alignment.align(
        alignment.tokenise(documents(spark, [None]), pair), pair
    )
    assert values(null_text_df) == [(0, 0, 0, 0, 0, [], [], "", 0, 0)]
    with pytest.raises(ValueError, match="normalizer"):
        alignment.TokenizerPair.read(
            spark,
            get_tokenizer_path("word_bpe_49k.json"),
            get_tokenizer_path(PIECE_FILE),
        )


def test_token_alignment_query_matches_reference_digests(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (*row[:5], *row[8:], row[7] and hashlib.sha256(row[7].encode()).hexdigest())
        for row in reference_alignment(records(read_corpus(spark, data_dir)))
    ]
    assert sorted(values(token_alignment(spark, data_dir))) == sorted(expected)


@pytest.mark.parametrize("nothing", [None, ""])
def test_null_or_empty_text_gets_no_tokens_from_previous_row(spark, pair, nothing):
    rows = [
        {"doc_id": n, "text": text}
        for n, text in enumerate(["two  spaces", "one word", nothing])
    ]
    actual = values(
        alignment.align(
            alignment.tokenise(documents(spark, rows).coalesce(1), pair), pair
        )
    )
    assert sorted(actual) == reference_alignment(rows)
    assert max(actual) == (2, 0, 0, 0, 0, [], [], "", 0, 0)
