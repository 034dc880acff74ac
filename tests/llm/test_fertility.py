"""Tests for fertility metrics against the reference tokenisers, and for filtering by quality bands."""

import base64
import math
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tiktoken

from tests.build import index_by_key, records
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, words_of
from ticketlake.llm import fertility, queries

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def files():
    return [queries.get_tokenizer_path(name) for name in queries.FERTILITY_FILES]


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        ),
    }


def test_metrics_match_reference_counts_and_tokenizers(spark, files):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "<b>#1 & $2</b>",
        "да нет yes",
        generate_text(1, 70_000) + generate_text(1, 50),
        None,
    ]
    texts += [
        "information" * 3_000,
        " ".join("\xa0" * n + "a" * (n % 3) for n in range(200)),
    ]
    docs = documents(spark, texts).selectExpr("*", "1 AS n_words", "2 AS script")
    sp_model = sentencepiece.SentencePieceProcessor(model_file=files[0])
    lines = map(bytes.split, Path(files[1]).read_bytes().splitlines())
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
    encoding = tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    reference_tokenizers = [
        (sp_model.encode, sp_model.is_byte),
        (
            lambda word: encoding.encode_ordinary(f" {word}"),
            lambda token_id: "\N{REPLACEMENT CHARACTER}" in encoding.decode([token_id]),
        ),
    ]
    rows = records(fertility.measure(docs, files))
    for text, row in zip(texts, rows, strict=True):
        assert reference_counts(text).items() <= row.items()
        for i, (encode, is_fallback) in enumerate(reference_tokenizers):
            ids = [token_id for word in words_of(text) for token_id in encode(word)]
            total = max(len(ids), 1)
            bits = sum(
                count / total * math.log2(total / count)
                for count in Counter(ids).values()
            )
            entropy = bits / math.log2(min(max(total, 2), 256))
            expected = [
                row["word_chars"] / total,
                sum(map(is_fallback, ids)) / total,
                entropy,
            ]
            assert [row[name][i] for name in fertility.MEASURES] == pytest.approx(
                expected
            )
    assert [rows[i]["script"] for i in (0, 3, 13)] == ["", "LATIN", "CYRILLIC"]


def test_handles_word_of_over_a_million_non_breaking_spaces(spark, files):
    assert index_by_key(
        fertility.measure(documents(spark, ["\xa0" * 1_100_000]), files[1:]),
        "doc_id",
        "n_words",
    ) == {0: 1}


def test_quality_bands_are_computed_per_language(spark, files):
    to_armenian = str.maketrans("kalomitrunesp", "կալոմիտրւնեսպ")
    clean_rows = [{"text": generate_text(n, 200)} for n in range(40)]
    clean_rows += [
        {"text": generate_text(n, 200).translate(to_armenian), "lang": "xc"}
        for n in range(40)
    ]
    clean_rows += [
        {"text": generate_text(50, 200), "lang": None},
        {"text": generate_text(51, 200), "doc_id": None},
    ]
    # Synthetic low-quality texts, keyed by the metric each one should fail.
    outlier_texts = {
        "chars_per_token": " ".join(f"q{n * 7919:x}z{n}" for n in range(300)),
        "fallback_share": " ".join(
            f"{word}\U00013000" for word in words_of(generate_text(60, 300))
        ),
        "token_entropy": " ".join(
            "ka" * (1 + len(word) % 7)
            for word in words_of(generate_text(61, 300, "xb"))
        ),
    }
    rows = clean_rows + [
        {"doc_id": 100 + n, "text": text}
        for n, text in enumerate([*outlier_texts.values(), None, "too few words"])
    ]
    results = index_by_key(
        fertility.assess_quality(documents(spark, rows), files),
        "doc_id",
        "kept",
        "base_failed",
        "outside",
    )
    assert {doc_id for doc_id, (is_kept, *_) in results.items() if not is_kept} == {
        100,
        101,
        102,
        103,
        104,
    }
    assert all(name in results[100 + n][2] for n, name in enumerate(outlier_texts))
    assert [results[doc_id][1] for doc_id in range(100, 105)] == [
        False,
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_keeps_all_rows_when_corpus_is_too_small_for_bands(spark, files, copies):
    assessed_df = fertility.assess_quality(
        documents(spark, [{"doc_id": 1, "text": generate_text(1, 100)}] * copies), files
    )
    assert [row["kept"] for row in records(assessed_df)] == [True] * copies


def test_quality_bands_agree_with_reviewed_labels(spark, sample_dir):
    assessed_df = queries.fertility_rules(spark, sample_dir).filter("NOT base_failed")
    labelled_df = assessed_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.5
