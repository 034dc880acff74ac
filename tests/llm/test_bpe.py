"""Test BPE encoding via the word lookup table against whole-text encoding with the ``tokenizers`` library."""

import random
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.build import values
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.settings import changed_settings
from ticketlake.llm import bpe, lookup
from ticketlake.llm.arrays import pack, unpack
from ticketlake.llm.queries import BPE_FILE, get_tokenizer_path
from ticketlake.session import get_shuffle_partitions
from ticketlake.sources.tables import create_local_df


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(BPE_FILE)


@pytest.mark.parametrize("fan_out", [lookup.FAN_OUT, 2], ids=["direct", "relayed"])
def test_ids_and_decoded_text_match_reference_across_blocks(
    spark, vocabulary, monkeypatch, fan_out
):
    monkeypatch.setattr(lookup, "FAN_OUT", fan_out)
    rng = random.Random(1)
    fragments = [*"ab1. '\n\t\u00a0\u2028é", "'s", "  ", "<|endoftext|>"]
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(1, 20_000)]
        + ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    )
    rows = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    rows += [
        rows[3],
        {"doc_id": 3, "text": "same id"},
        {"doc_id": None, "text": "no id"},
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "1 AS ids", "2 AS block", "3 AS shard"
    )
    monkeypatch.setattr(bpe._WordTable, "block_bytes", 1)
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 60}):
        actual = values(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = [
        (row["doc_id"], tokenizer.encode(row["text"] or "").ids, row["text"] or "")
        for row in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_shard_count_scales_with_distinct_words_and_word_length(spark):
    def estimate_shards(*texts):
        return bpe._estimate_shard_count(
            documents(spark, texts), F.split("text", " "), shard_words=100
        )

    num_partitions = get_shuffle_partitions(spark)
    assert estimate_shards("the " * 20_000) == num_partitions
    assert estimate_shards(" ".join(map(str, range(20_000)))) == pytest.approx(
        200, rel=0.15
    )
    assert 100 < estimate_shards("x" * 640_000) <= 100 + num_partitions


def test_decode_matches_reference_for_arbitrary_ids(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    rng = random.Random(2)
    id_lists = [
        list(range(50_257)),
        [70_000, 64],
        *(rng.choices(range(256), k=9) for _ in range(200)),
    ]
    encoded_df = create_local_df(
        spark,
        "doc_id long, ids array<int>",
        enumerate([*id_lists, None, [], [None, 64]]),
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "", "a"]
    assert values(bpe.decode(encoded_df.coalesce(2), vocabulary), "decoded") == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, vocabulary, texts):
    decoded_df = bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
    assert values(decoded_df, "ids", "decoded") == [([], "")] * len(texts)


def test_rejects_tokenizer_incompatible_with_per_word_encoding(spark):
    with pytest.raises(ValueError, match="no normalizer"):
        bpe.encode(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))


def test_splits_words_at_start_of_any_whitespace_run():
    spaces = [
        char
        for char in map(chr, range(0x3001))
        if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
    ]
    rng = random.Random(3)
    alphabet = [*spaces, *"ab \x00\x1c\u00a1\u00e0\u180e\u200b\u2020\u3001🙂" * 3]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    whitespace = "".join(spaces)
    expected = [
        re.findall(f"[{whitespace}]*[^{whitespace}]+|[{whitespace}]+", text)
        for text in texts
    ]
    assert bpe.split_with_leading_spaces(pa.array(texts)).to_pylist() == expected


def test_task_loads_tokenizer_once_and_batches_uncached_words(
    spark, vocabulary, monkeypatch
):
    tokenizer = Tokenizer.from_file(vocabulary)
    mock_tokenizer_cls = Mock()
    mock_tokenizer_cls.from_str.return_value = tokenizer_spy = Mock(wraps=tokenizer)
    monkeypatch.setattr(bpe, "join_by_position", lambda docs, content, table: table)
    word_table = bpe.encode(documents(spark, []), vocabulary)
    monkeypatch.setattr(bpe, "Tokenizer", mock_tokenizer_cls)
    words = [f" w{n}" for n in range(640)]
    request = pack(
        np.frombuffer("".join(words).encode(), np.uint8),
        np.array(list(map(len, words)), np.int32),
    )
    for shard in range(2):
        handle_requests = word_table.open(shard)
        for response in handle_requests([request, request]) + handle_requests(
            [request]
        ):
            assert unpack(response)[0].tolist() == tokenizer.encode("".join(words)).ids
    texts = [
        text
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for text in call.args[0]
    ]
    assert (mock_tokenizer_cls.from_str.call_count, len(texts), "".join(texts)) == (
        1,
        20,
        "".join(words) * 2,
    )
