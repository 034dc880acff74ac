"""Tests for scores from the sharded tries against a dictionary-based reference trigram model."""

import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.build import index_by_key, values
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, words_of
from ticketlake.llm import lookup, ngram_model, ngram_shards


def reference_scores(train_texts, texts):
    def tokenize(text):
        return [None, *(text or "").encode().lower().split(), None]

    counts = Counter()
    for tokens in map(tokenize, train_texts):
        counts.update(
            [
                *zip(tokens[1:]),
                *zip(tokens, tokens[1:]),
                *zip(tokens, tokens[1:], tokens[2:]),
            ]
        )
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    total = sum(count for ngram, count in counts.items() if len(ngram) == 1)
    for tokens in map(tokenize, texts):
        base_score = score = 0
        for i in range(1, len(tokens)):
            prob = (counts[(tokens[i],)] + 0.5) / (
                total + 0.5 * (successor_counts[()] + 1)
            )
            base_score += math.log10(prob)
            for context in (
                tuple(tokens[i - length : i]) for length in (1, 2) if length <= i
            ):
                if counts[context]:
                    discounted_count = max(counts[(*context, tokens[i])] - 0.75, 0)
                    prob = (
                        discounted_count + 0.75 * successor_counts[context] * prob
                    ) / counts[context]
            score += math.log10(prob)
        num_known = sum(counts[(token,)] > 0 for token in tokens[1:])
        yield len(tokens) - 1, num_known, pytest.approx(base_score), pytest.approx(
            score, rel=0.005, abs=0.01
        )


def test_scores_match_reference_for_ranked_and_hashed_words(
    spark, tmp_path, monkeypatch
):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 300) for n in range(20)),
        *["of the " * 50] * 10,
        generate_text(99, 30_000),
    ]
    reordered_text = " ".join(sorted(words_of(train_texts[10])))
    texts = [
        *train_texts[:11],
        reordered_text,
        train_texts[10].upper(),
        generate_text(50, 400),
        "never seen words",
        train_texts[-1],
    ]
    monkeypatch.setattr(ngram_shards, "_FOLD_ROWS", 500)
    model = ngram_model.fit(
        documents(spark, train_texts),
        str(tmp_path),
        shard_tokens=6_000,
        ranked_words=100,
    )
    assert model == ngram_model.load(spark, str(tmp_path))
    assert (model.shards, model.tokens) == (
        7,
        sum(len(words_of(text)) + 1 for text in train_texts),
    )
    scored_df = ngram_model.score(
        documents(spark, texts).selectExpr("*", "'x' AS score"), model
    )
    actual = index_by_key(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert actual == dict(enumerate(reference_scores(train_texts, texts)))
    assert actual[10][3] > actual[10][2] > actual[11][3]
    with pytest.raises(FileExistsError):
        ngram_model.fit(documents(spark, train_texts), str(tmp_path))


def test_multi_hop_routing_does_not_change_model_or_scores(
    spark, tmp_path, monkeypatch
):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(n, 300) for n in range(20)),
            *["of the " * 50] * 10,
        ],
    ).repartition(3)

    def fit_and_score(fan_out):
        monkeypatch.setattr(lookup, "FAN_OUT", fan_out)
        model_dir = tmp_path / str(fan_out)
        model = ngram_model.fit(
            docs.filter("doc_id % 3 > 0"), str(model_dir), shard_tokens=300
        )
        model_files = {
            file.name: file.read_bytes() for file in model_dir.glob("[tw]*-*")
        }
        return (
            len(lookup.plan_hop_spans(model.shards)),
            model_files,
            sorted(values(ngram_model.score(docs, model, waves=1))),
        )

    (direct_hops, *direct_result), (relayed_hops, *relayed_result) = fit_and_score(
        256
    ), fit_and_score(3)
    assert (direct_hops, relayed_hops) == (1, 3)
    assert direct_result[0] and relayed_result == direct_result


@pytest.mark.parametrize("shards", [1, 256, 257, 15_300, 30_000_000])
def test_destinations_per_sender_do_not_exceed_fan_out(shards):
    empty_ranks = SimpleNamespace(value=(np.empty(0, np.uint64), np.empty(0, np.int64)))
    table = ngram_model._StoredShards(
        ngram_model.NgramModel("", shards, 0, 0),
        empty_ranks,
        lookup.plan_hop_spans(shards),
    )
    _, requests = table.ask(pa.chunked_array([[" ".join(map(str, range(100_000)))]]))
    for span in table.spans[1:]:
        assert 1 < len(requests) <= lookup.FAN_OUT
        _, requests = table.forward([max(requests.values(), key=len)], span)
    assert len(requests) <= lookup.FAN_OUT and max(requests) < shards


def test_empty_model_treats_all_tokens_as_unknown(spark, tmp_path):
    model = ngram_model.fit(documents(spark, []), str(tmp_path))
    docs = documents(spark, [{"doc_id": None, "text": "a b"}] * 2)
    assert values(ngram_model.score(docs, model)) == [(None, 3, 0, 0, 0)] * 2


def test_load_raises_for_incomplete_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ngram_model.load(spark, str(tmp_path))
