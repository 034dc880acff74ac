"""Tests for the derived columns of the built-in corpus queries against pure-Python reference implementations."""

import base64
import hashlib
import math
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.build import index_by_key
from tests.llm.test_pii import reference_identifiers
from tests.llm.texts import words_of
from ticketlake.llm import queries
from ticketlake.llm.identifiers import KINDS


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return index_by_key(
        queries.read_corpus(spark, folder).fillna({"text": ""}), "doc_id", "text"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_bpe_round_trip(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BPE_FILE))
    encoded = {doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()}
    assert index_by_key(
        queries.bpe_round_trip(spark, folder),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == {
        doc_id: (len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in encoded.items()
    }


def test_jaccard_join(spark, folder, texts):
    def build_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    shingles = {
        doc_id: build_shingles(words_of(text)) for doc_id, text in texts.items()
    }
    neighbours = {
        a: [
            b
            for b in shingles
            if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
        ]
        for a in shingles
    }
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for _ in shingles:
        cluster_ids = {
            doc_id: min(map(cluster_ids.get, neighbours[doc_id])) for doc_id in shingles
        }
    expected = {
        doc_id: (cluster_ids[doc_id], len(neighbours[doc_id]) - 1)
        for doc_id in shingles
    }
    assert (
        index_by_key(
            queries.jaccard_join(spark, folder), "doc_id", "class_id", "n_links"
        )
        == expected
    )


def test_warc_round_trip(spark, folder):
    expected, first_page_by_payload = {}, {}
    for page_id, html in sorted(
        index_by_key(
            queries.read_corpus(spark, folder, "pages"), "page_id", "html"
        ).items()
    ):
        payload = (html or "").encode()
        first_page_id = first_page_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None)
            if first_page_id == page_id
            else ("revisit", first_page_id)
        )
        expected[page_id] = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        )
    result_df = queries.warc_round_trip(spark, folder)
    assert (
        index_by_key(
            result_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_personal_data(spark, folder, texts):
    def summarise_spans(spans):
        counts = Counter(kind for kind, *_ in spans)
        return *(counts[kind] for kind in KINDS), sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )

    actual = index_by_key(
        queries.personal_data(spark, folder),
        "doc_id",
        *(f"n_{kind}" for kind in KINDS),
        "base_sha256",
    )
    assert actual == {
        doc_id: summarise_spans(reference_identifiers(text))
        for doc_id, text in texts.items()
    }


def test_trigram_scores(spark, folder, texts):
    tokens = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    total = counts.total()

    def compute_unigram_stats(doc_tokens):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        return (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            pytest.approx(score),
        )

    columns = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score")
    actual = index_by_key(queries.trigram_scores(spark, folder), "doc_id", *columns)
    assert actual == {
        doc_id: (held_out[doc_id], *compute_unigram_stats(doc_tokens))
        for doc_id, doc_tokens in tokens.items()
    }
