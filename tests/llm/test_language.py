"""Tests for language identification: model correctness, held-out accuracy and outlier rejection."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.build import records, values
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from ticketlake.llm import language, queries


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        {"text": generate_text(n, 20 + 5 * n, lang), "lang": lang}
        for lang in SYLLABLES
        for n in range(40)
    ]
    rows += [rows[0]] * 200
    rows += [
        {"text": "нет метки", "lang": None},
        {"text": None, "lang": "xc"},
        {"text": "1", "lang": "xc"},
    ]
    return language.fit(documents(spark, rows), sample_texts=30)


@pytest.mark.parametrize("context", ["ka", "zz", "\0k"])
def test_next_character_probabilities_sum_to_one(context):
    ngrams, ngram_indices, _ = language._extract_ngrams(
        pa.array([generate_text(1, 300)]), 3
    )
    model = language._fit_kneser_ney(ngrams, np.bincount(ngram_indices))
    size = language._ALPHABET_SIZE
    query_ngrams = np.column_stack(
        [*(np.full(size, ord(char)) for char in context), np.arange(size)]
    ).astype(np.uint32)
    assert np.exp2(
        -language._compute_entropies(
            model, query_ngrams, np.arange(size), np.arange(size + 1)
        )
    ).sum() == pytest.approx(1)


def test_cross_entropies_match_recursive_definition():
    def extract_trigrams(text):
        symbols = "  " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        return [symbols[i : i + 3] for i in range(len(symbols) - 2)]

    def probability(ngram, counts):
        if not ngram:
            return 1 / language._ALPHABET_SIZE
        lower_order_prob = probability(
            ngram[1:], Counter(observed[1:] for observed in counts)
        )
        context_counts = [
            count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
        ]
        return (
            (
                max(counts[ngram] - 0.75, 0)
                + 0.75 * len(context_counts) * lower_order_prob
            )
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    train_text = generate_text(1, 300)
    test_texts = [generate_text(2, 20), generate_text(3, 5, "xb"), "Ka, 12 ЖУК"]
    ngrams, ngram_indices, _ = language._extract_ngrams(pa.array([train_text]), 3)
    actual = language._compute_entropies(
        language._fit_kneser_ney(ngrams, np.bincount(ngram_indices)),
        *language._extract_ngrams(pa.array(test_texts), 3),
    )
    counts = Counter(extract_trigrams(train_text))
    expected = [
        np.mean(
            [-math.log2(probability(ngram, counts)) for ngram in extract_trigrams(text)]
        )
        for text in test_texts
    ]
    assert actual == pytest.approx(expected)


def test_identifies_unseen_texts_regardless_of_label_and_case(spark, identifier):
    texts = [
        (lang, generate_text(100 + n, num_words, lang))
        for lang in SYLLABLES
        for n, num_words in enumerate((3, 30, 300, 200_000))
    ]
    texts.append(("xb", generate_text(7, 40, "xb").upper() + " 12345 !!!"))
    docs = documents(
        spark, [{"text": text, "lang": "wrong"} for _, text in texts]
    ).selectExpr("*", "'x' AS score")
    predictions = records(language.identify_language(docs, identifier).drop("text"))
    assert identifier.languages == ["xa", "xb"]
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        (lang, False) for lang, _ in texts
    ]
    assert all(0.9 < row["score"] <= 1 for row in predictions)


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    foreign_texts = [
        "The weather has been very dry this year.",
        "Погода в этом году очень сухая.",
    ]
    docs = documents(
        spark,
        [
            *foreign_texts,
            None,
            "",
            "12 + 3 🙂",
            *[{"doc_id": None, "text": generate_text(99, 50)}] * 2,
        ],
    )
    predictions = values(
        language.identify_language(docs, identifier),
        "lang_pred",
        "score",
        "cross_entropy",
    )
    assert all(lang in SYLLABLES and score < 0.1 for lang, score, _ in predictions[:2])
    assert predictions[2:5] == [("und", 0, None)] * 3
    assert values(language.drop_rejected(docs, identifier)) == values(docs)[5:]


@pytest.mark.parametrize("kind", ["gibberish", "foreign"])
def test_rejection_threshold_is_robust_to_a_few_mislabelled_texts(spark, kind):
    # The gibberish and the incorrect labels are synthetic test data.
    gibberish = [
        "".join(random.Random(n).choices(string.ascii_lowercase + "    ", k=400))
        for n in range(12)
    ]
    mislabelled_texts = (
        gibberish
        if kind == "gibberish"
        else [generate_text(n, 150, "xb") for n in range(12)]
    )
    docs = documents(
        spark, [generate_text(n, 20 + n) for n in range(200)] + mislabelled_texts
    )
    assert sorted(
        values(language.drop_rejected(docs, language.fit(docs)), "doc_id")
    ) == list(range(200))


def test_near_duplicate_majority_does_not_make_other_texts_outliers(spark):
    docs = documents(
        spark,
        [
            (
                f"{generate_text(0, 150)} {generate_text(n, 3)} {n}"
                if n >= 30
                else generate_text(n, 150)
            )
            for n in range(200)
        ],
    )
    assert language.drop_rejected(docs, language.fit(docs)).count() == 200


def test_predictions_are_independent_of_row_order(spark, identifier):
    forward_df, reversed_df = (
        language.identify_language(
            documents(spark, EDGE_CASE_TEXTS[::step]), identifier
        )
        for step in (1, -1)
    )
    assert (
        values(forward_df, "lang_pred", "cross_entropy")
        == values(reversed_df, "lang_pred", "cross_entropy")[::-1]
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], ("und", 0, False)), (["xb", "xa"], ("xa", 0.5, False))],
    ids=["no rows", "a tie"],
)
def test_fit_handles_empty_or_minimal_training_data(spark, labels, expected):
    model = language.fit(
        documents(spark, [{"text": "same", "lang": lang} for lang in labels])
    )
    assert values(
        language.identify_language(documents(spark, ["word"]), model),
        "lang_pred",
        "score",
        "rejected",
    ) == [expected]


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).join(
        queries.read_corpus(spark, sample_dir), "doc_id"
    )
    accuracy, rejection_rate = (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(int(rejected))")
        .first()
    )
    assert accuracy > 0.98 and rejection_rate < 0.01
