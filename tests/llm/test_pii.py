"""Tests for detecting and redacting identifiers and the terms that reveal them. All names, numbers and addresses are synthetic."""

import math
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.build import index_by_key, values
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from ticketlake.llm import pii
from ticketlake.llm.identifiers import find_identifiers

CARD_NUMBER = "4111 1111 1111 1111"


def reference_identifiers(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(match):
        reversed_digits = extract_digits(match)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
        )
        return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def reference_disclosures(texts):
    term_doc_counts = Counter()
    entity_doc_counts = Counter()
    pair_doc_counts = Counter()
    near_entity_doc_counts = Counter()
    for text in filter(None, texts):
        spans, words = [span[1:] for span in reference_identifiers(text)], list(
            re.finditer(r"[^\W_]+", text)
        )
        non_entity_words = [
            word
            for word in words
            if not any(
                start <= word.start() and word.end() <= end for start, end in spans
            )
        ]
        pairs = set()
        for start, end in spans:
            position = sum(word.start() < start for word in non_entity_words)
            pairs |= {
                (text[start:end], word[0].lower())
                for word in non_entity_words[max(position - 10, 0) : position + 10]
            }
        term_doc_counts.update({word[0].lower() for word in words})
        entity_doc_counts.update({text[start:end] for start, end in spans})
        pair_doc_counts.update(pairs)
        near_entity_doc_counts.update({term for _, term in pairs})
    for (entity, term), pair_count in pair_doc_counts.items():
        if near_entity_doc_counts[term] > 1:
            prob_given_term = (
                (1 - 0.05 ** (near_entity_doc_counts[term] - 1))
                * pair_count
                / term_doc_counts[term]
            )
            yield 1 + math.log2(prob_given_term) / math.log2(
                len(texts) / entity_doc_counts[entity]
            )


@settings(max_examples=1_500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+-( é🙂017",
                "256",
                "0009",
                "a@b.c",
                "1.2.3",
                "+1 555 01",
                CARD_NUMBER,
            ]
        )
    ).map("".join)
)
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == reference_identifiers(text)


@pytest.mark.parametrize("unit", ["1", "a", "1 ", "1.", "@a", "+1(", "a@b.c "])
def test_find_identifiers_runs_in_linear_time_on_repetitive_input(unit):
    start_time = time.process_time()
    find_identifiers(unit * 200_000 + "@")
    assert time.process_time() - start_time < 10


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        f"{generate_text(n, 8)} Quillon writes from q@mail.example {generate_text(n + 50, 8)}"
        for n in range(3)
    ]
    texts += [
        f"{generate_text(n, 8)} Vextra has +1 555 010 0000 {generate_text(n + 50, 8)}"
        for n in range(3, 6)
    ]
    texts += [
        "Ask 🙂 VEXTRA.",
        *["a copied passage with 10.0.0.1 in it"] * 3,
        f"10.0.0.2 {CARD_NUMBER}",
        "1.2.3.4@b.example",
    ]
    texts += [
        "Zorbel writes from 10.0.0.3",
        "a copied passage with 4111 or 1111 in it",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_text(n, 300)} writes from has" for n in range(len(texts), 192)
    ]
    docs = documents(spark, texts).selectExpr("*", "1 AS terms", "2 AS digest")
    return texts, docs, pii.find_revealing_terms(docs)


def test_disclosure_is_fraction_of_entity_information_revealed(corpus):
    texts, _, terms = corpus
    high_support_scores, low_support_scores = (
        sorted(values(terms.filter(condition), "disclosure"))
        for condition in ("NOT is_thin", "is_thin")
    )
    assert high_support_scores == pytest.approx(
        [(6 + math.log2(0.9975 * fraction)) / 6 for fraction in (3 / 4, 1)]
    )
    assert sorted(high_support_scores + low_support_scores) == pytest.approx(
        sorted(score for score in reference_disclosures(texts) if score >= 0.8)
    )


@pytest.mark.parametrize("most_broadcast", [pii.MAX_BROADCAST_TERMS, 0])
def test_redacts_revealing_terms_everywhere_and_preserves_clean_texts(
    corpus, monkeypatch, most_broadcast
):
    texts, docs, terms = corpus
    monkeypatch.setattr(pii, "MAX_BROADCAST_TERMS", most_broadcast)
    sanitised_df = pii.sanitise(docs, terms=terms)
    assert sanitised_df.columns == [*docs.columns, "spans"]
    actual = index_by_key(sanitised_df, "doc_id", "text", "spans")
    assert actual[0][0] == texts[0].replace("Quillon", "").replace(
        "q@mail.example", "[EMAIL]"
    )
    assert [span["kind"] for span in actual[0][1]] == ["email", "term"]
    assert "[NAME] has [PHONE]" in actual[3][0]
    assert actual[6] == ("Ask 🙂 [NAME].", [{"kind": "term", "start": 6, "end": 12}])
    redacted_passage = "[WORD] [WORD] [WORD] [WORD] [IP] [WORD] [WORD]"
    assert [actual[n][0] for n in (7, 10, 11)] == [
        redacted_passage,
        "[IP] [CARD]",
        "[EMAIL]",
    ]
    assert actual[12][0] == "Zorbel writes from [IP]"
    assert [actual[n] for n in range(13, len(texts))] == [
        (text, []) for text in texts[13:]
    ]


@pytest.fixture(params=[pii.MAX_BROADCAST_TERMS, 0], ids=["broadcast", "joined"])
def sanitised(spark, monkeypatch, request):
    """Return a function that sanitises texts in a corpus padded with 500 documents free of names and identifiers."""
    monkeypatch.setattr(pii, "MAX_BROADCAST_TERMS", request.param)

    def sanitise_with_padding(texts):
        text_by_id = dict(
            values(
                pii.sanitise(documents(spark, texts + ["regards ask"] * 500)),
                "doc_id",
                "text",
            )
        )
        return [text_by_id[n] for n in range(len(texts))]

    return sanitise_with_padding


def test_redacts_name_in_duplicated_signature_despite_one_occurrence_elsewhere(
    sanitised,
):
    texts = ["Regards Quillon q@mail.example"] * 20 + ["Ask Quillon"]
    assert sanitised(texts) == ["Regards  [EMAIL]"] * 20 + ["Ask Quillon"]


def test_redacts_name_linked_to_two_identifiers_only_in_documents_containing_either(
    sanitised,
):
    distant_name = "Vextra " + "ask " * 10
    texts = [
        "Vextra v@mail.example",
        f"{distant_name}Vextra +1 555 010 0000",
        f"{distant_name}10.0.0.1",
    ]
    assert sanitised(texts) == [
        "[NAME] [EMAIL]",
        f"[NAME] {'ask ' * 10}[NAME] [PHONE]",
        f"{distant_name}[IP]",
    ]


def test_preserves_words_seen_once_near_any_number_of_identifiers(sanitised):
    templates = [
        "Restart your router, then open {} and choose wireless settings.",
        "Ping {} or else {} twice",
    ]
    input_texts = [
        templates[0].format("192.168.0.1"),
        templates[1].format("10.0.0.1", "10.0.0.2"),
    ]
    assert sanitised(input_texts) == [
        template.replace("{}", "[IP]") for template in templates
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_entity_in_every_document_has_no_revealing_terms(spark, count):
    rows = [
        {"doc_id": None, "text": f"office {'x' * n} a@b.example"} for n in range(count)
    ]
    assert values(pii.sanitise(documents(spark, rows)), "text") == [
        f"office {'x' * n} [EMAIL]" for n in range(count)
    ]
