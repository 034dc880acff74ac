"""Test the models trained without manual labels: the place tagger and word vectors. All places and texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.build import index_by_key, records, table, values
from ticketlake.functions.text import words
from ticketlake.models import annotator, place_tagger, word_vectors
from ticketlake.models.word_vectors import TrainingConfig
from ticketlake.operators import emails, skew
from ticketlake.plans import learning, training
from ticketlake.queries.emails import is_held_out_place
from ticketlake.sources.tables import create_local_df, read_table


def read_metrics(spark, lake, version):
    scores_df = training.read_scores(spark, lake.models, version, "a")
    return {
        (model, metric): value
        for model, metric, value in values(
            scores_df, "model_version", "metric", "value"
        )
    }


def make_emails_df(spark, *texts):
    rows = [
        (f"m{n}", *(text if isinstance(text, tuple) else (None, text)))
        for n, text in enumerate(texts)
    ]
    return create_local_df(spark, "event_id string, subject string, body string", rows)


def test_tagger_outperforms_pattern_baseline_on_held_out_places(
    spark, sample_dir, lake
):
    deduplicated_df = emails.deduplicate_emails(
        emails.flatten(read_table(spark, sample_dir, "raw_emails"))
    )
    names_df = read_table(spark, sample_dir, "entity_names")
    tags = records(
        learning.tag_places(
            deduplicated_df, names_df, lake.models, "a", is_held_out_place
        )
    )
    metrics = read_metrics(spark, lake, place_tagger.MODEL_VERSION)
    version = place_tagger.MODEL_VERSION
    assert (
        metrics[version, "precision"] > 0.8
        and min(metrics[version, "recall"], metrics[version, "held_out_recall"]) > 0.95
    )
    assert (
        metrics[version, "held_out_f1"]
        > metrics[annotator.MODEL_VERSION, "held_out_f1"]
    )
    assert len({(tag["event_id"], tag["name"]) for tag in tags}) == len(tags)
    assert all(
        0.5 <= tag["score"] <= 1
        and not (tag["listed"] and tag["name"].split()[-1] < "g")
        for tag in tags
    )


def test_saved_tagger_detects_unseen_multiword_places_and_ignores_person_names(
    spark, lake
):
    known_places = [
        prefix + name
        for prefix in ("", "Villa ", "Puerto ", "Alto ")
        for name in ("Mira", "Sola", "Runa", "Tela")
    ]
    templates = [
        "Vivo en {}, sin agua.",
        "Hay un hueco en {} desde ayer.",
        "Hablé con Ana Prueba en enero. Sigo en {}.",
    ]
    corpus_df = make_emails_df(
        spark,
        *(
            template.format(name)
            for template in templates
            for name in [*known_places, "Loma Nueva", "Zarco"]
        ),
        None,
    )
    names_df = table(
        spark,
        "entity_names",
        [{"entity": "quarter:1", "name": name} for name in known_places],
    )
    suggestions_df = learning.suggest_places(
        learning.tag_places(corpus_df, names_df, lake.models, "a")
    )
    assert index_by_key(suggestions_df, "name", "emails_count") == {
        "loma nueva": 3,
        "zarco": 3,
    }

    unseen_df = make_emails_df(
        spark,
        *[
            (
                "Sigo en Peñón",
                "Hablé con Luis Ejemplo en marzo. Vivo en Campo Añil, sin luz.",
            )
        ]
        * 2,
    )
    tags = sorted(
        values(
            place_tagger.tag(
                learning.load_place_tagger(lake.models, "a"),
                place_tagger.extract_passages(unseen_df),
            )
        )
    )
    assert [tag[1] for tag in tags] == ["campo anil", "penon"] * 2
    assert [tag[2] for tag in tags[:2]] == [tag[2] for tag in tags[2:]]
    with pytest.raises(ValueError, match="no text names a place"):
        learning.tag_places(unseen_df, names_df, lake.models, "b")


def test_tagger_tokens_match_words_tokenizer(spark):
    edge_cases = (
        "¿Straße n.º 5?",
        "Informacio\N{COMBINING ACUTE ACCENT}n İ🙏ya\nÑU",
        "",
        " ...",
        "a" * 50_000,
    )
    passages_df = place_tagger.extract_passages(make_emails_df(spark, *edge_cases))
    assert values(passages_df, "words") == values(
        passages_df.select(words("text").alias("words")), "words"
    )


def make_corpus_df(spark, sentences):
    return create_local_df(spark, "words array<string>", zip(sentences))


def test_ppmi_and_word_vectors_match_numpy_reference(spark):
    rng = random.Random(0)
    topics = (["agua", "tubo", "fuga", "llave"], ["bus", "ruta", "parada", "pasaje"])
    sentences = [
        rng.choices([*rng.choice(topics), "el"], k=rng.randint(1, 8))
        for _ in range(200)
    ]
    sentences.append(["el", "raro"])
    cooccurrences, marginals = Counter(), Counter()
    for sentence in sentences:
        for i, word in enumerate(sentence):
            for j, context in enumerate(sentence):
                window_weight = max(0, 5 - abs(i - j)) * (i != j)
                cooccurrences[word, context] += window_weight
                marginals[word] += window_weight
    vocabulary = sorted(marginals.keys() - {"raro"})
    lift = [
        [
            cooccurrences[a, b] * marginals.total() / marginals[a] / marginals[b]
            for b in vocabulary
        ]
        for a in vocabulary
    ]
    expected_ppmi = np.log(np.maximum(lift, 1))
    actual_ppmi = {
        (a, b): weight
        for a, b, weight in values(
            word_vectors.compute_ppmi(make_corpus_df(spark, sentences))
        )
    }
    assert np.allclose(
        [[actual_ppmi.get((a, b), 0) for b in vocabulary] for a in vocabulary],
        expected_ppmi,
    )

    vectors_by_word = index_by_key(
        word_vectors.train_word_vectors(
            make_corpus_df(spark, sentences), TrainingConfig(size=16)
        ),
        "word",
        "vector",
    )
    left_vectors, singular_values, _ = np.linalg.svd(expected_ppmi)
    reference = (left_vectors * np.sqrt(singular_values))[
        [vocabulary.index(word) for word in vectors_by_word]
    ]
    reference = reference / np.linalg.norm(reference, axis=1, keepdims=True)
    vectors = np.array(list(vectors_by_word.values()))
    assert np.allclose(vectors @ vectors.T, reference @ reference.T, atol=1e-3)
    assert (
        np.dot(vectors_by_word["agua"], vectors_by_word["fuga"])
        > 0.5
        > 0.1
        > np.dot(vectors_by_word["agua"], vectors_by_word["bus"])
    )


@pytest.mark.parametrize(
    "most_broadcast", [skew.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)
def test_every_ticket_with_tokens_is_embedded(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    requests = [
        {"ticket_id": "both", "subject": "Agua, agua", "body": "ÁGUA"},
        {"ticket_id": "mute", "body": "¿?"},
    ]
    message_rows = [("both", "CITIZEN", "bus " * 4)] * 2 + [
        ("rare", "CITIZEN", "zzz"),
        ("answered", "AGENT", "agua"),
    ]
    messages = table(
        spark,
        "messages",
        [dict(zip(("ticket_id", "role", "text"), row)) for row in message_rows],
    )
    texts = word_vectors.ticket_texts(table(spark, "request_texts", requests), messages)
    vectors = create_local_df(
        spark, "word string, vector array<float>", [("agua", [1, 0]), ("bus", [0, 1])]
    )
    embeddings = index_by_key(
        word_vectors.embed(texts, vectors, 2), "ticket_id", "embedding"
    )
    assert embeddings == {"both": pytest.approx([0.6, 0.8]), "rare": [0, 0]}


def test_trained_embeddings_predict_type_of_held_out_tickets(spark, sample_dir, lake):
    requests_df = read_table(spark, sample_dir, "request_texts")
    rows = records(
        learning.train_ticket_embeddings(
            requests_df, read_table(spark, sample_dir, "messages"), lake, "a"
        )
    )
    labels = index_by_key(
        requests_df.dropna(subset=["true_type"]), "ticket_id", "true_type"
    )
    held_out = [row for row in rows if row["held_out"] and row["ticket_id"] in labels]
    accuracy = sum(
        row["predicted_type"] == labels[row["ticket_id"]] for row in held_out
    ) / len(held_out)
    assert accuracy >= 0.7 > 0.5 > max(Counter(labels.values()).values()) / len(labels)
    version = word_vectors.MODEL_VERSION
    assert read_metrics(spark, lake, version)[version, "accuracy"] == pytest.approx(
        accuracy
    )
    assert all(
        len(row["embedding"]) == TrainingConfig.size
        and all(map(math.isfinite, row["embedding"]))
        for row in rows
    )
    assert learning.EMBEDDINGS.read(spark, lake.silver, "a").count() == len(rows)
    assert training.load_classifier(lake.models, version, "type", "a")
