"""Tests for model quality on held-out data, label leakage and robustness to input variations."""

import json
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.build import index_by_key, records, table, ticket, values
from tests.compare import assert_matches_sql
from ticketlake.models import (
    annotator,
    breach_risk,
    classifiers,
    directory,
    keywords,
    themes,
)
from ticketlake.models.fitting import is_held_out
from ticketlake.operators import skew
from ticketlake.plans import training
from ticketlake.plans.layout import PREDICTIONS
from ticketlake.sources.tables import read_table


def texts(spark, *bodies):
    return table(
        spark,
        "request_texts",
        [{"ticket_id": f"t{n}", "body": body} for n, body in enumerate(bodies)],
    )


def accuracy(predictions, labels, target="type"):
    held_out_df = predictions.join(labels, "ticket_id").where(is_held_out())
    return held_out_df.agg(
        F.avg((F.col(f"predicted_{target}") == F.col(f"true_{target}")).cast("int"))
    ).first()[0]


def read_metrics(spark, models_dir, version):
    metrics_df = training.read_scores(spark, models_dir, version, "a")
    return {
        row[:3]: row[3]
        for row in values(metrics_df, "model_version", "target", "metric", "value")
    }


@pytest.fixture(scope="module")
def reviewed(spark, sample_dir):
    return read_table(spark, sample_dir, "request_texts")


@pytest.fixture(scope="module")
def trained(reviewed, tmp_path_factory):
    models_dir = str(tmp_path_factory.mktemp("models"))
    return models_dir, training.classify_texts(reviewed, models_dir, "a")


@pytest.fixture(scope="module")
def type_classifier(trained):
    return training.load_classifier(trained[0], classifiers.TFIDF_VERSION, "type", "a")


def test_keyword_rules_predict_type_and_priority(spark):
    bodies = (
        "Reclamo URGENTE: solicito corregir la factura",
        "idea o queja, sugerencia",
        "errores",
        None,
    )
    actual = values(
        keywords.classify(texts(spark, *bodies), ["body"]),
        "predicted_type",
        "predicted_priority",
        "score",
    )
    assert actual == [
        ("R", "alta", 2 / 3),
        ("Q", "baja", 0.5),
        ("P", "media", 0),
        ("P", "media", 0),
    ]


def test_priority_scores_preserve_class_order(spark):
    bodies = (
        "sugerencia " * 9,
        "sugerencia",
        "pronto " * 9,
        "urgente pronto",
        "urgente " * 9,
    )
    scores = values(
        keywords.classify(texts(spark, *bodies), ["body"]), "priority_score"
    )
    assert 0 < scores[0] < scores[1] < scores[2] < scores[3] < scores[4] < 1


def test_custom_keyword_rules_override_defaults(spark):
    rules = keywords.Rules(
        "v2", types={"D": ["Corrupción"]}, priorities={"alta": ["YA"]}
    )
    predictions = keywords.classify(texts(spark, "corrupcion, ya"), ["body"], rules)
    actual = values(predictions, "predicted_type", "matched_keywords", "model_version")
    assert actual == [("D", ["corrupcion", "ya"], "v2")]


def test_text_classifiers_outperform_rules_and_record_metrics(spark, reviewed, trained):
    models_dir, predictions = trained
    metrics = read_metrics(spark, models_dir, classifiers.TFIDF_VERSION)
    assert (
        predictions.dropna().where(F.col("score").between(0, 1)).count()
        == reviewed.count()
    )
    for target, min_accuracy in (("type", 0.70), ("priority", 0.60)):
        actual_accuracy = accuracy(predictions, reviewed, target)
        assert actual_accuracy == pytest.approx(
            metrics["tfidf_lr_v1", target, "accuracy"]
        )
        assert actual_accuracy > max(
            min_accuracy, metrics["rules_pqrs_v1", target, "accuracy"]
        )


def test_held_out_labels_do_not_leak_into_predictions(reviewed, trained):
    corrupted_df = reviewed.withColumn(
        "true_type", F.when(is_held_out(), "X").otherwise(F.col("true_type"))
    )
    tokenized_df = classifiers.with_words(corrupted_df, "subject", "body")
    predictions = classifiers.train_tfidf_classifier(tokenized_df, "type").predict(
        tokenized_df
    )
    assert index_by_key(predictions, "ticket_id", "predicted_type") == index_by_key(
        trained[1], "ticket_id", "predicted_type"
    )


def test_loaded_classifier_ignores_case_and_accents(spark, type_classifier):
    spellings = (
        "Quisiera información",
        "QUISIERA INFORMACION",
        unicodedata.normalize("NFD", "quisiera información"),
    )
    predictions = type_classifier.predict(
        classifiers.with_words(texts(spark, *spellings), "body")
    )
    [(label, _)] = set(values(predictions, "predicted_type", "score"))
    assert label == "P"


def test_reclassify_is_idempotent(spark, store, sample_dir, reviewed, type_classifier):
    existing_predictions = read_table(spark, sample_dir, "predictions")
    messages = read_table(spark, sample_dir, "messages")
    with store.transaction() as txn:
        txn.append(PREDICTIONS, existing_predictions)
    for _ in range(2):
        new_predictions = training.reclassify(type_classifier, messages, store, "b")
    assert accuracy(new_predictions, reviewed) > 0.55
    assert (
        store.read(PREDICTIONS).count()
        == existing_predictions.count() + new_predictions.count()
    )
    assert existing_predictions.exceptAll(store.read(PREDICTIONS)).isEmpty()


def test_first_citizen_messages_match_sql(spark, awkward_dir):
    statement = """
        SELECT ticket_id, message_id, text FROM messages WHERE role = 'CITIZEN' AND text <> ''
        QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY ts NULLS LAST, message_id) = 1"""
    assert_matches_sql(
        training.get_first_citizen_messages(read_table(spark, awkward_dir, "messages")),
        statement,
        awkward_dir,
    )


def test_only_valid_embeddings_are_classified(spark, reviewed, tmp_path):
    invalid_embeddings = [
        None,
        [],
        [0.5] * 15,
        [0.5] * 17,
        *([0.5] * 15 + [value] for value in (None, float("nan"), float("inf"))),
    ]
    invalid_df = table(
        spark,
        "request_texts",
        [
            {"ticket_id": "x", "true_type": "X", "embedding": embedding}
            for embedding in invalid_embeddings
        ],
    )
    predictions = training.classify_embeddings(
        reviewed.union(invalid_df), str(tmp_path), "a"
    )
    assert (
        values(
            predictions.where("ticket_id = 'x'"), "usable", "predicted_type", "score"
        )
        == [(False, None, None)] * 7
    )
    metrics = read_metrics(spark, tmp_path, classifiers.EMBEDDING_VERSION)
    assert accuracy(predictions, reviewed) == pytest.approx(
        metrics["embeddings_v1", "type", "accuracy"]
    )
    assert accuracy(predictions, reviewed) > 0.58


@pytest.mark.parametrize("labels", [["R"], ["R", "S"]])
def test_training_supports_one_or_two_classes(spark, labels):
    rows = [
        {"ticket_id": "t", "body": label, "true_type": label} for label in labels * 3
    ]
    examples = classifiers.with_words(table(spark, "request_texts", rows), "body")
    assert (
        values(
            classifiers.train_tfidf_classifier(examples, "type").predict(examples),
            "predicted_type",
        )
        == labels * 3
    )


def test_training_without_labeled_examples_raises(spark):
    with pytest.raises(ValueError, match="true_type"):
        classifiers.train_tfidf_classifier(
            classifiers.with_words(texts(spark, "hola"), "body"), "type"
        )
    with pytest.raises(ValueError, match="closing time"):
        breach_risk.train(table(spark, "tickets", [ticket("t1")]))


def test_breach_risk_auc_and_calibration_on_held_out_data(
    spark, data_root, awkward_dir, tmp_path
):
    tickets = read_table(spark, str(data_root / "sf0.1"), "tickets").union(
        read_table(spark, awkward_dir, "tickets")
    )
    scored_pdf = pd.DataFrame(
        records(training.score_breach_risk(tickets, str(tmp_path), "a"))
    )
    assert len(scored_pdf) == tickets.count()
    assert scored_pdf.risk.between(0, 1).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].dropna()
    is_breached = held_out_pdf.breached.astype(bool)
    auc = (
        held_out_pdf.risk.rank()[is_breached].mean() - (is_breached.sum() + 1) / 2
    ) / (~is_breached).sum()
    assert auc > 0.65
    assert held_out_pdf.risk.mean() == pytest.approx(is_breached.mean(), abs=0.03)
    metrics = read_metrics(spark, tmp_path, breach_risk.MODEL_VERSION)
    assert metrics["breach_lr_v1", "breach", "area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_discovered_themes_align_with_reference_topics(spark, sample_dir):
    messages = read_table(spark, sample_dir, "messages")
    themes_df = themes.discover_themes(messages)
    assert (
        themes_df.count()
        == messages.where("role = 'CITIZEN'").select("ticket_id").distinct().count()
    )
    topics_df = read_table(spark, sample_dir, "predictions").select(
        "ticket_id", "explanation.topic"
    )
    joined_pdf = pd.DataFrame(records(themes_df.join(topics_df, "ticket_id")))
    contingency_table = pd.crosstab(joined_pdf.theme_id, joined_pdf.topic)
    assert len(contingency_table) <= 21
    assert (
        contingency_table.max(axis=1).sum() / contingency_table.to_numpy().sum() > 0.75
    )


@pytest.mark.parametrize(
    ("said", "expected"),
    [(["", "la de"], [0, 0]), (["agua", "AGUA", "luz"], [1, 1, 0])],
)
def test_tickets_without_shared_words_have_no_theme(spark, said, expected):
    rows = [
        {"ticket_id": f"t{n}", "role": "CITIZEN", "text": text}
        for n, text in enumerate(said)
    ]
    assert (
        values(
            themes.discover_themes(table(spark, "messages", rows)).orderBy("ticket_id"),
            "theme_id",
        )
        == expected
    )


def test_rare_shared_words_form_theme_in_large_vocabulary(spark):
    message_texts = [" ".join(f"palabra{n}" for n in range(25_000))] * 3 + [
        "zanja zumbido"
    ] * 2
    rows = [
        {"ticket_id": f"t{n}", "role": "CITIZEN", "text": text}
        for n, text in enumerate(message_texts)
    ]
    actual = values(
        themes.discover_themes(table(spark, "messages", rows)).orderBy("ticket_id"),
        "theme_id",
        "top_words",
    )
    assert [theme_id for theme_id, _ in actual] == [1, 1, 1, 2, 2]
    assert actual[-1][1] == ["zanja", "zumbido"]


def test_annotator_extracts_entities(spark):
    # The name and contact details are fictitious.
    body = (
        "Me llamo Ana Prueba y vivo en Villa del Río. El 03/02/2026 pagué $120.000. "
        "Caso RAD-100200, ana@correo.example, 300 000 0000. Sigo en Villa del Río."
    )
    [entities_json] = values(annotator.annotate(texts(spark, body)), "entities_json")
    assert [
        (entity["kind"], entity["text"]) for entity in json.loads(entities_json)
    ] == [
        ("place", "Villa del Río"),
        ("person", "Ana Prueba"),
        ("case_number", "RAD-100200"),
        ("email", "ana@correo.example"),
        ("phone", "300 000 0000"),
        ("amount", "$120.000"),
        ("date", "03/02/2026"),
    ]


@pytest.mark.parametrize(
    "most_broadcast", [skew.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)
def test_directory_lookup_prefers_longest_match(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    entries = [
        ("town", "Villa del Río"),
        ("river", "río"),
        ("north", "El Prado"),
        ("south", " EL PRADO"),
        ("no", "¿?"),
    ]
    names_df = table(
        spark,
        "entity_names",
        [{"entity": entity, "name": name} for entity, name in entries],
    )
    body = "En villa del rio, Villa del Río y el Prado; no en Riohacha."
    texts_df = table(
        spark, "request_texts", [{"ticket_id": "t1", "body": body}, {"ticket_id": "t2"}]
    )
    actual = index_by_key(
        directory.mentions(texts_df, "ticket_id", ["body"], names_df),
        "entity",
        "mentions",
        "is_certain",
    )
    assert actual == {"town": (2, True), "north": (1, False), "south": (1, False)}


def test_sentiment_applies_negation_within_clause(spark):
    bodies = (
        "Excelente, muy AMABLES",
        "Pésimo",
        "No fue amable",
        "No hay problema",
        "No, es excelente",
        None,
    )
    assert values(annotator.annotate(texts(spark, *bodies)), "sentiment_score") == [
        2 / 3,
        -0.5,
        -0.5,
        0.5,
        0.5,
        0,
    ]


def test_polite_complaints_do_not_score_positive(spark):
    bodies = (
        "Llevo tres meses sin agua. Gracias.",
        "Hay basura en toda la cuadra.",
        "Tienen que mejorar el servicio. Gracias.",
        "Buen día, espero que se encuentren bien. El poste sigue caído. Feliz tarde.",
        "¿Serían tan amables de tapar el hueco? Agradezco una respuesta rápida y oportuna.",
        "Muchas gracias por su amable atención; el semáforo no funciona.",
    )
    assert (
        max(values(annotator.annotate(texts(spark, *bodies)), "sentiment_score")) <= 0
    )


def test_positive_terms_count_only_outside_negations_and_requests(spark):
    non_positive_bodies = (
        "No me dieron una buena atención.",
        "Nunca en tres años he visto por aquí a un funcionario que fuera amable.",
        "Necesito un servicio eficiente y personal amable.",
        "Ojalá algún día, con suerte, tengamos un alumbrado excelente.",
        "Exijo una factura sin errores.",
        "¿Les parece bien?",
        "No arreglan el problema.",
    )
    positive_bodies = (
        "No hubo demora y fueron amables.",
        "No sé su nombre pero fue excelente.",
        "Pido cita. Todo bien.",
    )
    scores = values(
        annotator.annotate(texts(spark, *non_positive_bodies, *positive_bodies)),
        "sentiment_score",
    )
    assert [score > 0 for score in scores] == [False] * len(non_positive_bodies) + [
        True
    ] * len(positive_bodies)
    assert max(scores[:2]) < 0


def test_annotator_adds_directory_entities_regardless_of_case(spark):
    entries = [
        ("city:1", "Villarrica"),
        ("quarter:2", "VILLARRICA"),
        ("service:3", "ruta escolar"),
    ]
    names_df = table(
        spark,
        "entity_names",
        [{"entity": entity, "name": name} for entity, name in entries],
    )
    bodies = (
        "Juan Prueba de Villarrica escribe a Aguasur.",
        "la ruta escolar en Villarrica",
        None,
        None,
    )
    actual = index_by_key(
        annotator.annotate(texts(spark, *bodies), names_df),
        "ticket_id",
        "entities_json",
    )
    assert {
        ticket_id: [tuple(entity.values()) for entity in json.loads(entities_json)]
        for ticket_id, entities_json in actual.items()
    } == {
        "t0": [("place", "villarrica"), ("name", "Juan Prueba"), ("name", "Aguasur")],
        "t1": [("place", "Villarrica"), ("service", "ruta escolar")],
        "t2": [],
        "t3": [],
    }


def test_summary_selects_most_informative_sentence_regardless_of_position(spark):
    body = "Buenas tardes. " * 4_000 + "Hago un reclamo de $1.500 por el agua. Gracias"
    rows = [
        {"subject": "El agua", "body": body},
        {"subject": "El agua", "body": " ... "},
        {},
    ]
    summaries = values(
        annotator.annotate(table(spark, "request_texts", rows)), "summary"
    )
    assert summaries == ["Hago un reclamo de $1.500 por el agua.", "El agua", ""]
