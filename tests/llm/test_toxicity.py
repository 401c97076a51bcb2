"""Tests for the toxicity classifier. The small corpora use made-up words as toxic terms."""

from copy import deepcopy
from math import log

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ratemill.llm import text_cnn
from ratemill.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA, Corpus, is_held_out
from ratemill.llm.text_cnn import TextCnn, word_codes
from ratemill.llm.toxicity import (
    SampleLimits,
    calibrate_thresholds,
    document_toxicity,
    classify_toxicity,
    train_toxicity_model,
    drop_toxic_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    count_python_plan_nodes,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import values

TEXT_GENERATOR = TextGenerator()
LABELLED_DOCS = [
    (
        n,
        f"{TEXT_GENERATOR.text(30)} {'grobnik' * (n % 4 == 0)} {TEXT_GENERATOR.text(30)}",
    )
    for n in range(200)
]
TOXIC_LABELS = [(n, None, int(n % 4 == 0)) for n in range(200)]


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    corpus = Corpus(spark, medium_dir)
    scored = document_toxicity(spark, medium_dir)
    rows = scored.join(corpus.labels, "doc_id").filter("held_out").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.6
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.04

    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = corpus.labels.withColumn("toxic", flipped_label).collect()
    flipped_dir = write_corpus(
        tmp_path, documents=corpus.documents.collect()[::-1], labels=labels
    )
    assert values(document_toxicity(spark, flipped_dir)) == values(scored)


def test_removes_only_toxic_documents(make):
    clean = [(1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        LABELLED_DOCS[1],
        (None, "tane"),
    ]
    toxic = [
        (None, "GROBNIK!"),
        LABELLED_DOCS[0],
        (2000, f"{TEXT_GENERATOR.text(70_000)} grobnik"),
    ]
    documents = add_conflicting_columns(
        make.frame(DOCUMENTS_SCHEMA, LABELLED_DOCS + clean + toxic), "score", "rejected"
    )
    labels = make.frame(
        LABELS_SCHEMA, [*TOXIC_LABELS, (0, None, 0), (1, None, None), (None, None, 1)]
    )
    filtered = drop_toxic_documents(documents, labels)
    expected = [row for row in LABELLED_DOCS if row[0] % 4] + clean
    assert (
        filtered.columns == documents.columns and count_python_plan_nodes(filtered) == 1
    )
    assert sorted(values(filtered, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )


def test_generalises_to_unseen_inflections_from_three_examples():
    generator = TextGenerator()
    forms = "grobnik grobnika grobniku grobnikom grobniki"
    texts = [
        f"{generator.text(60)} {forms * (n < 3)} {'zluk' * (3 <= n < 30)}"
        for n in range(200)
    ]
    model = TextCnn(prior=0.15)
    model.fit(
        [word_codes(text.encode()) for text in texts], [int(n < 30) for n in range(200)]
    )
    clean = generator.text(60)
    unseen_forms = f"{clean} grobnikov grobnikami grobnikah"
    assert model.score(word_codes(unseen_forms.encode())) > 0.3
    assert model.score(word_codes(clean.encode())) < 0.1


def test_training_sample_respects_limits(make, monkeypatch):
    fit_labels = []
    monkeypatch.setattr(
        TextCnn, "fit", lambda self, texts, labels: fit_labels.append(sorted(labels))
    )
    documents = make.frame(DOCUMENTS_SCHEMA, LABELLED_DOCS)
    labels = make.frame(LABELS_SCHEMA, TOXIC_LABELS)
    train_toxicity_model(documents, labels, SampleLimits(texts=20))
    train_toxicity_model(documents, labels, SampleLimits(text_bytes=16_000))
    assert fit_labels[0] == [0] * 15 + [1] * 5
    assert (
        0 < len(fit_labels[1]) <= 16_000 / min(len(text) for _, text in LABELLED_DOCS)
    )


def test_scores_fall_back_to_prior_without_both_classes(
    spark, make, numbered, empty_corpus
):
    predictions = classify_toxicity(
        numbered(["text", None]), make.frame(LABELS_SCHEMA, [])
    )
    assert values(predictions) == [(0, 0.1, 0.3, False), (1, 0.1, 0.3, False)]
    assert document_toxicity(spark, empty_corpus).isEmpty()


def test_thresholds_are_calibrated_per_language(make):
    class_scores = {"high": (0.57, 0.9), "low": (0.02, 0.11), None: (0.1, 0.8)}
    cases = [
        (lang, n % 2, pair[n % 2])
        for lang, pair in class_scores.items()
        for n in range(400)
    ]
    cases += [("rare", 1, 0.1)] * 200
    scored = [(n, lang, str(n), score) for n, (lang, _, score) in enumerate(cases)]
    thresholds = calibrate_thresholds(
        make.frame("doc_id bigint, lang string, digest string, score double", scored),
        make.frame(
            LABELS_SCHEMA, [(n, None, toxic) for n, (_, toxic, _) in enumerate(cases)]
        ),
    )
    assert values(thresholds) == [(None, 0.3), ("high", 0.58), ("low", 0.11)]


@pytest.mark.parametrize("layer", ["embeddings", "filters", "filter_biases", "weights"])
def test_training_step_matches_numerical_log_loss_gradient(layer):
    model = TextCnn(prior=0.3)
    codes = word_codes(TextGenerator().text(40).encode())
    model.embeddings = model.embeddings.astype(float) * 50
    model.weights += 0.1
    updated_model = deepcopy(model)
    updated_model.learn(codes, label=0)
    learning_rate = (
        text_cnn.EMBEDDING_RATE if layer == "embeddings" else text_cnn.LEARNING_RATE
    )
    gradient = (
        (getattr(model, layer) - getattr(updated_model, layer)) / learning_rate
    ).ravel()

    max_index = np.abs(gradient).argmax()
    loss = -log(1 - model.score(codes))
    getattr(model, layer).ravel()[max_index] += 1e-3
    numerical_gradient = (-log(1 - model.score(codes)) - loss) / 1e-3
    assert gradient[max_index] == pytest.approx(numerical_gradient, rel=0.02)
