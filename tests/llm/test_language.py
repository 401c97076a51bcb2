import numpy as np
import pytest

from ratemill.llm.corpus import DOCUMENTS_SCHEMA, Corpus
from ratemill.llm.language import (
    document_languages,
    fit_mixture,
    train_language_model,
    with_languages,
)
from tests.llm.support import (
    SYLLABLES,
    TextGenerator,
    collect_sorted_by_id,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import values


@pytest.fixture(scope="module")
def model(make):
    rows = [(0, TextGenerator(lang).text(3000), lang) for lang in SYLLABLES]
    return train_language_model(
        make.frame(DOCUMENTS_SCHEMA, [*rows, (1, "?", "dd"), (2, "text", None)])
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    ground_truth = Corpus(spark, medium_dir).documents
    rows = (
        document_languages(spark, medium_dir)
        .join(ground_truth, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    # Of these IDs, only 5 is held out.
    rows = [(1, "tane riso", "aa"), (None, "tane", "aa"), (5, "schung verach", "bb")]
    predictions = document_languages(spark, write_corpus(tmp_path, documents=rows * 2))
    assert (
        values(predictions, "held_out", "lang_pred")
        == [(False, "aa")] * 4 + [(True, "aa")] * 2
    )


def test_estimates_language_shares_of_multilingual_document(numbered, model):
    aa_text = TextGenerator("aa", 1).text(2000)[:3000]
    bb_text = TextGenerator("bb", 1).text(2000)[:1000]
    long_text = TextGenerator("cc", 1).text(100_000)
    documents = add_conflicting_columns(
        numbered([f"{aa_text} {bb_text}", aa_text, long_text]), "score", "languages"
    )
    multilingual, *monolingual = collect_sorted_by_id(with_languages(documents, model))
    assert dict(multilingual.languages) == pytest.approx(
        {"aa": 0.75, "bb": 0.25}, abs=0.03
    )
    assert (multilingual.lang_pred, multilingual.score) == (
        "aa",
        multilingual.languages[0].share,
    )
    assert [(dict(row.languages), row.score) for row in monolingual] == [
        ({"aa": 1}, 1),
        ({"cc": 1}, 1),
    ]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    numbered, model
):
    *non_alphabetic, unknown_script = collect_sorted_by_id(
        with_languages(numbered([None, "", "12 ½ 😀?", "漢字"]), model)
    )
    assert {(row.lang_pred, row.score) for row in non_alphabetic} == {("und", 0)}
    assert unknown_script.lang_pred in SYLLABLES and unknown_script.score < 0.6
    assert model.languages == sorted(SYLLABLES)


def test_predicts_undetermined_without_labeled_training_data(
    spark, numbered, empty_corpus
):
    documents = numbered(["some words"])
    predictions = with_languages(documents, train_language_model(documents))
    assert values(predictions, "lang_pred") == ["und"]
    assert document_languages(spark, empty_corpus).isEmpty()


def test_fit_mixture_returns_maximum_likelihood_shares():
    rng = np.random.default_rng(0)
    likelihoods = rng.dirichlet(np.full(50, 0.3), size=2).T
    counts = rng.multinomial(5000, likelihoods @ [0.3, 0.7])
    grid = np.linspace(0.01, 0.99, 99)
    best_share = max(
        grid, key=lambda share: counts @ np.log(likelihoods @ [share, 1 - share])
    )
    assert fit_mixture(likelihoods, counts)[0][0] == pytest.approx(best_share, abs=0.01)
