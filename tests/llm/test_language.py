"""Language identification and mixture proportions, evaluated on held-out texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.errors import InvalidInputError
from cohortwise.llm import language, queries
from cohortwise.llm.mixture import Spans, fit_proportions
from cohortwise.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    ODD_TEXTS,
    SYLLABLES,
    documents,
    prose,
    read_rows,
    write_corpus,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(f"lesson {n}", 200, lang), lang) for n in range(20) for lang in SYLLABLES
    ]
    rows += [(None, "ka"), (prose(0), None), ("12345", "digits")]
    return language.train_language_model(
        create_small_dataframe(spark, rows, "text string, lang string")
    )


def predict(model, *texts, **options):
    return pa.table(model.predict(pa.array(texts), **options)).to_pylist()


def test_query_accuracy_on_held_out_documents(spark, corpus):
    docs_by_id = {doc["doc_id"]: doc for doc in read_rows(corpus, "documents")}
    predictions = queries.document_languages(spark, corpus).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs_by_id)
    is_correct = []
    for row in predictions:
        doc = docs_by_id[row.doc_id]
        has_letter = any(map(str.isalpha, doc["text"] or ""))
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert (row.lang_pred != language.UNDETERMINED) == has_letter
        assert 0 <= row.score <= 1
        if row.held_out and has_letter and doc["lang"]:
            is_correct.append(row.lang_pred == doc["lang"])
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(20)]
    labels = ["su" if is_held_out else "ka" for is_held_out in held_out]
    rows = [
        (doc_id, prose(doc_id, 50, lang), lang, lang, 0)
        for doc_id, lang in enumerate(labels)
    ]
    predictions_df = queries.document_languages(
        spark, write_corpus(tmp_path, {"documents": rows})
    )
    assert any(held_out)
    assert {row.lang_pred for row in predictions_df.collect()} == {"ka"}


@pytest.mark.parametrize(
    "words", [{"vy": 6}, {"ka": 99, "su": 40}, {"su": 99, "vy": 60, "ka": 30}]
)
def test_predicts_languages_and_shares_of_mixed_text(model, words):
    segments = {lang: prose("unseen", count, lang) for lang, count in words.items()}
    text = " ".join(segments.values())
    (prediction,) = predict(model, text)
    assert [entry["lang"] for entry in prediction["languages"]] == list(words)
    for entry in prediction["languages"]:
        assert entry["share"] == pytest.approx(
            len(segments[entry["lang"]]) / len(text), abs=0.04
        )
    assert prediction["score"] == pytest.approx(prediction["languages"][0]["share"])


def test_high_penalty_suppresses_minority_language(model):
    text = f"{prose(1, 300)} {prose(2, 12, 'vy')}"
    assert len(predict(model, text)[0]["languages"]) == 2
    assert len(predict(model, text, penalty=500)[0]["languages"]) == 1


def test_predictions_are_independent_of_batching(model):
    texts = [text or "" for text in ODD_TEXTS] + [f"{prose(1)} {prose(2, 50, 'su')}"]
    assert predict(model, *texts) == [predict(model, text)[0] for text in texts]


def test_em_proportions_match_grid_search():
    log_likelihoods = np.random.default_rng(12).normal(0, 3, (2, 60))
    spans = Spans(log_likelihoods, np.ones(60), np.array([60]))
    grid = np.linspace(0, 1, 1_001)
    expected = grid[
        np.log(np.column_stack([grid, 1 - grid]) @ np.exp(log_likelihoods))
        .sum(1)
        .argmax()
    ]
    assert fit_proportions(spans, np.ones((2, 1), bool))[0, 0] == pytest.approx(
        expected, abs=0.005
    )


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    docs_df = documents(
        spark, [prose(1), prose(2, 50, "su"), "αβγδε ζηθ " * 9, "12 !", "", None]
    )
    assert [
        row.doc_id for row in language.filter_by_language(docs_df, model).collect()
    ] == [0, 1]
    assert [
        row.doc_id
        for row in language.filter_by_language(docs_df, model, ["su"]).collect()
    ] == [1]


def test_model_without_labels_rejects_only_texts_without_letters(unruly):
    empty_model = language.train_language_model(unruly.filter("lang IS NULL"))
    predictions_df = language.identify_languages(unruly, empty_model).select(
        "lang_pred", "score", "fields"
    )
    assert predictions_df.collect() == [(language.UNDETERMINED, 0.0, "my fields")] * 8
    assert language.filter_by_language(unruly, empty_model).count() == 6


def test_breaks_ties_by_language_name(spark):
    same_text_df = create_small_dataframe(
        spark, [(prose(1), "b"), (prose(1), "a")], "text string, lang string"
    )
    (prediction,) = predict(language.train_language_model(same_text_df), prose(2))
    assert (prediction["lang_pred"], prediction["score"]) == ("a", pytest.approx(0.5))


def test_rejects_high_cardinality_labels(spark):
    with pytest.raises(InvalidInputError):
        language.train_language_model(
            spark.range(300).selectExpr("'a' text", "string(id) lang")
        )
