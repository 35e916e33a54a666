from itertools import pairwise, product
from operator import getitem

import numpy as np
import pytest

from creaseline.llm import language
from creaseline.llm.arrays import lengths_to_offsets
from creaseline.llm.language import train_language_model, viterbi
from tests.llm.corpus import (
    TextGenerator,
    documents,
    numbered_documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

# Synthetic languages: two that share the Latin script, and one in Cyrillic.
LANGUAGES = {
    "ka": TextGenerator(1),
    "st": TextGenerator(2, "sch ung er ein ä keit st ber"),
    "ru": TextGenerator(3, "ов на ст ри ко ть ще лю"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, generator.text(80), lang)
        for lang, generator in LANGUAGES.items()
        for _ in range(20)
    ]
    edge_case_rows = [(None, None, "ka"), (2, "", "st"), (3, "unlabelled words", None)]
    return train_language_model(
        with_conflicting_columns(documents(spark, rows + edge_case_rows))
    )


@pytest.mark.parametrize("penalty", [0.0, 0.7, 2.5, 100.0])
def test_viterbi_finds_optimal_path(penalty):
    offsets = lengths_to_offsets([3, 0, 6, 1, 6, 5, 0])
    scores = np.random.default_rng(0).normal(size=(3, offsets[-1])) * 2
    labels = viterbi(scores, offsets, penalty)
    for start, end in pairwise(offsets):
        doc_scores = scores[:, start:end].T
        path_scores = {
            path: sum(map(getitem, doc_scores, path))
            - penalty * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert path_scores[tuple(labels[start:end])] == pytest.approx(
            max(path_scores.values())
        )


def test_identifies_language_of_held_out_texts(spark, model):
    langs = list(LANGUAGES) * 40
    predictions = model.identify(
        numbered_documents(spark, [LANGUAGES[lang].text(5).upper() for lang in langs])
    )
    assert_rows(
        predictions.filter("score > 0.9"), "doc_id lang_pred", list(enumerate(langs))
    )


def test_splits_mixed_text_into_spans_ignoring_loanwords(spark, model):
    ka, st, ru = LANGUAGES.values()
    text_with_loanword = f"{ka.text(20)} schungkeit {ka.text(19)}"
    expected_spans = [
        (text_with_loanword, "ka"),
        (st.text(9), "st"),
        (ru.text(1), "ru"),
    ]
    text = "😀 " + " 123 ".join(span_text for span_text, _ in expected_spans)
    row = (
        model.identify(numbered_documents(spark, ["éé", text]))
        .filter("doc_id = 1")
        .first()
    )
    assert [
        (text[span.start : span.end], span.lang) for span in row.spans
    ] == expected_spans
    assert (row.lang_pred, row.score) == ("ka", pytest.approx(0.8))


def test_falls_back_to_script_for_unknown_ngrams(spark, model):
    predictions = model.identify(numbered_documents(spark, ["жжж", "你好"]))
    assert_rows(predictions, "lang_pred score", [("ru", 1.0), ("ka", 1 / 3)])


def test_scores_long_text_without_truncation(spark, model):
    text = LANGUAGES["ka"].text(15_000) + " " + LANGUAGES["st"].text(25_000)
    assert_rows(
        model.identify(numbered_documents(spark, [text])),
        "lang_pred score",
        [("st", 0.625)],
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, " \n"), (3, "12 ... 😀 ²")]
    for input_rows in (rows, rows[:1]):
        predictions = model.identify(
            with_conflicting_columns(documents(spark, input_rows), "score", "spans")
        )
        assert_rows(
            predictions,
            "doc_id lang_pred score",
            [(row[0], "und", 0.0) for row in input_rows],
        )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = numbered_documents(spark, ["words without a label"])
    assert tuple(train_language_model(docs).identify(docs).first()) == (
        0,
        "und",
        0.0,
        [],
    )


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="languages"):
        train_language_model(documents(spark, [(1, "a", "x"), (2, "b", "y")]))
