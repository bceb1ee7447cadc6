"""Test the language classifier on held-out texts and against a reference kernel ridge regression."""

import numpy as np
import pytest

from opsloom.llm import queries
from opsloom.llm.language_id import (
    LanguageIdentifier,
    fit_language_identifier,
    hash_ngrams,
)
from tests.llm.corpus import SYLLABLES, generate_text, add_conflicting_columns
from tests.support import shuffle_rows, fetch_sql_rows

LANGUAGES = sorted(SYLLABLES)


def make_labelled_rows(count):
    return [
        (n, generate_text(n, 20 + n % 50, LANGUAGES[n % 4]), LANGUAGES[n % 4])
        for n in range(count)
    ]


def test_held_out_accuracy_on_sample_corpus(spark, sf_dir):
    labels = dict(fetch_sql_rows(sf_dir, "SELECT doc_id, lang FROM documents"))
    predictions = queries.document_languages(spark, sf_dir).collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        0.2 < len(held_out_correct) / len(predictions) < 0.3
        and np.mean(held_out_correct) > 0.98
    )


def test_hashed_features_are_distinct_letter_ngrams():
    padded = " ab ab  über "
    ngrams = {
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    }
    assert len(hash_ngrams("Ab ab, Über")) == len(ngrams)
    assert len(hash_ngrams("a" * 600_000 + "z")) == len(hash_ngrams("aaaaz"))


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    documents,
):
    train_rows = make_labelled_rows(24)
    test_rows = [(n, generate_text(100 + n, 30, LANGUAGES[n % 4])) for n in range(8)]

    def compute_kernel(rows):
        features, train_features = (
            [set(hash_ngrams(row[1])) for row in dataset]
            for dataset in (rows, train_rows)
        )
        return np.array(
            [
                [len(a & b) / np.sqrt(len(a) * len(b)) for b in train_features]
                for a in features
            ]
        )

    targets = np.array(
        [[row[2] == lang for lang in LANGUAGES] for row in train_rows], float
    )
    scores = compute_kernel(test_rows) @ np.linalg.solve(
        compute_kernel(train_rows) + 0.5 * np.eye(len(train_rows)), targets
    )
    model = fit_language_identifier(documents(train_rows), ridge=0.5)
    predictions = model.identify(documents(test_rows)).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        LANGUAGES[index] for index in scores.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        scores.max(axis=1), abs=1e-5
    )


def test_handles_edge_cases_and_rare_language_among_duplicates(documents):
    rows = [row for row in make_labelled_rows(400) if row[2] != "ru" or row[0] < 16]
    rows += [(500 + n, rows[0][1], "de") for n in range(300)]
    rows += [(1, None, "xx"), (2, "123", "xx"), (None, "text", None)]
    model = fit_language_identifier(documents(rows), max_examples=100, landmarks=40)
    assert model.languages == LANGUAGES
    refitted = fit_language_identifier(
        shuffle_rows(documents(rows)), max_examples=100, landmarks=40
    )
    assert np.allclose(model.weights, refitted.weights)

    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 🙂", "und"),
        (generate_text(7, 60_000, "fr"), "fr"),
    ]
    cases += [(generate_text(8, 25, "ru"), "ru")] + [
        (generate_text(9, 30, "en").upper(), "en")
    ] * 2
    docs = add_conflicting_columns(
        documents([(None, text, "misleading") for text, _ in cases]),
        "score",
        "lang_pred",
    )
    predictions = model.identify(docs).collect()
    assert sorted(
        ((row.text, row.lang_pred) for row in predictions), key=repr
    ) == sorted(cases, key=repr)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)

    unseen_lang_docs = add_conflicting_columns(
        documents([(9, "これは日本語の文章です")]), "score", "lang_pred"
    )
    identified = model.keep_identified(docs.union(unseen_lang_docs))
    assert identified.columns == docs.columns
    assert sorted(row.text for row in identified.collect()) == sorted(
        text for text, lang in cases if lang != "und"
    )


def test_saved_classifier_round_trips_and_overwrites_previous_model(
    documents, warehouse
):
    for rows in (make_labelled_rows(24), []):
        model = fit_language_identifier(documents(rows))
        model.save(warehouse.output("languages"))
        loaded = LanguageIdentifier.load(warehouse.output("languages"))
        assert loaded.languages == model.languages and np.array_equal(
            loaded.weights, model.weights
        )


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    documents,
):
    model = fit_language_identifier(documents([]))
    docs = documents([(1, "some words"), (2, "42")])
    assert {(row.lang_pred, row.score) for row in model.identify(docs).collect()} == {
        ("und", 0.0)
    }
    assert [row.doc_id for row in model.keep_identified(docs).collect()] == [1]
    assert model.identify(documents([])).count() == 0
