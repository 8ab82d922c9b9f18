"""Tests for language identification with hyperdimensional language profiles."""

from __future__ import annotations

import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from matchflow.llm.language_id import identify_language, train_profiles, vectorize_texts
from matchflow.llm.queries import language_predictions
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset, read_python_rows


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_accuracy_on_held_out_documents(spark, sample):
    true_labels = dict(read_python_rows(sample, "documents", "doc_id", "lang"))
    rows = language_predictions(spark, sample).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert (
        mean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )


def test_binding_preserves_letter_order_and_bundling_is_additive():
    word, uppercase, reversed_word, pair, digits = vectorize_texts(
        pa.array(["stop", " STOP!", "pots", "stop pots", "12"])
    )

    def cosine(a: np.ndarray, b: np.ndarray) -> float:
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    assert np.array_equal(word, uppercase) and not digits.any()
    assert abs(cosine(word, reversed_word)) < 0.1
    assert cosine(word, pair) == pytest.approx(4 / (4 * 9) ** 0.5, abs=0.05)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id), "unseen" if is_held_out(doc_id) else "en")
        for doc_id in range(30)
    ]
    assert {
        row.lang_pred
        for row in language_predictions(spark, write_corpus(tmp_path, rows)).collect()
    } == {"en"}


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(spark):
    train_rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed in range(5)
        for lang in SYLLABLES
    ]
    profiles = train_profiles(
        documents(spark, [*train_rows, (1, "123", "digits"), *EDGE_CASE_ROWS])
    )
    assert profiles.languages == sorted(SYLLABLES)
    rows = [
        (1, generate_text(9, 30) + generate_text(9, 3000, "ru"), "en"),
        (2, "12 ² 😀 _"),
        (3, generate_text(9, 5, "de")),
        *EDGE_CASE_ROWS,
    ]
    results = identify_language(documents(spark, rows), profiles).collect()
    predicted = {row.doc_id: row.lang_pred for row in results}
    assert len(results) == len(rows) and all(
        row.score == 0 for row in results if row.lang_pred == "und"
    )
    assert [predicted[doc_id] for doc_id in (1, 2, 3, 9001, 9002, 9006)] == [
        "ru",
        "und",
        "de",
        "und",
        "und",
        "en",
    ]
    assert predicted[9005] in SYLLABLES


@pytest.mark.parametrize("rows", [[(1, "text")], []], ids=["unlabelled", "empty"])
def test_predicts_undetermined_without_training_data(spark, tmp_path, rows):
    result = language_predictions(spark, write_corpus(tmp_path, rows)).drop("held_out")
    assert to_multiset(result) == to_multiset((doc_id, "und", 0) for doc_id, _ in rows)
