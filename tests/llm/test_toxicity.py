"""The toxicity chain. The abusive words here are made up for the tests."""

from __future__ import annotations

from statistics import mean

import numpy as np
import pytest

from matchflow.llm import toxicity
from matchflow.llm.corpus import read_documents, read_labels
from matchflow.llm.queries import toxicity_scores
from matchflow.llm.toxicity import (
    select_labelled_texts,
    score_toxicity,
    split_into_categories,
    train_chain,
)
from matchflow.schemas import INT, TEXT, schema
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset, make_df, read_python_rows

EXAMPLES = schema(text=TEXT, rude=INT, banned=INT)


@pytest.fixture(scope="module")
def examples(spark):
    toxic_rows = [
        (f"{generate_text(seed)} Zorblat{'aeiou'[seed % 5]}!", 1, 1)
        for seed in range(60)
    ]
    non_toxic_rows = [(generate_text(seed), 0, 0) for seed in range(60, 400)]
    return make_df(
        spark,
        EXAMPLES,
        [
            *toxic_rows,
            *non_toxic_rows,
            *non_toxic_rows[:9],
            (None, None, 0),
            ("", 0, None),
        ],
    )


def test_accuracy_on_held_out_labels(spark, large_sample):
    docs = read_documents(spark, large_sample)
    train_labels_df = read_labels(spark, large_sample).filter("doc_id % 3 > 0")
    chain = train_chain(
        split_into_categories(select_labelled_texts(docs, train_labels_df, ["toxic"]))
    )
    predictions = dict(
        score_toxicity(docs.filter("doc_id % 3 = 0"), chain)
        .select("doc_id", "toxic")
        .collect()
    )
    held_out = [
        row
        for row in read_python_rows(large_sample, "labels", "doc_id", "toxic")
        if row[0] in predictions
    ]
    assert mean(predictions[doc_id] for doc_id, is_toxic in held_out if is_toxic) >= 0.9
    assert (
        mean(predictions[doc_id] for doc_id, is_toxic in held_out if not is_toxic)
        <= 0.01
    )


def test_detects_toxic_stem_in_unseen_words_and_at_end_of_long_text(spark, examples):
    chain = train_chain(examples)
    rows = [
        (1, f"{generate_text(900)} zorblatesque"),
        (2, generate_text(901)),
        (3, LONG_TEXT + " zorblata" * 3),
        *EDGE_CASE_ROWS,
    ]
    scored_rows = score_toxicity(documents(spark, rows), chain).collect()
    assert to_multiset((row.doc_id, row.toxic) for row in scored_rows) == to_multiset(
        (row[0], row[0] in (1, 3)) for row in rows
    )
    assert all(
        row.score == 0 for row in scored_rows if row.doc_id in (9001, 9002, 9003)
    )
    first_coefs, second_coefs = chain.coefficients.values()
    assert len(second_coefs) == len(first_coefs) + 1 and second_coefs[-1] > 0.5


def test_downstream_models_train_on_out_of_fold_probabilities(examples, monkeypatch):
    fit_calls = []

    def record_fit(design_matrix, target, weights, n_features):
        fit_calls.append(
            (
                design_matrix,
                weights,
                original_fit(design_matrix, target, weights, n_features),
            )
        )
        return fit_calls[-1][2]

    original_fit = toxicity._fit
    monkeypatch.setattr(toxicity, "_fit", record_fit)
    train_chain(examples)
    _, *folds, (last_design_matrix, _, _) = fit_calls
    chained_probs = last_design_matrix @ np.eye(last_design_matrix.shape[1])[-1]
    assert np.all(sum(weights == 0 for _, weights, _ in folds) == 1)
    for design_matrix, weights, model in folds:
        assert np.allclose(
            chained_probs[weights == 0],
            toxicity._predict(design_matrix, model)[weights == 0],
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_keeps_all_documents_without_toxic_training_examples(spark, tmp_path, rows):
    scored_df = toxicity_scores(
        spark,
        write_corpus(tmp_path, rows, [(9001, 1, 0), (9007, 1, None), (None, 1, 1)]),
    )
    assert to_multiset(scored_df.select("doc_id", "score", "kept")) == to_multiset(
        (row[0], 0, True) for row in rows
    )
