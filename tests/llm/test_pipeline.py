"""End-to-end tests for the corpus pipeline. The email address is synthetic."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from matchflow.session import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import to_multiset


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    high_quality = [
        (doc_id, generate_text(doc_id, 50 + 20 * doc_id), "en", "abc"[doc_id % 3])
        for doc_id in range(40)
    ]
    low_quality = [
        (doc_id, generate_text(doc_id).replace(" ", "$$$ "), "en", "abc"[doc_id % 3])
        for doc_id in range(40, 55)
    ]
    injected_texts = {
        60: high_quality[39][1],
        61: f"{high_quality[38][1]} th",
        62: f"{generate_text(62)} a@b.org",
    }
    injected_rows = [
        (doc_id, text, "en", "a") for doc_id, text in injected_texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, labels=[(doc_id, int(doc_id < 40)) for doc_id in range(55)]
    )
    docs = documents(
        spark, [*high_quality, *low_quality, *injected_rows, *EDGE_CASE_ROWS]
    )
    stage_outputs = []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), name)
        stage_outputs.append(docs.collect())
    filtered, deduplicated, masked, mixed, encoded = stage_outputs

    def get_doc_ids(rows: list) -> set:
        return {row.doc_id for row in rows}

    def count_words(rows: list) -> int:
        return sum(len(split_words(row.text)) for row in rows)

    assert get_doc_ids(filtered) >= {*range(40), 60, 61, 62, 9006} and not get_doc_ids(
        filtered
    ) & {*range(40, 55), 9001, 9002, 9003}
    assert (
        get_doc_ids(filtered) - get_doc_ids(deduplicated) == {60, 61}
        and len(deduplicated) == len(filtered) - 3
    )
    assert to_multiset(row[:2] for row in masked) - to_multiset(
        row[:2] for row in deduplicated
    ) == to_multiset([(62, f"{generate_text(62)} <EMAIL>")])
    assert abs(count_words(mixed) - 1.5 * count_words(masked)) <= 3 and all(
        row.n_chars == len(row.text) for row in mixed
    )
    digests = to_multiset(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert to_multiset((row.doc_id, row.decoded_sha256) for row in encoded) == digests


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
