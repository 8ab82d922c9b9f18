"""Tests comparing text counts with reference SQL and the language model with a recursive Kneser-Ney reference."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import duckdb
import pytest

from matchflow.llm import kneser_ney, sql
from matchflow.llm.kneser_ney import train_kneser_ney, with_surprisal
from matchflow.llm.quality_rules import COUNTS, apply_quality_rules
from matchflow.llm.queries import quality_rule_results
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import make_arrow_table, to_multiset, read_python_rows


class ReferenceNgramModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = self.estimate(Counter(counts.values()))
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if n[1] and n[2] and n[3]:
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if all(0 < discount < k for k, discount in enumerate(discounts, 1)):
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text: str | None) -> list[bytes]:
        padded = b"\xfe" * (self.order - 1) + (text or "").encode() + b"\xff"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        next_counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        ngram_count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(count, 3)] for count in next_counts.values())
        return (
            (
                ngram_count
                - discounts[min(ngram_count, 3)]
                + backoff_mass * lower_order_prob
            )
            / sum(next_counts.values())
            if next_counts
            else lower_order_prob
        )

    def surprisal(self, text: str | None) -> float:
        return -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize("order", [1, 5])
def test_surprisal_matches_reference_with_broadcast_and_join(spark, monkeypatch, order):
    for name, value in {
        "SHARD_ENTRIES": 64,
        "GROUP_BYTES": 500,
        "MAX_PENDING_COUNTS": 100,
    }.items():
        monkeypatch.setattr(kneser_ney, name, value)
    train_rows = [
        (seed, generate_text(seed, 60, lang or "de"), lang)
        for seed in range(8)
        for lang in ("en", "ru", None)
    ]
    held_out = [
        (1, generate_text(99), "en"),
        (2, generate_text(99), "ru"),
        (3, "q 😀", None),
        (4, None, "en"),
        (5, "abc", "unknown"),
    ]
    reference_models = {
        lang: ReferenceNgramModel(
            [row[1] for row in train_rows if row[2] == lang], order
        )
        for _, _, lang in held_out
    }
    assert sum(
        reference_models["en"].probability(b" ing"[: order - 1] + bytes([byte]))
        for byte in range(256)
    ) == pytest.approx(1)

    model = train_kneser_ney(documents(spark, train_rows), order)
    keys = [
        key
        for shard in model.shards.orderBy("shard").collect()
        for key in shard["keys"]
    ]
    assert keys == sorted(set(keys)) and len(keys) == model.entries
    expected = pytest.approx(
        {
            doc_id: reference_models[lang].surprisal(text)
            for doc_id, text, lang in held_out
        }
    )
    for broadcast_limit in (model.entries, 0):
        scored_df = with_surprisal(
            documents(spark, held_out), model, max_broadcast_entries=broadcast_limit
        )
        assert dict(scored_df.select("doc_id", "surprisal").collect()) == expected


def test_text_counts_match_reference_sql(spark, tmp_path):
    five_gram, rng = "a b c d e", random.Random(1)
    texts = [
        f"{five_gram} {generate_text(1, gap_words)} {five_gram}"
        for gap_words in (39, 40)
    ] + [generate_text(2, 9), generate_text(2, 10), five_gram, five_gram]
    texts += [
        "x x x x x",
        "x x x x x x",
        "a\n\n \n \na\na \na\r\n<#>|",
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    texts += ["".join(rng.choices("ab \n", k=200)) for _ in range(30)]
    rows = list(enumerate(texts))
    with duckdb.connect() as connection:
        connection.register("documents", make_arrow_table(DOCUMENTS, rows))
        expected = connection.sql(sql.TEXT_COUNTS_SQL).fetchall()
    results_df = quality_rule_results(spark, write_corpus(tmp_path, rows))
    assert to_multiset(
        results_df.select("doc_id", *COUNTS, "base_failed")
    ) == to_multiset(expected)
    assert results_df.filter("base_failed AND kept").isEmpty()


def test_perplexity_bounds_apply_per_language(spark):
    typical_rows = [
        (seed, generate_text(seed, 80, lang), lang)
        for seed in range(150)
        for lang in ("en", "ru", "de")
    ]
    russian_text = generate_text(1, 80, "ru")
    repetitive_text = " ".join(
        random.Random(1).choices("th er on an ed st".split(), k=80)
    )
    rows = [
        *typical_rows,
        (500, russian_text, "en"),
        (501, repetitive_text, "en"),
        (502, russian_text, "rare"),
        *EDGE_CASE_ROWS,
    ]
    model = train_kneser_ney(documents(spark, [*typical_rows, *EDGE_CASE_ROWS]))
    results = apply_quality_rules(
        documents(spark, rows), model, bands={"de": (1, 2)}
    ).collect()
    by_id = {row.doc_id: row for row in results}
    assert len(results) == len(rows) and by_id[502].kept and by_id[9006].kept
    assert (
        by_id[500].perplexity > by_id[500].max_perplexity
        and by_id[501].perplexity < by_id[501].min_perplexity
    )
    assert not any(
        by_id[doc_id].kept or by_id[doc_id].base_failed for doc_id in (500, 501)
    )
    assert mean(row.kept for row in results if row.lang == "ru") > 0.97
    assert not any(row.kept for row in results if row.lang == "de")


def test_perplexity_filter_accuracy_on_documents_passing_base_rules(spark, sample):
    kept_by_id = dict(
        quality_rule_results(spark, sample)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    labels = [
        row
        for row in read_python_rows(sample, "labels", "doc_id", "quality")
        if row[0] in kept_by_id
    ]
    assert (
        mean(
            kept_by_id[doc_id] for doc_id, is_high_quality in labels if is_high_quality
        )
        >= 0.98
    )
    assert (
        mean(
            kept_by_id[doc_id]
            for doc_id, is_high_quality in labels
            if not is_high_quality
        )
        <= 0.6
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert quality_rule_results(spark, write_corpus(tmp_path)).collect() == []
