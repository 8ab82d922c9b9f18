"""Tests that data mixing meets each source's target word count."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import cycle

import pytest

from matchflow.llm.mixing import Recipe, mix, plan_mix
from matchflow.llm.queries import RECIPE, source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import to_multiset, physical_plan

_rng = random.Random(1)
SOURCES = ["hot"] * 12 + ["Z", "a", "b", "c", "c", "c", "￮", "😀", None, None, None]
ROWS = [
    (doc_id, generate_text(doc_id, _rng.randrange(60)), "en", _rng.choice(SOURCES))
    for doc_id in range(400)
]
ROWS += [(400, None, "en", "silent")]


def count_words_by(rows, key_index: int) -> Counter:
    word_counts = Counter()
    for row in rows:
        word_counts[row[key_index]] += len(split_words(row[1]))
    return word_counts


def compute_redistributed_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
        } | capped
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= newly_capped


@pytest.mark.parametrize("rows", [ROWS, EDGE_CASE_ROWS], ids=["plain", "odd"])
def test_plan_meets_redistributed_targets(spark, tmp_path, rows):
    plan = source_mix(spark, write_corpus(tmp_path, rows)).collect()
    sizes = count_words_by(rows, 3)
    assert to_multiset((row.doc_id, row["size"]) for row in plan) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert {row.source: row.source_size for row in plan} == dict(sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(
        compute_redistributed_targets(sizes)
    )
    assert all(0 <= row.taken <= 2 * row["size"] for row in plan)
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert (
            sum(row.taken % row["size"] > 0 for row in source_rows if row["size"]) <= 1
        )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = documents(spark, ROWS)
    mixed_df = mix(docs, RECIPE)
    plan_df = plan_mix(docs.repartition(5), RECIPE)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and all(
        ROWS[row.doc_id][1].startswith(row.text) for row in rows
    )
    assert count_words_by(rows, 0) == Counter(
        dict(plan_df.select("doc_id", "taken").collect())
    )
    assert not re.search(r"Python|Arrow|Pandas|\) Exchange", physical_plan(mixed_df))


def test_mix_with_named_weights_and_duplicate_rows(spark):
    rows = [
        *[(1, "a b c d", None, "copies")] * 50,
        (2, generate_text(1, 100), None, None),
        (3, generate_text(2, 100), None, "unnamed"),
    ]
    mixed_df = mix(
        documents(spark, rows), Recipe({"copies": 1, None: 3}, max_epochs=2.5)
    )
    assert count_words_by(mixed_df.collect(), 3) == {"copies": 150, None: 250}


def test_recipe_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        Recipe((1, -1))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert source_mix(spark, write_corpus(tmp_path)).collect() == []
