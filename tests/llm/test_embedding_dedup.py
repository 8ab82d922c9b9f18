"""Test that LSH-based embedding deduplication matches a brute-force pairwise comparison."""

from __future__ import annotations

import math

import duckdb
import numpy as np
from pyspark.sql import functions as F

from matchflow.llm import sql
from matchflow.llm.embedding_dedup import find_near_duplicate_vectors
from matchflow.llm.queries import embedding_groups
from tests.llm.support import EMBEDDINGS, write_corpus
from tests.support import make_arrow_table, to_multiset, make_df


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    noise = rng.normal(size=len(vector))
    noise -= (noise @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise)


def test_links_and_groups_match_brute_force_with_skewed_bucket(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    chain = [rng.normal(size=16)]
    for _ in range(20):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.985))
    cluster = [
        make_vector_at_cosine(rng, centre, rng.uniform(0.97, 1)) * rng.uniform(0.1, 9)
        for _ in range(60)
    ]
    vectors = [
        list(vector)
        for vector in (*chain, *cluster, *[centre] * 30, *rng.normal(size=(50, 16)))
    ]
    invalid = [
        None,
        [0.0] * 16,
        *([value, *centre[1:]] for value in (None, math.nan, math.inf)),
    ] * 2
    labelled = [
        *((vector, 1) for vector in vectors + invalid),
        *((list(centre), label) for label in (2, None, None)),
    ]
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]
    with duckdb.connect() as conn:
        conn.register("embeddings", make_arrow_table(EMBEDDINGS, rows))
        expected = conn.sql(sql.EMBEDDING_GROUPS_SQL).fetchall()
    conflicting_df = make_df(spark, EMBEDDINGS, rows).withColumns(
        dict.fromkeys(["digest", "node", "kept"], F.lit("extra"))
    )
    assert to_multiset(
        find_near_duplicate_vectors(conflicting_df, recall=0.999999, slice_members=16)
    ) == to_multiset(expected)


def test_high_recall_at_threshold_and_no_matches_below_it(spark, tmp_path):
    rng, rows = np.random.default_rng(2), []
    for pair_id in range(600):
        vector = rng.normal(size=64)
        neighbour = make_vector_at_cosine(
            rng, vector, 0.9801 if pair_id < 500 else 0.9799
        )
        rows += [(2 * pair_id, list(vector), 0), (2 * pair_id + 1, list(neighbour), 0)]
    linked = (
        embedding_groups(spark, write_corpus(tmp_path, embeddings=rows))
        .filter("n_links > 0")
        .collect()
    )
    assert len(linked) >= 990 and max(row.vec_id for row in linked) < 1000


def test_handles_duplicate_rows_null_ids_and_mismatched_dimensions(spark):
    rows = [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (None, [2.0, 4.0], 0),
        (3, [1.0, 2.0, 0.0], 0),
        (4, [], 0),
        (None,),
    ]
    expected = [(1, 2, 1, True)] * 2 + [
        (None, 2, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (None, 0, None, False),
    ]
    assert to_multiset(
        find_near_duplicate_vectors(make_df(spark, EMBEDDINGS, rows))
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert embedding_groups(spark, write_corpus(tmp_path)).collect() == []
