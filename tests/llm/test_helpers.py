"""Tests for the utilities shared by several operators."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchflow.llm import corpus
from matchflow.llm.arrays import hash_longs, letter_code_points, slice_text_batches
from matchflow.llm.buckets import (
    partition_into_grid,
    partition_into_tiles,
    iter_tiles,
    min_connected_ids,
    filter_shared_buckets,
    tile_slice_indices,
)
from matchflow.llm.logistic import SparseRows, fit_logistic, sigmoid
from matchflow.llm.prefix_sums import with_exclusive_prefix_sums
from matchflow.schemas import BIGINT, TEXT, schema
from tests.llm.support import components
from tests.support import to_multiset, make_df, physical_plan


def test_hash_longs_matches_spark_xxhash64(spark):
    values = [0, 1, -1, 2**63 - 1, -(2**63), 1234567890123]
    hashed = make_df(
        spark, schema(value=BIGINT), [(value,) for value in values]
    ).select(F.xxhash64("value"))
    assert hash_longs(np.array(values)).tolist() == [row[0] for row in hashed.collect()]


def test_slice_text_batches_does_not_split_rows():
    texts = ["a" * size for size in (0, 5000, 10, 900, 900, 0)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 1024)
    ]
    assert sum(slices, []) == texts and all(
        sum(map(len, slice_texts[:-1])) <= 1024 for slice_texts in slices
    )


def test_letter_code_points_lowercases_and_collapses_separators():
    code_points, row_indices = letter_code_points(pa.array(["Ab, É", "", "12"]))
    assert "".join(chr(code_point or 95) for code_point in code_points) == "_ab_é___"
    assert row_indices.tolist() == [0] * 6 + [1, 2]


def test_logistic_regression_recovers_coefficients_from_dense_and_sparse_input():
    dense = np.random.default_rng(0).normal(size=(300, 3))
    true_coefs = np.array([2.0, -1.0, 0.0])
    sparse = SparseRows(*np.empty((3, 0), int), (300, 0)).beside(dense)
    for matrix in (dense, sparse):
        assert np.allclose(
            fit_logistic(matrix, sigmoid(dense @ true_coefs), penalty=1e-6),
            true_coefs,
            atol=0.01,
        )


def test_prefix_sums_span_range_partitions_of_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + [None, "a", "b"]), key, rng.randrange(9))
        for key in range(500)
    ]
    totals, expected = defaultdict(int), []
    for group, key, size in rows:
        expected.append((group, key, size, totals[group]))
        totals[group] += size
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_df(
        session,
        schema(group=TEXT, key=BIGINT, size=BIGINT),
        rng.sample(rows, len(rows)),
    )
    assert to_multiset(
        with_exclusive_prefix_sums(df, ["key"], {"before": F.col("size")}, ["group"])
    ) == to_multiset(expected)


def test_bounded_tiles_cover_each_pair_in_skewed_bucket_exactly_once(spark):
    members = (
        spark.range(130)
        .selectExpr("id", "if(id < 100, -1, id DIV 2) AS bucket")
        .filter("id != 129")
    )
    partitioned = partition_into_tiles(
        filter_shared_buckets(members, slice_members=10), "id"
    ).toArrow()
    pair_counts = Counter()
    for tile in iter_tiles(partitioned.to_batches(7)):
        assert len(tile) <= 40
        ids, (left, right) = tile["id"].to_numpy(), tile_slice_indices(tile)
        pair_counts.update(
            map(
                frozenset,
                (
                    combinations(ids[left], 2)
                    if left is right
                    else product(ids[left], ids[right])
                ),
            )
        )
    expected_pairs = [
        *combinations(range(100), 2),
        *((even_id, even_id + 1) for even_id in range(100, 128, 2)),
    ]
    assert pair_counts == Counter(map(frozenset, expected_pairs))


@pytest.mark.parametrize(("residents", "most_rows"), [(5, 450), (30, 1500)])
def test_grid_pairs_home_bucket_rows_with_all_members_and_bounds_replication(
    spark, residents, most_rows
):
    members = spark.range(400).selectExpr(
        "id", "0 AS bucket", f"id < {residents} AS at_home"
    )
    partitioned = partition_into_grid(members, "id", slice_members=10).toArrow()
    seen_pairs = set()
    for tile in iter_tiles(partitioned.to_batches()):
        assert len(tile) <= 80
        seen_pairs.update(
            product(
                tile["id"].filter(tile["at_home"]).to_pylist(), tile["id"].to_pylist()
            )
        )
    assert (
        seen_pairs == set(product(range(residents), range(400)))
        and len(partitioned) <= most_rows
    )


def test_min_connected_ids_matches_union_find():
    rng = np.random.default_rng(2)
    ids, (src, dst) = rng.permutation(300) - 100, rng.integers(300, size=(2, 200))
    assert dict(zip(ids, min_connected_ids(ids, src, dst))) == components(
        ids, zip(ids[src], ids[dst])
    )


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 1000)
    for length, is_broadcast in ((1, True), (1000, False)):
        lookup_df = corpus.materialize_lookup_table(
            session.range(3).withColumn("name", F.lit("x" * length)), "side"
        )
        assert (
            "BroadcastHashJoin" in physical_plan(session.range(9).join(lookup_df, "id"))
        ) == is_broadcast
