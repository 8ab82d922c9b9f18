"""Compare generic operators with brute-force results on small random tables with skewed keys and nulls."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matchflow.operators.dedup import (
    first_per_key,
    last_per_key,
    reverse,
    top_per_key,
    drop_duplicates_within_batches,
)
from matchflow.operators.fuzzy import join_within_one_edit
from matchflow.operators.graph import connected_components, pagerank
from matchflow.operators.joins import (
    flag_keys,
    lookup,
    null_safe_semi_join,
    without_keys_in,
)
from matchflow.operators.sequences import with_lookback_columns, with_running_totals
from matchflow.schemas import BIGINT, TEXT, schema
from matchflow.session import settings
from tests.support import assert_same_rows, to_multiset, edit_distance, make_df

ROWS = schema(key=TEXT, position=BIGINT, value=BIGINT)
PAIRS = schema(source=TEXT, target=TEXT)


def test_first_and_last_per_key_preserve_whole_rows_and_null_keys(spark):
    df = make_df(
        spark, ROWS, [("a", 2, 20), ("a", 1, None), (None, 5, 50), (None, 4, 40)]
    ).repartition(3)
    assert to_multiset(
        first_per_key(df, ["key"], ["position"], F.count("*"))
    ) == to_multiset([("a", 1, None, 2), (None, 4, 40, 2)])
    assert to_multiset(last_per_key(df, ["key"], ["position"])) == to_multiset(
        [("a", 2, 20), (None, 5, 50)]
    )


def test_reverse_order_handles_bigint_bounds(spark):
    df = make_df(spark, ROWS, [("a", -(2**63), 1), ("a", 0, 2), ("a", 2**63 - 1, 3)])
    assert last_per_key(df, ["key"], [reverse("position")]).first().value == 1


def test_top_per_key_assigns_consecutive_row_numbers(spark):
    df = make_df(spark, ROWS, [("a", 1, 5), ("a", 2, 9), ("a", 3, 9), ("b", 4, 1)])
    top_df = top_per_key(df, ["key"], [F.desc("value"), "position"], 2, "place")
    assert to_multiset(top_df.select("position", "place")) == to_multiset(
        [(2, 1), (3, 2), (4, 1)]
    )


def test_batch_deduplication_reduces_duplicates_and_keeps_all_distinct_rows(spark):
    rows = [("a", 1, None), (None, None, None), ("a", 1, 2)]
    row_counts = to_multiset(
        drop_duplicates_within_batches(make_df(spark, ROWS, rows * 500).repartition(2))
    )
    assert row_counts.keys() == set(rows) and max(row_counts.values()) <= 2


def test_null_keys_match_in_membership_checks_but_not_in_lookups(spark):
    df = make_df(spark, ROWS, [("7", 1), ("007", 2), (None, 3), ("7", 4)])
    lookup_df = make_df(
        spark, schema(key=TEXT, name=TEXT), [("7", "seven"), (None, "nobody")]
    )
    names = lookup(df, lookup_df, ["key"]).select("position", "name")
    assert dict(names.collect()) == {1: "seven", 2: None, 3: None, 4: "seven"}
    flags = flag_keys(df, lookup_df, "key", "is_new", present=False).select(
        "position", "is_new"
    )
    assert dict(flags.collect()) == {1: False, 2: True, 3: True, 4: False}
    assert {
        row.position for row in null_safe_semi_join(df, lookup_df, ["key"]).collect()
    } == {1, 3, 4}
    assert {
        row.position for row in without_keys_in(df, lookup_df, ["key"]).collect()
    } == {2}


@pytest.fixture(scope="module")
def sequences() -> list[tuple]:
    """Return skewed rows, about half of which share one key."""
    rng = random.Random(3)
    positions = defaultdict(itertools.count)
    keys = [rng.choice(["hot", rng.choice("abcdxyz")]) for _ in range(400)]
    return [(key, next(positions[key]), rng.randrange(-5, 6)) for key in keys]


def test_running_totals_accumulate_across_partitions_of_skewed_key(spark, sequences):
    expected = [
        (k, p, v, sum(w for j, q, w in sequences if j == k and q <= p))
        for k, p, v in sequences
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = with_running_totals(
            make_df(spark, ROWS, sequences), "key", ["position"], {"total": "value"}
        )
    assert to_multiset(totals.select(*ROWS.names, "total")) == to_multiset(expected)


@pytest.mark.parametrize("block_rows", [3, 16])
def test_lookback_window_spans_block_boundaries(spark, sequences, block_rows):
    def trailing_sum(window):
        return {"recent": F.zeroifnull(F.sum("value").over(window.rowsBetween(-3, -1)))}

    expected = [
        (k, p, v, sum(w for j, q, w in sequences if j == k and p - 3 <= q < p))
        for k, p, v in sequences
    ]
    assert to_multiset(
        with_lookback_columns(
            make_df(spark, ROWS, sequences),
            "key",
            "position",
            3,
            trailing_sum,
            block_rows,
        )
    ) == to_multiset(expected)


def test_one_edit_join_matches_brute_force(spark):
    words = [
        "".join(letters)
        for size in range(1, 5)
        for letters in itertools.product("ab𝒳", repeat=size)
    ]
    left, right = (
        make_df(spark, schema(**{name: TEXT}), [(word,) for word in words * 2])
        for name in "ab"
    )
    expected = [
        (a, b, edit_distance(a, b))
        for a in words
        for b in words
        if a[0] == b[0] and edit_distance(a, b) <= 1
    ]
    assert to_multiset(join_within_one_edit(left, right)) == to_multiset(expected)


def test_one_edit_join_handles_any_edit_position_and_string_length(spark):
    def generate_edits(word: str) -> set[str]:
        operations = itertools.product(range(len(word) + 1), (0, 1), ("", *"ab𝒳"))
        return {
            word[:pos] + letter + word[pos + num_deleted :]
            for pos, num_deleted, letter in operations
        }

    rng = random.Random(3)
    base_words = [
        "".join(rng.choices(letters, k=size))
        for size in range(1, 21)
        for letters in ("a", "ab𝒳")
    ]
    words = set().union(*map(generate_edits, base_words))
    left, right = (
        make_df(spark, schema(**{name: TEXT}), [(word,) for word in (*words, None)])
        for name in "ab"
    )
    expected = [
        (a, b, int(a != b))
        for a in words
        for b in generate_edits(a) & words
        if a[:1] == b[:1]
    ]
    assert to_multiset(join_within_one_edit(left, right)) == to_multiset(expected)


def test_connected_components_handles_long_chains_and_stars(spark):
    rng = random.Random(5)
    nodes = [str(node_id) for node_id in rng.sample(range(1000), 160)]
    chain = nodes[:60]
    star = nodes[60:110]
    other_nodes = nodes[110:]
    edges = [*itertools.pairwise(chain), *((star[0], node) for node in star)]
    edges += [rng.sample(other_nodes, 2) for _ in range(30)]

    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(make_df(spark, PAIRS, edges))
    ) == to_multiset(expected)


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(make_df(spark, PAIRS, [("a", "a")])).isEmpty()


@pytest.mark.parametrize("dead_ends", [[], [("a", "unbeaten"), ("b", "also unbeaten")]])
def test_pagerank_matches_power_iteration(spark, dead_ends):
    rng = random.Random(7)
    edges = [
        *(tuple(rng.sample("abcdefg", 2)) for _ in range(60)),
        ("never wins", "a"),
        *dead_ends,
    ]
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        base_score = (
            0.15 + 0.85 * sum(scores[node] for node in nodes if not out_degree[node])
        ) / len(nodes)
        scores = {
            n: base_score
            + sum(0.85 * scores[s] / out_degree[s] for s, t in edges if t == n)
            for n in nodes
        }
    assert_same_rows(pagerank(make_df(spark, PAIRS, edges), 7, 0.85), scores.items())
