"""Tests that SimHash groups match a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from matchflow.llm.queries import simhash_groups
from matchflow.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from matchflow.schemas import BIGINT, schema
from tests.llm.support import (
    EDGE_CASE_ROWS,
    components,
    documents,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import to_multiset, make_df


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "".join(
            str(int(2 * column.count("1") > len(shingles))) for column in bit_columns
        )
        or "0",
        2,
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    base_words = split_words(generate_text(1, 600))
    edited_rows = [
        (n_edits, " ".join(["edit"] * n_edits + base_words[n_edits:]))
        for n_edits in range(0, 60, 2)
    ]
    rows = [
        *edited_rows,
        (100, generate_text(2).upper()),
        (101, generate_text(2).replace(" ", "\n ")),
        (102, "a b"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [fingerprint(row[1]) for row in rows]
    roots = components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 4),
    )
    expected = []
    for (doc_id, *_), doc_hash in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other_hash in zip(rows, fingerprints)
            if roots[other_hash] == roots[doc_hash] and row[0] is not None
        ]
        expected.append((doc_id, f"{doc_hash:016x}", min(member_ids, default=None)))
    assert len(set(roots.values())) < len(roots)
    assert to_multiset(
        simhash_groups(spark, write_corpus(tmp_path, rows)).drop("kept")
    ) == to_multiset(expected)


@pytest.mark.parametrize("max_distance", [1, 4])
def test_connected_components_match_brute_force_for_random_bit_flips(
    spark, max_distance
):
    rng = random.Random(3)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(1, 5)) for _ in range(150)
    ]
    unsigned = [
        *centres,
        *dense_cluster,
        *(
            flip_random_bits(centre, max_distance + rng.randint(0, 1))
            for centre in centres
        ),
    ]
    fingerprints = {
        value - 2**63
        for value in [*unsigned, centres[1] ^ 1 << 63, centres[2] ^ 1 << 31]
    }
    fingerprints_df = make_df(
        spark, schema(fingerprint=BIGINT), [(value,) for value in fingerprints]
    )
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    actual_edges = find_fingerprint_edges(
        fingerprints_df, max_distance, slice_members=8
    ).collect()
    assert components(fingerprints, actual_edges) == components(
        fingerprints, reference_edges
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(
        spark,
        [*((doc_id, generate_text(1)) for doc_id in range(5, 500)), *EDGE_CASE_ROWS],
    )
    deduplicated_df = drop_near_duplicates(docs)
    rows = to_multiset(deduplicated_df)
    assert deduplicated_df.columns == docs.columns and not rows - to_multiset(docs)
    assert to_multiset(row[:1] for row in rows.elements()) == to_multiset(
        zip([5, 9001, 9004, 9005, 9006, 9007, 9007, None, -(2**63)])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
