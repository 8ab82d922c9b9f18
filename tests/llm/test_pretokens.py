"""Tests that pre-tokenization by character class is equivalent to matching the split regex."""

from __future__ import annotations

import random
import sys
from itertools import batched, product

import pyarrow as pa
import pytest
import regex
import tiktoken

from matchflow.llm.pretokens import CONTRACTIONS, SPLIT_PATTERN, build_splitter
from tests.llm.support import EDGE_CASE_ROWS


def split(texts: list[str], pattern: str = SPLIT_PATTERN) -> list[list[str]]:
    return build_splitter(pattern)(
        pa.array(["left out", *texts], pa.string())[1:]
    ).to_pylist()


def matches(texts: list[str]) -> list[list[str]]:
    return list(map(regex.compile(SPLIT_PATTERN).findall, texts))


def test_split_matches_regex_on_all_short_texts_in_shuffled_batch():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("ls'1. \n", repeat=length)
    ]
    random.Random(1).shuffle(texts)
    assert split(texts) == matches(texts)


def test_split_matches_regex_on_random_and_edge_case_texts():
    rng = random.Random(1)
    fragments = [*"aerv  \n\t'.1²é中😀\x00\x1c\x85\xa0 ​﻿", "'S", *CONTRACTIONS]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [row[1] or "" for row in EDGE_CASE_ROWS]
    assert split(texts) == matches(texts)


@pytest.mark.parametrize("texts", [[], [""], ["", ""], ["'"], [" "], ["'l", "l"]])
def test_split_matches_regex_on_empty_and_minimal_batches(texts):
    assert split(texts) == matches(texts)


@pytest.mark.parametrize("lead", ["a", "1", "."])
def test_pretoken_boundaries_match_tiktoken_across_code_points(lead):
    # In this vocabulary, the leading character merges with any following byte in the same pre-token.
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {lead.encode() + token: 256 + rank for token, rank in ranks.items()}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    code_points = [*range(0xD800), *range(0xE000, 0x40000), sys.maxunicode]
    texts = [
        "".join(f"{lead}{chr(code_point)}\n" for code_point in batch)
        for batch in batched(code_points, 16)
    ]
    unmerged_counts = [
        encoding.encode_ordinary(text).count(ord(lead)) for text in texts
    ]
    assert [pretokens.count(lead) for pretokens in split(texts)] == unmerged_counts


def test_custom_pattern_returns_full_matches():
    assert split(["12345 ab", ""], r"(\d){1,3}|\D+") == [["123", "45", " ab"], []]
