"""Test that byte-level BPE matches tiktoken and decodes back to the original text."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import regex
import tiktoken
from pyspark.sql.types import ArrayType

from matchflow.llm import bpe
from matchflow.llm.corpus import resolve_tokenizer_path
from matchflow.llm.pretokens import SPLIT_PATTERN
from matchflow.llm.queries import BYTE_RANKS, bpe_round_trip
from matchflow.schemas import INT, TEXT, schema
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import (
    to_multiset,
    make_df,
    with_first_attempt_failure,
    physical_plan,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_match_tiktoken_on_edge_case_text(ranks, library):
    rng = random.Random(1)
    fragments = [*"aaeeinst  \n\t'.-=1²é中😀\x1c\x85  ​", "'ll", "the", "'S"]
    for text in [
        "a" * 5001,
        " " * 300,
        *("".join(rng.choices(fragments, k=40)) for _ in range(2000)),
    ]:
        words = regex.findall(SPLIT_PATTERN, text)
        ids = [
            token for word in words for token in bpe.merge_word(word.encode(), ranks)
        ]
        assert ids == library.encode_ordinary(text)


def test_round_trip_digests_match_on_edge_case_rows(spark, tmp_path, library):
    def build_expected_row(doc_id: int | None, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    result = bpe_round_trip(spark, write_corpus(tmp_path, EDGE_CASE_ROWS))
    assert to_multiset(result) == to_multiset(
        build_expected_row(row[0], row[1] or "") for row in EDGE_CASE_ROWS
    )


def test_encode_reassembles_blocks_after_task_retries_without_shuffling_documents(
    spark, ranks, library
):
    rows = [(i, generate_text(i % 7, i) if i % 5 else "") for i in range(40)]
    docs = documents(spark, [*[(99, None)] * 300, *rows]).drop("a.b")
    encoded = bpe.encode(with_first_attempt_failure(docs), ranks, block_bytes=200)
    assert to_multiset(
        (doc_id, *ids) for doc_id, ids in encoded.collect()
    ) == to_multiset(
        [
            *[(99,)] * 300,
            *((doc_id, *library.encode_ordinary(text)) for doc_id, text in rows),
        ]
    )
    assert not re.search(r"\) Exchange\nInput .*slots#", physical_plan(encoded))
    assert spark.catalog.listTables(pattern="matchflow*") == []


def test_decode_handles_unknown_ids_and_incomplete_utf8(spark, ranks):
    cases = {
        "null": (None, None),
        "empty": ([], b""),
        "unknown": ([1, 10**6], None),
        "gap": ([None], None),
    }
    cases["half"] = ([ranks[b"a"], ranks[b"\xc3"]], b"a\xc3")
    input_schema = schema(name=TEXT, token_ids=ArrayType(INT), decoded=TEXT)
    df = make_df(spark, input_schema, [(name, ids) for name, (ids, _) in cases.items()])
    assert {
        name: (ids, decoded) for name, ids, decoded in bpe.decode(df, ranks).collect()
    } == cases


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert bpe_round_trip(spark, write_corpus(tmp_path)).collect() == []
