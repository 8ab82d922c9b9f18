"""Tests that token files round-trip tokenizer output exactly. Some tests deliberately corrupt the data."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer

from matchflow.llm import rans
from matchflow.llm.corpus import resolve_tokenizer_path
from matchflow.llm.queries import WORD_TOKENIZER, token_file_index
from matchflow.llm.token_files import read_token_files, write_token_files
from matchflow.llm.tokenizing import tokenize
from matchflow.schemas import BIGINT, INT, schema
from tests.llm.support import EDGE_CASE_ROWS, documents, write_corpus
from tests.support import to_multiset, make_df, read_python_rows

ENCODED = schema(doc_id=BIGINT, token_ids=ArrayType(INT))


def generate_zipf_ids(size: int) -> np.ndarray:
    return np.random.default_rng(size).zipf(1.3, size) % 70_000


@pytest.mark.parametrize(
    "size",
    [
        0,
        1,
        rans.LANES - 1,
        rans.LANES + 1,
        rans.SEGMENT_TOKENS,
        rans.SEGMENT_TOKENS + 3,
    ],
)
def test_rans_round_trips_at_boundary_block_sizes(size):
    for tokens in (generate_zipf_ids(size), np.full(size, 7)):
        coder = rans.RansCoder(rans.quantize(np.bincount(tokens, minlength=1)))
        assert np.array_equal(coder.decode(*coder.encode(tokens)), tokens)


def test_rans_compresses_near_entropy_and_decodes_segments_independently():
    tokens = generate_zipf_ids(3 * rans.SEGMENT_TOKENS)
    counts = np.bincount(tokens)
    coder = rans.RansCoder(rans.quantize(counts))
    stream, checkpoints = coder.encode(tokens)
    assert 8 * len(stream) < 1.02 * -np.log2(counts[tokens] / len(tokens)).sum()
    corrupted_stream = bytes([stream[0] ^ 1]) + stream[1:]
    assert np.array_equal(
        coder.decode(corrupted_stream, checkpoints[1:2]), np.split(tokens, 3)[1]
    )
    for invalid_stream in (corrupted_stream, stream[:-4]):
        with pytest.raises(rans.CorruptBlockError):
            coder.decode(invalid_stream, checkpoints)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = np.random.default_rng(1)
    fragments = [
        *"aAsSéÉ×ß1  .,!?$'|\n\u0301\u0338\u00a0",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate("".join(rng.choice(fragments, 30)) for _ in range(1000)),
    ]
    encoded = tokenize(
        documents(spark, rows), resolve_tokenizer_path(name), end_id=2
    ).collect()
    expected = (
        (row[0], *tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2)
        for row in rows
    )
    assert to_multiset((doc_id, *ids) for doc_id, ids in encoded) == to_multiset(
        expected
    )


def test_index_reports_offsets_lengths_and_checksums(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_python_rows(data_dir, "documents", "doc_id", "text")
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert to_multiset(token_file_index(spark, data_dir)) == to_multiset(expected)


def test_order_and_offsets_are_consistent_across_shards_and_blocks(spark, tmp_path):
    rows = [
        (doc_id * 37 % 101, generate_zipf_ids(doc_id).tolist()) for doc_id in range(101)
    ]
    rows += [(50, [5, 6])] * 3 + [
        (None, [9]),
        (200, None),
        (60, generate_zipf_ids(rans.SEGMENT_TOKENS + 9).tolist()),
    ]
    write_token_files(
        make_df(spark, ENCODED, rows),
        str(tmp_path),
        block_tokens=300,
        shard_tokens=70_000,
    )
    assert len(list(tmp_path.glob("blocks/part-*"))) == 4

    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(),
        key=lambda row: (row.start, row.n_tokens),
    )
    assert to_multiset((row.doc_id, *row.token_ids) for row in actual) == to_multiset(
        (doc_id, *(ids or [])) for doc_id, ids in rows
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    rows_in_range = (
        read_token_files(spark, str(tmp_path), doc_ids=(49, 61))
        .orderBy("start")
        .collect()
    )
    assert rows_in_range == [row for row in actual[:-1] if 49 <= row.doc_id <= 61]


def test_read_raises_on_corrupt_file(spark, tmp_path):
    write_token_files(
        make_df(spark, ENCODED, [(1, generate_zipf_ids(9000).tolist())]), str(tmp_path)
    )
    (path,) = tmp_path.glob("blocks/part-*")
    table = pq.read_table(path)
    (block,) = table.to_pylist()
    for corrupted_fields in ({"doc_ids": [2]}, {"stream": block["stream"][::-1]}):
        pq.write_table(
            pa.Table.from_pylist([block | corrupted_fields], table.schema), path
        )
        with pytest.raises(Exception, match="CorruptBlockError"):
            read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert token_file_index(spark, write_corpus(tmp_path)).collect() == []
