"""Executor-side helpers for converting Arrow batches to NumPy arrays of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

Batches = Iterator[pa.RecordBatch]


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(column: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    return np.asarray(pc.list_flatten(column)).reshape(len(column), width)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice batches on row boundaries. Each slice has at most ``target_bytes`` of ``text`` before its last row."""
    for batch in batches:
        row_sizes = np.maximum(
            np.asarray(pc.binary_length(batch["text"])), target_bytes // SLICE_ROWS
        )
        for start, end in pairwise(run_bounds(offsets(row_sizes)[:-1] // target_bytes)):
            yield batch.slice(start, end - start)


def replace_text_column(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Drop the ``text`` column from the batch and append the given columns."""
    passthrough_columns = {
        name: batch[name] for name in batch.schema.names if name != "text"
    }
    return pa.record_batch(passthrough_columns | columns)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each value's index into them, using hashing rather than sorting."""
    encoded = pa.array(values).dictionary_encode()
    return np.asarray(encoded.dictionary), np.asarray(encoded.indices).astype(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the vocabulary and each word's vocabulary index and row index."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(non_empty).dictionary_encode()
    return (
        words.dictionary,
        np.asarray(words.indices),
        np.asarray(pc.list_parent_indices(tokens).filter(non_empty)),
    )


def letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase code points of all letters and their row indices.

    Each text starts and ends with a zero, and each run of non-letters collapses to a single zero.
    """
    padded = "".join(f" {text} " for text in texts.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.intp)
    lowercase_lookup = np.bincount(code_points)
    alphabet = np.flatnonzero(lowercase_lookup)
    lowercase_lookup[alphabet] = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, alphabet)
    ]
    letters = lowercase_lookup[code_points]
    starts = offsets(np.asarray(pc.utf8_length(texts)) + 2)[:-1]
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    keep_mask[starts] = True
    return letters[keep_mask], np.repeat(
        np.arange(len(texts)), np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


def hash_longs(values: np.ndarray) -> np.ndarray:
    """Compute the same hashes as Spark's ``xxhash64`` for a column of longs."""
    # The five primes of XXH64, and Spark's seed.
    p1 = 0x9E3779B185EBCA87
    p2 = 0xC2B2AE3D27D4EB4F
    p3 = 0x165667B19E3779F9
    p4 = 0x85EBCA77C2B2AE63
    p5 = 0x27D4EB2F165667C5
    seed = 42
    lane = values.astype(np.uint64) * p2
    state = ((lane << 31 | lane >> 33) * p1) ^ (seed + p5 + 8)
    state = (state << 27 | state >> 37) * p1 + p4
    state = (state ^ state >> 33) * p2
    state = (state ^ state >> 29) * p3
    return (state ^ state >> 32).view(np.int64)
