"""Tokenize text using a Hugging Face ``tokenizers`` definition file."""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchflow.llm.arrays import (
    Batches,
    replace_text_column,
    lists,
    offsets,
    split_words,
    slice_text_batches,
)
from matchflow.llm.corpus import sanitized_text
from matchflow.llm.token_cache import TokenCache

SLICE_BYTES = 4 << 20
MAX_REMEMBERED_BYTES = 192 << 20
PIECES_AT_ONCE = 512

PUNCTUATION = ".,;:!?#$%&*"
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
PLAIN_WORD = f"^{LETTER}*[{PUNCTUATION}]*$"
PROBE = (
    " It's a\tTEST,  of 12\n\nWords! \r\n. And;  Their: 's café?! spacing#$%&* Ends..."
)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return ``doc_id, token_ids`` for each row of ``docs``, appending ``end_id`` but no other special tokens."""
    tokenize_batches = tokenizer_step(docs.sparkSession, tokenizer_path, end_id)
    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        tokenize_batches, "doc_id long, token_ids array<int>"
    )


def tokenizer_step(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function used by ``tokenize``, which replaces ``text`` with ``token_ids``."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Batches) -> Batches:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"]
            )
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids, lengths = broadcast_state.value["encoder"].encode(batch["text"])
            yield replace_text_column(
                batch,
                token_ids=lists(
                    np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
                ),
            )

    return tokenize_batches


class _Encoder:
    """Tokenizer wrapper with a fast path for tokenizers that ignore whitespace and case and split off punctuation.

    A probe string determines whether the fast path applies. If so, only uncached words and punctuation are tokenized.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = TokenCache(MAX_REMEMBERED_BYTES)
        self._ends_word = _word_end_mask(self._tokenizer)
        letters = re.findall(LETTER, bytes(range(256)).decode("latin-1"))
        self._marks_every_end = all(
            self._ends_word[self._ids(letter)[-1:]].any() for letter in letters
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        may_split_added_token = any(
            re.search(rf"\s|{PLAIN_WORD}", token) for token in added_tokens
        )
        self._by_piece = not may_split_added_token and self._from_pieces(
            pa.array([PROBE])
        )[0].tolist() == self._ids(PROBE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._by_piece:
            return self._from_pieces(texts)
        ids_per_text = [
            np.array(self._ids(text), np.int32) for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _from_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distinct_words, word_indices, row_indices = split_words(texts)
        pieces = _split_stems_and_punctuation(
            distinct_words.cast(pa.string())
        ).dictionary_encode()
        ids = self._piece_ids(pieces.dictionary).take(pieces.indices)
        ids = lists(ids.values, np.diff(np.asarray(ids.offsets)[::2])).take(
            word_indices
        )
        text_offsets = np.asarray(ids.offsets)[
            offsets(np.bincount(row_indices, minlength=len(texts)))
        ]
        return np.asarray(ids.values), np.diff(text_offsets)

    def _piece_ids(self, pieces: pa.StringArray) -> pa.ListArray:
        is_cached, cached_ids = self._cache.get(pieces)
        uncached = pieces.filter(~is_cached)
        is_stem = np.asarray(pc.match_substring_regex(uncached, f"^{LETTER}+$"))
        stem_ids = _encode_in_groups(self._encode_stems, uncached.filter(is_stem))
        uncached_ids = _merge_by_mask(
            is_stem,
            stem_ids,
            _encode_in_groups(self._encode_apart, uncached.filter(~is_stem)),
        )
        self._cache.put(uncached, uncached_ids)
        return _merge_by_mask(is_cached, cached_ids, uncached_ids)

    def _encode_stems(self, stems: list[str]) -> pa.ListArray:
        """Encode stems as a single string, which is much faster, if end-of-word tokens identify their boundaries.

        Each stem then yields at least one end-of-word token, so equal counts mean that no stem was split into several words.
        """
        if self._marks_every_end:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [" ".join(stems)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(stems):
                return lists(ids, np.diff(word_ends, prepend=0))
        return self._encode_apart(stems)

    def _encode_apart(self, pieces: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(pieces)
        )
        return lists(np.array(encoding.ids, np.int32), lengths)


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens with the model's end-of-word suffix."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    ends_word[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return ends_word


def _encode_in_groups(
    encode: Callable[[list[str]], pa.ListArray], pieces: pa.StringArray
) -> pa.ListArray:
    texts = pieces.to_numpy(zero_copy_only=False).tolist()
    chunks = [
        encode(texts[start : start + PIECES_AT_ONCE])
        for start in range(0, len(texts), PIECES_AT_ONCE)
    ]
    return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()


def _merge_by_mask(
    mask: np.ndarray, true_values: pa.ListArray, false_values: pa.ListArray
) -> pa.ListArray:
    """Merge the results for rows that were split by ``mask``, restoring the original row order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _split_stems_and_punctuation(words: pa.StringArray) -> pa.StringArray:
    """Split each word into two pieces: its ASCII-lowercased stem and its trailing punctuation.

    A word that does not match ``PLAIN_WORD`` is left unchanged and followed by an empty string.
    """
    is_plain = pc.match_substring_regex(words, PLAIN_WORD)
    words = pc.if_else(is_plain, pc.ascii_lower(words), words)
    word_lengths = np.asarray(pc.binary_length(words))
    stem_lengths = np.where(
        is_plain, pc.binary_length(pc.ascii_rtrim(words, PUNCTUATION)), word_lengths
    )
    byte_offsets = offsets(
        np.column_stack([stem_lengths, word_lengths - stem_lengths]).ravel()
    ).astype(np.int32)
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(byte_offsets), words.buffers()[2]
    )
