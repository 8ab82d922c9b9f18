"""Pre-tokenization: split texts into the words (pre-tokens) that byte-level BPE encodes independently."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from matchflow.llm.arrays import as_bytes, lists, offsets

# The pre-tokenization pattern used with the public 50k byte-level rank files, and the contractions it matches literally.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

OTHER, LETTER, NUMBER, SPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}

Splitter = Callable[[pa.Array], pa.ListArray]


def build_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Return a function that maps each text to its list of ``pattern`` matches. Texts must not be null.

    ``SPLIT_PATTERN`` matches runs of a single character class, so it uses a vectorized path that compares
    adjacent characters. Other patterns fall back to the ``regex`` package, one text at a time.
    """
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_class, classes=_character_classes())
    return partial(_split_by_regex, pattern=pattern)


def _split_by_regex(texts: pa.Array, pattern: str) -> pa.ListArray:
    matches = (
        [match[0] for match in regex.finditer(pattern, text)]
        for text in texts.to_pylist()
    )
    return pa.array(matches, pa.list_(pa.string()))


@cache
def _character_classes() -> np.ndarray:
    """Map each code point to its character class. Uses tiktoken's regex engine, since Unicode versions vary by engine."""
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_code_points(bytes(encoding.encode_ordinary(all_chars)))] = char_class
    return classes


def _code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


def _split_by_class(texts: pa.Array, classes: np.ndarray) -> pa.ListArray:
    utf8 = b"".join(as_bytes(texts))
    text_offsets = offsets(np.asarray(pc.utf8_length(texts)))
    code_points = _code_points(utf8)
    word_offsets = _word_bounds(code_points, classes[code_points], text_offsets)
    # Every byte except a continuation byte (10xxxxxx) starts a character. A sentinel byte marks the end of the last word.
    char_starts = np.flatnonzero(np.frombuffer(utf8 + b" ", np.uint8) >> 6 != 0b10)
    byte_offsets = pa.py_buffer(char_starts[word_offsets].astype(np.int32))
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, byte_offsets, pa.py_buffer(utf8)
    )
    return lists(words, np.diff(np.searchsorted(word_offsets, text_offsets)))


def _word_bounds(
    code_points: np.ndarray, char_classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the starting character offset of each word, followed by the total character count."""
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to that word if it is an ASCII space.
    is_last_space = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_word_boundary[:-2] |= is_last_space
    is_word_boundary[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    # A contraction whose apostrophe starts a word becomes its own pre-token, even if more letters follow.
    apostrophes = np.flatnonzero(is_word_boundary[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        match_starts = apostrophes
        for i in range(1, len(contraction)):
            match_starts = match_starts[~is_text_boundary[match_starts + i]]
            match_starts = match_starts[
                code_points[match_starts + i] == ord(contraction[i])
            ]
        (
            is_word_boundary[match_starts + 1],
            is_word_boundary[match_starts + len(contraction)],
        ) = (False, True)
    return np.flatnonzero(is_word_boundary)
