"""Block codec using static range asymmetric numeral systems (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ``i`` belongs to lane ``i % LANES``. Every lane has a 64-bit state, and all lanes share one
stream of 32-bit words. A checkpoint stores the states and stream offset at the start of a segment,
plus the CRC-32 of the segment's tokens, so each segment can be decoded and verified independently.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

import numpy as np

LANES = 512
SEGMENT_STEPS = 512
SEGMENT_TOKENS = LANES * SEGMENT_STEPS
PRECISION_BITS = 20
MIN_STATE = 1 << 31

CHECKPOINT = (
    "struct<first_word: bigint, n_tokens: bigint, crc32: bigint, states: binary>"
)

# Stored as arrays so that NumPy does not convert a Python scalar on each of the many short loop iterations.
_PRECISION = np.array(PRECISION_BITS, np.uint64)
_SPARE_BITS = np.array(63 - PRECISION_BITS, np.uint64)
_WORD_BITS = np.array(32, np.uint64)
_SLOTS = np.array(1 << PRECISION_BITS, np.uint64)
_SLOT_MASK = np.array((1 << PRECISION_BITS) - 1, np.uint64)
_MIN_STATE = np.array(MIN_STATE, np.uint64)


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check on read."""


def crc32(tokens: np.ndarray) -> int:
    """Return the CRC-32 of the tokens serialised as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(tokens, "<u4"))


def quantize(counts: np.ndarray) -> np.ndarray:
    """Scale counts to integer frequencies that sum to ``2 ** PRECISION_BITS``, keeping nonzero counts nonzero."""
    remaining_slots = (1 << PRECISION_BITS) - np.count_nonzero(counts)
    if remaining_slots < 0:
        raise ValueError(
            f"At most {1 << PRECISION_BITS} different tokens can be coded."
        )
    frequencies = (counts > 0) + np.floor(
        counts / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    frequencies[np.argmax(counts)] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks using a static frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._token_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )

    def encode(self, tokens: np.ndarray) -> tuple[bytes, list[dict]]:
        """Return the encoded stream and its checkpoints. Tokens are encoded in reverse so they decode in order."""
        freqs = self._frequency.take(tokens)
        cum_freqs = self._first_slot.take(tokens)
        if not freqs.all():
            raise ValueError("A token has no frequency.")
        states = np.full(min(LANES, len(tokens)), MIN_STATE, np.uint64)
        words, words_written, checkpoints = [np.empty(0, np.uint64)], 0, []
        for start in reversed(range(0, len(tokens), LANES)):
            step = slice(start, start + LANES)
            step_freqs = freqs[step]
            state = states[: len(step_freqs)]
            (renorm_lanes,) = (state >> _SPARE_BITS >= step_freqs).nonzero()
            renorm_states = state[renorm_lanes]
            words.append(renorm_states)
            words_written += len(renorm_lanes)
            state[renorm_lanes] = renorm_states >> _WORD_BITS
            state += state // step_freqs * (_SLOTS - step_freqs) + cum_freqs[step]
            if start % SEGMENT_TOKENS == 0:
                checkpoints.append(
                    (
                        words_written,
                        tokens[start : start + SEGMENT_TOKENS],
                        state.astype("<u8").tobytes(),
                    )
                )
        return np.concatenate(words[::-1]).astype("<u4").tobytes(), [
            {
                "first_word": words_written - offset_from_end,
                "n_tokens": len(segment),
                "crc32": crc32(segment),
                "states": state,
            }
            for offset_from_end, segment, state in reversed(checkpoints)
        ]

    def decode(self, stream: bytes, checkpoints: Sequence[Mapping]) -> np.ndarray:
        """Decode the segments that start at the given checkpoints and concatenate their tokens."""
        words = np.frombuffer(stream, "<u4", len(stream) // 4).astype(np.uint64)
        return np.concatenate(
            [
                np.empty(0, np.int32),
                *(self._segment(words, checkpoint) for checkpoint in checkpoints),
            ]
        )

    def _segment(self, words: np.ndarray, checkpoint: Mapping) -> np.ndarray:
        states = np.frombuffer(checkpoint["states"], "<u8")
        cursor = checkpoint["first_word"]
        tokens = np.empty(checkpoint["n_tokens"], np.int32)
        for start in range(0, len(tokens), LANES):
            states = states[: len(tokens) - start]
            slots = states & _SLOT_MASK
            tokens[start : start + LANES] = decoded = self._token_of_slot.take(
                slots.view(np.int64)
            )
            states = (
                self._frequency.take(decoded) * (states >> _PRECISION)
                + slots
                - self._first_slot.take(decoded)
            )
            (renorm_lanes,) = (states < _MIN_STATE).nonzero()
            if cursor + len(renorm_lanes) > len(words):
                raise CorruptBlockError("The stream ends too early.")
            states[renorm_lanes] = (
                states[renorm_lanes] << _WORD_BITS
                | words[cursor : cursor + len(renorm_lanes)]
            )
            cursor += len(renorm_lanes)
        if crc32(tokens) != checkpoint["crc32"]:
            raise CorruptBlockError("A segment does not match its checksum.")
        return tokens
