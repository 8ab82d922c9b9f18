"""Per-worker cache of token ids for previously encoded text pieces."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchflow.llm.arrays import hash_longs, offsets

SLOTS_PER_PIECE = 4
TEXT_BYTES_PER_PIECE = 16
IDS_PER_PIECE = 6
BYTES_PER_PIECE = 4 * (SLOTS_PER_PIECE + IDS_PER_PIECE + 2) + TEXT_BYTES_PER_PIECE


class TokenCache:
    """Cache of at most ``max_bytes``, backed by flat arrays so that lookups allocate no Python object per piece.

    Lookups compare the stored text, so hash collisions cannot cause false hits. The cache is cleared when full.
    """

    def __init__(self, max_bytes: int):
        capacity = max_bytes // BYTES_PER_PIECE
        self._place_of_slot = np.full(SLOTS_PER_PIECE * capacity, -1, np.int32)
        self._text = np.empty(TEXT_BYTES_PER_PIECE * capacity, np.uint8)
        self._ids = np.empty(IDS_PER_PIECE * capacity, np.int32)
        self._text_bounds, self._id_bounds = np.zeros((2, capacity + 1), np.int32)
        # Capacity and current usage, each as [pieces, text bytes, token ids].
        self._room = np.array([capacity, len(self._text), len(self._ids)])
        self._used = np.zeros(3, np.int64)

    def get(self, pieces: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a boolean mask of cache hits and the token ids for those hits."""
        size = int(self._used[0])
        cached_texts = pa.StringArray.from_buffers(
            size, pa.py_buffer(self._text_bounds), pa.py_buffer(self._text)
        )
        entry_indices = self._place_of_slot[self._slots(pieces)]
        is_hit = np.asarray(
            pc.equal(
                cached_texts.take(pa.array(entry_indices, mask=entry_indices < 0)),
                pieces,
            ).fill_null(False)
        )
        return is_hit, pa.ListArray.from_arrays(
            self._id_bounds[: size + 1], self._ids
        ).take(entry_indices[is_hit])

    def put(self, pieces: pa.StringArray, token_ids: pa.ListArray) -> None:
        """Cache the pieces unless the batch alone exceeds capacity. A slot collision evicts the existing entry."""
        (text, byte_offsets), flat_ids = _bytes_and_bounds(pieces), np.asarray(
            token_ids.flatten()
        )
        required = np.array([len(pieces), len(text), len(flat_ids)])
        if np.any(required > self._room):
            return
        if np.any(self._used + required > self._room):
            self._place_of_slot[:], self._used[:] = -1, 0
        (start, start_byte, start_id), (end, end_byte, end_id) = (
            self._used,
            self._used + required,
        )
        self._text[start_byte:end_byte], self._ids[start_id:end_id] = text, flat_ids
        self._text_bounds[start : end + 1] = start_byte + byte_offsets
        self._id_bounds[start : end + 1] = start_id + offsets(
            np.asarray(token_ids.value_lengths())
        )
        self._place_of_slot[self._slots(pieces)] = np.arange(start, end)
        self._used += required

    def _slots(self, pieces: pa.StringArray) -> np.ndarray:
        """Hash each piece to a slot using a weighted sum of its bytes, with a pseudorandom weight per position."""
        text, byte_offsets = _bytes_and_bounds(pieces)
        lengths = np.diff(byte_offsets)
        weights = hash_longs(np.arange(lengths.max(initial=0)))
        prefix_sums = offsets(
            weights[np.arange(len(text)) - np.repeat(byte_offsets[:-1], lengths)] * text
        )
        return (np.diff(prefix_sums[byte_offsets]) >> 32) % len(self._place_of_slot)


def _bytes_and_bounds(pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    byte_offsets = np.frombuffer(
        pieces.buffers()[1], np.int32, len(pieces) + 1, 4 * pieces.offset
    )
    return (
        np.frombuffer(pieces.buffers()[2], np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ],
        byte_offsets - byte_offsets[0],
    )
