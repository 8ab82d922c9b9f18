"""Byte-level BPE that encodes each distinct word once across the whole corpus.

1. Texts are split into words (pre-tokens). Consecutive documents form a block, which dictionary-encodes
   its words; each document becomes an ordered list of dictionary indices (slots).
2. The words are exploded with their block and slot, and shuffled. Even a word as common as ``the``
   has only one row per block, which avoids key skew.
3. Each distinct word is encoded, and its token ids are joined back to its slots.
4. The token ids are grouped by block, and the documents are reassembled by position. The documents
   are stored in a table bucketed by block, so they are never shuffled.

Decoding flattens the token ids, looks up each token's bytes and concatenates them.
"""

from __future__ import annotations

import base64
import heapq
import uuid
from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.arrays import (
    Batches,
    as_bytes,
    replace_text_column,
    lists,
    offsets,
    run_bounds,
    slice_text_batches,
)
from matchflow.llm.corpus import sanitized_text
from matchflow.llm.pretokens import SPLIT_PATTERN, build_splitter
from matchflow.operators.joins import hint_shuffle_join
from matchflow.session import materialize, new_run_path, scratch_table, settings

BLOCK_BYTES = 32 << 20
CHUNK_ITEMS = 1 << 19
JOIN_PARTS = 3
MAX_TOKENS = 1 << 20

_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by applying BPE merges in rank order, leftmost first. A heap keeps long words fast."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    token_end = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_end[start] != middle or token_end[middle] != end:
            continue
        token_end[start], token_end[middle], prev_start[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_start[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], start, end))
        if end < size and (rank := ranks.get(word[start : token_end[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, token_end[end]))
    return [
        ranks[word[start : token_end[start]]]
        for start in range(size)
        if token_end[start]
    ]


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    and_decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize ``docs`` and return ``doc_id, token_ids`` for every input row, including duplicates.

    Special tokens are treated as ordinary text. An empty or null text produces no token ids.
    ``and_decode`` adds the same column as ``decode`` without starting a second Python worker.
    """
    spark = docs.sparkSession
    token_table = token_bytes(ranks)
    pretokenized = docs.select(
        F.col("doc_id").cast("long"), sanitized_text()
    ).mapInArrow(
        partial(
            _pretokenize_batches,
            into_words=spark.sparkContext.broadcast(build_splitter(pattern)),
            block_bytes=block_bytes,
        ),
        "doc_id long, block long, slots array<int>, first_new_slot int, new_words array<string>",
    )
    blocks = _write_bucketed(pretokenized, "block")
    words = blocks.select(
        "block", "first_new_slot", F.posexplode("new_words").alias("position", "word")
    )
    id_type = np.dtype("<u4" if max(ranks.values()) >> 16 else "<u2")
    slot_ids = _encode_words(
        words.selectExpr("block", "first_new_slot + position AS slot", "word"),
        ranks,
        id_type,
    )

    broadcast_tokens = spark.sparkContext.broadcast(token_table) if and_decode else None

    def reassemble_block(documents: pa.Table, encoded_words: pa.Table) -> pa.Table:
        encoded = _reassemble(documents, encoded_words, id_type)
        if and_decode:
            return encoded.append_column(
                "decoded",
                _decode_token_ids(encoded["token_ids"], broadcast_tokens.value),
            )
        return encoded

    by_block = (
        blocks.select("block", "doc_id", "slots")
        .toDF("home", "doc_id", "slots")
        .groupBy("home")
    )
    schema = "doc_id long, token_ids array<int>" + ", decoded binary" * and_decode
    return by_block.cogroup(slot_ids.groupBy("block")).applyInArrow(
        reassemble_block, schema
    )


def token_bytes(ranks: Mapping[bytes, int]) -> pa.Table:
    """Validate the vocabulary and return it as a ``token_id, bytes`` lookup table."""
    if len(ranks) > MAX_TOKENS or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            f"A byte-level vocabulary has all 256 bytes and at most {MAX_TOKENS} tokens."
        )
    return pa.table(
        {"token_id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The token table has at most ``MAX_TOKENS`` rows, so it is broadcast and joined in each task, one batch
    of tokens at a time. An empty list decodes to empty bytes; a null list, or one with a null or unknown
    id, decodes to null.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(token_bytes(ranks))

    @F.arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode_token_ids(
            pa.chunked_array([token_ids]), broadcast_tokens.value
        ).combine_chunks()

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def _decode_token_ids(
    token_ids: pa.ChunkedArray, token_table: pa.Table
) -> pa.ChunkedArray:
    vocab_ids, vocab_bytes = (column.combine_chunks() for column in token_table.columns)
    sizes = np.asarray(pc.list_value_length(token_ids).fill_null(0))
    decoded_chunks = []
    for chunk in _chunk_slices(sizes):
        indices = pc.index_in(
            pc.list_flatten(token_ids[chunk].combine_chunks()), vocab_ids
        )
        decoded = pc.binary_join(lists(vocab_bytes.take(indices), sizes[chunk]), b"")
        decoded_chunks.append(
            pc.if_else(np.asarray(token_ids[chunk].is_valid()), decoded, None)
        )
    return pa.chunked_array(decoded_chunks, pa.binary())


def _pretokenize_batches(
    batches: Batches, into_words: Broadcast, block_bytes: int
) -> Batches:
    """Dictionary-encode texts as word slots. The first row of each batch also lists the words new to the block."""
    remaining_bytes = 0
    for batch in slice_text_batches(batches, min(block_bytes, 1 << 20)):
        if remaining_bytes <= 0:
            # Block ids are only read from the written table, so a retried task can safely generate different ones.
            block_id = uuid.uuid4().int >> 65
            word_to_slot = defaultdict(count().__next__)
            remaining_bytes = block_bytes
        remaining_bytes -= batch.nbytes
        words = into_words.value(batch["text"])
        first_new_slot = len(word_to_slot)
        encoded = words.values.dictionary_encode()
        slots = np.fromiter(
            map(
                word_to_slot.__getitem__,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.int32,
        )
        new_words = encoded.dictionary.filter(slots >= first_new_slot)
        yield replace_text_column(
            batch,
            block=np.full(len(batch), block_id),
            slots=pa.ListArray.from_arrays(
                words.offsets, slots[np.asarray(encoded.indices)]
            ),
            first_new_slot=np.full(len(batch), first_new_slot, np.int32),
            new_words=lists(new_words, np.pad([len(new_words)], (0, len(batch) - 1))),
        )


def _write_bucketed(df: DataFrame, column: str) -> DataFrame:
    """Write ``df`` to shared storage, bucketed by ``column`` so that grouping by it needs no shuffle."""
    spark = df.sparkSession
    table_name = f"matchflow_blocks_{uuid.uuid4().hex}"
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = df.write.format("parquet").bucketBy(
        min(int(spark.conf.get(key)) for key in limit_keys), column
    )
    writer.saveAsTable(
        table_name, path=new_run_path(spark, "word-positions"), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame has already resolved the bucket spec, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def _encode_words(
    words: DataFrame, ranks: Mapping[bytes, int], id_type: np.dtype
) -> DataFrame:
    """Replace each ``word`` with its packed ``ids``, encoding every distinct word once.

    The join is the largest shuffle, so it runs in parts. Each step is materialized so that its
    shuffle files can be cleaned up before the next one starts.
    """
    spark = words.sparkSession
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            token_ids = (
                merge_word(word, broadcast_ranks.value)
                for word in as_bytes(batch["word"])
            )
            packed = [np.array(ids, id_type).tobytes() for ids in token_ids]
            yield batch.append_column("ids", pa.array(packed, pa.binary()))

    vocabulary = (
        words.select("word")
        .distinct()
        .mapInArrow(encode_batches, "word string, ids binary")
    )
    with settings(spark, _SHUFFLE_CLEANUP), scratch_table(
        vocabulary, "encoded-words", "zstd"
    ) as encoded:
        filters = (F.crc32("word") % JOIN_PARTS == part for part in range(JOIN_PARTS))
        joins = (
            hint_shuffle_join(words.filter(cond))
            .join(encoded.filter(cond), "word")
            .drop("word")
            for cond in filters
        )
        return reduce(
            DataFrame.unionAll,
            (materialize(joined, "slot-ids", compression="zstd") for joined in joins),
        )


def _chunk_slices(sizes: np.ndarray) -> list[slice]:
    """Return row slices of roughly ``CHUNK_ITEMS`` list elements each, without splitting any list."""
    return [
        slice(*bounds)
        for bounds in pairwise(run_bounds(offsets(sizes)[:-1] // CHUNK_ITEMS))
    ]


def _reassemble(documents: pa.Table, words: pa.Table, id_type: np.dtype) -> pa.Table:
    packed = words["ids"].combine_chunks().take(pc.sort_indices(words["slot"]))
    lengths = np.asarray(pc.binary_length(packed)) // id_type.itemsize
    ids_by_slot = lists(
        np.frombuffer(packed.buffers()[2] or b"", id_type, lengths.sum()).astype(
            np.int32
        ),
        lengths,
    )
    sizes = np.asarray(pc.list_value_length(documents["slots"]))
    token_chunks = []
    for chunk in _chunk_slices(sizes):
        ids = ids_by_slot.take(np.asarray(pc.list_flatten(documents["slots"][chunk])))
        token_chunks.append(
            pa.ListArray.from_arrays(
                ids.offsets.take(offsets(sizes[chunk])), ids.values
            )
        )
    return pa.table(
        {"doc_id": documents["doc_id"], "token_ids": pa.chunked_array(token_chunks)}
    )
