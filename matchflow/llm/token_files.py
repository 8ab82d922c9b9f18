"""Compressed binary storage for token ids that supports parallel decoding.

An output directory holds three tables, all written by Spark to support task retries and any file system:

``frequencies``  the token frequency table shared by all blocks, computed over the whole corpus.
``blocks``       one file per shard of consecutive documents. Each row is an independent block of whole
                 documents: its rANS stream and checkpoints (see ``rans``), its document ids and
                 lengths, and a checksum of that document index.
``shards``       the start offset of each shard in the corpus. It is written last, so a directory
                 without it is incomplete and cannot be read.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchflow.llm import rans
from matchflow.llm.arrays import Batches, lists, offsets
from matchflow.llm.corpus import materialize_lookup_table, sanitized_text
from matchflow.llm.prefix_sums import with_exclusive_prefix_sums
from matchflow.session import scratch_table

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 24

BLOCKS_SCHEMA = (
    "shard int, offset long, first_doc_id long, last_doc_id long, doc_ids array<long>, lengths array<long>,"
    f" index_crc32 long, checkpoints array<{rans.CHECKPOINT}>, stream binary"
)
FREQUENCIES_SCHEMA = "token_id int, frequency long"
SHARDS_SCHEMA = "shard int, n_tokens long, shard_start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Callable[[Batches], Batches] | None = None,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write ``doc_id, token_ids`` to a new directory in ascending ``doc_id`` order.

    If ``tokenizer`` is given (see ``tokenizer_step``), token ids are computed from ``text`` instead, avoiding
    a round trip through the JVM. Null document ids sort last. Rows with the same ``doc_id`` are all written,
    ordered by the hash of their tokens, and null ``token_ids`` are treated as empty. Documents are never
    split: one longer than ``block_tokens`` gets its own block.
    """
    spark = docs.sparkSession
    tokenize_batches = tokenizer or iter
    content = (
        sanitized_text()
        if tokenizer
        else F.coalesce("token_ids", F.array()).alias("token_ids")
    )
    df = docs.select(F.col("doc_id").cast("long"), content)
    df = df.mapInArrow(
        lambda batches: _pack_token_ids(tokenize_batches(batches)),
        "doc_id long, width byte, tokens binary",
    )
    # The unique row id lets range partitioning split even identical rows across shards.
    df = df.withColumns(
        {"tie": F.xxhash64("tokens"), "serial": F.monotonically_increasing_id()}
    )
    with scratch_table(df, "token-ids", compression="zstd") as documents:
        partial_counts = documents.select("width", "tokens").mapInArrow(
            _count_tokens, FREQUENCIES_SCHEMA
        )
        counts = _collect_frequencies(
            partial_counts.groupBy("token_id").agg(
                F.sum("frequency").alias("frequency")
            )
        )
        frequencies = rans.quantize(counts)
        spark.createDataFrame(pa.table(_to_frequency_batch(frequencies))).coalesce(
            1
        ).write.parquet(f"{path}/frequencies")

        sort_keys = [F.asc_nulls_last("doc_id"), "tie", "serial"]
        shards = documents.repartitionByRange(
            max(1, math.ceil(counts.sum() / shard_tokens)), *sort_keys
        )
        schema = StructType.fromDDL(BLOCKS_SCHEMA)
        encode = partial(
            _encode_blocks,
            frequencies=spark.sparkContext.broadcast(frequencies),
            block_tokens=block_tokens,
            schema=to_arrow_schema(schema),
        )
        blocks = shards.sortWithinPartitions(*sort_keys).mapInArrow(encode, schema)
        blocks.write.option("parquet.enable.dictionary", False).parquet(
            f"{path}/blocks", compression="none"
        )

    sizes = (
        spark.read.schema(BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .select("shard", F.explode("lengths").alias("length"))
    )
    sizes = sizes.groupBy("shard").agg(F.sum("length").alias("n_tokens"))
    with_exclusive_prefix_sums(
        sizes, ["shard"], {"shard_start": F.col("n_tokens")}
    ).write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read token files as ``doc_id, start, n_tokens, ids_crc32, token_ids``.

    ``start`` is the document's token offset in the corpus. If ``doc_ids`` gives an inclusive range, only
    the segments containing those documents are decoded. Any checksum mismatch fails the job.
    """
    frequencies = _collect_frequencies(
        spark.read.schema(FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies")
    )
    shards = materialize_lookup_table(
        spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards").drop("n_tokens"),
        "shard-starts",
    )
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    if doc_ids:
        blocks = blocks.filter(
            (F.col("last_doc_id") >= doc_ids[0]) & (F.col("first_doc_id") <= doc_ids[1])
        )
    return blocks.join(shards, "shard").mapInArrow(
        partial(
            _decode_blocks,
            frequencies=spark.sparkContext.broadcast(frequencies),
            doc_ids=doc_ids,
        ),
        "doc_id long, start long, n_tokens long, ids_crc32 long, token_ids array<int>",
    )


def _collect_frequencies(frequencies: DataFrame) -> np.ndarray:
    """Collect a frequency table (at most one row per vocabulary token) into an array indexed by token id."""
    table = frequencies.toArrow()
    counts = np.zeros(np.max(table["token_id"].to_numpy(), initial=0) + 1, np.int64)
    counts[table["token_id"].to_numpy()] = table["frequency"].to_numpy()
    return counts


def _to_frequency_batch(counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "token_id": np.flatnonzero(counts).astype(np.int32),
            "frequency": counts[counts > 0],
        }
    )


def _pack_token_ids(batches: Batches) -> Batches:
    """Pack token ids as binary, using two bytes per id where they fit to halve storage and shuffle size."""
    for batch in batches:
        ids = batch["token_ids"].flatten().to_numpy()
        if ids.min(initial=0) < 0 or ids.max(initial=0) >> rans.PRECISION_BITS:
            raise ValueError(
                f"Token ids must lie between 0 and {(1 << rans.PRECISION_BITS) - 1}."
            )
        width = 4 if ids.max(initial=0) >> 16 else 2
        byte_offsets = pa.array(
            width * offsets(np.asarray(pc.list_value_length(batch["token_ids"]))),
            pa.int32(),
        )
        buffers = [
            None,
            byte_offsets.buffers()[1],
            pa.py_buffer(ids.astype(f"<u{width}")),
        ]
        tokens = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        widths = np.full(len(batch), width, np.int8)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "width": widths, "tokens": tokens}
        )


def _unpack_token_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for width, tokens in zip(batch["width"].to_pylist(), batch["tokens"]):
        yield np.frombuffer(tokens.as_py(), f"<u{width}")


def _count_tokens(batches: Batches) -> Batches:
    counts = np.zeros(1 << rans.PRECISION_BITS, np.int64)
    for batch in batches:
        for tokens in _unpack_token_ids(batch):
            np.add.at(counts, tokens, 1)
    yield _to_frequency_batch(counts)


def _group_into_blocks(
    batches: Batches, block_tokens: int
) -> Iterator[tuple[list, list[np.ndarray]]]:
    doc_ids, documents, block_size = [], [], 0
    for batch in batches:
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), _unpack_token_ids(batch)
        ):
            if documents and block_size + len(tokens) > block_tokens:
                yield doc_ids, documents
                doc_ids, documents, block_size = [], [], 0
            doc_ids.append(doc_id)
            documents.append(tokens)
            block_size += max(len(tokens), 1)
    if documents:
        yield doc_ids, documents


def _index_crc32(offset: int, doc_ids: list[int | None], lengths: list[int]) -> int:
    return zlib.crc32(
        np.array([offset, *(doc_id or 0 for doc_id in doc_ids), *lengths], "<i8")
    )


def _encode_blocks(
    batches: Batches, frequencies: Broadcast, block_tokens: int, schema: pa.Schema
) -> Batches:
    coder = rans.RansCoder(frequencies.value)
    offset = 0
    for doc_ids, documents in _group_into_blocks(batches, block_tokens):
        stream, checkpoints = coder.encode(np.concatenate(documents))
        lengths = [len(tokens) for tokens in documents]
        block = {
            "shard": TaskContext.get().partitionId(),
            "offset": offset,
            "first_doc_id": doc_ids[0],
            "last_doc_id": max(
                (doc_id for doc_id in doc_ids if doc_id is not None), default=None
            ),
            "doc_ids": doc_ids,
            "lengths": lengths,
            "index_crc32": _index_crc32(offset, doc_ids, lengths),
            "checkpoints": checkpoints,
            "stream": stream,
        }
        yield pa.RecordBatch.from_pylist([block], schema)
        offset += sum(lengths)


def _decode_blocks(
    batches: Batches, frequencies: Broadcast, doc_ids: tuple[int, int] | None
) -> Batches:
    coder = rans.RansCoder(frequencies.value)
    for block in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        block_doc_ids, lengths = block["doc_ids"], block["lengths"]
        if (
            _index_crc32(block["offset"], block_doc_ids, lengths)
            != block["index_crc32"]
        ):
            raise rans.CorruptBlockError(
                "A block's list of documents does not match its checksum."
            )
        start, end = 0, len(block_doc_ids)
        if doc_ids:
            non_null_ids = [doc_id for doc_id in block_doc_ids if doc_id is not None]
            start = np.searchsorted(non_null_ids, doc_ids[0])
            end = np.searchsorted(non_null_ids, doc_ids[1], "right")
        if start >= end:
            continue
        doc_offsets = offsets(lengths)[start : end + 1]
        start_segment = doc_offsets[0] // rans.SEGMENT_TOKENS
        end_segment = math.ceil(doc_offsets[-1] / rans.SEGMENT_TOKENS)
        tokens = coder.decode(
            block["stream"], block["checkpoints"][start_segment:end_segment]
        )
        relative_offsets = doc_offsets - start_segment * rans.SEGMENT_TOKENS
        documents = {
            "doc_id": pa.array(block_doc_ids[start:end], pa.int64()),
            "start": block["shard_start"] + block["offset"] + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids_crc32": [
                rans.crc32(document)
                for document in np.split(tokens, relative_offsets)[1:-1]
            ],
            "token_ids": lists(
                tokens[relative_offsets[0] : relative_offsets[-1]], np.diff(doc_offsets)
            ),
        }
        yield pa.record_batch(documents)
