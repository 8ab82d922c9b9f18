"""Near-duplicate detection using SimHash fingerprints, joined on the anchor points of a covering code.

The anchors are the codewords of the perfect Hamming code of length 31, whose covering radius is 1.
A fingerprint's nearest anchor is its home anchor. Any fingerprint within Hamming distance ``t`` of it
is then within ``1 + t`` bits of that anchor. Each fingerprint is therefore replicated to every anchor
within the covering radius plus the threshold. In each anchor's bucket, the fingerprints for which it
is the home anchor are compared with all others (Afrati et al., "Anchor-Points Algorithms for Hamming
and Edit Distances Using MapReduce", 2014).

A single code over all 64 bits would need thousands of replicas per fingerprint. Instead, the code is
applied to each half and the threshold is split between them: fingerprints 4 bits apart differ in at
most 2 bits of the first half or at most 1 of the second. There are no false negatives, and each
fingerprint has at most 172 replicas across 2 ** 27 anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.arrays import (
    Batches,
    as_bytes,
    replace_text_column,
    slice_text_batches,
)
from matchflow.llm.buckets import (
    SLICE_MEMBERS,
    partition_into_grid,
    iter_tiles,
    min_connected_ids,
)
from matchflow.llm.corpus import (
    IDENTITY,
    identity_columns,
    pack_documents,
    materialize_lookup_table,
    sanitized_text,
    exclude_documents,
)
from matchflow.operators.graph import connected_components
from matchflow.operators.joins import lookup, null_safe_semi_join
from matchflow.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
TILE_BATCH_SIZE = 256
FINGERPRINTS_PER_TASK = 500_000

CODE_BITS = 31
COVERING_RADIUS = 1
CHECK_BITS = 5
ANCHOR_BITS = CODE_BITS - CHECK_BITS
# The columns of the code's parity check matrix: check bits first, then message bits.
PARITY_COLUMNS = sorted(
    range(1, CODE_BITS + 1), key=lambda column: column.bit_count() > 1
)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute each document's SimHash and return ``doc_id, text_hash, fingerprint``.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is
    split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is
    treated as a single shingle, and a text without words has a fingerprint of zero.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            fingerprint_bytes = b"".join(
                _fingerprint(text, shingle_words) for text in as_bytes(batch["text"])
            )
            yield replace_text_column(
                batch, fingerprint=np.frombuffer(fingerprint_bytes, np.int64)
            )

    return docs.select(*identity_columns(), sanitized_text()).mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document: ``doc_id, text_hash, fingerprint, component_id, kept``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum id in the connected component, or null if all its ids are null.
    ``kept`` marks the document with that id. Duplicate rows get identical results. All texts without
    words belong to one group.
    """
    fingerprints_df = materialize(fingerprints(docs, shingle_words), "fingerprints")
    roots = connected_components(
        find_fingerprint_edges(fingerprints_df, max_distance)
    ).toDF("fingerprint", "root")
    components_df = lookup(
        fingerprints_df,
        materialize_lookup_table(roots, "fingerprint-roots"),
        ["fingerprint"],
    )
    components_df = components_df.withColumn("root", F.coalesce("root", "fingerprint"))

    first_doc = F.min(F.struct(F.isnull("doc_id"), *IDENTITY)).alias("first")
    canonical_df = (
        components_df.groupBy("root")
        .agg(first_doc, F.count("*").alias("size"))
        .filter("size > 1")
    )
    canonical_df = canonical_df.selectExpr(
        "root", "first.doc_id AS first_id", "first.text_hash AS first_hash"
    )
    return lookup(
        components_df, materialize_lookup_table(canonical_df, "group-leaders"), ["root"]
    ).selectExpr(
        *IDENTITY,
        "fingerprint",
        "coalesce(first_id, doc_id) AS component_id",
        "first_hash IS NULL OR (doc_id <=> first_id AND text_hash = first_hash) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    If that document appears more than once, only one copy is returned.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = materialize(
        groups.groupBy(*IDENTITY, "kept").count().filter("NOT kept OR count > 1"),
        "surplus",
    )
    unique_df = exclude_documents(docs, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.filter("kept")
    if repeated_canonical_keys.isEmpty():
        return unique_df
    copies_df = null_safe_semi_join(
        pack_documents(docs, *identity_columns()),
        materialize_lookup_table(repeated_canonical_keys, "repeated-rows"),
        IDENTITY,
    )
    deduplicated_df = copies_df.groupBy(*IDENTITY).agg(
        F.min_by("document", F.col("document").cast("string")).alias("document")
    )
    return unique_df.unionAll(deduplicated_df.select("document.*"))


def find_fingerprint_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_members: int = SLICE_MEMBERS,
) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within ``max_distance`` bits.

    Fingerprints are deduplicated, skewed anchor buckets are split into tiles, and each tile emits at
    most one edge per member. Only home anchors receive replicas, as the others have nothing to compare.
    """
    thresholds = [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]
    values_df = fingerprints_df.select("fingerprint")
    replicate = partial(
        _assign_to_anchors,
        thresholds=thresholds,
        inhabited=_broadcast_anchor_bitmap(values_df),
    )
    # Without repartitioning, a partition would hold millions of fingerprints, too many for one task to replicate.
    num_partitions = (
        values_df.count() // FINGERPRINTS_PER_TASK
        + fingerprints_df.sparkSession.sparkContext.defaultParallelism
    )
    distinct_df = values_df.distinct().repartition(num_partitions)
    assignments = distinct_df.mapInArrow(
        replicate, "bucket long, fingerprint long, at_home boolean"
    )
    tiles = partition_into_grid(assignments, "fingerprint", slice_members)
    return tiles.mapInArrow(
        partial(_find_edges, max_distance=max_distance), "fingerprint long, other long"
    )


def _syndromes(words: np.ndarray) -> np.ndarray:
    parity_masks = (
        sum((column >> row & 1) << bit for bit, column in enumerate(PARITY_COLUMNS))
        for row in range(CHECK_BITS)
    )
    return sum(
        (np.bitwise_count(words & mask) & 1) << row
        for row, mask in enumerate(parity_masks)
    )


def _flips_by_syndrome(radius: int) -> list[np.ndarray]:
    """Return, per syndrome, all XOR masks of at most ``radius`` set bits that yield a codeword, lowest weight first."""
    bit_combinations = (
        bits
        for weight in range(radius + 1)
        for bits in combinations(range(CODE_BITS), weight)
    )
    flip_masks = np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
    syndromes = _syndromes(flip_masks)
    return [flip_masks[syndromes == syndrome] for syndrome in range(1 << CHECK_BITS)]


def _iter_anchors(
    values: np.ndarray, half: int, flip_masks: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and their anchor ids for the given half: one row per fingerprint, home anchor first."""
    words = values >> 32 * half & (1 << CODE_BITS) - 1
    syndromes = _syndromes(words)
    for syndrome in np.unique(syndromes):
        has_syndrome = syndromes == syndrome
        yield values[has_syndrome], (
            words[has_syndrome, None] ^ flip_masks[syndrome]
        ) >> CHECK_BITS | half << ANCHOR_BITS


def _broadcast_anchor_bitmap(fingerprints_df: DataFrame) -> Broadcast:
    """Broadcast a bitmap with one bit per anchor, set for home anchors. It is 16 MB regardless of corpus size."""
    flip_masks = _flips_by_syndrome(COVERING_RADIUS)

    def find_home_anchors(batches: Batches) -> Batches:
        for batch in batches:
            for half in (0, 1):
                for _, anchors in _iter_anchors(
                    np.asarray(batch["fingerprint"]), half, flip_masks
                ):
                    yield pa.record_batch({"anchor": anchors[:, 0]})

    anchors_by_cell = fingerprints_df.mapInArrow(
        find_home_anchors, "anchor long"
    ).groupBy(F.expr("anchor >> 6 AS cell"))
    nonzero_cells = anchors_by_cell.agg(
        F.expr("bit_or(1L << int(anchor & 63)) AS bits")
    ).toArrow()
    bitmap = np.zeros(2 << ANCHOR_BITS >> 6, np.int64)
    bitmap[np.asarray(nonzero_cells["cell"])] = np.asarray(nonzero_cells["bits"])
    return fingerprints_df.sparkSession.sparkContext.broadcast(bitmap)


def _assign_to_anchors(
    batches: Batches, thresholds: list[int], inhabited: Broadcast
) -> Batches:
    flip_masks_by_half = [
        _flips_by_syndrome(COVERING_RADIUS + threshold) for threshold in thresholds
    ]
    for batch in batches:
        for half, flip_masks in enumerate(flip_masks_by_half):
            for values, anchors in _iter_anchors(
                np.asarray(batch["fingerprint"]), half, flip_masks
            ):
                rows, cols = np.nonzero(
                    inhabited.value[anchors >> 6] >> (anchors & 63) & 1
                )
                assignments = {
                    "bucket": anchors[rows, cols],
                    "fingerprint": values[rows],
                    "at_home": cols == 0,
                }
                yield pa.record_batch(assignments)


def _find_edges(batches: Batches, max_distance: int) -> Batches:
    tile_edges = (_tile_star_edges(tile, max_distance) for tile in iter_tiles(batches))
    for edge_batch in batched(tile_edges, TILE_BATCH_SIZE):
        yield pa.record_batch(
            list(np.hstack(edge_batch)), names=["fingerprint", "other"]
        )


def _tile_star_edges(tile: pa.RecordBatch, max_distance: int) -> np.ndarray:
    values = tile["fingerprint"].to_numpy()
    home_indices = np.flatnonzero(tile["at_home"])
    distances = np.bitwise_count((values[home_indices, None] ^ values).view(np.uint64))
    match_rows, dst = np.nonzero(distances <= max_distance)
    src = home_indices[match_rows]
    if np.array_equal(src, dst):
        return np.empty((2, 0), np.int64)
    roots = min_connected_ids(values, src, dst)
    return np.stack([values, roots])[:, values != roots]
