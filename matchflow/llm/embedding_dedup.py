"""Near-duplicate embedding detection using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine checks.

Unit vectors with cosine similarity ``c`` are ``sqrt(2 - 2c)`` apart. Each hash is a Gaussian projection,
shifted and quantized into equal-width cells, and each hash table combines several hashes into a bucket
key. The target recall determines the number of tables. Candidate generation shuffles only ids and
bucket keys; a vector is then sent only to the buckets that it shares with another.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.arrays import Batches, hash_longs, lists_to_matrix, matrix_to_lists
from matchflow.llm.buckets import (
    SLICE_MEMBERS,
    partition_into_tiles,
    iter_tiles,
    min_connected_ids,
    filter_shared_buckets,
    tile_slice_indices,
)
from matchflow.llm.corpus import materialize_lookup_table
from matchflow.operators.graph import connected_components
from matchflow.operators.joins import lookup
from matchflow.session import materialize

MIN_COSINE = 0.98
# Cell width as a multiple of the maximum distance between linked vectors.
CELL_WIDTH = 5.0
# Probability that one hash maps two unrelated vectors to the same cell, at the default threshold.
RANDOM_COLLISION_PROBABILITY = 0.27
MIN_HASHES = 10
VECTOR_BATCH_SIZE = 2048
TILE_BATCH_SIZE = 256


def required_hash_tables(hashes_per_table: int, recall: float) -> int:
    """Return the number of tables needed to reach ``recall`` at the threshold. Closer pairs have higher recall."""
    boundary_loss = (
        math.sqrt(2 / math.pi) / CELL_WIDTH * (1 - math.exp(-(CELL_WIDTH**2) / 2))
    )
    collision_probability = math.erf(CELL_WIDTH / math.sqrt(2)) - boundary_loss
    return math.ceil(
        math.log1p(-recall) / math.log1p(-(collision_probability**hashes_per_table))
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.999,
    hashes_per_table: int | None = None,
    seed: int = 0,
    slice_members: int = SLICE_MEMBERS,
) -> DataFrame:
    """Cluster ``vec_id, embedding, label`` rows and return ``vec_id, n_links, component_id, kept`` for each.

    Vectors with the same label and dimension are linked if they share a bucket and their double-precision
    cosine similarity is at least ``min_cosine``. ``component_id`` is the minimum id in the connected
    component. A vector that is null, empty, zero, or has a null label or a null or non-finite element
    is never linked. Duplicate rows link to each other, and a row with a null id is never ``kept``.

    Exact duplicates are compared once and weighted by their count. By default, ``hashes_per_table`` scales
    with the input size to keep random collisions rare; recall is independent of the input size.
    """
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    # The digest identifies a label and vector, so joining results back to the rows shuffles no vectors.
    digest = F.when(
        is_valid, F.unhex(F.md5(F.to_json(F.struct("label", "embedding"))))
    ).alias("digest")
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        digest,
        F.xxhash64("label").alias("scope"),
        "embedding",
    )
    vectors = materialize(vectors, "vectors")
    distinct = vectors.dropna(subset=["digest"]).groupBy("digest")
    distinct = distinct.agg(
        F.min("vec_id").alias("least_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("scope", "embedding")),
    ).withColumn("node", F.monotonically_increasing_id())

    width = CELL_WIDTH * math.sqrt(max(2 - 2 * min_cosine, 1e-12))
    hashes_per_table = hashes_per_table or max(
        MIN_HASHES,
        math.ceil(-math.log(vectors.count() + 1, RANDOM_COLLISION_PROBABILITY)),
    )
    shape = (required_hash_tables(hashes_per_table, recall), hashes_per_table)
    hashed = distinct.mapInArrow(
        partial(_with_buckets, shape=shape, width=width, seed=seed),
        f"{distinct.schema.toDDL()}, buckets array<long>",
    )
    nodes = materialize(hashed, "hashed-vectors")
    links = materialize(_find_links(nodes, min_cosine, slice_members), "vector-links")

    return lookup(
        vectors.select("vec_id", "digest"),
        _summarize_linked_nodes(nodes, links),
        ["digest"],
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(component_id, vec_id), false) AS kept",
    )


def _find_links(nodes: DataFrame, min_cosine: float, slice_members: int) -> DataFrame:
    """Return the count of newly matched rows (``links``) and the local component ``root`` per tile and linked node."""
    members = nodes.select("node", F.posexplode("buckets").alias("table", "bucket"))
    by_node = filter_shared_buckets(members, slice_members).groupBy("node")
    memberships = by_node.agg(
        F.collect_list(F.struct("table", "bucket", "slices")).alias("places")
    )
    candidates = nodes.join(memberships, "node").select(
        "node", "copies", "embedding", "buckets", F.inline("places")
    )
    candidates = candidates.withColumn(
        "earlier", F.slice("buckets", 1, F.col("table"))
    ).drop("buckets", "table")

    def compare_tiles(batches: Batches) -> Batches:
        for chunk in batched(
            (_find_tile_links(tile, min_cosine) for tile in iter_tiles(batches)),
            TILE_BATCH_SIZE,
        ):
            yield pa.record_batch(
                list(np.hstack(chunk)), names=["node", "root", "links"]
            )

    return partition_into_tiles(candidates, "node").mapInArrow(
        compare_tiles, "node long, root long, links long"
    )


def _summarize_linked_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest, n_links, component_id`` for vectors that have a link or an exact duplicate."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select("node", "root"))
    linked = nodes.join(degrees.join(roots, "node", "left"), "node", "left").selectExpr(
        "digest",
        "least_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, node) AS root",
    )
    linked = materialize(linked.filter("n_links > 0"), "linked-vectors")
    min_ids = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return materialize_lookup_table(
        lookup(linked, min_ids, ["root"]).select("digest", "n_links", "component_id"),
        "vector-groups",
    )


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = lists_to_matrix(column).astype(np.float64)
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_buckets(
    batches: Batches, shape: tuple[int, int], width: float, seed: int
) -> Batches:
    for batch in batches:
        dims = np.asarray(pc.list_value_length(batch["embedding"]))
        for dim in np.unique(dims):
            rng = np.random.default_rng([seed, dim])
            projections = rng.standard_normal((dim, math.prod(shape))) / width
            shifts = rng.random(math.prod(shape))
            multipliers = rng.integers(1 << 63, size=shape)
            table_bits = shape[0].bit_length()
            for rows in pa.table(batch.filter(dims == dim)).to_batches(
                VECTOR_BATCH_SIZE
            ):
                cells = np.floor(
                    _unit_vectors(rows["embedding"]) @ projections + shifts
                ).astype(np.int64)
                keys = (cells.reshape(-1, *shape) * multipliers).sum(
                    axis=2
                ) + np.asarray(rows["scope"])[:, None]
                # Store the table index in the low bits so that buckets from different tables never collide.
                buckets = hash_longs(keys) << table_bits | np.arange(shape[0])
                yield rows.append_column("buckets", matrix_to_lists(buckets))


def _find_tile_links(tile: pa.RecordBatch, min_cosine: float) -> np.ndarray:
    vectors, (left, right) = _unit_vectors(tile["embedding"]), tile_slice_indices(tile)
    is_similar = vectors[left] @ vectors[right].T >= min_cosine
    src, dst = np.nonzero(np.triu(is_similar, 1) if left is right else is_similar)
    src, dst = left[src], right[dst]
    # Deduplicate pairs across tables: count each only in the first table where it shares a bucket.
    for buckets in lists_to_matrix(tile["earlier"]).T:
        if not len(src):
            break
        is_new_pair = buckets[src] != buckets[dst]
        src, dst = src[is_new_pair], dst[is_new_pair]
    if not len(src):
        return np.empty((3, 0), np.int64)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    return np.stack(
        [nodes, min_connected_ids(nodes, src, dst), degrees.astype(np.int64)]
    )[:, degrees > 0]
