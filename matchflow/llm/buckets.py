"""Pairwise comparison within buckets of any size, using bounded tasks and without materializing pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.arrays import run_bounds
from matchflow.llm.corpus import materialize_lookup_table

SLICE_MEMBERS = 512
GRID_ASPECT = 4
TILE = ["bucket", "tile_row", "tile_column"]


def filter_shared_buckets(
    members: DataFrame, slice_members: int = SLICE_MEMBERS
) -> DataFrame:
    """Keep rows whose ``bucket`` has multiple members, and add the number of ``slices`` to split it into."""
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    slice_counts = bucket_sizes.select(
        "bucket", F.ceil(F.col("count") / slice_members).cast("int").alias("slices")
    )
    return members.join(
        materialize_lookup_table(slice_counts, "bucket-sizes"), "bucket"
    )


def partition_into_tiles(members: DataFrame, id_column: str) -> DataFrame:
    """Repartition the output of ``filter_shared_buckets`` into tiles for ``iter_tiles`` to read.

    A tile holds two slices of one bucket, or one slice that is compared with itself. Each pair in a bucket
    is compared in exactly one tile, and the tiles of a large bucket are distributed across tasks.
    """
    sliced = members.withColumn(
        "slice", F.pmod(F.xxhash64(id_column), F.col("slices")).cast("int")
    )
    paired = sliced.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    tiles = paired.withColumns(
        {
            "tile_row": F.least("slice", "other"),
            "tile_column": F.greatest("slice", "other"),
        }
    )
    return _repartition_by_tile(tiles.drop("slices", "other"))


def partition_into_grid(
    members: DataFrame, id_column: str, slice_members: int = SLICE_MEMBERS
) -> DataFrame:
    """Like ``partition_into_tiles``, but only members flagged ``at_home`` are compared with all others.

    A tile holds a slice of the flagged members and a larger slice of all members; only the former keep
    ``at_home`` set in that tile. As long as the flagged members fit in one slice, unflagged members are
    not replicated, however many there are. Singleton buckets are dropped.
    """
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.count_if("at_home").alias("residents")
    )
    grid_shapes = sizes.filter("members > 1").selectExpr(
        "bucket",
        f"int(ceil(greatest(residents, 1) / {slice_members})) AS height",
        f"int(ceil(members / {GRID_ASPECT * slice_members})) AS width",
    )
    assigned = members.join(
        materialize_lookup_table(grid_shapes, "bucket-sizes"), "bucket"
    ).selectExpr(
        "*",
        f"int(pmod(xxhash64({id_column}), height)) AS own_row",
        f"pmod(hash({id_column}), width) AS own_column",
    )
    tiles = assigned.withColumn("tile_row", F.expr("explode(sequence(0, height - 1))"))
    tiles = tiles.withColumn("at_home", F.expr("at_home AND tile_row = own_row"))
    tiles = tiles.withColumn(
        "tile_column",
        F.expr("explode(if(at_home, sequence(0, width - 1), array(own_column)))"),
    )
    return _repartition_by_tile(tiles.drop("height", "width", "own_row", "own_column"))


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*TILE).sortWithinPartitions(*TILE)


def iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile, even if the tile spans input batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = run_bounds(*(np.asarray(rows[name]) for name in TILE))
        for start, end in pairwise(bounds[:-1]):
            yield rows.slice(start, end - start)
        pending = rows.slice(bounds[-2]) if len(rows) else None
    if pending is not None:
        yield pending


def tile_slice_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the two slices in a tile from ``partition_into_tiles``.

    For a single-slice tile, both results are the same object.
    """
    slices = tile["slice"].to_numpy()
    low = tile["tile_row"][0].as_py()
    high = tile["tile_column"][0].as_py()
    left = np.flatnonzero(slices == low)
    return left, left if low == high else np.flatnonzero(slices == high)


def min_connected_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's connected component, given edges between row indices ``src`` and ``dst``.

    The resulting star graphs preserve connectivity with at most one edge per row.
    """
    order = np.argsort(ids)
    rank = np.argsort(order)
    root = np.arange(len(ids))
    src = rank[src]
    dst = rank[dst]
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return ids[order[root[rank]]]
