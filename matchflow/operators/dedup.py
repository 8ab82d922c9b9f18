"""Deduplication and top-N selection per key.

Every input partition is reduced before the shuffle, so a hot key sends only a few rows per
partition to the task that makes the final selection. Null is treated as a regular key value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def reverse(integer_column: str) -> Column:
    """Invert an integer column's sort order, for orderings that mix ascending and descending keys."""
    return F.bitwise_not(integer_column)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, *totals: Column
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls first), along with any aggregates in ``totals``."""
    return _one_per_key(rows, keys, order, totals, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, *totals: Column
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls first), along with any aggregates in ``totals``."""
    return _one_per_key(rows, keys, order, totals, F.max_by)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``.

    Spark plans a filter on ``row_number`` as a window group limit that runs before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def drop_duplicates_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no partial aggregation before its shuffle and would send all duplicates to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    totals: Sequence[Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    aggregated = rows.groupBy(*keys).agg(
        agg_func(F.expr(f"struct({value_columns})"), F.struct(*order)).alias("_row"),
        *totals,
    )
    return aggregated.select(*keys, "_row.*", *aggregated.columns[len(keys) + 1 :])
