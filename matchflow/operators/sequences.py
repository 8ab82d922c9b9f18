"""Skew-resistant window calculations for keys with too many rows to sort in one task.

A regular window sends all rows of a key to one task. These operators split each key's rows into
bounded partitions and pass each partition only the state it needs from the preceding ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchflow.session import materialize

BLOCK_ROWS = 4096


def with_running_totals(
    df: DataFrame, key: str, order: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums per key, including the current row; ``totals`` maps output to input columns.

    Keys and input values must not be null, and ``order`` must be unique within a key. Range partitioning
    balances the partitions regardless of key skew; materializing them ensures that both passes use
    the same partition boundaries.
    """
    range_partitioned = df.repartitionByRange(key, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    materialized = materialize(range_partitioned, "slices")

    offset_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized.groupBy("_slice", key)
        .agg(*(F.sum(input_col).alias(name) for name, input_col in totals.items()))
        .select(
            "_slice",
            key,
            *(F.sum(name).over(offset_window).alias(name) for name in totals),
        )
        .dropna()
    )
    running_window = (
        Window.partitionBy("_slice", key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a partition's first key can appear in earlier partitions, so at most one row per partition is broadcast.
    return (
        materialized.join(F.broadcast(offsets), ["_slice", key], "left")
        .withColumns(
            {
                name: F.zeroifnull(name) + F.sum(input_col).over(running_window)
                for name, input_col in totals.items()
            }
        )
        .drop("_slice")
    )


def with_lookback_columns(
    df: DataFrame,
    key: str,
    position_col: str,
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the window columns from ``build_columns``, which may read at most ``lookback_rows`` preceding rows.

    ``position_col`` is the zero-based row index within each key. The window is partitioned into blocks
    of consecutive rows, each with a copy of the last ``lookback_rows`` rows of the previous block.
    """
    if lookback_rows > block_rows:
        raise ValueError("A block must be at least as long as the reach.")
    primary_block_id = F.expr(f"{position_col} DIV {block_rows}")
    block_ids = F.sequence(
        primary_block_id, F.expr(f"({position_col} + {lookback_rows}) DIV {block_rows}")
    )
    return (
        df.withColumn("_block", F.explode(block_ids))
        .withColumns(
            dict(build_columns(Window.partitionBy(key, "_block").orderBy(position_col)))
        )
        .filter(F.col("_block") == primary_block_id)
        .drop("_block")
    )
