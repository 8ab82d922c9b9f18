"""Distributed prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.llm.corpus import materialize_lookup_table
from matchflow.session import materialize


def with_exclusive_prefix_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    value_cols: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group exclusive prefix sum column for each entry in ``value_cols``. ``order`` must have no ties.

    Rows are range-partitioned by ``within`` and ``order``, which spreads a large group over many partitions,
    and materialized with their partition ID so that retried tasks see the same ranges. A row's prefix sum
    is the total of the preceding partitions plus that of the preceding rows in its own partition. The only
    window over an entire group has one row per partition. Null keys form their own group.
    """
    partitioned = df.repartitionByRange(*within, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "sorted-ranges")
    join_key = F.struct("_range", *within).alias("_place")

    preceding_partitions = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy("_range", *within).agg(
        *(F.sum(col).alias(name) for name, col in value_cols.items())
    )
    offsets = totals.select(
        "_range",
        *within,
        *(
            F.sum(name).over(preceding_partitions).alias(f"_base_{name}")
            for name in value_cols
        ),
    )
    offsets = materialize_lookup_table(offsets, "range-totals").select(
        join_key, *(f"_base_{name}" for name in value_cols)
    )

    preceding_rows = (
        Window.partitionBy("_place")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = (
        (
            F.zeroifnull(f"_base_{name}")
            + F.zeroifnull(F.sum(col).over(preceding_rows))
        ).alias(name)
        for name, col in value_cols.items()
    )
    return (
        partitioned.select(*df.columns, join_key)
        .join(offsets, "_place")
        .select(*df.columns, *prefix_sums)
    )
