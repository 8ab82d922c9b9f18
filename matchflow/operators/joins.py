"""Joins between a large, possibly skewed DataFrame and a lookup table with one row per key.

Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise
splits skewed partitions of the large side across tasks. Splitting requires both sides to come
directly from a shuffle, which is not the case for a table that was just aggregated on the join key.
Null-safe equality partitions on different expressions than ``groupBy`` does, so both sides always
get the shuffle that skew join optimization needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``table`` onto ``rows``. Null keys never match."""
    return _null_safe_join(rows, table.dropna(subset=list(keys)), keys, how)


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for exploded rows, since Spark's size estimate assumes one output row per input row."""
    return rows.hint("merge")


def null_safe_semi_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``table``, using null-safe equality."""
    return _null_safe_join(rows, table.select(*keys), keys, "left_semi")


def without_keys_in(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``table``, using a null-safe anti join."""
    return _null_safe_join(rows, table.select(*keys), keys, "left_anti")


def flag_keys(
    rows: DataFrame, table: DataFrame, key: str, flag_column: str, present: bool = True
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true if the row's key is in ``table``. ``present=False`` inverts it."""
    joined = lookup(rows, table.select(key, F.lit(True).alias(flag_column)), [key])
    return joined.withColumn(flag_column, F.col(flag_column).isNotNull() == present)


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
