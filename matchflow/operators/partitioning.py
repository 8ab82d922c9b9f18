"""Repartition data before parsing or writing, avoiding unnecessary shuffles of large inputs."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.files import Location, input_files

SMALL_INPUT_BYTES_PER_CORE = 16 << 20
MAX_FILES_PER_TASK_OR_FOLDER = 4


def spread(df: DataFrame, *id_columns: str) -> DataFrame:
    """Repartition across all cores if the input is a few small files; otherwise return it unchanged.

    Text compresses so well that a single row group, which is always read by one task, can take
    seconds to parse. Large inputs already have enough splits and are never shuffled here.
    """
    return (
        df.repartition(_default_parallelism(df), *id_columns) if _is_small(df) else df
    )


def repartition_if_few_files(df: DataFrame, *id_columns: str) -> DataFrame:
    """Repartition like ``spread``, but by file count alone, because whole-file inputs are not splittable."""
    return (
        df.repartition(_default_parallelism(df), *id_columns)
        if len(input_files(df)) < _default_parallelism(df)
        else df
    )


def cluster_by(df: DataFrame, *columns: str) -> DataFrame:
    """Cluster rows so that a write partitioned by ``columns`` produces a small number of large files.

    Each task writes one file per partition directory that it has rows for. Logs usually arrive in date
    order and can then be written without a shuffle, which is checked by scanning only these columns.
    Unclustered rows are rebalanced, and adaptive query execution splits any partition too large for one task.
    """
    if _is_small(df):
        return df.repartition(_default_parallelism(df), *columns)
    task_dir_pairs = df.select(
        F.spark_partition_id().alias("task"), F.xxhash64(*columns).alias("folder")
    ).distinct()
    n_files, n_tasks, n_dirs = task_dir_pairs.agg(
        F.count("*"), *map(F.approx_count_distinct, task_dir_pairs.columns)
    ).first()
    return (
        df
        if n_files <= MAX_FILES_PER_TASK_OR_FOLDER * (n_tasks + n_dirs)
        else df.hint("rebalance", *columns)
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _is_small(df: DataFrame) -> bool:
    files = [] if df.isStreaming else input_files(df)
    if not 0 < len(files) < _default_parallelism(df):
        return False
    total_bytes = sum(Location(df.sparkSession, unquote(file)).size() for file in files)
    return total_bytes < _default_parallelism(df) * SMALL_INPUT_BYTES_PER_CORE
