"""Spark session configuration, the shared working directory, and helpers for multi-step jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchflow.files import Location

T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Performance tuning only; these settings do not affect query results.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so partition sizes understate the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Let AQE coalesce the partitions of small cached tables so they produce fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# Duplicate keys are valid JSON; the last value is kept. Spark has no per-expression option for this,
# so it is set at session level, and only by jobs that parse response bodies.
JSON_DEFAULTS = {"spark.sql.variant.allowDuplicateKeys": "true"}

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Response bodies and statistics values can reach hundreds of KB, too large for the default 4,096-row batch.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording a column expression's call site costs several round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles more classes than the default codegen cache holds, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In local mode, inputs are small and on local disk: tasks do not need large memory pages, directory listing
# does not need a Spark job, and each checksum file or generic rename would spawn a subprocess.
SINGLE_MACHINE_OPTIONS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "matchflow",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. Under ``spark-submit``, leave ``master`` unset."""
    defaults = SESSION_OPTIONS | (
        SINGLE_MACHINE_OPTIONS if master and _is_local(master) else {}
    )
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | dict(options or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> None:
    """Apply default config values to the session without overriding any that are already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config within a ``with`` block and restore it on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_single_process(spark: SparkSession) -> bool:
    return _is_local(spark.sparkContext.master)


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory shared by all executors.

    It may be unset only in local mode, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchflow-"))
    return sc.getCheckpointDir()


def new_run_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/matchflow/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: Iterable[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, and gives downstream steps column
    pruning and accurate size statistics.
    """
    return _materialize_to_parquet(
        rows, new_run_path(rows.sparkSession, label), list(partition_by), compression
    )


@contextmanager
def scratch_table(
    rows: DataFrame, label: str, compression: str | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame to a temporary directory that is deleted when the ``with`` block exits."""
    path = new_run_path(rows.sparkSession, label)
    try:
        yield _materialize_to_parquet(rows, path, [], compression)
    finally:
        Location(rows.sparkSession, path).remove()


class RollingCheckpoint:
    """Checkpoint for iterative jobs that retains only the latest state in the shared directory."""

    def __init__(self, label: str):
        self._label = label
        self._latest: Location | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write a new checkpoint, then delete the previous one, whose DataFrame can no longer be read."""
        path = new_run_path(rows.sparkSession, self._label)
        checkpoint_df = _materialize_to_parquet(rows, path, [])
        if self._latest:
            self._latest.remove()
        self._latest = Location(rows.sparkSession, path)
        return checkpoint_df


def _materialize_to_parquet(
    rows: DataFrame, path: str, partition_by: list[str], compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by or None, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it can be eliminated."""
    select_list = ", ".join(
        f"cast(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
    )
    return spark.sql(f"SELECT {select_list} LIMIT 0")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently; wait for all, then return results or raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames for reuse within a ``with`` block and unpersist them on exit."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()
