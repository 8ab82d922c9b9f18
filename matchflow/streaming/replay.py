"""Replay recorded tables through a streaming job to rebuild its output tables or test restart recovery."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.files import Location, input_files
from matchflow.session import new_run_path, run_concurrently, settings
from matchflow.sources.tables import read_stream, read_table, table_path
from matchflow.streaming.job import StreamingJob

Job = TypeVar("Job", bound=StreamingJob)

BATCHES = 3
MAX_FILES_BEFORE_RESTART = 64
MIN_BYTES_PER_PARTITION = 256 << 10


class ReplaySource:
    """A file stream source that replays a table in several micro-batches.

    The table is read in place unless it has too few files, in which case a copy is range-partitioned by fetch time.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, table: str, unused: Sequence[str] = ()
    ):
        df = read_table(spark, data_dir, table).drop(*unused)
        self._spark = spark
        self._table = table
        self._path = table_path(data_dir, table)
        self.size = Location(spark, self._path).size()
        if len(input_files(df)) < BATCHES:
            self._path = new_run_path(spark, f"{table}-recording")
            num_files = BATCHES * _choose_partition_count(spark, self.size // BATCHES)
            # Including the row ID in the range key lets a large snapshot span several files.
            indexed_df = df.withColumn("_row", F.monotonically_increasing_id())
            indexed_df.repartitionByRange(num_files, "fetched_at", "_row").drop(
                "_row"
            ).write.parquet(self._path)
            df = spark.read.schema(df.schema).parquet(self._path)
        self._files = input_files(df)
        self._files_per_batch = math.ceil(len(self._files) / BATCHES)

    def beginning(self) -> DataFrame:
        """Return a stream of only the first files (at most one micro-batch), as if the rest had not arrived yet."""
        initial_files = self._files[
            : min(self._files_per_batch, MAX_FILES_BEFORE_RESTART)
        ]
        return self._stream(
            "{"
            + ",".join(unquote(file.rpartition("/")[2]) for file in initial_files)
            + "}"
        )

    def whole(self) -> DataFrame:
        return self._stream("*")

    def _stream(self, pattern: str) -> DataFrame:
        options = {
            "pathGlobFilter": pattern,
            "maxFilesPerTrigger": self._files_per_batch,
        }
        return read_stream(self._spark, self._path, self._table, **options)


def replay(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[SparkSession, str], Job],
    *tables: str,
    unused: Sequence[str] = (),
) -> Job:
    """Stream full tables through a new job, stopping after the first micro-batch and resuming from its checkpoint."""
    sources = run_concurrently(
        spark,
        [partial(ReplaySource, spark, data_dir, table, unused) for table in tables],
    )
    root = new_run_path(spark, "stream")
    num_partitions = _choose_partition_count(
        spark, sum(source.size for source in sources)
    )
    for get_stream in (ReplaySource.beginning, ReplaySource.whole):
        job = job_factory(spark, root)
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            query = job.start(*map(get_stream, sources))
        query.awaitTermination()
    return job


def _choose_partition_count(spark: SparkSession, input_bytes: int) -> int:
    """Return the shuffle partition count, reduced for small inputs as each partition commits a file or state store."""
    target_partitions = math.ceil(input_bytes / MIN_BYTES_PER_PARTITION)
    return max(
        1, min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
