"""Base classes for streaming jobs that commit each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchflow.operators.dedup import last_per_key
from matchflow.schemas import BIGINT, schema
from matchflow.session import settings
from matchflow.sinks.table_store import Append, Replace, TableStore

Progress = Mapping[str, int]

# State is never evicted, so keep it on disk in RocksDB rather than on the heap, and checkpoint only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Writes a stream to a table store, with its checkpoint alongside the tables.

    The batch ID is committed together with the batch's rows. This makes writes idempotent: a batch
    that Spark redelivers after a crash is detected and not written again.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, store: TableStore):
        self.store = store

    def transform(self, stream: DataFrame, /) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def publish(self, batch: DataFrame, progress: Progress) -> None:
        """Commit one batch to the store, along with ``progress``."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval``, or if unset, process the available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.deliver)
        )
        with settings(self.store.spark, STATE_SETTINGS):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.store.root}/_checkpoint"
            )

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.progress.get("batch", -1):
            self.publish(batch, {"batch": batch_id})
        else:
            # Stateful operators must still run so that Spark can commit their state.
            batch.write.format("noop").mode("append").save()


class RunningAggregate(StreamingJob):
    """A streaming aggregation. Each batch appends its updated rows, and reads return the latest row per key."""

    output_mode = "update"
    keys: ClassVar[Sequence[str]]
    columns: ClassVar[StructType]

    def __init__(
        self, spark: SparkSession, root: str, batches_per_compaction: int = 64
    ):
        super().__init__(
            TableStore(spark, root, {"changes": schema(self.columns, batch=BIGINT)})
        )
        self._batches_per_compaction = batches_per_compaction

    def publish(self, batch: DataFrame, progress: Progress) -> None:
        self.store.commit(
            {"changes": Append(batch.withColumn("batch", F.lit(progress["batch"])))},
            progress,
        )
        if len(self.store.folders["changes"]) > self._batches_per_compaction:
            self.store.commit({"changes": Replace(self._newest())})

    def result(self) -> DataFrame:
        """Return the aggregate over all input processed so far."""
        return self._newest().select(*self.columns.names)

    def _newest(self) -> DataFrame:
        return last_per_key(self.store.read("changes"), self.keys, ["batch"])
