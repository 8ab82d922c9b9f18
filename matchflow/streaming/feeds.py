"""Streaming jobs that land API responses and monitor feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.plans.feeds.landing import LandingZone
from matchflow.schemas import BIGINT, BOOLEAN, TEXT, TIMESTAMP, schema
from matchflow.sources.envelopes import with_rejection_reason
from matchflow.streaming.job import Progress, RunningAggregate, StreamingJob
from matchflow.streaming.replay import replay

HEALTH_WINDOW = "24 hours"
HEALTH_SLIDE = "6 hours"
MIN_FAILURES_FOR_OUTAGE = 2


class FeedLanding(StreamingJob):
    """Writes a stream of responses to a ``LandingZone``."""

    store: LandingZone

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(LandingZone(spark, root))

    def publish(self, batch: DataFrame, progress: Progress) -> None:
        self.store.land(batch, progress)

    def result(self) -> DataFrame:
        """Summarise the three landing tables by endpoint and request date."""
        keys = ["endpoint", "request_date"]
        grouped = {
            name: df.groupBy(*keys) for name, df in self.store.read_all().items()
        }
        calls = grouped["calls"].agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("outcome") == "empty").alias("without_records"),
        )
        rejects = grouped["rejects"].agg(F.count("*").alias("rejected"))
        records = grouped["records"].agg(
            F.count("*").alias("records"), F.max("fetched_at").alias("last_landed_at")
        )
        return (
            calls.join(rejects, keys, "left")
            .join(records, keys, "left")
            .fillna(0)
            .select(
                *keys,
                "responses",
                "rejected",
                "without_records",
                "records",
                "last_landed_at",
            )
        )


class FeedHealth(RunningAggregate):
    """Counts failures per endpoint over sliding windows.

    A window is an outage if most calls failed and there were at least ``MIN_FAILURES_FOR_OUTAGE`` failures.
    """

    keys = ("endpoint", "window_start")
    columns = schema(
        endpoint=TEXT,
        window_start=TIMESTAMP,
        calls=BIGINT,
        failures=BIGINT,
        timeouts=BIGINT,
        outage=BOOLEAN,
    )

    def transform(self, responses: DataFrame) -> DataFrame:
        failure_count = F.count("reason")
        windows = with_rejection_reason(responses).groupBy(
            "endpoint", F.window("fetched_at", HEALTH_WINDOW, HEALTH_SLIDE)
        )
        return windows.agg(
            F.count("*").alias("calls"),
            failure_count.alias("failures"),
            F.count_if(F.col("http_status").isNull()).alias("timeouts"),
            (
                (failure_count >= MIN_FAILURES_FOR_OUTAGE)
                & (2 * failure_count > F.count("*"))
            ).alias("outage"),
        ).withColumn("window_start", F.col("window.start"))


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded responses into the landing zone and return row counts.

    Every response is landed or rejected exactly once, even across a restart. Returns one row per
    endpoint and request date.
    """
    return replay(spark, data_dir, FeedLanding, "api_responses").result()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded responses and return failure counts per window.

    Windows span 24 hours and slide every six, so an outage is detected well before the daily load fails.
    """
    return replay(spark, data_dir, FeedHealth, "api_responses").result()
