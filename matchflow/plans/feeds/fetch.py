"""Fetch API responses and persist them to the response log."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.text import without_access_key
from matchflow.operators.dedup import last_per_key
from matchflow.operators.joins import lookup, without_keys_in
from matchflow.schemas import (
    FIXTURES_ENDPOINT,
    ODDS_ENDPOINT,
    PLAYERS_ENDPOINT,
    REQUESTS_SCHEMA,
    RESPONSES_SCHEMA,
    TEXT,
    schema,
)
from matchflow.session import cached, new_run_path
from matchflow.sinks.table_store import Append, TableStore
from matchflow.sources.api import FeedResponse, FeedClient, recorded_answer
from matchflow.sources.days import DayRange
from matchflow.sources.tables import read_table

DAILY_ENDPOINTS = [FIXTURES_ENDPOINT, ODDS_ENDPOINT]
CALLS_PER_TASK = 10_000


@dataclass(frozen=True)
class ReplayClient:
    """Offline feed client that replays the latest recorded response for each request, including failures."""

    responses: DataFrame

    def requests(self) -> DataFrame:
        """Return the distinct requests that have a recorded response."""
        return self.responses.select(*REQUESTS_SCHEMA.names).distinct()

    def attached_to(self, requests: DataFrame) -> DataFrame:
        """Left join each request to its latest ``recording``.

        Recordings are deduplicated first so that only the selected response bodies are transferred.
        """
        order_cols = ["fetched_at", "response_id"]
        latest = last_per_key(
            self.responses.select(*REQUESTS_SCHEMA.names, *order_cols),
            REQUESTS_SCHEMA.names,
            order_cols,
        )
        join_conditions = [
            F.expr(f"{name} <=> recorded.{name}") for name in REQUESTS_SCHEMA.names
        ]
        joined = requests.join(
            latest.select(
                F.struct(*REQUESTS_SCHEMA.names).alias("recorded"), "response_id"
            ),
            join_conditions,
            "left",
        )
        recording = F.struct(*order_cols, *FeedResponse._fields).alias("recording")
        with_recordings = lookup(
            joined, self.responses.select("response_id", recording), ["response_id"]
        )
        return with_recordings.drop("recorded", "response_id")


Feed = FeedClient | ReplayClient


class ResponseLog(TableStore):
    """Log of all API responses, successful or failed, with their query strings."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, {"responses": schema(RESPONSES_SCHEMA, query_text=TEXT)}
        )

    def responses(self) -> DataFrame:
        return self.read("responses")

    def fetch(
        self, requests: DataFrame, feed: Feed, calls_per_task: int = CALLS_PER_TASK
    ) -> DataFrame:
        """Call the feed, log each response under a new ID, and return the persisted responses.

        API calls run inside the write tasks, so a retried task repeats its calls but only one
        attempt's responses are committed. Large request sets are split into separately committed
        batches, which limits both the calls repeated on a task retry and the work lost on a job failure.
        """
        if isinstance(feed, ReplayClient):
            return self._replay(requests, feed)
        first_id = self._next_id()
        with cached(requests):
            num_batches = math.ceil(requests.count() / (feed.callers * calls_per_task))
            for batch_index in range(num_batches):
                responses = feed.call(
                    requests.filter(
                        F.pmod(F.xxhash64(*REQUESTS_SCHEMA.names), num_batches)
                        == batch_index
                    )
                )
                with_ids = responses.withColumn(
                    "response_id", F.monotonically_increasing_id() + self._next_id()
                )
                self.commit({"responses": Append(_to_log_rows(with_ids))})
        return self.responses().filter(F.col("response_id") >= first_id)

    def _replay(self, requests: DataFrame, replay_client: ReplayClient) -> DataFrame:
        """Replay responses with their original IDs and timestamps, appending only those not already logged."""
        recorded = replay_client.attached_to(requests).dropna(subset=["recording"])
        client = FeedClient(
            recorded_answer, self.spark.sparkContext.defaultParallelism, pause=0
        )
        replayed = client.call(
            recorded.select("*", "recording.response_id", "recording.fetched_at")
        )
        replayed = replayed.withColumn(
            "answer", F.col("answer").withField("fetched_at", F.col("fetched_at"))
        )
        staged = self.stage("responses", _to_log_rows(replayed))
        responses = self.read("responses", staged)
        change = (
            Append(without_keys_in(responses, self.responses(), ["response_id"]))
            if self.folders
            else staged
        )
        self.commit({"responses": change})
        return responses

    def _next_id(self) -> int:
        return (
            (self.responses().agg(F.max("response_id") + 1).first()[0] or 0)
            if self.folders
            else 0
        )


def _to_log_rows(responses: DataFrame) -> DataFrame:
    query_params = F.transform(
        "parameters", lambda param: F.concat_ws("=", param["name"], param["value"])
    )
    rows = responses.select(
        "response_id",
        *REQUESTS_SCHEMA.names,
        "answer.*",
        F.array_join(query_params, "&").alias("query_text"),
    )
    return rows.withColumn("error_text", without_access_key("error_text"))


def filter_daily_responses(responses: DataFrame) -> DataFrame:
    """Filter responses to the endpoints queried by date: fixtures and odds."""
    return responses.filter(F.col("endpoint").isin(DAILY_ENDPOINTS))


def build_daily_requests(
    spark: SparkSession, days: DayRange, tournament_key: str | None = None
) -> DataFrame:
    """Build one fixtures and one odds request per day, optionally restricted to one tournament."""
    dates = spark.range(1).select(
        days.each_day(), F.lit(tournament_key).cast(TEXT).alias("tournament_key")
    )
    return _expand_daily_endpoints(dates)


def build_tournament_requests(tournaments: DataFrame, days: DayRange) -> DataFrame:
    """Build one fixtures and one odds request per tournament for the whole date range.

    ``request_date`` is set to the last day of the range.
    """
    keys = tournaments.select(
        F.lit(days.last).alias("request_date"),
        F.col("tournament_id").alias("tournament_key"),
    )
    return _expand_daily_endpoints(keys).withColumn("first_date", F.lit(days.first))


def _expand_daily_endpoints(request_keys: DataFrame) -> DataFrame:
    endpoint = F.explode(F.lit(DAILY_ENDPOINTS)).alias("endpoint")
    return request_keys.select(
        endpoint,
        "request_date",
        "tournament_key",
        F.lit(None).cast(TEXT).alias("player_key"),
    )


def build_player_requests(players: DataFrame, days: DayRange) -> DataFrame:
    """Build one profile request per player, with ``request_date`` set to the last day of the range."""
    return players.select(
        F.lit(PLAYERS_ENDPOINT).alias("endpoint"),
        F.lit(days.last).alias("request_date"),
        F.lit(None).cast(TEXT).alias("tournament_key"),
        F.col("player_id").alias("player_key"),
    )


def build_warehouse_requests(
    tournaments: DataFrame, players: DataFrame, days: DayRange
) -> DataFrame:
    """Build the requests that refresh every tournament and player in the warehouse.

    Unfiltered daily requests are included to discover new tournaments.
    """
    by_day_or_player = build_daily_requests(players.sparkSession, days).unionByName(
        build_player_requests(players.filter("player_id != ''"), days)
    )
    by_tournament = build_tournament_requests(
        tournaments.filter("tournament_id != ''"), days
    )
    return by_tournament.unionByName(by_day_or_player, allowMissingColumns=True)


def build_call_report(responses: DataFrame) -> DataFrame:
    """Summarise the query and outcome of each API call, excluding response bodies."""
    return responses.select(
        "response_id",
        "request_date",
        "query_text",
        "http_status",
        F.length("body").cast("bigint").alias("body_length"),
        F.coalesce(F.col("http_status") >= 400, F.lit(True)).alias("failed"),
    )


def api_source_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded responses through the parallel API source, log them, and return a call report.

    Exercises request building and landing without network access or API quota. Returns one row per distinct request.
    """
    feed = ReplayClient(read_table(spark, data_dir, "api_responses"))
    return build_call_report(
        ResponseLog(spark, new_run_path(spark, "responses")).fetch(
            feed.requests(), feed
        )
    )
