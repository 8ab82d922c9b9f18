"""Call the feed API from Spark tasks with limited concurrency.

Requests are DataFrame rows, so they can be derived from tables of any size. Every action on the
result calls the API again, so write the responses once and read them back for downstream processing.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.rows import named_struct
from matchflow.schemas import INT, PLAYERS_ENDPOINT, TEXT, TIMESTAMP, schema

API_KEY_ENV_VAR = "MATCHFLOW_API_KEY"

# Response bodies can be large, so return them to the JVM in small batches.
_RESPONSES_PER_BATCH = 64


class FeedResponse(NamedTuple):
    http_status: int | None = None
    body: str | None = None
    error_text: str | None = None


# Takes a request row (including its ``parameters``) and a timeout in seconds.
Transport = Callable[[Mapping[str, Any], float], FeedResponse]


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends HTTP GET requests to the live feed.

    The API key is read from the executor's environment, so it is never serialized into a plan or
    task. It is masked in response bodies and error messages.
    """

    base_url: str
    open_url: Callable[..., Any] = urlopen

    def __call__(self, request: Mapping[str, Any], timeout: float) -> FeedResponse:
        api_key = os.environ.get(API_KEY_ENV_VAR)
        if not api_key:
            raise RuntimeError(
                f"Set {API_KEY_ENV_VAR} in the environment of the executors."
            )
        params = [(param["name"], param["value"]) for param in request["parameters"]]
        status, *texts = self._get(
            f"{self.base_url}?{urlencode([*params, ('APIkey', api_key)])}", timeout
        )
        masked = (
            text and text.replace(api_key, "***").replace(quote_plus(api_key), "***")
            for text in texts
        )
        return FeedResponse(status, *masked)

    def _get(self, url: str, timeout: float) -> FeedResponse:
        try:
            try:
                response = self.open_url(url, timeout=timeout)
            except HTTPError as http_error:
                response = http_error
            with response:
                body = response.read().decode(
                    response.headers.get_content_charset("utf-8"), "replace"
                )
                error_text = (
                    f"{response.status} for {url}" if response.status >= 400 else None
                )
                return FeedResponse(response.status, body, error_text)
        except (OSError, HTTPException, ValueError, LookupError) as error:
            return FeedResponse(error_text=f"{type(error).__name__}: {error} for {url}")


def recorded_answer(request: Mapping[str, Any], timeout: float) -> FeedResponse:
    """Offline transport that returns the response stored in the request's ``recording`` column."""
    recording = request["recording"]
    return (
        FeedResponse(*map(recording.get, FeedResponse._fields))
        if recording
        else FeedResponse(error_text="It was never recorded.")
    )


def build_request_parameters(first_date: Column) -> Column:
    """Build a request's ordered ``(name, value)`` query parameters, omitting null and empty values."""
    is_player_request = F.col("endpoint") == PLAYERS_ENDPOINT
    values = {
        "method": F.col("endpoint"),
        "player_key": F.when(is_player_request, F.col("player_key")),
        "date_start": F.when(~is_player_request, first_date.cast("string")),
        "date_stop": F.when(~is_player_request, F.col("request_date").cast("string")),
        "tournament_key": F.when(~is_player_request, F.col("tournament_key")),
    }
    params = F.array(
        *(named_struct(name=F.lit(name), value=value) for name, value in values.items())
    )
    return F.filter(params, lambda param: param["value"] != "")


@dataclass(frozen=True)
class FeedClient:
    """Rate-limited client that sends each request once, without retries. Failures are returned as rows.

    ``callers`` tasks run in parallel and each sleeps ``pause`` seconds after a request, which limits
    the rate to ``callers / pause`` requests per second.
    """

    transport: Transport
    callers: int = 4
    timeout: float = 20.0
    pause: float = 0.6

    def call(self, requests: DataFrame) -> DataFrame:
        """Add ``parameters`` and ``answer`` (fetched_at, http_status, body, error_text) to each request.

        A request with a ``first_date`` covers the range from that date through its ``request_date``.
        """
        first_date = F.coalesce(
            *(
                name
                for name in ("first_date", "request_date")
                if name in requests.columns
            )
        )
        prepared = requests.withColumn(
            "parameters", build_request_parameters(first_date)
        )
        request_schema = prepared.drop("recording").schema
        response_schema = schema(
            fetched_at=TIMESTAMP, http_status=INT, body=TEXT, error_text=TEXT
        )
        arrow_response_type = pa.struct(
            {
                "fetched_at": pa.timestamp("us"),
                "http_status": pa.int32(),
                "body": pa.utf8(),
                "error_text": pa.utf8(),
            }
        )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                    responses = pa.array(
                        map(self._issue, chunk.to_pylist()), arrow_response_type
                    )
                    yield chunk.select(request_schema.names).append_column(
                        "answer", responses
                    )

        # Sorting by date keeps each date's responses contiguous, so landing them needs no shuffle.
        partitioned = prepared.repartition(self.callers).sortWithinPartitions(
            F.desc("request_date")
        )
        return partitioned.mapInArrow(
            fetch_partition, schema(request_schema, answer=response_schema)
        )

    def _issue(self, request: Mapping[str, Any]) -> tuple:
        response = self.transport(request, self.timeout)
        fetched_at = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        if self.pause:
            time.sleep(self.pause)
        return (fetched_at, *response)
