"""Streaming jobs that build OHLC price bars and settle quotes against match results."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.numbers import decimal_number
from matchflow.operators.dedup import (
    first_per_key,
    last_per_key,
    drop_duplicates_within_batches,
)
from matchflow.operators.joins import lookup, null_safe_semi_join
from matchflow.plans.analytics.odds import OFFER_KEYS, filter_valid_quotes
from matchflow.plans.fixtures.rows import winner_key
from matchflow.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, TEXT, TIMESTAMP, schema
from matchflow.session import cached, run_concurrently
from matchflow.sinks.table_store import Append, TableStore
from matchflow.streaming.job import Progress, RunningAggregate, StreamingJob
from matchflow.streaming.replay import replay

SETTLEMENT_HORIZON = dt.timedelta(hours=72)

_QUOTES = schema(
    match_id=TEXT, player_key=TEXT, bookmaker=TEXT, fetched_at=TIMESTAMP, price=DOUBLE
)
_RESULTS = schema(match_id=TEXT, settled_at=TIMESTAMP, src_row=BIGINT, winner_id=TEXT)
_SETTLEMENTS = schema(_QUOTES, settled_at=TIMESTAMP, src_row=BIGINT, won=BOOLEAN)
_RESULT_ORDER = ["settled_at", "src_row"]


class OddsBars(RunningAggregate):
    """Computes hourly open, high, low and close prices. Quotes fetched more than once are deduplicated."""

    keys = ("match_id", "player_key", "hour_start")
    columns = schema(
        match_id=TEXT,
        player_key=TEXT,
        hour_start=TIMESTAMP,
        quotes=BIGINT,
        open_price=DOUBLE,
        high_price=DOUBLE,
        low_price=DOUBLE,
        close_price=DOUBLE,
    )

    def transform(self, quotes: DataFrame) -> DataFrame:
        sort_key = F.struct("updated_at", "price")
        deduplicated = drop_duplicates_within_batches(
            filter_valid_quotes(quotes).drop("fetched_at")
        ).dropDuplicates()
        bars = deduplicated.groupBy(
            "match_id", "player_key", F.window("updated_at", "1 hour")
        ).agg(
            F.count("*").alias("quotes"),
            F.min_by("price", sort_key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", sort_key).alias("close_price"),
        )
        return bars.withColumn("hour_start", F.col("window.start"))


class QuoteSettlement(StreamingJob):
    """Joins a quote stream to a fixture stream, settling quotes against each match's earliest result.

    Spark's stream-stream join would pair every quote for a match with every report of its result in
    a single task, and could not retract a settlement when an earlier result arrives late. Instead,
    both sides are stored as tables and joined incrementally: new quotes to the current results, and
    new earliest results to the stored quotes. All writes are appends. Quotes are partitioned by
    date, and a batch reads only the partitions within the settlement horizon of its results.
    """

    def __init__(self, spark: SparkSession, root: str):
        table_schemas = {
            "quotes": schema(_QUOTES, fetch_date=DATE),
            "results": _RESULTS,
            "settlements": _SETTLEMENTS,
        }
        super().__init__(
            TableStore(
                spark, root, table_schemas, partition_by={"quotes": ["fetch_date"]}
            )
        )

    def transform(self, quotes: DataFrame, fixtures: DataFrame) -> DataFrame:
        parsed_quotes = quotes.select(
            *OFFER_KEYS, "fetched_at", decimal_number(F.col("price")).alias("price")
        )
        results = fixtures.select(
            "event_key", "fetched_at", "src_row", winner_key()
        ).toDF(*_RESULTS.names)
        return (
            parsed_quotes.filter("player_key != '' AND bookmaker != '' AND price > 1")
            .unionByName(results.filter("winner_id != ''"), allowMissingColumns=True)
            .filter("match_id != ''")
        )

    def publish(self, batch: DataFrame, progress: Progress) -> None:
        store = self.store
        batch_quotes = batch.filter("winner_id IS NULL").withColumn(
            "fetch_date", F.col("fetched_at").cast(DATE)
        )
        with cached(batch):
            incoming = {
                "quotes": batch_quotes.hint("rebalance", "fetch_date"),
                "results": self._new_first_results(batch),
            }
            staged_writes = run_concurrently(
                store.spark,
                [partial(store.stage, *table) for table in incoming.items()],
            )
        staged = dict(zip(incoming, staged_writes))
        quotes, results = (store.read(*table) for table in staged.items())
        quoted_match_ids = quotes.select("match_id").distinct()
        current_results = _first_results(
            null_safe_semi_join(
                store.read("results").unionAll(results), quoted_match_ids, ["match_id"]
            )
        )
        settlements = _settle(quotes, current_results).unionAll(
            _settle(self.quotes_in_reach(results), results)
        )
        store.commit(
            staged | {"settlements": Append(_latest_quotes(settlements))}, progress
        )

    def quotes_in_reach(self, results: DataFrame) -> DataFrame:
        """Read stored quotes from the date partitions within the settlement horizon of ``results``."""
        settled_at = F.col("settled_at")
        days = results.select(
            F.explode(
                F.sequence(
                    (settled_at - SETTLEMENT_HORIZON).cast(DATE), settled_at.cast(DATE)
                )
            )
        ).distinct()
        return self.store.read("quotes").filter(
            F.col("fetch_date").isin([day for (day,) in days.collect()])
        )

    def result(self) -> DataFrame:
        """Return the latest settled price per match, player and bookmaker, ignoring superseded results."""
        current_results = _first_results(self.store.read("results"))
        valid_settlements = null_safe_semi_join(
            self.store.read("settlements"),
            current_results,
            ["match_id", *_RESULT_ORDER],
        )
        return _latest_quotes(valid_settlements).select(
            *OFFER_KEYS, "settled_at", "price", "won"
        )

    def _new_first_results(self, batch: DataFrame) -> DataFrame:
        """Return each match's earliest result in the batch, if it precedes all stored results for that match."""
        incoming = _first_results(
            batch.filter("winner_id IS NOT NULL").select(*_RESULTS.names)
        )
        stored = null_safe_semi_join(self.store.read("results"), incoming, ["match_id"])
        combined = incoming.withColumn("is_new", F.lit(True)).unionAll(
            stored.withColumn("is_new", F.lit(False))
        )
        return first_per_key(combined, ["match_id"], [*_RESULT_ORDER, "is_new"]).filter(
            "is_new"
        )


def _first_results(results: DataFrame) -> DataFrame:
    return first_per_key(results, ["match_id"], _RESULT_ORDER)


def _settle(quotes: DataFrame, results: DataFrame) -> DataFrame:
    settled_at = F.col("settled_at")
    return (
        lookup(quotes, results, ["match_id"], "inner")
        .filter(
            F.col("fetched_at").between(settled_at - SETTLEMENT_HORIZON, settled_at)
        )
        .withColumn("won", F.col("player_key") == F.col("winner_id"))
        .select(*_SETTLEMENTS.names)
    )


def _latest_quotes(settlements: DataFrame) -> DataFrame:
    return last_per_key(settlements, OFFER_KEYS, ["fetched_at", "price"])


def stream_odds_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded quotes and return all price bars.

    Returns one row per match, player and hour of bookmaker event time, showing how the market moved.
    """
    return replay(spark, data_dir, OddsBars, "odds_quotes").result()


def stream_settle_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quotes and snapshots together and return the settled prices.

    Returns one row per match, player and bookmaker: the last price in the 72 hours before the result,
    and whether the player won.
    """
    return replay(
        spark,
        data_dir,
        QuoteSettlement,
        "odds_quotes",
        "fixtures",
        unused=["statistics"],
    ).result()
