"""Parse raw odds quotes and compute closing prices, bookmaker margins and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.dates import month_start, utc_timestamp
from matchflow.functions.json_values import as_objects, as_text
from matchflow.functions.numbers import decimal_number
from matchflow.functions.rows import pushdown_barrier, named_struct
from matchflow.functions.text import repaired_key
from matchflow.operators.flatten import cast_columns_by_name
from matchflow.operators.joins import lookup
from matchflow.plans.analytics.results import get_decided_matches
from matchflow.schemas import ODDS_QUOTES_SCHEMA, RECORD_KEY, Tables
from matchflow.sources.csv_files import scan_csv
from matchflow.sources.tables import read_table, read_warehouse

OFFER_KEYS = ["match_id", "player_key", "bookmaker"]
# The lower bounds of the price bands.
PRICE_BANDS = [1.0, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0]


def parse_legacy_quotes(files: DataFrame) -> DataFrame:
    """Parse raw quotes from all ``odds_*.csv`` files, using the file modification time as ``fetched_at``.

    Legacy files have one quote per record, and their keys are normalized. Raw snapshots have one match
    per record, with its id in ``record_key`` and its ``quotes`` as JSON.
    """
    quote_cols = [name for name in ODDS_QUOTES_SCHEMA.names if name != "fetched_at"]
    normalized_keys = {name: repaired_key(name) for name in ("match_id", "player_key")}
    flat_quote = named_struct(
        **{name: F.col(name) for name in quote_cols} | normalized_keys
    )
    nested_quotes = F.transform(
        F.array_compact(as_objects(F.try_parse_json("quotes"))),
        lambda quote: named_struct(
            **{name: as_text(quote[name]) for name in quote_cols}
            | {"match_id": F.col(RECORD_KEY)}
        ),
    )
    quotes = F.inline(
        F.when(F.isnull(RECORD_KEY), F.array(flat_quote)).otherwise(nested_quotes)
    )
    records = scan_csv(files, "odds_", [*quote_cols, RECORD_KEY, "quotes"])
    return records.select(
        "file_name", "src_row", quotes, F.col("modified_at").alias("fetched_at")
    )


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Cast quotes and keep those with non-null keys and timestamps and a price above 1."""
    typed_cols = pushdown_barrier(
        price=decimal_number(F.col("price")),
        updated_at=utc_timestamp(F.col("updated_at")),
    )
    return (
        quotes.select(*OFFER_KEYS, "fetched_at", typed_cols)
        .dropna()
        .filter("price > 1")
    )


def closing_prices(quotes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each bookmaker's first and last price per match and player, at or before the match start."""
    deduplicated_quotes = (
        filter_valid_quotes(quotes)
        .groupBy(*OFFER_KEYS, "updated_at", "price")
        .agg(
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
    )
    return (
        deduplicated_quotes.join(matches.select("match_id", "start_time"), "match_id")
        .filter("updated_at <= start_time")
        .groupBy(*OFFER_KEYS)
        .agg(
            F.min_by("price", F.struct("updated_at", "first_fetch", "price")).alias(
                "opening_price"
            ),
            F.max_by("price", F.struct("updated_at", "last_fetch", "price")).alias(
                "closing_price"
            ),
            F.max("updated_at").alias("closed_at"),
            F.count("*").alias("quotes"),
        )
    )


def compute_margins(quotes: DataFrame) -> DataFrame:
    """Compute each bookmaker's monthly overround from timestamps at which it quotes exactly two players in a match."""
    book_keys = ["match_id", "bookmaker", "updated_at"]
    books = (
        filter_valid_quotes(quotes)
        .groupBy(*book_keys, "player_key")
        .agg(F.max_by("price", F.struct("fetched_at", "price")).alias("price"))
        .groupBy(*book_keys)
        .agg(
            F.count("*").alias("players"), F.sum(1 / F.col("price")).alias("overround")
        )
        .filter("players = 2")
    )
    return books.groupBy(
        "bookmaker", month_start(F.col("updated_at")).alias("month")
    ).agg(
        F.count("*").alias("books"),
        F.count_distinct("match_id").alias("matches"),
        F.avg("overround").alias("mean_overround"),
        F.min("overround").alias("min_overround"),
        F.max("overround").alias("max_overround"),
    )


def compute_calibration(quotes: DataFrame, warehouse: Tables) -> DataFrame:
    """Compute the win rate and mean payout of bets at the closing price, by bookmaker and price band."""
    price = F.col("closing_price")
    price_band = F.greatest(*(F.when(price >= bound, bound) for bound in PRICE_BANDS))
    bets = (
        lookup(
            closing_prices(quotes, warehouse["matches"]),
            get_decided_matches(warehouse["match_players"]),
            ["match_id"],
            "inner",
        )
        .filter("player_key IN (winner_id, loser_id)")
        .withColumn("won", F.expr("int(player_key = winner_id)"))
    )
    return bets.groupBy("bookmaker", price_band.alias("price_band")).agg(
        F.count("*").alias("bets"),
        F.sum("won").alias("wins"),
        F.avg("won").alias("win_rate"),
        F.avg(1 / price).alias("implied_rate"),
        F.avg(price * F.col("won")).alias("mean_payout"),
    )


def soft_type_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw quote columns to numbers and UTC timestamps where possible.

    Bookmakers send unparseable prices such as ``SUSP`` and ``5/2``. These become null; no rows are dropped.
    """
    return cast_columns_by_name(read_table(spark, data_dir, "odds_quotes"))


def odds_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all legacy odds files into one typed table, with rows numbered in file order.

    These files contain the quotes collected before API responses were recorded.
    """
    return cast_columns_by_name(
        parse_legacy_quotes(read_table(spark, data_dir, "csv_files"))
    )


def closing_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening and closing prices for the matches in the warehouse.

    The closing price is the last pre-match quote. Later quotes are excluded because they would leak the result.
    """
    return closing_prices(
        read_table(spark, data_dir, "odds_quotes"),
        read_table(spark, data_dir, "stored_matches"),
    )


def bookmaker_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bookmaker's margin by month.

    An overround of 1.05 means that the implied probabilities of the two prices sum to 105%.
    """
    return compute_margins(read_table(spark, data_dir, "odds_quotes"))


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare closing prices with the match results in the warehouse.

    A ``win_rate`` above ``implied_rate`` means the prices were too high. A fair bet has an expected payout of 1.
    """
    warehouse = read_warehouse(spark, data_dir, "matches", "match_players")
    return compute_calibration(read_table(spark, data_dir, "odds_quotes"), warehouse)
