"""Parse each feed's responses into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.dates import iso_date
from matchflow.functions.json_values import (
    as_number,
    as_objects,
    as_text,
    as_utc_timestamp,
    as_whole_number,
    list_size,
)
from matchflow.functions.rows import pushdown_barrier
from matchflow.functions.text import empty_as_null
from matchflow.operators.dedup import last_per_key, reverse
from matchflow.operators.partitioning import spread
from matchflow.schemas import (
    FIXTURES_ENDPOINT,
    FIXTURE_FIELDS,
    ODDS_ENDPOINT,
    PLAYERS_ENDPOINT,
)
from matchflow.sources.envelopes import explode_records, parse_envelopes
from matchflow.sources.tables import read_table


def extract_endpoint_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """Extract the records from one endpoint's accepted responses."""
    endpoint_responses = spread(
        responses.filter(F.col("endpoint") == endpoint), "response_id"
    )
    return explode_records(
        parse_envelopes(endpoint_responses), "response_id", "request_date", "fetched_at"
    )


def fixture_rows(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert parsed or landed records to fixture rows: scalar fields as strings, plus ``statistics``.

    Only records that came from a JSON array are included.
    """
    string_values = F.transform(
        F.lit(list(FIXTURE_FIELDS)), lambda name: as_text(F.col("fields")[name])
    )
    array_records = records.filter("member_name IS NULL").select(
        "*", pushdown_barrier(texts=string_values)
    )
    return array_records.selectExpr(
        "response_id",
        "src_row",
        "request_date",
        *extra_cols,
        *(
            f"nullif(texts[{index}], '') AS {name}"
            for index, name in enumerate(FIXTURE_FIELDS)
        ),
        "fields['statistics'] AS statistics",
    )


def extract_quotes(records: DataFrame) -> DataFrame:
    """Explode odds records keyed by match ID into one typed row per quote."""
    quotes = records.filter("member_name IS NOT NULL").select(
        "response_id",
        F.col("member_name").alias("match_id"),
        F.posexplode(as_objects(F.col("fields")["quotes"])).alias(
            "quote_index", "quote"
        ),
    )
    quote = F.col("quote")
    return quotes.filter(quote.isNotNull()).select(
        "response_id",
        "match_id",
        "quote_index",
        *(as_text(quote[name]).alias(name) for name in ("player_key", "bookmaker")),
        *(as_number(quote[name]).alias(name) for name in ("price", "prob", "stake")),
        as_utc_timestamp(quote["updated_at"]).alias("updated_at"),
    )


def get_latest_profiles(records: DataFrame) -> DataFrame:
    """Return each player's most recently fetched profile. Nulls are not filled from older profiles."""
    fields = F.col("fields")
    ranks = F.transform(
        as_objects(fields["seasons"]), lambda season: as_whole_number(season["rank"])
    )
    profiles = records.filter("member_name IS NULL").select(
        as_text(fields["player_key"]).alias("player_key"),
        "fetched_at",
        "src_row",
        "response_id",
        empty_as_null(as_text(fields["player_name"])).alias("player_name"),
        empty_as_null(as_text(fields["player_country"])).alias("player_country"),
        empty_as_null(F.try_variant_get(fields["bio"], "$.hand", "string")).alias(
            "hand"
        ),
        iso_date(F.try_variant_get(fields["bio"], "$.birth.date", "string")).alias(
            "birth_date"
        ),
        F.coalesce(list_size(fields["seasons"]), F.lit(0)).alias("seasons"),
        F.array_min(ranks).alias("best_rank"),
    )
    latest = last_per_key(
        profiles.filter("player_key IS NOT NULL"),
        ["player_key"],
        ["fetched_at", "response_id", reverse("src_row")],
        F.count("*").alias("profiles"),
    )
    return latest.select(
        "player_key",
        "profiles",
        "response_id",
        "player_name",
        "player_country",
        "hand",
        "birth_date",
        "seasons",
        "best_rank",
    )


def fixtures_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fixtures responses into raw rows, with the length of each statistics array.

    This is the input to normalisation: fields are strings, duplicates are kept, and ``src_row`` is the record's
    position in the response.
    """
    rows = fixture_rows(
        extract_endpoint_records(
            read_table(spark, data_dir, "api_responses"), FIXTURES_ENDPOINT
        )
    )
    return rows.withColumn("statistics_count", list_size(F.col("statistics"))).drop(
        "statistics"
    )


def odds_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse odds responses into typed quotes.

    The feed nests quotes under each match, so they are flattened to one row per response, match and quote for querying.
    """
    return extract_quotes(
        extract_endpoint_records(
            read_table(spark, data_dir, "api_responses"), ODDS_ENDPOINT
        )
    )


def players_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each player in the player responses.

    A player may be fetched many times. Returns one row per player key, with the number of profiles seen.
    """
    return get_latest_profiles(
        extract_endpoint_records(
            read_table(spark, data_dir, "api_responses"), PLAYERS_ENDPOINT
        )
    )
