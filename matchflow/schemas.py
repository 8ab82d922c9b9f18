"""Schemas for the raw inputs and warehouse tables, and the measure catalogue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Some or all of the five warehouse tables, keyed by table name.
Tables = Mapping[str, DataFrame]

TEXT = StringType()
BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
# Timestamps are timezone-naive so that results do not depend on the session time zone.
TIMESTAMP = TimestampNTZType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or ()), *new_fields])


# Feed API endpoints.
FIXTURES_ENDPOINT = "get_fixtures"
ODDS_ENDPOINT = "get_odds"
PLAYERS_ENDPOINT = "get_players"

# The event_winner values that identify the winning player slot.
FIRST_PLAYER = "First Player"
SECOND_PLAYER = "Second Player"

# Maps each measure's normalised feed name to its warehouse column.
MEASURE_CATALOGUE = {
    "aces": "ace",
    "double_faults": "df",
    "service_points_won": "svpt",
    "1st_serve_percentage": "first_serve_percentage",
    "1st_serve_points_won": "first_serve_points_won",
    "2nd_serve_points_won": "second_serve_points_won",
    "break_points_saved": "break_points_saved",
    "1st_return_points_won": "first_return_points_won",
    "2nd_return_points_won": "second_return_points_won",
    "break_points_converted": "break_points_converted",
    "return_points_won": "return_points_won",
    "total_points_won": "total_points_won",
    "last_10_balls": "last_10_balls",
    "match_points_saved": "match_points_saved",
    "service_games_won": "service_games_won",
    "return_games_won": "return_games_won",
    "total_games_won": "total_games_won",
}
MEASURES = tuple(MEASURE_CATALOGUE.values())

# Scalar fields of a fixture record, using the feed's field names.
FIXTURE_FIELDS = (
    "event_key",
    "event_date",
    "event_time",
    "first_player_key",
    "event_first_player",
    "second_player_key",
    "event_second_player",
    "event_winner",
    "event_final_result",
    "event_status",
    "tournament_key",
    "tournament_name",
    "event_type_type",
    "tournament_season",
    "tournament_round",
)
FIXTURE_COLUMNS = (*FIXTURE_FIELDS, "statistics")

FIXTURES_SCHEMA = schema(
    fetched_at=TIMESTAMP,
    request_date=DATE,
    src_row=BIGINT,
    **dict.fromkeys(FIXTURE_COLUMNS, TEXT),
)
REQUESTS_SCHEMA = schema(
    endpoint=TEXT, request_date=DATE, tournament_key=TEXT, player_key=TEXT
)
RESPONSES_SCHEMA = schema(
    response_id=BIGINT,
    endpoint=TEXT,
    request_date=DATE,
    tournament_key=TEXT,
    player_key=TEXT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
    error_text=TEXT,
)
# Raw snapshot column holding the record's key when the API result is a JSON object. For odds, this is the match id.
RECORD_KEY = "record_key"
CSV_FILES_SCHEMA = schema(file_name=TEXT, modified_at=TIMESTAMP, content=TEXT)
ODDS_QUOTES_SCHEMA = schema(
    match_id=TEXT,
    player_key=TEXT,
    bookmaker=TEXT,
    price=TEXT,
    prob=TEXT,
    stake=TEXT,
    updated_at=TEXT,
    fetched_at=TIMESTAMP,
)
PLAYER_REGISTRY_SCHEMA = schema(
    player_id=BIGINT,
    name_first=TEXT,
    name_last=TEXT,
    hand=TEXT,
    dob=TEXT,
    ioc=TEXT,
    height=INT,
)
MATCH_HISTORY_SCHEMA = schema(
    history_id=BIGINT,
    tourney_id=BIGINT,
    tourney_name=TEXT,
    tourney_date=TEXT,
    surface=TEXT,
    round=TEXT,
    winner_id=BIGINT,
    loser_id=BIGINT,
    winner_name=TEXT,
    loser_name=TEXT,
    score=TEXT,
)

# Schemas of the five normalised tables, with parent tables before child tables.
NORMALIZED_SCHEMAS = {
    "players": schema(player_id=TEXT, full_name=TEXT),
    "tournaments": schema(
        tournament_id=TEXT, name=TEXT, tournament_type=TEXT, first_seen_date=DATE
    ),
    "matches": schema(
        match_id=TEXT,
        tournament_id=TEXT,
        season=TEXT,
        round=TEXT,
        score=TEXT,
        start_time=TIMESTAMP,
    ),
    "match_players": schema(match_id=TEXT, player_id=TEXT, is_winner=BOOLEAN),
    "match_player_stats": schema(
        match_id=TEXT, player_id=TEXT, **dict.fromkeys(MEASURES, DOUBLE)
    ),
}

# The warehouse adds registry attributes to players and stores measures as integers.
WAREHOUSE_SCHEMAS = NORMALIZED_SCHEMAS | {
    "players": schema(
        NORMALIZED_SCHEMAS["players"],
        registry_id=BIGINT,
        height=INT,
        nationality=TEXT,
        hand=TEXT,
        birth_date=DATE,
    ),
    "match_player_stats": schema(
        match_id=TEXT, player_id=TEXT, **dict.fromkeys(MEASURES, SMALLINT)
    ),
}

DIMENSION_KEYS = {"players": "player_id", "tournaments": "tournament_id"}
FACT_TABLES = ("matches", "match_players", "match_player_stats")
PLAYER_ATTRIBUTES = ("height", "nationality", "hand", "birth_date")
