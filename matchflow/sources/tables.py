"""Read input tables from a data folder. Each is a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow import schemas
from matchflow.session import apply_defaults

# Maps each warehouse table to its name in the data folder.
STORED_NAMES = {
    "players": "stored_players",
    "tournaments": "stored_tournaments",
    "matches": "stored_matches",
    "match_players": "stored_match_players",
    "match_player_stats": "stored_match_stats",
}

INPUT_SCHEMAS = {
    "fixtures": schemas.FIXTURES_SCHEMA,
    "api_responses": schemas.RESPONSES_SCHEMA,
    "csv_files": schemas.CSV_FILES_SCHEMA,
    "odds_quotes": schemas.ODDS_QUOTES_SCHEMA,
    "player_registry": schemas.PLAYER_REGISTRY_SCHEMA,
    "match_history": schemas.MATCH_HISTORY_SCHEMA,
    **{
        stored_name: schemas.WAREHOUSE_SCHEMAS[name]
        for name, stored_name in STORED_NAMES.items()
    },
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    apply_defaults(spark)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession, folder: str, name: str, **options: str | int
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of an input table."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .options(maxFileAge="36500d", **options)
        .parquet(str(folder))
    )


def read_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the given stored tables (all five by default), keyed by warehouse table name."""
    return {
        name: read_table(spark, data_dir, STORED_NAMES[name])
        for name in names or STORED_NAMES
    }
