"""Reports on the statistics nested in raw fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators.dedup import first_per_key
from matchflow.operators.partitioning import spread
from matchflow.operators.statistics import explode_statistics
from matchflow.plans.fixtures.normalize import FixtureBatch, read_latest_batch
from matchflow.plans.fixtures.rows import filter_latest_snapshots
from matchflow.schemas import MEASURE_CATALOGUE
from matchflow.sources.tables import read_table

SERVE_MEASURES = ("ace", "df", "svpt", "first_serve_percentage")


def build_serve_report(batch: FixtureBatch) -> DataFrame:
    """Return serve statistics per match and player, enriched from the player's first slot in that match."""
    join_keys = ["match_id", "player_id"]
    first_slots = first_per_key(
        batch.match_slots("src_row", "tournament_name"), join_keys, ["src_row", "slot"]
    )
    return (
        batch.match_player_stats()
        .join(first_slots, join_keys, "left")
        .select(
            *join_keys,
            "player_name",
            "opponent_id",
            "tournament_name",
            "is_winner",
            *SERVE_MEASURES,
        )
    )


def explode_fixture_statistics(fixtures: DataFrame) -> DataFrame:
    """Explode fixtures into one row per statistics object, without filtering by period or measure."""
    repartitioned = spread(fixtures, "fetched_at", "src_row")
    return explode_statistics(
        repartitioned, ["fetched_at", "src_row", "event_key"]
    ).select(
        "fetched_at",
        "src_row",
        "element_index",
        "event_key",
        "player_id",
        "stat_period",
        "measure",
        "raw_value",
        "value",
    )


def compute_measure_coverage(fixtures: DataFrame) -> DataFrame:
    """Count total, null and unparseable match-level values by tournament type and measure."""
    repartitioned = spread(fixtures, "fetched_at", "src_row").withColumnRenamed(
        "event_type_type", "tournament_type"
    )
    raw_value = F.col("raw_value")
    return (
        explode_statistics(repartitioned, ["tournament_type", "event_key"])
        .filter("stat_period = 'match'")
        .groupBy("tournament_type", "measure")
        .agg(
            F.coalesce(F.col("measure").isin(*MEASURE_CATALOGUE), F.lit(False)).alias(
                "in_catalogue"
            ),
            F.count("*").alias("elements"),
            F.count_distinct("event_key").alias("matches"),
            F.count_if(raw_value.isNull()).alias("null_values"),
            F.count_if(raw_value.isNotNull() & F.col("value").isNull()).alias(
                "unreadable_values"
            ),
        )
    )


def player_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's serve statistics and result in each match.

    Does not require the warehouse. Name, opponent, tournament and result are null if the player key in the
    statistics has no matching slot.
    """
    return build_serve_report(read_latest_batch(spark, data_dir))


def decode_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the statistics column of all snapshots into one long-format table.

    Unlike the warehouse, it keeps set-level and game-level statistics and measures outside the catalogue, each with
    its raw value.
    """
    return explode_fixture_statistics(read_table(spark, data_dir, "fixtures"))


def measure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measure coverage per tournament type in the latest snapshots.

    It shows which measures would be worth adding to the catalogue, and where values fail to parse.
    """
    return compute_measure_coverage(
        filter_latest_snapshots(read_table(spark, data_dir, "fixtures"))
    )
