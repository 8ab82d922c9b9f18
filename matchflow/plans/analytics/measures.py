"""Leaderboards and quantiles for the catalogue measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.operators.dedup import top_per_key
from matchflow.operators.joins import lookup
from matchflow.schemas import MEASURES, Tables
from matchflow.sources.tables import read_warehouse

LEADERBOARD_SIZE = 10
MIN_VALUES_TO_QUALIFY = 3
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def leaderboards(warehouse: Tables) -> DataFrame:
    """Rank the top players by their mean for each measure, per season and tournament type."""
    group_keys = ["season", "tournament_type", "measure"]
    # Aggregate before unpivoting to shuffle one row per player instead of one per measure.
    player_means = (
        _join_statistics_with_matches(warehouse, "inner")
        .groupBy("season", "tournament_type", "player_id")
        .agg(
            *(
                F.expr(
                    f"struct(count({name}) AS matches, avg({name}) AS mean_value) AS {name}"
                )
                for name in MEASURES
            )
        )
        .unpivot(
            ["season", "tournament_type", "player_id"],
            list(MEASURES),
            "measure",
            "figures",
        )
        .select(*group_keys, "player_id", "figures.*")
        .filter(F.col("matches") >= MIN_VALUES_TO_QUALIFY)
    )
    leaders = top_per_key(
        player_means,
        group_keys,
        [F.desc("mean_value"), "player_id"],
        LEADERBOARD_SIZE,
        "place",
    )
    return leaders.select(*group_keys, "place", "player_id", "matches", "mean_value")


def typical_ranges(warehouse: Tables) -> DataFrame:
    """Compute quantiles of each measure per tournament type.

    Measures are 16-bit integers, so a histogram is a mergeable summary of at most 65,536 rows per
    group. It is exact and cheaper than a quantile sketch.
    """
    group_keys = ["tournament_type", "measure"]
    histogram = (
        _join_statistics_with_matches(warehouse, "left")
        .unpivot("tournament_type", list(MEASURES), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy(*group_keys, "value")
        .count()
    )
    running_window = Window.partitionBy(*group_keys).orderBy("value")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        histogram.withColumn(
            "share",
            F.sum("count").over(running_window) / F.sum("count").over(total_window),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("value_count"),
            *(
                F.expr(f"double(min(if(share >= {q}, value, NULL))) AS {name}")
                for name, q in QUANTILES.items()
            ),
        )
    )


def _join_statistics_with_matches(warehouse: Tables, how: str) -> DataFrame:
    tournament_types = warehouse["tournaments"].select(
        "tournament_id", "tournament_type"
    )
    matches = lookup(warehouse["matches"], tournament_types, ["tournament_id"], how)
    return lookup(
        warehouse["match_player_stats"],
        matches.select("match_id", "season", "tournament_type"),
        ["match_id"],
        how,
    )


def measure_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players for each measure in the warehouse.

    Players need at least three non-null values to qualify, so nobody is ranked on a single outlier match.
    """
    return leaderboards(
        read_warehouse(spark, data_dir, "tournaments", "matches", "match_player_stats")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of each measure in the warehouse as a baseline for individual performances.

    The result has one row per tournament type and measure, with the 5th, 50th, 95th and 99th percentiles.
    """
    return typical_ranges(
        read_warehouse(spark, data_dir, "tournaments", "matches", "match_player_stats")
    )
