"""Summaries by season, player pair, tournament and player profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators.joins import lookup
from matchflow.plans.analytics.results import (
    appearances,
    get_decided_matches,
    with_ordered_pair,
)
from matchflow.schemas import Tables
from matchflow.sources.tables import read_warehouse

PROFILE_DIMENSIONS = ("nationality", "hand", "height_band")


def seasons(warehouse: Tables) -> DataFrame:
    """Aggregate matches, wins and serve statistics by player and season, including undecided matches."""
    matches = warehouse["matches"].select("match_id", "season", "tournament_id")
    totals = (
        lookup(
            _get_appearances_with_statistics(warehouse), matches, ["match_id"], "inner"
        )
        .groupBy("player_id", "season")
        .agg(
            F.count("*").alias("matches"),
            F.count_if("won").alias("wins"),
            F.count_distinct("tournament_id").alias("tournaments"),
            F.sum("ace").alias("aces"),
            F.sum("df").alias("double_faults"),
            F.avg("first_serve_percentage").alias("mean_first_serve"),
        )
    )
    totals_with_names = totals.join(
        warehouse["players"].select("player_id", "full_name"), "player_id", "left"
    )
    return totals_with_names.select(
        "player_id", "season", "full_name", *totals.columns[2:]
    )


def rivalries(warehouse: Tables) -> DataFrame:
    """Compute the head-to-head record and latest result for each pair of opponents."""
    results = get_decided_matches(warehouse["match_players"]).join(
        warehouse["matches"], "match_id"
    )
    return (
        with_ordered_pair(results)
        .groupBy("player_a", "player_b")
        .agg(
            F.count("*").alias("matches"),
            F.count_if("a_won").alias("wins_a"),
            F.count_if(~F.col("a_won")).alias("wins_b"),
            F.max("start_time").alias("last_start"),
            F.max_by("winner_id", F.struct("start_time", "match_id")).alias(
                "last_winner_id"
            ),
        )
    )


def tournaments(warehouse: Tables) -> DataFrame:
    """Compute each tournament's match and player counts, date range and the winner of its latest decided final."""
    matches = warehouse["matches"]
    participants = warehouse["match_players"]
    finals_sort_key = F.expr(
        "if(round = 'Final' AND winner_id IS NOT NULL, struct(start_time, match_id), NULL)"
    )
    totals = (
        matches.join(get_decided_matches(participants), "match_id", "left")
        .groupBy("tournament_id")
        .agg(
            F.count("*").alias("matches"),
            F.count("winner_id").alias("decided_matches"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.max_by("winner_id", finals_sort_key).alias("champion_id"),
        )
    )
    player_counts = (
        lookup(
            participants,
            matches.select("match_id", "tournament_id"),
            ["match_id"],
            "inner",
        )
        .groupBy("tournament_id")
        .agg(F.count_distinct("player_id").alias("players"))
    )
    summary = totals.join(player_counts, "tournament_id", "left").join(
        warehouse["tournaments"], "tournament_id", "left"
    )
    champions = warehouse["players"].selectExpr(
        "player_id AS champion_id", "full_name AS champion_name"
    )
    return lookup(summary, champions, ["champion_id"]).select(
        "tournament_id",
        "name",
        "matches",
        "decided_matches",
        F.zeroifnull("players").alias("players"),
        "first_start",
        "last_start",
        "champion_id",
        "champion_name",
    )


def profile_cube(warehouse: Tables) -> DataFrame:
    """Aggregate wins and aces over a cube of nationality, hand and height band.

    ``level`` has a 1 for each dimension that a row is grouped by. Pre-aggregating to one row per
    player keeps the cube's input small and avoids a distinct count of players.
    """
    player_totals = (
        _get_appearances_with_statistics(warehouse)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("appearances"),
            F.count_if("won").alias("wins"),
            F.sum("ace").alias("aces"),
            F.count("ace").alias("ace_values"),
        )
    )
    profiles = warehouse["players"].withColumn(
        "height_band", (F.floor(F.col("height") / 10) * 10).try_cast("int")
    )
    cube = (
        player_totals.join(profiles, "player_id", "left")
        .cube(*PROFILE_DIMENSIONS)
        .agg(
            F.concat(
                *((1 - F.grouping(name)).cast("string") for name in PROFILE_DIMENSIONS)
            ).alias("level"),
            F.sum("appearances").alias("appearances"),
            F.sum("wins").alias("wins"),
            F.count("*").alias("players"),
            F.try_divide(F.sum("aces"), F.sum("ace_values")).alias("mean_aces"),
        )
    )
    return cube.select(
        "level", *PROFILE_DIMENSIONS, "appearances", "wins", "players", "mean_aces"
    )


def _get_appearances_with_statistics(warehouse: Tables) -> DataFrame:
    return appearances(warehouse["match_players"]).join(
        warehouse["match_player_stats"], ["match_id", "player_id"], "left"
    )


def player_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season summaries for the players in the warehouse.

    The result has one row per player and season. Duplicate participant rows are counted once.
    """
    return seasons(read_warehouse(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of opponents in the warehouse.

    Only decided matches are included. ``player_a`` has the lower id, so each pair has one row.
    """
    return rivalries(read_warehouse(spark, data_dir, "matches", "match_players"))


def tournament_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tournament that has matches in the warehouse, including its champion.

    A ``decided_matches`` count far below ``matches`` indicates that its results were never loaded.
    """
    return tournaments(read_warehouse(spark, data_dir))


def player_profile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the match results in the warehouse by player registry attributes, with all subtotals.

    This shows, for example, whether tall or left-handed players serve more aces. ``level`` distinguishes
    subtotal rows from rows with a null attribute.
    """
    return profile_cube(
        read_warehouse(
            spark, data_dir, "players", "match_players", "match_player_stats"
        )
    )
