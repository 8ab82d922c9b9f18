"""Per-match aggregates of the written tables, for sanity-checking a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.operators.joins import lookup
from matchflow.schemas import Tables


def with_participant_totals(
    matches: DataFrame, match_players: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add per-match ``participants`` and ``winners`` counts, including duplicates, and any ``extra_aggs``."""
    counts = match_players.groupBy("match_id").agg(
        F.count("*").alias("participants"),
        F.count_if("is_winner").alias("winners"),
        *extra_aggs,
    )
    return matches.join(counts, "match_id", "left").fillna(
        0, ["participants", "winners"]
    )


def with_statistic_totals(matches: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add the per-match ``stat_rows`` count and ``aces`` sum. The sum is null if there are no ace values."""
    counts = statistics.groupBy("match_id").agg(
        F.count("*").alias("stat_rows"), F.sum("ace").alias("aces")
    )
    return matches.join(counts, "match_id", "left").fillna(0, ["stat_rows"])


def build_match_overview(tables: Tables, *match_columns: str) -> DataFrame:
    """Join all five normalized tables into one summary row per match."""
    player_names = tables["players"].select(
        "player_id", "full_name", F.lit(True).alias("known")
    )
    tournaments = tables["tournaments"].select(
        "tournament_id", F.col("name").alias("tournament_name")
    )
    matches = with_participant_totals(
        lookup(tables["matches"], tournaments, ["tournament_id"]),
        lookup(tables["match_players"], player_names, ["player_id"]),
        F.count("known").alias("known_players"),
        F.expr("min(if(is_winner, full_name, NULL)) AS winner_name"),
    )
    return with_statistic_totals(matches, tables["match_player_stats"]).select(
        "match_id",
        "score",
        "start_time",
        "tournament_name",
        "participants",
        F.zeroifnull("known_players").alias("known_players"),
        "winner_name",
        "stat_rows",
        "aces",
        *match_columns,
    )
