"""Derive match results from participant rows that may be duplicated, conflicting or incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.schemas import Tables


def appearances(match_players: DataFrame) -> DataFrame:
    """Deduplicate to one row per match and player; ``won`` is true if any of their rows has ``is_winner`` set."""
    return match_players.groupBy("match_id", "player_id").agg(
        F.bool_or("is_winner").alias("won")
    )


def get_decided_matches(match_players: DataFrame) -> DataFrame:
    """Return ``match_id, winner_id, loser_id`` for matches with exactly two players and one winner."""
    return (
        appearances(match_players)
        .groupBy("match_id")
        .agg(
            F.expr("count(*) AS players"),
            F.expr("max(if(won, player_id, NULL)) AS winner_id"),
            F.expr("max(if(won, NULL, player_id)) AS loser_id"),
        )
        .filter("players = 2 AND winner_id IS NOT NULL AND loser_id IS NOT NULL")
        .drop("players")
    )


def get_results_with_start_time(warehouse: Tables) -> DataFrame:
    """Return the decided matches that have a non-null ``start_time``."""
    start_times = (
        warehouse["matches"]
        .select("match_id", "start_time")
        .filter("start_time IS NOT NULL")
    )
    return get_decided_matches(warehouse["match_players"]).join(start_times, "match_id")


def explode_player_results(results: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each result into one row per ``player_id``, with a ``won`` flag."""
    return results.selectExpr(
        *passthrough_cols,
        "stack(2, winner_id, true, loser_id, false) AS (player_id, won)",
    )


def with_ordered_pair(results: DataFrame) -> DataFrame:
    """Add ``player_a``, ``player_b`` and ``a_won``, ordering the pair by id so it is independent of the outcome."""
    return results.selectExpr(
        "*",
        "least(winner_id, loser_id) AS player_a",
        "greatest(winner_id, loser_id) AS player_b",
        "winner_id < loser_id AS a_won",
    )
