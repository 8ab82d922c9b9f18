"""Repair player keys that were loaded as floats, creating duplicates such as ``8`` and ``8.0``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.text import repaired_key
from matchflow.plans.warehouse.loads import warehouse_copy
from matchflow.sinks.table_store import Replace
from matchflow.sinks.warehouse import Warehouse


def merge_duplicate_players(players: DataFrame) -> DataFrame:
    """Deduplicate players by repaired ID, preferring the canonical ID's values and filling nulls from its duplicate."""
    repaired_id = repaired_key("player_id")
    attribute_columns = [name for name in players.columns if name != "player_id"]
    return (
        players.select(
            repaired_id.alias("player_id"),
            (repaired_id != F.col("player_id")).alias("is_twin"),
            *attribute_columns,
        )
        .groupBy("player_id")
        .agg(
            *(
                F.expr(f"min_by({name}, nvl2({name}, is_twin, NULL)) AS {name}")
                for name in attribute_columns
            ),
            (F.count("*") > 1).alias("merged"),
        )
    )


def rekey_participants(match_players: DataFrame) -> DataFrame:
    """Deduplicate by match and repaired player ID, including unknown players. ``is_winner`` is true if any row's is."""
    return match_players.groupBy(
        "match_id", repaired_key("player_id").alias("player_id")
    ).agg(F.bool_or("is_winner").alias("is_winner"))


def repair_keys(warehouse: Warehouse) -> DataFrame:
    """Atomically commit the repaired players and participants, and return every player with match and win counts."""
    players = merge_duplicate_players(warehouse.read("players"))
    participants = rekey_participants(warehouse.read("match_players"))
    warehouse.commit(
        {"players": Replace(players), "match_players": Replace(participants)}
    )

    player_totals = (
        warehouse.read("match_players")
        .groupBy("player_id")
        .agg(F.count("*").alias("matches"), F.count_if("is_winner").alias("wins"))
    )
    return (
        warehouse.read("players")
        .join(players.select("player_id", "merged"), "player_id")
        .join(player_totals, "player_id", "left")
        .fillna(0, ["matches", "wins"])
    )


def repair_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate players in the stored tables and re-key their participant rows.

    Without this repair, a player's match history is split across two IDs. ``merged`` flags players who had both.
    """
    return repair_keys(warehouse_copy(spark, data_dir, ["players", "match_players"]))
