"""Shared filters and column expressions for raw fixture rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.schemas import FIRST_PLAYER, FIXTURE_FIELDS, SECOND_PLAYER

SNAPSHOT_KEYS = ["request_date", "fetched_at"]


def is_latest_fetch(fixtures: DataFrame) -> Column:
    """Return a predicate that is true when a row's ``fetched_at`` is the latest for its ``request_date``.

    The latest fetch times, at most one per calendar day, are eagerly collected to the driver. Any
    number of tables can then reuse the literal predicate without another scan or a join.
    """
    latest = (
        fixtures.groupBy("request_date")
        .agg(F.expr("string(max(fetched_at)) AS time"))
        .dropna()
        .collect()
    )
    in_list = ", ".join(
        f"(DATE'{request_date}', TIMESTAMP_NTZ'{fetched_at}')"
        for request_date, fetched_at in latest
    )
    return F.expr(f"(request_date, fetched_at) IN ({in_list})" if in_list else "false")


def filter_latest_snapshots(fixtures: DataFrame) -> DataFrame:
    """Filter to the latest fetch of each request date, without shuffling the fixture rows."""
    return fixtures.filter(is_latest_fetch(fixtures))


def empty_cells_as_null(fixtures: DataFrame) -> DataFrame:
    return fixtures.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if name in FIXTURE_FIELDS else name
            for name in fixtures.columns
        )
    )


def explode_player_slots() -> Column:
    """Unpivot a fixture's two player slots into rows of ``slot, player_id, player_name, opponent_id, is_winner``."""
    return F.expr(f"""stack(2,
            1, first_player_key, event_first_player, second_player_key, event_winner <=> '{FIRST_PLAYER}',
            2, second_player_key, event_second_player, first_player_key, event_winner <=> '{SECOND_PLAYER}'
        ) AS (slot, player_id, player_name, opponent_id, is_winner)""")


def get_filled_slots(fixtures: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per slot with a non-null player key, including ``extra_columns`` from its fixture."""
    return fixtures.select(*extra_columns, explode_player_slots()).filter(
        "player_id IS NOT NULL"
    )


def get_named_slots(fixtures: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per slot whose player key and name are neither null nor empty."""
    return fixtures.select(*extra_columns, explode_player_slots()).filter(
        "player_id != '' AND player_name != ''"
    )


def winner_key() -> Column:
    """Return the winner's player key, or null if ``event_winner`` matches neither slot."""
    winner = F.col("event_winner")
    return F.when(winner == FIRST_PLAYER, F.col("first_player_key")).when(
        winner == SECOND_PLAYER, F.col("second_player_key")
    )
