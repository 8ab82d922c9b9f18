"""Rolling form metrics and win streaks that scale to any number of matches per player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from matchflow.operators.dedup import reverse
from matchflow.operators.sequences import with_lookback_columns, with_running_totals
from matchflow.plans.analytics.results import (
    explode_player_results,
    get_results_with_start_time,
)
from matchflow.schemas import Tables
from matchflow.sources.tables import read_warehouse

RECENT_MATCHES = 10
WORKLOAD_HOURS = 168


def form(warehouse: Tables) -> DataFrame:
    """Compute each player's recent results, rest time and workload before each match, using only earlier matches."""
    aces = warehouse["match_player_stats"].select("match_id", "player_id", "ace")
    player_matches = explode_player_results(
        get_results_with_start_time(warehouse), "match_id", "start_time"
    ).join(aces, ["match_id", "player_id"], "left")
    # Emit a +1 workload event at match start and a -1 a week later. Expiries sort last, so the bound is inclusive.
    events = player_matches.selectExpr(
        "*",
        f"""stack(2,
            start_time, false, 1, 1,
            start_time + INTERVAL {WORKLOAD_HOURS} HOURS, true, 0, -1
        ) AS (moment, is_expiry, starts, load_change)""",
    )
    running_totals = with_running_totals(
        events,
        "player_id",
        ["moment", "is_expiry", "match_id"],
        {"started": "starts", "load": "load_change"},
    )
    indexed_matches = running_totals.filter("NOT is_expiry").withColumn(
        "earlier_matches", F.col("started") - 1
    )
    return with_lookback_columns(
        indexed_matches, "player_id", "earlier_matches", RECENT_MATCHES, _recent_form
    ).select(
        "match_id",
        "player_id",
        "won",
        "earlier_matches",
        F.zeroifnull("recent_wins").alias("wins_last_10"),
        "aces_last_10",
        (F.col("start_time") - F.col("previous_start"))
        .cast("bigint")
        .alias("rest_seconds"),
        (F.col("load") - 1).alias("matches_last_7_days"),
    )


def _recent_form(matches: WindowSpec) -> dict[str, Column]:
    lookback_window = matches.rowsBetween(-RECENT_MATCHES, -1)
    return {
        "recent_wins": F.count_if("won").over(lookback_window),
        "aces_last_10": F.avg("ace").over(lookback_window),
        "previous_start": F.lag("start_time").over(matches),
    }


def streaks(warehouse: Tables) -> DataFrame:
    """Compute each player's current and longest win streaks, keeping the earliest streak on ties."""
    player_matches = explode_player_results(
        get_results_with_start_time(warehouse), "match_id", "start_time"
    ).withColumn("lost", F.expr("int(NOT won)"))
    # Gaps and islands: the cumulative loss count groups each loss with the wins that follow it.
    streak_groups = (
        with_running_totals(
            player_matches, "player_id", ["start_time", "match_id"], {"losses": "lost"}
        )
        .groupBy("player_id", "losses")
        .agg(
            F.count("*").alias("matches"),
            F.count_if("won").alias("wins"),
            F.expr("min(if(won, start_time, NULL)) AS first_win"),
            F.expr("max(if(won, start_time, NULL)) AS last_win"),
        )
    )
    streak_sort_key = F.struct("wins", reverse("losses"))
    return streak_groups.groupBy("player_id").agg(
        F.sum("matches").alias("matches"),
        F.max("wins").alias("longest_streak"),
        F.max_by("first_win", streak_sort_key).alias("streak_from"),
        F.max_by("last_win", streak_sort_key).alias("streak_to"),
        F.max_by("wins", "losses").alias("current_streak"),
    )


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both players' pre-match form for each decided match in the warehouse.

    No metric uses the current match or later ones, so the rows can be used as model features without leakage.
    """
    return form(
        read_warehouse(
            spark, data_dir, "matches", "match_players", "match_player_stats"
        )
    )


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's win streaks from the matches in the warehouse.

    Streaks span tournaments and seasons. Matches without a result or a start time do not break a streak.
    """
    return streaks(read_warehouse(spark, data_dir, "matches", "match_players"))
