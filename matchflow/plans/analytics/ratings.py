"""Elo and PageRank player ratings computed from match results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.dates import month_start
from matchflow.operators.graph import pagerank
from matchflow.operators.joins import lookup
from matchflow.plans.analytics.results import (
    explode_player_results,
    get_decided_matches,
    get_results_with_start_time,
)
from matchflow.schemas import BIGINT, DATE, DOUBLE, TEXT, Tables, schema
from matchflow.session import create_empty_dataframe, materialize
from matchflow.sources.tables import read_table, read_warehouse

INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
MAX_STEP_PER_MATCH = 32.0
MAX_STEP_PER_MONTH = 700.0

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85

RATINGS_SCHEMA = schema(
    player_id=TEXT, month=DATE, matches=BIGINT, wins=BIGINT, rating=DOUBLE
)


def monthly_elo(warehouse: Tables) -> DataFrame:
    """Compute each player's Elo rating at the end of every month in which they played.

    All matches in a month use the ratings from the start of that month, so each month runs as one
    parallel step that reads only its own partition.
    """
    monthly_pairs = get_results_with_start_time(warehouse).groupBy(
        month_start(F.col("start_time")).alias("month"), "winner_id", "loser_id"
    )
    match_counts = materialize(
        monthly_pairs.agg(F.count("*").alias("games")),
        "elo-games",
        partition_by=["month"],
    )
    ratings = create_empty_dataframe(match_counts.sparkSession, RATINGS_SCHEMA)
    history = [ratings]
    for (month,) in sorted(match_counts.select("month").distinct().collect()):
        updated_ratings = _update_monthly_ratings(
            ratings, match_counts.filter(F.col("month") == month)
        )
        ratings = materialize(
            updated_ratings.withColumn("month", F.lit(month)), "elo-ratings"
        )
        history.append(ratings.filter("matches > 0"))
    return reduce(DataFrame.unionByName, history)


def _update_monthly_ratings(ratings: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Apply one month of results to the ratings, carrying inactive players forward."""
    for side in ("winner", "loser"):
        match_counts = lookup(
            match_counts,
            ratings.selectExpr(f"player_id AS {side}_id", f"rating AS {side}"),
            [f"{side}_id"],
        )
    # The residual (actual minus expected score) is the loser's expected score: positive for the winner, negative for the loser.
    score_residual = F.col("games") / (
        1 + F.pow(10, (F.col("winner") - F.col("loser")) / RATING_SCALE)
    )
    outcomes = (
        match_counts.fillna(INITIAL_RATING, ["winner", "loser"])
        .withColumn("surprise", score_residual)
        .selectExpr("""stack(2,
                winner_id, winner, games, games, surprise,
                loser_id, loser, games, 0L, -surprise
            ) AS (player_id, rating, matches, wins, surprise)""")
    )
    k_factor = F.least(
        F.lit(MAX_STEP_PER_MATCH),
        F.try_divide(F.lit(MAX_STEP_PER_MONTH), F.sum("matches")),
    )
    return (
        outcomes.unionAll(ratings.selectExpr("player_id", "rating", "0L", "0L", "0d"))
        .groupBy("player_id")
        .agg(
            F.sum("matches").alias("matches"),
            F.sum("wins").alias("wins"),
            (F.max("rating") + k_factor * F.sum("surprise")).alias("rating"),
        )
    )


def compute_pagerank(match_players: DataFrame) -> DataFrame:
    """Compute PageRank over the match graph, with a directed edge from each loser to the winner."""
    results = materialize(
        get_decided_matches(match_players).drop("match_id"), "results"
    )
    scores = pagerank(
        results.toDF("target", "source"), PAGERANK_ITERATIONS, PAGERANK_DAMPING
    )
    win_loss_counts = (
        explode_player_results(results)
        .groupBy("player_id")
        .agg(F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"))
    )
    return win_loss_counts.join(
        scores.withColumnRenamed("node", "player_id"), "player_id"
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly Elo ratings from the match results in the warehouse.

    Unlike win counts, ratings account for opponent strength. All players start at 1500.
    """
    return monthly_elo(read_warehouse(spark, data_dir, "matches", "match_players"))


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player PageRank scores from the match results in the warehouse.

    Wins over opponents who beat many other players carry more weight. The scores sum to 1.
    """
    return compute_pagerank(read_table(spark, data_dir, "stored_match_players"))
