"""Update stored rows from the feed with late-arriving results and missing player attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators.joins import flag_keys, null_safe_semi_join
from matchflow.plans.feeds.unwrap import players_feed
from matchflow.plans.warehouse.loads import warehouse_copy
from matchflow.schemas import FIXTURES_ENDPOINT, TEXT, Tables
from matchflow.session import materialize
from matchflow.sources.tables import read_table, read_warehouse

PROFILE_ATTRIBUTES = ("nationality", "hand", "birth_date")


def open_matches(warehouse: Tables) -> DataFrame:
    """Return ``match_id``, ``tournament_id`` and ``request_date`` (start date) of stored matches without a winner."""
    decided_match_ids = (
        warehouse["match_players"].filter("is_winner").select("match_id").distinct()
    )
    undecided_matches = warehouse["matches"].join(
        decided_match_ids, "match_id", "left_anti"
    )
    return undecided_matches.select(
        "match_id",
        "tournament_id",
        F.col("start_time").cast("date").alias("request_date"),
    )


def build_result_requests(
    undecided_matches: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build the fixtures requests that cover ``open_matches``, each with its ``undecided_matches`` count.

    Matches are requested by date and tournament. A full day is requested if one of its matches has no tournament,
    or if it was requested in full before, since only an identical request supersedes a response. Matches
    without a start time cannot be requested; they are counted in one row with a null ``request_date``.
    """
    is_null_or_empty_sql = "coalesce({}, '') = ''".format
    full_day_responses = responses.filter(
        F.col("endpoint") == FIXTURES_ENDPOINT
    ).filter(is_null_or_empty_sql("tournament_key"))
    matches_without_tournament = undecided_matches.filter(
        is_null_or_empty_sql("tournament_id")
    )
    full_days = (
        full_day_responses.select("request_date")
        .unionAll(matches_without_tournament.select("request_date"))
        .distinct()
    )
    match_counts = flag_keys(
        undecided_matches.groupBy("request_date", "tournament_id").count(),
        full_days,
        "request_date",
        "whole",
    )
    return match_counts.groupBy(
        F.lit(FIXTURES_ENDPOINT).alias("endpoint"),
        "request_date",
        F.expr(
            "if(whole OR request_date IS NULL, NULL, tournament_id) AS tournament_key"
        ),
        F.lit(None).cast(TEXT).alias("player_key"),
    ).agg(F.sum("count").alias("undecided_matches"))


def filter_requests_for_open_matches(
    undecided_matches: DataFrame, requests: DataFrame
) -> DataFrame:
    """Keep fixtures requests for an open match's date that target its tournament or have no tournament filter."""
    # Explode both sides into their compatible scopes to allow an equi-join. A null scope means the full day.
    match_scopes = undecided_matches.selectExpr(
        "request_date", "explode(array(tournament_id, NULL)) AS scope"
    ).distinct()
    candidate_requests = requests.filter(F.col("endpoint") == FIXTURES_ENDPOINT)
    candidate_requests = candidate_requests.selectExpr(
        "*", "explode(array(nullif(tournament_key, ''), '')) AS scope"
    )
    return (
        null_safe_semi_join(candidate_requests, match_scopes, ["request_date", "scope"])
        .drop("scope")
        .distinct()
    )


def fill_missing_player_attributes(
    players: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Fill only null attributes from the latest profiles, joined on player ID, and return the changed players."""
    renamed_profiles = profiles.withColumnsRenamed(
        {"player_key": "player_id", "player_country": "nationality"}
    )
    has_fillable_null = " OR ".join(
        f"({name} IS NULL AND profile.{name} IS NOT NULL)"
        for name in PROFILE_ATTRIBUTES
    )
    return (
        players.join(
            renamed_profiles.select(
                "player_id", F.struct(*PROFILE_ATTRIBUTES).alias("profile")
            ),
            "player_id",
        )
        .filter(has_fillable_null)
        .withColumns(
            {name: F.coalesce(name, f"profile.{name}") for name in PROFILE_ATTRIBUTES}
        )
        .drop("profile")
    )


def undecided_match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests needed to fetch results for matches that were stored before they were played.

    Rows with a date can be passed directly to ``ResponseLog.fetch``. Each match is counted in exactly one row.
    """
    warehouse = read_warehouse(spark, data_dir, "matches", "match_players")
    return build_result_requests(
        open_matches(warehouse), read_table(spark, data_dir, "api_responses")
    )


def enrich_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing attributes of stored players from the feed's profiles and flag the updated players.

    Profiles are joined on the player key, which avoids false matches between players with the same name.
    """
    warehouse = warehouse_copy(spark, data_dir, ["players"])
    enriched_players = materialize(
        fill_missing_player_attributes(
            warehouse.read("players"), players_feed(spark, data_dir)
        ),
        "completed",
    )
    warehouse.update_players(enriched_players)
    return flag_keys(
        warehouse.read("players"), enriched_players, "player_id", "completed"
    )
