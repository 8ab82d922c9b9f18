"""Reconcile warehouse matches with the public match history, and link players through shared matches."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.operators.dedup import last_per_key
from matchflow.operators.joins import lookup, without_keys_in
from matchflow.plans.analytics.results import appearances, get_decided_matches
from matchflow.plans.registry.enrich import propose_links
from matchflow.plans.registry.records import read_registry
from matchflow.plans.registry.tournaments import link_to_history
from matchflow.schemas import Tables
from matchflow.session import materialize, new_run_path
from matchflow.sinks.table_store import Replace, TableStore
from matchflow.sources.tables import read_table, read_warehouse

_MEETING = ["tourney_id", "lower_id", "higher_id"]


def unify_matches(
    warehouse: Tables, registry: DataFrame, history: DataFrame
) -> DataFrame:
    """Merge both sources into one row per match using public ids; ``source`` is ``feed``, ``history`` or ``both``.

    The sources share no join key. Tournaments and players are linked by standardised name, then the nth
    stored meeting of two players in an edition is paired with their nth in the history. History values take
    precedence. ``winner_differs`` flags the matches where the sources disagree on the winner.
    """
    public = history.groupBy(*history.drop("history_id").columns).agg(
        F.min("history_id").alias("history_id")
    )
    public = public.select(
        "history_id", "tourney_id", "surface", "winner_id", "loser_id", "score"
    )
    # Materialize DataFrames that are read twice; otherwise Spark repeats their shuffles for each projection.
    public = materialize(public, "public-matches")
    stored = materialize(
        _map_to_public_ids(warehouse, registry, history), "matches-under-public-ids"
    )
    pairs = _with_meeting_number(
        stored, "player_a", "player_b", F.asc_nulls_last("start_time"), "match_id"
    ).join(
        _with_meeting_number(public, "winner_id", "loser_id", "history_id"),
        [*_MEETING, "nth"],
    )
    feed = stored.drop("player_a", "player_b").join(
        pairs.select("match_id", "history_id"), "match_id", "left"
    )
    feed = materialize(feed, "paired-matches")
    feed_results = feed.selectExpr(
        "history_id", "match_id", "start_time", "winner_id AS won", "is_decided"
    )
    history_matches = public.join(feed_results, "history_id", "left").selectExpr(
        "match_id",
        "history_id",
        "if(match_id IS NULL, 'history', 'both') AS source",
        "tourney_id",
        "start_time",
        "surface",
        "winner_id",
        "loser_id",
        "score",
        "if(is_decided, won != winner_id, NULL) AS winner_differs",
    )
    feed_only = feed.filter("history_id IS NULL").withColumn("source", F.lit("feed"))
    return history_matches.unionByName(feed_only, allowMissingColumns=True).select(
        *history_matches.columns
    )


def infer_links_from_opponents(
    warehouse: Tables, history: DataFrame, min_support: int = 2
) -> DataFrame:
    """Infer missing links from opponents, returning ``player_id, registry_id, link_round, supporters``.

    A linked opponent votes for a registry id if it is the only one they played with that result in that
    edition of the history. A player is linked to the id with the most votes, provided it is not tied and
    reaches ``min_support``. New links vote in later iterations, until an iteration adds none.
    """
    players = warehouse["players"].select("player_id", "registry_id")
    player_results = (
        get_decided_matches(warehouse["match_players"])
        .join(_map_matches_to_editions(warehouse, history).dropna(), "match_id")
        .selectExpr(
            "tourney_id",
            "stack(2, winner_id, loser_id, false, loser_id, winner_id, true) AS (player_id, opponent, won)",
        )
    )
    unpivot_expr = "stack(2, winner_id, true, loser_id, loser_id, false, winner_id) AS (known, won, other)"
    sole_opponents = (
        history.dropna(subset=["winner_id", "loser_id"])
        .selectExpr("tourney_id", unpivot_expr)
        .groupBy("tourney_id", "known", "won")
        .agg(F.min("other").alias("registry_id"), F.max("other").alias("greatest"))
    )
    sole_opponents = materialize(
        sole_opponents.filter("registry_id = greatest").drop("greatest"),
        "sole-opponents",
    )
    unlinked = players.filter("registry_id IS NULL").select("player_id")
    meetings = materialize(
        lookup(player_results.distinct(), unlinked, ["player_id"], "inner"),
        "open-meetings",
    )

    links, inferred_links = players.dropna(), None
    for iteration in count(1):
        unresolved_meetings = (
            without_keys_in(meetings, inferred_links, ["player_id"])
            if inferred_links
            else meetings
        )
        linked_opponents = lookup(
            unresolved_meetings, links.toDF("opponent", "known"), ["opponent"], "inner"
        )
        votes = lookup(
            linked_opponents, sole_opponents, ["tourney_id", "known", "won"], "inner"
        )
        new_links = materialize(
            _select_unambiguous_links(votes, min_support, iteration), "opponent-links"
        )
        inferred_links = (
            inferred_links.unionAll(new_links) if inferred_links else new_links
        )
        if new_links.isEmpty():
            return inferred_links
        links = links.unionAll(new_links.select(*links.columns))


def _select_unambiguous_links(
    votes: DataFrame, min_support: int, iteration: int
) -> DataFrame:
    vote_counts = votes.groupBy("player_id", "registry_id").agg(
        F.count_distinct("opponent").alias("supporters")
    )
    ids_by_support = vote_counts.groupBy("player_id", "supporters").agg(
        F.min("registry_id").alias("id"), F.count("*").alias("ids")
    )
    best = last_per_key(ids_by_support, ["player_id"], ["supporters"]).filter(
        f"ids = 1 AND supporters >= {min_support}"
    )
    return best.selectExpr(
        "player_id", "id AS registry_id", f"{iteration} AS link_round", "supporters"
    )


def _map_matches_to_editions(
    warehouse: Tables, history: DataFrame, *keep: str
) -> DataFrame:
    """Map each ``match_id`` to its tournament's public ``tourney_id``, or null if there is none."""
    editions = link_to_history(warehouse["tournaments"], history).select(
        "tournament_id", "tourney_id"
    )
    return lookup(warehouse["matches"], editions, ["tournament_id"]).select(
        "match_id", "tourney_id", *keep
    )


def _map_to_public_ids(
    warehouse: Tables, registry: DataFrame, history: DataFrame
) -> DataFrame:
    players = warehouse["players"]
    link_cols = ["player_id", "registry_id"]
    links = (
        players.select(*link_cols)
        .unionAll(propose_links(players, registry).select(*link_cols))
        .dropna()
    )
    by_match = lookup(
        appearances(warehouse["match_players"]), links, ["player_id"]
    ).groupBy("match_id")
    # In a two-player match, the max and min structs are the two players, and a sole winner is the max.
    player_result = F.struct("won", "registry_id")
    pairs = by_match.agg(
        F.count("*").alias("players"),
        F.max(player_result).alias("a"),
        F.min(player_result).alias("b"),
    )
    pairs = pairs.filter("players = 2").selectExpr(
        "match_id",
        "a.won IS TRUE AND b.won IS NOT TRUE AS is_decided",
        "a.registry_id AS player_a",
        "b.registry_id AS player_b",
    )
    matches = _map_matches_to_editions(warehouse, history, "start_time", "score")
    return matches.join(pairs, "match_id", "left").selectExpr(
        "*",
        "if(is_decided, player_a, NULL) AS winner_id",
        "if(is_decided, player_b, NULL) AS loser_id",
    )


def _with_meeting_number(
    matches: DataFrame, player_a_col: str, player_b_col: str, *order: Column | str
) -> DataFrame:
    """Number each player pair's meetings per edition (small partitions). ``order`` must end with the row id."""
    valid = matches.dropna(subset=["tourney_id", player_a_col, player_b_col])
    keyed = valid.withColumns(
        {
            "lower_id": F.least(player_a_col, player_b_col),
            "higher_id": F.greatest(player_a_col, player_b_col),
        }
    )
    meeting_number = F.row_number().over(Window.partitionBy(*_MEETING).orderBy(*order))
    return keyed.select(order[-1], *_MEETING, meeting_number.alias("nth"))


def unify_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the warehouse and the public history into one match table, write it and return it.

    This extends player careers back before the start of the feed without double-counting matches.
    """
    history = read_table(spark, data_dir, "match_history")
    matches = unify_matches(
        read_warehouse(spark, data_dir), read_registry(spark, data_dir), history
    )
    store = TableStore(
        spark, new_run_path(spark, "unified"), {"matches": matches.schema.toNullable()}
    )
    store.commit({"matches": Replace(matches)})
    return store.read("matches")


def link_players_by_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify unlinked stored players from their opponents.

    Player names are not used, so this handles misspellings and disambiguates shared names. Nothing is written.
    """
    return infer_links_from_opponents(
        read_warehouse(spark, data_dir), read_table(spark, data_dir, "match_history")
    )
