"""Player entity resolution: name aliases and clusters of ids that refer to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.text import normalize_name, repaired_key
from matchflow.operators.dedup import reverse
from matchflow.operators.graph import connected_components
from matchflow.operators.joins import lookup
from matchflow.plans.fixtures.rows import get_named_slots
from matchflow.sources.tables import read_table


def build_aliases(fixtures: DataFrame) -> DataFrame:
    """Return each player's aliases and flag the most frequent, breaking ties by first seen, then sort order."""
    aliases = (
        get_named_slots(fixtures, "fetched_at")
        .groupBy("player_id", F.col("player_name").alias("alias"))
        .agg(
            F.count("*").alias("appearances"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    sort_key = F.struct(reverse("appearances"), "first_seen_at", "alias")
    preferred = aliases.groupBy("player_id").agg(
        F.min_by("alias", sort_key).alias("usual")
    )
    return (
        lookup(aliases, preferred, ["player_id"])
        .withColumn("is_preferred", F.expr("alias = usual"))
        .drop("usual")
    )


def build_identity_clusters(players: DataFrame) -> DataFrame:
    """Cluster player ids transitively connected by a shared registry id, repaired key, or name and birth date.

    Players sharing a match key each get one edge to the group's minimum id, which avoids pairwise edges.
    """
    match_keys = F.array(
        F.col("registry_id").cast("string"),
        repaired_key("player_id"),
        F.concat(
            F.col("birth_date").cast("string"), F.lit(" "), normalize_name("full_name")
        ),
    )
    player_keys = players.select(
        "player_id", F.posexplode(match_keys).alias("kind", "trait")
    ).dropna()
    shared_keys = (
        player_keys.groupBy("kind", "trait")
        .agg(F.min("player_id").alias("least_id"), F.count("*").alias("bearers"))
        .filter("bearers > 1")
    )
    edges = lookup(player_keys, shared_keys, ["kind", "trait"], "inner").select(
        "player_id", "least_id"
    )
    components = connected_components(edges).toDF("player_id", "cluster_id")

    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = players.join(components, "player_id", "left").select(
        "player_id", F.coalesce("cluster_id", "player_id").alias("cluster_id")
    )
    return lookup(members, cluster_sizes, ["cluster_id"]).fillna(1)


def player_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every spelling the feed has used for each player across all snapshots.

    The warehouse keeps the first spelling, which may be a typo. ``is_preferred`` flags the most frequent one.
    """
    return build_aliases(read_table(spark, data_dir, "fixtures"))


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored player with the minimum id and size of their identity cluster.

    Group by ``cluster_id`` instead of ``player_id`` to get a person's complete record.
    """
    return build_identity_clusters(read_table(spark, data_dir, "stored_players"))
