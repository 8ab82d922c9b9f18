"""Audits for ambiguous registry names and conflicts in existing registry links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.rows import matching_labels
from matchflow.functions.text import normalize_name
from matchflow.operators.joins import lookup
from matchflow.plans.registry.records import read_registry
from matchflow.schemas import PLAYER_ATTRIBUTES
from matchflow.sources.tables import read_table


def find_ambiguous_names(players: DataFrame, registry: DataFrame) -> DataFrame:
    """Return abbreviated names shared by multiple registry entries, with counts of affected stored players.

    Entries and players are unioned and aggregated by name and registry id, which avoids a skewed join on common names.
    """
    entries = registry.select(
        "name_key", "registry_id", "nationality", F.lit(True).alias("is_entry")
    )
    player_names = players.select(
        normalize_name("full_name"), "registry_id", F.lit(None), F.lit(False)
    )
    counts_by_id = (
        entries.unionAll(player_names)
        .groupBy("name_key", "registry_id")
        .agg(
            F.expr("max(if(is_entry, registry_id, NULL)) AS entry_id"),
            F.expr("max(nationality) AS nationality"),
            F.expr("count_if(NOT is_entry) AS players"),
        )
    )
    counts_by_name = counts_by_id.groupBy("name_key").agg(
        F.expr("count(entry_id) AS candidates"),
        F.expr("min(entry_id) AS chosen_id"),
        F.expr("count(DISTINCT nationality) AS countries"),
        F.expr("sum(nvl2(registry_id, 0, players)) AS unlinked_players"),
        F.expr(
            "sum(nvl2(registry_id, players, 0)) - min_by(players, entry_id) AS linked_elsewhere"
        ),
    )
    return counts_by_name.filter("candidates > 1 AND name_key IS NOT NULL")


def find_link_conflicts(players: DataFrame, registry: DataFrame) -> DataFrame:
    """Return links that are orphaned, shared by multiple players, or have mismatched non-null values."""
    linked = players.filter("registry_id IS NOT NULL")
    link_counts = linked.groupBy("registry_id").agg(F.count("*").alias("holders"))
    entries = registry.select(
        "registry_id", F.struct("name_key", *PLAYER_ATTRIBUTES).alias("entry")
    )
    entry = F.col("entry")
    checks = {
        "unknown_id": entry.isNull(),
        "shared_id": F.col("holders") > 1,
        "name": normalize_name("full_name") != entry["name_key"],
        **{name: F.col(name) != entry[name] for name in PLAYER_ATTRIBUTES},
    }
    return lookup(
        linked, link_counts.join(entries, "registry_id", "left"), ["registry_id"]
    ).select(
        "player_id", F.explode(matching_labels(checks)).alias("conflict"), "registry_id"
    )


def ambiguous_registry_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the names that match multiple registry entries during enrichment.

    Enrichment picks the lowest id, which may be wrong. The counts show how many stored players each name affects.
    """
    return find_ambiguous_names(
        read_table(spark, data_dir, "stored_players"), read_registry(spark, data_dir)
    )


def registry_link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the registry links of the stored players.

    Returns one row per player and conflict. Multiple conflicts for one player suggest a link to the wrong person.
    """
    return find_link_conflicts(
        read_table(spark, data_dir, "stored_players"), read_registry(spark, data_dir)
    )
