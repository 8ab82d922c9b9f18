"""Fuzzy registry matching that tolerates accents, punctuation, unabbreviated names and single-character typos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.rows import pushdown_barrier
from matchflow.functions.text import folded_name
from matchflow.operators.dedup import first_per_key
from matchflow.operators.fuzzy import join_within_one_edit
from matchflow.operators.joins import lookup
from matchflow.plans.registry.records import read_registry
from matchflow.sources.tables import read_table


def explode_name_variants(registry: DataFrame) -> DataFrame:
    """Return one row per entry and normalized name variant (``form``): the ``short_form`` and the full name."""
    normalized = registry.select(
        "*",
        pushdown_barrier(
            given=folded_name("first_name"), family=folded_name("last_name")
        ),
    )
    short_form = F.concat(F.substring("given", 1, 1), "family")
    variants = F.array_distinct(F.array(short_form, F.concat("given", "family")))
    return normalized.dropna(subset=["given", "family"]).select(
        *registry.columns,
        short_form.alias("short_form"),
        F.explode(variants).alias("form"),
    )


def get_unlinked_names(players: DataFrame) -> DataFrame:
    """Return unlinked players with their normalized name (``folded``), dropping names with no letters or digits."""
    unlinked = players.filter("registry_id IS NULL").drop("registry_id")
    return unlinked.select(
        "*", pushdown_barrier(folded=folded_name("full_name"))
    ).filter("folded IS NOT NULL")


def find_nearest_entries(players: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each unlinked player's closest registry entry within edit distance 1, with the candidate count.

    Both sides are deduplicated by spelling first, so a common name is compared only once.
    """
    unlinked = get_unlinked_names(players).select("player_id", "folded")
    # Group entries by spelling. Keep the short form's length so an entry matching on both variants is counted once.
    variants = (
        explode_name_variants(registry)
        .groupBy("form", F.length("short_form").alias("short_length"))
        .agg(F.count("*").alias("entries"), F.min("registry_id").alias("registry_id"))
    )
    matches = join_within_one_edit(unlinked.select("folded"), variants)
    short_form = "concat(left(form, 1), right(form, short_length - 1))"
    is_duplicate = (
        f"length(form) > short_length AND levenshtein(folded, {short_form}, 1) >= 0"
    )
    candidates = matches.selectExpr(
        "folded",
        "registry_id",
        "distance",
        f"if({is_duplicate}, 0, entries) AS entries",
    )
    # Each name has few fuzzy matches, so sorting them before the shuffle would only take memory from the join.
    partitioned = candidates.repartition("folded")
    nearest = first_per_key(
        partitioned,
        ["folded"],
        ["distance", "registry_id"],
        F.sum("entries").alias("candidates"),
    )
    return lookup(unlinked, nearest, ["folded"], "inner").select(
        "player_id", "registry_id", "distance", "candidates"
    )


def fuzzy_registry_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a registry link for every unlinked stored player with a fuzzy match.

    This finds players that exact matching misses. Nothing is written, because links with multiple
    ``candidates`` need manual review.
    """
    return find_nearest_entries(
        read_table(spark, data_dir, "stored_players"), read_registry(spark, data_dir)
    )
