"""Standardize tournament names and link feed tournaments to a public match history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.dates import compact_date
from matchflow.functions.rows import pushdown_barrier
from matchflow.functions.text import empty_as_null, folded_words
from matchflow.operators.dedup import first_per_key, reverse
from matchflow.operators.joins import lookup, hint_shuffle_join
from matchflow.session import materialize
from matchflow.sources.tables import read_table

# Tour and event-type words, ignored when matching because sources include them inconsistently.
GENERIC_WORDS = [
    "atp",
    "wta",
    "itf",
    "challenger",
    "championships",
    "classic",
    "cup",
    "masters",
    "open",
    "trophy",
]
EDITION_DAYS = 7
MAX_DAYS_APART = 14
HISTORY_COLUMNS = ("tourney_id", "tourney_name", "tourney_date")


def select_canonical_names(id_name_pairs: DataFrame) -> DataFrame:
    """Map each distinct ``tournament_id, name`` pair to the spelling used by the most editions of that name."""
    distinct_pairs = id_name_pairs.filter("tournament_id != ''").distinct()
    keyed_names = distinct_pairs.select(
        "*", pushdown_barrier(name_key=folded_words("name"))
    ).filter("name_key IS NOT NULL")
    keyed_names = materialize(keyed_names, "tournament-names")
    canonical_names = (
        keyed_names.groupBy("name_key", "name")
        .count()
        .groupBy("name_key")
        .agg(
            F.min_by("name", F.struct(reverse("count"), "name")).alias("standard_name")
        )
    )
    edition_counts = keyed_names.groupBy("name_key").agg(
        F.count_distinct("tournament_id").alias("editions")
    )
    return lookup(
        keyed_names, canonical_names.join(edition_counts, "name_key"), ["name_key"]
    )


def link_to_history(
    tournaments: DataFrame, history: DataFrame, max_days_apart: int = MAX_DAYS_APART
) -> DataFrame:
    """Link each tournament to the nearest edition with the same name in a public match history, if any.

    ``history`` has one row per match with ``tourney_id``, ``tourney_name`` and ``tourney_date`` (the
    first day of the edition's week as ``yyyyMMdd``). ``days_apart`` is the number of days by which
    ``first_seen_date`` falls outside that week. Name matching ignores case, accents, punctuation, word order
    and generic words. Each name and date is joined only to nearby weeks, which avoids a Cartesian product
    between the editions of a daily event. Ties are broken by the lowest ``tourney_id``.
    """
    editions = (
        history.select(*HISTORY_COLUMNS)
        .distinct()
        .select(
            "tourney_id",
            "tourney_name",
            compact_date(F.col("tourney_date")).alias("tourney_date"),
            pushdown_barrier(place=_distinctive_words("tourney_name")),
        )
    )
    edition_keys = ["place", "tourney_date"]
    deduplicated_editions = first_per_key(
        editions.dropna(), edition_keys, ["tourney_id", "tourney_name"]
    )
    keyed_tournaments = tournaments.select(
        "tournament_id",
        "first_seen_date",
        pushdown_barrier(place=_distinctive_words("name")),
    )
    join_keys = ["place", "first_seen_date"]
    nearest_first = ["days_apart", "tourney_id", "tourney_date"]
    candidates = _find_candidate_editions(
        keyed_tournaments.select(*join_keys).distinct(),
        deduplicated_editions,
        max_days_apart,
    )
    linked = lookup(
        hint_shuffle_join(keyed_tournaments),
        first_per_key(candidates, join_keys, nearest_first),
        join_keys,
        "inner",
    )
    nearest_editions = first_per_key(
        linked.drop(*join_keys), ["tournament_id"], nearest_first
    )
    return tournaments.join(nearest_editions, "tournament_id", "left").select(
        "tournament_id",
        "name",
        "tourney_id",
        "tourney_name",
        "tourney_date",
        "days_apart",
    )


def _find_candidate_editions(
    lookup_keys: DataFrame, editions: DataFrame, max_days_apart: int
) -> DataFrame:
    """Return editions within ``max_days_apart`` for each ``place`` and ``first_seen_date``, with ``days_apart``.

    This is a binned range join. Bins are as wide as the search window, so each lookup key probes at most two.
    Each side has at most one row per place and date, which bounds the join fan-out within a bin.
    """
    last_day_offset = EDITION_DAYS - 1

    def date_bin(day: Column | str) -> Column:
        return F.floor(F.unix_date(day) / (EDITION_DAYS + 2 * max_days_apart))

    first_seen = F.col("first_seen_date")
    bins = F.sequence(
        date_bin(F.date_sub(first_seen, last_day_offset + max_days_apart)),
        date_bin(F.date_add(first_seen, max_days_apart)),
    )
    binned_keys = hint_shuffle_join(lookup_keys.withColumn("period", F.explode(bins)))
    candidates = lookup(
        binned_keys,
        editions.withColumn("period", date_bin("tourney_date")),
        ["place", "period"],
        "inner",
    )
    days_since_start = F.datediff(first_seen, "tourney_date")
    days_apart = F.greatest(
        -days_since_start, F.lit(0), days_since_start - last_day_offset
    )
    in_range = candidates.filter(
        days_since_start.between(-max_days_apart, last_day_offset + max_days_apart)
    )
    return in_range.select(
        *lookup_keys.columns, *HISTORY_COLUMNS, days_apart.alias("days_apart")
    )


def _distinctive_words(column_name: str) -> Column:
    words = F.array_except(
        F.split(folded_words(column_name), " "), F.lit(GENERIC_WORDS)
    )
    return empty_as_null(F.array_join(F.sort_array(words), " "))


def standardize_tournament_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical spelling of every tournament name in the warehouse and the snapshots.

    Each edition has its own ID and often its own spelling. ``name_key`` groups editions of the same tournament.
    """
    stored_names = read_table(spark, data_dir, "stored_tournaments").select(
        "tournament_id", "name"
    )
    snapshot_names = read_table(spark, data_dir, "fixtures").select(
        "tournament_key", "tournament_name"
    )
    return select_canonical_names(stored_names.unionAll(snapshot_names))


def link_tournaments_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored tournament with its matching edition in the public match history, if any.

    The history does not use the feed's IDs, so this mapping is needed to compare matches across the two sources.
    """
    tournaments = read_table(spark, data_dir, "stored_tournaments")
    return link_to_history(tournaments, read_table(spark, data_dir, "match_history"))
