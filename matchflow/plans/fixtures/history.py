"""Fixtures snapshot history: compaction, change data capture and match versioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.errors import NoSnapshotError
from matchflow.functions.dates import snapshot_name
from matchflow.operators.dedup import first_per_key
from matchflow.operators.joins import lookup
from matchflow.operators.partitioning import cluster_by
from matchflow.plans.fixtures.rows import (
    SNAPSHOT_KEYS,
    empty_cells_as_null,
    is_latest_fetch,
)
from matchflow.schemas import FIXTURES_SCHEMA, FIXTURE_FIELDS
from matchflow.session import materialize, new_run_path
from matchflow.sinks.table_store import Replace, TableStore
from matchflow.sources.tables import read_table

COMPARED_FIELDS = sorted(set(FIXTURE_FIELDS) - {"event_key"})
VERSIONED_FIELDS = (
    "event_date",
    "event_time",
    "event_status",
    "event_final_result",
    "event_winner",
)


def compact_history(fixtures: DataFrame, root: str) -> DataFrame:
    """Write each date's latest snapshot under ``root``, partitioned by date, and report what it supersedes."""
    if fixtures.isEmpty():
        raise NoSnapshotError("There is no fixtures snapshot to keep.")
    is_latest = is_latest_fetch(fixtures)
    store = TableStore(
        fixtures.sparkSession,
        root,
        {"fixtures": FIXTURES_SCHEMA},
        {"fixtures": ["request_date"]},
    )
    store.commit(
        {"fixtures": Replace(cluster_by(fixtures.filter(is_latest), "request_date"))}
    )

    retained_counts = (
        store.read("fixtures")
        .groupBy("request_date")
        .agg(F.count("*").alias("kept_rows"))
    )
    daily_stats = fixtures.groupBy("request_date").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.count_distinct("fetched_at").alias("snapshots"),
        F.count("*").alias("all_rows"),
    )
    dropped_match_counts = (
        fixtures.filter("event_key != ''")
        .groupBy("request_date", "event_key")
        .agg(F.max("fetched_at").alias("fetched_at"))
        .filter(~is_latest)
        .groupBy("request_date")
        .agg(F.count("*").alias("lost_matches"))
    )
    return (
        daily_stats.join(retained_counts, "request_date")
        .join(dropped_match_counts, "request_date", "left")
        .select(
            *SNAPSHOT_KEYS,
            snapshot_name(F.lit("fixtures"), F.col("fetched_at")).alias(
                "snapshot_name"
            ),
            "snapshots",
            "kept_rows",
            (F.col("all_rows") - F.col("kept_rows")).alias("superseded_rows"),
            F.zeroifnull("lost_matches").alias("lost_matches"),
        )
    )


def changes(fixtures: DataFrame) -> DataFrame:
    """Return the matches added, removed or changed between consecutive snapshots of each date.

    Each row is emitted as the later state for its own snapshot and the earlier state for the next one.
    A single aggregation can then pair both sides and deduplicate each by lowest ``src_row``.
    """
    match_states = lookup(
        _listings(fixtures, COMPARED_FIELDS), _rank_fetches(fixtures), SNAPSHOT_KEYS
    )
    stacked_states = match_states.selectExpr(
        "request_date",
        "match_id",
        "src_row",
        "state",
        "stack(2, if(is_first, NULL, fetched_at), true, next_fetch, false) AS (fetched_at, is_later)",
    )
    state_pairs = (
        stacked_states.filter("fetched_at IS NOT NULL")
        .groupBy(*SNAPSHOT_KEYS, "match_id")
        .agg(
            F.expr("min_by(state, src_row) FILTER (WHERE NOT is_later) AS earlier"),
            F.expr("min_by(state, src_row) FILTER (WHERE is_later) AS later"),
        )
    )
    changed_cols_sql = ", ".join(
        f"if(earlier.{name} <=> later.{name}, NULL, '{name}')"
        for name in COMPARED_FIELDS
    )
    return state_pairs.filter("earlier IS DISTINCT FROM later").selectExpr(
        *SNAPSHOT_KEYS,
        "match_id",
        "CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"if(change = 'changed', concat_ws(',', {changed_cols_sql}), NULL) AS changed_columns",
    )


def versions(fixtures: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each match's schedule, status and result.

    Rows are deduplicated to the first per match and fetch before windowing, so the size of a window
    partition is bounded by the number of API calls.
    """
    match_window = Window.partitionBy("match_id").orderBy("fetched_at")
    match_states = _listings(fixtures, VERSIONED_FIELDS).drop("request_date")
    observations = first_per_key(
        match_states, ["match_id", "fetched_at"], ["src_row"]
    ).withColumns(
        {
            "position": F.row_number().over(match_window),
            "total": F.count("*").over(
                match_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "unchanged": F.lag("state").over(match_window).eqNullSafe(F.col("state")),
        }
    )
    next_version_position = F.coalesce(
        F.lead("position").over(match_window), F.col("total") + 1
    )
    return observations.filter("NOT unchanged").select(
        "match_id",
        F.row_number().over(match_window).alias("version"),
        "state.*",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(match_window).alias("valid_to"),
        (next_version_position - F.col("position")).alias("sightings"),
    )


def _listings(fixtures: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the rows that have a match key, with ``fields`` packed into a ``state`` struct."""
    return empty_cells_as_null(fixtures.filter("event_key != ''")).select(
        *SNAPSHOT_KEYS,
        F.col("event_key").alias("match_id"),
        "src_row",
        F.struct(*fields).alias("state"),
    )


def _rank_fetches(fixtures: DataFrame) -> DataFrame:
    """Return each fetch with ``is_first`` and ``next_fetch``, computed per request date.

    The result is materialized so that Spark knows its size and can broadcast it.
    """
    date_window = Window.partitionBy("request_date").orderBy("fetched_at")
    sequence_cols = {
        "is_first": F.row_number().over(date_window) == 1,
        "next_fetch": F.lead("fetched_at").over(date_window),
    }
    return materialize(
        fixtures.select(*SNAPSHOT_KEYS).distinct().withColumns(sequence_cols), "fetches"
    )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw history to one snapshot per request date.

    Each date is fetched before, during and after play. ``lost_matches`` counts matches that appear only in
    superseded snapshots.
    """
    return compact_history(
        read_table(spark, data_dir, "fixtures"), new_run_path(spark, "latest-snapshots")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of the matches added, removed or changed by each new snapshot of a date.

    Consumers can read this log instead of diffing full snapshots. Statistics are not compared.
    """
    return changes(read_table(spark, data_dir, "fixtures"))


def match_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every match across all snapshots.

    Supports point-in-time queries. ``valid_to`` is null for the current version.
    """
    return versions(read_table(spark, data_dir, "fixtures"))
