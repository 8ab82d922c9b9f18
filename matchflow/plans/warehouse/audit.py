"""Load audits and data quality checks for a warehouse that does not enforce constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.rows import matching_labels
from matchflow.operators.joins import flag_keys, without_keys_in
from matchflow.plans.fixtures.normalize import FixtureBatch, read_latest_batch
from matchflow.plans.fixtures.rows import winner_key
from matchflow.schemas import TEXT, Tables
from matchflow.session import new_run_path
from matchflow.sinks.table_store import Replace, TableStore
from matchflow.sources.tables import read_warehouse


def compute_daily_counts(batch: FixtureBatch, warehouse: Tables) -> DataFrame:
    """Count the rows each date's snapshot would produce per table if loaded alone, and how many IDs are new."""
    participant_count_sql = (
        "int(first_player_key IS NOT NULL) + int(second_player_key IS NOT NULL)"
    )
    fixture_counts = batch.rows.groupBy("request_date").agg(
        F.expr("count(*) AS fetched_rows"),
        F.expr("count(DISTINCT coalesce(match_id, '')) AS matches"),
        F.expr(f"sum(nvl2(match_id, {participant_count_sql}, 0)) AS participants"),
    )
    stat_counts = (
        batch.measure_values()
        .groupBy("request_date")
        .agg(F.count_distinct("match_id", "player_id").alias("stat_rows"))
    )
    tournaments = (
        batch.rows.select("request_date", "tournament_id").fillna("").distinct()
    )
    table_counts = [
        stat_counts,
        _count_ids_by_date(
            tournaments, warehouse["tournaments"], "tournament_id", "tournaments"
        ),
        _count_ids_by_date(
            batch.players_by_snapshot(), warehouse["players"], "player_id", "players"
        ),
    ]
    counts = reduce(
        lambda left, right: left.join(right, "request_date", "left"),
        table_counts,
        fixture_counts,
    )
    return counts.fillna(0).select(
        "request_date",
        "fetched_rows",
        "matches",
        "tournaments",
        "participants",
        "players",
        "new_players",
        "new_tournaments",
        "stat_rows",
    )


def _count_ids_by_date(
    ids_by_date: DataFrame, stored: DataFrame, key: str, count_column: str
) -> DataFrame:
    first_dates = ids_by_date.groupBy(key).agg(
        F.min("request_date").alias("request_date")
    )
    new_id_dates = without_keys_in(first_dates, stored, [key]).select(
        "request_date", F.lit(True).alias("is_new")
    )
    return (
        new_id_dates.unionAll(ids_by_date.select("request_date", F.lit(False)))
        .groupBy("request_date")
        .agg(
            F.count_if(~F.col("is_new")).alias(count_column),
            F.count_if("is_new").alias(f"new_{count_column}"),
        )
    )


def reconcile(batch: FixtureBatch, warehouse: Tables) -> DataFrame:
    """Count the batch's matches that are missing from the warehouse or stored with a different score or winner."""

    def normalize_score(column_name: str) -> Column:
        return F.coalesce(F.nullif(column_name, F.lit("nan")), F.lit(""))

    source_matches = batch.match_rows(
        "tournament_id",
        "event_final_result",
        "event_winner",
        "first_player_key",
        "second_player_key",
    )
    stored_scores = warehouse["matches"].select(
        "match_id", normalize_score("score").alias("stored_score")
    )
    # The source has at most one winner, so comparing the min and max stored winner IDs tests set equality.
    stored_winners = (
        warehouse["match_players"]
        .filter("is_winner")
        .groupBy("match_id")
        .agg(
            F.min("player_id").alias("least_winner"),
            F.max("player_id").alias("greatest_winner"),
        )
    )
    is_stored = F.col("stored_score").isNotNull()
    same_score = F.col("stored_score") == normalize_score("event_final_result")
    same_winner = F.equal_null("least_winner", winner_key()) & F.equal_null(
        "greatest_winner", winner_key()
    )
    return (
        source_matches.filter("match_id IS NOT NULL")
        .join(stored_scores, "match_id", "left")
        .join(stored_winners, "match_id", "left")
        .groupBy("request_date", "tournament_id")
        .agg(
            F.count("*").alias("source_matches"),
            F.count_if(~is_stored).alias("missing"),
            F.count_if(~same_score).alias("score_differs"),
            F.count_if(is_stored & ~same_winner).alias("winner_differs"),
            F.count_if(same_score & same_winner).alias("in_sync"),
        )
    )


def integrity_problems(warehouse: Tables) -> DataFrame:
    """Find orphaned foreign keys, invalid player or winner counts, and duplicate or conflicting participant rows."""
    matches = warehouse["matches"]
    participants = (
        warehouse["match_players"]
        .groupBy("match_id", "player_id")
        .agg(F.count("*").alias("rows"), F.count_if("is_winner").alias("winning_rows"))
    )
    counts_by_match = participants.groupBy("match_id").agg(
        F.count("*").alias("players"),
        F.count_if(F.col("winning_rows") > 0).alias("winners"),
    )

    flagged_matches = flag_keys(
        matches, warehouse["tournaments"], "tournament_id", "known_tournament"
    )
    match_violations = _find_violations(
        flagged_matches.join(counts_by_match, "match_id", "left").withColumn(
            "player_id", F.lit(None).cast(TEXT)
        ),
        unknown_tournament="NOT known_tournament",
        not_two_players="players IS DISTINCT FROM 2",
        several_winners="winners > 1",
    )
    flagged_participants = flag_keys(participants, matches, "match_id", "known_match")
    participant_violations = _find_violations(
        flag_keys(
            flagged_participants, warehouse["players"], "player_id", "known_player"
        ),
        unknown_match="NOT known_match",
        unknown_player="NOT known_player",
        repeated_participant="rows > 1",
        conflicting_flags="winning_rows > 0 AND winning_rows < rows",
    )
    stat_violations = _find_violations(
        warehouse["match_player_stats"].join(
            participants, ["match_id", "player_id"], "left_anti"
        ),
        stats_without_participant="true",
    )
    return match_violations.unionAll(participant_violations).unionAll(stat_violations)


def _find_violations(df: DataFrame, **conditions: str) -> DataFrame:
    violations = matching_labels(
        {problem: F.expr(condition) for problem, condition in conditions.items()}
    )
    return df.select(F.explode(violations).alias("problem"), "match_id", "player_id")


def load_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the load audit table, with one row per request date.

    Anomalous counts for a date help detect a failed fetch before the data is queried.
    """
    counts = compute_daily_counts(
        read_latest_batch(spark, data_dir),
        read_warehouse(spark, data_dir, "players", "tournaments"),
    )
    store = TableStore(
        spark, new_run_path(spark, "audit"), {"load_audit": counts.schema}
    )
    store.commit({"load_audit": Replace(counts)})
    return store.read("load_audit")


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and stale warehouse matches by request date and tournament.

    A request covers one date and tournament, so each row identifies what to reload.
    """
    return reconcile(
        read_latest_batch(spark, data_dir),
        read_warehouse(spark, data_dir, "matches", "match_players"),
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all integrity violations in the stored tables, by match and player.

    The tables have no key constraints, so this check is needed to catch broken references and conflicting results.
    """
    return integrity_problems(read_warehouse(spark, data_dir))
