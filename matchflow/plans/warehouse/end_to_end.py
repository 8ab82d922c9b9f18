"""End-to-end pipelines from the feed to the warehouse."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.errors import NoSnapshotError
from matchflow.operators.joins import lookup, null_safe_semi_join
from matchflow.plans.feeds.fetch import (
    Feed,
    ReplayClient,
    ResponseLog,
    filter_daily_responses,
    build_daily_requests,
)
from matchflow.plans.feeds.landing import LandingZone
from matchflow.plans.fixtures.normalize import FixtureBatch
from matchflow.plans.fixtures.overview import (
    build_match_overview,
    with_participant_totals,
    with_statistic_totals,
)
from matchflow.plans.warehouse.daily import build_fixture_batch, export_and_load
from matchflow.plans.warehouse.loads import warehouse_copy
from matchflow.plans.warehouse.refresh import (
    open_matches,
    filter_requests_for_open_matches,
    build_result_requests,
)
from matchflow.schemas import FIRST_PLAYER, REQUESTS_SCHEMA, SECOND_PLAYER
from matchflow.session import materialize, new_run_path, scratch_table
from matchflow.sinks.csv_export import CsvExport
from matchflow.sinks.database import Database
from matchflow.sinks.warehouse import LoadMode, Warehouse
from matchflow.sources.days import DayRange
from matchflow.sources.tables import read_table

RECENCY_ORDER = ["fetched_at", "response_id"]


def run_from_feed(
    spark: SparkSession,
    root: str,
    feed: Feed,
    days: DayRange,
    warehouse: Warehouse | Database | None = None,
    mode: LoadMode = LoadMode.REPLACE_MATCHES,
) -> CsvExport:
    """Fetch and ingest fixtures and odds for a date range, then normalize, export and load the fixtures.

    Responses, snapshots and the export are written under ``root``. Only this run's responses are used. If they
    contain no fixtures, ``NoSnapshotError`` is raised and the export and warehouse are left unchanged.
    """
    requests = (
        days.select(filter_daily_responses(feed.requests()))
        if isinstance(feed, ReplayClient)
        else build_daily_requests(spark, days)
    )
    with _fetch_fixtures(root, feed, requests) as rows:
        return export_and_load(
            build_fixture_batch(rows), days, f"{root}/daily_export", warehouse, mode
        )


def refresh_results(
    root: str, feed: Feed, warehouse: Warehouse | Database, days: DayRange | None = None
) -> DataFrame:
    """Refetch stored matches without a winner and load those whose latest response has one.

    Returns each open ``match_id`` with its ``outcome``: ``refreshed``, ``pending`` (still undecided),
    ``undated`` (no date to request) or ``unanswered``. ``days`` limits the requests to a date range.
    """
    spark = warehouse.spark
    stored_tables = {
        name: warehouse.read(name) for name in ("matches", "match_players")
    }
    undecided_matches = materialize(open_matches(stored_tables), "open-matches")
    if isinstance(feed, ReplayClient):
        requests = filter_requests_for_open_matches(undecided_matches, feed.requests())
    else:
        requests = build_result_requests(
            undecided_matches, ResponseLog(spark, f"{root}/responses").responses()
        )
    requests = (
        (days.select(requests) if days else requests)
        .dropna(subset=["request_date"])
        .select(*REQUESTS_SCHEMA.names)
    )

    with _fetch_fixtures(root, feed, requests) as rows:
        open_match_rows = null_safe_semi_join(
            rows, undecided_matches.selectExpr("match_id AS event_key"), ["event_key"]
        )
        has_winner = (
            F.count_if(F.col("event_winner").isin(FIRST_PLAYER, SECOND_PLAYER)) > 0
        )
        match_responses = open_match_rows.groupBy("event_key", *RECENCY_ORDER).agg(
            has_winner.alias("has_winner")
        )
        latest_responses = match_responses.groupBy("event_key").agg(
            F.max(F.struct(*RECENCY_ORDER, "has_winner")).alias("answer")
        )
        latest_responses = materialize(
            latest_responses.select("event_key", "answer.*"), "freshest-answers"
        )
        results = null_safe_semi_join(
            rows, latest_responses.filter("has_winner"), ["event_key", *RECENCY_ORDER]
        )
        with scratch_table(results, "late-results") as staged_results:
            batch = FixtureBatch(staged_results, RECENCY_ORDER, newest_first=True)
            warehouse.load(batch.tables(), LoadMode.REPLACE_MATCHES)

    outcome = (
        F.when(F.col("has_winner"), "refreshed")
        .when(F.isnotnull("has_winner"), "pending")
        .when(F.isnull("request_date"), "undated")
        .otherwise("unanswered")
    )
    winner_flags = latest_responses.selectExpr("event_key AS match_id", "has_winner")
    return undecided_matches.join(winner_flags, "match_id", "left").select(
        "match_id", outcome.alias("outcome")
    )


@contextmanager
def _fetch_fixtures(root: str, feed: Feed, requests: DataFrame) -> Iterator[DataFrame]:
    """Send the requests, log and ingest the responses, and yield their fixture rows."""
    zone = LandingZone(requests.sparkSession, f"{root}/landing")
    responses = ResponseLog(requests.sparkSession, f"{root}/responses").fetch(
        requests, feed
    )
    zone.ingest(responses)
    with scratch_table(
        zone.fixtures_of(responses, DayRange.spanning(responses)), "fixture-rows"
    ) as rows:
        yield rows


def fetch_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feed into a copy of the warehouse in one run and return the match overview.

    Fetches all recorded dates and overwrites the stored facts. ``exported_participants`` is counted from the
    CSV files, so it can be used to reconcile the export with the warehouse.
    """
    feed = ReplayClient(read_table(spark, data_dir, "api_responses"))
    if not (days := DayRange.spanning(feed.responses)):
        raise NoSnapshotError("There are no recorded responses.")
    root = new_run_path(spark, "end-to-end")
    warehouse = warehouse_copy(spark, data_dir, root=f"{root}/warehouse")
    export = run_from_feed(spark, root, feed, days, warehouse, LoadMode.REPLACE)
    exported_counts = (
        export.read("match_players")
        .groupBy("match_id")
        .agg(F.count("*").alias("exported_participants"))
    )
    return lookup(
        build_match_overview(warehouse.read_all()), exported_counts, ["match_id"]
    ).fillna(0, ["exported_participants"])


def refresh_open_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving results from the recorded feed into a copy of the warehouse.

    Returns one row per match originally stored without a winner, with its refresh outcome and post-refresh facts.
    """
    root = new_run_path(spark, "refresh")
    warehouse = warehouse_copy(spark, data_dir, root=f"{root}/warehouse")
    outcomes = refresh_results(
        root, ReplayClient(read_table(spark, data_dir, "api_responses")), warehouse
    )
    matches = outcomes.join(
        warehouse.read("matches").select("match_id", "score", "start_time"), "match_id"
    )
    matches = with_participant_totals(matches, warehouse.read("match_players"))
    return with_statistic_totals(matches, warehouse.read("match_player_stats"))
