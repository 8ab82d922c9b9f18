"""Directory layout and scheduler entry points for one deployment of the pipeline."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.plans.feeds.fetch import (
    Feed,
    ResponseLog,
    build_daily_requests,
    build_player_requests,
    build_warehouse_requests,
)
from matchflow.plans.feeds.landing import LandingZone
from matchflow.plans.feeds.monitoring import open_requests
from matchflow.plans.feeds.unwrap import extract_endpoint_records, get_latest_profiles
from matchflow.plans.fixtures.legacy import legacy_batch, get_latest_file
from matchflow.plans.registry.enrich import sync_registry
from matchflow.plans.registry.tournaments import HISTORY_COLUMNS, link_to_history
from matchflow.plans.warehouse.backfill import run_backfill
from matchflow.plans.warehouse.daily import run_day
from matchflow.plans.warehouse.end_to_end import refresh_results, run_from_feed
from matchflow.plans.warehouse.refresh import (
    fill_missing_player_attributes,
    open_matches,
    build_result_requests,
)
from matchflow.schemas import PLAYERS_ENDPOINT, REQUESTS_SCHEMA, WAREHOUSE_SCHEMAS
from matchflow.sinks.csv_export import CsvExport, export_csv
from matchflow.sinks.database import Database
from matchflow.sinks.warehouse import LoadMode, Warehouse
from matchflow.sources.api import FeedClient
from matchflow.sources.csv_files import read_folder, scan_csv
from matchflow.sources.days import DayRange


@dataclass(frozen=True)
class Workspace:
    """Manages the ``responses``, ``landing``, ``warehouse``, ``daily_export`` and ``export`` folders under ``root``.

    If ``database`` is set, the five tables are stored there instead of in the ``warehouse`` folder. When several
    responses for a day contain a match, the latest is used; if ``freshest_wins`` is False they are combined, oldest first.
    """

    spark: SparkSession
    root: str
    database: Database | None = None
    freshest_wins: bool = True

    def response_log(self) -> ResponseLog:
        return ResponseLog(self.spark, f"{self.root}/responses")

    def landing(self) -> LandingZone:
        return LandingZone(self.spark, f"{self.root}/landing")

    def warehouse(self) -> Warehouse | Database:
        return self.database or Warehouse(self.spark, f"{self.root}/warehouse")

    def tables(self) -> dict[str, DataFrame]:
        """Return the five current warehouse tables keyed by name, as reports and models expect them."""
        warehouse = self.warehouse()
        return {name: warehouse.read(name) for name in WAREHOUSE_SCHEMAS}

    def fetch(
        self,
        client: FeedClient,
        days: DayRange,
        tournament_key: str | None = None,
        player_key: str | None = None,
    ) -> None:
        """Fetch fixtures and odds for each day, plus a player profile if ``player_key`` is given."""
        requests = build_daily_requests(self.spark, days, tournament_key)
        if player_key:
            player_ids = self.spark.range(1).select(
                F.lit(player_key).alias("player_id")
            )
            requests = requests.unionByName(build_player_requests(player_ids, days))
        self.response_log().fetch(requests, client)

    def fetch_stored(self, client: FeedClient, days: DayRange) -> None:
        """Fetch data for each day, each stored tournament over the full date range, and every stored player."""
        warehouse = self.warehouse()
        requests = build_warehouse_requests(
            warehouse.read("tournaments"), warehouse.read("players"), days
        )
        self.response_log().fetch(requests, client)

    def fetch_gaps(self, client: FeedClient, days: DayRange) -> None:
        """Send only the requests that have no accepted response yet."""
        log = self.response_log()
        log.fetch(
            open_requests(log.responses(), days).select(*REQUESTS_SCHEMA.names), client
        )

    def fetch_results(self, client: FeedClient, days: DayRange) -> None:
        """Fetch only the days with stored matches that have no winner yet."""
        log = self.response_log()
        requests = build_result_requests(open_matches(self.tables()), log.responses())
        log.fetch(days.select(requests).select(*REQUESTS_SCHEMA.names), client)

    def run(
        self,
        feed: Feed,
        days: DayRange,
        load: bool = True,
        mode: LoadMode = LoadMode.REPLACE_MATCHES,
    ) -> CsvExport:
        """Fetch, land, normalise, export and optionally load a date range, and return the export."""
        return run_from_feed(
            self.spark, self.root, feed, days, self.warehouse() if load else None, mode
        )

    def refresh(self, feed: Feed, days: DayRange | None = None) -> DataFrame:
        """Fetch and load results for matches that have no winner yet, and return the outcome for each match."""
        return refresh_results(self.root, feed, self.warehouse(), days)

    def ingest(
        self,
        days: DayRange | None,
        tournament_key: str | None = None,
        player_key: str | None = None,
    ) -> None:
        """Incrementally ingest recorded responses into the landing zone."""
        self.landing().ingest(
            self.response_log().responses(), days, tournament_key, player_key
        )

    def daily(
        self, day: dt.date, load: bool, mode: LoadMode = LoadMode.REPLACE_MATCHES
    ) -> CsvExport:
        """Land, normalise, export and optionally load one day's recorded responses, and return the export."""
        target = self.warehouse() if load else None
        responses = self.response_log().responses()
        export_root = f"{self.root}/daily_export"
        return run_day(
            responses,
            day,
            self.landing(),
            export_root,
            target,
            mode,
            self.freshest_wins,
        )

    def backfill(
        self, days: DayRange, mode: LoadMode = LoadMode.REPLACE_MATCHES
    ) -> None:
        """Land and load the recorded responses for a date range as one batch."""
        run_backfill(
            self.response_log().responses(),
            days,
            self.landing(),
            self.warehouse(),
            mode,
            self.freshest_wins,
        )

    def load_csv(
        self,
        folder: str,
        latest_only: bool = False,
        mode: LoadMode = LoadMode.REPLACE_MATCHES,
    ) -> None:
        """Load a folder of ``fixtures_*.csv`` snapshots, or only the most recently modified one."""
        files = read_folder(self.spark, folder)
        with legacy_batch(get_latest_file(files) if latest_only else files) as batch:
            self.warehouse().load(batch.tables(), mode)

    def enrich(self, source: str) -> int:
        """Link unlinked players to the registry at a file, folder, glob pattern or URL; return the number linked."""
        return sync_registry(self.warehouse(), source)

    def apply_profiles(self) -> None:
        """Fill missing player attributes from the recorded player profiles."""
        warehouse = self.warehouse()
        profiles = get_latest_profiles(
            extract_endpoint_records(self.response_log().responses(), PLAYERS_ENDPOINT)
        )
        warehouse.update_players(
            fill_missing_player_attributes(warehouse.read("players"), profiles)
        )

    def link_history(self, folder: str) -> DataFrame:
        """Link each stored tournament to its edition in a folder of public ``matches_*.csv`` history files."""
        history = scan_csv(read_folder(self.spark, folder), "matches_", HISTORY_COLUMNS)
        return link_to_history(self.warehouse().read("tournaments"), history)

    def export(self) -> CsvExport:
        """Export the whole warehouse as CSV."""
        return export_csv(self.tables(), f"{self.root}/export")
