"""Daily pipeline: ingest a date's responses, normalize and export its fixtures, and load the warehouse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.errors import NoSnapshotError
from matchflow.plans.feeds.fetch import filter_daily_responses
from matchflow.plans.feeds.landing import LandingZone
from matchflow.plans.feeds.unwrap import extract_endpoint_records
from matchflow.plans.fixtures.normalize import FixtureBatch
from matchflow.plans.fixtures.overview import build_match_overview
from matchflow.plans.warehouse.loads import warehouse_copy
from matchflow.schemas import FIXTURES_ENDPOINT, NORMALIZED_SCHEMAS
from matchflow.session import cached, new_run_path, scratch_table
from matchflow.sinks.csv_export import CsvExport, export_csv
from matchflow.sinks.database import Database
from matchflow.sinks.warehouse import LoadMode, Warehouse
from matchflow.sources.days import DayRange
from matchflow.sources.tables import read_table

RECENT_DAYS = 3


def build_fixture_batch(rows: DataFrame, freshest_wins: bool = False) -> FixtureBatch:
    """Build a batch from fixture rows, giving precedence to the latest date.

    A date's responses are combined into one snapshot, so a match in several responses appears several times,
    oldest first. With ``freshest_wins``, it is taken only from the latest response that contains it.
    """
    if freshest_wins:
        return FixtureBatch(
            rows, ["request_date", "fetched_at", "response_id"], newest_first=True
        )
    return FixtureBatch(rows, position=["response_id", "src_row"], newest_first=True)


@contextmanager
def landed_batch(
    responses: DataFrame, days: DayRange, zone: LandingZone, freshest_wins: bool = False
) -> Iterator[FixtureBatch]:
    """Ingest fixtures and odds for ``days`` and yield a fixture batch from each request's latest valid response.

    A rejected response only adds a row to the rejects table, and dates without fixtures add nothing to the batch.
    """
    zone.ingest(filter_daily_responses(responses), days)
    with scratch_table(zone.latest_fixtures(days), "fixture-rows") as rows:
        yield build_fixture_batch(rows, freshest_wins)


def export_and_load(
    batch: FixtureBatch,
    days: DayRange,
    export_root: str,
    warehouse: Warehouse | Database | None,
    mode: LoadMode,
) -> CsvExport:
    """Normalize the batch once for both the CSV export and the load. Raises ``NoSnapshotError`` if it is empty."""
    if batch.rows.isEmpty():
        raise NoSnapshotError(f"The feed gave no fixtures for {days}.")
    tables = {
        name: df.select(*NORMALIZED_SCHEMAS[name].names)
        for name, df in batch.tables().items()
    }
    with cached(*tables.values()):
        export = export_csv(tables, export_root)
        if warehouse:
            warehouse.load(tables, mode)
    return export


def run_day(
    responses: DataFrame,
    day: dt.date,
    zone: LandingZone,
    export_root: str,
    warehouse: Warehouse | Database | None = None,
    mode: LoadMode = LoadMode.REPLACE_MATCHES,
    freshest_wins: bool = False,
) -> CsvExport:
    """Process one date and return its CSV export. The load step is skipped if no ``warehouse`` is given.

    Raises ``NoSnapshotError`` if the date has no fixtures; it never falls back to another date.
    """
    with landed_batch(responses, DayRange(day), zone, freshest_wins) as batch:
        return export_and_load(batch, DayRange(day), export_root, warehouse, mode)


def get_latest_fixture_date(responses: DataFrame) -> dt.date:
    """Return the latest request date with fixtures. Older responses are parsed only if recent ones have none."""
    recent_days = DayRange.ending_with_newest(responses, RECENT_DAYS)
    for candidates in (recent_days.select(responses), responses):
        fixture_records = extract_endpoint_records(
            candidates, FIXTURES_ENDPOINT
        ).filter("member_name IS NULL")
        if day := fixture_records.agg(F.max("request_date")).first()[0]:
            return day
    raise NoSnapshotError("No response holds any fixtures.")


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the latest date with fixtures, overwriting all stored facts, and return the match overview.

    Calls ``run_day`` on a copy of the stored tables to ingest, normalize, export to CSV and load.
    """
    responses = read_table(spark, data_dir, "api_responses")
    day = get_latest_fixture_date(responses)
    root = new_run_path(spark, "daily")
    warehouse = warehouse_copy(spark, data_dir, root=f"{root}/warehouse")
    run_day(
        responses,
        day,
        LandingZone(spark, f"{root}/landing"),
        f"{root}/export",
        warehouse,
        LoadMode.REPLACE,
    )
    return build_match_overview(warehouse.read_all())
