"""Backfill historical data in a single batch or in resumable, checkpointed batches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.plans.feeds.landing import LandingZone
from matchflow.plans.fixtures.normalize import FixtureBatch
from matchflow.plans.fixtures.overview import (
    build_match_overview,
    with_participant_totals,
)
from matchflow.plans.fixtures.rows import filter_latest_snapshots
from matchflow.plans.warehouse.daily import landed_batch
from matchflow.plans.warehouse.loads import warehouse_copy
from matchflow.schemas import BIGINT, DATE, INT, NORMALIZED_SCHEMAS, schema
from matchflow.session import new_run_path
from matchflow.sinks.database import Database
from matchflow.sinks.table_store import Append, TableStore
from matchflow.sinks.warehouse import LoadMode, Warehouse, build_load_changes
from matchflow.sources.days import DayRange
from matchflow.sources.tables import read_table

BACKFILL_SCHEMAS = NORMALIZED_SCHEMAS | {
    "matches": schema(NORMALIZED_SCHEMAS["matches"], request_date=DATE),
    "committed_days": schema(request_date=DATE, run=INT, source_rows=BIGINT),
}
DAYS_PER_COMMIT = 50


def run_backfill(
    responses: DataFrame,
    days: DayRange,
    zone: LandingZone,
    warehouse: Warehouse | Database,
    mode: LoadMode = LoadMode.REPLACE_MATCHES,
    freshest_wins: bool = False,
) -> None:
    """Ingest and load a date range as one batch. The latest date takes precedence on conflict."""
    with landed_batch(responses, days, zone, freshest_wins) as batch:
        warehouse.load(batch.tables(), mode)


class ResumableBackfill(TableStore):
    """Backfill five tables in reverse chronological order, checkpointing completed dates.

    The checkpoint is committed atomically with the data, so after an interruption a date is either fully loaded
    and checkpointed, or neither. Each batch is older than the previous one, so it only appends new keys.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, BACKFILL_SCHEMAS)

    def run(
        self,
        fixtures: DataFrame,
        days: DayRange,
        days_per_commit: int = DAYS_PER_COMMIT,
        stop_after_days: int | None = None,
    ) -> None:
        """Load the uncommitted dates, limited to the latest ``stop_after_days`` if set."""
        run_id_by_day = dict(
            self.read("committed_days").select("request_date", "run").collect()
        )
        pending_days = [day for day in days.newest_first() if day not in run_id_by_day][
            :stop_after_days
        ]
        if pending_days and run_id_by_day and pending_days[0] > min(run_id_by_day):
            raise ValueError(
                f"{pending_days[0]} is newer than days that are already loaded; a backfill only goes back."
            )
        run_id = max(run_id_by_day.values(), default=0) + 1
        for start in range(0, len(pending_days), days_per_commit):
            self._load(fixtures, pending_days[start : start + days_per_commit], run_id)

    def report(self) -> DataFrame:
        """Return each committed date with the number of matches and participants loaded from it."""
        daily_counts = (
            with_participant_totals(self.read("matches"), self.read("match_players"))
            .groupBy("request_date")
            .agg(
                F.count("match_id").alias("matches"),
                F.sum("participants").alias("participants"),
            )
        )
        return (
            self.read("committed_days")
            .join(daily_counts, "request_date", "left")
            .fillna(0)
        )

    def _load(self, fixtures: DataFrame, days: Sequence[dt.date], run_id: int) -> None:
        rows = filter_latest_snapshots(
            fixtures.filter(F.col("request_date").isin(*days))
        )
        checkpoint_rows = (
            self.spark.range(1)
            .select(
                F.explode(F.lit(list(days))).alias("request_date"),
                F.lit(run_id).alias("run"),
            )
            .join(
                rows.groupBy("request_date").agg(F.count("*").alias("source_rows")),
                "request_date",
                "left",
            )
            .fillna(0)
        )
        changes = build_load_changes(
            self, FixtureBatch(rows, newest_first=True).tables(), LoadMode.APPEND
        )
        self.commit(changes | {"committed_days": Append(checkpoint_rows)})


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last 100 days of responses into the stored tables and return the match overview.

    One batch replaces 100 daily runs. Stored matches that do not appear in those responses are preserved.
    """
    responses = read_table(spark, data_dir, "api_responses")
    root = new_run_path(spark, "backfill")
    warehouse = warehouse_copy(spark, data_dir, root=f"{root}/warehouse")
    run_backfill(
        responses,
        DayRange.ending_with_newest(responses),
        LandingZone(spark, f"{root}/landing"),
        warehouse,
    )
    return build_match_overview(warehouse.read_all())


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 100 days of snapshots, stopping halfway and resuming from the checkpoint.

    Demonstrates that each date is loaded exactly once across a restart. Returns one row per date, with the run
    that committed it.
    """
    fixtures = read_table(spark, data_dir, "fixtures")
    days = DayRange.ending_with_newest(fixtures)
    root = new_run_path(spark, "resumable-backfill")
    ResumableBackfill(spark, root).run(fixtures, days, stop_after_days=days.days // 2)
    resumed_backfill = ResumableBackfill(spark, root)
    resumed_backfill.run(fixtures, days)
    return resumed_backfill.report()
