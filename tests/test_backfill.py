"""Tests that a backfill produces the same tables regardless of batching or restarts after failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchflow.plans.feeds.landing import LandingZone
from matchflow.plans.warehouse.backfill import ResumableBackfill, run_backfill
from matchflow.plans.warehouse.daily import run_day
from matchflow.schemas import FACT_TABLES, NORMALIZED_SCHEMAS
from matchflow.sinks.warehouse import Warehouse
from matchflow.sources.days import DayRange
from matchflow.sources.tables import read_table
from tests.support import DAY, FAILURE, to_multiset, read_store_contents, day

DAYS = DayRange(DAY, 4)


def test_day_range_counts_back_from_end_date():
    assert DAYS.newest_first() == [DAY, day(-1), day(-2), DAYS.first]
    with pytest.raises(ValueError):
        DayRange(DAY, 0)


def test_backfill_fact_tables_match_sequential_daily_loads(spark, awkward, tmp_path):
    responses_df = read_table(spark, awkward, "api_responses")
    date_range = DayRange(DAY, 2)
    landing_zone = LandingZone(spark, tmp_path / "landing")
    backfill_warehouse, daily_warehouse = (
        Warehouse(spark, tmp_path / name, FACT_TABLES)
        for name in ("at once", "day by day")
    )
    for date in reversed(date_range.newest_first()):
        run_day(responses_df, date, landing_zone, tmp_path / "export", daily_warehouse)
    run_backfill(responses_df, date_range, landing_zone, backfill_warehouse)
    backfilled_tables = read_store_contents(backfill_warehouse)
    assert all(backfilled_tables.values()) and backfilled_tables == read_store_contents(
        daily_warehouse
    )


def test_backfill_resumes_after_failure(spark, awkward, tmp_path):
    fixtures_df = read_table(spark, awkward, "fixtures")
    baseline = ResumableBackfill(spark, tmp_path / "unbroken")
    baseline.run(fixtures_df, DAYS)

    # Only the oldest day's statistics fail, so the other tables in that batch are still written.
    failing_stats_col = F.when(
        F.col("request_date") == DAYS.first, F.raise_error(FAILURE)
    ).otherwise(F.col("statistics"))
    failing_df = fixtures_df.withColumn("statistics", failing_stats_col)
    with pytest.raises(Exception, match=FAILURE):
        ResumableBackfill(spark, tmp_path / "broken").run(
            failing_df, DAYS, days_per_commit=2
        )
    resumed = ResumableBackfill(spark, tmp_path / "broken")
    assert resumed.read("matches").agg(F.min("request_date")).first()[0] == day(-1)

    for _ in range(2):
        resumed.run(fixtures_df, DAYS)
    assert to_multiset(resumed.report().select("request_date", "run")) == to_multiset(
        zip(DAYS.newest_first(), [1, 1, 2, 2])
    )
    for name in NORMALIZED_SCHEMAS:
        assert to_multiset(resumed.read(name)) == to_multiset(baseline.read(name))

    with pytest.raises(ValueError, match="only goes back"):
        resumed.run(fixtures_df, DayRange(day(1)))
