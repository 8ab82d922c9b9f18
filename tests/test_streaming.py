"""Tests that streaming jobs match batch results despite out-of-order data and crashes."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchflow.plans.registry.enrich import build_name_index
from matchflow.plans.registry.records import read_registry
from matchflow.schemas import FIXTURES_SCHEMA, NORMALIZED_SCHEMAS
from matchflow.sources.tables import read_stream, read_table, table_path
from matchflow.streaming import sql
from matchflow.streaming.feeds import FeedHealth, FeedLanding
from matchflow.streaming.fixtures import MatchState, NewPlayers, WarehouseUpdater
from matchflow.streaming.odds import OddsBars, QuoteSettlement
from tests.support import (
    FAILURE,
    assert_matches_sql,
    to_multiset,
    fixture,
    make_df,
    hours_after_noon,
    make_stat,
)

STREAMS = [
    (FeedLanding, ["api_responses"], sql.STREAM_INGEST_FEEDS),
    (FeedHealth, ["api_responses"], sql.STREAM_FEED_HEALTH),
    (WarehouseUpdater, ["fixtures"], sql.STREAM_WAREHOUSE_LOAD),
    (MatchState, ["fixtures"], sql.STREAM_MATCH_STATE),
    (NewPlayers, ["fixtures"], sql.STREAM_ENRICH_PLAYERS),
    (OddsBars, ["odds_quotes"], sql.STREAM_ODDS_BARS),
    (QuoteSettlement, ["odds_quotes", "fixtures"], sql.STREAM_SETTLE_QUOTES),
]


def write_half_to_inbox(data_dir: str, table: str, half: int, inbox: Path) -> None:
    """Write a random half of a table's rows to its inbox to simulate split snapshots and late-arriving data."""
    arrow_table = pq.read_table(table_path(data_dir, table))
    shuffled_indices = random.Random(0).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    (inbox / table).mkdir(exist_ok=True)
    pq.write_table(
        arrow_table.take(shuffled_indices[half::2]), inbox / table / f"{half}.parquet"
    )


@pytest.mark.parametrize(
    ("job_type", "inputs", "statement"),
    STREAMS,
    ids=[case[0].__name__ for case in STREAMS],
)
def test_out_of_order_stream_recovers_from_crash_after_publish(
    spark, awkward, tmp_path, job_type, inputs, statement
):
    create_job = partial(job_type, spark, str(tmp_path / "job"))
    if job_type is NewPlayers:
        known_players = read_table(spark, awkward, "stored_players")
        create_job = partial(
            create_job, known_players, build_name_index(read_registry(spark, awkward))
        )

    def run_stream(job, half: int) -> None:
        for table in inputs:
            write_half_to_inbox(awkward, table, half, tmp_path)
        job.start(
            *(read_stream(spark, tmp_path / table, table) for table in inputs)
        ).awaitTermination()

    def publish_then_crash(batch, progress):
        job_type.publish(failing_job, batch, progress)
        raise RuntimeError(FAILURE)

    failing_job = create_job()
    failing_job.publish = publish_then_crash
    with pytest.raises(StreamingQueryException, match=FAILURE):
        run_stream(failing_job, half=0)

    resumed_job = create_job()
    run_stream(resumed_job, half=1)
    assert resumed_job.store.progress == {"batch": 1}
    assert_matches_sql(resumed_job.result(), statement, awkward)


def test_late_and_duplicate_snapshots_leave_tables_unchanged(spark, tmp_path):
    def make_snapshot(hours: int, player_name: str, *match_ids: str):
        columns = {
            "first_player_key": "7",
            "event_first_player": player_name,
            "statistics": repr([make_stat(7, "Aces", hours)]),
        }
        rows = [
            fixture(src_row, match_id, fetched_at=hours_after_noon(hours), **columns)
            for src_row, match_id in enumerate(match_ids)
        ]
        return make_df(spark, FIXTURES_SCHEMA, rows)

    job = WarehouseUpdater(spark, str(tmp_path))
    job.deliver(make_snapshot(2, "first seen", "100", "101"), 0)
    initial_contents = {
        name: to_multiset(job.store.read(name)) for name in NORMALIZED_SCHEMAS
    }
    job.deliver(
        make_snapshot(1, "late", "100").unionAll(
            make_snapshot(2, "first seen", "100", "101")
        ),
        1,
    )
    assert {
        name: to_multiset(job.store.read(name)) for name in NORMALIZED_SCHEMAS
    } == initial_contents
    assert to_multiset(
        job.result().select("match_id", "participants", "aces")
    ) == to_multiset([("100", 1, 2.0), ("101", 1, 2.0)])


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    job = MatchState(spark, str(tmp_path), batches_per_compaction=1)
    job.deliver(make_df(spark, MatchState.columns, [("100", 1), ("101", 1)]), 0)
    job.deliver(make_df(spark, MatchState.columns, [("100", 2)]), 1)
    assert to_multiset(
        job.store.read("changes").select("match_id", "sightings")
    ) == to_multiset([("100", 2), ("101", 1)])
