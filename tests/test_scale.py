"""Scalability tests for column and partition pruning, shuffle volume and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.catalog import discover_jobs
from matchflow.operators import partitioning
from matchflow.operators.fuzzy import join_within_one_edit
from matchflow.operators.joins import lookup, without_keys_in
from matchflow.plans.registry import history
from matchflow.plans.registry.records import read_registry
from matchflow.plans.registry.tournaments import link_tournaments_to_history
from matchflow.schemas import FIXTURES_SCHEMA, MEASURES, ODDS_QUOTES_SCHEMA
from matchflow.session import apply_defaults
from matchflow.sources.tables import read_table, read_warehouse, table_path
from matchflow.streaming.fixtures import WarehouseUpdater
from matchflow.streaming.odds import QuoteSettlement
from tests.support import (
    DAY,
    day,
    fixture,
    make_df,
    hours_after_noon,
    physical_plan,
    write_data_dir,
)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Return a session that disables small-input optimizations and treats partitions of a few KB as large."""
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES_PER_CORE", 0)
    session = spark.newSession()
    apply_defaults(session)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


@pytest.fixture
def plan_of(as_if_large, sample):
    return lambda job: physical_plan(discover_jobs()[job](as_if_large, sample))


def shuffled_columns(plan: str) -> set[str]:
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written by its Exchange nodes."""

    def count_records_written(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize(
    "job",
    [
        "decode_statistics",
        "fixtures_feed",
        "flatten_records",
        "odds_feed",
        "snapshot_csv_files",
        "snapshot_headers",
        "soft_type_odds",
    ],
)
def test_parsing_does_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize("job", ["fixtures_csv_scan", "registry_csv_scan"])
def test_parsing_many_csv_files_does_not_shuffle(as_if_large, sample, tmp_path, job):
    files = read_table(as_if_large, sample, "csv_files").repartition(
        as_if_large.sparkContext.defaultParallelism
    )
    files.unionAll(files).write.parquet(table_path(tmp_path, "csv_files"))
    assert "Exchange" not in physical_plan(
        discover_jobs()[job](as_if_large, str(tmp_path))
    )


def test_streaming_load_does_not_shuffle_statistics_and_reads_only_affected_partitions(
    as_if_large, tmp_path
):
    job = WarehouseUpdater(as_if_large, str(tmp_path))
    plans = []
    original_stage = job.store.stage
    job.store.stage = lambda name, df: plans.append(
        physical_plan(df)
    ) or original_stage(name, df)
    for batch_id, offsets in enumerate([(-9, -5, 0), (-9, 0)]):
        rows = [
            fixture(batch_id, str(offset), request_date=day(offset), statistics="[]")
            for offset in offsets
        ]
        job.deliver(
            read_table(
                as_if_large,
                write_data_dir(tmp_path / str(batch_id), fixtures=rows),
                "fixtures",
            ),
            batch_id,
        )
    assert (
        not shuffled_columns(plans[1]) & {"statistics", "elements"}
        and "PartitionFilters" not in plans[0]
    )
    (partition_filters,) = re.findall("PartitionFilters: .*", plans[1])
    assert sorted(re.findall(r"\d{4}-\d\d-\d\d", partition_filters)) == [
        str(day(-9)),
        str(DAY),
    ]


def test_settlement_prunes_partitions_outside_lookback_window(spark, tmp_path):
    job = QuoteSettlement(spark, str(tmp_path))
    quotes = make_df(
        spark,
        ODDS_QUOTES_SCHEMA,
        [
            ("1", "7", "b", "2", None, None, None, hours_after_noon(-24 * days_ago))
            for days_ago in range(9)
        ],
    )
    job.deliver(job.transform(quotes, make_df(spark, FIXTURES_SCHEMA, [])), 0)
    quotes_in_window = job.quotes_in_reach(
        quotes.selectExpr("max(fetched_at) AS settled_at")
    )
    assert (
        quotes_in_window.count() == 4
        and "PartitionFilters: [fetch_date" in physical_plan(quotes_in_window)
    )


@pytest.mark.parametrize(
    "job",
    ["player_dimension", "match_facts", "snapshot_changes", "warehouse_reconciliation"],
)
def test_unused_statistics_column_is_pruned(plan_of, job):
    assert "statistics" not in plan_of(job)


@pytest.mark.parametrize(
    "job", ["player_match_report", "measure_coverage", "players_feed", "backfill_gaps"]
)
def test_raw_text_is_never_shuffled(plan_of, job):
    shuffled = shuffled_columns(plan_of(job))
    assert shuffled and not shuffled & {
        "statistics",
        "elements",
        "body",
        "document",
        "fields",
    }


def test_body_is_parsed_once_and_endpoint_and_date_filters_are_pushed_down(plan_of):
    plan = plan_of("fixtures_feed")
    assert plan.count("parseJson") == 1 and "EqualTo(endpoint,get_fixtures)" in plan
    assert "GreaterThanOrEqual(request_date" in plan_of("backfill_gaps")


def test_pivoted_statistics_are_shuffled_only_twice(plan_of):
    column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", plan_of("match_player_stats")
    )
    assert sum(int(count) > len(MEASURES) for count in column_counts) == 2


@pytest.fixture
def unifying_plans(as_if_large, sample, monkeypatch) -> str:
    """Return the physical plans of every step that builds the unified match table."""
    plans, materialize = [], history.materialize
    monkeypatch.setattr(
        history,
        "materialize",
        lambda df, label: plans.append(physical_plan(df)) or materialize(df, label),
    )
    warehouse = read_warehouse(as_if_large, sample)
    registry = read_registry(as_if_large, sample)
    unified = history.unify_matches(
        warehouse, registry, read_table(as_if_large, sample, "match_history")
    )
    return "\n".join([*plans, physical_plan(unified)])


def test_unify_matches_deduplicates_once_and_uses_one_window_per_side(unifying_plans):
    assert len(re.findall(r"\) Exchange\nInput .*winner_name", unifying_plans)) == 1
    assert (
        "partial_min(history_id" in unifying_plans
        and unifying_plans.count(") Window\n") == 2
    )


def test_unify_matches_aggregates_participants_without_feed_player_ids(unifying_plans):
    match_aggregates = re.findall(
        r"Keys \[1\]: \[match_id#\d+\]\nFunctions (.*)", unifying_plans
    )
    assert match_aggregates and not any(
        "player_id" in functions for functions in match_aggregates
    )


def test_tournament_linking_avoids_shuffling_one_row_per_day_in_range(
    as_if_large, tmp_path
):
    tournaments = [(str(i), f"Town {i}", None, DAY) for i in range(100)]
    editions = [(i, i, f"Town {i}", f"{DAY:%Y%m%d}") for i in range(100)]
    data_dir = write_data_dir(
        tmp_path, stored_tournaments=tournaments, match_history=editions
    )
    assert (
        100
        < count_shuffled_rows(link_tournaments_to_history(as_if_large, data_dir))
        < 100 * 15
    )


def test_one_edit_join_shuffles_one_row_per_two_to_four_characters(as_if_large):
    strings_df = as_if_large.range(100).selectExpr("md5(string(id)) AS b")
    shuffled_row_count = count_shuffled_rows(
        join_within_one_edit(
            as_if_large.range(1).selectExpr("md5(string(id)) AS a"), strings_df
        )
    )
    assert 100 * 32 / 4 < shuffled_row_count < 100 * 32 / 2


def test_fuzzy_linking_scans_registry_once_and_does_not_shuffle_short_form(plan_of):
    plan = plan_of("fuzzy_registry_link")
    assert len(
        re.findall("ReadSchema: .*name_last", plan)
    ) == 1 and "short_form" not in shuffled_columns(plan)


def test_per_key_selection_reduces_rows_before_shuffle(plan_of):
    assert "partial_min_by" in plan_of("tournament_dimension")
    assert "row_number(), 10, Partial" in plan_of("measure_leaderboards")


@pytest.mark.parametrize(
    ("day", "is_shuffled"), [("id DIV 50", False), ("id % 40", True)]
)
def test_cluster_by_rebalances_only_unclustered_input(spark, day, is_shuffled):
    df = spark.range(2000, numPartitions=16).selectExpr("id", f"{day} AS day")
    assert (
        "REBALANCE" in physical_plan(partitioning.cluster_by(df, "day"))
    ) == is_shuffled


@pytest.mark.parametrize("join", [lookup, without_keys_in])
def test_skew_join_applies_between_aggregations_on_join_key(as_if_large, join):
    df = as_if_large.range(60_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key"
    )
    lookup_df = df.filter("id % 3 = 1").groupBy("key").agg(F.count("*").alias("size"))
    result = (
        join(df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.max(F.xxhash64("*")).alias("digest"))
        .filter("digest = 0")
    )
    result.collect()
    assert "skew=true" in physical_plan(result)
