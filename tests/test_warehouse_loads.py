"""Tests for the warehouse load rules shared by the Parquet and database sinks."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from matchflow.plans.registry.enrich import enrich
from matchflow.plans.warehouse.repair import repair_keys
from matchflow.schemas import (
    NORMALIZED_SCHEMAS,
    PLAYER_REGISTRY_SCHEMA,
    WAREHOUSE_SCHEMAS,
)
from matchflow.sinks.table_store import Replace
from matchflow.sinks.warehouse import LoadMode, Warehouse, conform_to_schema
from tests.support import NOON, to_multiset, make_df, tables


@pytest.fixture
def batch(spark):
    return tables(
        spark,
        NORMALIZED_SCHEMAS,
        players=[("8", "new name"), ("8 ", "x" * 40_000)],
        tournaments=[(None, "Faro")],
        matches=[
            {"match_id": match_id, "score": "new", "start_time": NOON}
            for match_id in ("101", "102", None)
        ],
        match_players=[("101", "9", True), ("102", "9", True), ("102", "9", True)],
        match_player_stats=[("102", "9", 7.9)],
    )


# Expected scores, players and aces of the existing matches after a load in each mode.
STORED_MATCHES_AFTER = {
    LoadMode.REPLACE: ([("101", "new")], [("101", "9")], []),
    LoadMode.APPEND: (
        [("100", "old"), ("101", "old"), ("101 ", "old")],
        [("100", "8"), ("101", "8")],
        [("100", 1), ("101", 2)],
    ),
    LoadMode.REPLACE_MATCHES: (
        [("100", "old"), ("101", "new"), ("101 ", "old")],
        [("100", "8"), ("101", "9")],
        [("100", 1)],
    ),
}


def test_measures_truncate_toward_zero_and_overflow_to_null(spark):
    expected_by_input = {
        61.5: 61,
        -1.5: -1,
        32767.9: 32767,
        -32768.9: -32768,
        32768.0: None,
        -32769.0: None,
        1e300: None,
    }
    stats_df = make_df(
        spark,
        NORMALIZED_SCHEMAS["match_player_stats"],
        [(repr(value), None, value) for value in expected_by_input],
    )
    conformed_df = conform_to_schema(stats_df, WAREHOUSE_SCHEMAS["match_player_stats"])
    assert {
        float(row.match_id): row.ace for row in conformed_df.collect()
    } == expected_by_input


def test_repair_keys_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, ["players", "match_players"])
    stored_tables = tables(
        spark,
        warehouse.schemas,
        players=[("8", None, 5), ("8.0", "Twin", 6, 180), ("007.0", "Alone")],
        match_players=[("1", "8", False), ("1", "8.0", True), ("1", "99.0", False)],
    )
    warehouse.commit({name: Replace(df) for name, df in stored_tables.items()})
    for _ in range(2):
        repair_keys(warehouse)
        assert to_multiset(
            row[:4] for row in warehouse.read("players").collect()
        ) == to_multiset([("8", "Twin", 5, 180), ("007", "Alone", None, None)])
        assert to_multiset(warehouse.read("match_players")) == to_multiset(
            [("1", "8", True), ("1", "99", False)]
        )
