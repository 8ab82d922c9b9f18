"""Test snapshot normalization against manually computed results."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from matchflow.errors import NoSnapshotError
from matchflow.plans.fixtures.history import compact_history
from matchflow.plans.fixtures.normalize import FixtureBatch, write_normalized
from matchflow.plans.fixtures.quarantine import validate
from matchflow.schemas import (
    FIXTURE_FIELDS,
    FIXTURES_SCHEMA,
    MEASURES,
    NORMALIZED_SCHEMAS,
)
from matchflow.sinks.table_store import TableStore
from tests.support import (
    DAY,
    to_multiset,
    read_store_contents,
    day,
    fixture,
    make_df,
    hours_after_noon,
    make_stat,
)

FIRST_LISTING = [
    make_stat(7, "Aces", "5"),
    make_stat(7, "Aces", "3", "set1"),
    make_stat(7, "1st Serve Percentage", "65%"),
    make_stat(8, "Aces", None),
    make_stat(8, "Aces", 2),
    make_stat(8, "Break Points Saved", "3/5"),
    make_stat(8, "Break Points Saved", "60%"),
    make_stat(8, "Winners", "20"),
    make_stat(None, "Aces", "9"),
    42,
]
SECOND_LISTING = [
    make_stat(7, "Aces", "99"),
    make_stat(7, "Double Faults", "1"),
    make_stat(8, "Break Points Saved", "70%"),
]
OTHER_MATCH = [
    make_stat(10, "Service Points Won", "61.5%"),
    make_stat(11, "Aces", None),
    make_stat(11, " Aces", "4"),
]

# Columns follow the order of FIXTURE_FIELDS.
SNAPSHOT = """\
100|2025-10-27|09:30|007|A. Silva|8|B. O'Neil|First Player|2 - 0||50|Lisbon|Singles|2025|Final
101|2025-10-26||8|Bob O'Neil|9|||||50|Lisboa|Singles|2025|
102|2025-10-27|25:00|10||11|NA|Second Player|0 - 2||51|Porto|Singles||R1
100|2025-10-27|10:00|007|A. Silva|8|B. O'Neil|First Player|2 - 1||50|Lisbon|Singles|2025|Final
|bad|11:00|12|D. Costa|10|C. Lima|First Player|2 - 0|||Faro||2025|R1
103|2025-10-28|9:05|13|E. Rocha|||first player|-||51|Porto|Singles|2025|R2"""


def snapshot(serialize=repr) -> list[dict]:
    stat_lists = [FIRST_LISTING, [], OTHER_MATCH, SECOND_LISTING, SECOND_LISTING]
    # The last payload is synthetic and intentionally truncated.
    payloads = [*map(serialize, stat_lists), "[{'player_key': 13"]
    return [
        fixture(
            src_row,
            statistics=payload,
            **dict(zip(FIXTURE_FIELDS, line.split("|"), strict=True)),
        )
        for src_row, (line, payload) in enumerate(zip(SNAPSHOT.splitlines(), payloads))
    ]


def measures(match_id: str, player_id: str, **values: float) -> tuple:
    return match_id, player_id, *map(values.get, MEASURES)


EXPECTED = {
    "players": [
        ("007", "A. Silva"),
        ("8", "Bob O'Neil"),
        ("11", "NA"),
        ("12", "D. Costa"),
        ("13", "E. Rocha"),
    ],
    "tournaments": [
        ("50", "Lisbon", "Singles", DAY),
        ("51", "Porto", "Singles", DAY),
        (None, "Faro", None, None),
    ],
    "matches": [
        ("100", "50", "2025", "Final", "2 - 0", dt.datetime(2025, 10, 27, 9, 30)),
        ("101", "50", "2025", None, None, None),
        ("102", "51", None, "R1", "0 - 2", None),
        ("103", "51", "2025", "R2", "-", dt.datetime(2025, 10, 28, 9, 5)),
        (None, None, "2025", "R1", "2 - 0", None),
    ],
    "match_players": [
        *[("100", "007", True), ("100", "8", False)] * 2,
        ("101", "8", False),
        ("101", "9", False),
        ("102", "10", False),
        ("102", "11", True),
        ("103", "13", False),
    ],
    "match_player_stats": [
        measures("100", "7", ace=5, df=1, first_serve_percentage=65),
        measures("100", "8", ace=2),
        measures("102", "10", svpt=61.5),
    ],
}


@pytest.mark.parametrize(("notation", "direction"), [(repr, 1), (json.dumps, -1)])
def test_normalized_tables_are_independent_of_serialization_and_row_order(
    spark, tmp_path, notation, direction
):
    store = TableStore(spark, tmp_path, NORMALIZED_SCHEMAS)
    write_normalized(
        FixtureBatch.latest(
            make_df(spark, FIXTURES_SCHEMA, snapshot(notation)[::direction])
        ),
        store,
    )
    assert read_store_contents(store) == {
        name: to_multiset(rows) for name, rows in EXPECTED.items()
    }


def test_dimensions_use_earliest_date_and_facts_use_latest(spark, tmp_path):
    def make_fixture_row(src_row, name, **overrides):
        return (
            fixture(
                src_row,
                "100",
                first_player_key="7",
                event_first_player=name,
                event_final_result=name,
            )
            | overrides
        )

    rows = [
        make_fixture_row(
            0, "superseded", request_date=day(-1), fetched_at=hours_after_noon(-30)
        ),
        make_fixture_row(
            1,
            "earliest",
            request_date=day(-1),
            fetched_at=hours_after_noon(5),
            statistics=repr(SECOND_LISTING),
        ),
        make_fixture_row(2, "latest"),
    ]
    store = TableStore(spark, tmp_path, NORMALIZED_SCHEMAS)
    write_normalized(FixtureBatch.latest(make_df(spark, FIXTURES_SCHEMA, rows)), store)
    assert read_store_contents(store) == {
        "players": to_multiset([("7", "earliest")]),
        "tournaments": to_multiset([[None] * 4]),
        "matches": to_multiset([("100", None, None, None, "latest", None)]),
        "match_players": to_multiset([("100", "7", False)]),
        "match_player_stats": to_multiset([]),
    }

    write_normalized(FixtureBatch.latest(make_df(spark, FIXTURES_SCHEMA, [])), store)
    assert not any(read_store_contents(store).values())
    assert (
        spark.read.parquet(*store.folders["match_player_stats"]).schema
        == NORMALIZED_SCHEMAS["match_player_stats"]
    )


def test_validation_routes_each_row_to_exactly_one_table(spark, tmp_path):
    df = make_df(spark, FIXTURES_SCHEMA, snapshot())
    store = validate(df, tmp_path)
    assert dict(store.read("quarantine").select("src_row", "reasons").collect()) == {
        1: ["missing_name", "bad_time"],
        2: ["missing_name", "bad_time"],
        3: ["repeated_match"],
        4: ["missing_key", "bad_date"],
        5: ["missing_key", "unknown_winner", "bad_statistics"],
    }
    assert to_multiset(store.read("clean")) + to_multiset(
        store.read("quarantine").drop("reasons")
    ) == to_multiset(df)


def test_compaction_raises_without_snapshot(spark, tmp_path):
    with pytest.raises(NoSnapshotError):
        compact_history(make_df(spark, FIXTURES_SCHEMA, []), tmp_path)
