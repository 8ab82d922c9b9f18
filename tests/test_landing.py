"""Judging responses, and landing their records as snapshots. The broken bodies are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matchflow.plans.analytics.odds import parse_legacy_quotes
from matchflow.plans.feeds import sql
from matchflow.plans.feeds.landing import LandingZone
from matchflow.plans.feeds.monitoring import flatten_record_fields
from matchflow.plans.feeds.snapshots import (
    snapshot_csv_files,
    build_snapshot_files,
    write_snapshot_files,
)
from matchflow.plans.fixtures.legacy import legacy_rows
from matchflow.schemas import FIXTURE_FIELDS, RESPONSES_SCHEMA
from matchflow.sources.csv_files import read_folder, scan_csv
from matchflow.sources.days import DayRange
from matchflow.sources.envelopes import with_rejection_reason
from tests.support import DAY, NOON, to_multiset, day, connect_duckdb, make_df, response

RECORD = {
    "z": 1,
    "updated_at": "2025-10-27T10:00:00-03:00",
    "date": "14:30",
    "B": [1],
    "player_key": "007",
    "price": "1.85",
    "a": {"b": {"c": {"d": 1}}, "empty": {}, "price": "5/2"},
}


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def test_assigns_rejection_reasons(spark):
    reasons = {
        (200, ' {"success": 1}\n'): None,
        (399, '{"success": 1.0, "result": 5}'): None,
        (200, '{"success": 0, "success": 1}'): None,
        (None, None): "no_response",
        (400, '{"success": 1}'): "http_error",
        (200, None): "bad_json",
        (200, "{'success': 1}"): "bad_json",
        (200, '{"success": 1'): "bad_json",
        (200, '{"success": 1}]'): "bad_json",
        (200, '{"success": 1}, {}'): "bad_json",
        (200, '{"success": 1},"end of the body"] junk'): "bad_json",
        (200, '{"success": 1}],"mark":"end"} junk'): "bad_json",
        (200, '[{"success": 1}]'): "bad_json",
        (200, '{"success": "1"}'): "not_success",
        (200, '{"success": true}'): "not_success",
        (200, '{"Success": 1}'): "not_success",
    }
    responses = make_df(
        spark,
        RESPONSES_SCHEMA,
        [response(0, http_status=status, body=body) for status, body in reasons],
    )
    actual = (
        with_rejection_reason(responses)
        .select("http_status", "body", "reason")
        .collect()
    )
    assert {(status, body): reason for status, body, reason in actual} == reasons


def test_snapshot_is_flattened_typed_and_ordered(spark, zone):
    zone.ingest(
        make_df(
            spark,
            RESPONSES_SCHEMA,
            [response(1, [RECORD, None, {"price": "-", "z": 2}])],
        )
    )
    snapshot = zone.snapshot(1)
    assert snapshot.columns == [
        "player_key",
        "date",
        "B",
        "a.b.c",
        "a.price",
        "price",
        "updated_at",
        "z",
    ]
    assert [tuple(row) for row in snapshot.collect()] == [
        (
            "007",
            None,
            "[1]",
            '{"d":1}',
            "5/2",
            1.85,
            dt.datetime(2025, 10, 27, 13),
            "1",
        ),
        (*[None] * 7, "2"),
    ]


def test_keyed_result_preserves_member_order(spark, zone):
    zone.ingest(
        make_df(
            spark,
            RESPONSES_SCHEMA,
            [response(1, {"9": {}, "x": 5, "10": {}}, endpoint="get_odds")],
        )
    )
    assert to_multiset(
        zone.read("records").select("src_row", "member_name")
    ) == to_multiset([(0, "9"), (2, "10")])


@pytest.mark.parametrize(
    "result",
    [
        '[{"a.b": 1, "a": {"b": 2}}]',
        '[{"a.b": 1, "a.b": 2}]',
        '{"100": {"x": 1}, "100": {"a.b": 2}}',
    ],
)
def test_flattening_deduplicates_keys(spark, result):
    fields = flatten_record_fields(
        make_df(
            spark,
            RESPONSES_SCHEMA,
            [response(1, body=f'{{"success": 1, "result": {result}}}')],
        )
    )
    assert to_multiset(fields.select("column_name", "number_value")) == to_multiset(
        [("a.b", 2.0)]
    )


def test_ingest_partitions_by_feed_and_date_and_is_idempotent(spark, zone, tmp_path):
    responses = [
        response(1, [{"a": 1}]),
        response(2, [{"a": 2}, {"a": 3}]),
        response(3, [], request_date=day(-1)),
        response(4, http_status=500, endpoint="get_odds"),
    ]
    zone.ingest(make_df(spark, RESPONSES_SCHEMA, responses[1:]))
    LandingZone(spark, tmp_path).ingest(make_df(spark, RESPONSES_SCHEMA, responses))

    reopened = LandingZone(spark, tmp_path)
    name = "fixtures_2025-10-27T120000Z"
    assert to_multiset(
        reopened.report().select("response_id", "outcome", "records", "snapshot_name")
    ) == to_multiset(
        [
            (1, "landed", 1, name),
            (2, "landed", 2, name),
            (3, "empty", 0, None),
            (4, "rejected", 0, None),
        ]
    )
    assert to_multiset(
        reopened.read("rejects").select("response_id", "reason")
    ) == to_multiset([(4, "http_error")])
    partitions = {path.parts[-2:] for path in tmp_path.glob("records/*/*/*")}
    assert partitions == {("feed=fixtures", "request_date=2025-10-27")}


def test_filters_apply_only_to_relevant_feeds(spark, zone):
    responses = [
        response(1, tournament_key="50"),
        response(2, tournament_key="51"),
        response(3, tournament_key="50", request_date=day(-1)),
        response(4, endpoint="get_players", player_key="7"),
        response(5, endpoint="get_players", player_key="007"),
    ]
    zone.ingest(
        make_df(spark, RESPONSES_SCHEMA, responses),
        DayRange(DAY),
        tournament_key="50",
        player_key="7",
    )
    assert {row.response_id for row in zone.report().collect()} == {1, 4}


def test_csv_snapshots_have_their_own_headers(spark):
    responses = [
        response(1, [RECORD]),
        response(2, [{"x,y": None}, {"x,y": "a\nb"}]),
        response(3, []),
        response(4, [{}]),
    ]
    assert dict(
        build_snapshot_files(make_df(spark, RESPONSES_SCHEMA, responses))
        .drop("modified_at")
        .collect()
    ) == {
        "fixtures_2025-10-27T120000Z_1.csv": (
            'player_key,date,B,a.b.c,a.price,price,updated_at,z\n007,,[1],"{""d"":1}",5/2,1.85,2025-10-27 13:00:00,1'
        ),
        "fixtures_2025-10-27T120000Z_2.csv": '"x,y"\n""\n"a\nb"',
    }


def test_sample_csv_snapshots_match_reference_sql(spark, sample):
    files = snapshot_csv_files(spark, sample)
    response_id_col = F.regexp_extract("file_name", r"_(\d+)\.csv", 1).cast("bigint")
    with connect_duckdb(sample) as conn:
        fixtures = (
            conn.sql(sql.FIXTURES_FEED)
            .order("response_id, src_row")
            .select(*FIXTURE_FIELDS)
            .fetchall()
        )
        columns = conn.sql(sql.SNAPSHOT_HEADERS).order("1, 2").fetchall()

    actual_rows = (
        scan_csv(files, "fixtures_", FIXTURE_FIELDS)
        .select(response_id_col, "src_row", *FIXTURE_FIELDS)
        .collect()
    )
    assert [row[2:] for row in sorted(actual_rows, key=lambda row: row[:2])] == fixtures

    expected_headers = defaultdict(list)
    for response_id, _, name in columns:
        expected_headers[response_id].append(name)
    contents = files.select(response_id_col, "content").collect()
    actual_headers = {
        response_id: next(csv.reader(io.StringIO(text.removeprefix("record_key,"))))
        for response_id, text in contents
    }
    assert actual_headers == expected_headers


def test_fixtures_and_odds_round_trip_through_csv(spark, zone, tmp_path):
    quotes = [
        {"player_key": "007", "bookmaker": 'a, "b"', "price": 1.85},
        None,
        {"player_key": 8, "price": "SUSP"},
    ]
    odds = response(2, {"100": {"quotes": quotes}, "101": {}}, endpoint="get_odds")
    responses = make_df(
        spark,
        RESPONSES_SCHEMA,
        [response(1, [{"event_key": 100, "tournament_name": "Two\nlines"}]), odds],
    )
    write_snapshot_files(build_snapshot_files(responses), f"{tmp_path}/raw files")
    files = read_folder(spark, f"{tmp_path}/raw files")
    fixtures = legacy_rows(files).select("event_key", "tournament_name", "modified_at")
    assert to_multiset(fixtures) == to_multiset([("100", "Two\nlines", NOON)])
    parsed_quotes = parse_legacy_quotes(files).select(
        "match_id", "player_key", "bookmaker", "price", "fetched_at"
    )
    assert to_multiset(parsed_quotes) == to_multiset(
        [("100", "007", 'a, "b"', "1.85", NOON), ("100", "8", None, "SUSP", NOON)]
    )
    zone.ingest(responses)
    assert [row.record_key for row in zone.snapshot(2).collect()] == ["100", "101"]


def test_lands_records_from_bodies_exceeding_initial_parser_limits(spark, zone):
    nested_json = "[" * 1500 + "]" * 1500
    responses = [
        response(1, [{"event_key": 1, "note": "LONG"}, 5, {"event_key": 2}]),
        response(2, {"9": {"note": "LONG"}, "8": {}}, endpoint="get_odds"),
        response(3, body='{"success": 1, "result": [{"note": "LONG"}]} junk'),
        response(4, body=f'{{"success": 1, "result": [{{"a": {nested_json}}}]}}'),
    ]
    oversized_body = F.replace(
        "body", F.lit("LONG"), F.repeat(F.substring("endpoint", 1, 1), 20_000_001)
    )
    zone.ingest(
        make_df(spark, RESPONSES_SCHEMA, responses)
        .repartition(1)
        .withColumn("body", oversized_body)
    )
    note_length = F.length(F.col("fields")["note"].cast("string"))
    assert to_multiset(
        zone.read("records").select(
            "response_id", "src_row", "member_name", note_length
        )
    ) == to_multiset(
        [
            (1, 0, None, 20_000_001),
            (1, 2, None, None),
            (2, 0, "9", 20_000_001),
            (2, 1, "8", None),
        ]
    )
    assert to_multiset(
        zone.read("rejects").select("response_id", "reason")
    ) == to_multiset([(3, "bad_json"), (4, "too_large")])


def test_landing_reads_every_body_once(spark, zone):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string", useArrow=False)
    def count_reads(body: str) -> str:
        read_count.add(1)
        return body

    responses = [response(1, [RECORD]), response(2, []), response(3, http_status=500)]
    zone.land(
        make_df(spark, RESPONSES_SCHEMA, responses).withColumn(
            "body", count_reads("body")
        )
    )
    assert read_count.value == 3
    assert to_multiset(zone.report().select("outcome", "records")) == to_multiset(
        [("landed", 1), ("empty", 0), ("rejected", 0)]
    )
