"""Tests for reports against hand-calculated results on small datasets, including boundary cases."""

from __future__ import annotations

import pytest

from matchflow.catalog import discover_jobs
from tests.support import (
    DAY,
    NOON,
    assert_same_rows,
    day,
    fixture,
    hours_after_noon,
    make_stat,
    write_data_dir,
)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name: str, expected: list[tuple], **input_tables) -> None:
        assert_same_rows(
            discover_jobs()[job_name](
                spark, write_data_dir(tmp_path / job_name, **input_tables)
            ),
            expected,
        )

    return assert_job_output


def make_stored_matches(*matches: tuple[str, str, float | None]) -> dict:
    """Build stored match and participant rows from (match ID, player pair, hours after noon) tuples.

    Each pair is a string of two single-letter player IDs, winner first.
    """
    return {
        "stored_matches": [
            (
                match_id,
                "50",
                None,
                None,
                None,
                None if hours is None else hours_after_noon(hours),
            )
            for match_id, _, hours in matches
        ],
        "stored_match_players": [
            (match_id, player_id, player_id == pair[0])
            for match_id, pair, _ in matches
            for player_id in pair
        ],
    }


def quote(player_id: str, price: str, quote_time: str, fetched: float = 0) -> tuple:
    return (
        "1",
        player_id,
        "book",
        price,
        None,
        None,
        f"2025-10-27T{quote_time}",
        hours_after_noon(fetched),
    )


def test_closing_odds_include_quotes_at_match_start_but_not_after(check):
    quotes = [
        quote("a", "3", "09:00"),
        quote("a", "3", "09:00"),
        quote("a", "9", "12:00:01"),
        quote("a", "1", "11:00"),
    ]
    quotes += [
        quote("a", "2", "13:00+01:00", fetched=5),
        quote("a", "2.5", "12:00"),
        quote("b", "2.5", "12:00"),
    ]
    tables = make_stored_matches(("1", "ab", 0)) | {
        "odds_quotes": [*quotes, quote("x", "4", "10:00")]
    }
    expected_odds = [
        ("a", 3.0, 2.0, NOON, 3),
        ("b", 2.5, 2.5, NOON, 1),
        ("x", 4.0, 4.0, hours_after_noon(-2), 1),
    ]
    check(
        "closing_odds",
        [("1", player_id, "book", *rest) for player_id, *rest in expected_odds],
        **tables,
    )
    check("odds_calibration", [("book", 2.0, 2, 1, 0.5, 0.45, 1.0)], **tables)


def test_bookmaker_margins_require_exactly_two_players_and_use_latest_prices(check):
    quotes = [
        quote("a", "9", "10:00"),
        quote("a", "1.6", "10:00", fetched=1),
        quote("b", "2", "10:00"),
    ]
    quotes += [
        quote("a", "1.5", "11:00"),
        quote("a", "2", "11:00"),
        quote("b", "2", "11:00"),
        quote("a", "2", "09:00"),
    ]
    quotes += [quote(player_id, "3", "12:00") for player_id in "abc"]
    check(
        "bookmaker_margins",
        [("book", DAY.replace(day=1), 2, 1, 1.0625, 1.0, 1.125)],
        odds_quotes=quotes,
    )


def test_seven_day_window_includes_match_exactly_168_hours_earlier(spark, tmp_path):
    tables = make_stored_matches(
        ("1", "ab", 0), ("2", "ca", 168), ("3", "ad", 168.25), ("4", "ae", None)
    )
    data_dir = write_data_dir(
        tmp_path, **tables, stored_match_stats=[("1", "a", 4), ("2", "a", None)]
    )
    assert_same_rows(
        discover_jobs()["player_form"](spark, data_dir)
        .filter("player_id = 'a'")
        .drop("player_id"),
        [
            ("1", True, 0, 0, None, None, 0),
            ("2", False, 1, 1, 4.0, 604800, 1),
            ("3", True, 2, 1, 4.0, 900, 1),
        ],
    )


def test_win_streaks_and_head_to_head_break_ties_by_match_id_as_string(check):
    tables = make_stored_matches(
        ("1", "ab", 0),
        ("10", "ab", 1),
        ("9", "ba", 1),
        ("4", "ab", 2),
        ("5", "ab", 3),
        ("6", "ba", None),
    )
    check(
        "win_streaks",
        [
            ("a", 5, 2, NOON, hours_after_noon(1), 2),
            ("b", 5, 1, hours_after_noon(1), hours_after_noon(1), 0),
        ],
        **tables,
    )
    check("head_to_head", [("a", "b", 6, 4, 2, hours_after_noon(3), "a")], **tables)


def test_null_and_nan_seasons_are_grouped_separately(check):
    check(
        "player_season_summary",
        [
            ("a", None, None, 2, 1, 2, 3, None, None),
            ("a", "nan", None, 1, 0, 1, None, None, None),
        ],
        stored_matches=[("1", "50"), ("2", "51"), ("3", "50", "nan")],
        stored_match_players=[
            ("1", "a", True),
            ("1", "a", False),
            ("2", "a", False),
            ("3", "a", False),
        ],
        stored_match_stats=[("1", "a", 3)],
    )


def test_detects_snapshot_changes_and_builds_match_versions(check):
    observations = [
        (0, "1", "Set 1"),
        (0, "2", ""),
        (1, "1", "Paused"),
        (1, "1", "ignored"),
        (2, "1", "Set 1"),
        (2, "2", None),
    ]
    rows = [
        fixture(
            src_row, match_id, fetched_at=hours_after_noon(hours), event_status=status
        )
        for src_row, (hours, match_id, status) in enumerate(observations)
    ]
    changes = [(1, "1", "changed", "event_status"), (1, "2", "removed", None)]
    changes += [(2, "1", "changed", "event_status"), (2, "2", "added", None)]
    check(
        "snapshot_changes",
        [(DAY, hours_after_noon(hours), *rest) for hours, *rest in changes],
        fixtures=rows,
    )
    versions = [
        ("1", 1, "Set 1", NOON, hours_after_noon(1), 1),
        ("1", 2, "Paused", hours_after_noon(1), hours_after_noon(2), 1),
    ]
    versions += [
        ("1", 3, "Set 1", hours_after_noon(2), None, 1),
        ("2", 1, None, NOON, None, 2),
    ]
    expected = [
        (match_id, version, None, None, status, None, None, *rest)
        for match_id, version, status, *rest in versions
    ]
    check("match_versions", expected, fixtures=rows)


def test_reconciliation_treats_nan_as_missing_score(check):
    result_fields = {
        "first_player_key": "a",
        "event_winner": "First Player",
        "event_final_result": "2 - 0",
    }
    scores = {"same": "2 - 0", "stale": "-", "unplayed": "nan"}
    check(
        "warehouse_reconciliation",
        [(DAY, None, 4, 1, 1, 1, 2)],
        fixtures=[
            fixture(0, "same", **result_fields),
            fixture(1, "stale", **result_fields),
            fixture(2, "unplayed"),
            fixture(3, "absent"),
        ],
        stored_matches=[
            (match_id, "", None, None, score) for match_id, score in scores.items()
        ],
        stored_match_players=[("same", "a", True), ("stale", "a", False)],
    )


def test_warehouse_integrity_reports_every_violation_type(check):
    match_violations = [
        ("unknown_tournament", "2"),
        ("not_two_players", "2"),
        ("several_winners", "1"),
    ]
    player_violations = [
        ("repeated_participant", "1", "a"),
        ("conflicting_flags", "1", "a"),
        ("unknown_player", "1", "b"),
    ]
    player_violations += [
        ("unknown_match", "3", "a"),
        ("stats_without_participant", "2", "a"),
    ]
    check(
        "warehouse_integrity",
        [*((*violation, None) for violation in match_violations), *player_violations],
        stored_players=[("a",)],
        stored_tournaments=[("50",)],
        stored_matches=[("1", "50"), ("2", "")],
        stored_match_players=[
            ("1", "a", True),
            ("1", "a", False),
            ("1", "b", True),
            ("3", "a", False),
        ],
        stored_match_stats=[("1", "a"), ("2", "a")],
    )


def test_load_audit_reports_id_as_new_only_on_first_counted_day(check):
    common_fields = {
        "first_player_key": "a",
        "event_first_player": "A",
        "second_player_key": "b",
        "tournament_key": "50",
    }
    aces = repr([make_stat("a", "Aces", 1)])
    rows = [
        fixture(0, "1", **common_fields, statistics=aces),
        fixture(1, "1", **common_fields),
        fixture(2, None),
    ]
    rows.append(
        fixture(
            0,
            "2",
            **common_fields,
            event_second_player="B",
            request_date=day(1),
            fetched_at=hours_after_noon(24),
        )
    )
    expected = [(DAY, 3, 2, 2, 4, 1, 1, 1, 1), (day(1), 1, 1, 1, 2, 2, 1, 0, 0)]
    check("load_audit_counts", expected, fixtures=rows, stored_tournaments=[("50",)])


def test_legacy_odds_csv_scan_casts_types_and_repairs_keys(check):
    content = 'price,match_id,player_key,updated_at\n"1,85",8.0,007,14:30\n2.5,9,7.0,2025-10-27T09:00-03:00\n'
    expected = [
        (0, "8", "007", None, None, None, None, None),
        (1, "9", "7", None, 2.5, None, None, NOON),
    ]
    check(
        "odds_csv_scan",
        [("odds_1.csv", *row, NOON) for row in expected],
        csv_files=[("odds_1.csv", NOON, content)],
    )
