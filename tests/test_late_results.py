"""Tests for refetching matches stored without a result, and for end-to-end runs from feed to warehouse."""

from __future__ import annotations

from collections import Counter

import pytest

from matchflow.errors import NoSnapshotError
from matchflow.plans.feeds.fetch import ReplayClient
from matchflow.plans.warehouse.end_to_end import refresh_open_matches
from matchflow.plans.warehouse.refresh import undecided_match_requests
from matchflow.schemas import RESPONSES_SCHEMA
from matchflow.sources.days import DayRange
from matchflow.workspace import Workspace
from tests.support import (
    DAY,
    NOON,
    to_multiset,
    day,
    make_df,
    hours_after_noon,
    read_python_rows,
    response,
    write_data_dir,
)


def make_fixture(event_key: str, score: str, winner: str | None = None) -> dict:
    player_keys = {"first_player_key": 7, "second_player_key": 8}
    return {
        "event_key": event_key,
        "event_final_result": score,
        "event_winner": winner,
    } | player_keys


@pytest.mark.parametrize("data", ["large_sample", "awkward"])
def test_covers_each_undecided_match_once_without_redundant_requests(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    winner_flags = read_python_rows(
        data_dir, "stored_match_players", "match_id", "is_winner"
    )
    decided_match_ids = {match_id for match_id, is_winner in winner_flags if is_winner}
    requests = undecided_match_requests(spark, data_dir).collect()
    actual = {
        (row.request_date, row.tournament_key): row.undecided_matches
        for row in requests
    }
    expected = Counter()
    for match_id, tournament_id, start_time in read_python_rows(
        data_dir, "stored_matches", "match_id", "tournament_id", "start_time"
    ):
        if match_id not in decided_match_ids:
            (request_key,) = actual.keys() & {
                (start_time and start_time.date(), key) for key in (tournament_id, None)
            }
            expected[request_key] += 1
    assert actual == expected and len(actual) == len(requests)


def test_refreshes_open_matches_from_latest_response_only(spark, tmp_path):
    stored = [
        (key, "50", None, None, "old", NOON)
        for key in ("won", "withdrawn", "silent", "closed")
    ]
    responses = [
        response(
            9,
            [
                make_fixture("won", "-"),
                make_fixture("withdrawn", "2 - 0", "First Player"),
            ],
        ),
        response(
            1,
            [
                make_fixture("won", "0 - 2", "Second Player"),
                make_fixture("withdrawn", "-"),
            ],
            tournament_key="50",
        ),
        response(
            2, [make_fixture("closed", "2 - 0", "First Player")], tournament_key=""
        ),
        response(
            3, [make_fixture("silent", "2 - 0", "First Player")], tournament_key="51"
        ),
        response(
            4, [make_fixture("silent", "2 - 0", "First Player")], request_date=day(1)
        ),
    ]
    responses[1]["fetched_at"] = hours_after_noon(1)
    data_dir = write_data_dir(
        tmp_path,
        stored_matches=[*stored, ("undated", "50", None, None, "old")],
        stored_match_players=[("closed", "7", True), ("won", "9", False)],
        api_responses=responses,
    )
    assert to_multiset(
        refresh_open_matches(spark, data_dir).select(
            "match_id", "outcome", "score", "participants"
        )
    ) == to_multiset(
        [
            ("won", "refreshed", "0 - 2", 2),
            ("withdrawn", "pending", "old", 0),
            ("silent", "unanswered", "old", 0),
            ("undated", "undated", "old", 0),
        ]
    )


def test_rerun_is_idempotent_and_failed_fetch_does_not_use_stale_snapshot(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    ok_response = response(1, [make_fixture("100", "-")])
    for _ in range(2):
        export = workspace.run(
            ReplayClient(make_df(spark, RESPONSES_SCHEMA, [ok_response])),
            DayRange(DAY),
            mode="replace",
        )
    assert (
        workspace.response_log().responses().count()
        == workspace.landing().read("records").count()
        == 1
    )
    with pytest.raises(NoSnapshotError):
        workspace.run(
            ReplayClient(
                make_df(
                    spark, RESPONSES_SCHEMA, [ok_response, response(2, http_status=500)]
                )
            ),
            DayRange(DAY),
        )
    assert (
        export.read("match_players").count()
        == workspace.warehouse().read("match_players").count()
        == 2
    )
