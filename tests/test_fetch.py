"""Tests for calling the feed API and logging its responses."""

from __future__ import annotations

import itertools

import pytest

from matchflow.plans.feeds.fetch import (
    ResponseLog,
    build_daily_requests,
    build_warehouse_requests,
)
from matchflow.sources.api import API_KEY_ENV_VAR, FeedClient, HttpTransport
from matchflow.sources.days import DayRange
from matchflow.workspace import Workspace
from tests.fake_feed import ACCESS_KEY, FEED_URL, FakeFeed
from tests.support import DAY, to_multiset, tables

DATES = "date_start=2025-10-27&date_stop=2025-10-27"


def test_sends_each_request_once_and_logs_failures(spark, tmp_path):
    feed = FakeFeed(
        tmp_path / "calls",
        {"get_odds": 503, "player_key=007": TimeoutError("timed out")},
    )
    stored = tables(
        spark, tournaments=[("a&b",), ("",)], players=[("7",), ("007",), ("",)]
    )
    log = ResponseLog(spark, tmp_path / "log")
    requests = build_warehouse_requests(
        stored["tournaments"], stored["players"], DayRange(DAY)
    )
    log.fetch(requests, FeedClient(feed, pause=0))

    responses = log.responses().collect()
    assert to_multiset(
        (row.query_text, row.http_status) for row in responses
    ) == to_multiset(
        [
            (f"method=get_fixtures&{DATES}", 200),
            (f"method=get_fixtures&{DATES}&tournament_key=a&b", 200),
            (f"method=get_odds&{DATES}", 503),
            (f"method=get_odds&{DATES}&tournament_key=a&b", 503),
            ("method=get_players&player_key=7", 200),
            ("method=get_players&player_key=007", None),
        ]
    )
    assert to_multiset((call["APIkey"], call["timeout"]) for call in feed.calls()) == {
        (ACCESS_KEY, 20.0): 6
    }
    assert {call.get("tournament_key") for call in feed.calls()} == {None, "a&b"}
    assert "made" not in repr(responses) and "APIkey=***" in repr(responses)


def test_requests_full_range_per_tournament_and_each_day_unfiltered(spark, tmp_path):
    feed = FakeFeed(tmp_path / "calls", {})
    stored = tables(spark, tournaments=[("50",)])
    requests = build_warehouse_requests(
        stored["tournaments"], stored["players"], DayRange(DAY, 2)
    )
    ResponseLog(spark, tmp_path / "log").fetch(requests, FeedClient(feed, pause=0))
    call_counts = to_multiset(
        (call["date_start"][-2:], call["date_stop"][-2:], call.get("tournament_key"))
        for call in feed.calls()
    )
    assert call_counts == {
        ("26", "27", "50"): 2,
        ("26", "26", None): 2,
        ("27", "27", None): 2,
    }


def test_client_throttles_requests(spark, tmp_path):
    feed = FakeFeed(tmp_path / "calls", {"get_odds": 500})
    client = FeedClient(feed, callers=1, pause=0.2)
    ResponseLog(spark, tmp_path / "log").fetch(
        build_daily_requests(spark, DayRange(DAY, 2)), client
    )
    intervals = [
        later["at"] - earlier["at"]
        for earlier, later in itertools.pairwise(feed.calls())
    ]
    assert len(intervals) == 3 and min(intervals) >= 0.2


def test_large_fetch_is_committed_in_batches(spark, tmp_path):
    feed = FakeFeed(tmp_path / "calls", {})
    log = ResponseLog(spark, tmp_path / "log")
    log.fetch(
        build_daily_requests(spark, DayRange(DAY, 6)),
        FeedClient(feed, callers=2, pause=0),
        calls_per_task=2,
    )
    assert (log.version, len(feed.calls())) == (3, 12)
    assert log.responses().selectExpr(
        "count(DISTINCT response_id)", "count(DISTINCT query_text)"
    ).first() == (12, 12)


def test_fetch_gaps_sends_only_failed_or_missing_requests(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    workspace.fetch(
        FeedClient(FakeFeed(tmp_path / "first", {"get_odds": 500}), pause=0),
        DayRange(DAY),
        "50",
        "7",
    )
    healthy_feed = FakeFeed(tmp_path / "second", {})
    for _ in range(2):
        workspace.fetch_gaps(FeedClient(healthy_feed, pause=0), DayRange(DAY, 2))

    assert to_multiset(
        (call["method"], call["date_start"], call.get("tournament_key"))
        for call in healthy_feed.calls()
    ) == to_multiset(
        [
            ("get_odds", "2025-10-27", "50"),
            ("get_odds", "2025-10-26", None),
            ("get_fixtures", "2025-10-26", None),
        ]
    )
    assert (
        workspace.response_log().responses().select("response_id").distinct().count()
        == 6
    )


def test_missing_api_key_raises(monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(RuntimeError, match=API_KEY_ENV_VAR):
        HttpTransport(FEED_URL)({"parameters": []}, 1.0)
