"""End-to-end CLI tests, from fetching a fake feed to generating a report."""

from __future__ import annotations

from dataclasses import replace

import pytest

from matchflow import cli
from matchflow.catalog import discover_jobs
from matchflow.schemas import FIXTURES_SCHEMA
from matchflow.streaming.fixtures import MatchState
from matchflow.workspace import Workspace
from tests.fake_feed import FEED_URL, FakeFeed
from tests.support import to_multiset, fixture, make_df, make_stat


def match(event_key: int, winner: str) -> dict:
    return {
        "event_key": event_key,
        "event_date": "2025-10-27",
        "event_time": "9:00",
        "tournament_key": 50,
        "first_player_key": 7,
        "event_first_player": "A. Silva",
        "second_player_key": 8,
        "event_winner": winner,
        "statistics": [make_stat(7, "Aces", "5")],
    }


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command in the workspace at ``tmp_path``."""
    return lambda line: cli.main([*line.split(), "--root", str(tmp_path)])


def test_pipeline_from_fetch_to_report(spark, tmp_path, monkeypatch, capsys, command):
    def get_stored_match_ids() -> set[str]:
        return {
            row.match_id
            for row in Workspace(spark, str(tmp_path))
            .warehouse()
            .read("matches")
            .collect()
        }

    responses = {
        "get_odds": 503,
        "2025-10-25": [match(99, "Second Player")],
        "2025-10-26": 500,
        "2025-10-27": [match(100, "First Player")],
    }
    monkeypatch.setattr(
        cli, "HttpTransport", lambda url: FakeFeed(tmp_path / "calls", responses)
    )
    command(f"fetch --date 2025-10-27 --days 3 --feed-url {FEED_URL} --pause 0")
    assert "|get_odds|failed|3|" in capsys.readouterr().out.replace(" ", "")

    command(f"snapshots --date 2025-10-27 --folder {tmp_path}/raw")
    (snapshot,) = tmp_path.glob("raw/file_name=fixtures_*.csv/*/part-*")
    assert (
        snapshot.read_text()
        .splitlines()[1]
        .startswith("50,2025-10-27,A. Silva,100,9:00,First Player,7,8,")
    )

    command("daily --date 2025-10-27")
    assert (
        list(tmp_path.glob("daily_export/matches/*.csv"))
        and get_stored_match_ids() == set()
    )
    command("daily --date 2025-10-27 --load")
    with pytest.raises(SystemExit, match="no fixtures for 2025-10-26"):
        command("daily --date 2025-10-26 --load --load-mode replace")
    assert get_stored_match_ids() == {"100"}
    command("backfill --date 2025-10-27")
    assert get_stored_match_ids() == {"99", "100"}

    with pytest.raises(SystemExit, match="no matches"):
        command("backfill --date 2024-01-01 --load-mode replace")
    assert get_stored_match_ids() == {"99", "100"}

    (tmp_path / "downloads").mkdir()
    with pytest.raises(SystemExit, match="No file matches"):
        command(f"enrich --registry {tmp_path}/downloads")
    (tmp_path / "downloads/atp_players.csv").write_text(
        "player_id,name_first,name_last\n1,Ana,Silva\n"
    )
    command(f"enrich --registry {tmp_path}/downloads")
    assert "Linked 1 players." in capsys.readouterr().out

    command(f"report seasons --output {tmp_path}/seasons")
    seasons = spark.read.parquet(f"{tmp_path}/seasons").select(
        "player_id", "full_name", "matches", "wins", "aces"
    )
    assert to_multiset(seasons) == to_multiset(
        [("7", "A. Silva", 2, 1, 10), ("8", None, 2, 1, None)]
    )


def test_late_result_updates_undecided_match(spark, tmp_path, monkeypatch, command):
    for scope, winner in (("days", ""), ("results", "Second Player")):
        feed = FakeFeed(
            tmp_path / scope,
            {"get_fixtures&date_start=2025-10-27": [match(100, winner)]},
        )
        monkeypatch.setattr(cli, "HttpTransport", lambda url, feed=feed: feed)
        command(
            f"fetch --scope {scope} --date 2025-10-28 --days 2 --feed-url {FEED_URL} --pause 0"
        )
        command("backfill --date 2025-10-28")
    assert [(call["method"], call["date_start"]) for call in feed.calls()] == [
        ("get_fixtures", "2025-10-27")
    ]
    participants = Workspace(spark, str(tmp_path)).warehouse().read("match_players")
    assert to_multiset(participants) == to_multiset(
        [("100", "7", False), ("100", "8", True)]
    )


def test_backfill_uses_latest_of_overlapping_responses(
    spark, tmp_path, monkeypatch, command
):
    for scope, winner in (("", ""), ("--tournament-key 50", "Second Player")):
        feed = FakeFeed(tmp_path / "calls", {"get_fixtures": [match(100, winner)]})
        monkeypatch.setattr(cli, "HttpTransport", lambda url, feed=feed: feed)
        command(f"fetch {scope} --date 2025-10-27 --feed-url {FEED_URL} --pause 0")
    command("backfill --date 2025-10-27")
    participants = Workspace(spark, str(tmp_path)).warehouse().read("match_players")
    assert to_multiset(participants) == to_multiset(
        [("100", "7", False), ("100", "8", True)]
    )


def test_fetch_rejects_filter_unsupported_by_scope(command):
    with pytest.raises(SystemExit, match="--scope days"):
        command(
            f"fetch --scope gaps --tournament-key 50 --date 2025-10-27 --feed-url {FEED_URL}"
        )


def test_enriches_warehouse_from_feed_and_history(
    spark, tmp_path, monkeypatch, capsys, command
):
    (tmp_path / "fixtures_1.csv").write_text(
        "event_key,event_date,event_time,first_player_key,event_first_player,tournament_key,tournament_name\n"
        "100,2025-10-27,9:00,7,A. Silva,50,Lisbon Open\n"
    )
    (tmp_path / "matches_2025.csv").write_text(
        "tourney_id,tourney_name,tourney_date\n2025-0123,Lisbon,20251026\n"
    )
    command(f"load-csv --folder {tmp_path}")
    command(f"link-history --folder {tmp_path}")
    assert "2025-0123" in capsys.readouterr().out

    feed = FakeFeed(
        tmp_path / "calls", {"get_players": [{"player_key": 7, "bio": {"hand": "L"}}]}
    )
    monkeypatch.setattr(cli, "HttpTransport", lambda url: feed)
    command(f"fetch --scope stored --date 2025-10-30 --feed-url {FEED_URL} --pause 0")
    command("ingest --date 2025-10-30")
    command("apply-profiles")
    workspace = Workspace(spark, str(tmp_path))
    assert to_multiset(workspace.landing().report().select("feed")) == {
        ("fixtures",): 2,
        ("odds",): 2,
        ("players",): 1,
    }
    assert workspace.warehouse().read("players").first().hand == "L"


def test_stream_stops_after_processing_available_files(spark, tmp_path):
    make_df(
        spark, FIXTURES_SCHEMA, [fixture(0, "100"), fixture(1, "100")]
    ).write.parquet(f"{tmp_path}/inbox")
    cli.main(
        [
            "stream",
            "match-state",
            "--root",
            str(tmp_path),
            "--inputs",
            f"{tmp_path}/inbox",
        ]
    )
    assert MatchState(spark, f"{tmp_path}/streams/match-state").result().first()[
        :2
    ] == ("100", 2)


def test_lists_and_runs_catalog_jobs_by_name(spark, awkward, capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    cli.main(["run", "tournament_dimension", "--data-dir", awkward])
    assert "first_seen_date" in capsys.readouterr().out
