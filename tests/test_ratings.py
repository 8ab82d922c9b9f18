"""Compare ratings and approximate counts with pure Python reference implementations."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from matchflow.plans.analytics.activity import approx_active_players
from matchflow.plans.analytics.ratings import elo_ratings, player_pagerank
from tests.support import (
    assert_same_rows,
    decided_matches,
    read_python_rows,
    write_data_dir,
)


@pytest.fixture(scope="module")
def league(tmp_path_factory) -> str:
    """Write a dataset with a high-volume month, an inactive month and a new player.

    Includes duplicate rows, undecided matches and a missing start time.
    """
    games = [("a", "b", 1)] * 30 + [
        ("b", "c", 1),
        ("c", "a", 3),
        ("new", "a", 3),
        ("b", "new", 12),
        ("b", "a", None),
    ]
    start_times = [
        month and dt.datetime(2025, month, 28, 23, 59) for _, _, month in games
    ]
    participants = [
        (str(n), player, player == game[0])
        for n, game in enumerate(games)
        for player in game[:2]
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("league"),
        stored_matches=[
            (str(n), "50", None, None, None, start_time)
            for n, start_time in enumerate(start_times)
        ],
        stored_match_players=[
            *participants,
            ("0", "a", True),
            ("1", "a", False),
            ("2", "b", True),
            ("3", "c", False),
        ],
    )


@pytest.mark.parametrize("data", ["league", "sample"])
def test_elo_matches_reference_monthly_updates(spark, request, data):
    data_dir = request.getfixturevalue(data)
    games_by_month = defaultdict(lambda: defaultdict(list))
    for winner, loser, start_time in decided_matches(data_dir).values():
        if start_time:
            games_by_month[start_time.date().replace(day=1)][winner].append((loser, 1))
            games_by_month[start_time.date().replace(day=1)][loser].append((winner, 0))

    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, games_by_player in sorted(games_by_month.items()):
        prev_ratings = ratings.copy()
        for player, games in games_by_player.items():
            wins = sum(won for _, won in games)
            expected_wins = sum(
                1 / (1 + 10 ** ((prev_ratings[opponent] - prev_ratings[player]) / 400))
                for opponent, _ in games
            )
            ratings[player] += min(32, 700 / len(games)) * (wins - expected_wins)
            expected.append((player, month, len(games), wins, ratings[player]))
    assert_same_rows(elo_ratings(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_pagerank_propagates_scores_from_losers_to_winners(spark, request, data):
    data_dir = request.getfixturevalue(data)
    results = decided_matches(data_dir).values()
    wins, losses = (Counter(result[side] for result in results) for side in (0, 1))
    scores = dict.fromkeys(wins + losses, 1 / len(wins + losses))
    for _ in range(20):
        dangling_mass = sum(
            score for player, score in scores.items() if not losses[player]
        )
        next_scores = dict.fromkeys(scores, (0.15 + 0.85 * dangling_mass) / len(scores))
        for winner, loser, _ in results:
            next_scores[winner] += 0.85 * scores[loser] / losses[loser]
        scores = next_scores
    assert_same_rows(
        player_pagerank(spark, data_dir),
        [(p, wins[p], losses[p], score) for p, score in scores.items()],
    )


@pytest.mark.parametrize("data", ["awkward", "large_sample"])
def test_trailing_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    keys_by_date = defaultdict(list)
    key_columns = ["event_key", "first_player_key", "second_player_key"]
    for date, *keys in read_python_rows(
        data_dir, "fixtures", "request_date", *key_columns
    ):
        keys_by_date[date].append(keys)

    estimates = approx_active_players(spark, data_dir).collect()
    assert sorted(row.request_date for row in estimates) == sorted(keys_by_date)
    for row in estimates:
        window = [
            keys
            for date in keys_by_date
            if 0 <= (row.request_date - date).days < 28
            for keys in keys_by_date[date]
        ]
        matches, first_players, second_players = (
            set(column) - {None, ""} for column in zip(*window)
        )
        assert row.source_rows == len(window)
        assert (row.players, row.matches) == pytest.approx(
            (len(first_players | second_players), len(matches)), rel=0.05, abs=2
        )
