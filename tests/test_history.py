"""Tests for linking warehouse matches and players to the public match history."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count

import pytest

from matchflow.plans.registry.history import (
    link_players_by_opponents,
    unify_match_history,
)
from matchflow.plans.registry.tournaments import link_tournaments_to_history
from tests.support import (
    DAY,
    to_multiset,
    decided_matches,
    hours_after_noon,
    read_python_rows,
    write_data_dir,
)

LISBON = [("50", "Lisbon Open", None, DAY)]
LINKED = [("a", None, 1), ("b", None, 2), ("c", None, 3)]


def make_history_row(
    history_id: int, winner: int | None, loser: int | None, score: str | None = "6-0"
) -> tuple:
    return (
        history_id,
        1,
        "LISBON",
        "20251027",
        "Clay",
        "R1",
        winner,
        loser,
        None,
        None,
        score,
    )


def make_stored_matches(*results: str) -> dict:
    """Build stored match tables from chronological results, each a two-letter string of winner and loser IDs."""
    return {
        "stored_tournaments": LISBON,
        "stored_matches": [
            (f"m{i}", "50", None, None, "2 - 0", hours_after_noon(i))
            for i in range(len(results))
        ],
        "stored_match_players": [
            (f"m{i}", key, key == pair[0])
            for i, pair in enumerate(results)
            for key in pair
        ],
    }


def test_merges_feed_and_history_matches_by_head_to_head_order(spark, tmp_path):
    history = [
        make_history_row(10, 1, 2),
        make_history_row(11, 1, 2),
        make_history_row(12, 1, 2, "7-5"),
        make_history_row(13, 1, None),
    ]
    data_dir = write_data_dir(
        tmp_path,
        **make_stored_matches("ab", "ba", "ab", "ax"),
        stored_players=[("a", None, 1), ("b", "B. Lima")],
        player_registry=[(2, "Bia", "Lima")],
        match_history=history,
    )
    unified = unify_match_history(spark, data_dir).drop(
        "tourney_id", "start_time", "surface"
    )
    assert to_multiset(unified) == to_multiset(
        [
            ("m0", 10, "both", 1, 2, "6-0", False),
            ("m1", 12, "both", 1, 2, "7-5", True),
            ("m2", None, "feed", 1, 2, "2 - 0", None),
            ("m3", None, "feed", 1, None, "2 - 0", None),
            (None, 13, "history", 1, None, "6-0", None),
        ]
    )


def test_orders_feed_matches_by_start_time_and_history_by_id(spark, tmp_path):
    start_times = {
        "m0": None,
        "m1": hours_after_noon(2),
        "m2": hours_after_noon(2),
        "m3": hours_after_noon(1),
    }
    stored = make_stored_matches(*["ab"] * 4) | {
        "stored_matches": [
            (key, "50", None, None, None, start_time)
            for key, start_time in start_times.items()
        ]
    }
    history = [
        make_history_row(history_id, 2, 1, f"6-{history_id}")
        for history_id in (4, 2, 0, 3, 1)
    ]
    data_dir = write_data_dir(
        tmp_path, **stored, stored_players=LINKED, match_history=history
    )
    pairs = unify_match_history(spark, data_dir).select("match_id", "history_id")
    assert to_multiset(pairs) == to_multiset(
        [("m3", 0), ("m1", 1), ("m2", 2), ("m0", 3), (None, 4)]
    )


def test_duplicate_ids_share_pairing_and_null_ids_stay_unpaired(spark, tmp_path):
    stored = make_stored_matches("ab", "ac")
    stored["stored_matches"] += [("m0", "unknown"), (None, "50")]
    history = [
        make_history_row(10, 1, 2),
        make_history_row(10, 7, None),
        make_history_row(None, 1, 3),
        make_history_row(11, 1, 3, None),
        (12,),
        (13,),
    ]
    data_dir = write_data_dir(
        tmp_path, **stored, stored_players=LINKED, match_history=history
    )
    unified = unify_match_history(spark, data_dir).select(
        "match_id", "history_id", "source", "winner_id"
    )
    assert to_multiset(unified) == to_multiset(
        [
            *[("m0", 10, "both", 1), ("m0", 10, "both", 7)] * 2,
            ("m1", None, "feed", 1),
            (None, None, "feed", None),
            (None, None, "history", 1),
            (None, 11, "history", 1),
            (None, 12, "history", None),
        ]
    )


def test_pairing_requires_two_players_and_result_requires_one_winner(spark, tmp_path):
    participants = {
        "m0": [("a", True), ("b", True)],
        "m1": [("a", None), ("b", False)],
        "m2": [("a", True), ("a", False), ("b", None), ("b", None)],
        "m3": [("x", True), ("b", False)],
        "m4": [("a", True), ("b", False), ("c", False)],
        "m5": [("a", True)],
        "m6": [(None, False), ("b", True)],
    }
    stored = make_stored_matches(*["ab"] * 7) | {
        "stored_match_players": [
            (key, *row) for key in participants for row in participants[key]
        ]
    }
    history = [
        make_history_row(history_id, 2, 1, f"6-{history_id}") for history_id in range(3)
    ]
    data_dir = write_data_dir(
        tmp_path, **stored, stored_players=LINKED, match_history=history
    )
    unified = unify_match_history(spark, data_dir)
    assert to_multiset(
        unified.select(
            "match_id", "history_id", "winner_id", "loser_id", "winner_differs"
        )
    ) == to_multiset(
        [
            ("m0", 0, 2, 1, None),
            ("m1", 1, 2, 1, None),
            ("m2", 2, 2, 1, True),
            ("m3", None, None, 2, None),
            ("m4", None, None, None, None),
            ("m5", None, None, None, None),
            ("m6", None, 2, None, None),
        ]
    )


@pytest.mark.parametrize(
    ("rows", "sources"),
    [
        ({}, []),
        (make_stored_matches("ab"), [("feed",)]),
        ({"match_history": [make_history_row(1, 1, 2)]}, [("history",)]),
    ],
)
def test_handles_empty_feed_or_history(spark, tmp_path, rows, sources):
    assert to_multiset(
        unify_match_history(spark, write_data_dir(tmp_path, **rows)).select("source")
    ) == to_multiset(sources)


def test_links_propagate_and_tied_candidates_stay_unlinked(spark, tmp_path):
    results = [(8, 1), (8, 2), (9, 8), (9, 3), (1, 5), (2, 5), (3, 6), (4, 6)]
    data_dir = write_data_dir(
        tmp_path,
        **make_stored_matches("xa", "xb", "yx", "yc", "at", "bt", "ct", "dt"),
        stored_players=[
            *((key, None, registry_id) for registry_id, key in enumerate("abcd", 1)),
            ("x",),
            ("y",),
            ("t",),
        ],
        match_history=[
            make_history_row(history_id, *pair)
            for history_id, pair in enumerate(results)
        ],
    )
    assert to_multiset(link_players_by_opponents(spark, data_dir)) == to_multiset(
        [("x", 8, 1, 2), ("y", 9, 2, 2)]
    )


def test_links_by_opponents_equal_brute_force(spark, sample):
    history_tourney_ids = dict(
        link_tournaments_to_history(spark, sample)
        .select("tournament_id", "tourney_id")
        .collect()
    )
    tournament_by_match = dict(
        read_python_rows(sample, "stored_matches", "match_id", "tournament_id")
    )
    links = dict(read_python_rows(sample, "stored_players", "player_id", "registry_id"))
    history_opponents, expected = defaultdict(set), []
    for tourney, winner, loser in read_python_rows(
        sample, "match_history", "tourney_id", "winner_id", "loser_id"
    ):
        if None not in (tourney, winner, loser):
            history_opponents[tourney, winner, True].add(loser)
            history_opponents[tourney, loser, False].add(winner)
    for iteration in count(1):
        votes_by_player = defaultdict(set)
        previous_link_count = len(expected)
        for match_id, (winner, loser, _) in decided_matches(sample).items():
            for player, opponent, opponent_won in (
                (winner, loser, False),
                (loser, winner, True),
            ):
                candidate_ids = history_opponents[
                    history_tourney_ids.get(tournament_by_match.get(match_id)),
                    links.get(opponent),
                    opponent_won,
                ]
                if links.get(player, 0) is None and len(candidate_ids) == 1:
                    votes_by_player[player].add((*candidate_ids, opponent))
        for player, votes in votes_by_player.items():
            (best_candidate, max_votes), *other_candidates = Counter(
                candidate for candidate, _ in votes
            ).most_common()
            if max_votes >= 2 and all(
                vote_count < max_votes for _, vote_count in other_candidates
            ):
                links[player] = best_candidate
                expected.append((player, best_candidate, iteration, max_votes))
        if len(expected) == previous_link_count:
            break
    assert expected and to_multiset(
        link_players_by_opponents(spark, sample)
    ) == to_multiset(expected)
