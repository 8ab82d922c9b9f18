"""Tests for record linkage not covered by SQL equivalence: learned player links and tournament history links."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from matchflow.plans.registry.enrich import propose_links
from matchflow.plans.registry.fuzzy import find_nearest_entries
from matchflow.plans.registry.learned import (
    LikelihoodRatios,
    estimate_likelihood_ratios,
    predict_links,
    find_best_candidates,
    with_prior,
)
from matchflow.plans.registry.records import (
    RegistryStore,
    clean_registry,
    parse_registry_files,
    get_latest_entries,
    read_registry,
)
from matchflow.plans.registry.tournaments import link_to_history
from matchflow.schemas import (
    PLAYER_ATTRIBUTES,
    PLAYER_REGISTRY_SCHEMA,
    TEXT,
    WAREHOUSE_SCHEMAS,
    schema,
)
from matchflow.sources.tables import read_table
from tests.support import DAY, assert_same_rows, to_multiset, make_df

LAST_NAMES = ["Silva", "Costa", "Lima", "Rocha"]
HISTORY = schema(tourney_id=TEXT, tourney_name=TEXT, tourney_date=TEXT)


def generate_people(rng: random.Random, count: int) -> dict[int, tuple]:
    """Map each registry ID to a random last name followed by attributes in ``PLAYER_ATTRIBUTES`` order."""
    birth_dates = [
        dt.date(1990, 1, 1) + dt.timedelta(days=days) for days in range(2000)
    ]
    pools = [
        LAST_NAMES,
        range(165, 200),
        ["POR", "BRA", "ESP", "ARG"],
        "RRRL",
        birth_dates,
    ]
    return {registry_id: tuple(map(rng.choice, pools)) for registry_id in range(count)}


def with_random_nulls(rng: random.Random, person: tuple) -> tuple:
    return person[0], *(None if rng.random() < 0.2 else value for value in person[1:])


def make_registry(spark, people: dict[int, tuple]):
    rows = [
        (
            registry_id,
            "Ana",
            last_name,
            hand,
            birth_date and f"{birth_date:%Y%m%d}",
            country,
            height,
        )
        for registry_id, (
            last_name,
            height,
            country,
            hand,
            birth_date,
        ) in people.items()
    ]
    return clean_registry(make_df(spark, PLAYER_REGISTRY_SCHEMA, rows))


def test_best_candidates_match_brute_force(spark):
    rng = random.Random(13)
    people = generate_people(rng, 80)
    entries = {
        registry_id: with_random_nulls(rng, person)
        for registry_id, person in people.items()
    }
    players = {
        str(registry_id): with_random_nulls(rng, person)
        for registry_id, person in people.items()
    }
    players["nothing known"] = ("Lima", None, None, None, None)
    weights = [
        LikelihoodRatios(13.0, 0.25),
        LikelihoodRatios(5.0, 0.125),
        LikelihoodRatios(1.5, 0.5),
        LikelihoodRatios(701.0, 0.0625),
    ]

    expected = []
    for key, (last_name, *attrs) in players.items():
        odds = {
            registry_id: (1 + registry_id % 3 / 17)
            * math.prod(
                w.agrees if a == b else w.differs
                for w, a, b in zip(weights, attrs, entry[1:])
                if a and b
            )
            for registry_id, entry in entries.items()
            if entry[0] == last_name
        }
        best_id = max(odds, key=odds.get)
        expected.append((key, best_id, len(odds), odds[best_id] / sum(odds.values())))

    rows = [
        (key, f"{rng.choice(['A.', 'Ána'])} {last_name}", None, *attrs)
        for key, (last_name, *attrs) in players.items()
    ]
    rows += [("linked", "A. Lima", 3), ("stranger", "Z. Lima"), ("nameless",)]
    likelihood_ratios = dict(zip(PLAYER_ATTRIBUTES, weights))
    registry = make_registry(spark, entries).withColumn(
        "prior", F.expr("1 + registry_id % 3 / 17")
    )
    assert_same_rows(
        find_best_candidates(
            make_df(spark, WAREHOUSE_SCHEMAS["players"], rows),
            registry,
            likelihood_ratios,
        ),
        expected,
    )


def test_estimated_likelihood_ratios_recover_held_out_links(spark):
    rng = random.Random(17)
    people = generate_people(rng, 200)
    rows = [
        (
            str(key),
            f"A. {person[0]}",
            key if key % 2 else None,
            *with_random_nulls(rng, person)[1:],
        )
        for key, person in people.items()
    ]
    players = make_df(spark, WAREHOUSE_SCHEMAS["players"], rows)
    registry = make_registry(spark, people)
    links = find_best_candidates(
        players,
        with_prior(registry, players),
        estimate_likelihood_ratios(players, registry),
    ).collect()
    assert (
        len(links) == 100
        and sum(link.registry_id == int(link.player_id) for link in links) >= 85
    )


def test_prior_outperforms_lowest_id_baseline_without_attributes(spark, large_sample):
    stored_players = read_table(spark, large_sample, "stored_players")
    registry = read_registry(spark, large_sample)
    is_held_out = F.crc32("player_id") % 2 == 0
    true_ids = dict(
        stored_players.filter(is_held_out)
        .select("player_id", "registry_id")
        .dropna()
        .collect()
    )
    masked_columns = {
        name: F.when(~is_held_out, F.col(name))
        for name in ("registry_id", *PLAYER_ATTRIBUTES)
    }
    players = stored_players.withColumns(masked_columns)

    def accuracy(links) -> float:
        return mean(
            link.registry_id == true_ids[link.player_id]
            for link in links.collect()
            if link.player_id in true_ids
        )

    learned_links = find_best_candidates(
        players,
        with_prior(registry, players),
        estimate_likelihood_ratios(players, registry),
    )
    baseline_links = propose_links(players, registry)
    assert accuracy(learned_links.filter("candidates > 1")) >= 1.5 * accuracy(
        baseline_links.filter("candidate_count > 1")
    )


def test_single_candidate_with_mismatched_birth_date_has_low_probability(spark):
    people = generate_people(random.Random(19), 100)
    birth_date = dt.date(1990, 1, 31)
    registry = make_registry(
        spark, people | {500: ("Unique", None, None, None, birth_date)}
    )
    rows = [
        (str(key), f"A. {last_name}", key if key % 2 else None, *attrs)
        for key, (last_name, *attrs) in people.items()
    ]
    rows += [(f"stranger {i}", f"Z. Absent{i}") for i in range(10)]
    rows += [
        {"player_id": str(date), "full_name": "A. Unique", "birth_date": date}
        for date in (birth_date, DAY)
    ]
    links = predict_links(
        make_df(spark, WAREHOUSE_SCHEMAS["players"], rows), registry
    ).filter("registry_id = 500")
    probabilities = dict(links.select("player_id", "probability").collect())
    assert probabilities[str(birth_date)] > 0.99 and probabilities[str(DAY)] < 0.5


def test_fuzzy_matching_counts_each_registry_row_once_and_keeps_duplicate_players(
    spark,
):
    # The names are synthetic test data.
    entries = [
        (5, "Al", "Lima"),
        (5, "Al", "Lima"),
        (None, "Ana", "Lima"),
        (2, "A", "Llima"),
        (3, "Ali", "Ma"),
    ]
    entries += [(1, None, "Lima"), (1, "A", ""), (1, "-", "Alima"), (None, "Bo", "X")]
    names = [("twice", "A. Lima")] * 2 + [
        (None, "Ána Lina"),
        ("short", "B"),
        ("none", None),
        ("empty", ""),
    ]
    players = make_df(
        spark, WAREHOUSE_SCHEMAS["players"], [*names, ("linked", "A. Lima", 5)]
    )
    registry = clean_registry(make_df(spark, PLAYER_REGISTRY_SCHEMA, entries))
    expected = [("twice", 3, 0, 5)] * 2 + [(None, None, 1, 1), ("short", None, 1, 1)]
    assert to_multiset(find_nearest_entries(players, registry)) == to_multiset(expected)
    assert find_nearest_entries(players, registry.limit(0)).isEmpty()
    assert find_nearest_entries(players.limit(0), registry).isEmpty()


def test_registry_merge_is_idempotent(spark, awkward, tmp_path):
    updates = get_latest_entries(
        parse_registry_files(read_table(spark, awkward, "csv_files"))
    )
    store = RegistryStore(spark, tmp_path)
    store.merge(updates, read_registry(spark, awkward))
    after_first_merge = to_multiset(spark.read.parquet(*store.folders["registry"]))
    assert store.merge(updates).filter("action = 'inserted'").isEmpty()
    assert (
        to_multiset(spark.read.parquet(*store.folders["registry"])) == after_first_merge
    )


def test_tournaments_link_to_nearest_edition_with_matching_name(spark):
    names = {
        "a": "ATP São Paulo Open",
        "b": "Porto",
        "c": "Faro",
        "d": "Open Cup",
        "e": None,
    }
    dated_rows = [(key, name, None, DAY) for key, name in names.items()]
    tournaments = make_df(
        spark, WAREHOUSE_SCHEMAS["tournaments"], [*dated_rows, ("f", "Porto")]
    )
    history = [
        *[("this week", "Paulo, Sao", "20251021")] * 3,
        ("last year", "Sao Paulo", "20241027"),
        ("next week", "Sao Paulo", "20251028"),
        ("tie 2", "Porto", "20251014"),
        ("tie 1", "PORTO Challenger", "20251103"),
        ("too early", "Faro", "20251013"),
        ("too late", "Faro", "20251104"),
        ("undated", "Faro", "2025"),
        ("generic", "Cup", "20251027"),
    ]
    links = link_to_history(
        tournaments, make_df(spark, HISTORY, history), max_days_apart=7
    )
    assert to_multiset(
        links.select("tournament_id", "tourney_id", "days_apart")
    ) == to_multiset(
        [
            ("a", "this week", 0),
            ("b", "tie 1", 7),
            *((key, None, None) for key in "cdef"),
        ]
    )


@pytest.mark.parametrize("limit", [0, 3, 14])
def test_nearest_edition_is_found_for_any_date_and_shared_by_duplicate_ids(
    spark, limit
):
    days = [dt.date(1969, 10, 1) + dt.timedelta(days=offset) for offset in range(200)]
    start_dates = {
        f"edition {offset}": days[offset]
        for offset in (20, 21, 22, 56, 57, 91, 92, 150)
    }
    tournament_dates = [(str(date), date) for date in days] + [
        ("twice", days[0]),
        ("twice", days[150]),
        (None, days[20]),
    ]
    expected = []
    for key, _ in tournament_dates:
        gaps = [
            (edition, (date - start).days)
            for edition, start in start_dates.items()
            for k, date in tournament_dates
            if k == key
        ]
        days_apart, edition = min(
            (max(-gap, 0, gap - 6), edition) for edition, gap in gaps
        )
        expected.append(
            (key, edition, days_apart)
            if key and days_apart <= limit
            else (key, None, None)
        )
    tournaments = make_df(
        spark,
        WAREHOUSE_SCHEMAS["tournaments"],
        [(key, "Faro", None, date) for key, date in tournament_dates],
    )
    history = make_df(
        spark,
        HISTORY,
        [
            (edition, "Faro", f"{start:%Y%m%d}")
            for edition, start in start_dates.items()
        ],
    )
    links = link_to_history(tournaments, history, limit)
    assert to_multiset(
        links.select("tournament_id", "tourney_id", "days_apart")
    ) == to_multiset(expected)
