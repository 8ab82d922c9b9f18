"""Generate a small synthetic dataset by sampling from pools of edge-case values.

The pools are small enough that every table contains ties, duplicates, nulls and near-identical keys.
These are too rare in real data to expose incorrect tie-breaking.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from pathlib import Path

from matchflow.schemas import (
    FIXTURE_COLUMNS,
    MEASURES,
    ODDS_QUOTES_SCHEMA,
    PLAYER_REGISTRY_SCHEMA,
)
from tests.support import day, hours_after_noon, write_data_dir

PLAYERS = [
    "1",
    "2",
    "3",
    "4",
    "7",
    "007",
    "7.0",
    "8",
    "8.0",
    "8 ",
    "9.0",
    "10",
    "x",
    "X",
    "",
]
MATCHES = [*map(str, range(100, 150)), "0100", "100.0", ""]
TOURNAMENTS = ["50", "050", "51", "52", "53", ""]
NAMES = [
    "A. Silva",
    "a. SILVA",
    "\u00a0A. Silva\t",
    "A. Sílva",
    "Ana Silva",
    "A. Silvo",
    "B. O'Neil",
    "NA",
    " ",
    "",
]
TOURNAMENT_NAMES = [
    "Lisbon Open",
    "LISBON  open",
    "Lisbón-Open",
    'The "Cup", 2',
    "Two\nlines",
    "C:\\",
    " padded ",
    "?!",
    "",
]
DATES = [
    "2025-10-27",
    "2025-10-26",
    "2025-02-30",
    "2025-1-5",
    "27/10/2025",
    "2025-10-27 ",
    "",
]
START_TIMES = ["09:30", "9:05", "23:59:59", "24:00", "9:5", "09:30 ", ""]
WINNERS = [
    "First Player",
    "First Player",
    "Second Player",
    "Second Player",
    "first player",
    "Draw",
    "",
]
STAT_NAMES = [
    "Aces",
    "Aces",
    "ACES",
    " Aces",
    "Double Faults",
    "1st Serve Percentage",
    "Winners",
    "None",
]
STAT_VALUES = [
    "5",
    7,
    "61.5%",
    "-1.5",
    "3/5",
    "nan",
    "1d",
    "40000",
    " 2 ",
    "1e1",
    "",
    "5\u00a0%",
    "it's",
]
PRICES = [
    "1.85",
    "1.85",
    "2.10",
    " 3 ",
    "1.25",
    "1e1",
    "1",
    ".5",
    "5/2",
    "1,85",
    "NaN",
    "Infinity",
    "2f",
    "",
]
QUOTE_TIMES = [
    "2025-10-27T10:00:00Z",
    "2025-10-27T07:00:00-03:00",
    "2025-10-27 10:30:00",
    "2025-10-27T16:00+05:30",
    "2025-10-27",
    "2025-09-30T23:30:00.250-01:00",
    "2025-02-30T10:00:00Z",
    "14:30",
    "1761559200",
]
# Synthetic malformed and unusual response bodies.
BAD_BODIES = [
    None,
    "<html>Bad gateway</html>",
    '{"success": 1, "result": [{"a"',
    '{"success": 1} trailing',
    '[{"success": 1}]',
    '{"success": 0, "result": [{"a": 1}]}',
    '{"success": "1", "result": [{"a": 1}]}',
    '{"success": true}',
    '{"success": 1.0}',
    '{"success": 1, "result": [null, 3]}',
]


def write_edge_case_data(folder: Path, seed: int) -> str:
    gen = _RandomDataGenerator(seed)
    return write_data_dir(
        folder,
        fixtures=gen.fixtures(),
        api_responses=[gen.response(i) for i in range(120)],
        csv_files=gen.csv_files(),
        odds_quotes=[
            {"match_id": gen.of(MATCHES[-8:]), "fetched_at": gen.time()} | gen.quote()
            for _ in range(900)
        ],
        player_registry=[gen.registry_entry(i) for i in range(40)],
        stored_players=[
            gen.stored_player(key) for key in [*PLAYERS[3:], *map(str, range(20, 50))]
        ],
        stored_tournaments=[
            (key, gen.of(TOURNAMENT_NAMES), gen.of(["Singles", ""]), day(-9))
            for key in TOURNAMENTS[2:]
        ],
        stored_matches=[
            gen.stored_match(key) for key in [*MATCHES[10:], *map(str, range(200, 300))]
        ],
        stored_match_players=gen.participants([*MATCHES, *map(str, range(205, 300))]),
        stored_match_stats=gen.stored_statistics(
            [*MATCHES, *map(str, range(200, 260))]
        ),
        match_history=[gen.public_match(i) for i in range(400)],
    )


class _RandomDataGenerator(random.Random):
    def of(self, pool):
        """Return a random value from the pool, or None with 10% probability."""
        return None if self.random() < 0.1 else self.choice(pool)

    def time(self) -> dt.datetime:
        """Return a random timestamp, covering values on and next to the 72-hour and 7-day window boundaries."""
        return hours_after_noon(self.choice([-169, -168, -73, -72, -2, -1.5, 0, 6, 12]))

    def statistics(self) -> list:
        def make_stat_entry():
            fields = {
                "player_key": self.of([1, 7, "007", "8"]),
                "stat_period": self.of(["match", "match", "match", "Match", "set1"]),
                "stat_name": self.of(STAT_NAMES),
                "stat_value": self.of(STAT_VALUES),
                "is_final": self.of([True, False]),
            }
            return {
                name: value for name, value in fields.items() if self.random() < 0.95
            }

        return [
            make_stat_entry() if self.random() < 0.9 else self.of([42, "text", [1]])
            for _ in range(self.randrange(12))
        ]

    def statistics_cell(self) -> str | None:
        text = self.choice([repr, json.dumps])(self.statistics())
        return self.of([*[text] * 8, text[:-3], f"{text} junk", "{}", " ", ""])

    def fixture(self) -> dict:
        return {
            "event_key": self.of(MATCHES),
            "event_date": self.of(DATES),
            "event_time": self.of(START_TIMES),
            "first_player_key": self.of(PLAYERS),
            "event_first_player": self.of(NAMES),
            "second_player_key": self.of(PLAYERS),
            "event_second_player": self.of(NAMES),
            "event_winner": self.of(WINNERS),
            "event_final_result": self.of(["2 - 0", "-", "nan", ""]),
            "event_status": self.of(["Finished", "Set 2", ""]),
            "tournament_key": self.of(TOURNAMENTS),
            "tournament_name": self.of(TOURNAMENT_NAMES),
            "event_type_type": self.of(["Singles", "Doubles", ""]),
            "tournament_season": self.of(["2025", ""]),
            "tournament_round": self.of(["R1", "Final", ""]),
            "statistics": self.statistics_cell(),
        }

    def fixtures(self) -> list[dict]:
        """Generate fixture rows with fetch times shared across dates and many duplicates across fetches."""
        repeated_fixtures = [self.fixture() for _ in range(15)]
        return [
            (self.choice(repeated_fixtures) if self.random() < 0.5 else self.fixture())
            | {
                "request_date": day(-self.choice([0, 1, 3, 60, 120])),
                "fetched_at": hours_after_noon(self.choice([-2, 0, 6])),
            }
            | {"src_row": src_row}
            for src_row in self.sample(range(-5, 2**40), 600)
        ]

    def quote(self) -> dict:
        return {
            "player_key": self.of(["1", "1", "2", "2", "7", ""]),
            "bookmaker": self.of(["north", "north", "North", ""]),
            "price": self.of(PRICES),
            "prob": self.of(PRICES),
            "stake": self.of(PRICES),
            "updated_at": self.of(QUOTE_TIMES),
        }

    def result(self, endpoint: str) -> list | dict:
        size = self.randrange(6)
        if endpoint == "get_odds":
            odds_entry = {
                "Market": {"Set": {"One": {"Home": 1.5}}, "Empty": {}},
                "match_time": self.of(QUOTE_TIMES),
            }
            quote_lists = (
                [
                    self.of([self.quote(), self.quote() | {"price": 2.5}])
                    for _ in range(3)
                ]
                for _ in range(size)
            )
            return {
                key: self.of([odds_entry | {"quotes": quotes}])
                for key, quotes in zip(MATCHES[::-7], quote_lists)
            }
        if endpoint == "get_players":
            return [self.of([self.profile()]) for _ in range(size)]
        records = (
            self.fixture() | {"statistics": self.of([self.statistics()])}
            for _ in range(size)
        )
        return [self.of([record, record | {"event_key": 100}]) for record in records]

    def profile(self) -> dict:
        birth = {"date": self.of(DATES), "place": {"town": "Faro"}}
        return {
            "player_key": self.of([7, "7", "007", *range(20, 30)]),
            "player_name": self.of(NAMES),
            "player_country": self.of(["POR", ""]),
            "bio": self.of([{"hand": self.of(["R", ""]), "birth": birth}]),
            "seasons": self.of(
                [
                    [
                        self.of([{"rank": self.of([3, 12, "1"])}])
                        for _ in range(self.randrange(4))
                    ]
                ]
            ),
        }

    def response(self, response_id: int) -> dict:
        endpoint = self.choice(
            [
                "get_fixtures",
                "get_fixtures",
                "get_odds",
                "get_players",
                "GET_FIXTURES",
                "fixtures",
            ]
        )
        valid_body = json.dumps({"success": 1, "result": self.result(endpoint)})
        return {
            "response_id": response_id,
            "endpoint": endpoint,
            "request_date": day(-self.choice([0, 0, 1, 99, 100])),
            "tournament_key": self.choice([None, "50", ""]),
            "player_key": self.choice([None, None, "7"]),
            "fetched_at": hours_after_noon(self.choice([-12, 0, 5.5, 6])),
            "http_status": self.of([*[200] * 8, 399, 400]),
            "body": valid_body if self.random() < 0.8 else self.choice(BAD_BODIES),
            # These API keys are dummy values.
            "error_text": self.of(
                [
                    "Timed out: /?APIkey=made-up&method=x, then APIkey=again now; apikey=kept"
                ]
            ),
        }

    def registry_entry(self, player_id: int | str | None) -> dict:
        return {
            "player_id": player_id,
            "name_first": self.of(
                ["Ana", " Alice\u00a0", "ANA", "Bob", "Ána", " ", "NA"]
            ),
            "name_last": self.of(
                ["Silva", "SILVA\t", "Sílva", "Silvas", "O'Neil", "ONeil", ""]
            ),
            "hand": self.of(["R", "L", "N/A"]),
            "dob": self.of(["19900131", "19900131.0", "19900000", "1990", "19900230"]),
            "ioc": self.of(["POR", "BRA", "por"]),
            "height": self.of([170, 185]),
        }

    def csv_files(self) -> list[tuple]:
        def render_csv(columns, rows) -> str:
            buffer = io.StringIO()
            header = self.sample([*columns, "remark"], len(columns))
            writer = csv.DictWriter(
                buffer,
                header,
                extrasaction="ignore",
                lineterminator=self.choice(["\n", "\r\n"]),
            )
            writer.writeheader()
            writer.writerows(rows)
            return buffer.getvalue() + self.choice(["", "\n"])

        ids = [1, 2, "2.0", 77, 78, "-4", "x", "NA", 2**63]
        files = {
            "fixtures_empty.csv": "",
            "fixtures_notes.txt": "event_key\n999\n",
            "other_0.csv": "event_key\n998\n",
        }
        for i in range(6):
            files[f"fixtures_{i}.csv"] = render_csv(
                FIXTURE_COLUMNS, [self.fixture() for _ in range(8 * i)]
            )
            entries = [self.registry_entry(self.of(ids)) for _ in range(4 * i)]
            files[f"registry_{i}.csv"] = render_csv(
                PLAYER_REGISTRY_SCHEMA.names, entries
            )
            quotes = [
                self.quote() | {"match_id": self.of(MATCHES[-4:])} for _ in range(4 * i)
            ]
            files[f"odds_{i}.csv"] = render_csv(ODDS_QUOTES_SCHEMA.names, quotes)
        return [
            (name, hours_after_noon(self.randrange(2)), text)
            for name, text in files.items()
        ]

    def stored_player(self, player_id: str) -> tuple:
        registry_id = self.choice([None, None, None, self.randrange(45)])
        attribute_pools = (
            [170, 179, -5],
            ["POR", "BRA"],
            ["R", "L"],
            [dt.date(1990, 1, 31), dt.date(1991, 2, 1)],
        )
        return (
            player_id,
            self.of(NAMES),
            registry_id,
            *(self.choice([None, *pool]) for pool in attribute_pools),
        )

    def stored_match(self, match_id: str) -> tuple:
        season = self.of(["2025", "nan"])
        round_name = self.of(["R1", "Final"])
        score = self.of(["2 - 0", "nan", ""])
        return (
            match_id,
            self.choice(TOURNAMENTS),
            season,
            round_name,
            score,
            self.of([self.time()]),
        )

    def participants(self, match_ids: list[str]) -> list[tuple]:
        rows = []
        for match_id in match_ids:
            winner, loser = self.sample(
                PLAYERS[:2] if match_id in MATCHES[-8:] else PLAYERS[:9], 2
            )
            valid_rows = [(match_id, winner, True), (match_id, loser, False)]
            invalid_rows = [
                valid_rows[0],
                (match_id, winner, False),
                (match_id, loser, True),
                (match_id, "", False),
            ]
            rows += [
                *valid_rows,
                *self.choice([[], [], [], [self.choice(invalid_rows)]]),
            ][self.random() < 0.05 :]
        return rows

    def stored_statistics(self, match_ids: list[str]) -> list[tuple]:
        pairs = (
            (match_id, player_id)
            for match_id in match_ids
            for player_id in self.sample(PLAYERS[:9], 4)
        )
        return [
            (*pair, *(self.of([0, 5, 5, 60, -1, 999]) for _ in MEASURES))
            for pair in pairs
        ]

    def public_match(self, row_id: int) -> tuple:
        dates = [
            "20251013",
            "20251013.0",
            "20250928",
            "20250927",
            "20251101",
            "20251102",
            "20250000",
            "2025",
        ]
        edition = (
            self.of([1, 2]),
            self.of(TOURNAMENT_NAMES),
            self.of(dates),
            self.of(["Clay"]),
            "R1",
        )
        return (
            row_id,
            *edition,
            self.of(range(6)),
            self.of(range(6)),
            None,
            None,
            self.of(["6-4 6-4"]),
        )
