"""Decoding statistics cells. The broken cells here are made up for the tests."""

from __future__ import annotations

import ast
import json
import random

import pytest

from matchflow.operators.statistics import _parse_natively, with_elements
from matchflow.schemas import TEXT, schema
from tests.support import make_df, make_stat

FIELDS = ("player_key", "stat_period", "stat_name", "stat_value")


def decoded(spark, cells) -> dict:
    rows = with_elements(
        make_df(spark, schema(statistics=TEXT), [(cell,) for cell in cells])
    ).collect()
    return {
        cell: elements and [element and tuple(element) for element in elements]
        for cell, elements in rows
    }


def decode_in_python(cell: str) -> list | None:
    for parse in (json.loads, ast.literal_eval):
        try:
            items = parse(cell)
        except (ValueError, SyntaxError):
            continue
        if isinstance(items, list):
            return [texts(item) if isinstance(item, dict) else None for item in items]
    return None


def texts(item: dict) -> tuple:
    return tuple(None if item.get(name) is None else str(item[name]) for name in FIELDS)


def test_json_and_python_literals_parse_to_same_elements(spark):
    elements = [
        make_stat(7, 'O\'Neil said "None, True"', "5\u00a0%"),
        42,
        None,
        make_stat("007", "back\\slash\n", None) | {"final": True},
        [make_stat(1, "nested", 1)],
        {},
    ]
    expected = [("7", "match", 'O\'Neil said "None, True"', "5\u00a0%"), None, None]
    expected += [("007", "match", "back\\slash\n", None), None, (None,) * 4]
    assert list(decoded(spark, [repr(elements), json.dumps(elements)]).values()) == [
        expected,
        expected,
    ]


def test_malformed_or_non_list_cells_parse_to_null(spark):
    valid = repr([make_stat(1, "Aces", "5")])
    cells = [
        None,
        "",
        " ",
        "42",
        "None",
        valid[1:-1],
        valid[:-1],
        f"{valid} junk",
        f"{valid}]",
        f"{valid}, {valid}",
    ]
    cells += [
        "[{'stat_value': null}]",
        "[NaN]",
        "[__import__('os')]",
        f'{valid}], "complete": true}} ',
    ]
    cells += [
        '[{"stat_value": 1}]], "complete": true} junk',
        '[1]], "mark": "end"} junk',
    ]
    assert decoded(spark, cells) == dict.fromkeys(cells)


def test_native_parser_handles_non_object_elements(spark):
    elements = [make_stat(7, "Aces", 7.0), 42, None, "{}", [1]]
    df = make_df(
        spark, schema(statistics=TEXT), [(repr(elements),), (json.dumps(elements),)]
    )
    for (parsed,) in df.select(_parse_natively(df.statistics)).collect():
        assert parsed == [("7", "match", "Aces", "7.0"), None, None, None, None]


def test_large_cell_is_parsed_without_truncation(spark):
    elements = [
        make_stat(number, "Aces", None if number % 3 else number)
        for number in range(20_000)
    ]
    assert decoded(spark, [repr(elements)])[repr(elements)] == [
        texts(element) for element in elements
    ]


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
def test_fuzzed_cells_match_python_reference_parser(spark):
    rng = random.Random(11)
    values = [
        None,
        7,
        -3,
        "5%",
        "None",
        "it's",
        'a "b"',
        "\u00a0",
        "é",
        "null",
        "[",
        "}, {",
        "",
    ]

    def make_fuzzed_cell() -> str:
        items = [
            {name: rng.choice(values) for name in rng.sample(FIELDS, 3)}
            for _ in range(rng.randrange(3))
        ]
        text = rng.choice([repr, json.dumps])(
            [*items, *rng.sample([True, False, None, 4], rng.randrange(2))]
        )
        split_index = rng.randrange(len(text))
        head = text[:split_index]
        tail = text[split_index:]
        return rng.choice(
            [text, head, head + tail[1:], head + rng.choice(",'\"] ") + tail]
        )

    cells = {make_fuzzed_cell() for _ in range(6000)}
    assert decoded(spark, cells) == {cell: decode_in_python(cell) for cell in cells}
