"""Table-driven tests for column expressions, mapping input strings to expected values."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from matchflow.functions import dates, json_values, numbers, text
from matchflow.schemas import TEXT, schema
from tests.support import make_df


def expect_nulls(*inputs: str | None) -> dict:
    return dict.fromkeys([*inputs, None])


def with_json_input(function):
    return lambda value: function(F.parse_json(value))


CASES = {
    "decimal_number": (
        numbers.decimal_number,
        {
            "1.85": 1.85,
            ".5": 0.5,
            "5.": 5.0,
            "1e3": 1000.0,
            " -2 ": -2.0,
            "+1E-1": 0.1,
            "007": 7.0,
        }
        | expect_nulls(
            "",
            " ",
            ".",
            "5/2",
            "1,85",
            "40%",
            "2f",
            "1d",
            "NaN",
            "Infinity",
            "1e999",
            "0x10",
            "\t1",
            "1\n",
        ),
    ),
    "percent_number": (
        numbers.percent_number,
        {"65%": 65.0, "%6%1.5": 61.5, "7": 7.0} | expect_nulls("3/5", "%", "nan"),
    ),
    "whole_number": (
        lambda value: numbers.whole_number(value, "int"),
        {"185": 185, "185.0": 185, "007": 7}
        | expect_nulls("185.5", "185.00", "-4", " 5", "2147483648", "٣"),
    ),
    "iso_date": (
        dates.iso_date,
        {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
        | expect_nulls(
            "2025-02-29",
            "2025-1-5",
            "2025-10-27 ",
            "2025-10-27\n",
            "2025-10-27T10",
            "2025",
            "0000-01-01",
        ),
    ),
    "compact_date": (
        dates.compact_date,
        {"19900131": date(1990, 1, 31), "19900131.0": date(1990, 1, 31)}
        | expect_nulls("19900000", "19900230", "1990", "1990-01-31", "19900131.5"),
    ),
    "local_timestamp": (
        lambda time_col: dates.local_timestamp(F.lit("2025-03-09"), time_col),
        {
            "9:05": datetime(2025, 3, 9, 9, 5),
            "23:59:59": datetime(2025, 3, 9, 23, 59, 59),
            "02:30": datetime(2025, 3, 9, 2, 30),
        }
        | expect_nulls("", "24:00", "9:5", "09:60", "09:30:60", "09:30 ", "9"),
    ),
    "utc_timestamp": (
        dates.utc_timestamp,
        {
            "2025-10-27": datetime(2025, 10, 27),
            "2025-10-27 10:00": datetime(2025, 10, 27, 10),
            "2025-10-27T10": datetime(2025, 10, 27, 10),
            "2025-10-27T10:00:00Z": datetime(2025, 10, 27, 10),
            "2025-10-27T10:00:00-03:00": datetime(2025, 10, 27, 13),
            "2025-10-27T10:00:00-00:30": datetime(2025, 10, 27, 10, 30),
            "2025-10-27T01:00:00+0530": datetime(2025, 10, 26, 19, 30),
            "2025-10-27T10:00:00.25+02": datetime(2025, 10, 27, 8, 0, 0, 250_000),
            "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        }
        | expect_nulls("14:30", "1761559200", "2025-02-30", "")
        | expect_nulls("2025-10-27T25:00", "2025-10-27T10:00 UTC", "2025-10-27Z"),
    ),
    "utc_timestamp_with_formats": (
        lambda value: dates.utc_timestamp(value, ["dd/MM/yyyy HH:mm", "dd.MM.yyyy"]),
        {"2025-10-27": datetime(2025, 10, 27), "27.10.2025": datetime(2025, 10, 27)}
        | {"09/03/2025 02:30": datetime(2025, 3, 9, 2, 30)}
        | expect_nulls("30.02.2025", "14:30"),
    ),
    "snapshot_name": (
        lambda timestamp_col: dates.snapshot_name(
            F.lit("odds"), timestamp_col.cast("timestamp_ntz")
        ),
        {
            "2025-10-27 09:30:00": "odds_2025-10-27T093000Z",
            "2025-03-09 02:30:01.9": "odds_2025-03-09T023001Z",
        },
    ),
    "stripped": (
        text.stripped,
        {"\u00a0\t Ana  Maria\u2003\n": "Ana  Maria", "x": "x"}
        | expect_nulls("", " \u00a0"),
    ),
    "abbreviated_name_key": (
        lambda first_name: text.abbreviated_name_key(first_name, F.lit("da Silva")),
        {"Ana": "a. da silva", "Élia": "é. da silva", "Яна": "я. da silva"}
        | expect_nulls(),
    ),
    "repaired_key": (
        text.repaired_key,
        {
            "8.0": "8",
            "007.0": "007",
            "007": "007",
            "8.00": "8.00",
            "8.0.0": "8.0.0",
            "x8.0": "x8.0",
            "8.0\n": "8.0\n",
        },
    ),
    "measure_name": (
        text.measure_name,
        {"Double Faults": "double_faults", " Aces": "_aces", "A\u00a0B": "a\u00a0b"},
    ),
    "feed_name": (
        text.feed_name,
        {"get_odds": "odds", "get_get_odds": "get_odds", "forget_me": "forget_me"},
    ),
    # The API keys are dummy values.
    "without_access_key": (
        text.without_access_key,
        {
            "?APIkey=abc&x=1 and APIkey=def": "?APIkey=***&x=1 and APIkey=***",
            "APIkey= apikey=k": "APIkey=*** apikey=k",
        },
    ),
    "folded_name": (
        text.folded_name,
        {"J.-P. O'Néil 2": "jponeil2", "Йока": "иока"} | expect_nulls(" - "),
    ),
    "folded_words": (
        text.folded_words,
        {" São--Paulo (OPEN) ": "sao paulo open"} | expect_nulls("?!"),
    ),
    "json_as_text": (
        with_json_input(json_values.as_text),
        {
            '"007"': "007",
            "8": "8",
            "8.0": "8",
            "1e3": "1000",
            "100.0": "100",
            "2.5": "2.5",
            "[1]": "[1]",
            "null": None,
        },
    ),
    "json_as_number": (
        with_json_input(json_values.as_number),
        {"1.85": 1.85, '" 2 "': 2.0, "1e-7": 1e-7}
        | expect_nulls('"5/2"', '"NaN"', "true", "[1]", "null"),
    ),
    "json_as_whole_number": (
        with_json_input(json_values.as_whole_number),
        {"1": 1, "1.0": 1, "1e0": 1, "-3": -3}
        | expect_nulls('"1"', "true", "1.5", "null", "{}"),
    ),
    "json_kind": (
        with_json_input(json_values.kind_of),
        {
            '"[]"': "string",
            "1.5": "number",
            "false": "boolean",
            "null": "null",
            "[]": "list",
            "{}": "object",
        }
        | expect_nulls(),
    ),
    "json_list_size": (
        with_json_input(json_values.list_size),
        {'[1, null, {"a": 2}]': 3, "[]": 0} | expect_nulls('"[1]"', "{}"),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    function, expected = CASES[name]
    input_df = make_df(
        spark, schema(text=TEXT), [(value,) for value in expected]
    ).repartition(1)
    assert dict(input_df.select("text", function(F.col("text"))).collect()) == expected
