"""Parse and pivot the nested ``statistics`` column of fixtures.

Each value is a list of objects, serialized as JSON by the feed and as a Python literal in older
snapshots. Spark's JSON parser handles nearly all values in both formats; only those it cannot parse
reliably, such as values with Python escapes, fall back to a Python UDF.
"""

from __future__ import annotations

import ast
import json
import warnings
from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.json_values import END_SENTINEL, object_size
from matchflow.functions.numbers import percent_number
from matchflow.functions.rows import pushdown_barrier, named_struct, bind_once
from matchflow.functions.text import measure_name
from matchflow.schemas import MEASURES, MEASURE_CATALOGUE, TEXT

_FIELDS = ("player_key", "stat_period", "stat_name", "stat_value")
_ELEMENT_SCHEMA = "struct<" + ",".join(f"{name}:string" for name in _FIELDS) + ">"
_ELEMENTS_SCHEMA = f"array<{_ELEMENT_SCHEMA}>"
_JSON_KEYWORDS = {"None": "null", "True": "true", "False": "false"}


def with_elements(df: DataFrame) -> DataFrame:
    """Parse ``statistics`` into a new ``elements`` array column.

    The array is null unless the entire value is a valid list. Non-object elements become null.
    """
    native_parse, parse_with_fallback = _decoding_steps()
    return (
        df.select("*", native_parse)
        .withColumn("elements", parse_with_fallback)
        .drop("leftover")
    )


def explode_statistics(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return one row per object in ``statistics``, retaining the fixture's ``passthrough_cols``."""
    parsed = with_elements(
        df.select(*passthrough_cols, "statistics").filter("statistics != '[]'")
    )
    return (
        parsed.select(
            *passthrough_cols,
            F.posexplode_outer("elements").alias("element_index", "element"),
        )
        .filter("element IS NOT NULL")
        .select(*passthrough_cols, "element_index", *_element_columns())
    )


def catalogue_values(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return the match-level values of catalogue measures; ``measure_index`` indexes ``MEASURES``."""
    quoted_names = ", ".join(f"'{name}'" for name in MEASURE_CATALOGUE)
    measure_index = F.expr(f"int(array_position(array({quoted_names}), measure)) - 1")
    return (
        explode_statistics(df, passthrough_cols)
        .filter(
            "stat_period = 'match' AND player_id IS NOT NULL AND raw_value IS NOT NULL"
        )
        .select("*", pushdown_barrier(measure_index=measure_index))
        .filter("measure_index >= 0")
    )


def with_catalogue_list(df: DataFrame) -> DataFrame:
    """Replace ``statistics`` with ``measures``, a compact array of its ``catalogue_values`` that is cheap to store."""

    def parse_measure(element: Column, element_index: Column) -> Column:
        measure_index = (
            F.array_position(
                F.lit(list(MEASURE_CATALOGUE)), measure_name(element.stat_name)
            ).cast("int")
            - 1
        )
        is_valid = (
            (element.stat_period == "match")
            & element.player_key.isNotNull()
            & element.stat_value.isNotNull()
        )
        value = percent_number(element.stat_value)
        return F.when(
            is_valid,
            named_struct(
                player_id=element.player_key,
                element_index=element_index,
                measure_index=measure_index,
                value=value,
            ),
        )

    measures = F.filter(
        F.transform("elements", parse_measure),
        lambda measure: measure.measure_index >= 0,
    )
    return (
        with_elements(df)
        .withColumn("measures", measures)
        .drop("statistics", "elements")
    )


def pivot_measures(measure_values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot to one column per measure, keeping its first value; ``keys`` must identify a single statistics list.

    The ``reported`` bitmask distinguishes missing measures from those with unparseable values.
    Ordering by a single integer lets Spark use a code-generated hash aggregation.
    """
    first_value_exprs = (
        F.expr(
            f"min_by(value, if(measure_index = {index}, element_index, NULL)) AS {measure}"
        )
        for index, measure in enumerate(MEASURES)
    )
    return measure_values.groupBy(*keys).agg(
        F.expr("bit_or(shiftleft(1, measure_index)) AS reported"), *first_value_exprs
    )


def merge_first_reported(
    pivoted: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge pivoted rows by key, taking each measure from the first row that reports it, even if its value is null."""
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    first_value_exprs = (
        F.expr(
            f"min_by({measure}, if(getbit(reported, {index}) = 1, {sort_key}, NULL)) AS {measure}"
        )
        for index, measure in enumerate(MEASURES)
    )
    return pivoted.groupBy(*keys).agg(*first_value_exprs)


@cache
def _decoding_steps() -> tuple[Column, Column]:
    """Build the native parse expression and the UDF fallback for ``leftover`` (list-like values that failed to parse)."""
    raw_text = F.col("statistics")
    looks_like_list = raw_text.rlike(r"(?s)\A\s*+\[.*\]\s*+\z")

    def build_parse_result(parsed: Column) -> Column:
        return named_struct(
            elements=parsed,
            leftover=F.when(parsed.isNull() & looks_like_list, raw_text),
        )

    native_parse = F.inline(
        F.transform(F.array(_parse_natively(raw_text)), build_parse_result)
    )
    return native_parse, F.coalesce(
        "elements", F.from_json(_rewrite_as_json("leftover"), _ELEMENTS_SCHEMA)
    )


@cache
def _element_columns() -> tuple[Column, ...]:
    element = F.col("element")
    return (
        element.player_key.alias("player_id"),
        element.stat_period.alias("stat_period"),
        measure_name(element.stat_name).alias("measure"),
        element.stat_value.alias("raw_value"),
        percent_number(element.stat_value).alias("value"),
    )


def _contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return reduce(or_, (text.contains(substring) for substring in substrings))


def _with_json_keywords(literal: Column) -> Column:
    """Replace unquoted Python keywords with their JSON equivalents. The input must not contain escapes."""
    normalized = literal
    for python_keyword, json_keyword in _JSON_KEYWORDS.items():
        keyword_pattern = rf"""\G((?:[^'"{python_keyword[0]}]++|'[^']*+'|"[^"]*+")*+){python_keyword}"""
        normalized = F.regexp_replace(normalized, keyword_pattern, f"$1{json_keyword}")
    return F.when(_contains_any(literal, list(_JSON_KEYWORDS)), normalized).otherwise(
        literal
    )


def _parse_natively(raw_text: Column) -> Column:
    """Parse JSON, as well as Python literals that differ from JSON only in quotes and keywords."""
    json_text = F.when(~raw_text.contains("'"), raw_text).when(
        ~_contains_any(raw_text, ["\\", *_JSON_KEYWORDS.values()]),
        _with_json_keywords(raw_text),
    )
    return bind_once(
        json_text,
        lambda text: F.coalesce(
            _parse_list_strict(text, _ELEMENTS_SCHEMA), _parse_mixed_list(text)
        ),
    )


def _parse_list_strict(text: Column, array_type: str) -> Column:
    """Parse a JSON array, wrapping it in an object to reject trailing text that Spark would otherwise ignore."""
    document = F.from_json(
        F.concat(F.lit('{"lists":['), text, F.lit(f'],"mark":"{END_SENTINEL}"}}')),
        f"lists array<{array_type}>, mark string, error string",
        {"columnNameOfCorruptRecord": "error", "allowNonNumericNumbers": "false"},
    )
    return bind_once(
        document,
        lambda parsed: F.when(
            (parsed.mark == END_SENTINEL)
            & parsed.error.isNull()
            & (F.size(parsed.lists) == 1),
            parsed.lists[0],
        ),
    )


def _parse_mixed_list(text: Column) -> Column:
    """Parse a mixed-type array, using variants to detect objects and raw strings to preserve number formatting."""

    def parse_element(variant: Column, raw_json: Column) -> Column:
        return F.when(
            object_size(variant).isNotNull(), F.from_json(raw_json, _ELEMENT_SCHEMA)
        )

    return F.zip_with(
        _parse_list_strict(text, "array<variant>"),
        _parse_list_strict(text, "array<string>"),
        parse_element,
    )


def _parse_literal(text: str) -> object:
    try:
        return json.loads(text, parse_constant=ast.literal_eval)
    except ValueError:
        return ast.literal_eval(text)


def _as_json_list(text: str) -> str | None:
    try:
        items = _parse_literal(text)
        if not isinstance(items, list):
            return None
        return json.dumps(
            [item if isinstance(item, dict) else None for item in items],
            default=str,
            skipkeys=True,
        )
    except (
        ValueError,
        SyntaxError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return None


@F.arrow_udf(TEXT)
def _rewrite_as_json(cells: pa.Array) -> pa.Array:
    with warnings.catch_warnings(action="ignore"):
        return pa.array(
            [cell and _as_json_list(cell) for cell in cells.to_pylist()], pa.string()
        )
