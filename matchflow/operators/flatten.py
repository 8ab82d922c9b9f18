"""Flatten, cast and order the fields of records whose schema is not known in advance.

Records remain maps from field name to JSON value throughout. No schema inference pass is needed,
and unexpected fields in one response cannot change the structure of any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.dates import utc_timestamp
from matchflow.functions.json_values import as_number, as_object, as_utc_timestamp
from matchflow.functions.numbers import decimal_number
from matchflow.functions.rows import named_struct, bind_once

MAX_NAME_PARTS = 3

# Columns that are cast during feed ingestion, matched by exact name.
TIME_COLUMNS = (
    "date",
    "date_start",
    "date_stop",
    "match_time",
    "time",
    "utc_timestamp",
    "updated_at",
)
NUMBER_COLUMNS = ("odd", "odds", "price", "prob", "stake")

# Columns that come first in a snapshot's header, in this order, when present.
LEADING_COLUMNS = (
    "event_id",
    "match_id",
    "fixture_id",
    "tournament_key",
    "player_key",
    "date",
    "date_start",
    "date_stop",
    "time",
    "utc_timestamp",
)


def cast_columns_by_name(df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Cast a flat table's string columns to timestamps or numbers by column name. Unparseable values become null."""
    timestamps = {
        name: utc_timestamp(F.col(name), time_formats)
        for name in df.columns
        if name in TIME_COLUMNS
    }
    numbers = {
        name: decimal_number(F.col(name))
        for name in df.columns
        if name in NUMBER_COLUMNS
    }
    return df.withColumns(timestamps | numbers)


def flatten_record(fields: Column) -> Column:
    """Flatten a record into ``(name, value)`` cells, using dot-separated names for nested fields.

    Arrays and objects at the maximum depth are not expanded. If two paths produce the same name,
    the nested one takes precedence.
    """

    def deduplicate_by_name(cells: Column) -> Column:
        names = cells["name"]
        first_occurrences = F.filter(
            cells,
            lambda cell, index: F.array_position(names, cell["name"]) == index + 1,
        )
        return F.when(
            F.size(F.array_distinct(names)) == F.size(cells), cells
        ).otherwise(first_occurrences)

    return bind_once(
        _flatten_fields(fields, F.lit(""), MAX_NAME_PARTS), deduplicate_by_name
    )


def header(names: Column) -> Column:
    """Return the distinct names, with ``LEADING_COLUMNS`` first and the rest in code point order."""
    leading = F.lit(list(LEADING_COLUMNS))
    return bind_once(
        names,
        lambda bound_names: F.concat(
            F.array_intersect(leading, bound_names),
            F.sort_array(F.array_except(bound_names, leading)),
        ),
    )


def to_typed_record(cells: Column) -> Column:
    """Convert cells to a map in header order, casting timestamps and numbers. Unparseable values become null."""
    leading_reversed = F.lit(list(reversed(LEADING_COLUMNS)))

    def sort_key(cell: Column, index: Column) -> Column:
        name = cell["name"]
        rank = F.when(
            name.isin(*LEADING_COLUMNS), -F.array_position(leading_reversed, name)
        ).otherwise(0)
        return named_struct(rank=rank, name=name, index=index)

    def sort_cells(bound_cells: Column) -> Column:
        sorted_keys = F.sort_array(F.transform(bound_cells, sort_key))
        return F.transform(sorted_keys, lambda key: bound_cells[key["index"]])

    return F.map_from_entries(F.transform(bind_once(cells, sort_cells), _cast_cell))


@cache
def flat_record(fields: str) -> Column:
    """Flatten, cast and order the record in the column named by ``fields``."""
    return to_typed_record(flatten_record(F.col(fields)))


def _cast_cell(cell: Column) -> Column:
    name, value = cell["name"], cell["value"]
    typed_value = (
        F.when(name.isin(*TIME_COLUMNS), as_utc_timestamp(value).cast("variant"))
        .when(name.isin(*NUMBER_COLUMNS), as_number(value).cast("variant"))
        .otherwise(value)
    )
    return named_struct(name=name, value=typed_value)


def _flatten_fields(fields: Column, prefix: Column, remaining_depth: int) -> Column:
    def flatten_entry(entry: Column) -> Column:
        name = F.concat(prefix, entry["key"])
        value = entry["value"]
        leaf = F.array(named_struct(name=name, value=value))
        if remaining_depth == 1:
            return leaf
        return F.coalesce(
            _flatten_fields(
                as_object(value), F.concat(name, F.lit(".")), remaining_depth - 1
            ),
            leaf,
        )

    return F.flatten(F.transform(F.map_entries(fields), flatten_entry))
