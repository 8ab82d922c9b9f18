"""Accessors for JSON values of unknown schema, stored in Spark's variant type."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchflow.functions.dates import utc_timestamp
from matchflow.functions.numbers import decimal_number

# Spark stops parsing after the first JSON value. Reaching this appended sentinel confirms that the whole
# input was consumed. It is random to avoid collisions with the input.
END_SENTINEL = uuid.uuid4().hex


def as_object(value: Column, path: str = "$") -> Column:
    """Return the object at ``path`` as a map, or null for any other type."""
    return F.try_variant_get(value, path, "map<string,variant>")


def as_objects(value: Column, path: str = "$") -> Column:
    """Return the array at ``path`` as an array of maps. Non-object elements become null."""
    return F.try_variant_get(value, path, "array<map<string,variant>>")


def as_text(value: Column) -> Column:
    """Return strings unchanged, whole numbers as plain digits, and other non-null values as JSON."""
    number = value.try_cast("double")
    is_whole_float = (F.schema_of_variant(value) == "DOUBLE") & (
        number == F.rint(number)
    )
    digits = F.when(is_whole_float, number.try_cast("decimal(38,0)").cast("string"))
    return F.coalesce(digits, value.cast("string"))


def as_number(value: Column) -> Column:
    """Convert a JSON number or decimal string to a double."""
    return decimal_number(value.cast("string"))


def as_whole_number(value: Column) -> Column:
    """Convert an integral JSON number to a bigint. Numeric strings yield null."""
    return F.when(kind_of(value) == "number", as_text(value).try_cast("bigint"))


def as_utc_timestamp(value: Column) -> Column:
    return utc_timestamp(value.cast("string"))


def list_size(value: Column) -> Column:
    """Return an array's length without copying its elements, or null for any other type."""
    return F.array_size(F.try_variant_get(value, "$", "array<struct<>>"))


def object_size(value: Column) -> Column:
    """Return the number of keys in an object, or null for any other type."""
    return F.array_size(
        F.map_keys(F.try_variant_get(value, "$", "map<string,struct<>>"))
    )


def kind_of(value: Column) -> Column:
    """Return the JSON type: ``list``, ``object``, ``string``, ``boolean``, ``null`` or ``number``; null if absent."""
    scalar_types = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    scalar_type = F.coalesce(
        F.try_element_at(scalar_types, F.schema_of_variant(value)), F.lit("number")
    )
    return (
        F.when(list_size(value).isNotNull(), "list")
        .when(object_size(value).isNotNull(), "object")
        .when(value.isNotNull(), scalar_type)
    )
