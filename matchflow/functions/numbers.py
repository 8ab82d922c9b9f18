"""Numeric string parsing. Spark's built-in cast is too permissive: it accepts ``1d``, ``2f`` and ``NaN``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing a sign, an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def percent_number(text: Column) -> Column:
    """Parse a statistic, ignoring percent signs: ``65%`` becomes 65 and ``3/5`` becomes null."""
    return decimal_number(F.replace(text, F.lit("%")))


def whole_number(text: Column, data_type: str) -> Column:
    """Parse an unsigned integer, including one formatted as a float (``185.0``), if it fits ``data_type``."""
    return F.when(
        text.rlike(r"\A[0-9]++(?:\.0)?\z"),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )
