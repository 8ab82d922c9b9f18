"""Helper expressions for building projections."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression, evaluating that expression once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def pushdown_barrier(**columns: Column) -> Column:
    """Project expensive columns so that downstream filters reuse the computed values.

    Predicate pushdown inlines projected expressions into the filter, which would parse a document
    once per reference. Spark does not push filters through a generator.
    """
    return F.inline(F.array(named_struct(**columns)))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true, in the given order."""
    return F.array_compact(
        F.array(
            *(
                F.when(condition, F.lit(label))
                for label, condition in conditions.items()
            )
        )
    )
