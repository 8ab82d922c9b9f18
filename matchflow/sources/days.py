"""Ranges of request dates."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BACKFILL_DAYS = 100


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of ``days`` calendar days ending on ``last``."""

    last: dt.date
    days: int = 1

    def __post_init__(self):
        if self.days < 1:
            raise ValueError("A range needs at least one day.")

    @classmethod
    def ending_with_newest(cls, df: DataFrame, days: int = BACKFILL_DAYS) -> DayRange:
        """Return the range ending on the latest ``request_date`` in ``df``."""
        max_date = df.agg(F.max("request_date")).first()[0]
        if max_date is None:
            raise ValueError("The table has no request date to count back from.")
        return cls(max_date, days)

    @classmethod
    def spanning(cls, df: DataFrame) -> DayRange | None:
        """Return the range from the earliest to the latest ``request_date``, or None if there are no dates."""
        min_date, max_date = df.agg(
            F.min("request_date"), F.max("request_date")
        ).first()
        return max_date and cls(max_date, (max_date - min_date).days + 1)

    def __str__(self) -> str:
        return f"{self.first} to {self.last}" if self.days > 1 else str(self.last)

    @property
    def first(self) -> dt.date:
        return self.last - dt.timedelta(days=self.days - 1)

    def newest_first(self) -> list[dt.date]:
        return [self.last - dt.timedelta(days=offset) for offset in range(self.days)]

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a ``request_date`` in this range. The predicate is pushed down to the scan."""
        return df.filter(F.col("request_date").between(self.first, self.last))

    def each_day(self) -> Column:
        """Generate one ``request_date`` row per day."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last))).alias(
            "request_date"
        )
