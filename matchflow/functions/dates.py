"""Date and time parsing, independent of the session time zone and the current date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR = r"(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5][0-9]"
_CLOCK = rf"(?:[0-9]|{_HOUR}):{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND})?"
_ISO_TIME = rf"{_HOUR}(?::{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}(?:[.,][0-9]+)?)?)?"
_ISO_OFFSET = rf"[+-]{_HOUR}(?::?{_MINUTE_OR_SECOND})?"


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def compact_date(text: Column) -> Column:
    """Parse a valid ``yyyyMMdd`` date, including one stored as a float (``19900131.0``)."""
    pattern = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})(?:\.0)?\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$1-$2-$3").try_cast("date"),
    )


def is_clock_time(text: Column) -> Column:
    """Check whether text is ``H:mm`` or ``HH:mm`` before 24:00, with optional ``:ss``. Never returns null."""
    return F.coalesce(text.rlike(rf"\A{_CLOCK}\z"), F.lit(False))


def local_timestamp(date_text: Column, time_text: Column) -> Column:
    """Combine a date and a time into a local timestamp. A missing time yields null, not midnight."""
    timestamp_text = F.concat(date_text, F.lit(" "), time_text)
    return F.when(
        timestamp_text.rlike(rf"\A{_DATE} {_CLOCK}\z"),
        timestamp_text.try_cast("timestamp_ntz"),
    )


def utc_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ISO 8601 text into a UTC timestamp. The time defaults to midnight and the zone to UTC.

    Other text falls back to ``formats``: Spark datetime patterns without a zone, interpreted as UTC.
    """
    is_iso = text.rlike(rf"\A{_DATE}(?:[T ]{_ISO_TIME}(?:Z|{_ISO_OFFSET})?)?\z")
    # In validated ISO text, the date is the first ten characters and any later sign starts the offset.
    local_text = F.replace(
        F.regexp_extract(text, r"\A.{10}[^Z+-]*", 0), F.lit(","), F.lit(".")
    )
    offset = F.regexp_replace(text, r"\A.{11}.*([+-]..):?(.*)\z", "$1:$2")
    interval = F.when(
        text.rlike(r"\A.{11}[^+-]*+."),
        F.rpad(offset, 6, "0").try_cast("interval hour to minute"),
    )
    iso_ts = F.when(
        is_iso,
        local_text.try_cast("timestamp_ntz")
        - F.coalesce(interval, F.expr("INTERVAL 0 MINUTE")),
    )
    fallbacks = (
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
        for pattern in formats
    )
    return F.coalesce(iso_ts, *map(in_utc, fallbacks))


def in_utc(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ'1970-01-01'")
    )


def snapshot_name(feed: Column, fetched_at: Column) -> Column:
    """A snapshot's name, such as ``fixtures_2025-10-27T093000Z``."""
    timestamp_text = F.regexp_replace(
        fetched_at.cast("string"), r" (..):(..):(..).*", "T$1$2$3Z"
    )
    return F.concat(feed, F.lit("_"), timestamp_text)


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")
