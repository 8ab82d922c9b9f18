"""Key and name normalization."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchflow.schemas import TEXT


def empty_as_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def stripped(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return empty_as_null(F.regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0))


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name for comparison, preserving accents."""
    return F.lower(stripped(name))


def abbreviated_name_key(first_name: Column | str, last_name: Column | str) -> Column:
    """Build a lowercase key in the feed's abbreviated name format: ``Ana``, ``Silva`` becomes ``a. silva``."""
    return F.lower(F.concat(F.substring(first_name, 1, 1), F.lit(". "), last_name))


def repaired_key(key: Column | str) -> Column:
    """Strip the suffix left on a key by float coercion: ``8.0`` becomes ``8``, while ``007`` is unchanged."""
    return F.regexp_replace(key, r"\A([0-9]+)\.0\z", "$1")


def measure_name(stat_name: Column | str) -> Column:
    """The catalogue's spelling of a statistic: ``Double Faults`` gives ``double_faults``."""
    return F.replace(F.lower(stat_name), F.lit(" "), F.lit("_"))


def feed_name(endpoint: Column | str) -> Column:
    """Derive the feed name from an endpoint: ``get_odds`` becomes ``odds``."""
    return F.regexp_replace(endpoint, r"\Aget_", "")


def without_access_key(text: Column | str) -> Column:
    """Redact the feed's API key from any request URLs in a message."""
    return F.regexp_replace(text, r"(?U)APIkey=[^&\s]*", "APIkey=***")


@F.arrow_udf(TEXT)
def _normalize_nfd(texts: pa.Array) -> pa.Array:
    """Apply Unicode NFD normalization, for which Spark has no built-in function."""
    return pc.utf8_normalize(texts, form="NFD")


def folded_name(name: Column | str) -> Column:
    """Lowercase a name and remove accents and non-alphanumeric characters; null if the result is empty."""
    return empty_as_null(
        F.regexp_replace(F.lower(_normalize_nfd(name)), r"[^\p{L}\p{Nd}]+", "")
    )


def folded_words(name: Column | str) -> Column:
    """Normalize a name to lowercase, unaccented words separated by single spaces; null if the result is empty."""
    unaccented = F.lower(F.regexp_replace(_normalize_nfd(name), r"\p{M}+", ""))
    return empty_as_null(F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{Nd}]+", " ")))
