"""Opening the feed's responses: ``{"success": 1, "result": ...}``.

A body is first read as one variant. That parser limits the size of the whole and of every string,
so what it refuses is read again record by record, without those limits.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.json_values import (
    END_SENTINEL,
    as_object,
    as_objects,
    as_whole_number,
)
from matchflow.functions.rows import pushdown_barrier, named_struct, bind_once
from matchflow.session import JSON_DEFAULTS, apply_defaults

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}


def with_rejection_reason(responses: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` (null if accepted) and the primary and fallback parses of the body.

    ``too_large`` means the JSON is valid but a single record exceeds Spark's limits: 128 MB or 1,000 nesting levels.
    """
    apply_defaults(responses.sparkSession, JSON_DEFAULTS)
    return (
        responses.select("*", _parse_document())
        .select("*", _fallback_parse())
        .withColumn("reason", _rejection_reason())
    )


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Add ``reason`` and ``records``, the JSON objects among the result's elements or member values.

    Each record has ``src_row`` (its index before non-objects are filtered out), ``member_name``
    (if the result is an object) and ``fields``. Rejected responses have no records.
    """
    return (
        with_rejection_reason(responses)
        .select("*", _extract_records())
        .drop("document", "second_reading")
    )


def explode_records(envelopes: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per record, along with the ``keep_columns`` of its response."""
    return envelopes.select(*keep_columns, F.inline("records"))


def _is_parse_candidate() -> Column:
    return (F.col("http_status") < 400) & F.col("body").rlike(r"\A\s*\{")


@cache
def _parse_document() -> Column:
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit(f',"{END_SENTINEL}"]'))
    return pushdown_barrier(
        document=F.when(_is_parse_candidate(), F.try_parse_json(wrapped))
    )


@cache
def _fallback_parse() -> Column:
    """Parse a body that the variant parser rejected, provided it is exactly one valid JSON object."""
    wrapper = F.from_json(
        F.concat(
            F.lit('{"bodies":['), F.col("body"), F.lit(f'],"mark":"{END_SENTINEL}"}}')
        ),
        "bodies array<struct<success: variant>>, mark string, error string",
        _STRICT_JSON
        | {"maxNestingDepth": _NO_LIMIT, "columnNameOfCorruptRecord": "error"},
    )

    def extract_envelope(parsed: Column) -> Column:
        envelope = named_struct(
            success=parsed["bodies"][0]["success"],
            elements=_parse_result_as("array<variant>"),
            members=_parse_result_as("map<string,variant>"),
        )
        return F.when(
            (parsed["mark"] == END_SENTINEL)
            & parsed["error"].isNull()
            & (F.size(parsed["bodies"]) == 1),
            envelope,
        )

    return pushdown_barrier(
        second_reading=F.when(
            F.col("document").isNull() & _is_parse_candidate(),
            bind_once(wrapper, extract_envelope),
        )
    )


def _parse_result_as(data_type: str) -> Column:
    return F.from_json("body", f"result {data_type}", _STRICT_JSON)["result"]


def _result_is_unreadable() -> Column:
    """Check whether the result exceeds variant limits, as opposed to being missing or a scalar."""
    options = _STRICT_JSON | {"columnNameOfCorruptRecord": END_SENTINEL}
    return F.from_json("body", f"result variant, `{END_SENTINEL}` string", options)[
        END_SENTINEL
    ].isNotNull()


@cache
def _rejection_reason() -> Column:
    status = F.col("http_status")
    document = F.col("document")
    fallback = F.col("second_reading")
    success = as_whole_number(
        F.coalesce(
            F.try_variant_get(document, "$[0].success", "variant"), fallback["success"]
        )
    )
    return (
        F.when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(
            ~F.try_variant_get(document, "$[1]", "string").eqNullSafe(END_SENTINEL)
            & fallback.isNull(),
            "bad_json",
        )
        .when(~success.eqNullSafe(1), "not_success")
        .when(
            fallback.isNull()
            | fallback["elements"].isNotNull()
            | fallback["members"].isNotNull(),
            None,
        )
        .when(_result_is_unreadable(), "too_large")
    )


@cache
def _extract_records() -> Column:
    objects = F.filter(
        F.coalesce(_extract_array_records(), _extract_member_records()),
        lambda record: record["fields"].isNotNull(),
    )
    return pushdown_barrier(
        records=F.coalesce(F.when(F.col("reason").isNull(), objects), F.array())
    )


def _extract_array_records() -> Column:
    fallback_objects = F.transform(
        "second_reading.elements", lambda element: as_object(element)
    )
    return F.transform(
        F.coalesce(as_objects(F.col("document"), "$[0].result"), fallback_objects),
        lambda fields, index: _build_record(index, F.lit(None).cast("string"), fields),
    )


def _extract_member_records() -> Column:
    """Extract records from an object result, preserving source order.

    Variants sort object keys, so the result is reparsed as a map, which also retains duplicate keys.
    If there are duplicates, the members are sorted by key and the last value for each key is kept.
    """
    source_members = F.coalesce(
        "second_reading.members", _parse_result_as("map<string,variant>")
    )

    def keep_last_per_key(members: Column) -> Column:
        key_positions = F.array_sort(
            F.transform(
                members,
                lambda member, index: named_struct(name=member["key"], at=index),
            )
        )
        return bind_once(
            key_positions,
            lambda entries: F.transform(
                F.filter(
                    entries,
                    lambda entry, index: ~F.get(entries, index + 1)["name"].eqNullSafe(
                        entry["name"]
                    ),
                ),
                lambda entry: members[entry["at"]],
            ),
        )

    def deduplicate_members(members: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(members["key"])) < F.size(members)
        return F.when(has_duplicates, keep_last_per_key(members)).otherwise(members)

    return F.transform(
        bind_once(F.map_entries(source_members), deduplicate_members),
        lambda member, index: _build_record(
            index, member["key"], as_object(member["value"])
        ),
    )


def _build_record(index: Column, member_name: Column, fields: Column) -> Column:
    return named_struct(
        src_row=index.cast("bigint"), member_name=member_name, fields=fields
    )
