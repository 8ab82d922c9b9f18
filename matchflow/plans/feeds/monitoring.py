"""Profile feed contents, track schema drift and detect ingestion gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.json_values import kind_of, list_size, object_size
from matchflow.operators.flatten import flatten_record, header
from matchflow.operators.joins import lookup
from matchflow.operators.partitioning import spread
from matchflow.plans.feeds.fetch import filter_daily_responses, build_daily_requests
from matchflow.schemas import REQUESTS_SCHEMA
from matchflow.session import materialize
from matchflow.sources.days import DayRange
from matchflow.sources.envelopes import explode_records, parse_envelopes
from matchflow.sources.tables import read_table

_FEED_DAY_KEYS = ["request_date", "endpoint"]


def flatten_record_fields(responses: DataFrame) -> DataFrame:
    """Return one row per flattened field of each accepted record, with its JSON type and value."""
    kind, value = F.col("kind"), F.col("value")
    fields = explode_records(_parse_responses(responses), "response_id").select(
        "response_id",
        F.coalesce("member_name", F.col("src_row").cast("string")).alias("record_key"),
        F.inline(flatten_record(F.col("fields"))),
    )
    return fields.withColumn("kind", kind_of(value)).select(
        "response_id",
        "record_key",
        F.col("name").alias("column_name"),
        "kind",
        F.when(kind.isin("string", "boolean"), value.cast("string")).alias(
            "text_value"
        ),
        F.when(kind == "number", value.try_cast("double")).alias("number_value"),
        F.when(kind == "list", list_size(value))
        .when(kind == "object", object_size(value))
        .alias("item_count"),
    )


def extract_response_columns(responses: DataFrame) -> DataFrame:
    """Return the ordered column names of each accepted response, computed per row to avoid a shuffle."""
    field_names = F.flatten(
        F.transform("records", lambda record: flatten_record(record["fields"])["name"])
    )
    return _parse_responses(responses).select(
        "response_id",
        F.posexplode(header(field_names)).alias("column_index", "column_name"),
    )


def compute_column_history(responses: DataFrame) -> DataFrame:
    """Compute the frequency and first and last seen dates per endpoint, column and JSON type."""
    # Append a null sentinel to each record so the same aggregation also counts total records per endpoint.
    fields = F.array_append(flatten_record(F.col("fields")), F.lit(None))
    records = explode_records(
        _parse_responses(responses), "endpoint", "response_id", "request_date"
    )
    column_stats = materialize(
        records.withColumn("cell", F.explode(fields))
        .groupBy(
            "endpoint",
            F.col("cell.name").alias("column_name"),
            kind_of(F.col("cell.value")).alias("kind"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("response_id").alias("responses"),
            F.min("request_date").alias("first_date"),
            F.max("request_date").alias("last_date"),
        ),
        "column-usage",
    )
    totals = column_stats.filter("column_name IS NULL").select(
        "endpoint", F.col("records").alias("total")
    )
    return (
        lookup(column_stats.filter("column_name IS NOT NULL"), totals, ["endpoint"])
        .withColumn("share", F.col("records") / F.col("total"))
        .drop("total")
    )


def compute_ingestion_status(responses: DataFrame, days: DayRange) -> DataFrame:
    """Classify each day's fixtures and odds ingestion as missing, failed, partial, empty or complete."""
    by_request = _aggregate_by_request(days.select(filter_daily_responses(responses)))
    by_day = by_request.groupBy(*_FEED_DAY_KEYS).agg(
        F.sum("calls").alias("calls"),
        F.sum("records").alias("records"),
        F.count_if(~F.col("answered")).alias("open_requests"),
        F.bool_or("answered").alias("answered"),
    )
    state = (
        F.when(F.col("calls") == 0, "missing")
        .when(~F.col("answered"), "failed")
        .when(F.col("open_requests") > 0, "partial")
        .when(F.col("records") == 0, "empty")
        .otherwise("complete")
    )
    expected = build_daily_requests(responses.sparkSession, days).select(
        *_FEED_DAY_KEYS
    )
    return (
        expected.join(by_day, _FEED_DAY_KEYS, "left")
        .fillna(0)
        .withColumn("state", state)
        .drop("answered")
    )


def open_requests(responses: DataFrame, days: DayRange) -> DataFrame:
    """Return the fixtures and odds requests to backfill, with their ``failed_calls`` count.

    Includes requests with no accepted response, plus a full-day request for each date and endpoint with no calls.
    """
    calls = days.select(filter_daily_responses(responses))
    missing_requests = build_daily_requests(responses.sparkSession, days).join(
        calls.select(*_FEED_DAY_KEYS).distinct(), _FEED_DAY_KEYS, "left_anti"
    )
    failed_requests = _aggregate_by_request(calls).filter("NOT answered")
    return missing_requests.unionByName(
        failed_requests, allowMissingColumns=True
    ).select(*REQUESTS_SCHEMA.names, F.zeroifnull("calls").alias("failed_calls"))


def _aggregate_by_request(calls: DataFrame) -> DataFrame:
    return (
        _parse_responses(calls)
        .groupBy(*_FEED_DAY_KEYS, "tournament_key")
        .agg(
            F.count("*").alias("calls"),
            F.sum(F.size("records")).alias("records"),
            F.bool_or(F.col("reason").isNull()).alias("answered"),
        )
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    return parse_envelopes(spread(responses, "response_id"))


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the records of all feeds to dot-separated column names.

    Returns one row per record and field, so any feed can be queried without a declared schema.
    """
    return flatten_record_fields(read_table(spark, data_dir, "api_responses"))


def snapshot_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each snapshot in a deterministic order.

    The feed does not guarantee field order, so a stable order is needed to compare snapshots across days.
    """
    return extract_response_columns(read_table(spark, data_dir, "api_responses"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's columns and JSON types, with the dates they were first and last seen.

    The upstream schema changes without notice. ``share`` distinguishes sparse fields from those in every record.
    """
    return compute_column_history(read_table(spark, data_dir, "api_responses"))


def backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion status for the last 100 days, so a backfill can target only the gaps.

    Returns one row per day and endpoint (fixtures and odds), including days with no requests.
    """
    responses = read_table(spark, data_dir, "api_responses")
    return compute_ingestion_status(responses, DayRange.ending_with_newest(responses))


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests needed to backfill gaps in the last 100 days.

    Pass the result directly to ``ResponseLog.fetch`` to avoid spending API quota on data already fetched.
    """
    responses = read_table(spark, data_dir, "api_responses")
    return open_requests(responses, DayRange.ending_with_newest(responses))
