"""Ingest API responses into the landing zone as raw snapshots, rejects, or calls marked as empty."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from matchflow.files import Location
from matchflow.functions.dates import snapshot_name
from matchflow.functions.text import feed_name, without_access_key
from matchflow.operators.dedup import last_per_key
from matchflow.operators.flatten import (
    NUMBER_COLUMNS,
    TIME_COLUMNS,
    flat_record,
    header,
)
from matchflow.operators.joins import null_safe_semi_join, without_keys_in
from matchflow.operators.partitioning import cluster_by
from matchflow.plans.feeds.unwrap import fixture_rows
from matchflow.schemas import (
    BIGINT,
    DATE,
    FIXTURES_ENDPOINT,
    PLAYERS_ENDPOINT,
    RECORD_KEY,
    TEXT,
    TIMESTAMP,
    schema,
)
from matchflow.session import materialize, new_run_path, run_concurrently
from matchflow.sinks.table_store import Replace, AppendStaged, TableStore
from matchflow.sources.days import DayRange
from matchflow.sources.envelopes import parse_envelopes, with_rejection_reason
from matchflow.sources.tables import read_table

_CALL_SCHEMA = schema(
    response_id=BIGINT,
    endpoint=TEXT,
    feed=TEXT,
    request_date=DATE,
    tournament_key=TEXT,
    player_key=TEXT,
    fetched_at=TIMESTAMP,
    snapshot_name=TEXT,
)
LANDING_SCHEMAS = {
    "calls": schema(_CALL_SCHEMA, outcome=TEXT),
    "records": schema(
        _CALL_SCHEMA,
        src_row=BIGINT,
        member_name=TEXT,
        fields=MapType(TEXT, VariantType()),
    ),
    "rejects": schema(
        response_id=BIGINT,
        endpoint=TEXT,
        request_date=DATE,
        reason=TEXT,
        body_excerpt=TEXT,
        error_text=TEXT,
    ),
}
RECORD_PARTITIONS = ("feed", "request_date")
EXCERPT_LENGTH = 500


class LandingZone(TableStore):
    """Store for raw snapshots (partitioned by feed and request date), rejected responses and the call log.

    A snapshot consists of the ``records`` of one response, ordered by ``src_row``. Snapshots are keyed by
    ``response_id``, so duplicate snapshot names never collide.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, LANDING_SCHEMAS, partition_by={"records": RECORD_PARTITIONS}
        )

    def ingest(
        self,
        responses: DataFrame,
        days: DayRange | None = None,
        tournament_key: str | None = None,
        player_key: str | None = None,
    ) -> None:
        """Ingest responses incrementally, skipping those already processed.

        ``tournament_key`` filters the fixtures and odds calls; ``player_key`` filters the player calls.
        """
        existing_calls = self.read("calls")
        is_player_call = F.col("endpoint") == PLAYERS_ENDPOINT
        if days:
            responses = days.select(responses)
            existing_calls = days.select(existing_calls)
        if tournament_key:
            responses = responses.filter(
                is_player_call | (F.col("tournament_key") == tournament_key)
            )
        if player_key:
            responses = responses.filter(
                ~is_player_call | (F.col("player_key") == player_key)
            )
        if "calls" in self.folders:
            new_ids = without_keys_in(
                responses.select("response_id"), existing_calls, ["response_id"]
            )
            responses = _filter_by_response_ids(responses, new_ids)
        self.land(responses)

    def land(
        self, responses: DataFrame, progress: Mapping[str, int] | None = None
    ) -> None:
        """Write all three landing tables in a single commit, parsing each response body once.

        Parsed records are written directly to Parquet. The same write sends one metadata row per call to
        a temporary partition, from which the small ``calls`` and ``rejects`` tables are built.
        """
        staging_path = self.new_folder("records")
        metadata_partition = uuid.uuid4().hex
        rows = _explode_records_with_call_metadata(
            cluster_by(responses, "endpoint", "request_date"), metadata_partition
        )
        rows.write.parquet(staging_path, partitionBy=RECORD_PARTITIONS)
        changes = {"records": AppendStaged(staging_path)}
        if (
            metadata_dir := Location(
                self.spark, f"{staging_path}/feed={metadata_partition}"
            )
        ).exists():
            reader = self.spark.read.schema(rows.select("call", "request_date").schema)
            calls = reader.parquet(metadata_dir.qualified()).select("call.*")
            tables = {"calls": calls, "rejects": calls.filter("reason IS NOT NULL")}
            changes.update(
                zip(
                    tables,
                    run_concurrently(
                        self.spark, [partial(self.stage, *t) for t in tables.items()]
                    ),
                )
            )
            metadata_dir.remove()
        self.commit(changes, progress)

    def report(self) -> DataFrame:
        """Return each call with its outcome and the record count of its persisted snapshot."""
        counts = (
            self.read("records")
            .groupBy("response_id")
            .agg(F.count("*").alias("records"))
        )
        return (
            self.read("calls")
            .join(counts, "response_id", "left")
            .fillna(0, ["records"])
        )

    def snapshot(self, response_id: int) -> DataFrame:
        """Return one snapshot as a typed DataFrame, with columns in header order and rows in source order.

        Columns without a declared type are cast to string, with arrays and deeply nested objects as JSON. If the
        records came from a JSON object, as odds do, their keys are included in a leading ``record_key`` column.
        """
        records = self.read("records").filter(F.col("response_id") == response_id)
        field_names = records.select(F.explode(F.map_keys("fields")).alias("name"))
        columns = (
            field_names.agg(F.collect_set("name").alias("names"))
            .select(header(F.col("names")))
            .first()[0]
        )
        column_types = dict.fromkeys(TIME_COLUMNS, "timestamp_ntz") | dict.fromkeys(
            NUMBER_COLUMNS, "double"
        )
        key_cols = (
            []
            if records.filter("member_name IS NOT NULL").isEmpty()
            else [F.col("member_name").alias(RECORD_KEY)]
        )
        return records.orderBy("src_row").select(
            *key_cols,
            *(
                F.col("fields")[name].cast(column_types.get(name, "string")).alias(name)
                for name in columns
            ),
        )

    def latest_fixtures(self, days: DayRange) -> DataFrame:
        """Return fixture rows from the latest response containing fixtures for each request in the date range."""
        key_cols = ["request_date", "tournament_key"]
        order_cols = ["fetched_at", "response_id"]
        responses = self._listed_fixtures(days).select(*key_cols, *order_cols)
        return self.fixtures_of(last_per_key(responses, key_cols, order_cols), days)

    def fixtures_of(
        self, response_ids: DataFrame, days: DayRange | None = None
    ) -> DataFrame:
        """Return fixture rows for the given ``response_id`` values, including ``fetched_at``."""
        rows = fixture_rows(
            _filter_by_response_ids(self._listed_fixtures(days), response_ids),
            "fetched_at",
        )
        return rows.withColumn("statistics", F.col("statistics").cast("string"))

    def _listed_fixtures(self, days: DayRange | None) -> DataFrame:
        records = days.select(self.read("records")) if days else self.read("records")
        return records.filter(
            f"feed = 'fixtures' AND endpoint = '{FIXTURES_ENDPOINT}' AND member_name IS NULL"
        )


def rejected(responses: DataFrame) -> DataFrame:
    """Return failed calls with their rejection reason, a body excerpt, and error text with the access key redacted."""
    failures = _sanitize_envelopes(
        with_rejection_reason(responses).filter("reason IS NOT NULL")
    )
    return failures.select(*LANDING_SCHEMAS["rejects"].names)


def _filter_by_response_ids(df: DataFrame, response_ids: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the given response IDs.

    Materializing the IDs gives Spark their size, so it can broadcast a small set and avoid shuffling the wide rows.
    """
    return null_safe_semi_join(
        df,
        materialize(response_ids.select("response_id"), "response-ids"),
        ["response_id"],
    )


def _explode_records_with_call_metadata(
    responses: DataFrame, metadata_partition: str
) -> DataFrame:
    """Return one row per record, plus one ``call`` metadata row per response.

    Metadata rows have ``feed`` set to ``metadata_partition``.
    """
    outcome = F.expr(
        "CASE WHEN size(records) > 0 THEN 'landed' WHEN reason IS NULL THEN 'empty' ELSE 'rejected' END"
    )
    parsed = _sanitize_envelopes(
        parse_envelopes(_with_snapshot_name(responses))
    ).withColumn("outcome", outcome)
    call = F.struct(
        *dict.fromkeys(
            LANDING_SCHEMAS["calls"].names + LANDING_SCHEMAS["rejects"].names
        )
    )
    call = call.withField(
        "snapshot_name", F.expr("if(outcome = 'landed', snapshot_name, NULL)")
    )
    is_metadata = F.col("src_row").isNull()
    return (
        parsed.select(
            *_CALL_SCHEMA.names,
            call.alias("call"),
            F.inline(F.concat("records", F.array(F.lit(None)))),
        )
        .withColumns(
            {
                "fields": flat_record("fields"),
                "call": F.when(is_metadata, F.col("call")),
                "feed": F.when(is_metadata, metadata_partition).otherwise(
                    F.col("feed")
                ),
                "request_date": F.when(~is_metadata, F.col("request_date")),
            }
        )
        .sortWithinPartitions(*RECORD_PARTITIONS, "response_id", "src_row")
    )


def _with_snapshot_name(responses: DataFrame) -> DataFrame:
    feed = feed_name("endpoint")
    return responses.withColumns(
        {"feed": feed, "snapshot_name": snapshot_name(feed, F.col("fetched_at"))}
    )


def _sanitize_envelopes(envelopes: DataFrame) -> DataFrame:
    excerpt = F.when(
        F.col("reason").isNotNull(), F.substring("body", 1, EXCERPT_LENGTH)
    )
    sanitized_cols = {
        "body_excerpt": excerpt,
        "error_text": without_access_key("error_text"),
    }
    return envelopes.withColumns(sanitized_cols).drop("body")


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all recorded responses and report each outcome: ``landed``, ``empty`` or ``rejected``.

    Downstream steps read from the landing zone, so API calls are not repeated and a bad response does not affect
    the others.
    """
    zone = LandingZone(spark, new_run_path(spark, "landing"))
    zone.ingest(read_table(spark, data_dir, "api_responses"))
    return zone.report().select(
        "response_id", "feed", "request_date", "outcome", "records", "snapshot_name"
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return only the rejects table.

    The rejection reason is ``no_response``, ``http_error``, ``bad_json``, ``not_success`` or ``too_large``. Access
    keys are redacted, so the table is safe to share.
    """
    store = TableStore(
        spark, new_run_path(spark, "rejects"), {"rejects": LANDING_SCHEMAS["rejects"]}
    )
    store.commit(
        {"rejects": Replace(rejected(read_table(spark, data_dir, "api_responses")))}
    )
    return store.read("rejects")
