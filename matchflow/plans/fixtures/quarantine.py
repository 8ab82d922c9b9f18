"""Validation of raw fixture rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from matchflow.files import Location
from matchflow.functions.dates import is_clock_time, iso_date
from matchflow.functions.rows import matching_labels
from matchflow.functions.text import empty_as_null
from matchflow.operators.joins import lookup
from matchflow.operators.partitioning import spread
from matchflow.operators.statistics import with_elements
from matchflow.plans.fixtures.rows import SNAPSHOT_KEYS
from matchflow.schemas import FIRST_PLAYER, FIXTURES_SCHEMA, SECOND_PLAYER, TEXT, schema
from matchflow.session import materialize, new_run_path
from matchflow.sinks.table_store import RegisterFiles, TableStore
from matchflow.sources.tables import read_table

VALIDATION_SCHEMAS = {
    "clean": FIXTURES_SCHEMA,
    "quarantine": schema(FIXTURES_SCHEMA, reasons=ArrayType(TEXT)),
}


def with_quarantine_reasons(fixtures: DataFrame) -> DataFrame:
    """Add a ``reasons`` array of the validation checks each row fails, leaving the input columns unchanged."""
    dedup_keys = [*SNAPSHOT_KEYS, "event_key"]
    duplicates = (
        fixtures.filter("event_key != ''")
        .groupBy(*dedup_keys)
        .agg(F.min("src_row").alias("first_row"), F.max("src_row").alias("last_row"))
        .filter("first_row < last_row")
        .drop("last_row")
    )
    first_key = empty_as_null("first_player_key")
    second_key = empty_as_null("second_player_key")
    required_keys = F.array(
        empty_as_null("event_key"),
        empty_as_null("tournament_key"),
        first_key,
        second_key,
    )
    checks = {
        "missing_key": F.exists(required_keys, F.isnull),
        "missing_name": (
            first_key.isNotNull() & empty_as_null("event_first_player").isNull()
        )
        | (second_key.isNotNull() & empty_as_null("event_second_player").isNull()),
        "same_player": first_key == second_key,
        "bad_date": iso_date(F.col("event_date")).isNull(),
        "bad_time": ~is_clock_time(F.col("event_time")),
        "unknown_winner": ~F.col("event_winner").isin("", FIRST_PLAYER, SECOND_PLAYER),
        "bad_statistics": F.col("elements").isNull() & (F.trim("statistics") != ""),
        "repeated_match": F.col("src_row") > F.col("first_row"),
    }
    # Materialize the duplicates so Spark knows their size. If small, they are broadcast to avoid a shuffle join.
    df = with_elements(
        lookup(
            spread(fixtures, "fetched_at", "src_row"),
            materialize(duplicates, "repeats"),
            dedup_keys,
        )
    )
    return df.select(*fixtures.columns, matching_labels(checks).alias("reasons"))


def validate(fixtures: DataFrame, root: str) -> TableStore:
    """Write every row to either the ``clean`` or the ``quarantine`` table under ``root``, in one pass."""
    spark = fixtures.sparkSession
    store = TableStore(spark, root, VALIDATION_SCHEMAS)
    output_dir = store.new_folder("rows")
    target_table = F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    with_quarantine_reasons(fixtures).withColumn(
        "table", target_table
    ).write.partitionBy("table").parquet(output_dir)
    partition_dirs = {name: f"{output_dir}/table={name}" for name in VALIDATION_SCHEMAS}
    store.commit(
        {
            name: RegisterFiles([path] if Location(spark, path).exists() else [])
            for name, path in partition_dirs.items()
        }
    )
    return store


def quarantine_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all snapshots, and list each quarantined row once per reason.

    Normalization silently accepts invalid rows. This job quarantines them for manual review.
    """
    store = validate(
        read_table(spark, data_dir, "fixtures"), new_run_path(spark, "validated")
    )
    return store.read("quarantine").select(
        "fetched_at",
        "src_row",
        F.explode("reasons").alias("reason"),
        empty_as_null("event_key").alias("event_key"),
    )
