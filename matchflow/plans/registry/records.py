"""Clean the public player registry and upsert downloads into the local copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.dates import compact_date
from matchflow.functions.numbers import whole_number
from matchflow.functions.text import abbreviated_name_key, stripped
from matchflow.operators.dedup import last_per_key, reverse
from matchflow.schemas import BIGINT, DATE, INT, PLAYER_REGISTRY_SCHEMA, TEXT, schema
from matchflow.session import materialize, new_run_path
from matchflow.sinks.table_store import Replace, TableStore
from matchflow.sources.csv_files import scan_csv
from matchflow.sources.tables import read_table

# Strings that represent null in registry files, in addition to an empty field.
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]

REGISTRY_SCHEMA = schema(
    registry_id=BIGINT,
    first_name=TEXT,
    last_name=TEXT,
    birth_date=DATE,
    hand=TEXT,
    nationality=TEXT,
    height=INT,
)


def clean_registry(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Clean registry rows, map them to warehouse column names and add the ``name_key`` join key."""
    cleaned = raw.select(
        *extra_cols,
        F.col("player_id").alias("registry_id"),
        stripped("name_first").alias("first_name"),
        stripped("name_last").alias("last_name"),
        compact_date(F.col("dob")).alias("birth_date"),
        "hand",
        F.col("ioc").alias("nationality"),
        "height",
    )
    return cleaned.withColumn(
        "name_key", abbreviated_name_key("first_name", "last_name")
    )


def parse_registry_records(records: DataFrame) -> DataFrame:
    """Parse raw registry CSV records into clean, typed rows."""
    typed = records.replace(
        NULL_TOKENS, None, PLAYER_REGISTRY_SCHEMA.names
    ).withColumns(
        {
            "player_id": whole_number(F.col("player_id"), "bigint"),
            "height": whole_number(F.col("height"), "int"),
        }
    )
    return clean_registry(typed, "file_name", "modified_at", "src_row")


def parse_registry_files(files: DataFrame) -> DataFrame:
    """Parse all ``registry_*.csv`` files with ``parse_registry_records``."""
    return parse_registry_records(
        scan_csv(files, "registry_", PLAYER_REGISTRY_SCHEMA.names)
    )


def get_latest_entries(records: DataFrame) -> DataFrame:
    """Deduplicate parsed records by registry id, keeping each id's first row in its latest file (``source_file``)."""
    order_by = ["modified_at", "file_name", reverse("src_row")]
    latest = last_per_key(
        records.filter("registry_id IS NOT NULL"), ["registry_id"], order_by
    )
    return latest.drop("modified_at", "src_row").withColumnRenamed(
        "file_name", "source_file"
    )


def merge_registry(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert whole rows from ``updates`` and record each row's outcome in ``action``. Nothing is deleted."""
    versions = current.select(
        *REGISTRY_SCHEMA.names, F.lit(False).alias("is_update")
    ).unionAll(updates.select(*REGISTRY_SCHEMA.names, F.lit(True)))
    merged = last_per_key(
        versions, ["registry_id"], ["is_update"], F.count("*").alias("versions")
    )
    action = (
        F.when(F.col("versions") > 1, "replaced")
        .when(F.col("is_update"), "inserted")
        .otherwise("kept")
    )
    return merged.select(*REGISTRY_SCHEMA.names, action.alias("action"))


class RegistryStore(TableStore):
    """Table store for the local copy of the registry."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {"registry": REGISTRY_SCHEMA})

    def merge(self, updates: DataFrame, current: DataFrame | None = None) -> DataFrame:
        """Upsert into ``current`` (default: the stored rows) and return the written rows with their ``action``."""
        merged = materialize(
            merge_registry(
                self.read("registry") if current is None else current, updates
            ),
            "merged",
        )
        self.commit({"registry": Replace(merged)})
        return self.read("registry").join(
            merged.select("registry_id", "action"), "registry_id"
        )


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_registry(read_table(spark, data_dir, "player_registry"))


def registry_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all downloaded registry files into one typed table, with rows numbered in file order.

    Downloads use a variety of null tokens and format integers as floats. Both are normalized here.
    """
    return parse_registry_files(read_table(spark, data_dir, "csv_files")).drop(
        "modified_at"
    )


def upsert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloads into the local registry, write it and return it.

    A download may be partial, so existing entries that are missing from it are kept.
    """
    updates = get_latest_entries(
        parse_registry_files(read_table(spark, data_dir, "csv_files"))
    )
    return RegistryStore(spark, new_run_path(spark, "registry")).merge(
        updates, read_registry(spark, data_dir)
    )
