"""Legacy CSV snapshots, with schema drift, keys stored as floats and statistics stored as Python literals."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.errors import NoSnapshotError
from matchflow.functions.text import repaired_key
from matchflow.plans.fixtures.normalize import FixtureBatch, write_normalized
from matchflow.plans.fixtures.overview import build_match_overview
from matchflow.schemas import FIXTURE_COLUMNS, NORMALIZED_SCHEMAS, TEXT, schema
from matchflow.session import new_run_path, scratch_table
from matchflow.sinks.table_store import TableStore
from matchflow.sources.csv_files import filter_files_by_prefix, scan_csv
from matchflow.sources.tables import read_table

FILE_PREFIX = "fixtures_"
FILE_ORDER = ["modified_at", "file_name"]

# Each migrated match records its source file for lineage.
MIGRATED_SCHEMAS = NORMALIZED_SCHEMAS | {
    "matches": schema(NORMALIZED_SCHEMAS["matches"], file_name=TEXT)
}


def legacy_rows(files: DataFrame) -> DataFrame:
    """Parse all ``fixtures_*.csv`` files into fixture rows and repair their key columns."""
    key_columns = [name for name in FIXTURE_COLUMNS if name.endswith("_key")]
    return scan_csv(files, FILE_PREFIX, FIXTURE_COLUMNS).withColumns(
        {key: repaired_key(key) for key in key_columns}
    )


def get_latest_file(files: DataFrame) -> DataFrame:
    """Return the most recently modified fixtures file. Raises ``NoSnapshotError`` if there is none."""
    file_name = (
        filter_files_by_prefix(files, FILE_PREFIX)
        .agg(F.max_by("file_name", F.struct(*FILE_ORDER)))
        .first()[0]
    )
    if file_name is None:
        raise NoSnapshotError(f"There is no {FILE_PREFIX}*.csv file.")
    return files.filter(F.col("file_name") == file_name)


@contextmanager
def legacy_batch(files: DataFrame) -> Iterator[FixtureBatch]:
    """Yield a batch with one snapshot per fixtures file, ordered by modification time, then file name.

    The files are parsed only once.
    """
    with scratch_table(legacy_rows(files), "legacy-rows") as fixtures:
        yield FixtureBatch(fixtures, snapshot=FILE_ORDER)


def migrate(files: DataFrame, root: str) -> TableStore:
    """Normalize all fixtures files and write the five resulting tables under ``root``."""
    store = TableStore(files.sparkSession, root, MIGRATED_SCHEMAS)
    with legacy_batch(files) as batch:
        write_normalized(batch, store)
    return store


def fixtures_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all legacy fixtures files into one table, with rows numbered in file order.

    Headers differ between files, so Spark's built-in CSV reader would misalign the columns. All values stay strings.
    """
    return legacy_rows(read_table(spark, data_dir, "csv_files")).drop("modified_at")


def legacy_csv_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five normalized tables from the legacy files and return their match overview.

    This backfills the history from before responses were recorded. ``file_name`` identifies the source file of each
    match.
    """
    store = migrate(
        read_table(spark, data_dir, "csv_files"), new_run_path(spark, "migrated")
    )
    return build_match_overview(store.read_all(), "file_name")
