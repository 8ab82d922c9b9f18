"""CSV export of the five warehouse tables for consumers that do not use Spark."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchflow.files import Location
from matchflow.session import run_concurrently

# RFC 4180 quoting with no whitespace trimming. Nulls and empty strings are both written as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "enforceSchema": "false",
}


@dataclass(frozen=True)
class CsvExport:
    """A CSV export with one directory per table at ``<root>/<table>``."""

    spark: SparkSession
    root: str
    schemas: Mapping[str, StructType]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read all of a table's CSV files using its schema."""
        return (
            self.spark.read.schema(self.schemas[name])
            .options(**CSV_OPTIONS)
            .csv(self.path(name))
        )

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.schemas}


def export_csv(tables: Mapping[str, DataFrame], root: str) -> CsvExport:
    """Export each table to ``<root>/<table>``, replacing the previous export so scripts have a stable path.

    Empty tables produce a header-only file. Statistics are globally sorted by match and player.
    All tables are staged before any is replaced. Existing data at those paths is archived under
    ``<root>/_superseded``, which Spark readers ignore and which can be safely deleted.
    """
    spark = next(iter(tables.values())).sparkSession
    run_id = uuid.uuid4().hex
    export = CsvExport(
        spark,
        Location(spark, str(root)).qualified(),
        {name: df.schema for name, df in tables.items()},
    )
    staging_dir = f"{export.root}/_draft-{run_id}"
    try:
        run_concurrently(
            spark,
            [partial(_write, name, df, staging_dir) for name, df in tables.items()],
        )
        for name in tables:
            if (previous_export := Location(spark, export.path(name))).exists():
                previous_export.move_to(f"{export.root}/_superseded/{run_id}/{name}")
            Location(spark, f"{staging_dir}/{name}").move_to(export.path(name))
    finally:
        Location(spark, staging_dir).remove()
    return export


def _write(name: str, rows: DataFrame, folder: str) -> None:
    output_df = (
        rows.orderBy("match_id", "player_id") if name == "match_player_stats" else rows
    )
    output_df.write.options(**CSV_OPTIONS).csv(f"{folder}/{name}")
