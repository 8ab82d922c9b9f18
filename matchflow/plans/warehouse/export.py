"""Export the warehouse to CSV and profile the exported data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.schemas import TEXT
from matchflow.session import new_run_path
from matchflow.sinks.csv_export import export_csv
from matchflow.sources.tables import STORED_NAMES, read_warehouse


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, non-null count, distinct count and total text length in a single scan."""
    group_keys = ["table_name", "column_name", "is_text"]
    unpivoted = reduce(
        DataFrame.unionAll, (_unpivot_table(name, df) for name, df in tables.items())
    )
    value_counts = unpivoted.groupBy(*group_keys, "value").agg(
        F.count("*").alias("rows")
    )
    # Add a zero-count placeholder row per column so that empty tables still appear in the report.
    placeholder_rows_sql = ", ".join(
        f"('{name}', '{field.name}', {field.dataType == TEXT}, NULL, 0)"
        for name, df in tables.items()
        for field in df.schema
    )
    return (
        value_counts.unionAll(
            unpivoted.sparkSession.sql(f"VALUES {placeholder_rows_sql}")
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(nvl2(value, rows, 0)) AS filled"),
            F.expr("count(value) AS distinct_values"),
            F.expr(
                "if(is_text, coalesce(sum(rows * length(value)), 0), NULL) AS text_length"
            ),
        )
        .drop("is_text")
    )


def _unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{f.name}', {f.dataType == TEXT}, string(`{f.name}`)" for f in df.schema
    )
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(df.schema)}, {stack_args}) AS (column_name, is_text, value)",
    )


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five stored tables, read the files back and profile every column.

    The profile is computed from the CSV files, so it can be compared with the warehouse to check for data loss.
    """
    export = export_csv(read_warehouse(spark, data_dir), new_run_path(spark, "export"))
    return profile_columns(
        {STORED_NAMES[name]: df for name, df in export.read_all().items()}
    )
