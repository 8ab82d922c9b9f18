"""Export raw snapshots as CSV files for consumers that do not use Spark.

Each snapshot needs its own header, which Spark's CSV writer does not support. Since a response is a
single row, its CSV content is built within that row without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.dates import snapshot_name
from matchflow.functions.json_values import as_text
from matchflow.functions.rows import pushdown_barrier
from matchflow.functions.text import feed_name
from matchflow.operators.flatten import flatten_record, header, to_typed_record
from matchflow.operators.partitioning import spread
from matchflow.schemas import RECORD_KEY
from matchflow.sources.envelopes import parse_envelopes
from matchflow.sources.tables import read_table


def build_snapshot_files(responses: DataFrame) -> DataFrame:
    """Return ``file_name, modified_at, content`` for each response with records, as expected by ``scan_csv``.

    File names end with the response ID so that calls in the same second do not collide. Records from a
    JSON object, such as odds keyed by match ID, have their key in a leading ``record_key`` column.
    """
    keys = F.when(
        F.get("records", 0)["member_name"].isNotNull(),
        F.array_prepend("records.member_name", RECORD_KEY),
    )
    records = F.transform(
        "records", lambda record: to_typed_record(flatten_record(record["fields"]))
    )
    snapshots = (
        parse_envelopes(spread(responses, "response_id"))
        .select(
            "response_id",
            "endpoint",
            "fetched_at",
            pushdown_barrier(keys=keys, records=records),
        )
        .select(
            "*",
            pushdown_barrier(
                names=header(F.flatten(F.transform("records", F.map_keys)))
            ),
        )
        .filter("size(names) > 0 OR keys IS NOT NULL")
    )

    def format_line_with_key(fields: Column, index: Column) -> Column:
        return _format_csv_line(
            F.when(F.isnull("keys"), fields).otherwise(
                F.array_prepend(fields, F.col("keys")[index])
            )
        )

    values = F.transform(
        "records",
        lambda fields: F.transform("names", lambda name: as_text(fields[name])),
    )
    file_prefix = snapshot_name(feed_name("endpoint"), F.col("fetched_at"))
    return snapshots.select(
        F.format_string("%s_%d.csv", file_prefix, "response_id").alias("file_name"),
        F.col("fetched_at").alias("modified_at"),
        F.array_join(
            F.transform(F.array_prepend(values, F.col("names")), format_line_with_key),
            "\n",
        ).alias("content"),
    )


def write_snapshot_files(files: DataFrame, path: str) -> None:
    """Write each snapshot as a single part file under ``<path>/file_name=<name>/modified_at=<time>/``.

    ``path`` must not already exist. ``read_folder`` reads this layout, so snapshot order is preserved regardless
    of when the files were written.
    """
    modified_at = F.translate(F.col("modified_at").cast("string"), " :", "T_").alias(
        "modified_at"
    )
    files.select("file_name", modified_at, "content").write.partitionBy(
        "file_name", "modified_at"
    ).text(path)


def _format_csv_line(values: Column) -> Column:
    """Format values as a CSV line, quoting a lone empty field so readers do not treat it as a blank line."""
    return F.regexp_replace(
        F.array_join(F.transform(values, _escape_csv_field), ",", ""), r"\A\z", '""'
    )


def _escape_csv_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def snapshot_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each recorded response that has records to a flattened, typed CSV snapshot.

    Returns one row per file. Use ``write_snapshot_files`` to write them to disk.
    """
    return build_snapshot_files(read_table(spark, data_dir, "api_responses"))
