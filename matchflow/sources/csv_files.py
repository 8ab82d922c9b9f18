"""Read downloaded CSV files with differing headers.

Spark's CSV reader matches columns by position, which silently misaligns such files, and does not
preserve record order. This module loads each file as a row, splits it with built-in functions in the
task that reads it, and resolves columns from its own header, so a malformed file cannot affect others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from http.client import HTTPException
from typing import Any
from urllib.parse import unquote, urlparse
from urllib.request import urlopen

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.errors import MissingInputError
from matchflow.files import Location
from matchflow.functions.dates import in_utc
from matchflow.functions.rows import pushdown_barrier
from matchflow.functions.text import empty_as_null
from matchflow.operators.partitioning import repartition_if_few_files
from matchflow.session import new_run_path

DOWNLOAD_TIMEOUT = 60.0
DOWNLOAD_CHUNK_BYTES = 1 << 20

# A field: quoted segments (an escaped quote joins two), then text up to a comma or line ending.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
# A record with its line ending. The lookahead skips blank lines.
_RECORD_PATTERN = rf"(?!\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
# A line in which every quoted field is closed.
_COMPLETE_RECORD_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+(?:,|\z))*+\z'
_FILE_OR_SNAPSHOT_PATTERN = (
    r"\A(?:([^/]+\.csv)|file_name=([^/]+\.csv)/modified_at=([^/]+)/part-[^/]+)\z"
)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's CSV files as rows of ``file_name``, ``modified_at`` (UTC) and ``content``.

    Subfolders are ignored, except those from ``write_snapshot_files``, whose paths encode the file
    name and modification time.
    """
    folder = Location(spark, str(path)).qualified().removesuffix("/")
    # Recursive lookup stops Spark from inferring partitions from subfolders.
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="{*.csv,part-*}", recursiveFileLookup=True
    )
    relative_path = F.substr("path", F.lit(len(folder) + 2))
    file_name, snapshot_name, snapshot_time = (
        empty_as_null(F.regexp_extract(relative_path, _FILE_OR_SNAPSHOT_PATTERN, group))
        for group in (1, 2, 3)
    )
    snapshot_modified_at = F.translate(snapshot_time, "_", ":").try_cast(
        "timestamp_ntz"
    )
    return files.filter(relative_path.rlike(_FILE_OR_SNAPSHOT_PATTERN)).select(
        F.coalesce(file_name, snapshot_name).alias("file_name"),
        F.coalesce(snapshot_modified_at, in_utc(F.col("modificationTime"))).alias(
            "modified_at"
        ),
        _decode_utf8("content").alias("content"),
    )


def filter_files_by_prefix(files: DataFrame, prefix: str) -> DataFrame:
    """Return the files whose names match ``<prefix>*.csv``."""
    name = F.col("file_name")
    return files.filter(name.startswith(prefix) & name.endswith(".csv"))


def scan_csv(files: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    """Parse the files matching ``<prefix>*.csv`` and return the requested columns as strings.

    ``src_row`` is the zero-based record index within a file. Empty fields and missing columns are null.
    """
    return _parse_columns(
        _split_into_records(filter_files_by_prefix(files, prefix), columns), columns
    )


def scan_paths(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like ``scan_csv``, but for files on disk, which may have any name and size.

    Files are read in parallel splits. A first pass counts the lines in each split and checks that every
    line is a complete record. Only files with multiline fields must be split into records by a single task.
    """
    lines = spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        in_utc(F.col("_metadata.file_modification_time")).alias("modified_at"),
        F.regexp_replace(_decode_utf8("value"), r"\r\z", "").alias("line"),
    )
    lines = lines.filter("line != ''").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    splits = lines.groupBy("path", "split").agg(
        F.count("*").alias("lines"),
        F.min("serial").alias("first_serial"),
        F.min_by("line", "serial").alias("first_line"),
        F.bool_and(F.col("line").rlike(_COMPLETE_RECORD_PATTERN)).alias("splittable"),
    )
    cumulative_window = Window.partitionBy("path").orderBy("split")
    splits = splits.select(
        "path",
        "split",
        (
            F.sum("lines").over(cumulative_window) - F.expr("lines + first_serial + 1")
        ).alias("shift"),
        _column_indices(
            _fields(F.first("first_line").over(cumulative_window)), columns
        ).alias("places"),
        F.bool_and("splittable").over(Window.partitionBy("path")).alias("splittable"),
    )
    records = lines.join(splits.filter("splittable"), ["path", "split"]).select(
        F.url_decode(
            F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
        ).alias("file_name"),
        "modified_at",
        "places",
        F.expr("serial + shift AS src_row"),
        "line",
    )
    if unsplittable_paths := [
        unquote(row.path)
        for row in splits.filter("NOT splittable").select("path").distinct().collect()
    ]:
        files = spark.read.load(unsplittable_paths, "binaryFile").select(
            F.substring_index("path", "/", -1).alias("file_name"),
            in_utc(F.col("modificationTime")).alias("modified_at"),
            _decode_utf8("content").alias("content"),
        )
        records = records.unionByName(_split_into_records(files, columns))
    return _parse_columns(records.filter("src_row >= 0"), columns)


@contextmanager
def published_files(
    spark: SparkSession, source: str, open_url: Callable[..., Any] = urlopen
) -> Iterator[list[str]]:
    """Resolve a path, glob pattern, folder (its ``*.csv`` files) or URL to a list of file paths.

    A URL is downloaded to a temporary file that is deleted when the ``with`` block exits.
    Raises ``MissingInputError`` if the download fails or no file matches.
    """
    if urlparse(source).scheme not in ("http", "https"):
        pattern = f"{source}/*.csv" if Location(spark, source).is_folder() else source
        if not (paths := Location(spark, pattern).matches()):
            raise MissingInputError(f"No file matches {pattern}.")
        yield paths
        return
    folder = new_run_path(spark, "download")
    # Spark ignores names that start with a dot or underscore, and treats some characters as glob syntax.
    name = (
        re.sub(r"^[._]+|[^\w.-]", "", urlparse(source).path.rpartition("/")[2])
        or "download.csv"
    )
    try:
        _download(source, Location(spark, f"{folder}/{name}"), open_url)
        yield [f"{folder}/{name}"]
    finally:
        Location(spark, folder).remove()


def _download(url: str, target: Location, open_url: Callable[..., Any]) -> None:
    try:
        with open_url(url, timeout=DOWNLOAD_TIMEOUT) as response:
            target.write_chunks(iter(partial(response.read, DOWNLOAD_CHUNK_BYTES), b""))
            if target.size() < int(response.headers.get("Content-Length", 0)):
                raise OSError("it ended early")
    except (OSError, HTTPException) as error:
        raise MissingInputError(
            f"The download from {urlparse(url).hostname} failed: {error}."
        ) from error


def _decode_utf8(column: str) -> Column:
    return F.regexp_replace(
        F.make_valid_utf8(F.col(column).cast("string")), r"\A\uFEFF", ""
    )


def _split_into_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split files into records, which is cheap, then repartition for parsing if there are few files."""
    lines = pushdown_barrier(
        lines=F.regexp_extract_all("content", F.lit(_RECORD_PATTERN))
    )
    with_lines = files.select("file_name", "modified_at", lines)
    with_header = with_lines.select(
        "*", pushdown_barrier(header=_fields(F.get("lines", 0)))
    )
    records = with_header.withColumn(
        "places", _column_indices(F.col("header"), columns)
    ).select(
        "file_name",
        "modified_at",
        "places",
        F.posexplode(F.slice("lines", 2, F.size("lines"))).alias("src_row", "line"),
    )
    return repartition_if_few_files(records, "file_name", "src_row")


def _column_indices(header: Column, columns: Sequence[str]) -> Column:
    return F.array(
        *(F.array_position(header, column).cast("int") - 1 for column in columns)
    )


def _parse_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    return records.select(
        "*", pushdown_barrier(fields=_fields(F.col("line")))
    ).selectExpr(
        "file_name",
        "modified_at",
        "bigint(src_row) AS src_row",
        *(
            f"nullif(get(fields, places[{index}]), '') AS `{column}`"
            for index, column in enumerate(columns)
        ),
    )


def _fields(line: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")),
        _unquote,
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
