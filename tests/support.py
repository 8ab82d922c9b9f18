"""Shared helpers for building small test inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchflow.schemas import WAREHOUSE_SCHEMAS
from matchflow.sources.tables import INPUT_SCHEMAS, table_path

DAY = dt.date(2025, 10, 27)
NOON = dt.datetime(2025, 10, 27, 12)
FAILURE = "failure made up for the test"

Rows = Iterable[Mapping | Sequence]

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def day(offset: int) -> dt.date:
    return DAY + dt.timedelta(days=offset)


def hours_after_noon(offset: float) -> dt.datetime:
    return NOON + dt.timedelta(hours=offset)


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    assert all(record.keys() <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def tables(
    spark: SparkSession,
    schemas: Mapping[str, StructType] = WAREHOUSE_SCHEMAS,
    **rows_by_table: Rows,
) -> dict[str, DataFrame]:
    return {
        name: make_df(spark, schema, rows_by_table.get(name, []))
        for name, schema in schemas.items()
    }


def write_data_dir(folder: Path, **rows_by_table: Rows) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            table_path(folder, name),
        )
    return str(folder)


def fixture(src_row: int, event_key: str | None, **columns) -> dict:
    return {
        "fetched_at": NOON,
        "request_date": DAY,
        "src_row": src_row,
        "event_key": event_key,
    } | columns


def make_stat(player_key, stat_name, stat_value, stat_period="match") -> dict:
    return {
        "player_key": player_key,
        "stat_period": stat_period,
        "stat_name": stat_name,
        "stat_value": stat_value,
    }


def response(response_id: int, result=None, **columns) -> dict:
    body = json.dumps({"success": 1, "result": result})
    defaults = {
        "endpoint": "get_fixtures",
        "request_date": DAY,
        "fetched_at": NOON,
        "http_status": 200,
        "body": body,
    }
    return {"response_id": response_id} | defaults | columns


def with_task_failure(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that any task evaluating one of its rows fails with ``FAILURE``."""
    return df.repartition(1).filter(
        F.when(F.rand() >= 0, F.raise_error(FAILURE)).isNull()
    )


def with_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that each task's first attempt fails after yielding its rows unchanged."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError(FAILURE)

    return df.mapInArrow(fail_first_attempt, df.schema)


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    if a[0] == b[0]:
        return edit_distance(a[1:], b[1:])
    return 1 + min(
        edit_distance(a[1:], b), edit_distance(a, b[1:]), edit_distance(a[1:], b[1:])
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicate counts."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_store_contents(store) -> dict[str, Counter]:
    return {
        name: to_multiset(store.read(name))
        for name in getattr(store, "schemas", WAREHOUSE_SCHEMAS)
    }


def physical_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output via the JVM, since capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def read_python_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def decided_matches(data_dir: str) -> dict[str, tuple]:
    """Return (winner, loser, start time) by match ID for stored matches with two players and one winner."""
    start_times = dict(
        read_python_rows(data_dir, "stored_matches", "match_id", "start_time")
    )
    players = defaultdict(set)
    winners = defaultdict(set)
    for match_id, player_id, is_winner in read_python_rows(
        data_dir, "stored_match_players", "match_id", "player_id", "is_winner"
    ):
        players[match_id].add(player_id)
        if is_winner:
            winners[match_id].add(player_id)
    return {
        match_id: (
            *winners[match_id],
            *(player_ids - winners[match_id]),
            start_times.get(match_id),
        )
        for match_id, player_ids in players.items()
        if len(player_ids) == 2 and len(winners[match_id]) == 1
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = to_multiset(actual), to_multiset(expected)
    unexpected, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    if len(unexpected) != len(missing) or not all(
        all(map(_is_close, a, b)) for a, b in zip(unexpected, missing)
    ):
        assert unexpected == missing


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the DuckDB result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual, expected.fetchall())


def _sort_key(row: Sequence) -> tuple:
    return [repr(v) for v in row if not isinstance(v, float)], [
        v for v in row if isinstance(v, float)
    ]


def _is_close(a, b) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )
