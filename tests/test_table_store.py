"""Tests for atomic commits across multiple file-backed tables."""

from __future__ import annotations

import csv
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from matchflow.schemas import BIGINT, TEXT, WAREHOUSE_SCHEMAS, schema
from matchflow.sinks import table_store
from matchflow.sinks.csv_export import export_csv
from matchflow.sinks.table_store import (
    RegisterFiles,
    Append,
    Replace,
    ReplaceKeys,
    TableStore,
)
from tests.support import (
    DAY,
    FAILURE,
    NOON,
    to_multiset,
    read_store_contents,
    with_task_failure,
    make_df,
    tables,
)

ROWS = schema(key=TEXT, value=BIGINT)


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda **options: TableStore(
        spark, tmp_path / "a store", {"left": ROWS, "right": ROWS}, **options
    )


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, ROWS, values)


def test_committed_changes_are_visible_to_new_reader(open_store, rows):
    store = open_store()
    assert store.read("left").schema == ROWS and store.read("left").isEmpty()
    store.commit(
        {"left": Append(rows(("a", 1))), "right": Append(rows(("a", 1)))}, {"batch": 4}
    )
    store.commit({"left": Append(rows(("a", 1))), "right": Replace(rows())})
    reader = open_store()
    assert read_store_contents(reader) == {
        "left": to_multiset([("a", 1), ("a", 1)]),
        "right": to_multiset([]),
    }
    assert (reader.version, reader.progress) == (2, {"batch": 4})


def test_replace_keys_keeps_unaffected_folders_and_drops_superseded_ones(
    open_store, rows
):
    store = open_store()
    store.commit({"left": Append(rows(("old", 1)))})
    store.commit(
        {
            "left": Append(
                rows(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)).coalesce(1)
            )
        }
    )
    unaffected_folder, superseded_folder = store.folders["left"]
    store.commit(
        {
            "left": ReplaceKeys(
                rows(("a", 9)), rows(("a",), ("b",), (None,)).select("key")
            )
        }
    )
    assert to_multiset(store.read("left")) == to_multiset(
        [("old", 1), ("a", 9), ("c", 5)]
    )
    assert unaffected_folder in store.folders["left"] and store.unused_folders() == [
        superseded_folder
    ]


def test_replace_keys_rewrites_only_affected_file(spark, open_store, rows, tmp_path):
    initial_df = spark.range(1000, numPartitions=20).selectExpr(
        "string(id) AS key", "id AS value"
    )
    open_store().commit({"left": Append(initial_df)})
    for key, rewritten_row_count in (("123", 50), ("124", 49), ("777", 50)):
        store = open_store()
        store.commit({"left": ReplaceKeys(rows((key, -1)), rows((key,)).select("key"))})
        assert (
            spark.read.parquet(list(store.folders["left"])[-1]).count()
            == rewritten_row_count
        )
    copied_store = TableStore(
        spark, shutil.copytree(tmp_path / "a store", tmp_path / "moved"), {"left": ROWS}
    )
    assert to_multiset(copied_store.read("left")) == to_multiset(
        (str(key), -1 if key in (123, 124, 777) else key) for key in range(1000)
    )


def test_failed_commit_publishes_nothing(open_store, rows):
    store = open_store()
    store.commit({"left": Append(rows(("a", 1)))})
    initial_contents = read_store_contents(store)
    with pytest.raises(Exception, match=FAILURE):
        store.commit(
            {
                "left": Replace(rows(("b", 2))),
                "right": Replace(with_task_failure(rows(("c", 3)))),
            },
            {"batch": 1},
        )
    assert (
        read_store_contents(store)
        == read_store_contents(open_store())
        == initial_contents
    )
    assert open_store().progress == {}
    assert store.unused_folders() and not set(store.unused_folders()) & set(
        store.folders["left"]
    )


def test_copied_store_reads_its_own_files(spark, open_store, rows, tmp_path):
    open_store().commit({"left": Append(rows(("a", 1)))})
    copied_store = TableStore(
        spark,
        shutil.copytree(tmp_path / "a store", tmp_path / "its copy"),
        {"left": ROWS},
    )
    assert to_multiset(copied_store.read("left")) == to_multiset([("a", 1)])
    assert (
        "its copy" in min(copied_store.folders["left"])
        and not copied_store.unused_folders()
    )


def test_staged_rows_are_visible_only_after_commit(open_store, rows):
    store = open_store()
    staged = store.stage("left", rows(("a", 1)))
    assert open_store().read("left").isEmpty()
    store.commit({"left": staged, "right": Append(store.read("left", staged))})
    assert read_store_contents(open_store()) == {
        "left": to_multiset([("a", 1)]),
        "right": to_multiset([("a", 1)]),
    }


def test_commit_from_stale_writer_is_rejected(open_store, rows):
    first_writer = open_store()
    second_writer = open_store()
    first_writer.commit({"left": Append(rows(("first", 1)))})
    with pytest.raises(FileExistsError):
        second_writer.commit({"left": Append(rows(("second", 2)))})
    assert to_multiset(open_store().read("left")) == to_multiset([("first", 1)])


def test_read_raises_when_table_files_are_missing(open_store, tmp_path):
    store = open_store()
    store.commit({"left": RegisterFiles([str(tmp_path / "nowhere")])})
    with pytest.raises(AnalysisException):
        store.read("left")


def test_compaction_merges_small_folders_and_preserves_partition_values(
    open_store, rows, monkeypatch
):
    monkeypatch.setattr(table_store, "MAX_FOLDERS_PER_TABLE", 2)
    store = open_store(partition_by={"left": ["key"]})
    input_rows = [("007", 0), ("7", 1), ("a/b", 2), ("007", 3)]
    for row in input_rows:
        store.commit({"left": Append(rows(row))})
    assert len(store.folders["left"]) <= 2
    assert to_multiset(store.read("left")) == to_multiset(input_rows)


def read_csv_rows(folder: Path) -> list[list[str]]:
    part_files = sorted(folder.rglob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.reader(path.read_bytes().decode().splitlines(keepends=True))
    ]


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    names = [
        'a, "b"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        " padded ",
        "C:\\",
        '\\"',
        "NA",
        "nan",
        "é𝒳",
        '"',
        "#1",
    ]
    stored_tables = tables(
        spark,
        tournaments=[(name, name, "", DAY) for name in names],
        matches=[("1", "", None, None, None, NOON.replace(microsecond=7)), ("", "")],
        match_players=[("1", "7", True)] * 2,
    )
    export = export_csv(stored_tables, tmp_path)
    assert to_multiset(export.read("tournaments")) == to_multiset(
        (name, name, None, DAY) for name in names
    )
    assert to_multiset(export.read("matches")) == to_multiset(
        [("1", *[None] * 4, NOON.replace(microsecond=7)), [None] * 6]
    )
    assert to_multiset(export.read("match_players")) == to_multiset(
        [("1", "7", True)] * 2
    )
    assert {row[1] for row in read_csv_rows(tmp_path / "tournaments")} == {
        "name",
        *names,
    }


def test_csv_export_overwrites_fixed_path_and_sorts_statistics(spark, tmp_path):
    for player_id in ("7", "8"):
        export_csv(tables(spark, players=[(player_id, "A. Silva")]), tmp_path)
    with pytest.raises(Exception, match=FAILURE):
        export_csv(
            tables(spark)
            | {
                "matches": with_task_failure(tables(spark, matches=[("1",)])["matches"])
            },
            tmp_path,
        )
    assert {row[0] for row in read_csv_rows(tmp_path / "players")} == {"player_id", "8"}
    export_csv(
        tables(spark, match_player_stats=[("9", "1"), ("10", "2"), ("10", "11")]),
        tmp_path,
    )
    assert read_csv_rows(tmp_path / "players") == [WAREHOUSE_SCHEMAS["players"].names]
    keys = [
        row[:2]
        for row in read_csv_rows(tmp_path / "match_player_stats")
        if row[0] != "match_id"
    ]
    assert keys == [["10", "11"], ["10", "2"], ["9", "1"]]
