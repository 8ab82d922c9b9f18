"""Reading CSV downloads, from a table of files and from a folder. The broken files are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random
from urllib.error import URLError
from urllib.response import addinfourl

import pytest
from pyspark.sql import functions as F

from matchflow.errors import MissingInputError, NoSnapshotError
from matchflow.files import Location
from matchflow.plans.fixtures.legacy import legacy_rows, get_latest_file
from matchflow.schemas import CSV_FILES_SCHEMA
from matchflow.sources.csv_files import (
    published_files,
    read_folder,
    scan_csv,
    scan_paths,
)
from tests.support import NOON, to_multiset, make_df, hours_after_noon


def scan_contents(spark, contents: dict[str, str]):
    files = make_df(
        spark,
        CSV_FILES_SCHEMA,
        [(name, NOON, content) for name, content in contents.items()],
    )
    return scan_csv(files, "t_", ["a", "b"]).drop("modified_at")


def test_resolves_columns_from_each_file_header(spark):
    files = {
        "t_1.csv": "a,b\n1,2\n\n3,\n",
        "t_2.csv": 'extra,"b",a\r\nx,NA, 4 \r\n',
        "t_3.csv": 'b\n"say ""hi"",\nC:\\"',
        "t_header_only.csv": "a,b\n",
        "t_empty.csv": "",
        "other_1.csv": "a\n9\n",
        "t_4.txt": "a\n9\n",
    }
    assert to_multiset(scan_contents(spark, files)) == to_multiset(
        [
            ("t_1.csv", 0, "1", "2"),
            ("t_1.csv", 1, "3", None),
            ("t_2.csv", 0, " 4 ", "NA"),
            ("t_3.csv", 0, None, 'say "hi",\nC:\\'),
        ]
    )


def test_csv_writer_output_round_trips(spark):
    rng, files, expected = random.Random(2), {}, []
    for file_index in range(30):
        rows = [
            ["".join(rng.choices('x,"\n\r\\ é', k=rng.randrange(4))) for _ in "ab"]
            for _ in range(20)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows([["a", "b"], *rows])
        files[f"t_{file_index}.csv"] = buffer.getvalue()
        expected += [
            (f"t_{file_index}.csv", index, a or None, b or None)
            for index, (a, b) in enumerate(rows)
        ]
    assert to_multiset(scan_contents(spark, files)) == to_multiset(expected)


def test_large_fields_and_files_are_not_truncated(spark):
    content = 'a,b\n"' + 'x""' * 100_000 + '",end\n' + "1,2\n" * 30_000
    df = scan_contents(spark, {"t_1.csv": content})
    assert tuple(
        df.selectExpr("count(b)", "max(length(a))", "max(src_row)").first()
    ) == (30_001, 200_000, 30_000)


def test_malformed_file_does_not_affect_other_files(spark):
    df = scan_contents(
        spark,
        {"t_broken.csv": 'a,b\n"never closed,1\n2,3,4,5\n', "t_good.csv": "a,b\n1,2\n"},
    )
    assert to_multiset(df.filter("file_name = 't_good.csv'")) == to_multiset(
        [("t_good.csv", 0, "1", "2")]
    )


def test_reads_folder_as_files_dataframe(spark, tmp_path):
    folder = tmp_path / "old 100% é"
    (folder / "year=2024").mkdir(parents=True)
    path = folder / "fixtures_1.csv"
    path.write_text(
        "event_key,first_player_key,event_final_result\n100.0,007,2.0\n",
        encoding="utf-8-sig",
    )
    os.utime(path, (0, NOON.replace(tzinfo=dt.UTC).timestamp()))
    for ignored in ("fixtures_notes.txt", "year=2024/fixtures_1.csv"):
        (folder / ignored).write_text("event_key\n1\n")
    df = legacy_rows(read_folder(spark, f"{folder}/"))
    assert to_multiset(
        df.select(
            "file_name",
            "modified_at",
            "event_key",
            "first_player_key",
            "event_final_result",
        )
    ) == to_multiset([("fixtures_1.csv", NOON, "100", "007", "2.0")])


def test_latest_file_is_selected_by_modified_time_then_name(spark):
    mtimes = {
        "fixtures_z.csv": hours_after_noon(0),
        "fixtures_a.csv": hours_after_noon(1),
        "fixtures_b.csv": hours_after_noon(1),
        "odds_a.csv": hours_after_noon(2),
    }
    files = make_df(
        spark, CSV_FILES_SCHEMA, [(name, mtime, "") for name, mtime in mtimes.items()]
    )
    assert [row.file_name for row in get_latest_file(files).collect()] == [
        "fixtures_b.csv"
    ]
    with pytest.raises(NoSnapshotError):
        get_latest_file(files.filter("file_name LIKE 'odds%'"))


def test_single_file_is_distributed_across_partitions(spark):
    df = scan_contents(spark, {"t_1.csv": "a,b\n" + "1,2\n" * 500})
    assert df.select(F.spark_partition_id()).distinct().count() > 1


def test_scan_paths_splits_files_and_matches_scan_csv(spark, tmp_path):
    files = {
        "t_plain +1.csv": '\r\nb,"a"\r\n'
        + "".join(f'"x,""{row}",5\'{row}"\r\n\r\n' for row in range(3000)),
        "t_broken lines.csv": 'a,b\n"two\nlines",1\n"""\n",2\n',
        "t_empty.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    with published_files(session, f"{tmp_path}/t_*") as paths:
        df = scan_paths(session, paths, ["a", "b"]).drop("modified_at")
        rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        scan_contents(spark, files)
    )
    assert len({row.task for row in rows if "plain" in row.file_name}) > 4


def test_download_cleans_up_temp_file_and_raises_on_failure(spark):
    def fake_urlopen(url: str, timeout: float) -> addinfourl:
        if "gone" in url:
            raise URLError("no route")
        return addinfourl(
            io.BytesIO(b"a\n1\n"),
            {"Content-Length": "99" if "cut" in url else "4"},
            url,
        )

    with published_files(
        spark, "https://registry.invalid/players.csv", fake_urlopen
    ) as paths:
        assert to_multiset(
            scan_paths(spark, paths, ["a"]).select("file_name", "a")
        ) == to_multiset([("players.csv", "1")])
    assert not Location(spark, paths[0]).exists()
    for name in ("gone", "cut"):
        with pytest.raises(MissingInputError), published_files(
            spark, f"https://registry.invalid/{name}", fake_urlopen
        ):
            pass
