"""Atomic commits across multiple file-based tables.

Spark commits one write at a time, but a load changes up to five tables. Each write therefore goes to a
new folder, and a small versioned manifest, written last, lists the folders that make up each table::

    <root>/_versions/0000000002.json
    <root>/matches/load=<id>/part-....parquet

Readers resolve tables through manifests, so a failed job leaves the previous version readable. Data files
are never modified or deleted. An append writes only the new rows. Replacing keys rewrites only the files
that contain them (copy-on-write) and marks the originals as retired in the manifest. All I/O goes through Spark.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchflow.files import Location, input_files
from matchflow.operators.joins import null_safe_semi_join, without_keys_in
from matchflow.session import (
    apply_defaults,
    create_empty_dataframe,
    run_concurrently,
    scratch_table,
)

MAX_FOLDERS_PER_TABLE = 64

_FILE = "_file"


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class ReplaceKeys:
    """Upsert by deleting the rows that match ``keys`` and inserting ``rows``. Keys must be unique."""

    rows: DataFrame
    keys: DataFrame


@dataclass(frozen=True)
class RegisterFiles:
    """Replace the table's contents with the existing files at ``paths``, without moving or rewriting them."""

    paths: Sequence[str]


@dataclass(frozen=True)
class AppendStaged:
    """Append the rows already staged in ``folder``, a path returned by ``TableStore.new_folder``."""

    folder: str


Change = Replace | Append | ReplaceKeys | RegisterFiles | AppendStaged

# Maps each of a table's folders to its retired (logically deleted) files.
Folders = dict[str, list[str]]


class TableStore:
    """Versioned tables under ``root``, opened at the latest committed version.

    ``progress`` holds the job state committed with that version, such as the last batch loaded.
    Tables in ``ranged_by`` are range-partitioned on the given column to cluster nearby keys in the same files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType],
        partition_by: Mapping[str, Sequence[str]] | None = None,
        ranged_by: Mapping[str, str] | None = None,
    ):
        apply_defaults(spark)
        self.spark = spark
        self.root = Location(spark, str(root)).qualified()
        self.schemas = schemas
        self._partition_by = partition_by or {}
        self._ranged_by = ranged_by or {}
        manifest_path = Location(
            spark, f"{self.root}/_versions/[0-9]*.json"
        ).last_match()
        manifest = (
            json.loads(Location(spark, manifest_path).read_text())
            if manifest_path
            else {}
        )
        retired_files = manifest.get("retired", {})
        self.version: int = manifest.get("version", 0)
        self.folders: dict[str, Folders] = {
            name: {
                (
                    path if urlparse(path).scheme else f"{self.root}/{path}"
                ): retired_files.get(path, [])
                for path in paths
            }
            for name, paths in manifest.get("folders", {}).items()
        }
        self.progress: dict[str, int] = manifest.get("progress", {})

    def read(self, name: str, staged: AppendStaged | None = None) -> DataFrame:
        """Read a table, or only its ``staged`` rows. An unwritten table is empty; unreadable files raise an error."""
        return self._read(
            name, {staged.folder: []} if staged else self.folders.get(name, {})
        )

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.schemas}

    def new_folder(self, name: str) -> str:
        """Generate a unique path for uncommitted output."""
        return f"{self.root}/{name}/load=x{uuid.uuid4().hex}"

    def stage(self, name: str, rows: DataFrame) -> AppendStaged:
        """Stage an append before committing so that other changes in the same commit can read its rows."""
        (folder,) = self._write(name, rows)
        return AppendStaged(folder)

    def commit(
        self, changes: Mapping[str, Change], progress: Mapping[str, int] | None = None
    ) -> None:
        """Write all changes concurrently, then commit them atomically as the next version.

        Raises ``FileExistsError`` and commits nothing if another job committed that version first.
        """
        with _materialize_shared_keys(changes) as prepared_changes:
            updated_folders = run_concurrently(
                self.spark,
                [partial(self._apply, *change) for change in prepared_changes.items()],
            )
        version = self.version + 1
        folders = self.folders | {
            name: self._merge_small(name, table_folders)
            for name, table_folders in zip(changes, updated_folders)
        }
        progress = self.progress | dict(progress or {})
        # Record folders under the root as relative paths so the store can be moved or copied.
        root_prefix = f"{self.root}/"
        manifest = {
            "version": version,
            "folders": {
                name: [path.removeprefix(root_prefix) for path in paths]
                for name, paths in folders.items()
            },
            "retired": {
                path.removeprefix(root_prefix): files
                for path, files in ChainMap(*folders.values()).items()
                if files
            },
            "progress": progress,
        }
        Location(self.spark, f"{self.root}/_versions/{version:010d}.json").publish_text(
            json.dumps(manifest, indent=1)
        )
        self.version, self.folders, self.progress = version, folders, progress

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier versions and failed jobs. Delete them only while no job is running."""
        active_prefixes = [
            f"{folder}/" for folders in self.folders.values() for folder in folders
        ]
        all_folders = Location(self.spark, f"{self.root}/*/load=*").matches()
        return [
            folder
            for folder in all_folders
            if not any(path.startswith(f"{folder}/") for path in active_prefixes)
        ]

    def _apply(self, name: str, change: Change) -> Folders:
        current_folders = self.folders.get(name, {})
        match change:
            case RegisterFiles(paths):
                if len({path.rstrip("/").rpartition("/")[2] for path in paths}) < len(
                    paths
                ):
                    raise ValueError(
                        "Adopted paths must end in different names, by which their files are told apart."
                    )
                return {Location(self.spark, path).qualified(): [] for path in paths}
            case Replace(rows):
                return self._write(name, rows)
            case Append(rows):
                return current_folders | self._write(name, rows)
            case AppendStaged(folder):
                return current_folders | {folder: []}
            case ReplaceKeys(rows, keys):
                return self._replace_keys(name, current_folders, rows, keys)

    def _replace_keys(
        self, name: str, folders: Folders, rows: DataFrame, keys: DataFrame
    ) -> Folders:
        """Retire files containing any of the keys and rewrite their remaining rows together with the new rows.

        Only the key columns are read from unaffected files. Fully retired folders are dropped from the table.
        """
        if not folders:
            return self._write(name, rows)
        matched_df = null_safe_semi_join(
            self._read(name, folders, with_file=True), keys, keys.columns
        )
        affected_files = sorted(
            row[_FILE] for row in matched_df.select(_FILE).distinct().collect()
        )
        affected_folders = {
            folder: folder_files
            for folder in folders
            if (folder_files := _list_files_under(folder, affected_files))
        }
        if sum(map(len, affected_folders.values())) != len(affected_files):
            raise RuntimeError(
                f"Some files of {name} do not lie in exactly one of its folders."
            )
        existing_df = self._read(
            name,
            dict.fromkeys(affected_folders, []),
            only=[path_suffix for _, path_suffix in affected_files],
        )
        new_folders = self._write(
            name,
            without_keys_in(existing_df, keys, keys.columns).unionAll(
                rows.to(self.schemas[name])
            ),
        )
        retained_folders = {
            folder: retired_files + affected_folders.get(folder, [])
            for folder, retired_files in folders.items()
        }
        for folder in affected_folders:
            if len(retained_folders[folder]) == len(
                input_files(self._read(name, {folder: []}))
            ):
                del retained_folders[folder]
        return retained_folders | new_folders

    def _merge_small(self, name: str, folders: Folders) -> Folders:
        """Compact the smallest folders when a table has too many, keeping listing fast without rewriting large ones."""
        if len(folders) <= MAX_FOLDERS_PER_TABLE:
            return folders
        folders_by_size = sorted(
            folders.items(), key=lambda folder: Location(self.spark, folder[0]).size()
        )
        num_to_compact = len(folders) // 2 + 1
        rows = self._read(name, dict(folders_by_size[:num_to_compact])).hint(
            "rebalance", *self._partition_by.get(name, ())
        )
        return dict(folders_by_size[num_to_compact:]) | self._write(name, rows)

    def _write(self, name: str, rows: DataFrame) -> Folders:
        folder = self.new_folder(name)
        rows = rows.to(self.schemas[name])
        if name in self._ranged_by:
            # Use a row hash as a tiebreaker so that a hot key can span multiple files.
            rows = rows.repartitionByRange(
                self._ranged_by[name], F.xxhash64(*rows.columns)
            )
        rows.write.parquet(folder, partitionBy=self._partition_by.get(name))
        return {folder: []}

    def _read(
        self,
        name: str,
        folders: Folders,
        only: Sequence[str] = (),
        with_file: bool = False,
    ) -> DataFrame:
        """Read the active files in ``folders``. Spark prunes by path during listing and never opens excluded files."""
        schema = self.schemas[name]
        partition_columns = self._partition_by.get(name, ())
        if not folders:
            return create_empty_dataframe(self.spark, schema)
        options = {"basePath": f"{self.root}/{name}"} if partition_columns else {}
        rows = self.spark.read.schema(schema).options(**options).parquet(*folders)
        path_suffix = F.substring_index(
            "_metadata.file_path", "/", -2 - len(partition_columns)
        )
        if retired_files := [file for files in folders.values() for file in files]:
            rows = rows.filter(~path_suffix.isin(retired_files))
        if only:
            rows = rows.filter(path_suffix.isin(*only))
        return rows.select(
            *schema.names,
            *[F.struct("_metadata.file_path", path_suffix).alias(_FILE)] * with_file,
        )


def _list_files_under(folder: str, files: Sequence[tuple[str, str]]) -> list[str]:
    """Given (URL, path suffix) pairs, return the suffixes of the files at or under ``folder``."""
    prefix = re.sub(r"^\w+:(//[^/]*)?", "", folder) + "/"
    return [
        path_suffix
        for url, path_suffix in files
        if f"{unquote(urlparse(url).path)}/".startswith(prefix)
    ]


@contextmanager
def _materialize_shared_keys(
    changes: Mapping[str, Change],
) -> Iterator[dict[str, Change]]:
    """Materialize replacement keys, which tables often share, so they are computed once and have size statistics."""
    with ExitStack() as stack:
        keys_by_id = {
            id(change.keys): change.keys
            for change in changes.values()
            if isinstance(change, ReplaceKeys)
        }
        materialized_keys = {
            df_id: stack.enter_context(scratch_table(keys_df, "replaced-keys"))
            for df_id, keys_df in keys_by_id.items()
        }
        yield {
            name: (
                ReplaceKeys(change.rows, materialized_keys[id(change.keys)])
                if isinstance(change, ReplaceKeys)
                else change
            )
            for name, change in changes.items()
        }
