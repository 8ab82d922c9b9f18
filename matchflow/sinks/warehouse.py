"""Batch load logic for the five warehouse tables, and the Parquet-backed warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from matchflow.errors import NoSnapshotError
from matchflow.operators.joins import without_keys_in
from matchflow.schemas import (
    DIMENSION_KEYS,
    FACT_TABLES,
    TEXT,
    WAREHOUSE_SCHEMAS,
    Tables,
)
from matchflow.sinks.table_store import Append, Change, Replace, ReplaceKeys, TableStore


class LoadMode(StrEnum):
    """Write mode for fact tables. The player and tournament dimensions are insert-only in every mode."""

    REPLACE = "replace"
    """Overwrite all stored facts with those in the batch."""
    APPEND = "append"
    """Insert facts only for matches that are not already stored."""
    REPLACE_MATCHES = "replace-matches"
    """Upsert by match, replacing the stored facts of each match in the batch."""


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast batch columns to match a warehouse table's schema.

    Null strings, including keys, become ``''`` so that a missing key is stored only once. Numbers are
    truncated toward zero and become null on overflow. Missing columns are filled with nulls.
    """
    source_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        if field.name not in source_columns:
            return f"cast(NULL AS {field.dataType.simpleString()})"
        if field.dataType == TEXT:
            return f"coalesce(string(`{field.name}`), '')"
        return f"try_cast(`{field.name}` AS {field.dataType.simpleString()})"

    return df.selectExpr(
        *(f"{build_cast_expr(field)} AS `{field.name}`" for field in target_schema)
    )


def check_replacement_not_empty(batch: Tables, mode: LoadMode) -> None:
    """Raise ``NoSnapshotError`` if a batch with an empty matches table would overwrite all stored facts."""
    if mode == LoadMode.REPLACE and "matches" in batch and batch["matches"].isEmpty():
        raise NoSnapshotError(
            "The batch has no matches to replace the stored ones with."
        )


def get_rows_to_insert(
    name: str,
    batch_df: DataFrame,
    read_stored: Callable[[str], DataFrame],
    mode: LoadMode,
) -> DataFrame:
    """Return the batch rows to insert into a table. Keys are compared in Spark using exact string equality."""
    if name in DIMENSION_KEYS:
        return without_keys_in(batch_df, read_stored(name), [DIMENSION_KEYS[name]])
    if mode is LoadMode.APPEND:
        return without_keys_in(batch_df, read_stored("matches"), ["match_id"])
    return batch_df


def build_load_changes(
    store: TableStore, batch: Tables, mode: LoadMode
) -> dict[str, Change]:
    """Build the changes needed to load a batch, skipping tables that the store does not manage."""
    match_ids = batch["matches"].select("match_id") if "matches" in batch else None

    def build_change(name: str) -> Change:
        insert_df = get_rows_to_insert(name, batch[name], store.read, mode)
        if name in DIMENSION_KEYS or mode is LoadMode.APPEND:
            return Append(insert_df)
        return (
            Replace(insert_df)
            if mode is LoadMode.REPLACE
            else ReplaceKeys(insert_df, match_ids)
        )

    return {name: build_change(name) for name in batch if name in store.schemas}


class Warehouse(TableStore):
    """Parquet-backed warehouse. Pass ``tables`` to open a subset of the five tables.

    Facts are range-partitioned by ``match_id``. The feed assigns ids sequentially, so a daily load touches few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Sequence[str] = tuple(WAREHOUSE_SCHEMAS),
    ):
        schemas = {name: WAREHOUSE_SCHEMAS[name] for name in tables}
        super().__init__(
            spark, root, schemas, ranged_by=dict.fromkeys(FACT_TABLES, "match_id")
        )

    def load(self, batch: Tables, mode: LoadMode = LoadMode.REPLACE_MATCHES) -> None:
        """Load normalised tables atomically. Reloading the same batch is idempotent."""
        check_replacement_not_empty(batch, mode)
        conformed_batch = {
            name: conform_to_schema(df, WAREHOUSE_SCHEMAS[name])
            for name, df in batch.items()
        }
        self.commit(build_load_changes(self, conformed_batch, LoadMode(mode)))

    def update_players(self, players_df: DataFrame) -> None:
        """Atomically upsert the given players by ``player_id``."""
        self.commit(
            {"players": ReplaceKeys(players_df, players_df.select("player_id"))}
        )
