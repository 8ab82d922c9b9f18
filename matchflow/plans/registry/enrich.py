"""Link players to the registry by abbreviated name and fill in their missing attributes."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.errors import MissingInputError
from matchflow.functions.text import normalize_name
from matchflow.operators.dedup import first_per_key
from matchflow.operators.joins import flag_keys, lookup
from matchflow.plans.fixtures.normalize import read_latest_batch
from matchflow.plans.registry.records import (
    get_latest_entries,
    read_registry,
    parse_registry_records,
)
from matchflow.plans.warehouse.loads import warehouse_copy
from matchflow.schemas import PLAYER_ATTRIBUTES, PLAYER_REGISTRY_SCHEMA
from matchflow.session import cached, materialize, scratch_table
from matchflow.sinks.database import Database
from matchflow.sinks.warehouse import Warehouse
from matchflow.sources.csv_files import (
    filter_files_by_prefix,
    published_files,
    scan_csv,
    scan_paths,
)
from matchflow.sources.tables import read_table

log = logging.getLogger(__name__)


def build_name_index(registry: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the entry with the lowest registry id for each ``name_key``, along with the candidate count."""
    entries = registry.select(
        "name_key", "registry_id", *PLAYER_ATTRIBUTES, *extra_cols
    )
    return first_per_key(
        entries, ["name_key"], ["registry_id"], F.count("*").alias("candidate_count")
    )


def find_by_name(players: DataFrame, name_index: DataFrame) -> DataFrame:
    """Join players to the name index on normalized ``full_name``; ``candidate_count`` is 0 if unmatched."""
    keyed_players = players.withColumn("name_key", normalize_name("full_name"))
    return (
        lookup(keyed_players, name_index, ["name_key"])
        .drop("name_key")
        .fillna(0, ["candidate_count"])
    )


def propose_links(
    players: DataFrame, registry: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return every unlinked player with any proposed link and attributes. Existing values take precedence."""
    unlinked = players.filter("registry_id IS NULL").select(
        "player_id", "full_name", F.struct(*PLAYER_ATTRIBUTES).alias("own")
    )
    return find_by_name(unlinked, build_name_index(registry, *extra_cols)).select(
        "player_id",
        "full_name",
        "registry_id",
        *(F.coalesce(f"own.{name}", name).alias(name) for name in PLAYER_ATTRIBUTES),
        "candidate_count",
        *extra_cols,
    )


def enrich(warehouse: Warehouse | Database, registry: DataFrame) -> int:
    """Atomically link the warehouse's unlinked players and return the number linked."""
    linked = (
        propose_links(warehouse.read("players"), registry)
        .filter("candidate_count > 0")
        .drop("candidate_count")
    )
    with cached(linked):
        linked_count = linked.count()
        if linked_count:
            warehouse.update_players(linked)
    log.info("Linked %d players to the registry.", linked_count)
    return linked_count


@contextmanager
def published_registry(
    spark: SparkSession, source: str | DataFrame
) -> Iterator[DataFrame]:
    """Yield the registry entries from a path, glob, URL or DataFrame of files, regardless of file name.

    Raises ``MissingInputError`` if there are no files or no entries. Staged data is cleaned up on exit.
    """
    with ExitStack() as stack:
        if isinstance(source, DataFrame):
            records = scan_csv(source, "", PLAYER_REGISTRY_SCHEMA.names)
        else:
            records = scan_paths(
                spark,
                stack.enter_context(published_files(spark, source)),
                PLAYER_REGISTRY_SCHEMA.names,
            )
        entries = stack.enter_context(
            scratch_table(
                get_latest_entries(parse_registry_records(records)),
                "published-registry",
            )
        )
        if (source if isinstance(source, DataFrame) else entries).isEmpty():
            raise MissingInputError("There are no registry entries to link with.")
        yield entries


def sync_registry(warehouse: Warehouse | Database, source: str | DataFrame) -> int:
    """Enrich players directly from the published registry and return the number linked."""
    with published_registry(warehouse.spark, source) as registry:
        return enrich(warehouse, registry)


def sync_published_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored players directly from the downloaded registry files and return them.

    No local registry is needed. ``source_file`` names the file that linked a player in this run.
    """
    warehouse = warehouse_copy(spark, data_dir, ["players"])
    with published_registry(
        spark,
        filter_files_by_prefix(read_table(spark, data_dir, "csv_files"), "registry_"),
    ) as registry:
        proposed_links = propose_links(
            warehouse.read("players"), registry, "source_file"
        )
        link_sources = materialize(
            proposed_links.select("player_id", "source_file").dropna(), "link-sources"
        )
        enrich(warehouse, registry)
    return warehouse.read("players").join(link_sources, "player_id", "left")


def enrich_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored players and return them, with ``candidate_count`` for those previously unlinked.

    The feed provides only an abbreviated name. The registry adds height, nationality, hand and birth date, but
    never overwrites a stored value.
    """
    warehouse = warehouse_copy(spark, data_dir, ["players"])
    registry = read_registry(spark, data_dir)
    candidate_counts = propose_links(warehouse.read("players"), registry).select(
        "player_id", "candidate_count"
    )
    enrich(warehouse, registry)
    return warehouse.read("players").join(candidate_counts, "player_id", "left")


def load_and_enrich_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new players from the snapshots, enrich all unlinked players, and flag new and newly linked rows.

    This is the only maintenance the players table needs, and it gives new players attributes on their first load.
    """
    warehouse = warehouse_copy(spark, data_dir, ["players"])
    existing_players = warehouse.read("players")
    warehouse.load({"players": read_latest_batch(spark, data_dir).players()})
    enrich(warehouse, read_registry(spark, data_dir))

    players = flag_keys(
        warehouse.read("players"),
        existing_players,
        "player_id",
        "is_new",
        present=False,
    )
    return (
        flag_keys(
            players,
            existing_players.filter("registry_id IS NOT NULL"),
            "player_id",
            "was_linked",
        )
        .withColumn("linked_now", F.expr("registry_id IS NOT NULL AND NOT was_linked"))
        .drop("was_linked")
    )
