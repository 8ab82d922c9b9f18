"""Streaming jobs that update the warehouse, match state and new players from incoming fixtures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from matchflow.operators.dedup import first_per_key, reverse
from matchflow.operators.joins import lookup, without_keys_in
from matchflow.operators.statistics import with_catalogue_list
from matchflow.plans.fixtures.normalize import FixtureBatch
from matchflow.plans.fixtures.overview import (
    with_participant_totals,
    with_statistic_totals,
)
from matchflow.plans.fixtures.rows import (
    SNAPSHOT_KEYS,
    empty_cells_as_null,
    get_named_slots,
)
from matchflow.plans.registry.enrich import find_by_name, build_name_index
from matchflow.plans.registry.records import read_registry
from matchflow.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    FACT_TABLES,
    FIRST_PLAYER,
    FIXTURES_SCHEMA,
    INT,
    NORMALIZED_SCHEMAS,
    SECOND_PLAYER,
    TEXT,
    TIMESTAMP,
    WAREHOUSE_SCHEMAS,
    schema,
)
from matchflow.session import cached, materialize, scratch_table
from matchflow.sinks.table_store import ReplaceKeys, TableStore
from matchflow.sinks.warehouse import LoadMode, build_load_changes
from matchflow.sources.tables import read_table
from matchflow.streaming.job import Progress, RunningAggregate, StreamingJob
from matchflow.streaming.replay import replay

_MEASURE = schema(player_id=TEXT, element_index=INT, measure_index=INT, value=DOUBLE)
_LISTINGS = schema(FIXTURES_SCHEMA[:-1], measures=ArrayType(_MEASURE))


class _ParsedFixtureBatch(FixtureBatch):
    """Fixture rows whose statistics are already parsed into numeric measures."""

    def measure_values(self) -> DataFrame:
        return self.rows.select(
            "match_id", *SNAPSHOT_KEYS, "src_row", F.inline("measures")
        )


class WarehouseUpdater(StreamingJob):
    """Incrementally updates the five warehouse tables, taking each match's facts from its latest snapshot.

    Each match stores its snapshot keys so that stale, late-arriving snapshots can be detected. A sixth
    table, ``listings``, logs the loaded rows so that a snapshot spanning several batches can be
    reassembled. It is partitioned by request date, and a batch reads only the partitions of snapshots
    it continues. Statistics are parsed in the scan stage, so their raw text is never shuffled or stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        matches_schema = schema(
            NORMALIZED_SCHEMAS["matches"], request_date=DATE, fetched_at=TIMESTAMP
        )
        table_schemas = NORMALIZED_SCHEMAS | {
            "matches": matches_schema,
            "listings": _LISTINGS,
        }
        layout = {
            "partition_by": {"listings": ["request_date"]},
            "ranged_by": dict.fromkeys(FACT_TABLES, "match_id"),
        }
        super().__init__(TableStore(spark, root, table_schemas, **layout))

    def publish(self, batch: DataFrame, progress: Progress) -> None:
        incoming = batch.filter("event_key != ''")
        with scratch_table(
            self._snapshots_to_load(incoming), "newest-listings"
        ) as latest_snapshots:
            staged_listings = self.store.stage(
                "listings", self._listings(incoming, latest_snapshots)
            )
        facts = _ParsedFixtureBatch(
            self.store.read("listings", staged_listings), SNAPSHOT_KEYS
        ).facts()
        changes = build_load_changes(
            self.store,
            FixtureBatch(batch, SNAPSHOT_KEYS).dimensions() | facts,
            LoadMode.REPLACE_MATCHES,
        )
        self.store.commit(changes | {"listings": staged_listings}, progress)

    def result(self) -> DataFrame:
        """Return each match with its source snapshot and its participant and statistic totals."""
        matches = with_participant_totals(
            self.store.read("matches"), self.store.read("match_players")
        )
        return with_statistic_totals(
            matches, self.store.read("match_player_stats")
        ).select(
            "match_id",
            *SNAPSHOT_KEYS,
            "tournament_id",
            "score",
            "participants",
            "winners",
            "stat_rows",
            "aces",
        )

    def _snapshots_to_load(self, incoming: DataFrame) -> DataFrame:
        """Return each match's latest snapshot in the batch, unless it is older than the stored one.

        ``continues`` is true when the incoming and stored snapshots are the same.
        """
        snapshot = F.struct(*SNAPSHOT_KEYS)
        stored = self.store.read("matches").select(
            F.col("match_id").alias("event_key"), snapshot.alias("stored")
        )
        return (
            incoming.groupBy("event_key")
            .agg(F.max(snapshot).alias("arrived"))
            .join(stored, "event_key", "left")
            .filter("stored IS NULL OR arrived >= stored")
            .selectExpr("event_key", "arrived.*", "arrived <=> stored AS continues")
        )

    def _listings(self, incoming: DataFrame, latest_snapshots: DataFrame) -> DataFrame:
        """Return the deduplicated incoming and stored rows for each match's latest snapshot."""
        dates = [
            row.request_date
            for row in latest_snapshots.filter("continues")
            .select("request_date")
            .distinct()
            .collect()
        ]
        listings = with_catalogue_list(incoming)
        if dates:
            listings = listings.unionByName(
                self.store.read("listings").filter(F.col("request_date").isin(dates))
            )
        join_keys = ["event_key", *SNAPSHOT_KEYS]
        current = listings.join(
            latest_snapshots, join_keys, "left_semi"
        ).dropDuplicates([*join_keys, "src_row"])
        return current.hint("rebalance", "request_date")


class MatchState(RunningAggregate):
    """Tracks each match's latest status, when its result first appeared, and whether the winner was corrected."""

    keys = ("match_id",)
    columns = schema(
        match_id=TEXT,
        sightings=BIGINT,
        first_seen_at=TIMESTAMP,
        last_seen_at=TIMESTAMP,
        status=TEXT,
        score=TEXT,
        decided_at=TIMESTAMP,
        winner_changed=BOOLEAN,
    )

    def transform(self, fixtures: DataFrame) -> DataFrame:
        recency = F.struct("fetched_at", reverse("src_row"))
        first_won, second_won = (
            F.col("event_winner").eqNullSafe(slot)
            for slot in (FIRST_PLAYER, SECOND_PLAYER)
        )
        cleaned = empty_cells_as_null(fixtures.filter("event_key != ''"))
        return cleaned.groupBy(F.col("event_key").alias("match_id")).agg(
            F.count("*").alias("sightings"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            F.max_by("event_status", recency).alias("status"),
            F.max_by("event_final_result", recency).alias("score"),
            F.min(F.when(first_won | second_won, F.col("fetched_at"))).alias(
                "decided_at"
            ),
            (F.bool_or(first_won) & F.bool_or(second_won)).alias("winner_changed"),
        )


class NewPlayers(StreamingJob):
    """Upserts one row per unknown player, linked to the registry.

    The name comes from the player's first occurrence, so a row is replaced only if an earlier one arrives late.
    """

    _COLUMNS = schema(
        WAREHOUSE_SCHEMAS["players"],
        candidate_count=BIGINT,
        first_seen_at=TIMESTAMP,
        slot=INT,
        src_row=BIGINT,
    )
    _SIGHTING = ("first_seen_at", "slot", "src_row")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        known_players: DataFrame,
        registry_index: DataFrame,
    ):
        super().__init__(TableStore(spark, root, {"new_players": self._COLUMNS}))
        self._known_players = known_players
        self._registry_index = registry_index

    def transform(self, fixtures: DataFrame) -> DataFrame:
        return get_named_slots(fixtures, "fetched_at", "src_row").selectExpr(
            "player_id",
            "player_name AS full_name",
            "fetched_at AS first_seen_at",
            "slot",
            "src_row",
        )

    def publish(self, batch: DataFrame, progress: Progress) -> None:
        keys = ["player_id"]
        sort_key = F.struct(*self._SIGHTING)
        unknown = without_keys_in(
            first_per_key(batch, keys, self._SIGHTING), self._known_players, keys
        )
        stored = self.store.read("new_players").select(*keys, sort_key.alias("written"))
        upserts = lookup(unknown, stored, keys).filter(
            F.col("written").isNull() | (sort_key < F.col("written"))
        )
        linked = find_by_name(upserts.drop("written"), self._registry_index)
        with cached(linked):
            self.store.commit(
                {"new_players": ReplaceKeys(linked, linked.select(*keys))}, progress
            )

    def result(self) -> DataFrame:
        return self.store.read("new_players").select(
            "player_id",
            "full_name",
            "first_seen_at",
            "candidate_count",
            "registry_id",
            "nationality",
            "hand",
            "height",
        )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all snapshots to build the five warehouse tables, and summarise each match.

    Snapshots can arrive days late. A match's facts are independent of arrival order.
    """
    return replay(spark, data_dir, WarehouseUpdater, "fixtures").result()


def stream_match_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all snapshots and return the final state of every match.

    ``winner_changed`` flags results that the feed has corrected, which may affect downstream settlements.
    """
    return replay(
        spark, data_dir, MatchState, "fixtures", unused=["statistics"]
    ).result()


def stream_enrich_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all snapshots and return the players missing from the warehouse, with their registry links.

    New players are enriched when they first appear rather than after the next daily load.
    """
    job_factory = partial(
        NewPlayers,
        known_players=read_table(spark, data_dir, "stored_players"),
        registry_index=materialize(
            build_name_index(read_registry(spark, data_dir)), "registry-index"
        ),
    )
    return replay(
        spark, data_dir, job_factory, "fixtures", unused=["statistics"]
    ).result()
