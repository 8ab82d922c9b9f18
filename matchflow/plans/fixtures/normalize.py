"""Normalization of fixtures snapshots into players, tournaments, matches, participants and statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.dates import iso_date, local_timestamp
from matchflow.operators.dedup import first_per_key, last_per_key, reverse
from matchflow.operators.partitioning import spread
from matchflow.operators.statistics import (
    catalogue_values,
    merge_first_reported,
    pivot_measures,
)
from matchflow.plans.fixtures.overview import build_match_overview
from matchflow.plans.fixtures.rows import (
    empty_cells_as_null,
    get_filled_slots,
    filter_latest_snapshots,
)
from matchflow.schemas import NORMALIZED_SCHEMAS
from matchflow.session import new_run_path
from matchflow.sinks.table_store import Replace, TableStore
from matchflow.sources.tables import read_table


class FixtureBatch:
    """Builds the normalized tables from the fixture rows of any number of snapshots.

    ``snapshot`` names the columns that identify a snapshot and sort it chronologically, and
    ``position`` the integer columns that order the rows within one. All facts of a match come from
    the latest snapshot that contains it. Players and tournaments come from the earliest, as they would
    after daily loads into insert-only tables, or from the latest if ``newest_first`` is set.
    Empty strings are treated as null, and keys are compared as exact strings.
    """

    def __init__(
        self,
        fixtures: DataFrame,
        snapshot: Sequence[str] = ("request_date",),
        position: Sequence[str] = ("src_row",),
        newest_first: bool = False,
    ):
        self.rows = empty_cells_as_null(fixtures).withColumnsRenamed(
            {"event_key": "match_id", "tournament_key": "tournament_id"}
        )
        self._snapshot = list(snapshot)
        self._position = list(position)
        self._row_id = [*snapshot, *position]
        self._newest_first = newest_first

    @classmethod
    def latest(cls, fixtures: DataFrame) -> FixtureBatch:
        """Create a batch from the latest fetch of each request date."""
        return cls(filter_latest_snapshots(fixtures))

    def tables(self) -> dict[str, DataFrame]:
        """Return all five normalized tables. Each reads only the columns that it needs."""
        return self.dimensions() | self.facts()

    def dimensions(self) -> dict[str, DataFrame]:
        return {"players": self.players(), "tournaments": self.tournaments()}

    def facts(self) -> dict[str, DataFrame]:
        return {
            "matches": self.matches(),
            "match_players": self.match_players(),
            "match_player_stats": self.match_player_stats(),
        }

    def players_by_snapshot(self) -> DataFrame:
        """Deduplicate players within each snapshot, keeping the first occurrence.

        Occurrences are ordered by slot, then row position. If the first one has no name, the player
        is dropped from that snapshot.
        """
        slots = get_filled_slots(self.rows, *self._row_id).drop(
            "opponent_id", "is_winner"
        )
        first_occurrences = first_per_key(
            slots, [*self._snapshot, "player_id"], ["slot", *self._position]
        )
        named_players = first_occurrences.filter("player_name IS NOT NULL")
        return named_players.select(
            *self._snapshot, "player_id", F.col("player_name").alias("full_name")
        )

    def players(self) -> DataFrame:
        deduplicate = last_per_key if self._newest_first else first_per_key
        return deduplicate(
            self.players_by_snapshot(), ["player_id"], self._snapshot
        ).drop(*self._snapshot)

    def tournaments(self) -> DataFrame:
        """Deduplicate tournaments, keeping the first row of each. Null keys form a single group."""
        columns = ["tournament_name", "event_type_type", "event_date"]
        return self._first_rows("tournament_id", columns, self._newest_first).select(
            "tournament_id",
            F.col("tournament_name").alias("name"),
            F.col("event_type_type").alias("tournament_type"),
            iso_date(F.col("event_date")).alias("first_seen_date"),
        )

    def match_rows(self, *columns: str) -> DataFrame:
        """Select ``columns`` from each match's first row in its latest snapshot."""
        return self._first_rows("match_id", columns, newest_first=True)

    def matches(self) -> DataFrame:
        """Return one row per match, with the snapshot columns appended. Null keys form a single group."""
        deduplicated = self.match_rows(
            "tournament_id",
            "tournament_season",
            "tournament_round",
            "event_final_result",
            "event_date",
            "event_time",
        )
        return deduplicated.select(
            "match_id",
            "tournament_id",
            F.col("tournament_season").alias("season"),
            F.col("tournament_round").alias("round"),
            F.col("event_final_result").alias("score"),
            local_timestamp(F.col("event_date"), F.col("event_time")).alias(
                "start_time"
            ),
            *self._snapshot,
        )

    def match_slots(self, *extra_columns: str) -> DataFrame:
        """Return the slots with a non-null player key from each match's latest snapshot."""
        latest_rows = self._from_newest_snapshot(
            self.rows.filter("match_id IS NOT NULL")
        )
        return get_filled_slots(latest_rows, "match_id", *extra_columns)

    def match_players(self) -> DataFrame:
        """Return participants with a winner flag. Duplicate fixtures produce duplicate rows."""
        return self.match_slots().select("match_id", "player_id", "is_winner")

    def measure_values(self) -> DataFrame:
        """Explode fixtures with a non-null match key into one row per match-level catalogue value."""
        raw_stats = self.rows.select("match_id", *self._row_id, "statistics").filter(
            "match_id IS NOT NULL"
        )
        return catalogue_values(
            spread(raw_stats, *self._row_id), ["match_id", *self._row_id]
        )

    def match_player_stats(self) -> DataFrame:
        """Pivot the catalogue measures into one row per match and player.

        A measure's first value is kept even if it is unparseable. Statistics are parsed and pivoted to
        numeric columns per player up front, so the raw strings are never carried through a join.
        """
        fixture_stats = pivot_measures(
            self.measure_values(), ["match_id", *self._row_id, "player_id"]
        )
        # Grouping by all the join keys reuses the join's shuffle.
        keys = ["match_id", *self._snapshot, "player_id"]
        return merge_first_reported(
            self._from_newest_snapshot(fixture_stats), keys, self._position
        ).drop(*self._snapshot)

    def _first_rows(
        self, key: str, columns: Sequence[str], newest_first: bool
    ) -> DataFrame:
        df = self.rows.select(key, *self._row_id, *columns)
        if newest_first:
            return last_per_key(
                df, [key], [*self._snapshot, *map(reverse, self._position)]
            )
        return first_per_key(df, [key], self._row_id)

    def _from_newest_snapshot(self, df: DataFrame) -> DataFrame:
        return df.join(
            self._newest_snapshots, ["match_id", *self._snapshot], "left_semi"
        )

    @cached_property
    def _newest_snapshots(self) -> DataFrame:
        by_match = self.rows.groupBy("match_id")
        if len(self._snapshot) == 1:
            return by_match.agg(F.max(*self._snapshot).alias(*self._snapshot))
        return by_match.agg(F.max(F.struct(*self._snapshot)).alias("newest")).select(
            "match_id", "newest.*"
        )


def write_normalized(batch: FixtureBatch, store: TableStore) -> None:
    """Overwrite the store's five tables with those of the batch, including empty ones."""
    store.commit({name: Replace(df) for name, df in batch.tables().items()})


def read_latest_batch(spark: SparkSession, data_dir: str) -> FixtureBatch:
    return FixtureBatch.latest(read_table(spark, data_dir, "fixtures"))


def normalize_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five normalized tables from the latest snapshots and return their match overview.

    A fixture is a denormalized record of a match, its tournament, two players and their statistics, and every fetch
    duplicates it. The normalized tables store each entity once, ready for SQL queries.
    """
    store = TableStore(spark, new_run_path(spark, "normalized"), NORMALIZED_SCHEMAS)
    write_normalized(read_latest_batch(spark, data_dir), store)
    return build_match_overview(store.read_all())


def player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct named players from both slots, using the name from the earliest request date.

    Name spellings change in the feed. Keeping the first one matches the result of daily insert-only loads.
    """
    return read_latest_batch(spark, data_dir).players()


def tournament_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen record for each tournament.

    All values come from that one row, so ``first_seen_date`` is not necessarily the tournament's start date.
    """
    return read_latest_batch(spark, data_dir).tournaments()


def match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each match.

    A postponed match is listed under several dates, and only the latest one has its result.
    """
    return read_latest_batch(spark, data_dir).matches().drop("request_date")


def match_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per slot that has a player key, with a non-null winner flag.

    This is the bridge table between matches and players. If a match has no result, both flags are false.
    """
    return read_latest_batch(spark, data_dir).match_players()


def match_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 catalogue measures per match and player.

    Only match-level values are included. Percentages keep their 0-100 scale, and a fraction such as ``3/5`` is null.
    """
    return read_latest_batch(spark, data_dir).match_player_stats()
