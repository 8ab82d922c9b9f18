"""DuckDB reference queries for the fixtures jobs, run against views named after the input tables."""

from __future__ import annotations

from matchflow.functions import sql as fn
from matchflow.schemas import FIXTURE_COLUMNS, FIXTURE_FIELDS, MEASURE_CATALOGUE

ALL_ROWS = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in FIXTURE_COLUMNS)}) FROM fixtures"""

LATEST_ROWS = f"""
SELECT *, request_date AS snapshot, src_row AS place FROM ({ALL_ROWS})
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_date)"""


def slots(relation: str) -> str:
    return f"""
    SELECT *, 1 AS slot, first_player_key AS player_id, event_first_player AS player_name,
        second_player_key AS opponent_id, event_winner IS NOT DISTINCT FROM 'First Player' AS is_winner
    FROM {relation} WHERE first_player_key IS NOT NULL
    UNION ALL
    SELECT *, 2, second_player_key, event_second_player,
        first_player_key, event_winner IS NOT DISTINCT FROM 'Second Player'
    FROM {relation} WHERE second_player_key IS NOT NULL"""


def elements(relation: str) -> str:
    return f"""
    SELECT * EXCLUDE (element), element ->> 'player_key' AS player_id, element ->> 'stat_period' AS stat_period,
        replace(lower(element ->> 'stat_name'), ' ', '_') AS measure, element ->> 'stat_value' AS raw_value,
        {fn.decimal_number("replace(raw_value, '%', '')")} AS value
    FROM (
        SELECT * EXCLUDE (items), generate_subscripts(items, 1) - 1 AS element_index, unnest(items) AS element
        FROM (SELECT * EXCLUDE (statistics), json_extract({fn.json_list("statistics")}, '$[*]') AS items FROM {relation})
    )
    WHERE json_type(element) = 'OBJECT'"""


def build_batch_ctes(source_query: str, dimension_order: str = "ASC") -> str:
    """Build a WITH clause that defines the five ``batch_*`` tables.

    ``source_query`` must return a ``snapshot`` column and a ``place`` column, the row's position in that snapshot.
    """
    measure_aggs = ", ".join(
        f"first(value ORDER BY place, element_index) FILTER (measure = '{name}') AS {column}"
        for name, column in MEASURE_CATALOGUE.items()
    )
    return f"""
    WITH source AS ({source_query}),
    newest AS (SELECT * FROM source QUALIFY snapshot = max(snapshot) OVER (PARTITION BY event_key)),
    first_appearances AS (
        SELECT * FROM ({slots("source")})
        QUALIFY row_number() OVER (PARTITION BY snapshot, player_id ORDER BY slot, place) = 1
    ),
    batch_players AS (
        SELECT player_id, player_name AS full_name FROM first_appearances WHERE player_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY snapshot {dimension_order}) = 1
    ),
    batch_tournaments AS (
        SELECT tournament_key AS tournament_id, tournament_name AS name, event_type_type AS tournament_type,
            {fn.iso_date("event_date")} AS first_seen_date
        FROM source
        QUALIFY row_number() OVER (PARTITION BY tournament_key ORDER BY snapshot {dimension_order}, place) = 1
    ),
    match_rows AS (SELECT * FROM newest QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY place) = 1),
    batch_matches AS (
        SELECT event_key AS match_id, tournament_key AS tournament_id, tournament_season AS season,
            tournament_round AS round, event_final_result AS score,
            {fn.local_timestamp("event_date", "event_time")} AS start_time
        FROM match_rows
    ),
    batch_match_players AS (
        SELECT event_key AS match_id, player_id, is_winner FROM ({slots("newest")}) WHERE event_key IS NOT NULL
    ),
    batch_match_stats AS (
        SELECT event_key AS match_id, player_id, {measure_aggs} FROM ({build_catalogue_values_query("newest")}) GROUP BY ALL
    )"""


def build_catalogue_values_query(relation: str) -> str:
    return f"""
    SELECT * FROM ({elements(relation)})
    WHERE stat_period = 'match' AND measure IN {tuple(MEASURE_CATALOGUE)}
        AND event_key IS NOT NULL AND player_id IS NOT NULL AND raw_value IS NOT NULL"""


def build_overview_query(prefix: str) -> str:
    """Build the match overview query over the five tables whose names start with ``prefix``."""
    participants = f"{prefix}_match_players p LEFT JOIN {prefix}_players n ON n.player_id = p.player_id"
    return f"""
    SELECT match_id, score, start_time,
        (SELECT name FROM {prefix}_tournaments t WHERE t.tournament_id = m.tournament_id) AS tournament_name,
        (SELECT count(*) FROM {participants} WHERE p.match_id = m.match_id) AS participants,
        (SELECT count(n.player_id) FROM {participants} WHERE p.match_id = m.match_id) AS known_players,
        (SELECT min(full_name) FROM {participants} WHERE p.match_id = m.match_id AND is_winner) AS winner_name,
        (SELECT count(*) FROM {prefix}_match_stats s WHERE s.match_id = m.match_id) AS stat_rows,
        (SELECT sum(ace) FROM {prefix}_match_stats s WHERE s.match_id = m.match_id) AS aces
    FROM {prefix}_matches m"""


LATEST_BATCH = build_batch_ctes(LATEST_ROWS)

PLAYER_DIMENSION = f"{LATEST_BATCH} SELECT * FROM batch_players"
TOURNAMENT_DIMENSION = f"{LATEST_BATCH} SELECT * FROM batch_tournaments"
MATCH_FACTS = f"{LATEST_BATCH} SELECT * FROM batch_matches"
MATCH_PARTICIPANTS = f"{LATEST_BATCH} SELECT * FROM batch_match_players"
MATCH_PLAYER_STATS = f"{LATEST_BATCH} SELECT * FROM batch_match_stats"
NORMALIZE_FIXTURES = f"{LATEST_BATCH} {build_overview_query('batch')}"

PLAYER_MATCH_REPORT = f"""{LATEST_BATCH},
first_slots AS (
    SELECT *, event_key AS match_id FROM ({slots("newest")})
    QUALIFY row_number() OVER (PARTITION BY event_key, player_id ORDER BY src_row, slot) = 1
)
SELECT match_id, player_id, player_name, opponent_id, tournament_name, is_winner, ace, df, svpt, first_serve_percentage
FROM batch_match_stats LEFT JOIN first_slots USING (match_id, player_id)"""

DECODE_STATISTICS = f"""
SELECT fetched_at, src_row, element_index::INT AS element_index, event_key, player_id, stat_period, measure,
    raw_value, value
FROM ({elements("fixtures")})"""

MEASURE_COVERAGE = f"""
WITH latest AS (SELECT * FROM fixtures QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_date))
SELECT event_type_type AS tournament_type, measure,
    coalesce(measure IN {tuple(MEASURE_CATALOGUE)}, false) AS in_catalogue,
    count(*) AS elements, count(DISTINCT event_key) AS matches,
    count(*) FILTER (raw_value IS NULL) AS null_values,
    count(*) FILTER (raw_value IS NOT NULL AND value IS NULL) AS unreadable_values
FROM ({elements("latest")}) WHERE stat_period = 'match' GROUP BY ALL"""

LATEST_SNAPSHOTS = f"""
WITH marked AS (SELECT *, max(fetched_at) OVER (PARTITION BY request_date) AS kept_at FROM ({ALL_ROWS}))
SELECT request_date, kept_at AS fetched_at, {fn.snapshot_name("'fixtures'", "kept_at")} AS snapshot_name,
    count(DISTINCT m.fetched_at) AS snapshots,
    count(*) FILTER (m.fetched_at = kept_at) AS kept_rows,
    count(*) FILTER (m.fetched_at < kept_at) AS superseded_rows,
    count(DISTINCT event_key) - count(DISTINCT event_key) FILTER (m.fetched_at = kept_at) AS lost_matches
FROM marked m GROUP BY request_date, kept_at"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in sorted(FIXTURE_FIELDS)
)
SNAPSHOT_CHANGES = f"""
WITH steps AS (
    SELECT *, lag(later) OVER (PARTITION BY day ORDER BY later) AS earlier
    FROM (SELECT DISTINCT request_date AS day, fetched_at AS later FROM fixtures) QUALIFY earlier IS NOT NULL
), kept AS (
    SELECT * FROM ({ALL_ROWS}) WHERE event_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_date, fetched_at, event_key ORDER BY src_row) = 1
), a AS (SELECT * FROM steps JOIN kept ON request_date = day AND fetched_at = earlier),
b AS (SELECT * FROM steps JOIN kept ON request_date = day AND fetched_at = later)
SELECT day AS request_date, later AS fetched_at, event_key AS match_id,
    CASE WHEN a.src_row IS NULL THEN 'added' WHEN b.src_row IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_columns
FROM a FULL JOIN b USING (day, later, event_key)
WHERE changed_columns IS DISTINCT FROM ''"""

_VERSIONED_COLUMNS = (
    "event_date, event_time, event_status, event_final_result, event_winner"
)
MATCH_VERSIONS = f"""
WITH kept AS (
    SELECT *, event_key AS match_id, [{_VERSIONED_COLUMNS}] AS state FROM ({ALL_ROWS}) WHERE event_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetched_at, event_key ORDER BY src_row) = 1
), starts AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY match_id ORDER BY fetched_at) AS is_start FROM kept
), numbered AS (
    SELECT *, (sum(is_start::INT) OVER (PARTITION BY match_id ORDER BY fetched_at))::INT AS version FROM starts
)
SELECT match_id, version, {_VERSIONED_COLUMNS}, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY match_id ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY match_id, version, {_VERSIONED_COLUMNS}"""

QUARANTINE_FIXTURES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fetched_at, request_date, event_key ORDER BY src_row) AS listing
    FROM ({ALL_ROWS})
), reasons AS (
    SELECT fetched_at, src_row, unnest([
        CASE WHEN event_key || tournament_key || first_player_key || second_player_key IS NULL THEN 'missing_key' END,
        CASE WHEN first_player_key IS NOT NULL AND event_first_player IS NULL
            OR second_player_key IS NOT NULL AND event_second_player IS NULL THEN 'missing_name' END,
        CASE WHEN first_player_key = second_player_key THEN 'same_player' END,
        CASE WHEN {fn.iso_date("event_date")} IS NULL THEN 'bad_date' END,
        CASE WHEN regexp_full_match(event_time, '{fn.CLOCK}') IS NOT true THEN 'bad_time' END,
        CASE WHEN event_winner NOT IN ('First Player', 'Second Player') THEN 'unknown_winner' END,
        CASE WHEN trim(statistics, ' ') != '' AND {fn.json_list("statistics")} IS NULL THEN 'bad_statistics' END,
        CASE WHEN event_key IS NOT NULL AND listing > 1 THEN 'repeated_match' END
    ]) AS reason, event_key
    FROM ranked
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

_REPAIRED_KEYS = ", ".join(
    f"{fn.repaired_key(name)} AS {name}"
    for name in FIXTURE_FIELDS
    if name.endswith("_key")
)
_LEGACY_ROWS = f"SELECT * REPLACE ({_REPAIRED_KEYS}) FROM ({fn.csv_records('fixtures_', list(FIXTURE_COLUMNS))})"

FIXTURES_CSV_SCAN = f"SELECT * EXCLUDE (modified_at) FROM ({_LEGACY_ROWS})"

_FILES_AS_SNAPSHOTS = f"""
SELECT *, dense_rank() OVER (ORDER BY modified_at, file_name) AS snapshot, src_row AS place FROM ({_LEGACY_ROWS})"""

LEGACY_CSV_MIGRATION = f"""{build_batch_ctes(_FILES_AS_SNAPSHOTS)}
SELECT o.*, file_name FROM ({build_overview_query("batch")}) o JOIN match_rows ON match_id IS NOT DISTINCT FROM event_key"""
