"""DuckDB reference queries for the warehouse jobs, run against views named after the input tables."""

from __future__ import annotations

from matchflow.functions import sql as fn
from matchflow.plans.feeds.sql import API_SOURCE_REPLAY, FIXTURE_RECORDS, PLAYERS_FEED
from matchflow.plans.fixtures.sql import (
    LATEST_BATCH,
    LATEST_ROWS,
    build_catalogue_values_query,
    build_overview_query,
    slots,
    build_batch_ctes,
)
from matchflow.schemas import FACT_TABLES, MEASURES, TEXT, WAREHOUSE_SCHEMAS
from matchflow.sources.tables import STORED_NAMES

# CTEs for the batch conformed to the warehouse's null handling and types, and for the post-load dimensions.
_CONFORMED_CTES = f"""
incoming_matches AS (SELECT coalesce(COLUMNS(* EXCLUDE (start_time)), ''), start_time FROM batch_matches),
incoming_match_players AS (SELECT * FROM batch_match_players),
incoming_match_stats AS (
    SELECT match_id, player_id, {", ".join(f"try_cast(trunc({name}) AS SMALLINT) AS {name}" for name in MEASURES)}
    FROM batch_match_stats
),
new_players AS (SELECT * FROM batch_players ANTI JOIN stored_players USING (player_id)),
new_tournaments AS (
    SELECT * FROM (SELECT coalesce(COLUMNS(* EXCLUDE (first_seen_date)), ''), first_seen_date FROM batch_tournaments)
    ANTI JOIN stored_tournaments USING (tournament_id)
),
loaded_players AS (SELECT * FROM stored_players UNION ALL BY NAME SELECT * FROM new_players),
loaded_tournaments AS (SELECT * FROM stored_tournaments UNION ALL SELECT * FROM new_tournaments)"""


def _build_load_ctes(keep_stored: str, keep_incoming: str = "true") -> str:
    fact_ctes = ", ".join(
        f"""loaded_{name} AS (
            SELECT *, false AS from_batch FROM stored_{name} WHERE {keep_stored}
            UNION ALL SELECT *, true FROM incoming_{name} WHERE {keep_incoming})"""
        for name in ("matches", "match_players", "match_stats")
    )
    return f"{_CONFORMED_CTES}, {fact_ctes}"


_REPLACE_CTES = _build_load_ctes(keep_stored="false")
_APPEND_CTES = _build_load_ctes(
    keep_stored="true",
    keep_incoming="match_id NOT IN (SELECT match_id FROM stored_matches)",
)
_MERGE_CTES = _build_load_ctes(
    keep_stored="match_id NOT IN (SELECT match_id FROM incoming_matches)"
)
_LOADED_OVERVIEW = (
    f"SELECT * REPLACE (aces::BIGINT AS aces) FROM ({build_overview_query('loaded')})"
)


def _build_fetched_rows_query(date_filter: str) -> str:
    return f"""
    WITH fetched AS ({FIXTURE_RECORDS})
    SELECT * EXCLUDE (record), record ->> 'statistics' AS statistics, request_date AS snapshot,
        row_number() OVER (ORDER BY response_id, src_row) AS place
    FROM fetched WHERE {date_filter}
    QUALIFY rank() OVER (
        PARTITION BY request_date, requested_tournament ORDER BY fetched_at DESC, response_id DESC) = 1"""


_LAST_DAY = _build_fetched_rows_query(
    "request_date = (SELECT max(request_date) FROM fetched)"
)
DAILY_LOAD = f"{build_batch_ctes(_LAST_DAY)}, {_REPLACE_CTES} {_LOADED_OVERVIEW}"

_LAST_100_DAYS = _build_fetched_rows_query(
    "request_date > (SELECT max(request_date) FROM api_responses) - 100"
)
BACKFILL_RANGE = (
    f"{build_batch_ctes(_LAST_100_DAYS, 'DESC')}, {_MERGE_CTES} {_LOADED_OVERVIEW}"
)

_RECENT_ROWS = f"SELECT * FROM ({LATEST_ROWS}) WHERE request_date > (SELECT max(request_date) FROM fixtures) - 100"
BACKFILL_RESUME = f"""{build_batch_ctes(_RECENT_ROWS, "DESC")},
days AS (SELECT back, (SELECT max(request_date) FROM fixtures) - back::INT AS day FROM range(100) t(back))
SELECT day AS request_date, CASE WHEN back < 50 THEN 1 ELSE 2 END AS run,
    (SELECT count(*) FROM source WHERE snapshot = day) AS source_rows,
    (SELECT count(event_key) FROM match_rows WHERE snapshot = day) AS matches,
    (SELECT count(event_key) FROM ({slots("newest")}) WHERE snapshot = day) AS participants
FROM days"""

INSERT_NEW_TOURNAMENTS = f"""{LATEST_BATCH}, {_CONFORMED_CTES}
SELECT *, false AS is_new FROM stored_tournaments UNION ALL SELECT *, true FROM new_tournaments"""

APPEND_NEW_MATCHES = f"""{LATEST_BATCH}, {_APPEND_CTES}
SELECT match_id, score, start_time, from_batch AS is_new,
    (SELECT count(*) FROM loaded_match_players p WHERE p.match_id = m.match_id) AS participants,
    (SELECT count(*) FROM loaded_match_players p WHERE p.match_id = m.match_id AND is_winner) AS winners,
    (SELECT count(*) FROM loaded_match_stats s WHERE s.match_id = m.match_id) AS stat_rows
FROM loaded_matches m"""

UPSERT_MATCH_FACTS = f"""{LATEST_BATCH}, {_MERGE_CTES}
SELECT * EXCLUDE (from_batch), CASE
        WHEN NOT from_batch THEN 'kept' WHEN match_id IN (SELECT match_id FROM stored_matches) THEN 'replaced'
        ELSE 'inserted' END AS action,
    (SELECT count(*) FROM loaded_match_players p WHERE p.match_id = m.match_id) AS participants,
    (SELECT min(player_id) FROM loaded_match_players p WHERE p.match_id = m.match_id AND is_winner) AS winner_id
FROM loaded_matches m"""

UPSERT_MATCH_STATS = f"{LATEST_BATCH}, {_MERGE_CTES} SELECT * FROM loaded_match_stats"


def _build_load_counts_query(name: str) -> str:
    suffix = STORED_NAMES[name].removeprefix("stored_")
    return f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM stored_{suffix}) AS rows_before,
        (SELECT count(*) FROM batch_{suffix}) AS batch_rows,
        (SELECT count(*) FROM stored_{suffix} WHERE {name in FACT_TABLES}) AS rows_deleted,
        (SELECT count(*) FROM {"incoming" if name in FACT_TABLES else "new"}_{suffix}) AS rows_inserted,
        (SELECT count(*) FROM loaded_{suffix}) AS rows_after"""


DATABASE_LOAD = f"{LATEST_BATCH}, {_REPLACE_CTES} {' UNION ALL '.join(map(_build_load_counts_query, WAREHOUSE_SCHEMAS))}"


def _build_column_profile_query(table: str, column: str, is_text: bool) -> str:
    value_expr = f"nullif({column}, '')" if is_text else column
    length_expr = f"coalesce(sum(length({column})), 0)" if is_text else "NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count({value_expr}) AS filled,
        count(DISTINCT {value_expr}) AS distinct_values, {length_expr}::BIGINT AS text_length
    FROM {table}"""


EXPORT_TABLES_CSV = " UNION ALL ".join(
    _build_column_profile_query(
        STORED_NAMES[name], column.name, column.dataType == TEXT
    )
    for name, columns in WAREHOUSE_SCHEMAS.items()
    for column in columns
)

LOAD_AUDIT_COUNTS = f"""{LATEST_BATCH},
named AS (
    SELECT snapshot, snapshot = min(snapshot) OVER (PARTITION BY player_id)
        AND player_id NOT IN (SELECT player_id FROM stored_players) AS is_new
    FROM first_appearances WHERE player_name IS NOT NULL
), listed AS (
    SELECT snapshot, snapshot = min(snapshot) OVER (PARTITION BY id)
        AND id NOT IN (SELECT tournament_id FROM stored_tournaments) AS is_new
    FROM (SELECT DISTINCT snapshot, coalesce(tournament_key, '') AS id FROM source)
), measured AS (SELECT DISTINCT snapshot, event_key, player_id FROM ({build_catalogue_values_query("source")}))
SELECT day AS request_date,
    (SELECT count(*) FROM source WHERE snapshot = day) AS fetched_rows,
    (SELECT count(DISTINCT coalesce(event_key, '')) FROM source WHERE snapshot = day) AS matches,
    (SELECT count(*) FROM listed WHERE snapshot = day) AS tournaments,
    (SELECT count(event_key) FROM ({slots("source")}) WHERE snapshot = day) AS participants,
    (SELECT count(*) FROM named WHERE snapshot = day) AS players,
    (SELECT count(*) FROM named WHERE snapshot = day AND is_new) AS new_players,
    (SELECT count(*) FROM listed WHERE snapshot = day AND is_new) AS new_tournaments,
    (SELECT count(*) FROM measured WHERE snapshot = day) AS stat_rows
FROM (SELECT DISTINCT request_date AS day FROM fixtures)"""

_MERGED_VALUES = ", ".join(
    f"coalesce(plain.{name}, twin.{name}) AS {name}"
    for name in WAREHOUSE_SCHEMAS["players"].names[1:]
)
REPAIR_STORED_KEYS = f"""
WITH keyed AS (SELECT *, {fn.repaired_key("player_id")} AS id FROM stored_players),
played AS (
    SELECT match_id, {fn.repaired_key("player_id")} AS participant, bool_or(is_winner) AS won
    FROM stored_match_players GROUP BY ALL
)
SELECT id AS player_id, {_MERGED_VALUES}, plain.player_id IS NOT NULL AND twin.player_id IS NOT NULL AS merged,
    (SELECT count(*) FROM played WHERE participant = id) AS matches,
    (SELECT count(*) FROM played WHERE participant = id AND won) AS wins
FROM (SELECT * FROM keyed WHERE id = player_id) plain
FULL JOIN (SELECT * FROM keyed WHERE id != player_id) twin USING (id)"""

WAREHOUSE_RECONCILIATION = f"""{LATEST_BATCH},
compared AS (
    SELECT request_date, tournament_key, m.match_id IS NOT NULL AS is_stored,
        nullif(event_final_result, 'nan') IS DISTINCT FROM nullif(nullif(score, 'nan'), '') AS other_score,
        list_distinct([CASE event_winner
            WHEN 'First Player' THEN first_player_key WHEN 'Second Player' THEN second_player_key END])
            != coalesce(
                (SELECT list(DISTINCT player_id) FROM stored_match_players WHERE match_id = event_key AND is_winner), []
            ) AS other_winner
    FROM match_rows LEFT JOIN stored_matches m ON m.match_id = event_key WHERE event_key IS NOT NULL
)
SELECT request_date, tournament_key AS tournament_id, count(*) AS source_matches,
    count(*) FILTER (NOT is_stored) AS missing,
    count(*) FILTER (is_stored AND other_score) AS score_differs,
    count(*) FILTER (is_stored AND other_winner) AS winner_differs,
    count(*) FILTER (is_stored AND NOT other_score AND NOT other_winner) AS in_sync
FROM compared GROUP BY ALL"""

WAREHOUSE_INTEGRITY = """
SELECT 'unknown_tournament' AS problem, match_id, NULL AS player_id
FROM stored_matches ANTI JOIN stored_tournaments USING (tournament_id)
UNION SELECT 'not_two_players', match_id, NULL FROM stored_matches LEFT JOIN stored_match_players USING (match_id)
GROUP BY match_id HAVING count(DISTINCT player_id) != 2
UNION SELECT 'several_winners', match_id, NULL FROM stored_matches JOIN stored_match_players USING (match_id)
WHERE is_winner GROUP BY match_id HAVING count(DISTINCT player_id) > 1
UNION SELECT 'unknown_match', match_id, player_id FROM stored_match_players ANTI JOIN stored_matches USING (match_id)
UNION SELECT 'unknown_player', match_id, player_id FROM stored_match_players ANTI JOIN stored_players USING (player_id)
UNION SELECT 'repeated_participant', match_id, player_id FROM stored_match_players GROUP BY ALL HAVING count(*) > 1
UNION SELECT 'conflicting_flags', match_id, player_id FROM stored_match_players
GROUP BY ALL HAVING count(DISTINCT is_winner) = 2
UNION SELECT 'stats_without_participant', match_id, player_id
FROM stored_match_stats ANTI JOIN stored_match_players USING (match_id, player_id)"""

_OPEN_MATCHES = """
SELECT *, start_time::DATE AS day FROM stored_matches
WHERE match_id NOT IN (SELECT match_id FROM stored_match_players WHERE is_winner)"""

UNDECIDED_MATCH_REQUESTS = f"""
WITH open AS ({_OPEN_MATCHES}),
whole_days AS (
    SELECT request_date AS day FROM api_responses WHERE endpoint = 'get_fixtures' AND coalesce(tournament_key, '') = ''
    UNION SELECT day FROM open WHERE tournament_id = '' AND day IS NOT NULL
)
SELECT 'get_fixtures' AS endpoint, day AS request_date, tournament_key, NULL::TEXT AS player_key,
    count(*) AS undecided_matches
FROM (
    SELECT day, CASE WHEN day IS NOT NULL AND day NOT IN (FROM whole_days) THEN tournament_id END AS tournament_key
    FROM open
)
GROUP BY day, tournament_key"""

_REPLAYED_ROWS = f"""
SELECT * EXCLUDE (record), record ->> 'statistics' AS statistics, request_date AS snapshot,
    row_number() OVER (ORDER BY response_id, src_row) AS place
FROM ({FIXTURE_RECORDS}) WHERE response_id IN (SELECT response_id FROM ({API_SOURCE_REPLAY}))"""

FETCH_AND_LOAD = f"""{build_batch_ctes(_REPLAYED_ROWS, "DESC")}, {_REPLACE_CTES}
SELECT *, participants AS exported_participants FROM ({_LOADED_OVERVIEW})"""

_LATEST_OPEN_MATCH_ROWS = f"""
SELECT * FROM ({_REPLAYED_ROWS})
WHERE event_key IN (SELECT match_id FROM ({_OPEN_MATCHES})) AND EXISTS (
    FROM ({_OPEN_MATCHES})
    WHERE day = request_date AND (coalesce(requested_tournament, '') IN ('', tournament_id) OR tournament_id = '')
)
QUALIFY rank() OVER (PARTITION BY event_key ORDER BY fetched_at DESC, response_id DESC) = 1"""
_LATE_RESULTS = f"""
FROM ({_LATEST_OPEN_MATCH_ROWS})
QUALIFY bool_or(event_winner IN ('First Player', 'Second Player')) OVER (PARTITION BY event_key)"""

REFRESH_OPEN_MATCHES = f"""{build_batch_ctes(_LATE_RESULTS)}, {_MERGE_CTES}
SELECT match_id, CASE
        WHEN from_batch THEN 'refreshed' WHEN match_id IN (SELECT event_key FROM ({_LATEST_OPEN_MATCH_ROWS})) THEN 'pending'
        WHEN start_time IS NULL THEN 'undated' ELSE 'unanswered' END AS outcome,
    score, start_time,
    (SELECT count(*) FROM loaded_match_players p WHERE p.match_id = m.match_id) AS participants,
    (SELECT count(*) FROM loaded_match_players p WHERE p.match_id = m.match_id AND is_winner) AS winners,
    (SELECT count(*) FROM loaded_match_stats s WHERE s.match_id = m.match_id) AS stat_rows,
    (SELECT sum(ace)::BIGINT FROM loaded_match_stats s WHERE s.match_id = m.match_id) AS aces
FROM loaded_matches m WHERE match_id IN (SELECT match_id FROM ({_OPEN_MATCHES}))"""

ENRICH_FROM_PROFILES = f"""
WITH filled AS (
    SELECT p.* REPLACE (coalesce(p.nationality, f.player_country) AS nationality, coalesce(p.hand, f.hand) AS hand,
        coalesce(p.birth_date, f.birth_date) AS birth_date)
    FROM stored_players p LEFT JOIN ({PLAYERS_FEED}) f ON f.player_key = p.player_id
)
SELECT *, player_id IN (SELECT player_id FROM (FROM filled EXCEPT FROM stored_players)) AS completed FROM filled"""
