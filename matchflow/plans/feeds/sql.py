"""DuckDB SQL equivalents of the feed jobs, run against views named after the input tables."""

from __future__ import annotations

from matchflow.functions import sql as fn
from matchflow.operators.flatten import LEADING_COLUMNS
from matchflow.schemas import FIXTURE_FIELDS

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

VALIDATED_RESPONSES = f"""
SELECT *, CASE
    WHEN http_status IS NULL THEN 'no_response'
    WHEN http_status >= 400 THEN 'http_error'
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN (json_type(document, '$.success') IN {_NUMBER_TYPES}
        AND try_cast(document ->> 'success' AS DOUBLE) = 1) IS NOT true THEN 'not_success'
    END AS reason
FROM (SELECT *, try_cast(body AS JSON) AS document FROM api_responses)"""

RECORDS = f"""
SELECT r.* EXCLUDE (result), json_type(result) = 'ARRAY' AS listed, item.key AS record_key, item.value AS record
FROM (SELECT * EXCLUDE (body, document), document -> 'result' AS result FROM ({VALIDATED_RESPONSES}) WHERE reason IS NULL) r,
    LATERAL json_each(result) item
WHERE item.type = 'OBJECT'"""

RESPONSES_WITH_COUNTS = f"""
SELECT j.*, coalesce(records, 0) AS records FROM ({VALIDATED_RESPONSES}) j
LEFT JOIN (SELECT response_id, count(*) AS records FROM ({RECORDS}) GROUP BY ALL) USING (response_id)"""

_FLATTENED_FIELDS = f"""
WITH RECURSIVE walk AS (
    SELECT response_id, endpoint, request_date, record_key, []::TEXT[] AS parts, record AS value FROM ({RECORDS})
    UNION ALL
    SELECT response_id, endpoint, request_date, record_key, list_append(parts, member.key), member.value
    FROM walk, LATERAL json_each(walk.value) member WHERE json_type(walk.value) = 'OBJECT' AND len(parts) < 3
)
SELECT *, array_to_string(parts, '.') AS column_name, CASE coalesce(json_type(value), 'NULL')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
FROM walk WHERE kind != 'object' OR len(parts) = 3"""

INGEST_FEEDS = f"""
SELECT response_id, regexp_replace(endpoint, '^get_', '') AS feed, request_date,
    CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN records = 0 THEN 'empty' ELSE 'landed' END AS outcome,
    records, CASE WHEN records > 0 THEN {fn.snapshot_name("feed", "fetched_at")} END AS snapshot_name
FROM ({RESPONSES_WITH_COUNTS})"""

FEED_REJECTS = rf"""
SELECT response_id, endpoint, request_date, reason, left(body, 500) AS body_excerpt,
    regexp_replace(error_text, 'APIkey=[^&\s]*', 'APIkey=***', 'g') AS error_text
FROM ({VALIDATED_RESPONSES}) WHERE reason IS NOT NULL"""

API_SOURCE_REPLAY = """
SELECT response_id, request_date,
    concat_ws('&', 'method=' || nullif(endpoint, ''), CASE
        WHEN endpoint = 'get_players' THEN 'player_key=' || nullif(player_key, '')
        ELSE concat_ws('&', 'date_start=' || request_date, 'date_stop=' || request_date,
            'tournament_key=' || nullif(tournament_key, ''))
        END) AS query_text,
    http_status, length(body) AS body_length, http_status IS NULL OR http_status >= 400 AS failed
FROM api_responses
QUALIFY row_number() OVER (
    PARTITION BY endpoint, request_date, tournament_key, player_key ORDER BY fetched_at DESC, response_id DESC) = 1"""

FIXTURE_RECORDS = f"""
SELECT response_id, try_cast(record_key AS BIGINT) AS src_row, request_date,
    {", ".join(f"nullif(record ->> '{name}', '') AS {name}" for name in FIXTURE_FIELDS)},
    record, fetched_at, r.tournament_key AS requested_tournament
FROM ({RECORDS}) r WHERE endpoint = 'get_fixtures' AND listed"""

FIXTURES_FEED = f"""
SELECT * EXCLUDE (record, fetched_at, requested_tournament), CASE WHEN json_type(record, '$.statistics') = 'ARRAY'
    THEN json_array_length(record, '$.statistics')::INT END AS statistics_count
FROM ({FIXTURE_RECORDS})"""

ODDS_FEED = f"""
WITH quotes AS (
    SELECT response_id, record_key AS match_id, try_cast(item.key AS INT) AS quote_index, item.value AS quote
    FROM ({RECORDS}), LATERAL json_each(record, '$.quotes') item
    WHERE endpoint = 'get_odds' AND NOT listed AND json_type(record, '$.quotes') = 'ARRAY' AND item.type = 'OBJECT'
)
SELECT response_id, match_id, quote_index, quote ->> 'player_key' AS player_key, quote ->> 'bookmaker' AS bookmaker,
    {fn.decimal_number("(quote ->> 'price')")} AS price,
    {fn.decimal_number("(quote ->> 'prob')")} AS prob,
    {fn.decimal_number("(quote ->> 'stake')")} AS stake,
    {fn.utc_timestamp("(quote ->> 'updated_at')")} AS updated_at
FROM quotes"""

PLAYERS_FEED = f"""
WITH profiles AS (
    SELECT * REPLACE (record ->> 'player_key' AS player_key) FROM ({RECORDS}) WHERE endpoint = 'get_players' AND listed
)
SELECT player_key, count(*) OVER (PARTITION BY player_key) AS profiles, response_id,
    nullif(record ->> 'player_name', '') AS player_name, nullif(record ->> 'player_country', '') AS player_country,
    nullif(record ->> '$.bio.hand', '') AS hand, {fn.iso_date("(record ->> '$.bio.birth.date')")} AS birth_date,
    coalesce(json_array_length(record, '$.seasons'), 0)::INT AS seasons,
    list_min([r::BIGINT FOR r IN json_extract(record, '$.seasons[*].rank') IF json_type(r) LIKE '%INT']) AS best_rank
FROM profiles WHERE player_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_key ORDER BY fetched_at DESC, response_id DESC, try_cast(record_key AS INT)) = 1"""

FLATTEN_RECORDS = f"""
SELECT response_id, record_key, column_name, kind,
    CASE WHEN kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
    CASE WHEN kind = 'number' THEN try_cast(value AS DOUBLE) END AS number_value,
    (CASE kind WHEN 'list' THEN json_array_length(value)
        WHEN 'object' THEN len(json_keys(value)) END)::INT AS item_count
FROM ({_FLATTENED_FIELDS})"""

SNAPSHOT_HEADERS = f"""
SELECT response_id, (row_number() OVER (
        PARTITION BY response_id ORDER BY list_position({list(LEADING_COLUMNS)}, column_name) NULLS LAST, column_name
    ) - 1)::INT AS column_index, column_name
FROM (SELECT DISTINCT response_id, column_name FROM ({_FLATTENED_FIELDS}))"""

FEED_SCHEMA_DRIFT = f"""
SELECT endpoint, column_name, kind, count(*) AS records, count(DISTINCT response_id) AS responses,
    min(request_date) AS first_date, max(request_date) AS last_date, count(*) / max(total) AS share
FROM ({_FLATTENED_FIELDS}) JOIN (SELECT endpoint, count(*) AS total FROM ({RECORDS}) GROUP BY ALL) USING (endpoint)
GROUP BY ALL"""

_EXPECTED_REQUESTS = """
WITH days AS (SELECT (SELECT max(request_date) FROM api_responses) - back::INT AS request_date FROM range(100) t(back)),
expected AS (SELECT request_date, unnest(['get_fixtures', 'get_odds']) AS endpoint FROM days)"""

REFETCH_REQUESTS = f"""{_EXPECTED_REQUESTS}
SELECT endpoint, request_date, tournament_key, NULL::TEXT AS player_key, count(response_id) AS failed_calls
FROM expected LEFT JOIN ({VALIDATED_RESPONSES}) USING (request_date, endpoint)
GROUP BY endpoint, request_date, tournament_key HAVING count(reason) = count(response_id)"""

BACKFILL_GAPS = f"""{_EXPECTED_REQUESTS},
totals AS (
    SELECT request_date, endpoint, count(response_id) AS calls, coalesce(sum(records), 0)::BIGINT AS records,
        count(DISTINCT [tournament_key]) FILTER (response_id IS NOT NULL) AS asked,
        count(DISTINCT [tournament_key]) FILTER (response_id IS NOT NULL AND reason IS NULL) AS answered
    FROM expected LEFT JOIN ({RESPONSES_WITH_COUNTS}) USING (request_date, endpoint) GROUP BY ALL
)
SELECT request_date, endpoint, calls, records, asked - answered AS open_requests, CASE
    WHEN calls = 0 THEN 'missing' WHEN answered = 0 THEN 'failed' WHEN asked > answered THEN 'partial'
    WHEN records = 0 THEN 'empty' ELSE 'complete' END AS state
FROM totals"""
