"""DuckDB batch queries that reproduce the final output of the streaming jobs."""

from __future__ import annotations

from matchflow.functions import sql as fn
from matchflow.plans.analytics.sql import SOFT_TYPE_ODDS, VALID_QUOTES
from matchflow.plans.feeds.sql import RESPONSES_WITH_COUNTS, VALIDATED_RESPONSES
from matchflow.plans.fixtures.sql import ALL_ROWS, slots, build_batch_ctes
from matchflow.plans.registry.sql import NAME_INDEX

STREAM_INGEST_FEEDS = f"""
SELECT endpoint, request_date, count(*) AS responses, count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND c.records = 0) AS without_records, sum(c.records)::BIGINT AS records,
    max(fetched_at) FILTER (c.records > 0) AS last_landed_at
FROM ({RESPONSES_WITH_COUNTS}) c GROUP BY ALL"""

STREAM_FEED_HEALTH = f"""
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, fetched_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ({VALIDATED_RESPONSES})
)
SELECT endpoint, window_start, count(*) AS calls, count(reason) AS failures,
    count(*) FILTER (http_status IS NULL) AS timeouts, count(reason) >= 2 AND count(reason) > count(*) / 2 AS outage
FROM windowed GROUP BY ALL"""

_ALL_SNAPSHOTS = f"""
SELECT *, dense_rank() OVER (ORDER BY request_date, fetched_at) AS snapshot, src_row AS place FROM ({ALL_ROWS})"""

STREAM_WAREHOUSE_LOAD = f"""{build_batch_ctes(_ALL_SNAPSHOTS)}
SELECT event_key AS match_id, request_date, fetched_at, tournament_key AS tournament_id, event_final_result AS score,
    (SELECT count(*) FROM batch_match_players p WHERE p.match_id = event_key) AS participants,
    (SELECT count(*) FROM batch_match_players p WHERE p.match_id = event_key AND is_winner) AS winners,
    (SELECT count(*) FROM batch_match_stats s WHERE s.match_id = event_key) AS stat_rows,
    (SELECT sum(ace) FROM batch_match_stats s WHERE s.match_id = event_key) AS aces
FROM match_rows WHERE event_key IS NOT NULL"""

STREAM_MATCH_STATE = f"""
SELECT event_key AS match_id, count(*) AS sightings, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
    first(event_status ORDER BY fetched_at DESC, src_row) AS status,
    first(event_final_result ORDER BY fetched_at DESC, src_row) AS score,
    min(fetched_at) FILTER (event_winner IN ('First Player', 'Second Player')) AS decided_at,
    count(DISTINCT event_winner) FILTER (event_winner IN ('First Player', 'Second Player')) = 2 AS winner_changed
FROM ({ALL_ROWS}) WHERE event_key IS NOT NULL GROUP BY ALL"""

STREAM_ENRICH_PLAYERS = f"""
WITH source AS ({ALL_ROWS}), newcomers AS (
    SELECT * FROM ({slots("source")}) ANTI JOIN stored_players USING (player_id) WHERE player_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at, slot, src_row) = 1
)
SELECT player_id, player_name AS full_name, fetched_at AS first_seen_at, coalesce(namesakes, 0) AS candidate_count,
    registry_id, nationality, hand, height
FROM newcomers LEFT JOIN ({NAME_INDEX}) ON name_key = {fn.normalize_name("player_name")}"""

STREAM_ODDS_BARS = f"""
SELECT match_id, player_key, date_trunc('hour', updated_at) AS hour_start, count(*) AS quotes,
    first(price ORDER BY updated_at, price) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY updated_at, price) AS close_price
FROM (SELECT DISTINCT match_id, player_key, bookmaker, updated_at, price FROM ({VALID_QUOTES})) GROUP BY ALL"""

STREAM_SETTLE_QUOTES = f"""
WITH source AS ({ALL_ROWS}), results AS (
    SELECT event_key AS match_id, fetched_at AS settled_at, player_id AS winner_id
    FROM ({slots("source")}) WHERE is_winner
    QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY fetched_at, src_row) = 1
)
SELECT match_id, player_key, bookmaker, settled_at, price, player_key = winner_id AS won
FROM ({SOFT_TYPE_ODDS}) JOIN results USING (match_id)
WHERE player_key != '' AND bookmaker != '' AND price > 1
    AND fetched_at BETWEEN settled_at - INTERVAL 72 HOURS AND settled_at
QUALIFY row_number() OVER (PARTITION BY match_id, player_key, bookmaker ORDER BY fetched_at DESC, price DESC) = 1"""
