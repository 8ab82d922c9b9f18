"""DuckDB reference queries for the analytics reports, run against views named after the input tables."""

from __future__ import annotations

from matchflow.functions import sql as fn

_APPEARANCES = "SELECT match_id, player_id, bool_or(is_winner) AS won FROM stored_match_players GROUP BY ALL"

DECIDED = f"""
SELECT match_id, any_value(player_id) FILTER (won) AS winner_id, any_value(player_id) FILTER (NOT won) AS loser_id
FROM ({_APPEARANCES}) GROUP BY ALL HAVING count(*) = 2 AND count(*) FILTER (won) = 1"""

_CAREERS = f"""
SELECT match_id, player_id, won, start_time,
    row_number() OVER (PARTITION BY player_id ORDER BY start_time, match_id) AS number
FROM ({_APPEARANCES}) JOIN ({DECIDED}) USING (match_id) JOIN stored_matches USING (match_id)
WHERE start_time IS NOT NULL"""

PLAYER_SEASON_SUMMARY = f"""
SELECT player_id, season, full_name, count(*) AS matches, count(*) FILTER (won) AS wins,
    count(DISTINCT tournament_id) AS tournaments, sum(ace)::BIGINT AS aces, sum(df)::BIGINT AS double_faults,
    avg(first_serve_percentage) AS mean_first_serve
FROM ({_APPEARANCES}) JOIN stored_matches USING (match_id)
LEFT JOIN stored_match_stats USING (match_id, player_id) LEFT JOIN stored_players USING (player_id)
GROUP BY ALL"""

HEAD_TO_HEAD = f"""
WITH meetings AS (
    SELECT *, least(winner_id, loser_id) AS player_a, greatest(winner_id, loser_id) AS player_b
    FROM ({DECIDED}) JOIN stored_matches USING (match_id)
)
SELECT player_a, player_b, count(*) AS matches, count(*) FILTER (winner_id = player_a) AS wins_a,
    count(*) FILTER (winner_id = player_b) AS wins_b, max(start_time) AS last_start,
    last(winner_id ORDER BY start_time NULLS FIRST, match_id) AS last_winner_id
FROM meetings GROUP BY ALL"""

PLAYER_FORM = f"""
WITH career AS (SELECT c.*, ace FROM ({_CAREERS}) c LEFT JOIN stored_match_stats USING (match_id, player_id))
SELECT m.match_id, m.player_id, m.won, count(e.number) AS earlier_matches,
    count(*) FILTER (e.won AND e.number >= m.number - 10) AS wins_last_10,
    avg(e.ace) FILTER (e.number >= m.number - 10) AS aces_last_10,
    min(date_sub('second', e.start_time, m.start_time)) AS rest_seconds,
    count(*) FILTER (e.start_time >= m.start_time - INTERVAL 168 HOURS) AS matches_last_7_days
FROM career m LEFT JOIN career e ON e.player_id = m.player_id AND e.number < m.number
GROUP BY ALL"""

WIN_STREAKS = f"""
WITH career AS ({_CAREERS}), runs AS (
    SELECT player_id, count(*) AS length, min(start_time) AS began, max(start_time) AS ended, max(number) AS last_number
    FROM (SELECT *, number - row_number() OVER (PARTITION BY player_id ORDER BY number) AS run FROM career WHERE won)
    GROUP BY player_id, run
)
SELECT player_id, matches, coalesce(max(length), 0) AS longest_streak,
    first(began ORDER BY length DESC, last_number) AS streak_from,
    first(ended ORDER BY length DESC, last_number) AS streak_to,
    coalesce(max(length) FILTER (last_number = matches), 0) AS current_streak
FROM (SELECT player_id, count(*) AS matches FROM career GROUP BY ALL) LEFT JOIN runs USING (player_id)
GROUP BY ALL"""

TOURNAMENT_SUMMARY = f"""
WITH totals AS (
    SELECT tournament_id, name, count(DISTINCT match_id) AS matches,
        count(DISTINCT match_id) FILTER (winner_id IS NOT NULL) AS decided_matches,
        count(DISTINCT player_id) AS players,
        min(start_time) AS first_start, max(start_time) AS last_start,
        last(winner_id ORDER BY start_time NULLS FIRST, match_id) FILTER (round = 'Final' AND winner_id IS NOT NULL)
            AS champion_id
    FROM stored_matches LEFT JOIN stored_tournaments USING (tournament_id)
    LEFT JOIN ({DECIDED}) USING (match_id) LEFT JOIN stored_match_players USING (match_id)
    GROUP BY ALL
)
SELECT totals.*, full_name AS champion_name FROM totals LEFT JOIN stored_players ON player_id = champion_id"""

MEASURE_VALUES = "UNPIVOT stored_match_stats ON COLUMNS(* EXCLUDE (match_id, player_id)) INTO NAME measure VALUE value"

MEASURE_LEADERBOARDS = f"""
WITH means AS (
    SELECT season, tournament_type, measure, player_id, count(value) AS matches, sum(value) / count(value) AS mean_value
    FROM ({MEASURE_VALUES}) JOIN stored_matches USING (match_id) JOIN stored_tournaments USING (tournament_id)
    GROUP BY ALL HAVING count(value) >= 3
)
SELECT season, tournament_type, measure,
    (row_number() OVER (PARTITION BY season, tournament_type, measure
        ORDER BY mean_value DESC, player_id))::INT AS place,
    player_id, matches, mean_value
FROM means QUALIFY place <= 10"""

APPROX_MEASURE_QUANTILES = f"""
SELECT tournament_type, measure, count(value) AS value_count,
    quantile_disc(value, 0.05)::DOUBLE AS p05, quantile_disc(value, 0.5)::DOUBLE AS p50,
    quantile_disc(value, 0.95)::DOUBLE AS p95, quantile_disc(value, 0.99)::DOUBLE AS p99
FROM ({MEASURE_VALUES}) LEFT JOIN stored_matches USING (match_id) LEFT JOIN stored_tournaments USING (tournament_id)
GROUP BY ALL"""

PLAYER_PROFILE_CUBE = f"""
WITH profiled AS (
    SELECT *, (floor(height / 10) * 10)::INT AS height_band
    FROM ({_APPEARANCES}) LEFT JOIN stored_players USING (player_id)
    LEFT JOIN stored_match_stats USING (match_id, player_id)
)
SELECT concat(1 - grouping(nationality), 1 - grouping(hand), 1 - grouping(height_band)) AS level,
    nationality, hand, height_band, count(*) AS appearances, count(*) FILTER (won) AS wins,
    count(DISTINCT player_id) AS players, avg(ace) AS mean_aces
FROM profiled GROUP BY CUBE (nationality, hand, height_band) HAVING count(*) > 0"""

_TYPED_ODDS_COLUMNS = f"""
{fn.decimal_number("price")} AS price, {fn.decimal_number("prob")} AS prob, {fn.decimal_number("stake")} AS stake,
{fn.utc_timestamp("updated_at")} AS updated_at"""

SOFT_TYPE_ODDS = f"SELECT * REPLACE ({_TYPED_ODDS_COLUMNS}) FROM odds_quotes"

ODDS_CSV_SCAN = f"""
SELECT file_name, src_row, {fn.repaired_key("match_id")} AS match_id, {fn.repaired_key("player_key")} AS player_key,
    bookmaker, {_TYPED_ODDS_COLUMNS}, modified_at AS fetched_at
FROM ({fn.csv_records("odds_", ["match_id", "player_key", "bookmaker", "price", "prob", "stake", "updated_at"])})"""

VALID_QUOTES = f"""
SELECT * FROM ({SOFT_TYPE_ODDS})
WHERE price > 1 AND updated_at IS NOT NULL AND match_id || player_key || bookmaker IS NOT NULL"""

CLOSING_ODDS = f"""
SELECT match_id, player_key, bookmaker, first(price ORDER BY updated_at, fetched_at, price) AS opening_price,
    last(price ORDER BY updated_at, fetched_at, price) AS closing_price, max(updated_at) AS closed_at,
    count(DISTINCT (updated_at, price)) AS quotes
FROM ({VALID_QUOTES}) JOIN stored_matches USING (match_id) WHERE updated_at <= start_time GROUP BY ALL"""

BOOKMAKER_MARGINS = f"""
WITH prices AS (
    SELECT * FROM ({VALID_QUOTES}) QUALIFY row_number() OVER (
        PARTITION BY match_id, bookmaker, updated_at, player_key ORDER BY fetched_at DESC, price DESC) = 1
), books AS (
    SELECT match_id, bookmaker, updated_at, sum(1 / price) AS overround FROM prices GROUP BY ALL HAVING count(*) = 2
)
SELECT bookmaker, date_trunc('month', updated_at)::DATE AS month, count(*) AS books,
    count(DISTINCT match_id) AS matches,
    avg(overround) AS mean_overround, min(overround) AS min_overround, max(overround) AS max_overround
FROM books GROUP BY ALL"""

ODDS_CALIBRATION = f"""
WITH bets AS (
    SELECT *, player_key = winner_id AS won,
        list_max([b::DOUBLE FOR b IN [1, 1.25, 1.5, 2, 3, 5, 10] IF b <= closing_price]) AS price_band
    FROM ({CLOSING_ODDS}) JOIN ({DECIDED}) USING (match_id) WHERE player_key IN (winner_id, loser_id)
)
SELECT bookmaker, price_band, count(*) AS bets, count(*) FILTER (won) AS wins, avg(won::INT) AS win_rate,
    avg(1 / closing_price) AS implied_rate, avg(CASE WHEN won THEN closing_price ELSE 0 END) AS mean_payout
FROM bets GROUP BY ALL"""
