"""DuckDB reference queries for the registry jobs, run against views named after the input tables."""

from __future__ import annotations

from matchflow.functions import sql as fn
from matchflow.plans.analytics.sql import DECIDED
from matchflow.plans.fixtures.sql import ALL_ROWS, PLAYER_DIMENSION, slots
from matchflow.plans.registry.tournaments import GENERIC_WORDS
from matchflow.schemas import PLAYER_REGISTRY_SCHEMA


def _build_clean_registry_query(source: str, keep: str = "") -> str:
    return f"""
    SELECT {keep} player_id AS registry_id, {fn.stripped("name_first")} AS first_name,
        {fn.stripped("name_last")} AS last_name, {fn.compact_date("dob")} AS birth_date, hand, ioc AS nationality,
        height, lower(left(first_name, 1) || '. ' || last_name) AS name_key
    FROM {source}"""


_REGISTRY = _build_clean_registry_query("player_registry")

NAME_INDEX = f"""
SELECT *, count(*) OVER (PARTITION BY name_key) AS namesakes FROM ({_REGISTRY})
QUALIFY registry_id = min(registry_id) OVER (PARTITION BY name_key)"""


def _build_enrichment_query(
    players: str, extra_cols: str, name_index: str = NAME_INDEX
) -> str:
    return f"""
    SELECT player_id, full_name, coalesce(p.registry_id, r.registry_id) AS registry_id,
        coalesce(p.height, r.height) AS height, coalesce(p.nationality, r.nationality) AS nationality,
        coalesce(p.hand, r.hand) AS hand, coalesce(p.birth_date, r.birth_date) AS birth_date, {extra_cols}
    FROM {players} p LEFT JOIN ({name_index}) r
        ON p.registry_id IS NULL AND name_key = {fn.normalize_name("full_name")}"""


ENRICH_PLAYERS = _build_enrichment_query(
    "stored_players",
    "CASE WHEN p.registry_id IS NULL THEN coalesce(namesakes, 0) END AS candidate_count",
)

_EXTENDED_PLAYERS = f"""(
    SELECT *, false AS is_new FROM stored_players UNION ALL BY NAME
    SELECT *, true AS is_new FROM ({PLAYER_DIMENSION}) ANTI JOIN stored_players USING (player_id))"""
LOAD_AND_ENRICH_PLAYERS = _build_enrichment_query(
    _EXTENDED_PLAYERS, "is_new, r.registry_id IS NOT NULL AS linked_now"
)

_WITHOUT_NULL_TOKENS = ", ".join(
    f"CASE WHEN {name} NOT IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN {name} END AS {name}"
    for name in PLAYER_REGISTRY_SCHEMA.names
)
_TYPED_DOWNLOADS = f"""(
    SELECT * REPLACE ({fn.whole_number("player_id", "BIGINT")} AS player_id,
        {fn.whole_number("height", "INT")} AS height)
    FROM (SELECT * REPLACE ({_WITHOUT_NULL_TOKENS}) FROM ({fn.csv_records("registry_", PLAYER_REGISTRY_SCHEMA.names)})))"""
_DOWNLOADS = _build_clean_registry_query(
    _TYPED_DOWNLOADS, keep="file_name, modified_at, src_row,"
)

REGISTRY_CSV_SCAN = f"SELECT * EXCLUDE (modified_at) FROM ({_DOWNLOADS})"

UPSERT_REGISTRY = f"""
WITH updates AS (
    SELECT * EXCLUDE (file_name, modified_at, src_row, name_key) FROM ({_DOWNLOADS}) WHERE registry_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY registry_id ORDER BY modified_at DESC, file_name DESC, src_row) = 1
)
SELECT *, CASE WHEN registry_id IN (SELECT player_id FROM player_registry) THEN 'replaced' ELSE 'inserted' END AS action
FROM updates
UNION ALL SELECT * EXCLUDE (name_key), 'kept' FROM ({_REGISTRY}) ANTI JOIN updates USING (registry_id)"""

_PUBLISHED_INDEX = f"""
FROM (
    FROM ({_DOWNLOADS}) WHERE registry_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY registry_id ORDER BY modified_at DESC, file_name DESC, src_row) = 1
)
QUALIFY registry_id = min(registry_id) OVER (PARTITION BY name_key)"""
SYNC_PUBLISHED_REGISTRY = _build_enrichment_query(
    "stored_players", "file_name AS source_file", _PUBLISHED_INDEX
)

AMBIGUOUS_REGISTRY_NAMES = f"""
WITH shared AS (
    SELECT name_key, count(*) AS candidates, min(registry_id) AS chosen_id, count(DISTINCT nationality) AS countries
    FROM ({_REGISTRY}) WHERE name_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT shared.*, count(player_id) FILTER (registry_id IS NULL) AS unlinked_players,
    count(*) FILTER (registry_id != chosen_id) AS linked_elsewhere
FROM shared LEFT JOIN stored_players ON name_key = {fn.normalize_name("full_name")} GROUP BY ALL"""

REGISTRY_LINK_CONFLICTS = f"""
WITH linked AS (
    SELECT *, count(*) OVER (PARTITION BY registry_id) AS holders FROM stored_players WHERE registry_id IS NOT NULL
), checked AS (
    SELECT player_id, unnest([
        CASE WHEN r.registry_id IS NULL THEN 'unknown_id' END,
        CASE WHEN holders > 1 THEN 'shared_id' END,
        CASE WHEN name_key != {fn.normalize_name("full_name")} THEN 'name' END,
        CASE WHEN p.height != r.height THEN 'height' END,
        CASE WHEN p.nationality != r.nationality THEN 'nationality' END,
        CASE WHEN p.hand != r.hand THEN 'hand' END,
        CASE WHEN p.birth_date != r.birth_date THEN 'birth_date' END
    ]) AS conflict, p.registry_id
    FROM linked p LEFT JOIN ({_REGISTRY}) r ON p.registry_id = r.registry_id
)
SELECT * FROM checked WHERE conflict IS NOT NULL"""

# DuckDB's levenshtein counts bytes, so check for a single edit explicitly by code point.
FUZZY_REGISTRY_LINK = f"""
WITH people AS (SELECT player_id, {fn.folded_name("full_name")} AS a FROM stored_players WHERE registry_id IS NULL),
forms AS (
    SELECT player_id AS registry_id, unnest([left(given, 1) || family, given || family]) AS b
    FROM (SELECT *, {fn.folded_name("name_first")} AS given, {fn.folded_name("name_last")} AS family
        FROM player_registry)
), near AS (
    SELECT player_id, registry_id, min((a != b)::INT) AS distance
    FROM people JOIN forms ON left(a, 1) = left(b, 1) AND abs(length(a) - length(b)) <= 1
    WHERE list_bool_or([
        left(a, i) = left(b, i)
        AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2)) OR substr(a, i + 1) = substr(b, i + 2))
        FOR i IN range(1, length(a) + 1)])
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY player_id) AS candidates FROM near
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY distance, registry_id) = 1"""

PLAYER_ALIASES = f"""
WITH source AS ({ALL_ROWS}), spellings AS (
    SELECT player_id, player_name AS alias, count(*) AS appearances, min(fetched_at) AS first_seen_at,
        max(fetched_at) AS last_seen_at
    FROM ({slots("source")}) WHERE player_name IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY appearances DESC, first_seen_at, alias) = 1 AS is_preferred
FROM spellings"""

STANDARDIZE_TOURNAMENT_NAMES = r"""
WITH keyed AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(name)), '[^\pL\p{Nd}]+', ' ', 'g')) AS name_key,
        count(*) OVER (PARTITION BY name) AS ids
    FROM (SELECT tournament_id, name FROM stored_tournaments UNION SELECT tournament_key, tournament_name FROM fixtures)
    WHERE tournament_id != ''
)
SELECT tournament_id, name, name_key, first(name) OVER (PARTITION BY name_key ORDER BY ids DESC, name) AS standard_name,
    count(DISTINCT tournament_id) OVER (PARTITION BY name_key) AS editions
FROM keyed WHERE name_key != ''"""

PLAYER_IDENTITY_CLUSTERS = rf"""
WITH RECURSIVE people AS (SELECT *, {fn.normalize_name("full_name")} AS name FROM stored_players),
twins AS (
    SELECT a.player_id AS a, b.player_id AS b FROM people a JOIN people b ON b.player_id = a.player_id || '.0'
    WHERE regexp_full_match(a.player_id, '\d+')
), ties AS (
    SELECT a, b FROM twins UNION SELECT b, a FROM twins
    UNION SELECT a.player_id, b.player_id FROM people a JOIN people b USING (registry_id)
    UNION SELECT a.player_id, b.player_id FROM people a JOIN people b USING (birth_date, name)
), reach AS (
    SELECT player_id, player_id AS other FROM people UNION SELECT player_id, b FROM reach JOIN ties ON other = a
)
SELECT player_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL"""


def _place(name_col: str) -> str:
    words = rf"regexp_extract_all(lower(strip_accents({name_col})), '[\pL\p{{Nd}}]+')"
    filtered_words = f"list_filter(list_distinct({words}), lambda word: word NOT IN {tuple(GENERIC_WORDS)})"
    return f"nullif(array_to_string(list_sort({filtered_words}), ' '), '')"


LINK_TOURNAMENTS_TO_HISTORY = f"""
WITH editions AS (
    SELECT DISTINCT tourney_id, tourney_name, {fn.compact_date("tourney_date")} AS first_day,
        {_place("tourney_name")} AS place
    FROM match_history WHERE tourney_id IS NOT NULL
),
nearest AS (
    SELECT tournament_id, tourney_id, tourney_name, first_day AS tourney_date,
        greatest(first_day - first_seen_date, 0, first_seen_date - first_day - 6)::INT AS days_apart
    FROM stored_tournaments JOIN editions ON place = {_place("name")}
    WHERE first_seen_date - first_day BETWEEN -14 AND 20
    QUALIFY row_number() OVER (PARTITION BY tournament_id ORDER BY days_apart, tourney_id, first_day, tourney_name) = 1
)
SELECT tournament_id, name, nearest.* EXCLUDE (tournament_id)
FROM stored_tournaments LEFT JOIN nearest USING (tournament_id)"""

UNIFY_MATCH_HISTORY = f"""
WITH ids AS (SELECT player_id, registry_id FROM ({ENRICH_PLAYERS})),
pairs AS (
    SELECT match_id, list_sort(list(registry_id)) AS pair
    FROM (SELECT DISTINCT match_id, player_id FROM stored_match_players) LEFT JOIN ids USING (player_id)
    GROUP BY ALL HAVING count(*) = 2 AND count(registry_id) = 2
),
feed AS (
    SELECT match_id, tourney_id, start_time, score, pair, w.registry_id AS winner_id, l.registry_id AS loser_id,
        row_number() OVER (PARTITION BY tourney_id, pair ORDER BY start_time NULLS LAST, match_id) AS nth
    FROM stored_matches LEFT JOIN ({LINK_TOURNAMENTS_TO_HISTORY}) USING (tournament_id)
    LEFT JOIN pairs USING (match_id) LEFT JOIN ({DECIDED}) d USING (match_id)
    LEFT JOIN ids w ON w.player_id = d.winner_id LEFT JOIN ids l ON l.player_id = d.loser_id
),
history AS (
    SELECT *, list_sort([winner_id, loser_id]) AS pair,
        row_number() OVER (PARTITION BY tourney_id, list_sort([winner_id, loser_id]) ORDER BY history_id) AS nth
    FROM (SELECT min(history_id) AS history_id, * EXCLUDE (history_id) FROM match_history GROUP BY ALL)
)
SELECT match_id, history_id,
    CASE WHEN match_id IS NULL THEN 'history' WHEN history_id IS NULL THEN 'feed' ELSE 'both' END AS source,
    if(history_id IS NULL, f.tourney_id, h.tourney_id) AS tourney_id, start_time, surface,
    if(history_id IS NULL, f.winner_id, h.winner_id) AS winner_id,
    if(history_id IS NULL, f.loser_id, h.loser_id) AS loser_id,
    if(history_id IS NULL, f.score, h.score) AS score, f.winner_id != h.winner_id AS winner_differs
FROM feed f FULL JOIN history h ON f.tourney_id = h.tourney_id AND f.pair = h.pair AND f.nth = h.nth"""
