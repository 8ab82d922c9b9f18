"""DuckDB SQL equivalents of this package's column expressions, for the reference queries used in tests."""

from __future__ import annotations

_SPACE = r"[\t-\r\x{85}\pZ]"
_DATE = r"\d{4}-\d\d-\d\d"
CLOCK = r"([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?"


def stripped(text: str) -> str:
    return f"nullif(regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '')"


def normalize_name(text: str) -> str:
    return f"lower({stripped(text)})"


def folded_name(text: str) -> str:
    return rf"nullif(regexp_replace(lower(strip_accents({text})), '[^\pL\p{{Nd}}]', '', 'g'), '')"


def repaired_key(text: str) -> str:
    return rf"regexp_replace({text}, '^(\d+)\.0$', '\1')"


def decimal_number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def whole_number(text: str, data_type: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^(\d+)(\.0)?$', 1) AS {data_type})"


def iso_date(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DATE}') THEN try_cast({text} AS DATE) END"


def compact_date(text: str) -> str:
    return (
        rf"try_strptime(regexp_extract({text}, '^(\d{{8}})(\.0)?$', 1), '%Y%m%d')::DATE"
    )


def local_timestamp(date: str, time: str) -> str:
    return f"CASE WHEN regexp_full_match({time}, '{CLOCK}') THEN {iso_date(date)} + try_cast({time} AS TIME) END"


def utc_timestamp(text: str) -> str:
    pattern = rf"^({_DATE})(?:[T ]((?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):?(\d\d)?)?)?$"
    date, time, sign, hours, minutes = (
        f"regexp_extract({text}, '{pattern}', {group})" for group in range(1, 6)
    )
    offset = f"to_minutes(({sign} || '1')::INT * (('0' || {hours})::INT * 60 + ('0' || {minutes})::INT))"
    return f"try_cast({date} AS DATE) + try_cast(coalesce(nullif({time}, ''), '00:00') AS TIME) - {offset}"


def snapshot_name(feed: str, fetched_at: str) -> str:
    return f"{feed} || strftime({fetched_at}, '_%Y-%m-%dT%H%M%SZ')"


def json_list(text: str) -> str:
    """Build SQL that parses a JSON array or Python list literal as JSON, yielding null for other input."""
    tokens = rf"""regexp_extract_all({text}, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"]+|.$$)"""
    json_token = r"""CASE left(t, 1)
        WHEN '"' THEN replace(t, '\x', '\u00')
        WHEN '''' THEN '"' || replace(replace(replace(t[2:-2], '\x', '\u00'), '\''', ''''), '"', '\"') || '"'
        ELSE replace(replace(replace(t, 'None', 'null'), 'True', 'true'), 'False', 'false') END"""
    json_text = f"array_to_string(list_transform({tokens}, lambda t: {json_token}), '')"
    parsed = f"coalesce(try_cast({text} AS JSON), try_cast({json_text} AS JSON))"
    return f"CASE WHEN ltrim({text}) LIKE '[%' THEN {parsed} END"


def csv_records(prefix: str, columns: list[str]) -> str:
    """Build a query that parses the ``csv_files`` matching ``<prefix>*.csv`` and selects ``columns`` as strings."""

    def parse_fields(line: str) -> str:
        unquoted = (
            """CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END"""
        )
        raw_fields = (
            f"""regexp_extract_all({line} || ',', '((?:"[^"]*"|[^",])*),', 1)"""
        )
        return f"list_transform({raw_fields}, lambda f: {unquoted})"

    projection = ", ".join(
        f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
        for name in columns
    )
    return rf"""
    WITH files AS (
        SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM csv_files
        WHERE starts_with(file_name, '{prefix}') AND ends_with(file_name, '.csv')
    ), records AS (
        SELECT file_name, modified_at, {parse_fields("lines[1]")} AS header,
            generate_subscripts(lines, 1) - 2 AS src_row, unnest(lines) AS line
        FROM files
    )
    SELECT file_name, modified_at, src_row, {projection}
    FROM (SELECT *, {parse_fields("line")} AS fields FROM records WHERE src_row >= 0)"""
