"""DuckDB SQL fragments that parse raw lines into records, shared by the ``*_sql`` modules."""

from __future__ import annotations

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def lenient_int_sql(expr: str) -> str:
    """Return SQL that casts a string to BIGINT, or null if it is invalid."""
    cast_expr = f"TRY_CAST(TRY_CAST(trim({expr}, ' ') AS DECIMAL(38, 0)) AS BIGINT)"
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{_NUMBER_PATTERN}') THEN {cast_expr} END"


def amount(expr: str) -> str:
    """Return SQL that casts a string to DECIMAL(18, 2), or null if it is invalid."""
    cast_expr = f"TRY_CAST(trim({expr}, ' ') AS DECIMAL(18, 2))"
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{_NUMBER_PATTERN}') THEN {cast_expr} END"


def day(expr: str) -> str:
    """Return SQL that casts a YYYY-MM-DD string to DATE, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{_DATE_PATTERN}') THEN TRY_CAST(trim({expr}, ' ') AS DATE) END"


def lenient_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, or null if it is invalid."""
    expr = f"trim({expr}, ' ')"
    local_ts = f"TRY_CAST(regexp_extract({expr}, '{_DATE_PATTERN}.{_TIME_PATTERN}') AS TIMESTAMP)"
    hours = f"CAST({expr}[-5:-4] AS INTEGER)"
    minutes = f"CAST({expr}[-2:] AS INTEGER)"
    utc_offset = f"CASE {expr}[-6] WHEN '+' THEN 60 * {hours} + {minutes} WHEN '-' THEN -60 * {hours} - {minutes} ELSE 0 END"
    pattern = f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(Z|[+-][0-9]{{2}}:[0-9]{{2}})?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {local_ts} - to_minutes({utc_offset}) END"


def code(expr: str) -> str:
    """Return SQL that trims and uppercases a string, converting an empty result to null."""
    return f"nullif(upper(trim({expr}, ' ')), '')"


def label(expr: str) -> str:
    """Return SQL that trims and lowercases a string, converting an empty result to null."""
    return f"nullif(lower(trim({expr}, ' ')), '')"


def json_scalar_sql(document: str, path: str) -> str:
    """Return SQL that extracts the JSON scalar at ``path`` as a string, or null for an object or array."""
    return (
        f"CASE WHEN json_type({document}, '$.{path}') NOT IN ('OBJECT', 'ARRAY') "
        f"THEN json_extract_string({document}, '$.{path}') END"
    )


def nullify_tokens_sql(expr: str) -> str:
    """Return SQL that converts null tokens to null and leaves other strings unchanged."""
    return rf"CASE WHEN {expr} NOT IN ('', '\N', 'NULL') THEN {expr} END"


# Parses ``line_text`` into a list of CSV fields.
CSV_FIELDS = f"""list_transform(
    list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda raw: CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END),
    lambda field: {nullify_tokens_sql("field")})"""

DIRECTORY = "regexp_extract(file_path, '(?s)^(.*)/', 1)"

# Scope of the market mart: the hub airport, its ten main destinations and the year.
DESTINATIONS = "'SFO', 'LAX', 'ORD', 'JFK', 'SLC', 'HNL', 'DEN', 'BOS', 'IAH', 'ATL'"
IN_MARKET = f"origin = 'SEA' AND dest IN ({DESTINATIONS}) AND cancelled = 0 AND year = 2019 AND arr_delay IS NOT NULL"

# CTEs for the lake's files, its records, each layout and the market rows.
LAKE_CTES = f"""
WITH files AS (
    SELECT file_path, {DIRECTORY} AS directory, max(modified_at) AS file_time,
           regexp_extract(file_path, 'year=([^/]*)', 1) AS year_text,
           regexp_extract(file_path, 'quarter=([^/]*)', 1) AS quarter_text,
           regexp_extract(file_path, 'month=([^/]*)', 1) AS month_text,
           CASE WHEN regexp_full_match(year_text, '[0-9]{{1,9}}') THEN CAST(year_text AS BIGINT) END AS path_year,
           CASE WHEN regexp_full_match(month_text, '[0-9]{{1,9}}') THEN CAST(month_text AS BIGINT) END AS path_month
    FROM lake_lines GROUP BY file_path
), records AS (
    SELECT *, {CSV_FIELDS} AS f FROM lake_lines JOIN files USING (file_path)
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
), flat AS (
    SELECT * EXCLUDE (f), {lenient_int_sql("f[1]")} AS year, {lenient_int_sql("f[2]")} AS quarter, {lenient_int_sql("f[3]")} AS month,
           {lenient_int_sql("f[4]")} AS day_of_month, {lenient_int_sql("f[5]")} AS day_of_week, {day("f[6]")} AS fl_date,
           f[9] AS op_carrier, f[15] AS origin, f[24] AS dest,
           {lenient_int_sql("f[43]")} AS arr_delay, {lenient_int_sql("f[48]")} AS cancelled
    FROM records
), coarse AS (
    SELECT * REPLACE (path_year AS year, quarter_text AS quarter) FROM flat WHERE path_year IS NOT NULL
), fine AS (
    SELECT * REPLACE (path_month AS month) FROM coarse WHERE path_month IS NOT NULL
), layouts AS (
    SELECT unnest(['flat', 'coarse', 'fine']) AS layout
), all_layouts AS (
    SELECT 'flat' AS layout, * REPLACE (CAST(quarter AS VARCHAR) AS quarter) FROM flat
    UNION ALL SELECT 'coarse', * FROM coarse
    UNION ALL SELECT 'fine', * FROM fine
), market AS (
    SELECT * FROM coarse WHERE {IN_MARKET} AND quarter = 'Q1'
)"""

# CTEs that parse, validate and deduplicate the feed's records, and select each traveller's latest profile.
FEED_CTES = f"""
WITH RECURSIVE json_lines AS (
    SELECT *,
           CASE WHEN json_valid(line_text) THEN CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text END END AS doc
    FROM feed_lines WHERE file_path NOT LIKE '%.csv' AND trim(line_text, ' ') <> ''
), csv_lines AS (
    SELECT *, {CSV_FIELDS} AS f FROM feed_lines WHERE file_path LIKE '%.csv' AND line_no <> 1 AND trim(line_text, ' ') <> ''
), landed AS (
    SELECT *, doc IS NULL AS malformed,
           [{json_scalar_sql("doc", "event_id")}, {json_scalar_sql("doc", "version")}, {json_scalar_sql("doc", "ts")},
            {json_scalar_sql("doc", "traveller_no")}, {json_scalar_sql("doc", "event_type")}, {json_scalar_sql("doc", "value")}] AS f
    FROM json_lines
    UNION ALL BY NAME SELECT *, false AS malformed FROM csv_lines
), typed AS (
    SELECT * EXCLUDE (f), {lenient_int_sql("f[1]")} AS event_id, {lenient_int_sql("f[2]")} AS version, {lenient_timestamp_sql("f[3]")} AS ts,
           {code("f[4]")} AS traveller_no, {label("f[5]")} AS event_type, {amount("f[6]")} AS value
    FROM landed
), ranked AS (
    SELECT * REPLACE (coalesce(version, 1) AS version, coalesce(event_type, 'unknown') AS event_type,
                      coalesce(value, 0) AS value),
           row_number() OVER (PARTITION BY event_id
               ORDER BY coalesce(version, 1) DESC, modified_at DESC, file_path DESC, line_no DESC) AS recency
    FROM typed WHERE event_id IS NOT NULL AND ts IS NOT NULL AND traveller_no IS NOT NULL
), conformed AS (
    SELECT *, CAST(ts AS DATE) AS event_date FROM ranked WHERE recency = 1
), profiles AS (
    SELECT * FROM travellers
    QUALIFY row_number() OVER (PARTITION BY traveller_no ORDER BY updated_at DESC, revision DESC) = 1
)"""
