"""DuckDB reference SQL for the exact feed queries, each computed as a single batch over all lines."""

from tarnhouse.queries.shared_sql import (
    FEED_CTES,
    code,
    day,
    lenient_int_sql,
    label,
    json_scalar_sql,
)

_EVENT_COLUMNS = "event_id, version, ts, traveller_no, event_type, value"
_TOTAL_VALUE = "CAST(sum(value) AS DECIMAL(18, 2)) AS total_value"
_KPI_AGGREGATES = f"count(*) AS n_events, count(DISTINCT traveller_no) AS n_travellers, {_TOTAL_VALUE}"
_SEGMENT = f"coalesce({label('segment')}, 'unknown')"
_LEGS = "CASE WHEN json_type(doc, '$.props.legs') = 'ARRAY' THEN json_extract(doc, '$.props.legs[*]') END"
_PROFILE_STATES = f"""
    SELECT traveller_no, updated_at, {_SEGMENT} AS segment, {code("home_airport")} AS home_airport FROM travellers
    QUALIFY row_number() OVER (PARTITION BY traveller_no, updated_at ORDER BY revision DESC) = 1"""

FEED_CURATION_END_TO_END = f"""{FEED_CTES}
SELECT event_date, event_type, {_SEGMENT} AS segment, {_KPI_AGGREGATES}
FROM conformed LEFT JOIN profiles USING (traveller_no) GROUP BY ALL
"""

LAND_JSON = f"""{FEED_CTES}
SELECT file_path, line_no, modified_at, line_text AS raw_text, doc IS NULL AS malformed FROM json_lines
"""

LAND_CSV = f"""{FEED_CTES}
SELECT file_path, line_no, f[1] AS event_id, f[2] AS version, f[3] AS ts, f[4] AS traveller_no, f[5] AS event_type,
       f[6] AS value, f[7] AS note
FROM csv_lines
"""

LAND_NEW_FILES_ONCE = f"""{FEED_CTES}
SELECT file_path, CAST(CASE WHEN file_time < '2021-02-15' THEN 1 ELSE 2 END AS BIGINT) AS run_no,
       CASE WHEN file_path LIKE '%.csv' THEN 'csv' ELSE 'json' END AS file_format, count(line_no) AS rows_loaded,
       count(*) FILTER (malformed) AS rows_malformed, min(line_no) FILTER (malformed) AS first_bad_line
FROM (SELECT file_path, max(modified_at) AS file_time FROM feed_lines GROUP BY file_path)
LEFT JOIN landed USING (file_path) GROUP BY ALL
"""

JSON_FIELDS = f"""{FEED_CTES}
SELECT file_path, line_no, {lenient_int_sql(json_scalar_sql("doc", "event_id"))} AS event_id,
       {json_scalar_sql("doc", "props.channel")} AS channel, {json_scalar_sql("doc", "props.device.os")} AS device_os,
       CASE {json_scalar_sql("doc", "props.device.mobile")} WHEN 'true' THEN true WHEN 'false' THEN false END AS is_mobile,
       {lenient_int_sql(json_scalar_sql("doc", "props.party_size"))} AS party_size, {json_scalar_sql("doc", "props.promo.code")} AS promo_code,
       len({_LEGS}) AS n_legs
FROM json_lines
"""

JSON_FLATTEN_LEGS = f"""{FEED_CTES}
SELECT file_path, line_no, leg_no, {lenient_int_sql(json_scalar_sql("doc", "event_id"))} AS event_id,
       {code(json_scalar_sql("leg", "origin"))} AS origin, {code(json_scalar_sql("leg", "dest"))} AS dest,
       {code(json_scalar_sql("leg", "op_carrier"))} AS op_carrier, {day(json_scalar_sql("leg", "fl_date"))} AS fl_date
FROM (SELECT *, unnest({_LEGS}) AS leg, generate_subscripts({_LEGS}, 1) AS leg_no FROM json_lines)
"""

JSON_SCHEMA_DRIFT = f"""{FEED_CTES}, nodes AS (
    SELECT modified_at, child.key AS json_path, child.type AS kind, child.value AS node
    FROM json_lines, json_each(doc) AS child
    UNION ALL
    SELECT modified_at, json_path || CASE WHEN kind = 'ARRAY' THEN '[]' ELSE '.' || child.key END,
           child.type, child.value
    FROM (SELECT * FROM nodes WHERE kind IN ('OBJECT', 'ARRAY')), json_each(node) AS child
)
SELECT json_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_values, min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM nodes GROUP BY ALL
"""

CONFORM_TYPES = f"{FEED_CTES} SELECT file_path, line_no, {_EVENT_COLUMNS} FROM typed"

CONFORM_QUARANTINE = f"""{FEED_CTES}
SELECT file_path, line_no,
       CASE WHEN malformed THEN 'malformed' WHEN event_id IS NULL THEN 'no_event_id' WHEN ts IS NULL THEN 'no_ts'
            ELSE 'no_traveller' END AS reason,
       event_id, line_text AS raw_text
FROM typed WHERE event_id IS NULL OR ts IS NULL OR traveller_no IS NULL
"""

CONFORM_KEYS = f"{FEED_CTES} SELECT {_EVENT_COLUMNS}, file_path FROM conformed"

CONFORMED_MERGE = f"""{FEED_CTES}
SELECT {_EVENT_COLUMNS},
       CASE WHEN min(modified_at) OVER event >= '2021-02-15' THEN 'inserted'
            WHEN max(modified_at) OVER event < '2021-02-15' THEN 'kept'
            WHEN modified_at >= '2021-02-15' THEN 'updated' ELSE 'stale' END AS outcome
FROM ranked WINDOW event AS (PARTITION BY event_id) QUALIFY recency = 1
"""

QUARANTINE_REPLAY = f"""{FEED_CTES}, widened AS (
    SELECT *, event_id IS NULL OR ts IS NULL OR traveller_no IS NULL AS was_rejected,
           coalesce(ts, CASE WHEN regexp_full_match(f[3], ' *[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}} *')
                             THEN try_strptime(trim(f[3]), '%m/%d/%Y %H:%M') END) AS new_ts
    FROM (SELECT typed.*, f FROM typed JOIN landed USING (file_path, line_no))
), stored AS (
    SELECT event_id, file_path AS stored_path, line_no AS stored_line, new_ts AS stored_ts,
           CAST(coalesce(value, 0) AS DECIMAL(18, 2)) AS stored_value
    FROM widened WHERE event_id IS NOT NULL AND new_ts IS NOT NULL AND traveller_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id
        ORDER BY coalesce(version, 1) DESC, modified_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT file_path, line_no, event_id,
       CASE WHEN event_id IS NULL OR new_ts IS NULL OR traveller_no IS NULL THEN 'rejected'
            WHEN (file_path, line_no) <> (stored_path, stored_line) THEN 'superseded'
            WHEN event_id IN (SELECT event_id FROM conformed) THEN 'updated' ELSE 'inserted' END AS outcome,
       stored_ts, stored_value
FROM widened LEFT JOIN stored USING (event_id) WHERE was_rejected
"""

LAYER_RECONCILIATION = f"""{FEED_CTES}
SELECT file_path, count(*) AS n_landed, count(*) FILTER (recency IS NULL) AS n_rejected,
       count(*) FILTER (recency > 1) AS n_superseded, count(*) FILTER (recency = 1) AS n_kept,
       CAST(coalesce(sum(value) FILTER (recency = 1), 0) AS DECIMAL(18, 2)) AS kept_value
FROM landed LEFT JOIN ranked USING (file_path, line_no) GROUP BY file_path
"""

STREAM_CONFORMED_EVENTS = f"""{FEED_CTES}
SELECT {_EVENT_COLUMNS}, count(*) OVER event AS n_records, min(modified_at) OVER event AS first_seen_at
FROM ranked WINDOW event AS (PARTITION BY event_id) QUALIFY recency = 1
"""

STREAM_DAILY_KPIS = f"""{FEED_CTES}
SELECT event_date, event_type, count(*) AS n_events, {_TOTAL_VALUE} FROM conformed GROUP BY ALL
"""

EVENT_KPI_VIEW = f"""{FEED_CTES}
SELECT 'day_type' AS kpi_level, event_date, event_type, {_KPI_AGGREGATES} FROM conformed GROUP BY event_date, event_type
UNION ALL SELECT 'day', event_date, NULL, {_KPI_AGGREGATES} FROM conformed GROUP BY event_date
UNION ALL SELECT 'type', NULL, event_type, {_KPI_AGGREGATES} FROM conformed GROUP BY event_type
UNION ALL SELECT 'total', NULL, NULL, {_KPI_AGGREGATES} FROM conformed HAVING count(*) > 0
"""

TRAVELLER_DIMENSION = f"""{FEED_CTES}
SELECT traveller_no, updated_at IS NOT NULL AS has_profile, full_name, {_SEGMENT} AS segment,
       {code("home_airport")} AS home_airport, min(ts) AS first_event_at
FROM conformed LEFT JOIN profiles USING (traveller_no) GROUP BY ALL
"""

TRAVELLER_HISTORY = f"""
WITH starts AS (
    SELECT * FROM ({_PROFILE_STATES}) WINDOW history AS (PARTITION BY traveller_no ORDER BY updated_at)
    QUALIFY segment IS DISTINCT FROM lag(segment) OVER history
         OR home_airport IS DISTINCT FROM lag(home_airport) OVER history
)
SELECT traveller_no, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY traveller_no ORDER BY updated_at) AS valid_to,
       segment, home_airport, valid_to IS NULL AS is_current
FROM starts
"""

SEGMENT_KPIS_AS_OF = f"""{FEED_CTES}
SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, coalesce(segment, 'unknown') AS segment, event_type,
       count(*) AS n_events, {_TOTAL_VALUE}
FROM conformed ASOF LEFT JOIN ({_PROFILE_STATES}) AS state ON conformed.traveller_no = state.traveller_no AND ts >= updated_at
GROUP BY ALL
"""

EVENT_FACT_TABLE = f"""{FEED_CTES}
SELECT event_id, ts, conformed.traveller_no, event_type, value, valid_from AS profile_from,
       CAST(date_trunc('month', ts) AS DATE) AS month_start
FROM conformed LEFT JOIN ({TRAVELLER_HISTORY}) AS history
    ON history.traveller_no = conformed.traveller_no AND ts >= valid_from AND (is_current OR ts < valid_to)
"""

FEED_ARRIVAL_LAG = f"""{FEED_CTES}, evenings AS (
    SELECT event_id, day, arg_min((ts, traveller_no, event_type, value), recency) AS held, count(*) AS n_so_far
    FROM (SELECT DISTINCT event_id, CAST(modified_at AS DATE) AS day FROM ranked) JOIN ranked USING (event_id)
    WHERE CAST(modified_at AS DATE) <= day GROUP BY ALL
), lags AS (
    SELECT event_id, event_type, date_diff('day', ts, min(day)) AS lag_days, max(n_so_far) AS n_records
    FROM evenings JOIN conformed USING (event_id)
    WHERE NOT EXISTS (
        FROM evenings AS later
        WHERE later.event_id = evenings.event_id AND later.day > evenings.day AND later.held <> evenings.held)
    GROUP BY event_id, event_type, ts
)
SELECT event_type, lag_days, count(*) AS n_events, count(*) FILTER (n_records > 1) AS n_sent_again, settled_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY event_type ORDER BY lag_days) AS settled_share FROM lags)
GROUP BY ALL
"""

ROUTE_DEMAND_AND_DELAY = f"""{FEED_CTES}, demand AS (
    SELECT {code(json_scalar_sql("leg", "origin"))} AS origin, {code(json_scalar_sql("leg", "dest"))} AS dest,
           count(*) AS n_legs, count(DISTINCT event_id) AS n_bookings
    FROM (SELECT event_id, unnest({_LEGS}) AS leg FROM conformed WHERE event_type = 'booking') GROUP BY ALL
)
SELECT origin, dest, n_legs, n_bookings, count(loaded_at) AS n_flights, count(*) FILTER (cancelled = 1) AS n_cancelled,
       avg(arr_delay) FILTER (cancelled = 0) AS avg_arr_delay
FROM demand
LEFT JOIN (SELECT * REPLACE ({code("origin")} AS origin, {code("dest")} AS dest) FROM flights) USING (origin, dest)
WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL
"""
