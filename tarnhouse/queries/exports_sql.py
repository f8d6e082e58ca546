"""DuckDB reference SQL that computes the export queries' expected results from the flights table."""

from tarnhouse.queries.shared_sql import DESTINATIONS, IN_MARKET, nullify_tokens_sql

_SLICES_CTE = """
WITH slices AS (
    SELECT 2018 + range // 3 AS year, 1 AS quarter, 1 + range % 3 AS month FROM range(12)
)"""
_HAS_VALID_SLICE = "year >= 0 AND month BETWEEN 1 AND 12 AND quarter = ceil(month / 3)"

FLIGHT_LAKE_END_TO_END = f"""
SELECT dest, {nullify_tokens_sql("op_carrier")} AS op_carrier, count(*) AS n_flights,
       avg(arr_delay) AS live_avg_delay, avg(arr_delay) AS stored_avg_delay
FROM flights WHERE {IN_MARKET} AND quarter = 1 AND month BETWEEN 1 AND 3
GROUP BY ALL
"""

MARKET_MARTS_BY_PERIOD = f"""
SELECT origin, year, 'Q' || quarter AS quarter, dest, {nullify_tokens_sql("op_carrier")} AS op_carrier,
       count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay
FROM flights
WHERE {_HAS_VALID_SLICE} AND dest IN ({DESTINATIONS}) AND cancelled = 0 AND arr_delay IS NOT NULL
  AND (origin = 'SEA' AND year IN (2019, 2020) AND quarter = 2 OR origin = 'SFO' AND year = 2020 AND quarter = 3)
GROUP BY ALL
"""

EXPORT_MONTH_SLICE = f"""
SELECT 'year=2019/quarter=Q1/month=2' AS directory, '2019Q1_M2_OTP_' AS file_prefix, year, quarter, month, fl_date,
       {nullify_tokens_sql("op_carrier")} AS op_carrier, op_carrier_fl_num, {nullify_tokens_sql("origin")} AS origin,
       {nullify_tokens_sql("dest")} AS dest, arr_delay, cancelled
FROM flights WHERE year = 2019 AND quarter = 1 AND month = 2
"""

EXPORT_BACKFILL = f"""{_SLICES_CTE}
SELECT year, 'Q1' AS quarter, month, printf('year=%d/quarter=Q1/month=%d', year, month) AS directory,
       count(loaded_at) AS n_rows, count(arr_delay) AS n_delays, CAST(sum(arr_delay) AS BIGINT) AS delay_sum
FROM slices LEFT JOIN flights USING (year, quarter, month)
GROUP BY year, month
"""

EXPORT_SLICE_OVERWRITE = f"""{_SLICES_CTE}, marked AS (
    SELECT year, month, arr_delay, loaded_at < make_date(year, month + 1, 5) AS at_first,
           at_first OR (year = 2019 AND month = 2 AND loaded_at IS NOT NULL) AS at_end
    FROM slices LEFT JOIN flights USING (year, quarter, month)
)
SELECT year, month, count(*) FILTER (at_first) AS rows_before, count(*) FILTER (at_end) AS rows_after,
       CAST(sum(arr_delay) FILTER (at_end) AS BIGINT) AS delay_sum_after
FROM marked GROUP BY year, month
"""

EXPORT_CHANGED_SLICES = f"""
SELECT year, 'Q' || quarter AS quarter, month,
       count(*) FILTER (loaded_at < '2021-01-01') AS rows_before, count(*) AS rows_after,
       CASE rows_before WHEN 0 THEN 'added' WHEN rows_after THEN 'untouched' ELSE 'replaced' END AS outcome
FROM flights WHERE {_HAS_VALID_SLICE}
GROUP BY year, flights.quarter, month
"""

EXPORT_RECONCILIATION = f"""{_SLICES_CTE}
SELECT year, month, printf('year=%d/quarter=Q1/month=%d', year, month) AS directory, count(loaded_at) AS source_rows,
       count(*) FILTER (loaded_at < '2021-03-01') AS lake_rows, source_rows = lake_rows AS in_step
FROM slices LEFT JOIN flights USING (year, quarter, month)
GROUP BY year, month
"""

CSV_EXPORT_ROUNDTRIP = f"""
SELECT fl_date, {nullify_tokens_sql("op_carrier")} AS op_carrier, op_carrier_fl_num,
       {nullify_tokens_sql("origin_city_name")} AS origin_city_name, {nullify_tokens_sql("dest")} AS dest, arr_delay,
       {nullify_tokens_sql("remarks")} AS remarks, loaded_at
FROM flights
"""

STREAM_FLIGHTS_TO_LAKE = f"""
SELECT CASE WHEN {_HAS_VALID_SLICE} THEN printf('year=%d/quarter=Q%d/month=%d', year, quarter, month)
            ELSE 'quarantine' END AS directory,
       count(*) AS n_rows, CAST(sum(arr_delay) AS BIGINT) AS delay_sum, max(loaded_at) AS last_loaded_at
FROM flights GROUP BY ALL
"""
