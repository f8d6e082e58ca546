"""DuckDB reference SQL for the exact flight queries."""

from tarnhouse.queries.shared_sql import code

_HAS_ARRIVED = "cancelled = 0 AND arr_delay IS NOT NULL"
_PROFILED_COLUMNS = "year quarter month day_of_month day_of_week fl_date op_carrier origin dest arr_delay cancelled"


def _upsert_outcome_sql(cutoff: str, over_clause: str = "") -> str:
    return f"""CASE WHEN min(loaded_at) {over_clause} >= '{cutoff}' THEN 'inserted'
        WHEN max(loaded_at) {over_clause} < '{cutoff}' THEN 'kept' ELSE 'updated' END AS outcome"""


FLIGHTS_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS n_nulls,
           count(v) AS n_distinct, CAST(min(v) AS VARCHAR) AS min_value, CAST(max(v) AS VARCHAR) AS max_value,
           CAST(first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS VARCHAR) AS top_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT {column} AS v, count(*) AS n FROM flights GROUP BY v)
    """ for column in _PROFILED_COLUMNS.split())

PARTITION_KEY_COMPARISON = " UNION ALL ".join(
    f"""
    SELECT '{keys}' AS partition_keys, count(*) AS n_partitions, min(n) AS min_rows,
           quantile_disc(n, 0.5) AS median_rows, max(n) AS max_rows, max(n) / sum(n) AS largest_share
    FROM (SELECT count(*) AS n FROM flights GROUP BY {keys})
    """
    for keys in "year year,quarter year,quarter,month fl_date op_carrier origin year,month,origin".split()
)

UNKNOWN_KEY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS source_column, key_value, n_rows,
           upper(trim(key_value, ' ')) IN (SELECT {ref_column} FROM {ref_table}) AS repairable
    FROM (SELECT {column} AS key_value, count(*) AS n_rows FROM {table} GROUP BY ALL)
    WHERE key_value IS NOT NULL AND key_value NOT IN (SELECT {ref_column} FROM {ref_table})
    """
    for table, column, ref_table, ref_column in (
        ("flights", "origin", "airports", "airport_code"),
        ("flights", "dest", "airports", "airport_code"),
        ("flights", "op_carrier", "carriers", "op_carrier"),
        ("claims", "traveller_no", "travellers", "traveller_no"),
        ("claims", "parent_ref", "claims", "claim_ref"),
    )
)

FLIGHTS_RULE_CHECK = f"""
WITH verdicts AS (
    SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
           fl_date IS NOT NULL AND op_carrier_fl_num IS NOT NULL
               AND {code("op_carrier")} IS NOT NULL AND {code("origin")} IS NOT NULL AS has_full_key,
           op_carrier = upper(trim(op_carrier, ' ')) AND origin = upper(trim(origin, ' '))
               AND dest = upper(trim(dest, ' ')) AS has_clean_codes,
           year = year(fl_date) AND quarter = quarter(fl_date) AND month = month(fl_date) AS month_matches_date,
           day_of_month = day(fl_date) AND day_of_week = isodow(fl_date) AS day_matches_date,
           CASE WHEN cancelled = 1 THEN arr_delay IS NULL END AS cancelled_has_no_delay,
           CASE WHEN cancelled = 0 AND diverted = 0 THEN arr_delay IS NOT NULL END AS arrived_has_delay,
           arr_del15 = CAST(arr_delay >= 15 AS INTEGER) AS late_flag_matches_delay
    FROM flights
)
SELECT load_month, rule_name, count(holds) AS n_checked, count(*) FILTER (NOT holds) AS n_violations
FROM verdicts UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE (load_month))))
GROUP BY load_month, rule_name
"""

FLIGHTS_UPSERT = f"""
WITH reports AS (
    SELECT fl_date, {code("op_carrier")} AS op_carrier, op_carrier_fl_num, {code("origin")} AS origin,
           arr_delay, cancelled, loaded_at
    FROM flights
)
SELECT *, {_upsert_outcome_sql("2020-01-01", "OVER flight")}
FROM reports
WHERE fl_date IS NOT NULL AND op_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin IS NOT NULL
WINDOW flight AS (PARTITION BY fl_date, op_carrier, op_carrier_fl_num, origin)
QUALIFY row_number() OVER (flight ORDER BY loaded_at DESC, arr_delay DESC NULLS LAST, cancelled DESC NULLS LAST) = 1
"""

MATERIALIZED_INCREMENTAL_REFRESH = f"""
SELECT origin, dest, op_carrier, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay, {_upsert_outcome_sql("2021-01-01")}
FROM flights WHERE {_HAS_ARRIVED} GROUP BY origin, dest, op_carrier
"""

AIRPORT_DIMENSION = f"""
WITH mentions AS (
    SELECT {code("origin")} AS airport_code, origin_city_name AS city, fl_date, true AS departs FROM flights
    UNION ALL SELECT {code("dest")}, dest_city_name, fl_date, false FROM flights
)
SELECT airport_code, first(city ORDER BY fl_date DESC NULLS LAST, city DESC) FILTER (city IS NOT NULL) AS city_name,
       airport_name, hub_size, count(*) FILTER (departs) AS n_departures, count(*) FILTER (NOT departs) AS n_arrivals
FROM mentions LEFT JOIN airports USING (airport_code) WHERE airport_code IS NOT NULL
GROUP BY airport_code, airport_name, hub_size
"""

CARRIER_MONTHLY_KPIS = f"""
SELECT year, month, op_carrier, carrier_name, count(*) AS n_flights,
       count(*) FILTER (cancelled = 1) AS n_cancelled, count(*) FILTER (diverted = 1) AS n_diverted,
       avg(arr_delay) FILTER ({_HAS_ARRIVED}) AS avg_arr_delay,
       count(*) FILTER ({_HAS_ARRIVED} AND arr_delay < 15) / nullif(count(*) FILTER ({_HAS_ARRIVED}), 0) AS on_time_share
FROM flights LEFT JOIN carriers USING (op_carrier) GROUP BY ALL
"""

DELAY_CALENDAR_ROLLUP = """
SELECT 'month' AS period_level, year, quarter, month, count(*) AS n_rows, avg(arr_delay) AS avg_delay
FROM flights GROUP BY year, quarter, month
UNION ALL SELECT 'quarter', year, quarter, NULL, count(*), avg(arr_delay) FROM flights GROUP BY year, quarter
UNION ALL SELECT 'year', year, NULL, NULL, count(*), avg(arr_delay) FROM flights GROUP BY year
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), avg(arr_delay) FROM flights HAVING count(*) > 0
"""

MARKET_CARRIER_RANKING = f"""
WITH arrivals AS (
    SELECT year, quarter, origin, dest, op_carrier, arr_delay FROM flights WHERE {_HAS_ARRIVED} AND op_carrier IS NOT NULL
)
SELECT *, rank() OVER (PARTITION BY year, quarter, origin, dest ORDER BY avg_arr_delay) AS delay_rank
FROM (SELECT * EXCLUDE (arr_delay), count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay FROM arrivals GROUP BY ALL)
JOIN (SELECT year, quarter, origin, dest, avg(arr_delay) AS market_avg_delay FROM arrivals GROUP BY ALL)
USING (year, quarter, origin, dest)
"""

ORIGIN_ROLLING_DELAY = f"""
SELECT DISTINCT origin, fl_date, count(*) OVER today AS n_flights, avg(arr_delay) OVER today AS avg_delay,
       count(*) OVER span AS n_flights_7d, avg(arr_delay) OVER span AS avg_delay_7d
FROM flights WHERE {_HAS_ARRIVED} AND origin IS NOT NULL AND fl_date IS NOT NULL
WINDOW today AS (PARTITION BY origin, fl_date),
       span AS (PARTITION BY origin ORDER BY fl_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

AIRCRAFT_KNOCK_ON_DELAY = f"""
WITH legs AS (
    SELECT * FROM flights
    WHERE tail_num IS NOT NULL AND fl_date IS NOT NULL AND crs_dep_time IS NOT NULL
    QUALIFY cancelled = 0 AND row_number() OVER (PARTITION BY tail_num, fl_date, crs_dep_time
        ORDER BY loaded_at DESC, arr_delay DESC, cancelled DESC, dep_delay DESC, op_carrier DESC NULLS LAST) = 1
)
SELECT {code("leg.op_carrier")} AS op_carrier,
       CASE WHEN earlier.arr_delay >= 15 THEN 'late' WHEN earlier.arr_delay < 15 THEN 'on_time'
            WHEN earlier.tail_num IS NOT NULL THEN 'unknown' ELSE 'none' END AS inbound,
       count(*) AS n_flights, avg(leg.dep_delay) AS avg_dep_delay,
       count(*) FILTER (leg.dep_delay >= 15) / count(*) AS late_departure_share
FROM legs AS leg ASOF LEFT JOIN legs AS earlier
    ON leg.tail_num = earlier.tail_num AND leg.fl_date = earlier.fl_date AND leg.crs_dep_time > earlier.crs_dep_time
WHERE leg.dep_delay IS NOT NULL
GROUP BY ALL
"""

HUB_ROUTE_HOPS = f"""
WITH RECURSIVE routes AS (
    SELECT DISTINCT year, {code("origin")} AS here, {code("dest")} AS there
    FROM flights WHERE cancelled = 0 AND year IS NOT NULL AND here IS NOT NULL AND there IS NOT NULL
), places AS (
    SELECT year, here AS airport_code FROM routes UNION SELECT year, there FROM routes
), rings AS (
    SELECT year, CAST(0 AS BIGINT) AS n_hops, ['SEA'] AS ring, ['SEA'] AS seen FROM places WHERE airport_code = 'SEA'
    UNION ALL
    SELECT year, n_hops + 1, list(DISTINCT there), list_concat(seen, list(DISTINCT there))
    FROM rings JOIN routes USING (year) WHERE list_contains(ring, here) AND NOT list_contains(seen, there)
    GROUP BY year, n_hops, seen
), reached AS (
    SELECT year, unnest(ring) AS airport_code, n_hops FROM rings
), ways_in AS (
    SELECT routes.year, there AS airport_code, n_hops + 1 AS n_hops, min(here) AS previous_airport
    FROM routes JOIN reached ON reached.year = routes.year AND reached.airport_code = here
    GROUP BY routes.year, there, reached.n_hops
)
SELECT year, airport_code, n_hops, previous_airport
FROM places LEFT JOIN reached USING (year, airport_code) LEFT JOIN ways_in USING (year, airport_code, n_hops)
"""

ARRIVAL_DELAY_FIT = f"""
WITH points AS (
    SELECT {code("op_carrier")} AS op_carrier, CAST(dep_delay AS HUGEINT) AS x, CAST(taxi_out AS HUGEINT) AS z,
           CAST(arr_delay AS HUGEINT) AS y
    FROM flights WHERE {_HAS_ARRIVED} AND dep_delay IS NOT NULL AND taxi_out IS NOT NULL
), spreads AS (
    SELECT op_carrier, count(*) AS n, avg(x) AS mean_x, avg(z) AS mean_z, avg(y) AS mean_y,
           n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(z * z) - sum(z) * sum(z) AS zz,
           n * sum(x * z) - sum(x) * sum(z) AS xz, n * sum(x * y) - sum(x) * sum(y) AS xy,
           n * sum(z * y) - sum(z) * sum(y) AS zy
    FROM points GROUP BY op_carrier
), fits AS (
    SELECT op_carrier, CASE WHEN n >= 30 THEN nullif(xx * zz - xz * xz, 0) END AS determinant,
           (zz * xy - xz * zy) / determinant AS dep_delay_weight, (xx * zy - xz * xy) / determinant AS taxi_out_weight,
           mean_y - dep_delay_weight * mean_x - taxi_out_weight * mean_z AS intercept
    FROM spreads
)
SELECT op_carrier, count(*) AS n_flights, intercept, dep_delay_weight, taxi_out_weight,
       sqrt(avg(pow(y - intercept - dep_delay_weight * x - taxi_out_weight * z, 2))) AS rmse
FROM points JOIN fits USING (op_carrier) GROUP BY ALL
"""
