"""Expected results of the lake queries, as DuckDB SQL over the lines table instead of the staged files."""

from tarnhouse.queries.shared_sql import (
    DIRECTORY,
    CSV_FIELDS,
    LAKE_CTES,
    day,
    lenient_int_sql,
)

_TABLE_COLUMNS = """file_path, year, quarter, month, day_of_month, day_of_week, fl_date, op_carrier, origin, dest,
    arr_delay, cancelled"""
_MARKET_COLUMNS = "year, quarter, op_carrier, dest, origin, arr_delay"
_IS_BEFORE_CUTOFF = "file_time < '2021-05-01'"
_IN_FIRST_QUARTER_2019 = "year = 2019 AND (layout = 'flat' OR quarter = 'Q1')"

STAGE_LISTING = f"""
SELECT file_path, {DIRECTORY} AS directory, split_part(file_path, '/', -1) AS file_name,
       date_trunc('second', max(modified_at)) AS modified_at, file_path LIKE '%.gz' AS compressed,
       CASE WHEN NOT compressed THEN CAST(sum(strlen(line_text) + 1) AS BIGINT) END AS plain_bytes
FROM lake_lines WHERE file_path LIKE 'otp/%' GROUP BY file_path
"""

CSV_RAW_RECORDS = (
    f"{LAKE_CTES} SELECT file_path, list_resize(f, 48) AS raw_fields FROM records"
)

EXTERNAL_TABLES_SETUP = f"""{LAKE_CTES}
SELECT 'flat' AS layout, count(*) AS n_files, CAST(0 AS BIGINT) AS n_refused, (SELECT count(*) FROM flat) AS n_rows
FROM files
UNION ALL
SELECT 'coarse', count(path_year), count(*) - count(path_year), (SELECT count(*) FROM coarse) FROM files
UNION ALL
SELECT 'fine', count(path_year + path_month), count(*) - count(path_year + path_month), (SELECT count(*) FROM fine)
FROM files
"""

EXTERNAL_FLAT = f"{LAKE_CTES} SELECT {_TABLE_COLUMNS} FROM flat"

EXTERNAL_COARSE = f"{LAKE_CTES} SELECT {_TABLE_COLUMNS} FROM coarse"

EXTERNAL_FINE = f"{LAKE_CTES} SELECT {_TABLE_COLUMNS} FROM fine"

EXTERNAL_REFRESH = f"""{LAKE_CTES}, states AS (
    SELECT CAST(1 AS BIGINT) AS state_no, * FROM all_layouts WHERE {_IS_BEFORE_CUTOFF}
    UNION ALL SELECT 2, * FROM all_layouts
    UNION ALL SELECT 3, * FROM all_layouts WHERE year_text <> '2018'
)
SELECT state_no, layout, year, month, count(*) AS n_rows, CAST(sum(arr_delay) AS BIGINT) AS delay_sum
FROM states GROUP BY ALL
"""

EXISTING_LAKE_TAKEOVER = f"""{LAKE_CTES}, opened AS (
    SELECT directory, (SELECT count(*) FROM files WHERE files.directory = flat.directory) AS n_files,
           count(*) AS flat_rows, count(path_year) AS coarse_rows, count(path_year + path_month) AS fine_rows,
           CAST(sum(arr_delay) AS BIGINT) AS delay_sum
    FROM flat GROUP BY directory
)
SELECT 'opened' AS phase, * FROM opened
UNION ALL SELECT 'refreshed', * FROM opened WHERE directory <> 'otp/year=2019/quarter=Q1/month=2'
UNION ALL
SELECT 'refreshed', 'otp/year=2019/quarter=Q1/month=2', NULL, count(*), count(*), count(*),
       CAST(sum(arr_delay) AS BIGINT)
FROM flights WHERE year = 2019 AND quarter = 1 AND month = 2 HAVING count(*) > 0
"""

LAYOUT_DETAIL_QUERY = f"""{LAKE_CTES}
SELECT layout, year, quarter, month, origin, dest, op_carrier, arr_delay
FROM all_layouts WHERE {_IN_FIRST_QUARTER_2019} AND month = 2 AND cancelled = 0
"""

LAYOUT_DELAY_SUMMARY = f"""{LAKE_CTES}
SELECT layout, count(year) AS n_rows, avg(arr_delay) AS avg_delay
FROM layouts LEFT JOIN (SELECT * FROM all_layouts WHERE {_IN_FIRST_QUARTER_2019} AND month = 1) USING (layout)
GROUP BY layout
"""

LAYOUT_PRUNING_REPORT = f"""{LAKE_CTES}, runs AS (
    SELECT 'detail' AS query_name, layout, 2 AS wanted FROM layouts UNION ALL SELECT 'summary', layout, 1 FROM layouts
), needed AS (
    SELECT query_name, layout, wanted, file_path, directory
    FROM runs LEFT JOIN files ON layout = 'flat'
        OR path_year = 2019 AND quarter_text = 'Q1' AND (layout = 'coarse' OR path_month = wanted)
)
SELECT query_name, layout, count(DISTINCT needed.directory) AS n_directories, count(DISTINCT file_path) AS n_files,
       count(line_no) AS candidate_rows,
       count(*) FILTER (year = 2019 AND month = wanted AND (query_name = 'summary' OR cancelled = 0)) AS result_rows
FROM needed LEFT JOIN all_layouts USING (layout, file_path)
GROUP BY query_name, layout
"""

MARKET_MART_BUILD = f"""{LAKE_CTES}
SELECT dest, op_carrier, avg(arr_delay) AS avg_arr_delay,
       row_number() OVER (ORDER BY dest, op_carrier NULLS LAST) AS sort_position
FROM market GROUP BY dest, op_carrier
"""

MARKET_LIVE_AVERAGES = f"""{LAKE_CTES}
SELECT dest, op_carrier, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay FROM market GROUP BY dest, op_carrier
"""

MARKET_VIEW = f"{LAKE_CTES} SELECT {_MARKET_COLUMNS} FROM market"

MARKET_SNAPSHOT = (
    f"{LAKE_CTES} SELECT {_MARKET_COLUMNS} FROM market WHERE {_IS_BEFORE_CUTOFF}"
)

VIEW_VS_MATERIALIZED = f"""{LAKE_CTES}
SELECT phase, dest, op_carrier, avg(arr_delay) AS live_avg_delay,
       avg(arr_delay) FILTER (phase = 'rebuilt' OR {_IS_BEFORE_CUTOFF}) AS stored_avg_delay,
       coalesce(abs(live_avg_delay - stored_avg_delay) <= 1e-9, false) AS agrees
FROM (SELECT unnest(['stale', 'rebuilt']) AS phase, * FROM market)
GROUP BY phase, dest, op_carrier
"""

STREAM_MARKET_AVERAGES = f"""{LAKE_CTES}
SELECT dest, op_carrier, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay, max(modified_at) AS last_modified_at
FROM market GROUP BY dest, op_carrier
"""

MARKET_YEAR_OVER_YEAR = f"""{LAKE_CTES}, routes AS (
    SELECT origin, dest, year, quarter, count(*) AS n_flights, sum(arr_delay) / count(*) AS avg_arr_delay
    FROM coarse WHERE cancelled = 0 AND arr_delay IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(earlier.n_flights, 0) AS prior_flights, earlier.avg_arr_delay AS prior_avg_delay,
       CASE WHEN this.avg_arr_delay < earlier.avg_arr_delay THEN 'better'
            WHEN this.avg_arr_delay > earlier.avg_arr_delay THEN 'worse'
            WHEN this.avg_arr_delay = earlier.avg_arr_delay THEN 'same' END AS trend
FROM routes AS this LEFT JOIN routes AS earlier ON earlier.origin = this.origin AND earlier.dest = this.dest
    AND earlier.quarter = this.quarter AND earlier.year = this.year - 1
"""

CSV_FILE_AUDIT = f"""
WITH measured AS (
    SELECT *, len({CSV_FIELDS}) AS width, line_no <> 1 AND trim(line_text, ' ') <> '' AS is_record FROM lake_lines
)
SELECT line.file_path, any_value(head.width) AS header_width,
       count(*) FILTER (line.is_record) AS n_records,
       count(*) FILTER (line.line_no > 1 AND NOT line.is_record) AS n_blank,
       count(*) FILTER (line.is_record AND line.width < head.width) AS n_short,
       count(*) FILTER (line.is_record AND line.width > head.width) AS n_long,
       count(*) FILTER (line.is_record AND line.width < 48) AS n_incomplete,
       count(*) FILTER (line.is_record AND line.line_text = head.line_text) AS n_repeated_headers
FROM measured AS line
LEFT JOIN (SELECT * FROM measured WHERE line_no = 1 AND trim(line_text, ' ') <> '') AS head USING (file_path)
GROUP BY line.file_path
"""

LENIENT_CAST_REPORT = f"""{LAKE_CTES}, raw_values AS (
    SELECT unnest(['year', 'quarter', 'month', 'day_of_month', 'day_of_week', 'fl_date', 'arr_delay', 'cancelled'])
               AS column_name,
           unnest([f[1], f[2], f[3], f[4], f[5], f[6], f[43], f[48]]) AS raw_text
    FROM records
), cast_values AS (
    SELECT *, CASE WHEN column_name = 'fl_date' THEN CAST({day("raw_text")} AS VARCHAR)
                   ELSE CAST({lenient_int_sql("raw_text")} AS VARCHAR) END AS typed_text
    FROM raw_values WHERE raw_text IS NOT NULL
)
SELECT column_name, raw_text, typed_text, count(*) AS n_rows
FROM cast_values WHERE typed_text IS DISTINCT FROM raw_text GROUP BY ALL
"""

PARTITION_PATH_CHECK = f"""{LAKE_CTES}, checked AS (
    SELECT *, CASE WHEN path_month BETWEEN 1 AND 12 THEN 'Q' || (path_month + 2) // 3 END AS proper_quarter FROM files
)
SELECT file_path, year_text, quarter_text, month_text,
       CASE WHEN path_year IS NULL THEN 'bad_year'
            WHEN path_month IS NULL THEN 'bad_month'
            WHEN proper_quarter IS NULL THEN 'no_such_month'
            WHEN NOT regexp_full_match(quarter_text, 'Q[1-4]') THEN 'bad_quarter'
            WHEN quarter_text <> proper_quarter THEN 'wrong_quarter'
            WHEN year_text LIKE '0%' OR month_text LIKE '0%' THEN 'padded'
            ELSE 'ok' END AS status,
       'year=' || path_year || '/quarter=' || proper_quarter || '/month=' || path_month AS proper_directory,
       path_year || proper_quarter || '_M' || path_month || '_OTP_' AS proper_prefix
FROM checked
"""

MISFILED_ROWS_REPORT = f"""{LAKE_CTES}
SELECT directory, year AS body_year, quarter AS body_quarter, month AS body_month,
       count(*) AS n_rows, count(DISTINCT file_path) AS n_files
FROM flat
WHERE path_year IS NOT NULL AND path_month IS NOT NULL
  AND (year <> path_year OR month <> path_month OR 'Q' || quarter <> quarter_text)
GROUP BY ALL
"""

LAKE_OVERLAP_REPORT = """
WITH placed AS (
    SELECT file_path, count(*) OVER (PARTITION BY file_path) AS n_records,
           first_value(file_path) OVER copies AS original_path, row_number() OVER copies AS copy_no
    FROM lake_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    WINDOW copies AS (PARTITION BY line_text ORDER BY modified_at, file_path, line_no)
)
SELECT file_path, original_path, count(*) AS n_surplus, count(*) / any_value(n_records) AS share_of_file
FROM placed WHERE copy_no > 1 GROUP BY file_path, original_path
"""

LAKE_TO_COLUMNAR = f"""{LAKE_CTES}
SELECT year(fl_date) AS flight_year, month(fl_date) AS flight_month, count(*) AS n_rows,
       count(*) FILTER (cancelled = 1) AS n_cancelled, CAST(sum(arr_delay) AS BIGINT) AS delay_sum
FROM (SELECT DISTINCT line_text, fl_date, cancelled, arr_delay FROM flat) GROUP BY ALL
"""

LAKE_FILE_STATISTICS = f"""{LAKE_CTES}
SELECT file_path, count(*) AS n_rows, count(*) FILTER (arr_delay IS NULL) AS n_null_delays,
       min(fl_date) AS min_date, max(fl_date) AS max_date, min(arr_delay) AS min_delay, max(arr_delay) AS max_delay,
       coalesce(min_date <= '2019-02-28' AND max_date >= '2019-02-01', false) AS must_read
FROM flat GROUP BY file_path
"""

LAKE_DATE_RANGE_QUERY = (
    f"{EXTERNAL_FLAT} WHERE fl_date BETWEEN '2019-02-01' AND '2019-02-28'"
)
