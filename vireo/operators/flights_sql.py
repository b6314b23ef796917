"""DuckDB statements that state what each flight report returns.

Each constant is a self-contained query over a view named ``flight_records``
(the raw extract lines). Tests run them next to the Spark jobs and compare.
"""


def _t(col: str) -> str:
    """DuckDB text of a field with characters up to U+0020 stripped at both ends."""
    return rf"regexp_replace({col}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _m(expr: str, pattern: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '{pattern}'), false)"


_DEC = r"-?[0-9]+(\.[0-9]+)?"

# Shared prefix: trimmed fields, header flag, validity flags and typed values.
_LINES_TEMPLATE = f"""
WITH l AS (
  SELECT src_file, line_no, year, month, day_of_month, day_of_week, unique_carrier, tail_num, origin, dest,
    arr_delay, dep_delay, dep_time,
    cancelled, diverted, taxi_out, crs_dep_time, crs_arr_time, carrier_delay, weather_delay,
    nas_delay, security_delay, late_aircraft_delay,
    (year IS NULL OR {_t('year')} = 'Year') AS is_header,
    {_t('year')} AS ty, {_t('month')} AS tm, {_t('dep_delay')} AS tdep, {_t('arr_delay')} AS tarr,
    {_t('day_of_month')} AS tday,
    nullif(upper({_t('unique_carrier')}), '') AS carrier,
    nullif(upper({_t('origin')}), '') AS u_origin,
    nullif(upper({_t('dest')}), '') AS u_dest,
    {_t('cancelled')} AS tcan, {_t('diverted')} AS tdiv
  FROM __SOURCE__
), v AS (
  SELECT *,
    (NOT is_header AND {_m('tm', '[0-9]+')} AND {_m('tdep', _DEC)} AND {_m('tarr', _DEC)}) AS is_valid,
    {_m('ty', '[0-9]{4}')} AS year4,
    TRY_CAST(tm AS INTEGER) AS m, TRY_CAST(ty AS INTEGER) AS y,
    TRY_CAST(tdep AS DOUBLE) AS dep, TRY_CAST(tarr AS DOUBLE) AS arr
  FROM l
)
"""
_LINES = _LINES_TEMPLATE.replace("__SOURCE__", "flight_records")
# Same prefix over distinct lines (every column compared).
_DISTINCT_LINES = _LINES_TEMPLATE.replace("__SOURCE__", "(SELECT DISTINCT * FROM flight_records)")

FLIGHT_DELAY_REPORT_SQL = _LINES + """
, r AS (
  SELECT m AS month, avg(dep) AS avg_dep_delay, avg(arr) AS avg_arr_delay
  FROM v WHERE is_valid AND starts_with(src_file, '200') AND ends_with(src_file, '.csv')
  GROUP BY m
)
SELECT month, avg_dep_delay, avg_arr_delay,
  round(avg_dep_delay, 2) AS avg_dep_delay_2, round(avg_arr_delay, 2) AS avg_arr_delay_2,
  row_number() OVER (ORDER BY avg_dep_delay, month IS NULL, month) = 1 AS is_min_dep,
  row_number() OVER (ORDER BY avg_arr_delay, month IS NULL, month) = 1 AS is_min_arr
FROM r
"""

LINE_AUDIT_SQL = _LINES + """
SELECT src_file, count(*) AS lines,
  count(*) FILTER (WHERE is_header) AS header_lines,
  count(*) FILTER (WHERE NOT is_header AND NOT is_valid) AS invalid_lines,
  count(*) FILTER (WHERE is_valid) AS valid_lines,
  count(*) FILTER (WHERE is_valid AND ty <> substr(src_file, 1, 4)) AS other_year_lines
FROM v GROUP BY src_file
"""

REPEAT_REPORT_SQL = """
WITH d AS (SELECT src_file, count(*) AS n FROM flight_records GROUP BY ALL)
SELECT src_file, sum(n)::BIGINT AS lines, count(*) AS distinct_lines,
  (sum(n) - count(*))::BIGINT AS repeated_lines
FROM d GROUP BY src_file
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(
    ["src_file", "line_no", "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time",
     "arr_time", "crs_arr_time", "unique_carrier", "flight_num", "tail_num", "actual_elapsed_time",
     "crs_elapsed_time", "air_time", "arr_delay", "dep_delay", "origin", "dest", "distance", "taxi_in",
     "taxi_out", "cancelled", "cancellation_code", "diverted", "carrier_delay", "weather_delay",
     "nas_delay", "security_delay", "late_aircraft_delay"]))

DELAY_BY_YEAR_MONTH_SQL = _LINES + """
SELECT y AS year, m AS month, count(*) AS flights, avg(dep) AS avg_dep_delay, avg(arr) AS avg_arr_delay
FROM v WHERE is_valid AND year4 GROUP BY y, m
"""

DELAY_BY_CARRIER_MONTH_SQL = _LINES + """
SELECT carrier, m AS month, count(*) AS flights, avg(dep) AS avg_dep_delay, avg(arr) AS avg_arr_delay
FROM v WHERE is_valid GROUP BY carrier, m
"""

DELAY_BY_DAY_OF_WEEK_SQL = _LINES + f"""
SELECT CASE WHEN {_m(_t('day_of_week'), '-?[0-9]+')} THEN TRY_CAST({_t('day_of_week')} AS INTEGER) END
    AS day_of_week,
  count(*) AS flights, avg(dep) AS avg_dep_delay, avg(arr) AS avg_arr_delay,
  avg(CASE WHEN arr >= 15 THEN 1.0 ELSE 0.0 END) AS late_arrival_share
FROM v WHERE is_valid GROUP BY 1
"""

_CRS_DEP = f"CASE WHEN {_m(_t('crs_dep_time'), '-?[0-9]+')} THEN TRY_CAST({_t('crs_dep_time')} AS INTEGER) END"

DELAY_BY_DEPARTURE_HOUR_SQL = _LINES + f"""
, h AS (SELECT *, {_CRS_DEP} AS t FROM v WHERE is_valid)
SELECT CASE WHEN t BETWEEN 0 AND 2400 AND t % 100 < 60 THEN CAST((t // 100) % 24 AS INTEGER) END AS dep_hour,
  count(*) AS flights, avg(dep) AS avg_dep_delay, avg(arr) AS avg_arr_delay,
  avg(CASE WHEN dep >= 15 THEN 1.0 ELSE 0.0 END) AS late_departure_share
FROM h GROUP BY 1
"""

DELAY_BY_ORIGIN_SQL = _LINES + f"""
SELECT u_origin AS origin, count(*) AS flights, avg(dep) AS avg_dep_delay,
  avg(CASE WHEN dep > 15 THEN 1.0 ELSE 0.0 END) AS late_share,
  avg(CASE WHEN {_m(_t('taxi_out'), '[0-9]+')} THEN TRY_CAST({_t('taxi_out')} AS DOUBLE) END) AS avg_taxi_out
FROM v WHERE is_valid GROUP BY u_origin
"""

ROUTE_DELAY_TOP_SQL = _LINES + """
, r AS (
  SELECT u_origin AS origin, u_dest AS dest, count(*) AS flights, avg(arr) AS avg_arr_delay,
    avg(dep) AS avg_dep_delay
  FROM v WHERE is_valid AND u_origin IS NOT NULL AND u_dest IS NOT NULL
  GROUP BY u_origin, u_dest HAVING count(*) >= 20
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_arr_delay DESC, origin, dest) AS INTEGER) AS rank,
    origin, dest, flights, avg_arr_delay, avg_dep_delay FROM r
) WHERE rank <= 20
"""

CANCELLATION_RATE_SQL = _LINES + f"""
SELECT carrier, m AS month, count(*) AS scheduled, count(*) FILTER (WHERE tcan = '1') AS cancelled,
  count(*) FILTER (WHERE tcan = '1') / count(*) AS cancel_rate
FROM v WHERE NOT is_header AND {_m('tm', '[0-9]+')} AND tcan IN ('0', '1')
GROUP BY carrier, m
"""

CARRIER_ROUTE_SHARE_SQL = _LINES + f"""
, c AS (
  SELECT y AS year, m AS month, u_origin AS origin, u_dest AS dest, carrier, count(*) AS flights
  FROM v
  WHERE NOT is_header AND year4 AND {_m('tm', '[0-9]+')} AND tcan IN ('0', '1')
    AND u_origin IS NOT NULL AND u_dest IS NOT NULL AND carrier IS NOT NULL
  GROUP BY y, m, u_origin, u_dest, carrier
)
SELECT year, month, origin, dest, carrier, flights,
  sum(flights) OVER r AS route_flights, flights / sum(flights) OVER r AS share,
  CAST(rank() OVER (PARTITION BY year, month, origin, dest ORDER BY flights DESC) AS INTEGER) AS carrier_rank
FROM c WINDOW r AS (PARTITION BY year, month, origin, dest)
"""

ON_TIME_RATE_SQL = _LINES + """
SELECT carrier, m AS month, count(*) AS flights, count(*) FILTER (WHERE arr < 15) AS on_time,
  count(*) FILTER (WHERE arr < 15) / count(*) AS on_time_rate
FROM v WHERE is_valid AND tcan = '0' AND tdiv = '0'
GROUP BY carrier, m
"""

CARRIER_RANK_SQL = _LINES + """
, c AS (
  SELECT y AS year, m AS month, carrier, count(*) AS flights, avg(arr) AS avg_arr_delay
  FROM v WHERE is_valid AND year4 AND carrier IS NOT NULL GROUP BY y, m, carrier
)
SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY avg_arr_delay) AS INTEGER) AS rank FROM c
"""

WORST_DAY_SQL = _LINES + f"""
, d AS (
  SELECT y AS year, m AS month, TRY_CAST(tday AS INTEGER) AS day, count(*) AS flights,
    avg(dep) AS avg_dep_delay
  FROM v WHERE is_valid AND year4 AND {_m('tday', '[0-9]+')}
  GROUP BY y, m, TRY_CAST(tday AS INTEGER)
)
SELECT year, month, day, flights, avg_dep_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY avg_dep_delay DESC, day) AS rn FROM d
) WHERE rn = 1
"""

_DATE = f"""CASE WHEN year4 AND {_m('tm', '[0-9]+')} AND {_m('tday', '[0-9]+')}
  THEN TRY_CAST(try_strptime(ty || '-' || TRY_CAST(tm AS INTEGER) || '-' || TRY_CAST(tday AS INTEGER), '%Y-%m-%d') AS DATE) END"""

ROLLING_7DAY_SQL = _LINES + f"""
, d AS (
  SELECT u_origin AS origin, {_DATE} AS flight_date, dep FROM v WHERE is_valid AND year4
), g AS (
  SELECT origin, flight_date, count(*) AS flights_day, sum(dep) AS dep_sum
  FROM d WHERE origin IS NOT NULL AND flight_date IS NOT NULL GROUP BY origin, flight_date
)
SELECT a.origin, a.flight_date, a.flights_day, sum(b.flights_day)::BIGINT AS flights_7d,
  sum(b.dep_sum) / sum(b.flights_day) AS avg_dep_delay_7d
FROM g a JOIN g b ON a.origin = b.origin
  AND b.flight_date BETWEEN a.flight_date - INTERVAL 6 DAY AND a.flight_date
GROUP BY a.origin, a.flight_date, a.flights_day
"""

_ROTATION = _DISTINCT_LINES + f"""
, dl AS (SELECT * FROM v WHERE NOT is_header),
rl AS (
  SELECT *, upper({_t('tail_num')}) AS ut, {_DATE.replace('year4', _m('ty', '[0-9]{4}'))} AS flight_date,
    TRY_CAST({_t('crs_dep_time')} AS INTEGER) AS crs_dep, TRY_CAST({_t('crs_arr_time')} AS INTEGER) AS crs_arr
  FROM dl WHERE tcan = '0' AND {_m(_t('crs_dep_time'), '[0-9]+')} AND {_m(_t('crs_arr_time'), '[0-9]+')}
), rot AS (
  SELECT * FROM rl WHERE flight_date IS NOT NULL AND {_m('ut', '[A-Z0-9]{3,8}')}
    AND regexp_matches(ut, '[A-Z]') AND regexp_matches(ut, '[1-9]')
)
"""

TAIL_DAILY_ROTATIONS_SQL = _ROTATION + """
SELECT ut AS tail_num, flight_date, count(*) AS legs, min(crs_dep) AS first_crs_dep,
  arg_max(crs_arr, (crs_dep, crs_arr)) AS last_crs_arr, count(DISTINCT u_origin) AS origins
FROM rot GROUP BY ut, flight_date
"""

TAIL_DELAY_PROPAGATION_SQL = _ROTATION + """
, legs AS (
  SELECT ut AS tail_num, flight_date,
    CAST(row_number() OVER w AS INTEGER) AS leg,
    lag(u_dest) OVER w AS prev_dest, u_origin AS origin,
    lag(arr) OVER w AS prev_arr_delay, dep AS dep_delay
  FROM rot WHERE is_valid
  WINDOW w AS (PARTITION BY ut, flight_date ORDER BY crs_dep, src_file, line_no,
    dest NULLS FIRST, arr_delay NULLS FIRST, dep_delay NULLS FIRST, origin NULLS FIRST, dep_time NULLS FIRST)
)
SELECT * FROM legs WHERE leg >= 2
"""

DELAY_CAUSE_SQL = _LINES + f"""
, c AS (
  SELECT y, m, TRY_CAST({_t('carrier_delay')} AS BIGINT) AS c1, TRY_CAST({_t('weather_delay')} AS BIGINT) AS c2,
    TRY_CAST({_t('nas_delay')} AS BIGINT) AS c3, TRY_CAST({_t('security_delay')} AS BIGINT) AS c4,
    TRY_CAST({_t('late_aircraft_delay')} AS BIGINT) AS c5
  FROM v WHERE NOT is_header AND year4 AND {_m('tm', '[0-9]+')}
    AND {_m(_t('carrier_delay'), '[0-9]+')} AND {_m(_t('weather_delay'), '[0-9]+')}
    AND {_m(_t('nas_delay'), '[0-9]+')} AND {_m(_t('security_delay'), '[0-9]+')}
    AND {_m(_t('late_aircraft_delay'), '[0-9]+')}
)
SELECT y AS year, m AS month, count(*) AS flights, sum(c1)::BIGINT AS carrier_minutes,
  sum(c2)::BIGINT AS weather_minutes, sum(c3)::BIGINT AS nas_minutes, sum(c4)::BIGINT AS security_minutes,
  sum(c5)::BIGINT AS late_aircraft_minutes, (sum(c1) + sum(c2) + sum(c3) + sum(c4) + sum(c5))::BIGINT AS total_minutes,
  CASE WHEN sum(c1) + sum(c2) + sum(c3) + sum(c4) + sum(c5) <> 0
    THEN sum(c5) / (sum(c1) + sum(c2) + sum(c3) + sum(c4) + sum(c5)) END AS late_aircraft_share
FROM c GROUP BY y, m
"""
