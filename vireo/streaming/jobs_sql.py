"""DuckDB statements for the final results of the streaming jobs (whole tables read)."""

from vireo.operators.flights_sql import _LINES

MONTHLY_MEANS_SQL = _LINES + """
SELECT m AS month, count(*) AS flights, avg(dep) AS avg_dep_delay, avg(arr) AS avg_arr_delay
FROM v WHERE is_valid GROUP BY m
"""

VECTOR_SCORES_SQL = """
WITH m AS (SELECT * FROM classifier_weights ORDER BY trained_at DESC LIMIT 1),
v AS (
  SELECT image_id, embedded_at, label, list_transform(features, lambda x: x::DOUBLE) AS f FROM image_vectors
  WHERE len(features) = 1280 AND list_count(features) = 1280
    AND NOT list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x)))
),
s AS (
  SELECT v.image_id, v.embedded_at, v.label, m.threshold,
    1 / (1 + exp(-(list_dot_product(m.coefficients, v.f) + m.intercept))) AS p_real
  FROM v JOIN m ON len(m.coefficients) = len(v.f)
)
SELECT image_id, embedded_at, label, p_real, CASE WHEN p_real > threshold THEN 1.0 ELSE 0.0 END AS prediction
FROM s
"""

DAILY_ARRIVALS_SQL = r"""
WITH f AS (
  SELECT path, length, CAST(modification_time AS DATE) AS day,
    try_strptime(regexp_extract(path, '/data/incoming/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d')::DATE AS arrived
  FROM image_files
  WHERE lower(path) LIKE '%.jpg' OR lower(path) LIKE '%.jpeg' OR lower(path) LIKE '%.png'
)
SELECT day, count(*) AS files, sum(length)::BIGINT AS bytes,
  count(*) FILTER (WHERE arrived - day > 1) AS late_files,
  count(*) FILTER (WHERE contains(path, '/review/')) AS reviewed
FROM f GROUP BY day
"""
