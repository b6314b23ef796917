"""DuckDB statements for the scoring reports that SQL can state exactly."""

BATCH_SCORE_SQL = """
WITH cur AS (
  SELECT image_id, arg_max(struct_pack(features, label), embedded_at) AS r FROM image_vectors GROUP BY image_id
),
v AS (
  SELECT image_id, r.label AS label, list_transform(r.features, lambda x: x::DOUBLE) AS f FROM cur
  WHERE len(r.features) = 1280 AND list_count(r.features) = 1280
    AND NOT list_bool_or(list_transform(r.features, lambda x: isnan(x) OR isinf(x)))
),
s AS (
  SELECT w.model_run, v.image_id, v.label, w.threshold,
    1 / (1 + exp(-(list_dot_product(w.coefficients, v.f) + w.intercept))) AS p_real
  FROM v JOIN classifier_weights w ON len(w.coefficients) = len(v.f)
)
SELECT model_run, image_id, label, 1 - p_real AS p_fake, p_real,
  CASE WHEN p_real > threshold THEN 1.0 ELSE 0.0 END AS prediction,
  100 * greatest(p_real, 1 - p_real) AS confidence
FROM s
"""

WORD_COUNT_SQL = r"""
WITH w AS (
  SELECT unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM documents WHERE text IS NOT NULL
)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
"""
