"""DuckDB statements that state what the feature-table reports return.

View: ``image_vectors``. ``_VALID`` is the usable-row rule: label 0 or 1 and
exactly 1,280 values, none null, NaN or infinite.
"""

_VALID = """
valid AS (
  SELECT * FROM image_vectors
  WHERE label IN (0, 1) AND len(features) = 1280
    AND list_count(features) = 1280
    AND NOT list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x)))
)
"""

_CELLS = "WITH " + _VALID + """,
cells AS (
  SELECT label, unnest(generate_series(0, 1279)) AS dim, unnest(features)::DOUBLE AS v FROM valid
)
"""

QUARANTINE_SQL = """
SELECT image_id, embedded_at, reason FROM (
  SELECT image_id, embedded_at,
    CASE WHEN label IS NULL THEN 'null_label'
         WHEN label NOT IN (0, 1) THEN 'bad_label'
         WHEN features IS NULL OR len(features) <> 1280 THEN 'wrong_width'
         WHEN list_count(features) <> len(features) THEN 'null_value'
         WHEN list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x))) THEN 'not_finite'
    END AS reason
  FROM image_vectors
) WHERE reason IS NOT NULL
"""

MERGED_SQL = """
SELECT image_id, r.source_path, r.backbone, r.features, r.label, r.embedded_at FROM (
  SELECT image_id, arg_max(struct_pack(source_path, backbone, features, label, embedded_at), embedded_at) AS r
  FROM image_vectors GROUP BY image_id
)
"""

COLUMN_STATS_SQL = _CELLS + """
SELECT dim::INTEGER AS dim, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
  avg(CASE WHEN v = 0 THEN 1.0 ELSE 0.0 END) AS zero_fraction
FROM cells GROUP BY dim
"""

TOP_DISCRIMINATIVE_SQL = _CELLS + """,
m AS (
  SELECT dim, avg(v) FILTER (WHERE label = 1) AS mean_real, avg(v) FILTER (WHERE label = 0) AS mean_fake
  FROM cells GROUP BY dim
),
d AS (SELECT dim, mean_real, mean_fake, mean_real - mean_fake AS diff FROM m)
SELECT rank::INTEGER AS rank, dim::INTEGER AS dim, mean_real, mean_fake, diff FROM (
  SELECT *, row_number() OVER (ORDER BY abs(diff) DESC, dim) AS rank FROM d
) WHERE rank <= 20
"""

_CURRENT_VALID = """
WITH cur AS (
  SELECT image_id, arg_max(struct_pack(features, label), embedded_at) AS r FROM image_vectors GROUP BY image_id
),
c AS (
  SELECT image_id, list_transform(r.features, lambda x: x::DOUBLE) AS f FROM cur
  WHERE r.label IN (0, 1) AND len(r.features) = 1280 AND list_count(r.features) = 1280
    AND NOT list_bool_or(list_transform(r.features, lambda x: isnan(x) OR isinf(x)))
)
"""

NEAR_DUPLICATE_SQL = _CURRENT_VALID + """,
s AS (
  SELECT a.image_id AS image_id_a, b.image_id AS image_id_b,
    CASE WHEN sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f)) = 0 THEN 0.0
         ELSE list_dot_product(a.f, b.f) / (sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f)))
    END AS similarity
  FROM c a JOIN c b ON a.image_id < b.image_id
)
SELECT * FROM s WHERE similarity >= 0.98
"""

NEAREST_NEIGHBORS_SQL = _CURRENT_VALID + """,
d AS (
  SELECT a.image_id, b.image_id AS neighbor_id,
    sqrt(list_sum(list_transform(list_zip(a.f, b.f), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
  FROM c a JOIN c b ON a.image_id <> b.image_id
)
SELECT image_id, rank::INTEGER AS rank, neighbor_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY distance, neighbor_id) AS rank FROM d
) WHERE rank <= 5
"""

LABEL_DISTRIBUTION_SQL = "SELECT label, count(*) AS rows FROM image_vectors GROUP BY label"

FEATURE_DRIFT_SQL = "WITH " + _VALID + """,
cells AS (
  SELECT backbone, CAST(embedded_at AS DATE) AS d, unnest(generate_series(0, 1279)) AS dim,
    unnest(features)::DOUBLE AS v
  FROM valid
),
daily AS (SELECT backbone, d, dim, avg(v) AS m FROM cells GROUP BY backbone, d, dim),
overall AS (SELECT backbone, dim, avg(v) AS m FROM cells GROUP BY backbone, dim),
shift AS (
  SELECT daily.backbone, d, sqrt(sum((daily.m - overall.m) * (daily.m - overall.m))) AS s
  FROM daily JOIN overall ON daily.backbone = overall.backbone AND daily.dim = overall.dim
  GROUP BY daily.backbone, d
),
norms AS (
  SELECT backbone, CAST(embedded_at AS DATE) AS d, count(*) AS n,
    avg(sqrt(list_sum(list_transform(features, lambda x: x::DOUBLE * x::DOUBLE)))) AS nm
  FROM valid GROUP BY backbone, d
)
SELECT norms.backbone, norms.d AS embedded_day, n AS rows, nm AS mean_norm, s AS mean_shift
FROM norms JOIN shift ON norms.backbone = shift.backbone AND norms.d = shift.d
"""
