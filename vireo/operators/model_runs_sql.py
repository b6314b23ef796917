"""DuckDB statements that state what each model-run report returns.

Views: ``scored_images`` (stored predictions) and ``image_vectors``.
"""

_LABELLED = """
WITH d AS (SELECT DISTINCT * FROM scored_images),
s AS (SELECT * FROM d WHERE label IS NOT NULL)
"""

_WITH_P = """
WITH d AS (SELECT DISTINCT * FROM scored_images),
s AS (SELECT *, probability[2] AS p FROM d WHERE label IS NOT NULL AND probability IS NOT NULL
      AND probability[2] IS NOT NULL)
"""

CONFUSION_MATRIX_SQL = _LABELLED + """
SELECT model_run, label, prediction, count(*) AS rows FROM s GROUP BY model_run, label, prediction
"""

_CLASS_RATES = _LABELLED + """
, k AS (SELECT DISTINCT model_run, label AS c FROM s),
st AS (
  SELECT k.model_run, k.c,
    count(*) FILTER (WHERE s.label = k.c) AS support,
    count(*) FILTER (WHERE s.prediction = k.c) AS predicted,
    count(*) FILTER (WHERE s.label = k.c AND s.prediction = k.c) AS true_positives
  FROM k JOIN s ON s.model_run = k.model_run GROUP BY k.model_run, k.c
),
r AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE true_positives / predicted END AS precision,
    true_positives / support AS recall FROM st
),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r)
"""

CLASSIFICATION_METRICS_SQL = _CLASS_RATES + """
SELECT model_run, sum(support)::BIGINT AS rows, sum(true_positives) / sum(support) AS accuracy,
  sum(support * precision) / sum(support) AS weighted_precision,
  sum(support * recall) / sum(support) AS weighted_recall,
  sum(support * f1) / sum(support) AS weighted_f1
FROM f GROUP BY model_run
"""

PER_CLASS_METRICS_SQL = _CLASS_RATES + """
SELECT model_run, c AS label, CASE WHEN c = 1 THEN 'REAL' WHEN c = 0 THEN 'FAKE' END AS class_name,
  support, predicted, true_positives, precision, recall, f1
FROM f
"""

ROC_AUC_SQL = _WITH_P + """
, t AS (
  SELECT model_run, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives
  FROM s GROUP BY model_run
),
w AS (
  SELECT a.model_run, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS wins
  FROM s a JOIN s b ON a.model_run = b.model_run AND a.label = 1 AND b.label = 0
  GROUP BY a.model_run
)
SELECT t.model_run, t.positives, t.negatives,
  CASE WHEN t.positives > 0 AND t.negatives > 0 THEN w.wins / (t.positives * t.negatives) END AS auc
FROM t LEFT JOIN w ON t.model_run = w.model_run
"""

CALIBRATION_SQL = _WITH_P + """
SELECT model_run, CAST(least(floor(10 * p), 9) AS INTEGER) AS bin, count(*) AS rows, avg(p) AS mean_p,
  avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS real_share,
  avg(p) - avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS gap
FROM s GROUP BY model_run, CAST(least(floor(10 * p), 9) AS INTEGER)
"""

THRESHOLD_SWEEP_SQL = _WITH_P + """
, g AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold),
c AS (
  SELECT model_run, threshold,
    count(*) FILTER (WHERE p > threshold AND label = 1) AS tp,
    count(*) FILTER (WHERE p > threshold AND label = 0) AS fp,
    count(*) FILTER (WHERE NOT p > threshold AND label = 0) AS tn,
    count(*) FILTER (WHERE NOT p > threshold AND label = 1) AS fn
  FROM s, g GROUP BY model_run, threshold
)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c
"""

RUN_AGREEMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM scored_images),
l AS (SELECT model_run, image_id, arg_max(prediction, scored_at) AS prediction FROM d GROUP BY model_run, image_id),
r AS (SELECT DISTINCT model_run FROM d),
c AS (
  SELECT a.model_run AS run_a, b.model_run AS run_b, count(*) AS shared,
    count(*) FILTER (WHERE a.prediction = b.prediction) AS agree
  FROM l a JOIN l b ON a.image_id = b.image_id AND a.model_run < b.model_run
  GROUP BY a.model_run, b.model_run)
SELECT a.model_run AS run_a, b.model_run AS run_b, coalesce(c.shared, 0) AS shared, coalesce(c.agree, 0) AS agree,
  c.agree / c.shared AS agree_share
FROM r a JOIN r b ON a.model_run < b.model_run LEFT JOIN c ON c.run_a = a.model_run AND c.run_b = b.model_run
"""

MISCLASSIFIED_SQL = _WITH_P + """
, v AS (SELECT image_id, arg_max(source_path, embedded_at) AS source_path FROM image_vectors GROUP BY image_id)
SELECT s.model_run, s.image_id, v.source_path,
  CASE WHEN s.label = 1 THEN 'REAL' WHEN s.label = 0 THEN 'FAKE' END AS actual,
  CASE WHEN s.prediction = 1 THEN 'REAL' WHEN s.prediction = 0 THEN 'FAKE' END AS predicted,
  100 * list_max(s.probability) AS confidence, s.scored_at
FROM s LEFT JOIN v ON s.image_id = v.image_id
WHERE s.prediction <> s.label AND 100 * list_max(s.probability) >= 90
"""

LATEST_PREDICTION_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY scored_at DESC, model_run DESC,
    label DESC NULLS LAST, prediction DESC, probability[2] DESC NULLS LAST) AS rn
  FROM scored_images
)
SELECT image_id, model_run, label, prediction, probability[2] AS p_real, scored_at FROM r WHERE rn = 1
"""

PREDICTION_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT * FROM scored_images)
SELECT model_run, CAST(scored_at AS DATE) AS scored_day, count(*) AS rows,
  avg(CASE WHEN prediction = 1.0 THEN 1.0 ELSE 0.0 END) AS real_share,
  avg(probability[2]) AS mean_p_real,
  count(*) FILTER (WHERE label IS NOT NULL) AS labelled_rows,
  avg(CASE WHEN label IS NOT NULL THEN CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END END) AS accuracy
FROM d GROUP BY 1, 2
"""
