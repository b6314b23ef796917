import numpy as np
import pytest

from compare import assert_matches_sql, rows_of_spark
from compare import scale_dir
from vireo.operators import model_runs as mr
from vireo.operators import model_runs_sql as sql
from vireo.sources.tables import read_table

CASES = [
    ("confusion_matrix", mr.confusion_matrix, sql.CONFUSION_MATRIX_SQL),
    ("classification_metrics", mr.classification_metrics, sql.CLASSIFICATION_METRICS_SQL),
    ("per_class_metrics", mr.per_class_metrics, sql.PER_CLASS_METRICS_SQL),
    ("roc_auc", lambda s: mr.roc_auc(s, slices=5), sql.ROC_AUC_SQL),
    ("calibration", mr.calibration, sql.CALIBRATION_SQL),
    ("threshold_sweep", mr.threshold_sweep, sql.THRESHOLD_SWEEP_SQL),
    ("run_agreement", mr.run_agreement, sql.RUN_AGREEMENT_SQL),
    ("prediction_drift", mr.prediction_drift_by_day, sql.PREDICTION_DRIFT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,statement", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, build, statement):
    base = scale_dir(scale)
    assert_matches_sql(build(read_table(spark, base, "scored_images")), base, statement)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_misclassified_matches_sql(spark, scale):
    base = scale_dir(scale)
    df = mr.misclassified(read_table(spark, base, "scored_images"), read_table(spark, base, "image_vectors"))
    assert_matches_sql(df, base, sql.MISCLASSIFIED_SQL)


def test_weighted_metrics_equal_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.sql import functions as F

    scored = read_table(spark, scale_dir("sf0.01"), "scored_images")
    ours = {r["model_run"]: r for r in mr.classification_metrics(scored).collect()}
    rows = mr.distinct_labelled(scored).withColumn("label", F.col("label").cast("double"))
    for run, mine in ours.items():
        part = rows.where(F.col("model_run") == run)
        for metric, column in [("accuracy", "accuracy"), ("f1", "weighted_f1"),
                               ("weightedPrecision", "weighted_precision"), ("weightedRecall", "weighted_recall")]:
            value = MulticlassClassificationEvaluator(metricName=metric).evaluate(part)
            assert value == pytest.approx(mine[column], abs=1e-12)
        assert mine["weighted_recall"] == pytest.approx(mine["accuracy"], abs=1e-12)


def test_roc_auc_independent_of_slices(spark):
    scored = read_table(spark, scale_dir("sf0.01"), "scored_images")
    one = sorted(rows_of_spark(mr.roc_auc(scored, slices=1)))
    many = sorted(rows_of_spark(mr.roc_auc(scored, slices=13)))
    assert [r[:3] for r in one] == [r[:3] for r in many]
    for a, b in zip(one, many):
        assert a[3] == pytest.approx(b[3], abs=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_prediction(spark, scale):
    base = scale_dir(scale)
    df = mr.latest_prediction(read_table(spark, base, "scored_images"))
    assert_matches_sql(df, base, sql.LATEST_PREDICTION_SQL)


def test_auc_by_group_matches_pairwise_count(spark):
    # Made-up scores with heavy ties, two groups and more slices than distinct scores in one group.
    rng = np.random.default_rng(7)
    rows = []
    for group, n in (("a", 400), ("b", 37)):
        scores = np.round(rng.random(n), 1 if group == "a" else 3)
        labels = (rng.random(n) < scores).astype(int)
        rows += [(group, float(s), int(y)) for s, y in zip(scores, labels)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r["g"]: r["auc"] for r in mr.auc_by_group(df, ["g"], slices=16).collect()}
    for group in ("a", "b"):
        pos = np.array([s for g, s, y in rows if g == group and y == 1])
        neg = np.array([s for g, s, y in rows if g == group and y == 0])
        wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert got[group] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
