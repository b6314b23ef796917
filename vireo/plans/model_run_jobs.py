"""Jobs over stored predictions of past model runs (``scored_images``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vireo.operators import model_runs as mr
from vireo.operators import recalibration as rc
from vireo.session import source_key
from vireo.sources.tables import read_table
from vireo.sources.versions import standing


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scored_images")


def confusion_matrix_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return mr.confusion_matrix(_scored(spark, base_dir))


def classification_metrics_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return mr.classification_metrics(_scored(spark, base_dir))


def per_class_metrics_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return mr.per_class_metrics(_scored(spark, base_dir))


def roc_auc_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return mr.roc_auc(_scored(spark, base_dir), slices=slices)


def calibration_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return mr.calibration(_scored(spark, base_dir))


def threshold_sweep_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return mr.threshold_sweep(_scored(spark, base_dir))


def model_run_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return mr.run_agreement(_scored(spark, base_dir))


def misclassified_images_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return mr.misclassified(_scored(spark, base_dir), read_table(spark, base_dir, "image_vectors"))


def latest_prediction_per_image(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current prediction per picture, written as the new version of a standing table."""
    table = standing(spark, f"current_predictions-{source_key(base_dir)}")
    return table.publish(mr.latest_prediction(_scored(spark, base_dir)))


def prediction_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return mr.prediction_drift_by_day(_scored(spark, base_dir))


def recalibrate_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability corrections of every run, saved as the new version of a standing table."""
    return standing(spark, f"probability_corrections-{source_key(base_dir)}").publish(rc.probability_corrections(_scored(spark, base_dir)))
