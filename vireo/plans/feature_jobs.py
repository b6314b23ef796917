"""Jobs over the delivered feature table (``image_vectors``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.operators import features as fe
from vireo.operators import neighbors as nb
from vireo.session import run_folder, source_key
from vireo.sources.tables import read_table, write_parquet
from vireo.sources.versions import standing


def _vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "image_vectors")


def current_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.current_valid_vectors(_vectors(spark, base_dir))


@dataclass
class FeatureProfile:
    row_count: DataFrame
    schema: DataFrame
    preview: DataFrame
    labels: DataFrame


def feature_profile(spark: SparkSession, table: DataFrame, preview_rows: int = 3, width: int = 50) -> FeatureProfile:
    """Row count, column list, a short preview with cells cut to ``width`` characters, label counts."""
    schema = spark.createDataFrame([(f.name, f.dataType.simpleString(), f.nullable) for f in table.schema.fields],
                                   "name string, type string, nullable boolean")
    cut = [F.substring(F.col(c).cast("string"), 1, width).alias(c) for c in table.columns]
    key = [c for c in ("image_id", "embedded_at") if c in table.columns]
    ordered = table.orderBy(*key) if key else table
    return FeatureProfile(row_count=table.agg(F.count(F.lit(1)).alias("rows")), schema=schema,
                          preview=ordered.limit(preview_rows).select(*cut),
                          labels=fe.label_distribution(table))


def profile_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label counts; row count, columns and a preview are written as small tables and printed."""
    profile = feature_profile(spark, _vectors(spark, base_dir))
    folder = run_folder(spark, "profile_features")
    for name in ("row_count", "schema", "preview"):
        write_parquet(getattr(profile, name), f"{folder}/{name}")
        spark.read.parquet(f"{folder}/{name}").show(truncate=False)
    return profile.labels


def validate_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the quarantine and the clean feature table; returns the quarantine."""
    vectors = _vectors(spark, base_dir)
    folder = run_folder(spark, "validate_feature_rows")
    checked = fe.with_reason(vectors)
    write_parquet(checked.where(F.col("reason").isNotNull()).select("image_id", "embedded_at", "reason"),
                  f"{folder}/quarantine")
    write_parquet(checked.where(F.col("reason").isNull()).drop("reason"), f"{folder}/clean")
    return spark.read.parquet(f"{folder}/quarantine")


def merge_feature_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the delivered rows into the standing feature table of their source; a repeated run changes nothing."""
    table = standing(spark, f"current_features-{source_key(base_dir)}")
    return table.publish(fe.merge_batches(table.read(), _vectors(spark, base_dir)))


def feature_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.column_stats(fe.valid_rows(_vectors(spark, base_dir)))


def top_discriminative_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.class_mean_gap(fe.valid_rows(_vectors(spark, base_dir)))


def feature_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.approx_quartiles(fe.valid_rows(_vectors(spark, base_dir)))


def feature_pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.pca_variance(fe.valid_rows(_vectors(spark, base_dir)))


def feature_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.drift_by_day(fe.valid_rows(_vectors(spark, base_dir)))


def kmeans_feature_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.kmeans_clusters(fe.valid_rows(_vectors(spark, base_dir)))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return nb.near_duplicate_pairs(spark, current_valid(spark, base_dir))


def feature_nearest_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    return nb.nearest_neighbors(spark, current_valid(spark, base_dir))
