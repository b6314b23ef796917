"""Streaming jobs run to completion over everything that has arrived so far.

Each call uses a fresh run folder (output plus checkpoint); a long-running
deployment instead passes the same ``out_dir`` every time so the checkpoint
carries progress and state from one run to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vireo.session import run_folder
from vireo.streaming import jobs as sj


def stream_monthly_delay_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return sj.publish_monthly_means(spark, base_dir, run_folder(spark, "stream_monthly_delay_means"))


def stream_score_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return sj.append_vector_scores(spark, base_dir, run_folder(spark, "stream_score_vectors"))


def stream_ingest_image_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return sj.append_ingested_files(spark, base_dir, run_folder(spark, "stream_ingest_image_files"))


def daily_image_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return sj.publish_daily_arrivals(spark, base_dir, run_folder(spark, "daily_image_arrivals"))
