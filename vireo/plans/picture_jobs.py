"""Reports over the pictures that archive ingest keeps: what they look like, and how far they have come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vireo.operators import pictures as pc
from vireo.operators import scoring_progress as sp
from vireo.plans.archive_jobs import extracted_images
from vireo.sources.tables import read_table

KEY = ["archive", "member", "label"]


def archive_picture_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pc.picture_facts(extracted_images(spark, base_dir), KEY)


def image_header_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return pc.header_profile(archive_picture_facts(spark, base_dir))


def corrupt_image_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return pc.corrupt_report(archive_picture_facts(spark, base_dir))


def image_channel_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return pc.channel_means(archive_picture_facts(spark, base_dir))


def image_color_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return pc.color_histograms(archive_picture_facts(spark, base_dir))


def archive_ingest_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded archive, the time from upload to the first scoring of its pictures."""
    return sp.ingest_lag(*(read_table(spark, base_dir, name) for name in ("image_archives", "archive_pictures", "archive_scores")))


def archive_scoring_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable pictures of the uploaded archives that were never embedded or never scored."""
    usable = archive_picture_facts(spark, base_dir).where("decodable").select(*KEY)
    return sp.scoring_backlog(usable, *(read_table(spark, base_dir, name) for name in ("archive_pictures", "archive_scores")))
