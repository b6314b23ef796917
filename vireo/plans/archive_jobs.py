"""Jobs over uploaded picture archives (``image_archives``, or a folder of ZIP files)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.operators import archives as ar
from vireo.session import run_folder, source_key
from vireo.sources.archives import scan_archive_folder, scan_archives
from vireo.sources.tables import read_table, write_parquet
from vireo.sources.uploads import read_files
from vireo.sources.versions import Versions, standing


def _archives(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "image_archives")


@dataclass
class IngestReport:
    """The image table, and what the ingest left out or counted."""

    images: DataFrame
    unreadable_archives: DataFrame
    failed_members: DataFrame
    counts: DataFrame


def ingest(scan: DataFrame, table: Versions, report_dir: str) -> IngestReport:
    """Publish the labelled pictures of ``scan`` as the new version of the image table.

    The archives are opened once. Pictures and the record of all other entries
    are written together, in the partitions ``part=pictures`` and ``part=rest``; the
    reports are read from there and written as small tables below ``report_dir``.
    """
    record = table.publish(ar.ingest_record(scan), partition_by=["part"])
    left_out = record.where("part = 'rest'")
    reports = {
        "unreadable_archives": left_out.where("outcome = 'unreadable_archive'").select(
            "archive", "size_bytes", F.col("error").alias("archive_error")),
        "failed_members": left_out.where("outcome = 'unreadable'").select("archive", "member", F.col("error").alias("member_error")),
        "counts": ar.ingest_counts(record),
    }
    for name, report in reports.items():
        write_parquet(report, f"{report_dir}/{name}")
    spark = scan.sparkSession
    return IngestReport(record.where("part = 'pictures'").select("archive", "member", "filename", "content", "label"),
                        *(spark.read.parquet(f"{report_dir}/{name}") for name in reports))


def _announced(report: IngestReport) -> DataFrame:
    print(f"ingest counts: {report.counts.first().asDict()}")
    return report.images


def image_versions(spark: SparkSession, source: str) -> Versions:
    """The image tables made from one folder of tables or files."""
    return standing(spark, f"images-{source_key(source)}")


def ingest_image_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled pictures of the archive table, replacing those of the last run."""
    return _announced(ingest(scan_archives(_archives(spark, base_dir)), image_versions(spark, base_dir),
                             run_folder(spark, "ingest_image_archives")))


def ingest_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The same from ZIP files in a folder; several tasks share a large archive."""
    return _announced(ingest(scan_archive_folder(spark, folder), image_versions(spark, folder),
                             run_folder(spark, "ingest_archive_folder")))


def uploaded_file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Size and time of every uploaded file; no file is opened."""
    return ar.sizes(read_files(spark, folder))


def archive_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return ar.inventory(scan_archives(_archives(spark, base_dir), extract=False))


def list_archive_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return ar.member_listing(scan_archives(_archives(spark, base_dir), extract=False))


def member_label_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ar.label_audit(scan_archives(_archives(spark, base_dir), keep_content=False))


def extracted_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return ar.image_table(scan_archives(_archives(spark, base_dir)))


def archive_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return ar.class_balance(ar.kept_members(scan_archives(_archives(spark, base_dir), keep_content=False)))


def duplicate_images_by_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return ar.duplicate_contents(ar.kept_members(scan_archives(_archives(spark, base_dir), keep_content=False)))
