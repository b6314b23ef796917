"""Ingest rules for picture archives: which entries become labelled pictures.

Works on the entry rows of :mod:`vireo.sources.archives`. All rules (directory,
picture extension, class folder, train/test folder) are JVM-side column
expressions; the grouped reports are map-side-combined aggregations keyed by
archive or by content digest. They need sizes and digests only, so the scan may
leave the pictures' bytes out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.functions.labels import base_name, has_image_extension, label_from_member

MIB = 1048576.0


def entries_only(scan: DataFrame) -> DataFrame:
    return scan.where(F.col("member").isNotNull())


def outcome() -> Column:
    """The first matching ingest outcome of an entry."""
    label = label_from_member("member")
    return (F.when(F.col("is_dir"), F.lit("directory"))
            .when(~has_image_extension("member"), F.lit("other_extension"))
            .when(label.isNull(), F.lit("no_label"))
            .when(F.col("content_bytes").isNull(), F.lit("unreadable"))
            .when(label == 1, F.lit("real"))
            .otherwise(F.lit("fake")))


def with_outcome(scan: DataFrame) -> DataFrame:
    return entries_only(scan).withColumn("outcome", outcome())


def kept_members(scan: DataFrame) -> DataFrame:
    """The members that become labelled pictures."""
    kept = with_outcome(scan).where(F.col("outcome").isin("real", "fake"))
    return kept.withColumn("label", label_from_member("member"))


def image_table(scan: DataFrame) -> DataFrame:
    """The labelled image table: ``archive, member, filename, content, label``."""
    return kept_members(scan).select("archive", "member", base_name("member").alias("filename"), "content", "label")


def ingest_record(scan: DataFrame) -> DataFrame:
    """What became of every entry and archive; in ``part`` are the ``pictures``, the only rows with content, and the ``rest``.

    An archive has a row of its own without a member, with the outcome ``archive`` or ``unreadable_archive``.
    """
    of_archive = F.when(F.col("readable"), "archive").otherwise("unreadable_archive")
    rows = scan.withColumn("outcome", F.when(F.col("member").isNull(), of_archive).otherwise(outcome()))
    kept = F.col("outcome").isin("real", "fake")
    return rows.select("archive", "member", base_name("member").alias("filename"), F.when(kept, F.col("content")).alias("content"),
                       label_from_member("member").alias("label"), "outcome", "size_bytes",
                       F.coalesce("member_error", "archive_error").alias("error"), F.when(kept, "pictures").otherwise("rest").alias("part"))


def ingest_counts(record: DataFrame) -> DataFrame:
    """One row: members found, with a picture extension, with a label too, and extracted."""
    member = F.col("member").isNotNull() & (F.col("outcome") != "directory")
    picture = member & (F.col("outcome") != "other_extension")
    return record.agg(F.count_if(member).alias("found"), F.count_if(picture).alias("with_extension"),
                      F.count_if(picture & (F.col("outcome") != "no_label")).alias("labelled"), F.count_if(F.col("part") == "pictures").alias("extracted"))


def member_listing(scan: DataFrame) -> DataFrame:
    return entries_only(scan).select("archive", "member", "is_dir", "size", "compressed_size")


def sizes(files: DataFrame) -> DataFrame:
    """Size and upload time of every file of a listing, from its metadata alone."""
    return files.select("path", "modification_time", F.col("length").alias("size_bytes"), (F.col("length") / MIB).alias("size_mib"))


def inventory(scan: DataFrame) -> DataFrame:
    """Per uploaded file: size, readability and entry counts (null when unreadable)."""
    image = (~F.col("is_dir")) & has_image_extension("member")
    per = scan.groupBy("archive").agg(
        F.max("size_bytes").alias("size_bytes"),
        F.bool_and("readable").alias("readable"),
        F.count("member").alias("members"),
        F.count_if(F.col("member").isNotNull() & image).alias("images"))
    return per.select(
        F.col("archive").alias("path"), "size_bytes", (F.col("size_bytes") / MIB).alias("size_mib"), "readable",
        F.when(F.col("readable"), F.col("members")).alias("member_count"),
        F.when(F.col("readable"), F.col("images")).alias("image_member_count"))


def label_audit(scan: DataFrame) -> DataFrame:
    return (with_outcome(scan).groupBy("archive", "outcome")
            .agg(F.count(F.lit(1)).alias("members")))


def subset_of(member: str | Column) -> Column:
    """'train' or 'test' when the member sits below a folder of that name, else null."""
    m = F.lower(F.translate(F.col(member) if isinstance(member, str) else member, "\\", "/"))

    def has_segment(seg: str) -> Column:
        return m.startswith(f"{seg}/") | m.contains(f"/{seg}/")

    return F.when(has_segment("train"), F.lit("train")).when(has_segment("test"), F.lit("test"))


def class_balance(kept: DataFrame) -> DataFrame:
    return (kept.groupBy("archive", subset_of("member").alias("subset"), "label")
            .agg(F.count(F.lit(1)).alias("images"), F.sum("content_bytes").alias("bytes")))


def duplicate_contents(kept: DataFrame) -> DataFrame:
    """Groups of two or more kept members with identical bytes.

    Members are grouped by (SHA-256 digest, length) of their content, so the
    shuffle carries 40 bytes of key per member instead of the pictures.
    """
    keyed = kept.where(F.col("content_bytes") > 0).select(
        "archive", "member", "label", F.col("content_sha256").alias("digest"), F.col("content_bytes").alias("size_bytes"))
    groups = keyed.groupBy("digest", "size_bytes").agg(
        F.min(F.struct("archive", "member")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("archive").alias("archives"),
        F.count_distinct("label").alias("labels"))
    return groups.where(F.col("copies") >= 2).select(
        F.col("first.archive").alias("first_archive"), F.col("first.member").alias("first_member"),
        "copies", "archives", "labels", "size_bytes")
