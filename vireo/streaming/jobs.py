"""Incremental jobs: monthly delay means, vector scoring, picture-file ingest, daily arrivals.

Each job is a Structured Streaming query with a checkpoint folder. Stateless
jobs append to a Parquet sink, whose commit log and the source's file log
together give exactly-once output across restarts. Stateful jobs keep their
running aggregates in the checkpointed state store and publish the whole
(small) result table after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.functions.labels import has_image_extension, label_from_path
from vireo.operators import classify as cl
from vireo.operators import features as fe
from vireo.operators import flights as fl
from vireo.operators import pictures as pc
from vireo.sources.tables import read_table
from vireo.sources.versions import Versions
from vireo.streaming.sources import run_until_caught_up, stream_table

ARRIVAL_DATE_RE = r"/data/incoming/([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def _publish_totals(totals: DataFrame, out_dir: str) -> DataFrame:
    """Bring ``totals`` up to date and return them; each batch writes the whole table as a new version."""
    versions = Versions(totals.sparkSession, f"{out_dir}/versions")
    writer = totals.writeStream.outputMode("complete").foreachBatch(lambda batch, _: versions.publish(batch))
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    return versions.read()


# ---------------------------------------------------------------- monthly delay means

def monthly_means_query(lines: DataFrame) -> DataFrame:
    """Running flights and mean delays per month over valid extract lines."""
    valid = fl.valid_lines(lines)
    return (valid.groupBy(F.col("m").alias("month"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("dep").alias("avg_dep_delay"),
                 F.avg("arr").alias("avg_arr_delay")))


def publish_monthly_means(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Bring the monthly table up to date with every line that has arrived.

    Each batch writes the complete table as a new version; a replayed batch
    writes the same table again rather than add to it.
    """
    return _publish_totals(monthly_means_query(stream_table(spark, base_dir, "flight_records")), out_dir)


# ---------------------------------------------------------------- vector scoring

def scorable_rows(vectors: DataFrame) -> DataFrame:
    """Rows whose features hold exactly 1,280 finite values (label not checked)."""
    rule = fe.first_broken_rule()
    return vectors.where(rule.isNull() | rule.isin("null_label", "bad_label"))


def score_vector_stream(vectors: DataFrame, weights: DataFrame) -> DataFrame:
    """Score arriving vectors with the latest saved model."""
    scored = cl.real_probability(scorable_rows(vectors), cl.latest_weights(weights), ["image_id", "embedded_at", "label"])
    return scored.select("image_id", "embedded_at", "label", "p_real", cl.predicted_class().alias("prediction"))


def append_vector_scores(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    vectors = stream_table(spark, base_dir, "image_vectors")
    weights = read_table(spark, base_dir, "classifier_weights")
    writer = score_vector_stream(vectors, weights).writeStream.outputMode("append").format("parquet") \
        .option("path", f"{out_dir}/predictions")
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/predictions")


# ---------------------------------------------------------------- picture files

def arrival_date() -> F.Column:
    y, m, d = (F.regexp_extract("path", ARRIVAL_DATE_RE, i) for i in (1, 2, 3))
    return F.when(y != "", F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def picture_files(files: DataFrame) -> DataFrame:
    return files.where(has_image_extension("path"))


def ingest_file_stream(files: DataFrame) -> DataFrame:
    """Picture files with label, arrival day and header facts."""
    pictures = picture_files(files).select(
        "path", F.substring_index("path", "/", -1).alias("filename"), arrival_date().alias("arrival_date"),
        F.col("modification_time").alias("taken_at"), label_from_path("path").alias("label"), "content")
    facts = pc.picture_facts(pictures, ["path", "filename", "arrival_date", "taken_at", "label"])
    return facts.select("path", "filename", "arrival_date", "taken_at", "size_bytes", "label", "width", "height",
                        "decodable")


def append_ingested_files(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    files = stream_table(spark, base_dir, "image_files")
    writer = ingest_file_stream(files).writeStream.outputMode("append").format("parquet") \
        .option("path", f"{out_dir}/pictures")
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/pictures")


def daily_arrivals_query(files: DataFrame) -> DataFrame:
    """Files, bytes, late files and reviewed files per day taken.

    No watermark: a file counts for its day however late it arrives. The
    state is one row per calendar day, so it stays small for years of data.
    """
    day = F.to_date("modification_time")
    late = F.date_diff(arrival_date(), day) > 1
    return (picture_files(files).select(day.alias("day"), "length", late.alias("late"),
                                        F.col("path").contains("/review/").alias("reviewed"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes"),
                 F.count_if(F.coalesce(F.col("late"), F.lit(False))).alias("late_files"),
                 F.count_if("reviewed").alias("reviewed")))


def publish_daily_arrivals(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    return _publish_totals(daily_arrivals_query(stream_table(spark, base_dir, "image_files")), out_dir)
