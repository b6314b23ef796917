"""Embedding jobs: archives to a feature table, and scoring of new picture files.

The backbone is an ONNX file path (any file system Spark can read), passed
by the caller together with its input size and normalisation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.functions.labels import label_from_path
from vireo.operators import classify as cl
from vireo.operators import embedding as em
from vireo.operators.pictures import CHANNEL_MEAN, CHANNEL_STD, corrupt_report, picture_facts
from vireo.plans.archive_jobs import extracted_images, image_versions, ingest
from vireo.plans.classify_jobs import SPLIT_KEY, scoring_model, trained_models
from vireo.session import run_folder
from vireo.sources.archives import scan_archives
from vireo.sources.tables import read_table, write_parquet
from vireo.streaming.jobs import picture_files
from vireo.streaming.sources import run_until_caught_up, stream_table


def spread(images: DataFrame, key: list[str], num_partitions: int | None = None) -> DataFrame:
    """``images`` dealt evenly over the tasks that will run the network."""
    return images.repartition(num_partitions or int(images.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def extract_features(spark: SparkSession, base_dir: str, model_path: str, out_path: str,
                     size=em.DEFAULT_SIZE, mean=CHANNEL_MEAN, std=CHANNEL_STD,
                     batch_size: int = em.DEFAULT_BATCH, num_partitions: int | None = None) -> DataFrame:
    """Embed every kept archive picture and write the feature table (with labels) to ``out_path``.

    One archive may hold most pictures, so they are spread over ``num_partitions``
    tasks (by default the session's shuffle partitions) before the network runs;
    the shuffle carries encoded pictures, never tensors.
    """
    return embed_images(extracted_images(spark, base_dir), model_path, out_path, size, mean, std, batch_size, num_partitions)


def embed_images(images: DataFrame, model_path: str, out_path: str, size=em.DEFAULT_SIZE, mean=CHANNEL_MEAN, std=CHANNEL_STD,
                 batch_size: int = em.DEFAULT_BATCH, num_partitions: int | None = None) -> DataFrame:
    """The feature table of an image table, written to ``out_path``."""
    spark, keep = images.sparkSession, ["archive", "member", "filename", "label"]
    feats = em.embed_pictures(spread(images.select(*keep, "content"), ["archive", "member"], num_partitions), em.ship_model(spark, model_path),
                              keep, size=size, mean=mean, std=std, batch_size=batch_size)
    table = em.with_vector_key(feats).select(
        "source_path", "archive", "member", "filename", "backbone", "features",
        F.col("label").cast("long").alias("label"))
    write_parquet(table, out_path)
    return spark.read.parquet(out_path)


@dataclass
class DetectorReport:
    """One row of results, the pictures that could not be used, and the confusion matrix of the test rows."""

    metrics: DataFrame
    skipped: DataFrame
    confusion: DataFrame


def train_detector(spark: SparkSession, base_dir: str, network: str, size=em.DEFAULT_SIZE, mean=CHANNEL_MEAN,
                   std=CHANNEL_STD) -> DetectorReport:
    """From uploaded archives to an evaluated classifier: ingest, embed, split, tune, evaluate and save.

    Every table is written before the next step reads it, below one run folder;
    the image table and the model replace those of the last run.
    """
    folder = run_folder(spark, "train_detector")
    images = ingest(scan_archives(read_table(spark, base_dir, "image_archives")), image_versions(spark, base_dir), f"{folder}/ingest").images
    write_parquet(corrupt_report(picture_facts(images, ["archive", "member", "label"])), f"{folder}/skipped")
    features = embed_images(images, network, f"{folder}/features", size, mean, std)
    keyed = features.select(F.xxhash64("archive", "member").alias("image_id"), F.lit(0).alias("embedded_at"), "features", "label")
    write_parquet(cl.assign_subset(keyed, SPLIT_KEY), f"{folder}/split")
    with trained_models(spark, "archive_detector", base_dir).saving() as model:
        report = cl.train_evaluate(spark.read.parquet(f"{folder}/split"), model)
    write_parquet(report.confusion, f"{folder}/test_confusion")

    skipped, confusion = (spark.read.parquet(f"{folder}/{name}") for name in ("skipped", "test_confusion"))
    classes = confusion.groupBy("label").agg(F.sum("rows").alias("rows")).agg((F.max("rows") / F.sum("rows")).alias("majority_share"))
    counts = images.agg(F.count(F.lit(1)).alias("pictures")).crossJoin(skipped.agg(F.count(F.lit(1)).alias("skipped")))
    metrics = counts.crossJoin(report.metrics.drop("best_max_iter", "best_reg_param")).crossJoin(classes)  # one row each
    write_parquet(metrics, f"{folder}/metrics")
    return DetectorReport(spark.read.parquet(f"{folder}/metrics"), skipped, confusion)


def new_picture_files(files: DataFrame) -> DataFrame:
    return picture_files(files).select("path", F.substring_index("path", "/", -1).alias("filename"),
                                       label_from_path("path").alias("label"), "content")


def score_embedded(feats: DataFrame, model: DataFrame) -> DataFrame:
    """Class, confidence and both probabilities of embedded pictures under a saved model."""
    return cl.real_probability(feats, model, ["path", "filename"]).select(
        "path", "filename", "model_run", F.when(cl.predicted_class() == 1, "REAL").otherwise("FAKE").alias("predicted"),
        cl.confidence().alias("confidence"), (1.0 - F.col("p_real")).alias("p_fake"), "p_real")


def score_new_images(spark: SparkSession, base_dir: str, model_path: str, out_dir: str,
                     size=em.DEFAULT_SIZE, mean=CHANNEL_MEAN, std=CHANNEL_STD) -> DataFrame:
    """Embed the picture files, save their vectors, and report each picture's class under the model in use."""
    name = em.ship_model(spark, model_path)
    files = spread(new_picture_files(read_table(spark, base_dir, "image_files")), ["path"])
    feats = em.embed_pictures(files, name, ["path", "filename", "label"], size=size, mean=mean, std=std)
    write_parquet(feats, f"{out_dir}/vectors")
    saved = spark.read.parquet(f"{out_dir}/vectors")
    return score_embedded(saved, scoring_model(spark, base_dir))


def score_arriving_files(files: DataFrame, model: DataFrame, network: str, out_dir: str,
                         size=em.DEFAULT_SIZE, mean=CHANNEL_MEAN, std=CHANNEL_STD) -> DataFrame:
    """Embed and score the pictures of a stream of files and append the results to ``out_dir``.

    ``files`` has ``path`` and ``content``, as from ``stream_files`` or a streamed
    table; ``model`` is one saved classifier and ``network`` the ONNX file. Call it
    again with the same ``out_dir`` to go on after a stop: each file is scored once.
    """
    spark = files.sparkSession
    feats = em.embed_pictures(new_picture_files(files), em.ship_model(spark, network), ["path", "filename", "label"],
                              size=size, mean=mean, std=std)
    writer = score_embedded(feats, model).writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/scores")
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/scores")


def stream_score_images(spark: SparkSession, base_dir: str, model_path: str, out_dir: str) -> DataFrame:
    """Score the files that arrive in the ``image_files`` table with the model in use."""
    return score_arriving_files(stream_table(spark, base_dir, "image_files"), scoring_model(spark, base_dir), model_path, out_dir)
