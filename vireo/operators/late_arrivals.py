"""A late-arrival classifier over the flight extract lines.

Target: arrival 15 or more minutes late. Inputs: departure delay, month,
scheduled departure hour, carrier, origin and destination. Categorical codes
are indexed and one-hot encoded inside an MLlib pipeline (the index tables are
bounded by the number of airports and carriers, not by the rows), then a
logistic regression is fitted. The split is a hash of each line's file name
and line number, so it does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.operators.classify import saved_and_reloaded, unit_hash
from vireo.operators.flights import late_arrival_training_rows
from vireo.operators.model_runs import auc_by_group
from vireo.session import run_folder
from vireo.sources.tables import write_parquet

CATEGORIES = ["carrier", "origin", "dest", "month_code", "hour_code"]
NUMERIC = ["dep_delay", "month", "dep_hour"]


def late_arrival_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_ix" for c in CATEGORIES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES],
                            outputCols=[f"{c}_oh" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_oh" for c in CATEGORIES], outputCol="x")
    lr = LogisticRegression(featuresCol="x", labelCol="late", maxIter=50, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def model_rows(raw: DataFrame, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    rows = late_arrival_training_rows(raw)
    return rows.select(
        "*",
        F.col("month").cast("int").cast("string").alias("month_code"),
        F.col("dep_hour").cast("int").cast("string").alias("hour_code"),
        F.when(unit_hash(seed, "src_file", "line_no") < train_share, "train").otherwise("test").alias("subset"))


def fit_and_evaluate(rows: DataFrame, model_path: str) -> DataFrame:
    """Fit on 'train', save the pipeline, and report hold-out share, AUC and accuracy."""
    model = saved_and_reloaded(late_arrival_pipeline().fit(rows.where(F.col("subset") == "train")), model_path)
    folder = run_folder(rows.sparkSession, "late-arrival-scores")
    write_parquet(model.transform(rows.where(F.col("subset") == "test"))
                  .select("late", "prediction", vector_to_array("probability")[1].alias("score")), folder)
    scored = rows.sparkSession.read.parquet(folder)
    quality = scored.agg(F.count(F.lit(1)).alias("test_rows"), F.avg("late").alias("late_share"),
                         F.avg((F.col("prediction") == F.col("late")).cast("double")).alias("accuracy"))
    auc = auc_by_group(scored.withColumn("label", F.col("late").cast("int")), []).select("auc")
    train_rows = rows.where(F.col("subset") == "train").count()
    q = quality.first()
    a = auc.first()
    return rows.sparkSession.createDataFrame(
        [(train_rows, q["test_rows"], q["late_share"], a["auc"] if a else None, q["accuracy"])],
        "train_rows bigint, test_rows bigint, late_share double, auc double, accuracy double")
