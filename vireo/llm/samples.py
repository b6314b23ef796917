"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows_per_class`` documents of either label.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1, null ignored). The choice
    follows a hash of the id, so it is the same on every run. Only the chosen
    ids are broadcast: some bytes for each row of the stated bound.
    """
    draw = F.xxhash64("doc_id")
    known = labels.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    ids = known.where("label = 1").orderBy(draw, "doc_id").limit(rows_per_class).union(
        known.where("label = 0").orderBy(draw, "doc_id").limit(rows_per_class))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))


def logistic_fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic model, its intercept last, by Newton's method with a small ridge penalty."""
    x = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge * weights
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights += np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-6:
            break
    return weights
