"""Jobs over uploaded text (``documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vireo.operators.corpus import word_counts
from vireo.sources.tables import read_table


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_counts(read_table(spark, base_dir, "documents"))
