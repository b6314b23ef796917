"""Uploaded files as they lie in a folder, one row per file.

The columns are those of the ``image_archives`` and ``image_files`` tables:
``path``, ``modification_time``, ``length`` and ``content``. Spark opens a file
only where a job uses ``content``; listings and size reports read none. Spark passes
over files without any bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _as_table(files: DataFrame) -> DataFrame:
    return files.select("path", F.to_timestamp_ntz(F.col("modificationTime").cast("string")).alias("modification_time"),
                        "length", "content")


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """All files below ``folder`` whose names match the glob ``pattern``."""
    return _as_table(spark.read.format("binaryFile").option("recursiveFileLookup", True)
                     .option("pathGlobFilter", pattern).load(folder))


def stream_files(spark: SparkSession, folder: str, pattern: str = "*", max_files: int = 10_000) -> DataFrame:
    """The same as a stream: each file once, after it has arrived; at most ``max_files`` in a batch."""
    return _as_table(spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", True)
                     .option("pathGlobFilter", pattern).option("maxFilesPerTrigger", max_files).load(folder))
