"""Stream sources and the run-until-caught-up helper shared by the streaming jobs.

A table is read as a stream from its folder: every new Parquet file that
lands there is a new batch of rows. A table stored as one file is streamed
from its parent folder with a file-name filter, so the same code serves both
layouts. Progress (which files were read) and any aggregation state live in
the query's checkpoint folder, so a restarted query resumes exactly where the
previous run committed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vireo.session import local_path
from vireo.sources.tables import table_path


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New rows of table ``name`` below ``base_dir`` as a streaming DataFrame."""
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    plain = local_path(path)
    if plain is not None and os.path.isfile(plain):
        return reader.option("pathGlobFilter", os.path.basename(plain)).parquet(os.path.dirname(plain))
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, in as many batches as needed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
