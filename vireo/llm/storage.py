"""Intermediate tables of the corpus operators, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vireo.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and not the work before it.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
