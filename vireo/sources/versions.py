"""Standing tables and models that each run replaces as a whole.

Every run writes a new version beside the earlier ones, and readers take the
newest complete one. A job that fails half-way leaves the old version in use,
and jobs that still read an old version aren't disturbed. The library never
deletes versions. ``outdated`` lists those that were replaced more than
``KEEP_DAYS`` ago, or were left half-written for as long; they can be removed
once no job that started before that is running.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vireo.session import checkpoint_root

KEEP_DAYS = 7
COMPLETE = "_SUCCESS"


class Versions:
    """The versions of one table or model, each in a folder of its own below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _files(self, pattern: str) -> list:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{pattern}")
        return list(self._system(path).globStatus(path) or ())

    def _system(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def new(self) -> str:
        """A folder for the next version; the later of two comes last by name."""
        return f"{self.folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    @contextmanager
    def saving(self) -> Iterator[str]:
        """The folder for a new model; it comes into use when the block ends without an error."""
        version = self.new()
        yield version
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version}/{COMPLETE}")
        self._system(path).create(path, False).close()

    def publish(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version and read it back."""
        version = self.new()
        df.write.partitionBy(*partition_by or ()).parquet(version)
        return self.spark.read.schema(df.schema).parquet(version).select(*df.columns)

    def newest(self) -> str | None:
        """The folder of the version in use, or None before the first."""
        return max((f.getPath().getParent().toString() for f in self._files(f"*/{COMPLETE}")), default=None)

    def read(self) -> DataFrame | None:
        version = self.newest()
        return version and self.spark.read.parquet(version)

    def outdated(self, keep_days: float = KEEP_DAYS) -> list[str]:
        """Folders that can be removed, oldest first."""
        until = (time.time() - keep_days * 86400) * 1000
        done = {f.getPath().getParent().getName(): f.getModificationTime() for f in self._files(f"*/{COMPLETE}")}
        found = []
        for folder in sorted(self._files("*"), key=lambda f: f.getPath().getName()):
            name = folder.getPath().getName()
            replaced = min((at for other, at in done.items() if other > name), default=None)
            since = replaced if name in done else folder.getModificationTime()
            if since is not None and since <= until:
                found.append(folder.getPath().toString())
        return found


def standing(spark: SparkSession, name: str) -> Versions:
    """The versions of the table or model ``name`` in the shared folder."""
    return Versions(spark, f"{checkpoint_root(spark)}/vireo/standing/{name}")
