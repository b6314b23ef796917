"""Session construction and the shared working folder every job writes into.

Jobs that must persist a result (a report, a quarantine table, a model) write
below the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so any
executor can read what another one wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "vireo", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, Arrow on, UI off, UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no such setting a fresh temporary folder is set as
    the checkpoint folder; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="vireo-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` below the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/vireo/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def local_path(uri: str) -> str | None:
    """The plain file-system path of a ``file:`` URI or bare path, else None."""
    if uri.startswith("file:"):
        return uri[len("file:"):].replace("///", "/", 1) if uri.startswith("file:///") else uri[len("file:"):]
    if "://" in uri:
        return None
    return uri


def source_key(base_dir: str) -> str:
    """A short name for a folder of source tables, so that each has standing tables of its own."""
    return hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
