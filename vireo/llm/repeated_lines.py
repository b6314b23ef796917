"""Lines that stand in many documents, such as menus, licence notices and cookie banners.

A store of sorted runs knows every line seen so far. A run is a table of line
hashes and their numbers of documents, sorted and bucketed by hash. Each new
batch of documents is merged against the lines that are known to be common and
adds all others as a run of its own. When a level has gathered ``fan_out`` runs,
they are merged into one of the next level. All runs have the same buckets, so
merging reads them side by side and shuffles nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.session import run_folder

WHITE_SPACE = " \t\n\v\f\r"


class LineStore:
    """Levelled runs of line hashes (``key``) with the number of documents that hold each line.

    Lines that reach ``threshold`` documents in some run are common: later batches
    no longer count them. ``close`` takes the runs out of the session's catalog;
    their files stay.
    """

    def __init__(self, spark: SparkSession, threshold: int, fan_out: int = 4):
        self.spark, self.threshold, self.fan_out = spark, threshold, fan_out
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.written: list[str] = []

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.write.bucketBy(self.buckets, "key").sortBy("key")
            .option("path", run_folder(self.spark, "line-runs")).saveAsTable(name))
        self.written.append(name)
        return name

    def add(self, lines: DataFrame) -> None:
        """Count the lines of a batch that aren't common yet; ``lines`` has one ``key`` for each line of a document."""
        batch = lines.groupBy("key").agg(F.count("*").alias("documents")).repartition(self.buckets, "key")
        for name in sum(self.levels, []):
            common = self.spark.table(name).where(F.col("documents") >= self.threshold)
            batch = batch.join(common.hint("merge"), "key", "left_anti")
        self.levels[0].append(self._write(batch))
        for level, runs in enumerate(self.levels):
            if len(runs) == self.fan_out:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._merged(runs)))
                self.levels[level] = []

    def _merged(self, runs: list[str]) -> DataFrame:
        # Joins, as Spark 4.1 adds up bucketed tables wrongly after a union.
        counts = [self.spark.table(name).withColumnRenamed("documents", f"n{k}").hint("merge") for k, name in enumerate(runs)]
        merged = reduce(lambda left, right: left.join(right, "key", "full"), counts)
        return merged.select("key", sum(F.coalesce(f"n{k}", F.lit(0)) for k in range(len(runs))).alias("documents"))

    def common_lines(self) -> DataFrame:
        """The ``key`` of every line that ``threshold`` documents or more hold."""
        return self._merged(sum(self.levels, [])).where(F.col("documents") >= self.threshold).select("key")

    def close(self) -> None:
        for name in self.written:
            self.spark.sql(f"DROP TABLE {name}")


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of some texts, and where each text's lines start; a null or empty text has one empty line."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    counts = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False)
    return split.flatten(), np.append(0, np.cumsum(counts)).astype(np.int64)


def _digests(lines: pa.Array, min_chars: int) -> tuple[np.ndarray, list[bytes | None]]:
    """For each line a number, and for each number the hash of its key; None where that is too short."""
    keys = pc.ascii_lower(pc.ascii_trim(lines, characters=WHITE_SPACE)).dictionary_encode()
    long_enough = pc.greater_equal(pc.utf8_length(keys.dictionary), min_chars).to_pylist()
    return keys.indices.to_numpy(zero_copy_only=False), [
        hashlib.blake2b(key.as_buffer(), digest_size=16).digest() if use else None for key, use in zip(keys.dictionary, long_enough)]


def _line_keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, bounds = _lines(batch.column("text"))
        numbers, digests = _digests(lines, min_chars)
        owners = np.repeat(np.arange(len(batch)), np.diff(bounds))
        known = np.array([d is not None for d in digests], bool)[numbers]
        distinct = np.unique(owners[known] * np.int64(len(digests)) + numbers[known])
        owner, number = np.divmod(distinct, max(len(digests), 1))
        keys = pa.array(digests, pa.binary()).take(pa.array(number))
        offsets = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.ListArray.from_arrays(pa.array(offsets), keys)],
                              names=["doc_id", "text_key", "keys"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, bounds = _lines(batch.column("text"))
        keep = np.ones(len(lines), bool)
        drop = batch.column("drop")
        for row in np.flatnonzero(drop.is_valid().to_numpy(zero_copy_only=False)).tolist():
            a, b = bounds[row], bounds[row + 1]
            numbers, digests = _digests(lines.slice(a, b - a), 0)
            gone = set(drop[row].as_py())
            keep[a:b] = ~np.array([d in gone for d in digests])[numbers]
        kept = np.append(0, np.cumsum(keep))[bounds]
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), lines.filter(pa.array(keep))), "\n")
        counts = np.diff(bounds)
        yield pa.record_batch([batch.column("doc_id"), texts, pa.array(counts), pa.array(counts - np.diff(kept))],
                              names=["doc_id", "text", "n_lines", "n_dropped"])


def without_common_lines(docs: DataFrame, threshold: int = 10, min_chars: int = 1, batches: int = 8) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the lines that at least ``threshold`` of its rows hold.

    Lines end at a newline. They are compared without ASCII white space at their
    ends and with A-Z lower-cased; where fewer than ``min_chars`` characters are
    left, a line always stays. Returns ``doc_id``, ``text`` (the other lines as
    written, joined by newlines), ``n_lines`` before and ``n_dropped``. A null or
    empty text is one empty line. Each row counts as a document, repeated ones
    and those without an id too. Other columns are ignored; an empty table gives
    no rows. The table is added to the line store in ``batches`` parts.
    """
    spark = docs.sparkSession
    # The hash of the text tells rows apart where ids are missing or repeated.
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    listed = rows.mapInArrow(lambda part: _line_keys(part, min_chars), "doc_id long, text_key long, keys array<binary>")
    folder = run_folder(spark, "document-lines")
    listed.withColumn("batch", F.spark_partition_id() % batches).write.partitionBy("batch").parquet(folder)
    lines = spark.read.schema("doc_id long, text_key long, keys array<binary>, batch int").parquet(folder).select(
        "doc_id", "text_key", "batch", F.explode("keys").alias("key"))

    store = LineStore(spark, threshold)
    for batch in range(batches):
        store.add(lines.where(F.col("batch") == batch).select("key"))
    common = run_folder(spark, "common-lines")
    store.common_lines().write.parquet(common)
    store.close()

    drop = (lines.join(spark.read.schema("key binary").parquet(common), "key", "left_semi")
            .groupBy("doc_id", "text_key").agg(F.collect_set("key").alias("drop"))
            .withColumnsRenamed({"doc_id": "drop_id", "text_key": "drop_key"}))
    same = F.col("doc_id").eqNullSafe(F.col("drop_id")) & (F.col("text_key") == F.col("drop_key"))
    return (rows.join(drop, same, "left").select("doc_id", "text", "drop")
            .mapInArrow(_without, "doc_id long, text string, n_lines long, n_dropped long"))
