"""Exact duplicates by chunk recipes.

A text is cut where the hash of its last bytes has a set pattern, so equal
passages are cut alike wherever they stand. Each chunk gets a short identifier,
which the chunk table verifies against the SHA-256 digest of its content. A
document is then its ordered list of identifiers, its recipe: some bytes for
every kilobyte of text. Only recipes are shuffled and compared, so a long
document never moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm import words
from vireo.llm.storage import stored

#: A cut depends on this many bytes before it.
WINDOW = 48
MIN_CHUNK, MEAN_CHUNK = 256, 1024

RECIPE_SCHEMA = "doc_id long, text_sha256 string, chunks array<struct<id:long,digest:binary>>"


def cut_points(data: np.ndarray) -> np.ndarray:
    """Where a text's bytes are cut, from 0 to its length; chunks have ``MIN_CHUNK`` bytes at least, save the last."""
    if len(data) <= max(MIN_CHUNK, WINDOW):
        return np.array([0, len(data)] if len(data) else [0])
    rolled = words.window_hashes(data, WINDOW)
    found = np.flatnonzero(rolled % np.uint64(MEAN_CHUNK) == 0) + WINDOW
    cuts = [0]
    for at in found.tolist():
        if at - cuts[-1] >= MIN_CHUNK and at < len(data):
            cuts.append(at)
    return np.array([*cuts, len(data)])


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = words.text_buffer(batch.column("text"))
        digests, ids, sizes, whole = [], [], [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            text = words.LOWER[data[a:b]]
            raw = memoryview(text)
            cuts = cut_points(text).tolist()
            own = [hashlib.sha256(raw[i:j]).digest() for i, j in zip(cuts, cuts[1:])]
            digests += own
            sizes.append(len(own))
            whole.append(hashlib.sha256(raw).hexdigest())
        ids = np.frombuffer(b"".join(d[:8] for d in digests), dtype="<i8")
        chunks = pa.StructArray.from_arrays([pa.array(ids), pa.array(digests, pa.binary())], ["id", "digest"])
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        yield pa.record_batch([batch.column("doc_id"), pa.array(whole, pa.string()),
                               pa.ListArray.from_arrays(pa.array(ends), chunks)],
                              names=["doc_id", "text_sha256", "chunks"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the row that stays of all that have its text.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty. The largest doc_id stays, a null one only if there is no
    other; of rows that repeat even the doc_id, one is kept. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased
    text. Other columns are ignored; an empty table gives no rows.
    """
    read = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_recipes, RECIPE_SCHEMA)
    recipes = stored(read.withColumn("row_id", F.monotonically_increasing_id()), "chunk-recipes")

    # Two contents behind one short identifier: the later ones get their digest's place as a variant.
    chunks = recipes.select(F.explode("chunks").alias("c")).select("c.id", "c.digest")
    contents = chunks.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    shared_ids = stored(contents.where("low <> high").select(F.col("id").alias("shared_id")), "shared-chunk-ids")
    doubtful = (recipes.select("row_id", F.explode("chunks.id").alias("shared_id"))
                .join(shared_ids, "shared_id", "left_semi").select("row_id").distinct())

    # A verified identifier stands for its chunk; a document with any other is compared by full digests.
    listed = recipes.join(doubtful.withColumn("doubtful", F.lit(True)), "row_id", "left").select(
        "row_id", "doc_id", "text_sha256", F.col("chunks.id").alias("recipe"),
        F.when(F.col("doubtful"), F.col("chunks.digest")).alias("digests"))
    same = ["recipe", "digests"]
    groups = (listed.groupBy(*same)
              .agg(F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count("*").alias("group_size"))
              .select(F.col("recipe").alias("r"), F.col("digests").alias("d"), "keep", "group_size"))
    return (listed.join(groups, (F.col("recipe") == F.col("r")) & F.col("digests").eqNullSafe(F.col("d")))
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("row_id") == F.col("keep.row_id")).alias("kept"), "text_sha256"))
