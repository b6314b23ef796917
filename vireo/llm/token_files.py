"""Token ids of a corpus as Parquet list columns that can be read selectively.

Every text is encoded with a ready-made tokenizer file and written in ascending
document order. The files keep the ids in one list column, dictionary-encoded
(a vocabulary fits one dictionary page), and the ids' positions in delta-encoded
integer columns. Row groups and pages have a set size and carry page indexes, so
a reader can fetch the lengths alone, or the ids of a few documents, without
touching the rest.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.llm import words
from vireo.llm.storage import stored

#: Words, and parts of words, whose ids a worker remembers; beyond that it starts anew.
REMEMBERED_WORDS, REMEMBERED_PARTS = 1_000_000, 250_000

#: Documents that Spark reads, and hands to Python, together. Its own defaults, thousands, hold tens of megabytes of ids.
ROWS_AT_ONCE = 512

TOKEN_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, tokens array<int>"


#: Letters, digits and signs up to U+024F, which lower-casing and composition treat alike everywhere; no special tokens.
PLAIN = regex.compile(r"(?:(?!<\|)[\x21-\x7E\xA1-\xAC\xAE-\u012F\u0131-\u024F])+")
UNUSUAL = regex.compile(r"[^\n\x21-\x7E\xA1-\xAC\xAE-\u012F\u0131-\u024F]|<\|")
#: Bits that hold a word's number of ids.
SIZE_BITS = 24


def _byte_letters() -> dict[int, str]:
    """Each plain character as byte-level tokenizers write it: a printable letter for each of its UTF-8 bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
    return {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0x250)}


BYTE_LETTERS = _byte_letters()


def _part_pattern(tokenizer: dict) -> regex.Pattern | None:
    """The pattern by which a lower-casing byte-level tokenizer splits lines of words, or None for any other kind."""
    steps = [n["type"] for n in (tokenizer["normalizer"] or {}).get("normalizers", [])]
    split = (tokenizer["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in split] != ["Split", "ByteLevel"]:
        return None
    first, second = split
    if (first["behavior"], first["invert"], second["add_prefix_space"], second["use_regex"]) != ("Removed", True, False, False):
        return None
    return regex.compile(f"\n|{first['pattern']['Regex']}")


class WordEncoder:
    """Encodes whole texts by looking up each distinct word once.

    The supported tokenizers never join characters across white space, so the
    ids of a text are the ids of its words in a row. Words repeat far more often
    than texts do, which saves most of the tokenizer's work.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.parts: dict[str, list[int]] = {}
        self.split = _part_pattern(json.loads(self.tokenizer.to_str()))
        self.forget()

    def forget(self) -> None:
        self.table = words.WordTable()  # where a word's ids begin in ids, and how many there are
        self.ids, self.used = np.zeros(1 << 20, np.int32), 0

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        encoded = self.encode_words(texts)
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(size.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(flat), len(self.ids)), np.int32)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.table.add(hashes, (self.used + np.cumsum(size) - size << SIZE_BITS) + size)
        self.used += len(flat)

    def encode_words(self, texts: list[str]) -> list[list[int]]:
        """The ids of each word. Plain Latin words are split here, and only the parts not seen before reach the model."""
        if self.split is None:
            return self._encode_whole(texts)
        if len(self.parts) > REMEMBERED_PARTS:
            self.parts.clear()
        joined = "\n".join(texts)
        others = [k for k, t in enumerate(texts) if not PLAIN.fullmatch(t)] if UNUSUAL.search(joined) else []
        if others:
            kept = texts.copy()
            for k in others:
                kept[k] = ""
            joined = "\n".join(kept)
        parts = self.split.findall(joined.lower())
        known, tokenize = self.parts, self.tokenizer.model.tokenize
        for part in set(parts).difference(known, "\n"):
            known[part] = [t.id for t in tokenize(part.translate(BYTE_LETTERS))]
        out, own = [], []
        for part in parts:
            if part == "\n":
                out.append(own)
                own = []
            else:
                own = own + known[part] if own else known[part]
        out.append(own)
        for k, ids in zip(others, self._encode_whole([texts[k] for k in others])):
            out[k] = ids
        return out

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, block: words.Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, ``end_id`` after each, and each text's number of ids."""
        distinct, first, inverse = np.unique(block.hashes, return_index=True, return_inverse=True)
        if len(self.table.hashes) + len(distinct) > REMEMBERED_WORDS:
            self.forget()
        new = self.table.missing(distinct)
        if len(new):
            raw = block.data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode() for a, b in
                                        zip(block.starts[first[new]].tolist(), block.ends[first[new]].tolist())])
        found = self.table.find(distinct)[inverse]
        at, size = found >> SIZE_BITS, found & ((1 << SIZE_BITS) - 1)
        after = np.concatenate([[0], np.cumsum(size)])
        lengths = after[block.bounds[1:]] - after[block.bounds[:-1]] + 1
        out = np.full(int(lengths.sum()), end_id, dtype=np.int32)
        shift = at - after[:-1]
        body = np.ones(len(out), dtype=bool)
        body[np.cumsum(lengths) - 1] = False
        out[body] = self.ids[np.arange(after[-1]) + np.repeat(shift, size)]
        return out, lengths


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, so its words are learned once and not for every task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


@contextmanager
def few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside move ``ROWS_AT_ONCE`` documents at a time; then the session has its own settings again."""
    names = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name in names:
            spark.conf.set(name, ROWS_AT_ONCE)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, *, end_id: int = 1,
                      row_group_bytes: int = 64 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode ``doc_id`` and ``text`` of ``docs`` and write the ids below ``folder``.

    A null or empty text yields ``end_id`` alone. Rows without a doc_id come
    first, and rows that share one follow each other; no row is left out. Other
    columns are ignored. An empty table writes no ids. ``tokenizer_file`` must be
    readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in words.iter_words(batch.column("text"), fold=words.AS_WRITTEN):
                ids, lengths = encoder.encode(block, end_id)
                ends = np.cumsum(lengths)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(block.first, len(block)),
                    "shard": pa.array(np.full(len(block), shard, np.int32)),
                    "shard_start": pa.array(start + ends - lengths),
                    "n_tokens": pa.array(lengths),
                    "tokens": pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(ids)),
                })
                start += int(ends[-1])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    writer = ordered.mapInArrow(encode, TOKEN_SCHEMA).write.option("compression", "zstd")
    for name in ("doc_id", "shard_start", "n_tokens"):  # integers without a dictionary are delta-encoded
        writer = writer.option(f"parquet.enable.dictionary#{name}", "false")
    writer = (writer.option("parquet.writer.version", "v2")
              .option("parquet.block.size", row_group_bytes)
              .option("parquet.page.size", page_bytes))
    with few_rows_at_once(docs.sparkSession):
        writer.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The written rows with ``start``, the number of ids of all documents before each one.

    Spark prunes the list column when only lengths or positions are asked for.
    """
    rows = spark.read.schema(TOKEN_SCHEMA).parquet(folder)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))  # one row for each written partition
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    base = shards.select("shard", F.coalesce(before, F.lit(0)).alias("base"))
    return (rows.join(F.broadcast(base), "shard")
            .select("doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of each document's ids as little-endian 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            raw = memoryview(np.ascontiguousarray(lists.values.to_numpy(), dtype="<i4")).cast("B")  # no copy: ids are stored so
            at = (lists.offsets.to_numpy().astype(np.int64) * 4).tolist()
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])]
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """The checksums of all documents whose ids stand below ``folder``, read back a few documents at a time."""
    with few_rows_at_once(spark):
        return stored(token_checksums(read_token_files(spark, folder)), "token-checksums")
