"""Test-set passages in training documents, found with a distributed positional inverted index.

The index holds, for each segment of the corpus and each term of the test items,
the documents and word positions where the term stands. Test items are cut into
windows. A window is sent to the segments that hold its rarest term; there the
postings of its terms are intersected, the rarest first, each shifted by the
term's offset. With ``slop`` extra words allowed, the same walk finds proximity
matches.

Positions that can't be part of any match are left out of the index: too few
test terms stand around them, or no run of words is shared with a test item. A
Bloom filter of fixed size tells, so neither test items nor documents pass
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm import words
from vireo.llm.storage import stored

#: Bits of the filter that each task holds (16 MB). A fuller filter lets more positions into the index, but loses none.
FILTER_BITS = 1 << 27
#: Windows that one search holds in memory at most, about; larger test sets are searched in turns.
HELD_WINDOWS = 2_000_000
#: Windows of one item are kept together in groups of this many.
SLICE = 1 << 16

WINDOW_SCHEMA = "item long, item_id string, place long, terms array<long>"
INDEX_SCHEMA = "part string, segment long, doc int, doc_id long, n_words long, term long, docs array<int>, positions array<int>"
MATCH_SCHEMA = "segment long, doc int, item_id string, first long, last long, exact boolean"
MATCH_TYPES = pa.schema([("segment", pa.int64()), ("doc", pa.int32()), ("item_id", pa.string()), ("first", pa.int64()),
                         ("last", pa.int64()), ("exact", pa.bool_())])


def _windows(window: int):
    """All windows of the items' words; a shorter item is one window, one without words has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.iter_words(batch.column("text"), words.NOT_ALPHANUMERIC):
                owners = block.owners()
                place = np.arange(len(owners)) - block.bounds[owners]
                left = block.bounds[owners + 1] - np.arange(len(owners))
                starts = np.flatnonzero((left >= window) | (place == 0))
                for k in range(0, len(starts), SLICE):
                    at = starts[k:k + SLICE]
                    sizes = np.minimum(left[at], window)
                    ends = np.cumsum(sizes)
                    own = pa.array(owners[at] + block.first)
                    terms = block.hashes[np.arange(ends[-1]) + np.repeat(at - ends + sizes, sizes)].view(np.int64)
                    yield pa.record_batch([
                        batch.column("item").take(own), batch.column("item_id").take(own), pa.array(place[at]),
                        pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(terms))],
                        names=["item", "item_id", "place", "terms"])

    return run


def _by_size(terms: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Windows of each length as a matrix of terms, with their row numbers."""
    sizes = np.asarray(pc.list_value_length(terms)).astype(np.int64)
    values, ends = np.asarray(pc.list_flatten(terms)), np.cumsum(sizes)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield size, values[(ends[rows] - size)[:, None] + np.arange(size)], rows


def _shared_run(size: int, slop: int) -> int:
    """With up to ``slop`` words in between, a match still has this many words of its window in a row."""
    return -(-size // (slop + 1))


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive words, along the last axis."""
    count = max(hashes.shape[-1] - length + 1, 0)
    out = hashes[..., :count]
    for k in range(1, length):
        out = words.mix(out) + hashes[..., k:k + count]
    return out


def _bits(hashes: np.ndarray, size: int, runs: bool) -> np.ndarray:
    """Places in the filter for terms, or runs of terms, of windows of one length."""
    return words.mix(hashes + np.uint64(2 * size + runs)) & np.uint64(FILTER_BITS - 1)


def _filter_parts(slop: int):
    """The filter's 64-bit blocks that the windows of a batch set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, matrix, _ in _by_size(batch.column("terms")):
                hashes = matrix.view(np.uint64)
                bits = np.unique(np.concatenate([_bits(hashes, size, False).ravel(),
                                                 _bits(_runs(hashes, _shared_run(size, slop)), size, True).ravel()]))
                block, at = np.unique(bits >> np.uint64(6), return_index=True)
                values = np.bitwise_or.reduceat(np.uint64(1) << (bits & np.uint64(63)), at)
                yield pa.record_batch([pa.array(block.astype(np.int64)), pa.array(values.view(np.int64))], names=["block", "bits"])

    return run


def _word_filter(windows: DataFrame, slop: int) -> np.ndarray:
    """A Bloom filter of the windows' terms and runs; the driver gets its blocks, whose number has a fixed bound."""
    parts = windows.select("terms").mapInArrow(_filter_parts(slop), "block long, bits long")
    blocks = parts.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS >> 6, dtype=np.uint64)
    out[np.asarray(blocks.column("block"))] = np.asarray(blocks.column("bits")).view(np.uint64)
    return out


def _plausible(block: words.Words, marks: np.ndarray, sizes: list[int], slop: int) -> np.ndarray:
    """Positions of test terms in stretches that may match a window: enough terms, and a run of words in common."""

    def marked(hashes: np.ndarray, size: int, runs: bool) -> np.ndarray:
        bits = _bits(hashes, size, runs)
        return (marks[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)

    count = len(block.hashes)
    keep = np.zeros(count, dtype=bool)
    begins, limit = np.arange(count), np.repeat(block.bounds[1:], block.counts())
    for size in sizes:
        length = _shared_run(size, slop)
        known, shared = marked(block.hashes, size, False), marked(_runs(block.hashes, length), size, True)
        terms, runs = np.zeros(count + 1, np.int64), np.zeros(count + 1, np.int64)
        np.cumsum(known, out=terms[1:])
        np.cumsum(shared, out=runs[1:len(shared) + 1])
        runs[len(shared) + 1:] = runs[len(shared)]
        ends = np.minimum(begins + size + slop, limit)
        good = np.flatnonzero((terms[ends] - terms[:-1] >= size) & (runs[np.maximum(ends - length + 1, begins)] > runs[:-1]))
        inside = np.zeros(count + 1, dtype=np.int64)
        np.add.at(inside, good, 1)
        np.add.at(inside, ends[good], -1)
        keep |= known & (np.cumsum(inside[:-1]) > 0)
    return keep


def _postings(marks: np.ndarray, sizes: list[int], slop: int):
    """The documents of each batch with their word counts, then the batch's postings by term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in INDEX_SCHEMA.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        for number, batch in enumerate(batches):
            segment = (TaskContext.get().partitionId() << 32) + number
            counts, found, docs, positions = [], [], [], []
            for block in words.iter_words(batch.column("text"), words.NOT_ALPHANUMERIC):
                counts.append(block.counts())
                keep = np.flatnonzero(_plausible(block, marks, sizes, slop))
                own = block.owners()[keep]
                found.append(block.hashes[keep].view(np.int64))
                docs.append(own + block.first)
                positions.append(keep - block.bounds[own])
            rows = batch.num_rows
            columns = {"part": ["documents"] * rows, "segment": np.full(rows, segment), "doc": np.arange(rows, dtype=np.int32),
                       "doc_id": batch.column("doc_id"), "n_words": np.concatenate([np.zeros(0, np.int64), *counts])}
            yield pa.record_batch([columns[n] if isinstance(columns.get(n), pa.Array) else pa.array(columns[n], k)
                                   if n in columns else pa.nulls(rows, k) for n, k in zip(names, kinds)], names=names)
            if found and sum(map(len, found)):
                found, docs, positions = map(np.concatenate, (found, docs, positions))
                order = np.argsort(found, kind="stable")  # documents and positions stay ascending within a term
                own, at = np.unique(found[order], return_index=True)
                ends = pa.array(np.append(at, len(order)).astype(np.int32))
                columns = {"part": pa.array(["postings"] * len(own)), "segment": pa.array(np.full(len(own), segment)),
                           "term": pa.array(own),
                           "docs": pa.ListArray.from_arrays(ends, pa.array(docs[order].astype(np.int32))),
                           "positions": pa.ListArray.from_arrays(ends, pa.array(positions[order].astype(np.int32)))}
                yield pa.record_batch([columns.get(n, pa.nulls(len(own), k)) for n, k in zip(names, kinds)], names=names)

    return run


def _follow(at: np.ndarray, begin: np.ndarray, reach: int, postings: np.ndarray, step: int) -> np.ndarray:
    """The next posting after (``step`` 1) or before (-1) each place; -1 where it is over ``reach`` from ``begin``."""
    if step > 0:
        spot = np.searchsorted(postings, at, side="right")
    else:
        spot = np.searchsorted(postings, at, side="left") - 1
    inside = (spot >= 0) & (spot < len(postings))
    next_at = postings[np.clip(spot, 0, len(postings) - 1)]
    return np.where(inside & (np.abs(next_at - begin) <= reach), next_at, -1)


def occurrences(row: np.ndarray, postings: dict[int, np.ndarray], slop: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each occurrence of a phrase, with up to ``slop`` words in between."""
    sizes = [len(postings[t]) for t in row.tolist()]
    rarest = int(np.argmin(sizes))
    first = last = anchor = postings[int(row[rarest])]
    for k in sorted((k for k in range(len(row)) if k != rarest), key=sizes.__getitem__)[:2]:  # the next rarest must stand near
        other, offset = postings[int(row[k])], k - rarest
        low = np.searchsorted(other, anchor + offset - (slop if offset < 0 else 0))
        high = np.searchsorted(other, anchor + offset + (slop if offset > 0 else 0), side="right")
        anchor = anchor[high > low]
        if not len(anchor):
            return anchor, anchor
    first = last = anchor
    for k in range(rarest + 1, len(row)):
        last = _follow(last, anchor, k - rarest + slop, postings[int(row[k])], 1)
        anchor, first, last = anchor[last >= 0], first[last >= 0], last[last >= 0]
    for k in range(rarest - 1, -1, -1):
        first = _follow(first, anchor, rarest - k + slop, postings[int(row[k])], -1)
        anchor, last, first = anchor[first >= 0], last[first >= 0], first[first >= 0]
    near = last - first < len(row) + slop
    return first[near], last[near]


def _search(slop: int):
    """Matches of the windows sent to one segment, given its postings."""

    def run(rows: pa.Table, windows: pa.Table) -> pa.Table:
        if not rows.num_rows or not windows.num_rows:
            return MATCH_TYPES.empty_table()
        segment = rows.column("segment")[0].as_py()
        postings = {t: (np.array(d.values, dtype=np.int64) << 32) + np.array(p.values)
                    for t, d, p in zip(rows.column("term").to_pylist(), rows.column("docs"), rows.column("positions"))}
        held = np.array(sorted(postings), dtype=np.int64)
        found = {True: [], False: []}
        for size, matrix, numbers in _by_size(windows.column("terms")):
            present = held[np.minimum(np.searchsorted(held, matrix), len(held) - 1)] == matrix
            for k in np.flatnonzero(present.all(axis=1)).tolist():
                first, last = occurrences(matrix[k], postings, slop)
                exact = last - first == size - 1
                for kind in (True, False):
                    if (exact == kind).any():
                        own = np.full(int((exact == kind).sum()), numbers[k])
                        found[kind].append(np.stack([own, first[exact == kind], last[exact == kind]]))
        out, items = [MATCH_TYPES.empty_table()], np.asarray(windows.column("item"))
        for kind, parts in found.items():
            if parts:
                own, first, last = np.concatenate(parts, axis=1)
                order = np.lexsort((first, items[own]))
                own, first, last = own[order], first[order], last[order]
                fresh = np.ones(len(own), dtype=bool)  # overlapping windows of an item make one passage
                fresh[1:] = (items[own[1:]] != items[own[:-1]]) | (first[1:] > last[:-1] + 1)
                at = np.flatnonzero(fresh)
                last = np.maximum.reduceat(last, at)
                out.append(pa.table({
                    "segment": pa.array(np.full(len(at), segment)), "doc": pa.array((first[at] >> 32).astype(np.int32)),
                    "item_id": windows.column("item_id").take(pa.array(own[at])),
                    "first": pa.array(first[at] & 0xFFFFFFFF), "last": pa.array(last & 0xFFFFFFFF),
                    "exact": pa.array([kind] * len(at))}, schema=MATCH_TYPES))
        return pa.concat_tables(out)

    return run


def _routed(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Each window once for every segment that holds its rarest term; windows with a term that is nowhere go."""
    places = postings.select("segment", "term", F.size("positions").alias("count"))
    counts = places.groupBy("term").agg(F.sum("count").alias("count"))
    rarest = (windows.select("item", "place", F.size("terms").alias("size"), F.explode("terms").alias("term"))
              .join(counts, "term").groupBy("item", "place", "size")
              .agg(F.min(F.struct("count", "term"))["term"].alias("term"), F.count("*").alias("known"))
              .where("known = size").select("item", "place", "term"))
    return windows.join(rarest, ["item", "place"]).join(places.select("segment", "term"), "term").drop("term")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 2) -> tuple[DataFrame, DataFrame]:
    """Passages of ``items`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns the documents (``segment``, ``doc``, ``doc_id``, ``n_words``) and the
    passages in them: ``item_id``, the first and last word's position and whether
    the words follow each other exactly or with up to ``slop`` words in between.
    A passage holds at least ``window`` words of the item, or all of a shorter one;
    a passage of many thousand words may come in overlapping parts.
    Words are runs of letters and digits, A-Z lower-cased. A null text has none.
    """
    texts = items.select(F.col("item_id").cast("string"), "text").distinct()
    windows = stored(texts.withColumn("item", F.xxhash64("item_id", "text")).mapInArrow(_windows(window), WINDOW_SCHEMA), "test-windows")
    lengths = windows.groupBy(F.size("terms").alias("size")).count().collect()  # at most ``window`` rows
    marks = _word_filter(windows, slop)
    index = stored(docs.select(F.col("doc_id").cast("long"), "text")
                   .mapInArrow(_postings(marks, sorted(r["size"] for r in lengths), slop), INDEX_SCHEMA), "positional-index")

    postings = index.where("part = 'postings'").select("segment", "term", "docs", "positions")
    turns = -(-sum(r["count"] for r in lengths) // HELD_WINDOWS) or 1
    turn = F.pmod(F.xxhash64("item", F.floor(F.col("place") / SLICE)), F.lit(turns)).alias("turn")
    sent = _routed(windows, postings).select("segment", turn, "item", "item_id", "terms")
    every_turn = postings.select("*", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)).cast("array<long>")).alias("turn"))
    passages = (every_turn.groupBy("segment", "turn").cogroup(sent.groupBy("segment", "turn"))
                .applyInArrow(_search(slop), MATCH_SCHEMA))
    return index.where("part = 'documents'").select("segment", "doc", "doc_id", "n_words"), passages


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 2) -> DataFrame:
    """How much of each document stands in test items.

    Returns for every row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside exact passages), ``item_ids`` (their items as text, ascending, each
    once) and ``near_item_ids`` (items found by proximity). Documents and items
    without words have no passages; an item without an id counts towards
    ``n_hit`` only. Repeated rows are all returned.
    """
    documents, passages = find_passages(docs, items, window, slop)
    spans = F.array_sort(F.collect_set(F.when(F.col("exact"), F.struct("first", F.col("last").alias("final")))))
    found = passages.groupBy("segment", "doc").agg(
        spans.alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("item_ids"),
        F.array_sort(F.collect_set(F.when(~F.col("exact"), F.col("item_id")))).alias("near_item_ids"))
    covered = F.expr("""aggregate(spans, struct(0L AS words, -1L AS reach),
        (a, s) -> struct(a.words + greatest(0L, s.final - greatest(s.first - 1, a.reach)) AS words,
                         greatest(a.reach, s.final) AS reach), a -> a.words)""")
    none = F.array().cast("array<string>")
    return (documents.join(found.withColumn("n_hit", covered), ["segment", "doc"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids"), F.coalesce("near_item_ids", none).alias("near_item_ids")))
