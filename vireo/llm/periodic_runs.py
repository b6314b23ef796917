"""Passages that repeat the same words over and over, such as looping model output or pasted tables.

A run is a stretch of words in which words a fixed distance apart are equal,
and which can't grow at either end. Every run holds a block of 2**k words,
starting at a multiple of half that length, that stands again one period
further on. So each block looks for its next copies in the window after it. A
suffix array has all copies of a block side by side, and a wavelet tree over it
gives the next one after any place. Copies that overlap form a progression,
whose step is a candidate period at once. Every candidate is then extended to
both sides as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shorter stretches are never runs, however often they repeat.
MIN_LENGTH = 12
#: The shortest blocks have 2**2 words. With starts two apart, every run of MIN_LENGTH words holds one and its copy.
LOWEST = 2
#: Texts are searched together in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 4 << 20

SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUNS = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Numbers below 2**bits in a fixed order; finds the next larger one within any part of that order."""

    def __init__(self, values: np.ndarray, bits: int):
        self.size, self.levels = len(values), []
        for bit in range(bits - 1, -1, -1):
            low = (values >> bit) & 1 == 0
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(low, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[low], values[~low]])

    def successor(self, lo: np.ndarray, hi: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` in places ``lo`` to ``hi``, or -1."""
        below, a, b = np.zeros(len(lo), np.int64), lo, hi
        for bit, zeros in self.levels:
            za, zb, right = zeros[a], zeros[b], (least >> bit) & 1 == 1
            below += np.where(right, zb - za, 0)
            a, b = np.where(right, zeros[-1] + a - za, za), np.where(right, zeros[-1] + b - zb, zb)
        found = below < hi - lo
        value, a, b, skip = np.zeros(len(lo), np.int64), lo, np.where(found, hi, lo), below
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            right = skip >= zb - za
            skip = np.where(right, skip - (zb - za), skip)
            value |= right.astype(np.int64) << bit
            a, b = np.where(right, zeros[-1] + a - za, za), np.where(right, zeros[-1] + b - zb, zb)
        return np.where(found, value, -1)


class SuffixArray:
    """The order of all suffixes that share their first ``2**LOWEST`` words with another one of their text.

    ``ranks[k][i]`` is the same number for all places of a text at which the same
    ``2**(LOWEST + k)`` words follow. It is the first of the places in ``order``
    that these suffixes fill, up to ``ends[k]`` there. Where no other suffix
    shares the words, the number is negative and unique.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray, last: np.ndarray):
        """``first`` and ``last`` hold, for each word, where its text starts and ends."""
        self.words, self.first, self.last = words, first, last
        unique = -1 - np.arange(len(words) + 1, dtype=np.int32)
        at = _recurring(words, first, last)
        pairs = [words[at + k].astype(np.int64) << 32 | words[at + k + 1] for k in (2, 0)]
        keys = [*pairs, first[at]]
        sort = np.lexsort(keys)
        self.order = at[sort]
        fresh = np.ones(len(at), bool)
        fresh[1:] = np.logical_or.reduce([np.diff(k[sort]) != 0 for k in keys])
        slots = np.arange(len(at))
        self.ranks, self.ends = [], []
        size = 1 << LOWEST
        while len(slots):
            heads = np.flatnonzero(fresh)
            counts = np.diff(np.append(heads, len(slots)))
            lead, shared = np.repeat(slots[heads], counts), np.repeat(counts, counts) > 1
            rank, ends = unique.copy(), np.zeros(len(at), np.int64)
            ends[slots[heads]] = slots[heads] + counts
            slots, lead = slots[shared], lead[shared]
            if not len(slots):
                break
            places = self.order[slots]
            rank[places] = lead
            self.ranks.append(rank)
            self.ends.append(ends)
            after = np.minimum(places + size, len(words))
            follow = np.where(after + size <= last[places], rank[after], unique[places])
            keys = lead.astype(np.int64) << 32 | (follow.astype(np.int64) + (1 << 31))
            sort = np.argsort(keys, kind="stable")
            self.order[slots] = places[sort]
            fresh = np.ones(len(slots), bool)
            fresh[1:] = np.diff(keys[sort]) != 0
            size *= 2

    def agree_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from places ``a`` and ``b`` of a text on; ``a`` comes first."""
        limit, done = self.last[a], np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            same = self.ranks[k][a + done] == self.ranks[k][b + done]
            done += same.astype(np.int64) << (LOWEST + k)
        for _ in range((1 << LOWEST) - 1):
            y = b + done
            done += (y < limit) & (self.words[a + done] == self.words[np.minimum(y, len(self.words) - 1)])
        return done

    def agree_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal right before places ``a`` and ``b`` of a text; ``a`` comes first."""
        limit, done = self.first[a], np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            x, y = a - done - (1 << LOWEST + k), b - done - (1 << LOWEST + k)
            same = (x >= limit) & (self.ranks[k][np.maximum(x, 0)] == self.ranks[k][y])
            done += same.astype(np.int64) << (LOWEST + k)
        for _ in range((1 << LOWEST) - 1):
            x, y = a - done - 1, b - done - 1
            done += (x >= limit) & (self.words[np.maximum(x, 0)] == self.words[y])
        return done


def _recurring(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places at which ``2**LOWEST`` words follow that may stand in the same text again; few others are among them."""
    places = np.flatnonzero(np.arange(len(words)) + (1 << LOWEST) <= last)
    mixed = first[places].astype(np.uint64)
    for k in range(1 << LOWEST):
        mixed = (mixed ^ words[places + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.sort(mixed)
    seen = np.zeros(1 << 20, bool)
    seen[order[1:][order[1:] == order[:-1]] & np.uint64(len(seen) - 1)] = True
    return places[seen[mixed & np.uint64(len(seen) - 1)]]


def _candidates(suffixes: SuffixArray, tree: WaveletTree, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks of one length, and the distances from there to their copies in the window after them."""
    size, rank, first = 1 << LOWEST + level, suffixes.ranks[level], suffixes.first
    block = np.flatnonzero(rank[:-1] >= 0)
    block = block[(block - first[block]) % (size // 2) == 0]
    at, found = block, []
    while len(block):
        lo = rank[block].astype(np.int64)
        after = tree.successor(lo, suffixes.ends[level][lo], at + 1 - first[block])
        more = (after >= 0) & (after + first[block] - block <= 3 * size - 2)
        block, at = block[more], at[more]
        after = after[more] + first[block]
        step = after - at
        close = step <= size // 2
        reach = np.where(close, 0, step)
        reach[close] = suffixes.agree_after(at[close], after[close]) + step[close] - size
        copies = np.maximum(reach // step, 1)
        # A block's own progression has one period. Of another progression, every copy may be one period away.
        listed = np.where(close & (at == block), 1, np.minimum(copies, (block + 3 * size - 2 - at) // step))
        nth = np.arange(listed.sum()) - np.repeat(np.cumsum(listed) - listed, listed) + 1
        found.append((np.repeat(block, listed), np.repeat(at - block, listed) + nth * np.repeat(step, listed)))
        at = at + copies * step
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (block, block)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs in texts that follow one another, as rows of text, start in the text, length and period, sorted.

    ``words`` holds a number for each word; text ``i`` has those from
    ``bounds[i]`` to ``bounds[i + 1]``.
    """
    counts = np.diff(bounds)
    first, last = np.repeat(bounds[:-1], counts), np.repeat(bounds[1:], counts)
    suffixes = SuffixArray(words, first, last)
    tree = WaveletTree(suffixes.order - first[suffixes.order], int(counts.max(initial=1)).bit_length())
    found = []
    for level in range(len(suffixes.ranks)):
        block, period = _candidates(suffixes, tree, level)
        start = block - suffixes.agree_before(block, block + period)
        end = block + period + suffixes.agree_after(block, block + period)
        run = end - start >= np.maximum(MIN_LENGTH, 2 * period)
        found.append(np.unique(np.column_stack([start, end, period])[run], axis=0))
    runs = np.unique(np.concatenate([*found, np.zeros((0, 3), np.int64)]), axis=0)
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    start, end, period = runs[smallest].T
    out = np.column_stack([np.searchsorted(bounds, start, side="right") - 1, start - first[start], end - start, period])
    return out[np.lexsort(out.T[::-1])]


def _collapsed(words: pa.Array, bounds: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Each text's words without those that a run repeats, joined by one space."""
    depth = np.zeros(len(words) + 1, np.int64)
    start = bounds[runs[:, 0]] + runs[:, 1]
    np.add.at(depth, start + runs[:, 3], 1)
    np.add.at(depth, start + runs[:, 2], -1)
    keep = np.cumsum(depth[:-1]) == 0
    if not keep.all():
        words = words.filter(pa.array(keep))
        bounds = np.append(0, np.cumsum(keep))[bounds]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), words), " ")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + GROUP_BYTES, side="right")))
            # Splits at space, tab, newline, vertical tab, form feed and carriage return, and only there.
            split = pc.ascii_split_whitespace(texts.slice(at, upto - at).cast(pa.string()))
            words, bounds = split.flatten(), np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)))
            real = pc.greater(pc.binary_length(words), 0)
            bounds = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))[bounds].astype(np.int64)
            words = words.filter(real)
            runs = find_runs(words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int32), bounds)
            listed = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], fields=list(_RUNS))
            offsets = np.searchsorted(runs[:, 0], np.arange(upto - at + 1)).astype(np.int32)
            yield pa.record_batch([batch.column("doc_id").slice(at, upto - at), pa.ListArray.from_arrays(pa.array(offsets), listed),
                                   _collapsed(words, bounds, runs)], names=["doc_id", "runs", "collapsed"])
            at = upto
        pa.default_memory_pool().release_unused()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text of ``docs`` (``doc_id``, ``text``), and the text without their repetitions.

    Words are separated by ASCII white space and compared as written. A run has
    ``MIN_LENGTH`` words and two periods at least. ``runs`` lists ``start`` (a word
    number from 0), ``length`` and smallest ``period`` of each, by start, then
    period. ``collapsed`` has the words that no run repeats, joined by one space:
    of each run, the first period stays. Runs may overlap. A null or empty text
    has no runs and an empty ``collapsed``. Other columns are ignored; repeated
    rows give repeated rows, an empty table gives none.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_search, SCHEMA)
