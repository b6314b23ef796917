"""Word and shingle hashes of whole text columns, computed on Arrow buffers.

Several operators look at every word of a corpus. Splitting each text into
Python strings would cost more than the rest of their work, so the helpers here
find word boundaries and 64-bit word hashes with a few NumPy passes over the
UTF-8 bytes of a batch. Only A-Z are lower-cased. A null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: Longer words are hashed one by one. Modulo 2**64, long words of some regular patterns would hash alike whatever the base.
LONGEST = 256

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)

#: Bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Every ASCII byte other than a letter or digit separates words; all other letters belong to words.
NOT_ALPHABETIC = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, 1), "down": _powers(_INVERSE, 1)}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < count:
        size = max(count, BLOCK_BYTES + 1)
        _POWERS.update(up=_powers(_BASE, size), down=_powers(_INVERSE, size))
    return _POWERS["up"], _POWERS["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some consecutive texts; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    first: int
    offsets: np.ndarray  # of the texts in data
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the position of its text in the block."""
        return np.repeat(np.arange(len(self)), self.counts())


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offset of each text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, offsets if len(offsets) else np.zeros(1, np.int64)


def iter_words(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITE_SPACE,
               fold: np.ndarray = LOWER) -> Iterator[Words]:
    """The words of a text column, block by block, in order.

    ``fold`` maps each byte to the one that is hashed: A-Z are lower-cased
    unless another table (such as ``AS_WRITTEN``) is given.
    """
    yield from buffer_words(*text_buffer(texts), separators, fold)


def buffer_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE,
                 fold: np.ndarray = LOWER) -> Iterator[Words]:
    """As ``iter_words``, for texts given as bytes and offsets."""
    first, total = 0, len(offsets) - 1
    while first < total:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), total)
        yield _words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first, separators, fold)
        first = last
    pa.default_memory_pool().release_unused()  # workers live on between jobs; what one needed shouldn't stay with them


def _words(raw: np.ndarray, offsets: np.ndarray, first: int, separators: np.ndarray, fold: np.ndarray) -> Words:
    inside = ~separators[raw]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    inner = offsets[1:-1]
    cut = inner[(inner > 0) & (inner < len(raw))]  # a word never runs on into the next text
    opens[cut] = inside[cut]
    closes[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    folded = fold[raw]
    return Words(first, offsets, np.searchsorted(starts, offsets), span_hashes(folded, starts, ends), starts, ends, folded)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; equal bytes hash alike wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    for k in np.flatnonzero(ends - starts > LONGEST).tolist():
        hashes[k] = int.from_bytes(hashlib.blake2b(data[starts[k]:ends[k]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A quick hash of every ``size`` consecutive bytes, good for choosing places; it doesn't tell all windows apart."""
    (up, down), count = _power_tables(len(data) + 1), max(len(data) + 1 - size, 0)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:count]) * down[:count])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words per text, ascending, and each text's bounds.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    h, counts = words.hashes, words.counts()
    rolled = np.zeros(len(h), dtype=np.uint64)
    reach = np.repeat(words.bounds[1:], counts) - np.arange(len(h))  # words left in the text, this one included
    for k in range(size):
        step = h[k:] * _power_tables(size + 1)[0][k + 1]
        rolled[:len(h) - k] += np.where(reach[:len(h) - k] > k, step, np.uint64(0)) if k else step
    owners = words.owners()
    position = np.arange(len(h)) - np.repeat(words.bounds[:-1], counts)
    keep = (reach >= size) | (position == 0)
    values, owners = mix(rolled[keep]), owners[keep]
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values, owners = values[fresh], owners[fresh]
    return values, np.searchsorted(owners, np.arange(len(words) + 1))


class WordTable:
    """A number for each word hash seen so far; ascending, so that whole blocks are looked up at once."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)
        self.values = np.zeros(0, np.int64)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``hashes`` (ascending) that the table doesn't have."""
        if not len(self.hashes):
            return np.arange(len(hashes))
        spot = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[spot] != hashes)

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.values = np.insert(self.hashes, at, hashes), np.insert(self.values, at, values)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.hashes, hashes)]
