"""How the tokens of two tokenizers line up in the same text.

Vocabularies are compared by what overlaps what: a token of the first tokenizer
and one of the second are linked where they share bytes of the text. Copies of a
text are split and aligned once: texts are grouped by their whole content, and
every count is weighted by the number of copies. Measures then go back to the
documents by the digest of their text.

Both tokenizers treat the stretches between single spaces apart from each other.
Each task therefore keeps the alignment of every stretch it has met, and a text
is put together from those.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.storage import stored

#: Where a single space follows another character, both tokenizers start a new token.
STRETCH = re.compile(r"(?<=\S)(?= \S)")
#: A worker remembers the alignment of so many stretches; beyond that it starts anew.
KNOWN_STRETCHES = 400_000
#: Texts that are put together in one go.
TEXTS_AT_ONCE = 512
#: Links found in at least one of so many parts of all occurrences go to every task; there can't be more of them.
FREQUENT_LINKS = 500_000

SCHEMA = ("text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "links array<long>, times array<int>")


class Alignment(NamedTuple):
    """Measures of each document, and the number of documents that hold each link."""

    documents: DataFrame
    links: DataFrame


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Splits texts with a byte-level tokenizer and a sentence-piece one, and finds which tokens share bytes."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tokenizers

        self.byte_level = tokenizers.Tokenizer.from_file(byte_file)
        self.byte_level.encode_special_tokens = True
        letters = _byte_letters()
        self.byte_tokens = {i: bytes(letters[c] for c in token) for token, i in self.byte_level.get_vocab().items()
                            if letters.keys() >= set(token)}
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.piece_tokens = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("\u2581", " ").encode()
                             for i, name in enumerate(names)]
        splits = json.loads(self.byte_level.to_str())["pre_tokenizer"]
        # Else a token may reach from one stretch into the next, and texts stay whole.
        self.separable = (splits["type"] == "ByteLevel" and splits["use_regex"]
                          and not any("\u2581" in name.lstrip("\u2581") for name in names))
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = array("q")  # for each stretch its tokens of either kind, groups and links, or -1 if it isn't kept whole
        self.link_numbers: dict[int, int] = {}
        self.links, self.link_ends = array("q"), array("q", [0])

    def stretches(self, text: str) -> list[str]:
        return STRETCH.split(f" {text}") if self.separable else [f" {text}"]

    def learn(self, stretches: Iterator[str]) -> None:
        new = [s for s in dict.fromkeys(stretches) if s not in self.numbers]
        encoded = self.byte_level.encode_batch(new, add_special_tokens=False)
        for stretch, a, b in zip(new, encoded, self.pieces.encode([s[1:] for s in new], num_threads=1)):
            self.numbers[stretch] = len(self.numbers)
            self._align(stretch.encode(), a.ids, b)

    def _align(self, text: bytes, a: list[int], b: list[int]) -> None:
        own, other = [self.byte_tokens.get(i, b"") for i in a], [self.piece_tokens[i] for i in b]
        if b"".join(own) != text or b"".join(other) != text:
            self.groups.append("")
            self.sizes.extend((-1, 0, 0, 0))
            self.link_ends.append(len(self.links))
            return
        groups, before = [], len(self.links)
        i = j = from_a = from_b = 0
        end_a, end_b = len(own[0]), len(other[0])
        while True:
            link = a[i] << 32 | b[j]
            self.links.append(self.link_numbers.setdefault(link, len(self.link_numbers)))
            gap = end_a - end_b
            if gap <= 0:
                i += 1
            if gap >= 0:
                j += 1
            if not gap:
                groups.append(f"{','.join(map(str, a[from_a:i]))}|{','.join(map(str, b[from_b:j]))}")
                from_a, from_b = i, j
                if i == len(a):
                    break
            if gap <= 0:
                end_a += len(own[i])
            if gap >= 0:
                end_b += len(other[j])
        self.groups.append(";".join(groups))
        self.sizes.extend((len(a), len(b), len(groups), len(self.links) - before))
        self.link_ends.append(len(self.links))

    def measure(self, texts: list[str]) -> list[pa.Array]:
        """Columns of sizes, digests of the groups, and each text's different links and how often it has them."""
        if len(self.numbers) > KNOWN_STRETCHES:
            self.forget()
        split = [self.stretches(t) for t in texts]
        self.learn(chain.from_iterable(split))
        numbers = [[self.numbers[s] for s in own] for own in split]
        counts = np.fromiter(map(len, numbers), np.int64, len(numbers))
        joined = np.fromiter(chain.from_iterable(numbers), np.int64, counts.sum())
        starts = np.cumsum(counts) - counts
        sizes = np.array(self.sizes).reshape(-1, 4)[joined]
        whole = np.minimum.reduceat(sizes[:, 0], starts) >= 0
        sums = np.add.reduceat(sizes, starts) * whole[:, None]
        digests = [hashlib.sha256(";".join([self.groups[n] for n in own]).encode()).hexdigest() if kept else ""
                   for own, kept in zip(numbers, whole.tolist())]

        used, often = np.unique((np.repeat(np.arange(len(texts)), counts) << 32 | joined)[np.repeat(whole, counts)], return_counts=True)
        owner, number = used >> 32, used & 0xFFFFFFFF
        ends = np.array(self.link_ends)
        length = ends[number + 1] - ends[number]
        place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(ends[number], length)
        links, spot = np.unique(np.repeat(owner, length) << 32 | np.array(self.links)[place], return_inverse=True)
        times = np.bincount(spot, np.repeat(often, length), len(links)).astype(np.int32)
        ids = np.fromiter(self.link_numbers, np.int64, len(self.link_numbers))[links & 0xFFFFFFFF]
        offsets = pa.array(np.searchsorted(links >> 32, np.arange(len(texts) + 1)).astype(np.int32))
        return [*map(pa.array, sums.T), pa.array(digests, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(ids)),
                pa.ListArray.from_arrays(offsets, pa.array(times))]


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    """One for each worker, which keeps what it has learned for its next tasks."""
    return Aligner(byte_file, piece_file)


def _align_texts(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(byte_file, piece_file)
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            yield pa.record_batch([part.column("text_key"), part.column("copies"), *aligner.measure(part.column("text").to_pylist())], names)


def _weigh(batches: Iterator[pa.RecordBatch], known: np.ndarray, documents: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over the links whose counts are at hand; the others are listed."""
    for batch in batches:
        lists = batch.column("links")
        links, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
        bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
        spot = np.minimum(np.searchsorted(known, links), len(known) - 1)
        found = known[spot] == links

        def total(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.append(0, np.cumsum(values))[bounds]))

        rest = pa.array(np.append(0, np.cumsum(~found))[bounds].astype(np.int32))
        listed = pa.StructArray.from_arrays([pa.array(links[~found]), pa.array(times[~found])], ["link", "times"])
        yield pa.record_batch([batch.column("text_key"), total(times * found * best[spot]), total(times * found * documents[spot]),
                               pa.ListArray.from_arrays(rest, listed)], ["text_key", "n_best", "count_sum", "rest"])


def _link_counts(texts: DataFrame) -> DataFrame:
    """For each link its number of documents, and whether no other link of its first token has more."""
    counts = texts.select(F.explode("links").alias("link"), "copies").groupBy("link").agg(F.sum("copies").alias("documents"))
    counts = stored(counts.withColumn("a", F.shiftright("link", 32).cast("int")), "token-link-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return stored(counts.join(most, "a").select("link", "documents", (F.col("documents") == F.col("most")).alias("best")), "token-links")


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str) -> Alignment:
    """How two tokenizers split the texts of ``docs`` (``doc_id``, ``text``), and which of their tokens correspond.

    ``byte_file`` is a byte-level tokenizer (A), ``piece_file`` a sentence-piece
    model (B). A space is put before each text. Tokens are linked where they share
    bytes; places where both kinds end cut them into groups. ``documents`` has for
    each row ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links that are
    in no fewer documents than any other link of their A token), ``count_sum``
    (documents with the link, summed over all links) and ``groups_sha256`` of the
    groups as ``a1,a2|b1;a3|b2,b3``. ``links`` has ``a``, ``b`` and ``documents``.

    Null and empty texts have no tokens, nor do texts that a tokenizer changes:
    their numbers are 0 and the digest is empty. Strings of special tokens are
    plain text. Repeated rows count each time; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2("text", 256)).alias("text_key"), "text")
    distinct = rows.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    keyed = distinct.select("text", "copies", F.unhex(F.sha2("text", 256)).alias("text_key"))
    texts = stored(keyed.mapInArrow(lambda part: _align_texts(part, byte_file, piece_file), SCHEMA), "aligned-texts")
    counts = _link_counts(texts)

    total = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = counts.where(F.col("documents") * FREQUENT_LINKS >= total).toArrow().sort_by("link")
    known = [np.append(frequent[name].to_numpy(), end) for name, end in (("link", np.iinfo(np.int64).max), ("documents", 0), ("best", 0))]
    held = docs.sparkSession.sparkContext.broadcast(known)
    weighed = stored(texts.select("text_key", "links", "times").mapInArrow(
        lambda part: _weigh(part, *held.value),
        "text_key binary, n_best long, count_sum long, rest array<struct<link:long,times:long>>"), "weighed-texts")
    rare = weighed.select("text_key", F.inline("rest")).join(counts, "link").select(
        "text_key", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("documents")).alias("count_sum"))
    sums = weighed.select("text_key", "n_best", "count_sum").union(rare).groupBy("text_key").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    sizes = ["n_a", "n_b", "n_groups", "n_links"]
    measures = texts.select("text_key", *sizes, "groups_sha256").join(sums, "text_key")
    found = rows.select("doc_id", "text_key").join(measures, "text_key", "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in [*sizes, "n_best", "count_sum"]),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    links = counts.select(F.shiftright("link", 32).cast("int").alias("a"), F.col("link").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "documents")
    return Alignment(found, links)
