"""Documents linked by the Jaccard similarity of their word n-gram sets, joined in prefix trees.

Most n-grams of a corpus occur in one text only. A set that shares fewer than
the required part of its n-grams with any other set has no partner, so the join
first counts in how many sets each n-gram occurs and keeps the few sets that can
have one. Those are stored in tries in one global n-gram order, the most common
first. A probe walks a trie once for all sets below a branch, carrying the
overlap so far, and leaves the branch when the n-grams that remain can't reach
the threshold.

Texts are compared by 64-bit hashes of their n-grams. Components come first, and
links between texts that are already connected are not looked for. How many links
each text has is counted afterwards, within each component, so that no pair is
ever written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.llm import words
from vireo.llm.components import connected
from vireo.llm.storage import stored

#: N-grams that one task counts at a time (8 bytes each).
SLICE = 2_000_000
#: Sets in one trie.
BLOCK = 512
#: A set joins the tries of this many of its n-grams before the exact completion.
HOMES = 2
#: Sets of a split group that all its tries share.
HUBS = 8
#: N-grams in one trie of a component whose links are counted, about (12 bytes each).
BLOCK_GRAMS = 4_000_000
#: Cells of the table that tells which of several probes hold which n-grams (1 byte each).
CELLS = 1 << 26
#: Sets whose sizes differ by less than this factor are compared together.
SIZE_STEP = 1.1
#: Keys that hold at least one in so many rows are not shuffled; there can't be more of them.
FREQUENT = 1000


def _joined(parts: pa.Table, column: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for v in parts.column(column)), dtype=dtype)


def _spread(owners: np.ndarray, count: int) -> np.ndarray:
    return np.searchsorted(owners, np.arange(count + 1))


def _set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(values), dtype=np.uint64)])
    return words.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _measure(size: int):
    """Each document with its set's id and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.iter_words(batch.column("text")):
                values, bounds = words.shingles(block, size)
                yield pa.record_batch([
                    batch.column("doc_id").slice(block.first, len(block)),
                    pa.array(_set_ids(values, bounds).view(np.int64)), pa.array(np.diff(bounds))],
                    names=["doc_id", "set_id", "n"])

    return run


def _deal(size: int, slices: int):
    """All n-grams, dealt out by their hash; a row holds what one batch has for one slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, grams = [], [], []
            for block in words.iter_words(batch.column("text")):
                values, bounds = words.shingles(block, size)
                ids.append(_set_ids(values, bounds))
                sizes.append(np.diff(bounds))
                grams.append(values)
                if sum(map(len, grams)) >= SLICE:
                    yield from rows(ids, sizes, grams)
                    ids, sizes, grams = [], [], []
            if ids:
                yield from rows(ids, sizes, grams)

    def rows(ids: list, sizes: list, grams: list) -> Iterator[pa.RecordBatch]:
        ids, sizes, grams = np.concatenate(ids), np.concatenate(sizes), np.concatenate(grams)
        owners = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        place = ((grams >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(place, kind="stable")
        cuts = _spread(place[order], slices).tolist()
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                own, at, count = np.unique(owners[order[a:b]], return_index=True, return_counts=True)
                yield pa.record_batch([
                    pa.array([k], pa.int32()), pa.array([ids[own].tobytes()]),
                    pa.array([sizes[own].astype(np.int32).tobytes()]), pa.array([count.astype(np.int32).tobytes()]),
                    pa.array([grams[order[a:b]].tobytes()])], names=["slice", "ids", "sizes", "counts", "grams"])

    return run


def _shared(slices: int):
    """The n-grams of a slice that occur in two sets or more, dealt out anew by set."""

    def run(parts: pa.Table) -> pa.Table:
        ids, sizes = _joined(parts, "ids", "<u8"), _joined(parts, "sizes", "<i4")
        counts, grams = _joined(parts, "counts", "<i4"), _joined(parts, "grams", "<u8")
        first = np.zeros(len(ids), dtype=bool)
        first[np.unique(ids, return_index=True)[1]] = True  # copies have one set and count once
        grams, owners = grams[np.repeat(first, counts)], np.repeat(np.flatnonzero(first).astype(np.int32), counts[first])
        order = np.argsort(grams)
        grams = grams[order]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        found = np.diff(np.append(starts, len(grams)))  # in how many sets each n-gram occurs
        keep = np.repeat(found > 1, found)
        grams, owners, found = grams[keep], owners[order[keep]], np.repeat(found, np.where(found > 1, found, 0))
        home = (ids[owners] % np.uint64(slices)).astype(np.int32)
        order = np.argsort(home, kind="stable")
        cuts = _spread(home[order], slices)
        rows = [(k, order[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table({
            "home": pa.array([k for k, _ in rows], pa.int32()),
            "ids": pa.array([ids[owners[o]].tobytes() for _, o in rows], pa.binary()),
            "sizes": pa.array([sizes[owners[o]].astype(np.int32).tobytes() for _, o in rows], pa.binary()),
            "found": pa.array([found[o].astype(np.int32).tobytes() for _, o in rows], pa.binary()),
            "grams": pa.array([grams[o].tobytes() for _, o in rows], pa.binary())})

    return run


def _candidates(percent: int):
    """Sets that share enough of their n-grams, with those n-grams in global order, the most common first."""

    def run(parts: pa.Table) -> pa.Table:
        ids, sizes = _joined(parts, "ids", "<u8"), _joined(parts, "sizes", "<i4")
        found, grams = _joined(parts, "found", "<i4"), _joined(parts, "grams", "<u8")
        order = np.lexsort((grams, -found, ids))
        ids, sizes, grams = ids[order], sizes[order], grams[order]
        own, at, count = np.unique(ids, return_index=True, return_counts=True)
        keep = np.flatnonzero(100 * count >= percent * sizes[at].astype(np.int64))
        found = found[order]
        return pa.table({
            "set_id": pa.array(own[keep].view(np.int64)), "n": pa.array(sizes[at[keep]].astype(np.int64)),
            "grams": pa.array([grams[at[k]:at[k] + count[k]].tobytes() for k in keep], pa.binary()),
            "found": pa.array([found[at[k]:at[k] + count[k]].tobytes() for k in keep], pa.binary())})

    return run


class Trie:
    """A compressed prefix tree of n-gram sets; nodes are in walking order, each with where its branch ends."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        """``sets`` hold ascending positions in the global order; ``sizes`` count all n-grams of a set."""
        keys = [s.astype(">u4").tobytes() for s in sets]
        self.order = sorted(range(len(sets)), key=keys.__getitem__)
        self.grams: list[np.ndarray] = []
        self.parent, self.depth, self.leaves = [-1], [0], [[]]
        path = [0]
        previous = np.zeros(0, np.int64)
        for i in self.order:
            own = sets[i]
            width = min(len(own), len(previous))
            differ = np.flatnonzero(own[:width] != previous[:width])
            common = int(differ[0]) if len(differ) else width
            while self.depth[path[-1]] > common:
                last = path.pop()
            if self.depth[path[-1]] < common:  # the branch divides inside the node just left
                self._divide(last, common)
                path.append(last)
            if len(own) > common:
                self._add(path[-1], own[common:], len(own))
                path.append(len(self.parent) - 1)
            self.leaves[path[-1]].append(i)
            previous = own
        self._close(sizes)

    def _add(self, parent: int, grams: np.ndarray, depth: int) -> None:
        self.parent.append(parent)
        self.depth.append(depth)
        self.leaves.append([])
        self.grams.append(grams)

    def _divide(self, node: int, depth: int) -> None:
        """Cut ``node`` at ``depth``; its lower part becomes a child that takes over all that hung from it."""
        grams = self.grams[node - 1]
        kept = depth - self.depth[self.parent[node]]
        self.parent = [p + 1 if p > node else p for p in self.parent]
        below = [k for k in range(node + 1, len(self.parent)) if self.parent[k] == node]
        for k in below:
            self.parent[k] = node + 1
        self.parent.insert(node + 1, node)
        self.depth.insert(node + 1, self.depth[node])
        self.leaves.insert(node + 1, self.leaves[node])
        self.grams.insert(node, grams[kept:])
        self.grams[node - 1], self.depth[node], self.leaves[node] = grams[:kept], depth, []

    def _close(self, sizes: np.ndarray) -> None:
        self.sizes = sizes
        count = len(self.parent)
        self.end = list(range(1, count + 1))
        self.least = [min((int(sizes[i]) for i in own), default=1 << 62) for own in self.leaves]
        self.longest = list(self.depth)
        for k in range(count - 1, 0, -1):
            p = self.parent[k]
            self.end[p] = max(self.end[p], self.end[k])
            self.least[p] = min(self.least[p], self.least[k])
            self.longest[p] = max(self.longest[p], self.longest[k])
        self.flat = np.concatenate(self.grams) if self.grams else np.zeros(0, np.int64)
        lengths = np.array([len(g) for g in self.grams], dtype=np.int64)
        self.starts = np.cumsum(lengths) - lengths
        self.last = np.array([g[-1] for g in self.grams], dtype=np.int64)

    def partners(self, own: np.ndarray, size: int, percent: int, member: np.ndarray) -> Iterator[int]:
        """The stored sets whose similarity with the set ``own`` reaches ``percent``; ``member`` is a blank mask."""
        if not len(self.flat):
            return
        member[own] = True
        hits = np.add.reduceat(member[self.flat].astype(np.int64), self.starts).tolist()
        member[own] = False
        rest = (len(own) - np.searchsorted(own, self.last, side="right")).tolist()
        overlap = [0] * len(self.parent)
        k, count = 1, len(self.parent)
        while k < count:
            shared = overlap[self.parent[k]] + hits[k - 1]
            reachable = shared + min(rest[k - 1], self.longest[k] - self.depth[k])
            if (100 + percent) * reachable < percent * (size + self.least[k]):
                k = self.end[k]
                continue
            overlap[k] = shared
            for i in self.leaves[k]:
                yield i, shared
            k += 1


    def linked(self, probes: list[np.ndarray], sizes: np.ndarray, percent: int, width: int) -> Iterator[tuple[int, np.ndarray]]:
        """Stored sets, each with which of the ``probes`` are similar; the tree is walked once for all of them.

        ``sizes`` count all n-grams of the probes; positions in the global order are below ``width``.
        """
        member = np.zeros((width, len(probes)), dtype=np.uint8)
        for k, own in enumerate(probes):
            member[own, k] = 1
        hits = np.add.reduceat(member[self.flat], self.starts, axis=0, dtype=np.int32)
        rest = np.stack([len(own) - np.searchsorted(own, self.last, side="right") for own in probes], axis=1)
        overlap = np.zeros((len(self.parent), len(probes)), dtype=np.int64)
        k, count = 1, len(self.parent)
        while k < count:
            shared = overlap[self.parent[k]] + hits[k - 1]
            reachable = shared + np.minimum(rest[k - 1], self.longest[k] - self.depth[k])
            if not ((100 + percent) * reachable >= percent * (sizes + self.least[k])).any():
                k = self.end[k]
                continue
            overlap[k] = shared
            for i in self.leaves[k]:
                yield i, (100 + percent) * shared >= percent * (sizes + self.sizes[i])
            k += 1


def _find(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _places(rows: pa.Table, keep: np.ndarray) -> tuple[list[np.ndarray], int]:
    """The sets in the rows ``keep`` as ascending positions in the global order, and how many positions there are."""
    grams = [np.frombuffer(rows.column("grams")[int(i)].as_py(), "<u8") for i in keep]
    found = np.concatenate([np.frombuffer(rows.column("found")[int(i)].as_py(), "<i4") for i in keep])
    distinct, first, inverse = np.unique(np.concatenate(grams), return_index=True, return_inverse=True)
    place = np.empty(len(distinct), dtype=np.int64)
    place[np.lexsort((distinct, -found[first]))] = np.arange(len(distinct))
    return np.split(place[inverse], np.cumsum([len(g) for g in grams])[:-1]), len(distinct)


def _trie_links(percent: int):
    """Links that connect the sets of one block."""

    def run(rows: pa.Table) -> pa.Table:
        ids = rows.column("set_id").to_numpy()
        keep = np.unique(ids, return_index=True)[1]
        ids, sizes = ids[keep], rows.column("n").to_numpy()[keep]
        sets, width = _places(rows, keep)
        trie, parent, links = Trie(sets, sizes), list(range(len(ids))), []
        member = np.zeros(width, dtype=bool)
        for i, own in enumerate(sets):
            size = int(sizes[i])
            for j, shared in trie.partners(own, size, percent, member):
                if j != i and (100 + percent) * shared >= percent * (size + int(sizes[j])):
                    a, b = _find(parent, i), _find(parent, j)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
                        links.append((int(ids[i]), int(ids[j])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _partner_counts(percent: int):
    """How many documents of one block link with each set of another; both blocks may be the same."""

    def run(rows: pa.Table) -> pa.Table:
        ids, sizes, copies, block = (rows.column(c).to_numpy() for c in ("set_id", "n", "copies", "block"))
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
        partners = np.zeros(len(ids), dtype=np.int64)
        if not len(one) or not len(other):
            return pa.table({"set_id": pa.array(ids), "partners": pa.array(partners)})
        sets, width = _places(rows, np.arange(len(ids)))
        held = Trie([sets[i] for i in one], sizes[one])
        step = max(1, CELLS // (width + len(held.flat)))
        for k in range(0, len(other), step):
            probes = other[k:k + step]
            for i, linked in held.linked([sets[j] for j in probes], sizes[probes], percent, width):
                partners[one[i]] += copies[probes[linked]].sum()
                if low != high:
                    partners[probes[linked]] += copies[one[i]]
        return pa.table({"set_id": pa.array(ids), "partners": pa.array(partners)})

    return run


def _homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams whose tries a set joins: similar sets mostly agree on the smallest of a hash."""
    for batch in batches:
        homes = [[int(words.mix(np.frombuffer(g.as_py(), "<u8") + np.uint64(k)).min().view(np.int64)) for k in range(HOMES)]
                 for g in batch.column("grams")]
        yield pa.record_batch([batch.column("set_id"), pa.array(homes, pa.list_(pa.int64()))], names=["set_id", "homes"])


def _rare_grams(percent: int):
    """The rarest n-grams of each set, one of which any partner must share, and how many n-grams are left from each on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch.column("set_id").to_numpy(), batch.column("n").to_numpy()
            for i, n, packed, counts in zip(ids.tolist(), sizes.tolist(), batch.column("grams"), batch.column("found")):
                grams = np.frombuffer(packed.as_py(), "<u8")
                order = np.lexsort((grams, np.frombuffer(counts.as_py(), "<i4")))
                take = len(grams) + (-percent * n // 100) + 1  # n-grams that no other set has come before these
                if take > 0:
                    yield pa.record_batch({
                        "gram": pa.array(grams[order[:take]].view(np.int64)), "set_id": pa.array(np.full(take, i)),
                        "n": pa.array(np.full(take, n)), "left": pa.array(len(grams) - np.arange(take))})

    return run


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared = [len(np.intersect1d(np.frombuffer(x.as_py(), "<u8"), np.frombuffer(y.as_py(), "<u8"), assume_unique=True))
                  for x, y in zip(batch.column("x"), batch.column("y"))]
        yield pa.record_batch([*(batch.column(c) for c in ("a", "b", "total")), pa.array(shared, pa.int64())],
                              names=["a", "b", "total", "shared"])


def _block_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links found in tries of at most about ``BLOCK`` sets each; large groups are split and share some sets."""
    draw = F.shiftrightunsigned(F.xxhash64("set_id"), 1)
    homes = (sets.mapInArrow(_homes, "set_id long, homes array<long>")
             .select("set_id", F.explode(F.array_distinct("homes")).alias("home"), draw.alias("draw")))
    groups = (homes.groupBy("home", (F.col("draw") % HUBS).alias("k")).agg(F.count("*").alias("held"), F.min("draw").alias("hub"))
              .groupBy("home").agg(F.sum("held").alias("held"), F.collect_list("hub").alias("hubs"))
              .where("held > 1").withColumn("blocks", F.ceil(F.col("held") / BLOCK)))
    own = F.array(F.shiftright("draw", 8) % F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = (homes.join(groups, "home")
             .select("home", "set_id", F.explode(F.when(F.array_contains("hubs", F.col("draw")), every).otherwise(own)).alias("block")))
    return (dealt.join(sets, "set_id").groupBy("home", "block")
            .applyInArrow(_trie_links(percent), "a long, b long"))


def _missing_links(sets: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """All links between sets that ``known`` links don't connect.

    Linked sets share one of their rarest n-grams. With the first one they
    share, what is left of either set must still hold the whole overlap. That
    bounds the size of a partner from above. So of two linked sets, the smaller
    one must allow for partners at least as large as itself. Pages made from a
    template share many n-grams, but mostly too few for that, and are never paired.
    """
    rare = (sets.mapInArrow(_rare_grams(percent), "gram long, set_id long, n long, left long")
            .join(known.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id")))
    divided = rare.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("gram")
    most = F.floor(F.col("left") * (100 + percent) / percent).cast("long") - F.col("n")  # n-grams of a partner
    rare = stored(rare.join(divided, "gram", "left_semi").withColumn("most", most), "rare-ngrams")

    def step(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_STEP))

    larger = rare.withColumn("step", step(F.col("n"))).alias("x")
    smaller = rare.where("most >= n").withColumn("step", F.explode(F.sequence(step(F.col("n")), step(F.col("most"))))).alias("y")
    fits = F.col("x.n").between(F.col("y.n"), F.col("y.most")) & (F.col("y.n") <= F.col("x.most")) & (F.col("x.root") != F.col("y.root"))
    pairs = (larger.join(smaller, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.step") == F.col("y.step")) & fits)
             .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"),
                     (F.col("x.n") + F.col("y.n")).alias("total")).distinct())
    return (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("grams").alias("y")), "b")
            .mapInArrow(_overlaps, "a long, b long, total long, shared long")
            .where(F.col("shared") * (100 + percent) >= F.col("total") * percent).select("a", "b"))


def _linked_documents(sets: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """How many documents link with each set (``set_id``, ``partners``), its own copies included.

    ``placed`` has each set's component (``root``), its ``copies`` and the
    component's number of ``blocks``. Every two blocks of a component meet once.
    """
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    met = (placed.where("blocks > 0").withColumn("block", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("set_id", "copies", "root", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return (met.join(sets, "set_id").groupBy("root", "low", "high").applyInArrow(_partner_counts(percent), "set_id long, partners long")
            .groupBy("set_id").agg(F.sum("partners").alias("partners")))


def _with_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns that ``values`` has for their ``key``; ``held`` there counts the rows of a key."""
    total = values.agg(F.sum("held")).scalar()
    often, seldom = (values.where(rule).drop("held") for rule in (F.col("held") * FREQUENT >= total, F.col("held") * FREQUENT < total))
    return rows.join(F.broadcast(often), key).unionByName(
        rows.join(F.broadcast(often.select(key)), key, "left_anti").join(seldom, key))


def ngram_components(docs: DataFrame, size: int = 5, percent: int = 75, count_links: bool = False) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by links between similar n-gram sets.

    A document's set has its distinct ``size``-word sequences, A-Z lower-cased;
    a shorter text is one sequence. Two documents link when their sets' Jaccard
    similarity is ``percent`` / 100 or more. Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest doc_id that links reach. With
    ``count_links`` it also returns ``n_links``, how many other documents a
    document links with; that compares every two texts of a component. A null,
    empty or blank text has no n-grams and is a component of its own. Every row
    is returned and counted, repeated ones too; other columns are ignored. Ids
    may have any type that has an order; a null one is larger than all others.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    members = stored(docs.mapInArrow(_measure(size), f"doc_id {id_type}, set_id long, n long"), "ngram-sets")
    total = members.agg(F.sum("n")).first()[0] or 0
    slices = -(-total // SLICE) or 1
    shared = (docs.mapInArrow(_deal(size, slices), "slice int, ids binary, sizes binary, counts binary, grams binary")
              .groupBy("slice").applyInArrow(_shared(slices), "home int, ids binary, sizes binary, found binary, grams binary"))
    sets = stored(shared.groupBy("home").applyInArrow(_candidates(percent), "set_id long, n long, grams binary, found binary"),
                  "similar-set-candidates")

    links = stored(_block_links(sets, percent), "ngram-links")
    missing = stored(_missing_links(sets, connected(links), percent), "ngram-links")
    roots = connected(links.union(missing)).select(F.col("node").alias("set_id"), "root")
    own = members.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("held"), F.first("n").alias("n"))
    placed = stored(own.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "placed-sets")
    blocks = F.when(F.count("*") > 1, F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_GRAMS)))
    smallest = stored(placed.groupBy("root").agg(
        F.min("first").alias("component_id"), F.count("*").alias("held"), blocks.alias("blocks")), "components")
    named = stored(_with_values(placed.select("set_id", "root", F.col("held").alias("copies")), smallest, "root"), "placed-sets")
    found = ["component_id"]
    if count_links:
        partners = _linked_documents(sets, named, percent)
        named = stored(named.join(partners, "set_id", "left").withColumn(
            "n_links", F.coalesce("partners", "copies") - 1), "linked-sets")
        found.append("n_links")
    named = named.select("set_id", F.col("copies").alias("held"), *found)
    linked = _with_values(members.where("n > 0"), named, "set_id").select("doc_id", "n", *found)
    alone = members.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return linked.union(alone.select("doc_id", "n", *found)).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), *found[1:])
