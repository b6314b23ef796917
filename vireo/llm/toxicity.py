"""Toxic documents by a learned lexicon, its misspellings and the words around them.

Terms that stand almost only in documents labelled toxic form the lexicon, a
trie. Each distinct word of the corpus runs through the trie as a Levenshtein
automaton, so a term with one wrong, missing, extra or swapped-in letter is
caught too, also if a digit or sign stands in for the letter. A hit weighs more with other hits close by and little inside
quotation marks. A logistic curve turns a document's sum into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm import words
from vireo.llm.samples import labelled_sample, logistic_fit
from vireo.llm.storage import stored

#: Words that a worker remembers; beyond that it starts anew.
REMEMBERED_WORDS = 2_000_000
#: Terms shorter than this match as written only.
FUZZY_LETTERS = 5
#: Hits this many words apart strengthen each other; quotation marks are looked for as far.
CONTEXT = 8
#: What a misspelled term, and a term in quotation marks, count for.
MISSPELLED, QUOTED = 0.5, 0.2
OPENING, CLOSING = "\"“„«‘‹", "\"”“»’›"

WORD = r"[a-z\x{80}-\x{10FFFF}]+"


class LexiconTrie:
    """Terms in a trie of nested dictionaries; the key "" holds a term's number."""

    def __init__(self, terms: list[str]):
        self.root: dict = {}
        self.exact = {t: i for i, t in enumerate(terms)}
        self.heads: set[str] = set()
        self.tails: set[str] = set()
        self.head_sizes: list[int] = []
        self.tail_sizes: list[int] = []
        for i, term in enumerate(terms):
            if len(term) >= FUZZY_LETTERS:
                node = self.root
                for letter in term:
                    node = node.setdefault(letter, {})
                node[""] = i
                self.heads.add(term[:len(term) // 2])
                self.tails.add(term[len(term) // 2:])
        self.head_sizes = sorted({len(h) for h in self.heads})
        self.tail_sizes = sorted({len(t) for t in self.tails})

    def match(self, word: str) -> tuple[int, int]:
        """The number of the term within one edit of ``word`` and the distance, or (-1, 0)."""
        if word in self.exact:
            return self.exact[word], 0
        if len(word) < FUZZY_LETTERS - 1:
            return -1, 0
        # One edit leaves the first or the second half of a term as it is.
        if not (any(word[:n] in self.heads for n in self.head_sizes) or any(word[-n:] in self.tails for n in self.tail_sizes)):
            return -1, 0
        return self._walk(word), 1

    def _walk(self, word: str) -> int:
        """Follow the automaton of ``word``: a state is a place in the word and whether the edit is spent."""
        states = [(self.root, 0, False)]
        count = len(word)
        while states:
            node, at, spent = states.pop()
            if "" in node and (at == count or (not spent and at == count - 1)):
                return node[""]
            if at < count and word[at] in node:
                states.append((node[word[at]], at + 1, spent))
            if not spent:
                if at < count:
                    states.append((node, at + 1, True))  # an extra letter in the word
                for letter, below in node.items():
                    if letter:
                        states.append((below, at, True))  # a missing letter
                        if at < count and letter != word[at]:
                            states.append((below, at + 1, True))  # a wrong letter
        return -1


@dataclass
class Lexicon:
    """Terms with their weights, and what a worker has learned about words so far."""

    terms: list[str]
    weights: list[float]
    known: words.WordTable = field(default_factory=words.WordTable, repr=False)
    trie: LexiconTrie | None = field(default=None, repr=False)

    def weigh(self, block: words.Words) -> np.ndarray:
        """The weight of every word of a block, 0 for most.

        A digit or sign inside a term splits it into two words. Where neither is a
        hit, both are looked up as one with what stands between them; a hit counts
        for the first.
        """
        weights, owners = self._look_up(block.data, block.hashes, block.starts, block.ends), block.owners()
        split = np.flatnonzero((block.starts[1:] - block.ends[:-1] == 1) & (owners[1:] == owners[:-1])
                               & (block.ends[1:] - block.starts[:-1] >= FUZZY_LETTERS) & (weights[1:] == 0) & (weights[:-1] == 0))
        split = split[~words.WHITE_SPACE[block.data[block.ends[split]]]]
        starts, ends = block.starts[split], block.ends[split + 1]
        weights[split] = self._look_up(block.data, words.span_hashes(block.data, starts, ends), starts, ends)
        return weights

    def _look_up(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self.trie = self.trie or LexiconTrie(self.terms)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known.hashes) > REMEMBERED_WORDS:
            self.known = words.WordTable()
        new = self.known.missing(distinct)
        if len(new):
            raw, places = data.tobytes(), []
            for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist()):
                term, distance = self.trie.match(raw[a:b].decode("utf-8", "replace").lower())
                places.append(2 * (term + 1) + distance)
            self.known.add(distinct[new], np.array(places))
        place = self.known.find(distinct)
        weights = np.array([0.0, *self.weights])[place >> 1] * np.where(place & 1, MISSPELLED, 1.0)
        return weights[inverse]


def _quoted(block: words.Words, k: int, text: int) -> bool:
    """Whether word ``k`` stands between an opening and a closing quotation mark within the context window."""
    low, high = k - CONTEXT, k + CONTEXT
    begin = block.offsets[text] if low <= block.bounds[text] else block.ends[low - 1]
    end = block.offsets[text + 1] if high >= block.bounds[text + 1] - 1 else block.starts[high + 1]
    before = block.data[begin:block.starts[k]].tobytes().decode("utf-8", "replace")
    after = block.data[block.ends[k]:end].tobytes().decode("utf-8", "replace")
    opened = max((before.rfind(q) for q in OPENING), default=-1)
    closes = [after.find(q) for q in CLOSING if q in after]
    if opened < 0 or not closes:
        return False
    return before.count('"') % 2 == 1 if before[opened] == '"' else True


def evidence(lexicon: Lexicon, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the sum of its hits' context scores, and that sum for each hundred words."""
    sums, shares = [], []
    for block in words.iter_words(texts, words.NOT_ALPHABETIC):
        weight, owners = lexicon.weigh(block), block.owners()
        hits = np.flatnonzero(weight)
        own, value = owners[hits], weight[hits]
        near = np.zeros(len(hits))
        if len(hits) > 1:
            close = (np.diff(hits) <= CONTEXT) & (own[1:] == own[:-1])
            near[1:] += close
            near[:-1] += close
        quoted = np.array([_quoted(block, k, t) for k, t in zip(hits.tolist(), own.tolist())], dtype=bool)
        total = np.bincount(own, value * (1 + near / 2) * np.where(quoted, QUOTED, 1.0), minlength=len(block))
        sums.append(total)
        shares.append(100 * total / np.maximum(block.counts(), 20))
    return np.concatenate([np.zeros(0), *sums]), np.concatenate([np.zeros(0), *shares])


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    curve: tuple[float, float, float]  # of the logged sum and share, and the intercept


def learn_lexicon(sample: DataFrame, min_texts: int = 4, min_ratio: float = 12.0, max_terms: int = 20_000) -> Lexicon:
    """Terms at least ``min_ratio`` times as frequent in toxic texts of ``sample`` as in others, the strongest first.

    A term counts once for each word that it follows, so the many terms that the
    copies of one toxic text share don't pass for toxic.
    """
    listed = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    pairs = F.arrays_zip(F.concat(F.array(F.lit("")), "listed").alias("before"), F.col("listed").alias("term"))
    found = (sample.select("label", listed.alias("listed")).select("label", F.explode(pairs).alias("pair"))
             .select("label", "pair.before", "pair.term").where("term is not null").distinct())
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, other = F.sum("label"), F.sum(1 - F.col("label"))
    # Two more texts are counted against every term, so one that a few texts share by chance stays out.
    ratio = (toxic / (sizes.get(1, 0) + 1)) / ((other + 2) / (sizes.get(0, 0) + 2))
    terms = (found.groupBy("term").agg(toxic.alias("n"), ratio.alias("ratio"))
             .where((F.col("n") >= min_texts) & (F.col("ratio") >= min_ratio) & (F.length("term") > 2))
             .orderBy(F.desc("ratio"), "term").limit(max_terms).collect())
    return Lexicon([r["term"] for r in terms], [float(np.log(r["ratio"])) for r in terms])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 5000) -> ToxicityModel:
    """Learn lexicon and curve from at most ``rows_per_class`` labelled documents of either class.

    ``labels`` has ``doc_id`` and ``label``; 1 is toxic. Without documents of both
    classes there is no lexicon and every text gets the smoothed share of label 1.
    """
    sample = stored(labelled_sample(docs, labels, rows_per_class), "toxicity-sample")
    lexicon = learn_lexicon(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, share = evidence(lexicon, batch.column("text"))
            yield pa.record_batch([batch.column("label"), pa.array(total), pa.array(share)], names=["label", "total", "share"])

    seen = sample.mapInArrow(run, "label int, total double, share double").toArrow()
    label = seen.column("label").to_numpy()
    if len(set(label.tolist())) < 2:
        share = (1 + label.sum()) / (2 + len(label))
        return ToxicityModel(Lexicon([], []), (0.0, 0.0, float(np.log(share / (1 - share)))))
    features = np.log1p(np.column_stack([seen.column("total").to_numpy(), seen.column("share").to_numpy()]))
    return ToxicityModel(lexicon, tuple(map(float, logistic_fit(features, label, penalty=0.1))))


def scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """The probability that each whole text is toxic."""
    total, share = evidence(model.lexicon, texts)
    by_total, by_share, intercept = model.curve
    margin = by_total * np.log1p(total) + by_share * np.log1p(share) + intercept
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic, for every row.

    A null text counts as empty and, like any text without hits, gets the
    curve's lowest score. Repeated rows are scored alike; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores(model, batch.column("text")))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text scores below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(model, batch.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)
