"""Text quality with naive-Bayes support vectors over n-gram indicators.

Each text is the set of its n-grams: single words, and runs of up to three word
shapes (``Word`` and ``Text`` have one shape, ``WORD!!`` has another; a repeated
word is marked). An indicator is scaled by the log ratio of its smoothed counts
in the two classes, each text to unit length, and a linear hinge-loss model is
fitted by dual coordinate descent. Margins become probabilities by a logistic
curve fitted on texts that the model in question hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm import words
from vireo.llm.samples import labelled_sample, logistic_fit

#: Indicators are told apart by this many bits of their hash.
BITS = 18
#: N-grams found in fewer training texts don't count.
MIN_TEXTS = 3

_SHAPES = np.full(256, ord("a"), dtype=np.uint8)
_SHAPES[:128] = [ord("A") if chr(b).isupper() else ord("a") if chr(b).islower() else ord("9") if chr(b).isdigit()
                 else 32 if words.WHITE_SPACE[b] else b for b in range(128)]


@dataclass
class QualityModel:
    weights: np.ndarray  # of the scaled indicators, the intercept last
    ratios: np.ndarray  # log-count ratios, the indicators' scales
    curve: tuple[float, float]  # slope and shift of the logistic curve over margins


def _shape_hashes(block: words.Words, raw: np.ndarray) -> np.ndarray:
    """A hash of each word's shape: every run of characters of one class counts as a single character."""
    shape = _SHAPES[raw]
    keep = np.ones(len(shape), dtype=bool)
    keep[1:] = shape[1:] != shape[:-1]
    keep[block.starts] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return words.span_hashes(shape[keep], kept[block.starts], kept[block.ends])


def indicators(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of texts: their distinct indicators, text by text, and each text's bounds among them."""
    for block in words.iter_words(texts, fold=words.AS_WRITTEN):
        count, owners = len(block.hashes), block.owners()
        shape = _shape_hashes(block, block.data)
        again = np.zeros(count, dtype=bool)
        again[1:] = (block.hashes[1:] == block.hashes[:-1]) & (owners[1:] == owners[:-1])
        shape = words.mix(shape + again.astype(np.uint64))
        found, own, run = [block.hashes, shape], [owners, owners], shape
        for size in (1, 2):  # runs of two and three shapes within a text
            run = run[:-1] * np.uint64(31) + shape[size:]
            whole = owners[:len(run)] == owners[size:]
            found.append(words.mix(run[whole]))
            own.append(owners[size:][whole])
        keys = np.unique((np.concatenate(own).astype(np.uint64) << np.uint64(BITS))
                         | (np.concatenate(found) >> np.uint64(64 - BITS)))
        bounds = np.searchsorted(keys >> np.uint64(BITS), np.arange(len(block) + 1))
        yield (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), bounds


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for found, bounds in indicators(batch.column("text")):
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(found.astype(np.int32)))
            yield pa.record_batch([batch.column("label").slice(at, len(lists)), lists], names=["label", "found"])
            at += len(lists)


def _log_ratios(rows: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    counts = {sign: np.ones(1 << BITS) for sign in (1, -1)}
    for row, sign in zip(rows, signs.tolist()):
        counts[sign][row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
    return np.where(counts[1] + counts[-1] >= 2 + MIN_TEXTS, ratios, 0.0)


def _hinge_fit(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Dual coordinate descent for the squared hinge loss; the classes weigh the same. The last weight is the intercept."""
    weights = np.zeros(len(ratios) + 1)
    slack = {s: max(int((signs == s).sum()), 1) / (cost * len(rows)) for s in (1, -1)}
    duals = np.zeros(len(rows))
    values = []
    for row in rows:
        own = np.append(ratios[row], 0.0)
        own /= np.linalg.norm(own) or 1.0
        own[-1] = 1.0
        values.append((np.append(row, len(ratios)), own))
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(rows)).tolist():
            (at, x), sign = values[i], int(signs[i])
            slope = sign * (weights[at] @ x) - 1 + slack[sign] * duals[i]
            new = max(duals[i] - slope / (x @ x + slack[sign]), 0.0)
            weights[at] += (new - duals[i]) * sign * x
            duals[i] = new
    return weights


def _margins(found: np.ndarray, bounds: np.ndarray, weights: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(weights[found] * ratios[found])])
    squares = np.concatenate([[0.0], np.cumsum(ratios[found] ** 2)])
    norm = np.sqrt(np.maximum(squares[bounds[1:]] - squares[bounds[:-1]], 0))
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.where(norm > 1e-9, norm, 1.0) + weights[-1]


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 4000, cost: float = 1.0,
                rounds: int = 10) -> QualityModel:
    """Fit the model on at most ``rows_per_class`` labelled documents of either class.

    ``labels`` has ``doc_id`` and ``label``; 1 is good. Without documents of both
    classes, every text gets the smoothed share of label 1.
    """
    sample = labelled_sample(docs, labels, rows_per_class).mapInArrow(_packed, "label int, found array<int>").toArrow()
    signs = 2 * sample.column("label").to_numpy() - 1
    rows = [np.array(r.values, dtype=np.int64) for r in sample.column("found")]
    if len(set(signs.tolist())) < 2:
        share = (1 + (signs == 1).sum()) / (2 + len(signs))
        return QualityModel(np.zeros((1 << BITS) + 1), np.zeros(1 << BITS), (0.0, float(np.log(share / (1 - share)))))
    fold, unseen = np.zeros(len(rows), dtype=int), np.zeros(len(rows))
    for sign in (1, -1):
        fold[signs == sign] = np.arange((signs == sign).sum()) % 3
    for k in np.unique(fold):
        test = np.flatnonzero(fold == k)
        train = np.flatnonzero(fold != k)
        if len(set(signs[train].tolist())) < 2:  # too few texts to leave any out
            train = np.arange(len(rows))
        ratios = _log_ratios([rows[i] for i in train], signs[train])
        weights = _hinge_fit([rows[i] for i in train], signs[train], ratios, cost, rounds)
        bounds = np.cumsum([0, *(len(rows[i]) for i in test)])
        unseen[test] = _margins(np.concatenate([rows[i] for i in test]), bounds, weights, ratios)
    slope, shift = logistic_fit(unseen[:, None], (signs + 1) / 2)
    ratios = _log_ratios(rows, signs)
    weights = _hinge_fit(rows, signs, ratios, cost, rounds)
    return QualityModel(weights, ratios, (float(slope), float(shift)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every whole text.

    A null text counts as empty; it is scored by the model's intercept. Repeated
    rows are scored alike and all returned; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, shift = model.curve
        for batch in batches:
            margins = [_margins(found, bounds, model.weights, model.ratios) for found, bounds in indicators(batch.column("text"))]
            margin = np.concatenate([np.zeros(0), *margins])
            score = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
