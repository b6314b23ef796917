"""Mix the sources of a corpus to target shares by fitting document lengths to a word budget.

Each source gets a target: its weight's share of all words, but at most
``max_repeats`` times what it holds. Whole repeats of the source fill most of the
target. The rest is a subset-sum problem over the source's documents, which only
their lengths matter for: documents are counted by exact length, a part of every
count is taken in proportion, and a bounded knapsack closes the gap that is left.
Which documents of a length are taken follows a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vireo.llm.storage import stored

#: The knapsack's table has at most about this many sums; up to as many words it is exact.
KNAPSACK_WORDS = 20_000
#: Documents of each length that are dealt anew when the budget was missed.
DEALT_ANEW = 8

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row of ``source`` and ``source_size`` per source.

    Sources take the weights in turn, in code-point order with null last. A
    source whose share exceeds its limit keeps the limit; the others share the
    excess by weight. In order of limit per weight, the capped sources come
    first, so one running sum finds them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    limit = F.col("source_size") * max_repeats
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / (F.col("weights") - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
            .withColumn("limit", limit.cast("double"))
            .withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumn("weights", F.sum("weight").over(everything))
            .withColumn("level", level)
            .withColumn("capped", F.col("limit") <= F.col("level") * F.col("weight"))
            .withColumn("level", F.max(F.when(~F.col("capped"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("capped"), F.col("limit"))
                    .otherwise(F.col("level") * F.col("weight")).alias("target")))


def _closest(lengths: np.ndarray, free: np.ndarray, gap: int) -> np.ndarray:
    """How many of the ``free`` documents of each length fill ``gap`` words best, without exceeding it.

    A gap of up to ``KNAPSACK_WORDS`` is solved exactly. For a larger one the table
    keeps one true sum for every few words, so it never grows.
    """
    unit = max(1, -(-gap // KNAPSACK_WORDS))
    sums = np.full(-(-gap // unit) + 1, -1, dtype=np.int64)  # by distance from the gap; a sum that fills it has a place of its own
    sums[-1] = 0
    last = np.full(len(sums), -1, dtype=np.int64)  # the bundle that completed this sum
    bundles = []
    for i in np.flatnonzero((lengths > 0) & (lengths <= gap) & (free > 0))[::-1]:
        left, count = min(int(free[i]), gap // int(lengths[i])), 1
        while left and sums[0] < 0:  # bundles of 1, 2, 4 and so on make up every number of documents
            count = min(count, left)
            grown = sums[sums >= 0] + count * int(lengths[i])
            grown = grown[grown <= gap]
            place = -((grown - gap) // unit)
            new = sums[place] < 0
            sums[place[new]], last[place[new]] = grown[new], len(bundles)
            bundles.append((i, count))
            left, count = left - count, 2 * count
    taken, at = np.zeros_like(free), int(sums.max())
    while at:
        i, count = bundles[last[-((at - gap) // unit)]]
        taken[i] += count
        at -= count * int(lengths[i])
    return taken


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come close to ``budget``.

    Never more than ``budget``, nor more than there are. The result is exact
    whenever the documents left for the knapsack can fill its gap. If they can't,
    some documents of every length are dealt anew, long ones included.
    """

    def missing(taken: np.ndarray) -> int:
        return budget - int((lengths * taken).sum())

    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    gap = missing(taken)
    for i in np.argsort(-lengths, kind="stable"):  # long documents first, until a knapsack can cover the gap
        if gap <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (gap - KNAPSACK_WORDS // 2) // int(lengths[i])) if lengths[i] else 0
        taken[i] += max(more, 0)
        gap -= max(more, 0) * int(lengths[i])
    taken += _closest(lengths, counts - taken, gap)
    if missing(taken):
        anew = np.maximum(taken - DEALT_ANEW, 0)
        for _ in range(2):  # the second time closes what the coarser table of a large gap has left
            anew += _closest(lengths, counts - anew, missing(anew))
        if missing(anew) < missing(taken):
            return anew
    return taken


def _join(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on equal keys, null equalling null; the right side's keys are dropped."""
    right = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(k).eqNullSafe(F.col(f"right_{k}"))
    return left.join(right, condition, how).drop(*(f"right_{k}" for k in keys))


def measured(docs: DataFrame, seed: int, text: str = "text") -> DataFrame:
    """``docs`` with ``size`` (words of the whole text, null has none) and ``draw``, its place in the seeded order.

    The draw depends on seed, doc_id and text alone, so a rerun draws the same
    documents. Identical rows share a draw and are taken together.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 1)
    return docs.withColumns({"size": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"), "draw": draw})


def mixing_plan(drawn: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3) -> DataFrame:
    """One row per source and document length: ``source_size``, ``target``, ``repeats`` and ``cutoff``.

    ``drawn`` needs the columns ``source``, ``size`` and ``draw``. A document is
    taken ``repeats`` times, and once more if its draw does not exceed the
    cutoff. An empty table gives an empty plan; a source without words has the
    target 0 and takes nothing.
    """
    cells = drawn.groupBy("source", "size").agg(F.count("*").alias("n"))
    targets = source_targets(cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                             weights, max_repeats)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        repeats = min(int(target // size), max_repeats) if size else 0
        rest = round(target) - repeats * size if size and repeats < max_repeats else 0
        rows = rows.sort_values("size")
        lengths, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
        return rows.assign(repeats=repeats, extra=fit_lengths(lengths, counts, rest) if rest > 0 else 0)

    schema = "source string, size long, n long, source_size long, target double, repeats int, extra long"
    plan = stored(_join(cells, targets, "source")
                  .groupBy("source").applyInPandas(fit, schema), "mixing-plan")

    # The cutoff is the draw of rank ``extra``. Counts by part say which part holds it, so only that part is ranked.
    keys = ("source", "size", "part")
    parts = drawn.select("source", "size", F.shiftright("draw", 55).alias("part"), "draw")
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = (parts.groupBy(*keys).agg(F.count("*").alias("held"))
            .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0))))
    wanted = plan.where("extra > 0").select("source", "size", "extra")
    edge = (_join(held, wanted, "source", "size")
            .where("before < extra and extra <= before + held")
            .select(*keys, (F.col("extra") - F.col("before")).alias("rank")))
    cutoffs = (_join(parts, edge, *keys).withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("draw")))
               .where("place = rank").select("source", "size", F.col("draw").alias("cutoff")))
    return (_join(plan, cutoffs, "source", "size", how="left")
            .select("source", "size", "source_size", "target", "repeats", "cutoff"))


def mixed(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """``drawn`` with its source's ``source_size`` and ``target``, and ``copies``: how often the mix takes the row."""
    copies = F.col("repeats") + F.when(F.col("draw") <= F.col("cutoff"), 1).otherwise(0)
    return (_join(drawn, plan, "source", "size").withColumn("copies", copies)
            .drop("repeats", "cutoff"))
