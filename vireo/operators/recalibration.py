"""Corrects the REAL probabilities of past model runs so that they match the share of REAL pictures observed.

The correction is the rising step function closest to the labels. It is found by
pooling: neighbouring probabilities whose shares don't rise get a common one.
Pooling parts of the range first doesn't change the result, so each task pools
its own part, and only the few steps that are left meet in one group per run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = "model_run string, p_from double, p_to double, rows long, real long"
_COLUMNS = [field.split()[0] for field in STEPS.split(", ")]


def pooled(steps: Iterable[tuple]) -> Iterator[tuple]:
    """``steps`` (run, from, to, rows, REAL rows), ascending within each run, joined until their shares rise strictly."""
    open_steps: list[tuple] = []
    for step in steps:
        if open_steps and open_steps[-1][0] != step[0]:
            yield from open_steps
            open_steps = []
        while open_steps and open_steps[-1][4] * step[3] >= step[4] * open_steps[-1][3]:
            _, start, _, rows, real = open_steps.pop()
            step = (step[0], start, step[2], rows + step[3], real + step[4])
        open_steps.append(step)
    yield from open_steps


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in _COLUMNS))


def _table(steps: Iterator[tuple]) -> pa.Table:
    run, start, end, rows, real = zip(*steps)
    return pa.table([pa.array(run, pa.string()), pa.array(start, pa.float64()), pa.array(end, pa.float64()),
                     pa.array(rows, pa.int64()), pa.array(real, pa.int64())], _COLUMNS)


def _pool_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = list(pooled(_rows(batches)))
    if steps:
        yield from _table(iter(steps)).to_batches()


def probability_corrections(scored: DataFrame) -> DataFrame:
    """Per ``model_run``, the ranges of probabilities ``p_from`` to ``p_to`` that get the same ``calibrated`` one.

    Rows need a label of 0 or 1 and a REAL probability from 0 to 1; rows equal in
    every column count once. Runs without such rows don't appear.
    """
    p = F.get("probability", F.lit(1))
    usable = scored.distinct().where(F.col("label").isin(0, 1) & p.between(0, 1))
    # Adding 0.0 turns -0.0 into 0.0.
    counts = usable.groupBy("model_run", (p + 0.0).alias("p")).agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("real"))
    parts = counts.select("model_run", F.col("p").alias("p_from"), F.col("p").alias("p_to"), "rows", "real").repartitionByRange("model_run", "p_from")
    steps = parts.sortWithinPartitions("model_run", "p_from").mapInArrow(_pool_part, STEPS)
    whole = steps.groupBy("model_run").applyInArrow(lambda own: _table(pooled(_rows(own.sort_by("p_from").to_batches()))), STEPS)
    return whole.select("model_run", "p_from", "p_to", "rows", (F.col("real") / F.col("rows")).alias("calibrated"))
