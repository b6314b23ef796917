"""Probability corrections against the largest of the smallest means around each value, in exact fractions."""

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from compare import scale_dir
from vireo.operators.recalibration import probability_corrections
from vireo.plans import model_run_jobs as mj
from vireo.sources.tables import read_table

SCORED = "image_id long, model_run string, label long, prediction double, probability array<double>, scored_at timestamp_ntz"


def exact(rows):
    runs = defaultdict(lambda: defaultdict(list))
    for row in {(r["image_id"], r["model_run"], r["label"], r["prediction"], tuple(r["probability"] or ()), r["scored_at"]) for r in rows}:
        label, probability = row[2], row[4]
        if label in (0, 1) and len(probability) > 1 and probability[1] is not None and 0 <= probability[1] <= 1:
            runs[row[1]][probability[1]].append(label)
    found = []
    for run, values in runs.items():
        points = sorted(values)
        count, real = [0], [0]
        for p in points:
            count.append(count[-1] + len(values[p]))
            real.append(real[-1] + sum(values[p]))
        mean = lambda a, b: Fraction(real[b + 1] - real[a], count[b + 1] - count[a])
        best = [Fraction(0)] * len(points)
        for a in range(len(points)):
            least = Fraction(2)
            for b in range(len(points) - 1, a - 1, -1):
                least = min(least, mean(a, b))
                best[b] = max(best[b], least)
        for value in sorted(set(best)):
            same = [p for p, own in zip(points, best) if own == value]
            found.append((run, same[0], same[-1], sum(len(values[p]) for p in same), float(value)))
    return sorted(found)


def made_up(seed):
    """Invented scores in three runs, with repeats, odd labels and unusable probabilities."""
    draw, at = random.Random(seed), dt.datetime(2026, 1, 1)
    rows = []
    for k in range(400):
        p = draw.choice([round(draw.random(), 2), draw.random(), 0.0, -0.0, 1.0])
        rows.append((k, draw.choice("ab"), int(draw.random() < p), 1.0, [1 - p, p], at))
    rows += [(900, "a", None, 1.0, [0.5, 0.5], at), (901, "a", 2, 1.0, [0.5, 0.5], at), (902, "a", 1, 1.0, None, at), (903, "a", 1, 1.0, [0.5], at),
             (904, "a", 1, 1.0, [0.0, 1.5], at), (905, "a", 1, 1.0, [0.5, None], at), (906, "none", 1, 1.0, [0.1, math.inf], at)]
    return rows + rows[:50]


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_runs(spark, seed):
    df = spark.createDataFrame(made_up(seed), SCORED)
    assert sorted(map(tuple, probability_corrections(df.repartition(5)).collect())) == exact(df.collect())
    assert probability_corrections(df.where("model_run = 'none'")).collect() == []


def test_scored_table(spark):
    rows = read_table(spark, scale_dir("odd"), "scored_images").collect()
    for _ in range(2):
        assert sorted(map(tuple, mj.recalibrate_probabilities(spark, scale_dir("odd")).collect())) == exact(rows)
