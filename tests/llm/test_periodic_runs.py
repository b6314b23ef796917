"""Runs of repeated words against a search of every period."""

import random

import numpy as np
import pytest
from corpora import ODD, documents, prose

from vireo.llm import periodic_runs


def all_runs(words):
    """Every start, length and smallest period, by trying each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            upto = at
            while upto + period < len(words) and words[upto] == words[upto + period]:
                upto += 1
            if upto + period - at >= max(12, 2 * period):
                found.setdefault((at, upto + period - at), period)
            at = max(upto, at) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping(draw):
    """Made-up words of which stretches repeat; few different ones, so that runs overlap and nest."""
    words = [draw.randrange(draw.choice([1, 2, 3, 60])) for _ in range(draw.choice([0, 1, 11, 12, 13, 60, 150]))]
    for _ in range(draw.randrange(4)):
        start, period = draw.randrange(len(words) + 1), draw.randrange(1, 40)
        for k in range(start + period, min(len(words), start + period * draw.randrange(1, 8))):
            words[k] = words[k - period]
    return words


@pytest.mark.parametrize("seed", range(4))
def test_finds_all_runs(seed):
    draw = random.Random(seed)
    fibonacci, longer = [0], [0, 1]
    while len(longer) < 300:
        fibonacci, longer = longer, longer + fibonacci
    texts = [looping(draw) for _ in range(60)] + [longer, [0, 1] * 20 + [0, 1, 1] * 9, ([0, 1] * 9 + [0]) * 2]
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    found = periodic_runs.find_runs(np.array(sum(texts, []), np.int32), bounds)
    for k, text in enumerate(texts):
        assert [tuple(r) for r in found[found[:, 0] == k, 1:].tolist()] == all_runs(text)


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "GROUP_BYTES", 2000)
    loop = prose(4, 7).split() * 3
    texts = ODD + ["go " * 12, "go\n" * 11, "Go go " * 20, " ".join(prose(5, 9).split() + loop + ["end"]), prose(6, 30) * 2, "x " * 50_000]
    for row in periodic_runs.periodic_runs(documents(spark, texts)).collect():
        words = (texts[row["doc_id"]] or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = [tuple(r) for r in row["runs"]]
        if len(words) < 2000:
            assert runs == all_runs(words)
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in repeated)
    assert runs == [(0, 50_000, 1)]


def test_empty_table_and_missing_ids(spark):
    assert periodic_runs.periodic_runs(documents(spark, [])).count() == 0
    rows = periodic_runs.periodic_runs(documents(spark, ["a " * 20] * 2, [None, None])).collect()
    assert [(r["doc_id"], r["collapsed"]) for r in rows] == [(None, "a")] * 2
