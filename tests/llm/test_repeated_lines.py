"""Common lines against plain counting."""

from collections import Counter

import pytest
from corpora import ODD, documents, prose

from vireo.llm.repeated_lines import LineStore, without_common_lines

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def cleaned(texts, threshold, min_chars):
    split = [(t or "").split("\n") for t in texts]
    counts = Counter(k for lines in split for k in {key(line) for line in lines})
    out = []
    for lines in split:
        kept = [line for line in lines if len(key(line)) < min_chars or counts[key(line)] < threshold]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.mark.parametrize("threshold, min_chars, batches", [(10, 1, 8), (3, 4, 2), (1, 1, 1), (2, 0, 5)])
def test_drops_common_lines(spark, threshold, min_chars, batches):
    texts = ODD + [f"{prose(k, 6)}\n  Home | About\t\n{prose(k % 7, 5)}\n\n{'Ä' if k % 2 else 'ä'}bc\r\n Home | about" for k in range(24)]
    texts += ["home | about"] * 2 + ["Home | About\nhome | ABOUT\n"] * 2 + ["\n" * 30, "no\x00te\n" * 3]
    got = {r["doc_id"]: tuple(r)[1:] for r in without_common_lines(
        documents(spark, texts).repartition(12), threshold, min_chars, batches).collect()}
    assert got == dict(enumerate(cleaned(texts, threshold, min_chars)))


def test_rows_without_ids(spark):
    rows = without_common_lines(documents(spark, ["a\nb", "a\nb", "a\nc", None], [None] * 4), threshold=3).collect()
    assert sorted(r["text"] for r in rows) == ["", "b", "b", "c"]
    assert without_common_lines(documents(spark, [])).count() == 0


def test_store_keeps_counts_over_merges(spark):
    store = LineStore(spark, threshold=5, fan_out=2)
    expected = Counter()
    for batch in range(7):
        keys = [bytes([k]) for k in range(12) for _ in range(k * (batch % 3) // 4)]
        expected.update(keys)
        store.add(spark.createDataFrame([(k,) for k in keys], "key binary"))
    assert {bytes(r["key"]) for r in store.common_lines().collect()} == {k for k, n in expected.items() if n >= 5}
    store.close()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]
