import datetime as dt
import math

import numpy as np
import pytest

from compare import assert_matches_sql, duck, rows_of_spark
from compare import scale_dir
from vireo.operators import classify_sql as sql
from vireo.operators import features as fe
from vireo.operators import late_arrivals as la
from vireo.operators.corpus import word_counts
from vireo.sources.tables import read_table


def valid(spark, scale):
    return fe.valid_rows(read_table(spark, scale_dir(scale), "image_vectors"))


def test_late_arrival_model(spark, tmp_path):
    rows = la.model_rows(read_table(spark, scale_dir("sf0.1"), "flight_records"))
    out = la.fit_and_evaluate(rows, str(tmp_path / "late")).first()
    assert out["train_rows"] + out["test_rows"] == rows.count()
    assert out["auc"] >= 0.9 and out["accuracy"] >= 0.85


def test_auc_against_brute_force(spark):
    from vireo.operators.model_runs import auc_by_group
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(300), 2)
    labels = (rng.random(300) < scores).astype(int)
    df = spark.createDataFrame([(float(s), int(l)) for s, l in zip(scores, labels)], "score double, label int")
    got = auc_by_group(df, [], slices=4).first()["auc"]
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_word_count_matches_sql(spark, scale):
    assert_matches_sql(word_counts(read_table(spark, scale_dir(scale), "documents")), scale_dir(scale),
                       sql.WORD_COUNT_SQL)


def test_word_count_white_space_rule(spark):
    # Made-up texts with unusual separators: tabs, no-break space, ideographic space, line breaks.
    texts = ["Data data,  data", "a\tb c　d\n\ne", None, "", "   ", "x y\u0085z Data"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["word"]: r["count"] for r in word_counts(df).collect()}
    expected = {}
    for t in texts:
        for w in (t or "").split():
            expected[w] = expected.get(w, 0) + 1
    assert got == expected
