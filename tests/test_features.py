import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, duck, rows_of_spark, same_rows
from compare import scale_dir
from vireo.operators import features as fe
from vireo.operators import features_sql as sql
from vireo.operators import neighbors as nb
from vireo.plans import feature_jobs as fj
from vireo.sources.tables import read_table
from vireo.sources.versions import Versions

SCALES = ["sf0.01", "odd"]


def vectors(spark, scale):
    return read_table(spark, scale_dir(scale), "image_vectors")


def valid_matrix(scale, current=False):
    con = duck(scale_dir(scale))
    body = sql._CURRENT_VALID + " SELECT image_id, f FROM c ORDER BY image_id" if current else \
        "WITH " + sql._VALID + " SELECT image_id, features AS f, label FROM valid"
    rows = con.execute(body).fetchall()
    return [r[0] for r in rows], np.array([np.array(r[1], dtype=np.float64) for r in rows])


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_matches_sql(spark, scale):
    assert_matches_sql(fe.rejected_rows(vectors(spark, scale)), scale_dir(scale), sql.QUARANTINE_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_merge_matches_sql_and_is_idempotent(spark, scale, tmp_path):
    v = vectors(spark, scale)
    table = Versions(spark, str(tmp_path))
    once = table.publish(fe.merge_batches(table.read(), v))
    assert_matches_sql(once, scale_dir(scale), sql.MERGED_SQL)
    twice = table.publish(fe.merge_batches(table.read(), v))
    assert same_rows(rows_of_spark(once.select("image_id", "embedded_at", "source_path")),
                     rows_of_spark(twice.select("image_id", "embedded_at", "source_path"))) is None
    assert once.count() == v.select("image_id").distinct().count()


@pytest.mark.parametrize("scale", SCALES)
def test_column_stats_match_sql(spark, scale):
    df = fe.column_stats(fe.valid_rows(vectors(spark, scale)))
    assert_matches_sql(df, scale_dir(scale), sql.COLUMN_STATS_SQL, rel=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_top_discriminative_matches_sql(spark, scale):
    df = fe.class_mean_gap(fe.valid_rows(vectors(spark, scale)))
    assert_matches_sql(df, scale_dir(scale), sql.TOP_DISCRIMINATIVE_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_label_distribution(spark, scale):
    prof = fj.feature_profile(spark, vectors(spark, scale))
    assert_matches_sql(prof.labels, scale_dir(scale), sql.LABEL_DISTRIBUTION_SQL)
    assert prof.row_count.first()["rows"] == vectors(spark, scale).count()
    assert [r["name"] for r in prof.schema.collect()] == vectors(spark, scale).columns
    preview = prof.preview.collect()
    assert len(preview) == 3
    assert all(v is None or len(v) <= 50 for r in preview for v in r)


def test_quartiles_are_values_within_rank_tolerance(spark):
    ids, x = valid_matrix("sf0.1")
    got = {r["dim"]: r for r in fe.approx_quartiles(fe.valid_rows(vectors(spark, "sf0.1"))).collect()}
    n = len(x)
    assert sorted(got) == list(range(1280))
    for dim in range(0, 1280, 37):
        col = np.sort(x[:, dim])
        r = got[dim]
        assert r["q25"] <= r["q50"] <= r["q75"]
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            value = r[name]
            assert value in set(col.tolist())
            lo = np.searchsorted(col, value, "left")
            hi = np.searchsorted(col, value, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_pca_variance_matches_numpy(spark):
    _, x = valid_matrix("sf0.1")
    eig = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    got = fe.pca_variance(fe.valid_rows(vectors(spark, "sf0.1"))).orderBy("component").collect()
    assert [r["component"] for r in got] == list(range(1, 11))
    trace = eig.sum()
    for r, e in zip(got, eig[:10]):
        assert r["variance"] == pytest.approx(e, rel=1e-6)
        assert r["explained_ratio"] == pytest.approx(e / trace, rel=1e-6)
    assert got[-1]["cumulative_ratio"] == pytest.approx(eig[:10].sum() / trace, rel=1e-6)


def test_kmeans_sizes_add_up(spark):
    valid = fe.valid_rows(vectors(spark, "sf0.01"))
    out = fe.kmeans_clusters(valid, k=4).collect()
    assert sum(r["rows"] for r in out) == valid.count()
    assert all(r["real"] + r["fake"] == r["rows"] for r in out)


@pytest.mark.parametrize("scale", SCALES)
def test_near_duplicates_exact_when_one_leaf(spark, scale):
    df = nb.near_duplicate_pairs(spark, fe.current_valid_vectors(vectors(spark, scale)))
    assert_matches_sql(df, scale_dir(scale), sql.NEAR_DUPLICATE_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_nearest_neighbors_exact_when_one_leaf(spark, scale):
    df = nb.nearest_neighbors(spark, fe.current_valid_vectors(vectors(spark, scale)))
    assert_matches_sql(df, scale_dir(scale), sql.NEAREST_NEIGHBORS_SQL)


def brute_force(x):
    sq = (x ** 2).sum(1)
    d = np.sqrt(np.maximum(sq[:, None] + sq[None, :] - 2 * x @ x.T, 0))
    np.fill_diagonal(d, np.inf)
    norms = np.linalg.norm(x, axis=1)
    cos = (x @ x.T) / np.outer(norms, norms)
    np.fill_diagonal(cos, -1)
    return d, cos


def test_recall_on_many_leaves(spark):
    """Four levels of splits with the default number of trees, against brute force."""
    ids, x = valid_matrix("sf0.1", current=True)
    d, cos = brute_force(x)
    current = fe.current_valid_vectors(vectors(spark, "sf0.1"))
    pairs = {(r[0], r[1]) for r in rows_of_spark(nb.near_duplicate_pairs(spark, current, leaf_size=64))}
    truth = {(ids[i], ids[j]) for i, j in zip(*np.nonzero(np.triu(cos >= 0.98, 1)))}
    assert pairs <= truth
    assert len(pairs) >= 0.9 * len(truth)
    knn = nb.nearest_neighbors(spark, current, leaf_size=64).collect()
    index = {i: n for n, i in enumerate(ids)}
    for r in knn:
        exact = np.sqrt(((x[index[r["image_id"]]] - x[index[r["neighbor_id"]]]) ** 2).sum())
        assert r["distance"] == pytest.approx(exact, rel=1e-12)
    fifth = np.sort(d, axis=1)[:, 4]
    right = sum(r["distance"] <= fifth[index[r["image_id"]]] + 1e-6 for r in knn)
    assert right >= 0.9 * 5 * len(ids)
    assert len(knn) == 5 * len(ids)


def test_neighbor_recall_on_a_large_table(spark):
    """Made-up vectors without clusters, sixty times the default leaf size, with all settings at their defaults."""
    x = np.random.default_rng(5).standard_normal((61_200, 64)) ** 2
    table = spark.createDataFrame(pd.DataFrame({"image_id": np.arange(len(x)), "features": list(x)}), "image_id long, features array<double>")
    asked = np.arange(0, len(x), 100)
    d = (x[asked] ** 2).sum(1)[:, None] + (x ** 2).sum(1)[None, :] - 2 * x[asked] @ x.T
    d[np.arange(len(asked)), asked] = np.inf
    fifth = np.sqrt(np.partition(d, 4, axis=1)[:, 4])
    knn = nb.nearest_neighbors(spark, table).where("image_id % 100 = 0").collect()
    assert len(knn) == 5 * len(asked)
    assert sum(r["distance"] <= fifth[r["image_id"] // 100] + 1e-6 for r in knn) >= 0.9 * len(knn)


def test_similarity_of_clusters_and_copies(spark):
    """Made-up vectors: tight clusters, a third of all rows equal, one vector of zeros; leaves far smaller than the heap."""
    rng = np.random.default_rng(3)
    x = np.repeat(rng.standard_normal((40, 24)), 10, axis=0) + 0.02 * rng.standard_normal((400, 24))
    x = np.vstack([x, np.repeat(x[:1], 200, axis=0), np.zeros((1, 24))])
    table = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "image_id long, features array<double>")
    with np.errstate(invalid="ignore", divide="ignore"):
        d, cos = brute_force(x)
    truth = {(i, j) for i, j in zip(*np.nonzero(np.triu(cos >= 0.98, 1)))}
    pairs = {(r[0], r[1]) for r in nb.near_duplicate_pairs(spark, table, leaf_size=32).collect()}
    assert pairs <= truth and len(pairs) >= 0.9 * len(truth)
    assert {(400, 401), (0, 599)} <= pairs
    knn = nb.nearest_neighbors(spark, table, leaf_size=32).collect()
    assert len(knn) == 5 * len(x)
    fifth = np.sort(d, axis=1)[:, 4]
    assert sum(r["distance"] <= fifth[r["image_id"]] + 1e-6 for r in knn) >= 0.9 * len(knn)
    assert [r["neighbor_id"] for r in sorted(knn) if r["image_id"] == 400] == [0, 401, 402, 403, 404]
    assert nb.nearest_neighbors(spark, table.limit(0)).count() == nb.near_duplicate_pairs(spark, table.limit(0)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_drift_by_day_matches_sql(spark, scale):
    df = fe.drift_by_day(fe.valid_rows(vectors(spark, scale)))
    assert_matches_sql(df, scale_dir(scale), sql.FEATURE_DRIFT_SQL)
