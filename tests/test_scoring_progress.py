"""Lag and backlog of archive pictures against plain loops over the logs."""

import datetime as dt

import pytest

from compare import scale_dir
from vireo.functions import pictures as px
from vireo.operators import scoring_progress as sp
from vireo.plans import archive_jobs as aj
from vireo.plans import picture_jobs as pj
from vireo.sources.tables import read_table


def tables(spark, scale):
    return [read_table(spark, scale_dir(scale), name) for name in ("image_archives", "archive_pictures", "archive_scores")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lag_and_backlog(spark, scale):
    archives, pictures, scores = (t.collect() for t in tables(spark, scale))
    scored = {}
    for r in scores:
        scored[r["image_id"]] = min(r["scored_at"], scored.get(r["image_id"], r["scored_at"]))
    lags = {}
    for a in archives:
        first = min((scored[p["image_id"]] for p in pictures if p["archive"] == a["path"] and p["image_id"] in scored), default=None)
        lags[a["path"]] = (a["modification_time"], first, (first - a["modification_time"]).total_seconds() if first else None)
    got = {r["archive"]: tuple(r)[1:] for r in pj.archive_ingest_lag(spark, scale_dir(scale)).collect()}
    assert got == lags and any(first for _, first, _ in lags.values())

    ids = {}
    for p in pictures:
        ids.setdefault((p["archive"], p["member"]), set()).add(p["image_id"])
    waiting = {}
    for r in aj.extracted_images(spark, scale_dir(scale)).collect():
        key = r["archive"], r["member"]
        if px.try_decode(bytes(r["content"])) is not None and not any(i in scored for i in ids.get(key, ())):
            waiting[key] = (r["label"], "not_scored" if key in ids else "not_embedded")
    assert {(r["archive"], r["member"]): tuple(r)[2:] for r in pj.archive_scoring_backlog(spark, scale_dir(scale)).collect()} == waiting
    assert {stage for _, stage in waiting.values()} == {"not_scored", "not_embedded"}


def test_repeated_rows_and_finished_work(spark):
    """Made-up logs: picture 1 was embedded twice and scored under its second id only."""
    at = lambda hour: dt.datetime(2026, 1, 1, hour, microsecond=500_000)
    archives = spark.createDataFrame([("a.zip", at(2)), ("b.zip", at(2)), ("A.zip", at(2))], "path string, modification_time timestamp_ntz")
    pictures = spark.createDataFrame([(1, "a.zip", "x"), (1, "a.zip", "x"), (2, "a.zip", "x"), (3, "a.zip", "y"), (4, "gone.zip", "z")],
                                     "image_id long, archive string, member string")
    scores = spark.createDataFrame([(2, at(3)), (2, at(1)), (2, at(1)), (4, at(0)), (9, at(0))], "image_id long, scored_at timestamp_ntz")
    assert {tuple(r) for r in sp.ingest_lag(archives, pictures, scores).select("archive", "lag_seconds").collect()} == \
        {("a.zip", -3600.0), ("b.zip", None), ("A.zip", None)}
    usable = spark.createDataFrame([("a.zip", "x", 1), ("a.zip", "y", 0), ("a.zip", "Y", 0)], "archive string, member string, label int")
    assert {tuple(r) for r in sp.scoring_backlog(usable, pictures, scores).collect()} == \
        {("a.zip", "y", 0, "not_scored"), ("a.zip", "Y", 0, "not_embedded")}
    done = pictures.union(spark.createDataFrame([(5, "a.zip", "Y")], pictures.schema))
    assert sp.scoring_backlog(usable, done, done.selectExpr("image_id", "timestamp_ntz'2026-01-01' AS scored_at")).count() == 0
