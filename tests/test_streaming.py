"""Streaming jobs: final results equal the batch answer, and restarts neither lose nor repeat rows."""

import os

import pyarrow.parquet as pq
import pytest

from compare import assert_matches_sql, rows_of_spark, same_rows
from compare import scale_dir
from vireo.streaming import jobs as sj
from vireo.streaming import jobs_sql as sql


def staged_copy(scale, tables, folder, parts=3):
    """Split each table into ``parts`` files under its own folder, returned in arrival order."""
    stages = []
    for name in tables:
        t = pq.read_table(os.path.join(scale_dir(scale), f"{name}.parquet"))
        dest = folder / f"{name}.parquet"
        dest.mkdir(parents=True)
        step = (t.num_rows + parts - 1) // parts
        stages.append([(dest / f"part-{i}.parquet", t.slice(i * step, step)) for i in range(parts)])
    return stages


def land(stages, i):
    for table in stages:
        path, rows = table[i]
        pq.write_table(rows, path)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_means_single_run(spark, scale, tmp_path):
    out = sj.publish_monthly_means(spark, scale_dir(scale), str(tmp_path / "out"))
    assert_matches_sql(out, scale_dir(scale), sql.MONTHLY_MEANS_SQL)


def test_monthly_means_survive_restarts(spark, tmp_path):
    base = tmp_path / "in"
    stages = staged_copy("sf0.01", ["flight_records"], base)
    out = str(tmp_path / "out")
    for i in range(3):
        land(stages, i)
        result = sj.publish_monthly_means(spark, str(base), out)
    # A run with nothing new changes nothing.
    result = sj.publish_monthly_means(spark, str(base), out)
    assert_matches_sql(result, scale_dir("sf0.01"), sql.MONTHLY_MEANS_SQL)


def test_vector_scores_survive_restarts(spark, tmp_path):
    base = tmp_path / "in"
    stages = staged_copy("odd", ["image_vectors"], base)
    (base / "classifier_weights.parquet").write_bytes(
        open(os.path.join(scale_dir("odd"), "classifier_weights.parquet"), "rb").read())
    out = str(tmp_path / "out")
    for i in range(3):
        land(stages, i)
        result = sj.append_vector_scores(spark, str(base), out)
    result = sj.append_vector_scores(spark, str(base), out)
    assert_matches_sql(result, scale_dir("odd"), sql.VECTOR_SCORES_SQL)


def test_daily_arrivals_and_file_ingest(spark, tmp_path):
    base = tmp_path / "in"
    stages = staged_copy("sf0.01", ["image_files"], base)
    daily_out, files_out = str(tmp_path / "daily"), str(tmp_path / "files")
    for i in range(3):
        land(stages, i)
        daily = sj.publish_daily_arrivals(spark, str(base), daily_out)
        files = sj.append_ingested_files(spark, str(base), files_out)
    assert_matches_sql(daily, scale_dir("sf0.01"), sql.DAILY_ARRIVALS_SQL)
    once = sj.ingest_file_stream(spark.read.parquet(os.path.join(scale_dir("sf0.01"), "image_files.parquet")))
    assert same_rows(rows_of_spark(files), rows_of_spark(once)) is None
    paths = [r["path"] for r in files.collect()]
    assert len(paths) == len(set(paths))
    assert all(p.lower().endswith((".jpg", ".jpeg", ".png")) for p in paths)
