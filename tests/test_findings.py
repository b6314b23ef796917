"""Rules that the shared tables don't exercise, on rows made up for these tests."""

import datetime as dt

from vireo.operators import flights, model_runs
from vireo.plans import feature_jobs, model_run_jobs
from vireo.sources.tables import FLIGHT_FIELDS

SCORED = "image_id long, model_run string, label long, prediction double, probability array<double>, scored_at timestamp_ntz"


def test_runs_without_a_common_picture_are_listed(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [(1, "a", 1, 1.0, None, at), (1, "b", 1, 0.0, None, at), (2, "c", 1, 1.0, None, at)]
    got = {tuple(r) for r in model_runs.run_agreement(spark.createDataFrame(rows, SCORED)).collect()}
    assert got == {("a", "b", 1, 0, 0.0), ("a", "c", 0, 0, None), ("b", "c", 0, 0, None)}


def test_missing_carrier_is_null(spark):
    lines = [("f.csv", k, *("2005" if f == "year" else carrier if f == "unique_carrier" else "1" for f in FLIGHT_FIELDS))
             for k, carrier in enumerate(["NA", " ", "ab "])]
    raw = spark.createDataFrame(lines, ", ".join(["src_file string", "line_no long", *(f"{f} string" for f in FLIGHT_FIELDS)]))
    got = {r["line_no"]: r["carrier"] for r in flights.typed_flights(raw).collect()}
    assert got == {0: None, 1: None, 2: "AB"}


def test_standing_tables_are_updated(spark, tmp_path):
    schema = ("image_id long, source_path string, backbone string, features array<float>, label long, "
              "embedded_at timestamp_ntz")
    row = lambda i, day, label: (i, "a!b", "m", [0.5], label, dt.datetime(2026, 1, day))
    base = str(tmp_path)
    for rows in ([row(1, 1, 0), row(2, 1, 0)], [row(1, 2, 1), row(3, 1, 0)], [row(1, 2, 1), row(3, 1, 0)]):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{base}/image_vectors.parquet")
        merged = feature_jobs.merge_feature_batches(spark, base)
    assert {(r["image_id"], r["label"]) for r in merged.collect()} == {(1, 1), (2, 0), (3, 0)}

    for prediction in (0.0, 1.0):
        spark.createDataFrame([(1, "a", 1, prediction, None, dt.datetime(2026, 1, 1))], SCORED).write.mode(
            "overwrite").parquet(f"{base}/scored_images.parquet")
        latest = model_run_jobs.latest_prediction_per_image(spark, base)
    assert [r["prediction"] for r in latest.collect()] == [1.0]
