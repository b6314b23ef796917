import io
import os
import struct
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import scale_dir
from onnx_pool import pool_model
from vireo.functions import pictures as px
from vireo.operators import embedding as em
from vireo.operators import pictures as pc
from vireo.plans import archive_jobs as aj
from vireo.plans import embedding_jobs as ej
from vireo.sources.uploads import stream_files


@pytest.fixture(scope="module")
def pool_name(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("model") / "pool.onnx"
    path.write_bytes(pool_model())
    return em.ship_model(spark, str(path))


def test_resize_keeps_constant_and_matches_corners():
    img = np.full((4, 6, 3), 77, dtype=np.uint8)
    assert np.allclose(em.resize_bilinear(img, 9, 5), 77)
    ramp = np.arange(4, dtype=np.uint8).reshape(1, 4, 1).repeat(3, axis=2).repeat(2, axis=0)
    up = em.resize_bilinear(ramp, 2, 8)
    assert up[0, 0, 0] == 0 and up[0, -1, 0] == 3
    assert np.all(np.diff(up[0, :, 0]) >= 0)


def test_shrinking_averages_all_pixels():
    """One bright column in eight must not vanish or take over when a picture shrinks."""
    img = np.zeros((16, 64, 3), dtype=np.uint8)
    img[:, ::8] = 240
    small = em.resize_bilinear(img, 4, 8)
    assert small.shape == (4, 8, 3)
    assert np.allclose(small[:, 1:-1], 30, atol=1)


def test_pictures_of_one_archive_are_embedded_by_several_tasks(spark, pool_name):
    images = aj.extracted_images(spark, scale_dir("sf0.01"))
    one = images.where(F.col("archive") == images.groupBy("archive").count().orderBy(F.desc("count")).first()["archive"])
    feats = em.embed_pictures(ej.spread(one, ["archive", "member"], 8), pool_name, ["archive", "member"])
    assert feats.select(F.spark_partition_id()).distinct().count() > 1


def test_pool_features_equal_channel_means(spark, pool_name):
    """At the picture's own size, the pooling network returns the normalised channel means."""
    images = aj.extracted_images(spark, scale_dir("sf0.01")).where("length(content) > 0")
    keep = ["archive", "member", "label"]
    facts = {(r["archive"], r["member"]): r for r in pc.channel_means(pc.picture_facts(images, keep)).collect()}
    sizes = {(r["archive"], r["member"]): r["pixels"] for r in facts.values()}
    feats = em.embed_pictures(images.where("true"), pool_name, keep, size=(32, 32), batch_size=7).collect()
    checked = 0
    for r in feats:
        f = facts[(r["archive"], r["member"])]
        if sizes[(r["archive"], r["member"])] != 32 * 32:
            continue
        assert r["features"] == pytest.approx([f["mean_r"], f["mean_g"], f["mean_b"]], abs=1e-5)
        checked += 1
    assert checked > 20
    assert len(feats) == len(facts)


def test_batch_size_does_not_change_features(spark, pool_name):
    images = aj.extracted_images(spark, scale_dir("odd"))
    keep = ["archive", "member"]
    one = {(r[0], r[1]): r["features"] for r in em.embed_pictures(images, pool_name, keep, batch_size=1).collect()}
    many = {(r[0], r[1]): r["features"] for r in em.embed_pictures(images, pool_name, keep, batch_size=64).collect()}
    assert one.keys() == many.keys()
    for k in one:
        assert np.allclose(one[k], many[k], atol=1e-6)


def resident_mb():
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 2**20


def test_network_gives_its_memory_back(tmp_path):
    """Its first layer needs 192 MB for this batch; a worker must not keep them while it does other work."""
    network, pictures = tmp_path / "relu_pool.onnx", np.ones((64, 3, 512, 512), dtype=np.float32)
    network.write_bytes(pool_model(relu=True))
    assert np.allclose(em.run_network(str(network), pictures[:1]), 1)
    before = resident_mb()
    assert np.allclose(em.run_network(str(network), pictures), 1)
    assert resident_mb() - before < 96


def test_large_input_batches_are_read_in_parts():
    batch = pa.record_batch({"k": pa.array(range(1000))})
    parts = list(px.few_at_once([batch, batch.slice(0, 0), batch.slice(990)]))
    assert max(len(p) for p in parts) == px.ROWS_AT_ONCE
    assert [k for p in parts for k in p["k"].to_pylist()] == [*range(1000), *range(990, 1000)]


def made_up_picture(level):
    """A grey PNG, written by hand."""
    chunk = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    rows = (b"\0" + bytes([level]) * 24) * 8
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", 8, 8, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b""))


@pytest.fixture(scope="module")
def model(spark):
    """REAL from a mean grey of 128 on, for a network that returns the three channel means."""
    return spark.createDataFrame([("grey", [1.0, 1.0, 1.0], 0.0, 0.5)], "model_run string, coefficients array<double>, "
                                 "intercept double, threshold double")


def test_arriving_files_are_scored_once(spark, tmp_path, model):
    network, inbox = tmp_path / "pool.onnx", tmp_path / "in"
    network.write_bytes(pool_model())

    def arrive(day, levels):
        folder = inbox / day / "review" / "REAL"
        folder.mkdir(parents=True)
        for level in levels:
            (folder / f"{level}.png").write_bytes(made_up_picture(level))
        (folder / "notes.json").write_text("{}")
        (folder / "cut.png").write_bytes(made_up_picture(7)[:40])

    def run():
        return ej.score_arriving_files(stream_files(spark, str(inbox), max_files=3), model, str(network), str(tmp_path / "out"),
                                       size=(8, 8), mean=(0.5,) * 3, std=(1.0,) * 3)

    arrive("01", range(0, 100, 10))
    assert run().count() == 10
    arrive("02", range(100, 250, 10))
    run()
    scores = run().collect()
    assert sorted(int(r["filename"][:-4]) for r in scores) == list(range(0, 250, 10))
    for r in scores:
        p = 1 / (1 + np.exp(-3 * (int(r["filename"][:-4]) / 255 - 0.5)))
        assert r["p_real"] == pytest.approx(p, abs=1e-6)
        assert r["predicted"] == ("REAL" if p > 0.5 else "FAKE") and r["p_fake"] == pytest.approx(1 - p, abs=1e-6)


def test_jobs_write_vectors_and_scores(spark, tmp_path, model):
    network, base = tmp_path / "pool.onnx", scale_dir("odd")
    network.write_bytes(pool_model())
    plain = dict(size=(32, 32), mean=(0.5,) * 3, std=(1.0,) * 3)
    table = ej.extract_features(spark, base, str(network), str(tmp_path / "features"), **plain)
    kept = aj.extracted_images(spark, base)
    intact = {(r["archive"], r["member"]): r["label"] for r in pc.picture_facts(kept, ["archive", "member", "label"]).where("decodable").collect()}
    rows = table.collect()
    assert {(r["archive"], r["member"]): r["label"] for r in rows} == intact and len(rows) == len(intact)
    assert all(r["source_path"] == f"{r['archive']}!{r['member']}" and len(r["features"]) == 3 for r in rows)

    files = tmp_path / "tables"
    spark.createDataFrame([(f"/data/{k}.png", made_up_picture(k)) for k in (0, 200)] + [("/data/x.txt", b"")], "path string, content binary"
                          ).write.parquet(str(files / "image_files.parquet"))
    model.withColumn("trained_at", F.current_timestamp()).write.parquet(str(files / "classifier_weights.parquet"))
    scored = ej.score_new_images(spark, str(files), str(network), str(tmp_path / "new"), **plain)
    assert {r["filename"]: r["predicted"] for r in scored.collect()} == {"0.png": "FAKE", "200.png": "REAL"}
    assert spark.read.parquet(str(tmp_path / "new" / "vectors")).count() == 2


def test_detector_is_trained_from_archives(spark, tmp_path):
    """Made-up archives in which REAL pictures are bright; a copied picture counts each time, a cut one is skipped."""
    network, draw = tmp_path / "pool.onnx", np.random.default_rng(3)
    network.write_bytes(pool_model())
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k in range(300):
            z.writestr(f"p/{('FAKE', 'REAL')[k % 2]}/{k}.png", made_up_picture(int(draw.integers(0, 90)) + 120 * (k % 2)))
        z.writestr("p/REAL/cut.png", made_up_picture(200)[:50])
    rows = [("/up/a.zip", buf.getvalue()), ("/up/log.txt", b"none")]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(str(tmp_path / "image_archives.parquet"))
    for _ in range(2):
        report = ej.train_detector(spark, str(tmp_path), str(network), size=(8, 8), mean=(0.5,) * 3, std=(1.0,) * 3)
        m = report.metrics.first()
        assert (m["pictures"], m["skipped"]) == (301, 1) and m["train_rows"] + m["test_rows"] == 300
        assert m["accuracy"] == m["weighted_recall"] > 0.95
        labels = {r["label"]: r["rows"] for r in report.confusion.groupBy("label").agg(F.sum("rows").alias("rows")).collect()}
        assert sum(labels.values()) == m["test_rows"] and m["majority_share"] == max(labels.values()) / m["test_rows"]
        assert [(r["member"], r["reason"]) for r in report.skipped.collect()] == [("p/REAL/cut.png", "truncated")]
