"""Picture decoding checked against Java's ImageIO (Spark's ``image`` source) and hand-built PNGs."""

import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import scale_dir
from vireo.functions import pictures as px
from vireo.operators import pictures as pc
from vireo.plans import archive_jobs as aj


def png(pixels: np.ndarray, color_type: int, palette=None, cut: int | None = None) -> bytes:
    """A minimal PNG (filter 0 on every line) built for the test."""
    h, w = pixels.shape[:2]
    raw = b"".join(b"\x00" + pixels[r].astype(np.uint8).tobytes() for r in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    body = chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0))
    if palette is not None:
        body += chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    data = px.PNG_SIGNATURE + body + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    return data[:cut] if cut else data


def test_layouts_decode_to_rgb():
    rng = np.random.default_rng(1)
    rgb = rng.integers(0, 256, (5, 7, 3))
    assert (px.decode_rgb(png(rgb, 2)) == rgb).all()
    rgba = rng.integers(0, 256, (4, 3, 4))
    assert (px.decode_rgb(png(rgba, 6)) == rgba[:, :, :3]).all()
    grey = rng.integers(0, 256, (6, 2, 1))
    assert (px.decode_rgb(png(grey, 0)) == np.repeat(grey, 3, axis=2)).all()
    ga = rng.integers(0, 256, (2, 2, 2))
    assert (px.decode_rgb(png(ga, 4)) == np.repeat(ga[:, :, :1], 3, axis=2)).all()
    pal = rng.integers(0, 256, (4, 3))
    idx = rng.integers(0, 4, (3, 3, 1))
    assert (px.decode_rgb(png(idx, 3, pal)) == pal[idx[:, :, 0]]).all()
    assert px.sniff(png(pal[None], 3, pal))[3] == "palette"
    assert px.failure_reason(png(rgb, 2, cut=60)) == "truncated"
    assert px.failure_reason(b"") == "empty"
    assert px.failure_reason(b"random bytes here") == "not_an_image"


def test_png_cut_near_its_end_is_truncated():
    whole = png(np.zeros((3, 3, 3)), 2)
    assert px.failure_reason(whole) is None
    assert {px.failure_reason(whole[:-n]) for n in range(1, 13)} == {"truncated"}


def test_jpeg_without_a_decoder_fails_loudly(monkeypatch):
    monkeypatch.setattr(px, "_PILImage", None)
    with pytest.raises(px.MissingDecoder, match="Pillow"):
        px.try_decode(px.JPEG_SIGNATURE + b"made up for the test")


def test_facts_of_made_up_picture():
    rgb = np.array([[[0, 128, 255], [16, 31, 32]]])
    f = pc.picture_facts_of(png(rgb, 2))
    assert (f["width"], f["height"], f["color"], f["format"], f["pixels"]) == (2, 1, "rgb", "png", 2)
    assert f["mean_r"] == pytest.approx(((0 + 16) / 2 / 255 - 0.485) / 0.229)
    hist = np.array(f["hist"]).reshape(3, 16)
    assert hist[0, 0] == 1 and hist[0, 1] == 1 and hist[1, 8] == 1 and hist[1, 1] == 1 and hist[2, 15] == 1
    assert hist[2, 2] == 1


def test_archive_pictures_match_imageio(spark, tmp_path):
    """Every decodable test picture gives the same pixels as Java's ImageIO decoder."""
    images = aj.extracted_images(spark, scale_dir("sf0.01")).collect()
    folder = tmp_path / "pictures"
    folder.mkdir()
    ours = {}
    for i, r in enumerate(images):
        data = bytes(r["content"])
        rgb = px.try_decode(data)
        if rgb is not None:
            (folder / f"{i}.png").write_bytes(data)
            ours[f"{i}.png"] = rgb
    assert len(ours) > 50
    decoded = spark.read.format("image").option("dropInvalid", True).load(str(folder)).collect()
    seen = 0
    for row in decoded:
        img = row["image"]
        name = os.path.basename(img["origin"])
        arr = np.frombuffer(bytes(img["data"]), dtype=np.uint8).reshape(img["height"], img["width"], img["nChannels"])
        if img["nChannels"] == 1:
            rgb = np.repeat(arr, 3, axis=2)
        else:
            rgb = arr[:, :, :3][:, :, ::-1]
        assert (rgb == ours[name]).all(), name
        seen += 1
    assert seen == len(ours)


def test_reports_are_consistent(spark):
    facts = pc.picture_facts(aj.extracted_images(spark, scale_dir("odd")), ["archive", "member", "label"])
    facts = facts.cache()
    total = facts.count()
    bad = pc.corrupt_report(facts).count()
    good = pc.channel_means(facts)
    assert good.count() + bad == total
    hist_total = pc.color_histograms(facts).groupBy("channel").agg(F.sum("pixels").alias("p")).collect()
    pixel_total = good.agg(F.sum("pixels")).first()[0]
    assert all(r["p"] == pixel_total for r in hist_total)
    reasons = {r["reason"] for r in pc.corrupt_report(facts).collect()}
    assert reasons <= {"empty", "truncated", "not_an_image"}
