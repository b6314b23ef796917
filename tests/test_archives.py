"""Archive ingest checked against a direct reading of each archive with ``zipfile``."""

import hashlib
import io
import random
import zipfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import scale_dir
from vireo.operators import archives as ar
from vireo.plans import archive_jobs as aj
from vireo.sources.archives import scan_archive_folder, scan_archives
from vireo.sources.tables import read_table
from vireo.sources.uploads import read_files
from vireo.sources.versions import Versions

EXT = (".jpg", ".jpeg", ".png")


def label_of(name):
    up = name.upper()
    if "/REAL/" in up or "\\REAL\\" in up:
        return 1
    if "/FAKE/" in up or "\\FAKE\\" in up:
        return 0
    return None


def expected(rows):
    """Brute-force reading of every archive: inventory, listing, outcomes and kept pictures."""
    inv, listing, outcomes, kept = {}, [], Counter(), []
    for path, content in rows:
        try:
            zf = zipfile.ZipFile(io.BytesIO(content or b""))
            infos = zf.infolist()
        except Exception:
            inv[path] = (len(content or b""), False, None, None)
            continue
        n_img = sum(1 for i in infos if not i.filename.endswith("/") and i.filename.lower().endswith(EXT))
        inv[path] = (len(content), True, len(infos), n_img)
        for info in infos:
            name = info.filename
            listing.append((path, name, name.endswith("/"), info.file_size, info.compress_size))
            if name.endswith("/"):
                outcome = "directory"
            elif not name.lower().endswith(EXT):
                outcome = "other_extension"
            elif label_of(name) is None:
                outcome = "no_label"
            else:
                try:
                    data = zf.open(info).read()
                    outcome = "real" if label_of(name) == 1 else "fake"
                    kept.append((path, name, name.replace("\\", "/").split("/")[-1], data, label_of(name)))
                except Exception:
                    outcome = "unreadable"
            outcomes[(path, outcome)] += 1
    return inv, listing, outcomes, kept


def archive_rows(spark, scale):
    return [(r["path"], r["content"]) for r in read_table(spark, scale_dir(scale), "image_archives").collect()]


def made_up_archives(spark):
    """Small archives built here, with the awkward entries an upload can hold (all invented)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("pics/", b"")
        z.writestr("pics/train/REAL/a.png", b"\x89PNG-one")
        z.writestr("pics\\test\\FAKE\\b.JPG", b"two")
        z.writestr("REAL/root.png", b"three")
        z.writestr("pics/UNREAL/c.png", b"four")
        z.writestr("pics/FAKE/REAL/d.jpeg", b"\x89PNG-one")
        z.writestr("pics/fake/ảnh (2).png", b"five")
        z.writestr("notes.txt", b"text")
        z.writestr("__MACOSX/pics/._a.png", b"fork")
        z.writestr("pics/train/fake/empty.png", b"")
    good = buf.getvalue()
    broken = bytearray(good)
    at = broken.find(b"two")
    broken[at:at + 3] = b"TWO"  # corrupt a stored member so its CRC no longer matches
    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    rows = [("/up/a.zip", good), ("/up/b.zip", bytes(broken)), ("/up/empty.zip", empty.getvalue()),
            ("/up/cut.zip", good[: len(good) // 2]), ("/up/log.txt", b"not an archive"), ("/up/zero.zip", b"")]
    return rows, spark.createDataFrame(rows, "path string, content binary")


def check_all(spark, rows, df):
    inv, listing, outcomes, kept = expected(rows)
    got_inv = {r["path"]: (r["size_bytes"], r["readable"], r["member_count"], r["image_member_count"])
               for r in ar.inventory(scan_archives(df, extract=False)).collect()}
    assert got_inv == inv
    got_list = sorted(tuple(r) for r in ar.member_listing(scan_archives(df, extract=False)).collect())
    assert got_list == sorted(listing)
    scan = scan_archives(df)
    got_out = {(r["archive"], r["outcome"]): r["members"] for r in ar.label_audit(scan).collect()}
    assert got_out == dict(outcomes)
    images = ar.image_table(scan)
    facts = ar.kept_members(scan_archives(df, keep_content=False))
    got_kept = sorted((r["archive"], r["member"], r["filename"], bytes(r["content"]), r["label"])
                      for r in images.collect())
    assert got_kept == sorted(kept)
    balance = defaultdict(lambda: [0, 0])
    for path, name, _, data, label in kept:
        m = name.replace("\\", "/").lower()
        sub = "train" if (m.startswith("train/") or "/train/" in m) else \
            "test" if (m.startswith("test/") or "/test/" in m) else None
        balance[(path, sub, label)][0] += 1
        balance[(path, sub, label)][1] += len(data)
    got_bal = {(r["archive"], r["subset"], r["label"]): [r["images"], r["bytes"]]
               for r in ar.class_balance(facts).collect()}
    assert got_bal == dict(balance)
    groups = defaultdict(list)
    for path, name, _, data, label in kept:
        if data:
            groups[hashlib.sha256(data).digest()].append((path, name, label, len(data)))
    dup = {min((p, n) for p, n, _, _ in g): (len(g), len({p for p, *_ in g}), len({l for _, _, l, _ in g}), g[0][3])
           for g in groups.values() if len(g) >= 2}
    got_dup = {(r["first_archive"], r["first_member"]): (r["copies"], r["archives"], r["labels"], r["size_bytes"])
               for r in ar.duplicate_contents(facts).collect()}
    assert got_dup == dup
    return outcomes


def test_made_up_archives(spark):
    rows, df = made_up_archives(spark)
    outcomes = check_all(spark, rows, df)
    assert outcomes[("/up/b.zip", "unreadable")] == 1
    assert ("/up/a.zip", "unreadable") not in outcomes


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_table(spark, scale):
    rows = archive_rows(spark, scale)
    check_all(spark, rows, read_table(spark, scale_dir(scale), "image_archives"))


def kept_rows(images):
    return sorted((r["archive"].rsplit("/", 1)[-1], r["member"], r["filename"], bytes(r["content"]), r["label"]) for r in images.collect())


def test_each_ingest_replaces_the_image_table(spark, tmp_path):
    rows, df = made_up_archives(spark)
    _, _, outcomes, kept = expected(rows)
    table = Versions(spark, str(tmp_path / "images"))
    for run in ("first", "second"):
        report = aj.ingest(scan_archives(df), table, str(tmp_path / run))
        assert kept_rows(report.images) == sorted((p.rsplit("/", 1)[-1], *rest) for p, *rest in kept)
        assert sorted(r["archive"] for r in report.unreadable_archives.collect()) == \
            ["/up/cut.zip", "/up/log.txt", "/up/zero.zip"]
        assert [(r["archive"], r["member"]) for r in report.failed_members.collect()] == \
            [("/up/b.zip", "pics\\test\\FAKE\\b.JPG")]
        count = lambda *names: sum(n for (_, outcome), n in outcomes.items() if outcome in names)
        assert report.counts.first().asDict() == {
            "found": count("real", "fake", "unreadable", "no_label", "other_extension"),
            "with_extension": count("real", "fake", "unreadable", "no_label"),
            "labelled": count("real", "fake", "unreadable"), "extracted": len(kept)}
    aj.ingest(scan_archives(df.where("path = '/up/a.zip'")), table, str(tmp_path / "third"))
    assert table.read().where("part = 'pictures'").count() == sum(p == "/up/a.zip" for p, *_ in kept)


def test_registered_ingest_runs_again(spark, tmp_path):
    rows, df = made_up_archives(spark)
    df.write.parquet(str(tmp_path / "image_archives.parquet"))
    first, second = (kept_rows(aj.ingest_image_archives(spark, str(tmp_path))) for _ in range(2))
    assert first == second != []


def uploaded(spark, folder):
    """The made-up archives as files, with a larger one among them."""
    rows, _ = made_up_archives(spark)
    draw = random.Random(5)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for k in range(400):
            z.writestr(f"p/{('REAL', 'FAKE')[k % 2]}/{k}.png", draw.randbytes(draw.randrange(3000)))
    rows.append(("/up/more/large.zip", buf.getvalue()))
    for path, content in rows:
        file = folder / path[len("/up/"):]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    return rows


def test_several_tasks_share_an_archive_file(spark, tmp_path):
    rows = uploaded(spark, tmp_path)
    inventory, listing, outcomes, kept = expected(rows)
    scan = scan_archive_folder(spark, str(tmp_path), range_bytes=50_000)
    large = scan.where("archive LIKE '%large.zip' AND member IS NOT NULL")
    tasks = large.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 10 and sum(r["count"] for r in tasks) == 400
    assert kept_rows(ar.image_table(scan)) == sorted((p.rsplit("/", 1)[-1], *rest) for p, *rest in kept)
    got = {r["path"].rsplit("/", 1)[-1]: (r["size_bytes"], r["readable"], r["member_count"], r["image_member_count"])
           for r in ar.inventory(scan).collect()}
    assert got == {path.rsplit("/", 1)[-1]: facts for path, facts in inventory.items()}
    images = aj.ingest_archive_folder(spark, str(tmp_path))
    assert images.count() == len(kept)
    assert scan_archive_folder(spark, str(tmp_path), keep_content=False).agg(F.count("content"), F.sum("content_bytes")).first()[0] == 0


def test_sizes_are_listed_without_opening_files(spark, tmp_path):
    rows = uploaded(spark, tmp_path)
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 10)  # makes Spark refuse to read any of these files
    try:
        sizes = {r["path"].rsplit("/", 1)[-1]: r["size_bytes"] for r in aj.uploaded_file_sizes(spark, str(tmp_path)).collect()}
        with pytest.raises(Exception, match="maxLength|MAX_LENGTH|exceed"):
            read_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert sizes == {path.rsplit("/", 1)[-1]: len(content) for path, content in rows if content}
    # Files read whole by Spark give the same pictures.
    assert ar.image_table(scan_archives(read_files(spark, str(tmp_path), "*.zip"))).count() == len(expected(rows)[3])
