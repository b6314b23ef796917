"""Whole reports against plain Python over random made-up rows. The credentials in them are invented."""

import hashlib
import random
import re

from corpora import ODD, documents, prose

import corpus_pipeline
from vireo.llm import queries

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def saved(df, folder, name):
    df.write.parquet(str(folder / f"{name}.parquet"))


def secret_digest(text):
    found, counts = [], []
    for rank, (kind, pattern, group, least) in enumerate([
            ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]):
        own = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        counts.append(len(own))
        found += own
    return *counts, sha(",".join(span for *_, span in sorted(found)))


def test_secret_report(spark, tmp_path):
    draw = random.Random(5)
    parts = ["password", "PassWD", "api_key", "APIkey", "token", "secret", "=", ":", " ", "  ", '"', "'", "é", "漢", "\n", ".", "AKIA",
             "ABCDEFGH01234567", "0123456789abcdef", "deadbeef", "x1y2z3", "abc", "KEY", "_", "😀", "ſecret", "toKen"]
    texts = ODD[:7] + ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(400)]
    saved(documents(spark, texts), tmp_path, "documents")
    rows = queries.secret_report(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in rows} == {k: secret_digest(t) for k, t in enumerate(texts)}
    for row in rows:  # the models add spans; those of the known forms stay
        known = [span for span in row["spans"].split(",") if not span.startswith("random:")]
        assert sha(",".join(known)) == row["base_sha256"]


def contamination(text, items):
    def split(value):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(LOWER))

    words, hit, found = split(text), set(), set()
    for item_id, value in items:
        own = split(value)
        size = min(10, len(own))
        windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k:k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(str(item_id))
    return len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)


def test_contamination_report(spark, tmp_path):
    draw = random.Random(6)
    items = [(k, " ".join(draw.choices("ab", k=draw.randint(0, 24)))) for k in range(30)]
    items += [(30, None), (31, "?!"), (32, "É é x9"), (33, prose(50, 40)), (7, prose(51, 12)), (34, "A, b. A b a-b a b a b a b")]
    long = prose(50, 40).split()
    texts = ODD[:8] + [draw.choice([" ", ", ", "\n"]).join(draw.choices("abABc", weights=[9, 9, 3, 3, 1], k=draw.randint(1, 60)))
                       for _ in range(150)]
    texts += [" ".join(long[k:k + n] + ["é", "X9", "É"]) for k in (0, 7, 30) for n in (9, 10, 11)]
    saved(documents(spark, texts), tmp_path, "documents")
    saved(spark.createDataFrame(items, "item_id long, text string"), tmp_path, "benchmark")
    got = {r["doc_id"]: tuple(r)[1:6] for r in queries.benchmark_contamination(spark, str(tmp_path)).collect()}
    assert got == {k: contamination(t, items) for k, t in enumerate(texts)}


def url_parts(url):
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0]
    return host.translate(LOWER), re.match("[^?#]*", rest[len(host):])[0]


def test_url_report(spark, tmp_path):
    draw = random.Random(7)
    parts = ["example", "EXAMPLE", ".net", ".com", ".org", ".", "/", "/en/", "/de/", "/fr/", "/en", "?", "#", "://", "a", "net", "org", "é"]
    urls = [None, "", "example.net/en/", "http://", "http://net", "http://a.net/x", "http://www.example.net/en/x", "http://badexample.net/en/x"]
    urls += ["http://" + "".join(draw.choices(parts, k=draw.randint(1, 8))) for _ in range(500)]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    saved(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), tmp_path, "pages")
    for row in queries.url_verdicts(spark, str(tmp_path)).collect():
        host, path = url_parts(urls[row["page_id"]])
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule), urls[row["page_id"]]
        assert row["verdict"] == rules[rule] if rule else row["verdict"] in ("allow", "block")


def test_pipeline_stages_drop_the_right_documents(spark, tmp_path):
    item, page = prose(60, 30), prose(61, 100)
    texts = [None, "", prose(62, 50), page, page, page + " end", f"a {item} b", prose(63, 9), " ".join(item.split()[:9])]
    docs = documents(spark, texts)
    saved(spark.createDataFrame([(1, item)], "item_id long, text string"), tmp_path, "benchmark")
    near = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in near.collect()) == [0, 1, 2, 3, 6, 7, 8]
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in clean.collect()) == [0, 1, 2, 3, 4, 5, 7, 8]
