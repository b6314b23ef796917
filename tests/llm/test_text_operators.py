"""Corpus operators against plain Python over small made-up documents."""

import hashlib
import random
import re
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpora import ODD, documents, prose

from vireo.llm import benchmark_overlap, exact_duplicates, mixing, ngram_join, token_files, words
from vireo.llm.queries import tokenizer_file
from vireo.session import run_folder

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def near_copies(seed, count, copies, edits):
    words = prose(seed, count).split()
    out = []
    for k in range(copies):
        own = words.copy()
        for e in range(k % (edits + 1)):
            own[(31 * k + 17 * e) % count] = f"edit{k}x{e}"
        out.append(" ".join(own))
    return out


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets, root, links = [shingle_set(t) for t in texts], list(range(len(texts))), [0] * len(texts)
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
                links[a] += 1
                links[b] += 1
    return sets, root, links


@pytest.mark.parametrize("block", [512, 5, 1])
def test_similar_documents(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    texts = ODD + near_copies(3, 80, 25, 5) + near_copies(4, 30, 12, 2) + [prose(5, 60) + " " + prose(6, n) for n in (10, 15, 20, 25)]
    texts += [texts[-1], texts[len(ODD) + 3].upper(), texts[len(ODD) + 3]]
    sets, root, links = components(texts)
    found = ngram_join.ngram_components(documents(spark, texts), count_links=True).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == {k: (len(sets[k]), root[k], links[k]) for k in range(len(texts))}


def test_templates_are_not_paired(spark):
    """Made-up pages of one template with 80 % of their words in common; only the shortened ones link."""
    template = prose(40, 80)
    pages = [f"{template} {prose(100 + k, 20)}" for k in range(300)]
    pages += [" ".join(pages[k].split()[:86 - k]) for k in range(6)] + [template]
    sets, root, _ = components(pages)
    rows = ngram_join.ngram_components(documents(spark, pages)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(root)) and len(set(root)) < len(pages)


def pattern(length, letters):
    """A word in which a letter depends on whether its place has an odd number of binary ones."""
    return "".join(letters[k.bit_count() % 2] for k in range(length))


def test_word_hashes(monkeypatch):
    draw = random.Random(2)
    regular = [pattern(n, letters) for n in (2, 64, 256, 512, 1024, 4096) for letters in ("ab", "ba", "xy", "yx")]
    texts = [" ".join(draw.choices([*regular, "a", "b", "aa", "é"], k=30)) for _ in range(30)]

    def hashes():
        found = {}
        for block in words.iter_words(pa.array([*texts, None])):
            for i, text in enumerate(texts[block.first:block.first + len(block)]):
                for word, value in zip(text.split(), block.hashes[block.bounds[i]:].tolist()):
                    found.setdefault(word, set()).add(value)
        return found

    found = hashes()
    assert all(len(values) == 1 for values in found.values()) and len(set.union(*found.values())) == len(found) >= 24
    monkeypatch.setattr(words, "LONGEST", 50)
    assert len(set.union(*hashes().values())) == len(found)


def test_trie_finds_all_partners():
    draw = np.random.default_rng(3)
    sets = [np.flatnonzero(draw.random(30) < 0.75) for _ in range(60)]
    sets += [sets[0], sets[1][:-3]]
    sizes = np.array([len(s) for s in sets])
    trie = ngram_join.Trie(sets, sizes)
    for own in sets:
        found = {i for i, shared in trie.partners(own, len(own), 75, np.zeros(30, bool))
                 if 175 * shared >= 75 * (len(own) + sizes[i])}
        assert found == {i for i, s in enumerate(sets)
                         if 100 * len(np.intersect1d(own, s)) >= 75 * len(np.union1d(own, s))}
    together = np.zeros((len(sets), len(sets)), dtype=bool)
    for i, linked in trie.linked(sets, sizes, 75, 30):
        together[i] = linked
    assert together.tolist() == [[100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)) for b in sets] for a in sets]


def test_exact_duplicates(spark):
    long = prose(8, 5000)
    texts = ODD + [long, long.upper(), long[:-1] + "#", "É", "é", "a" * 5000, "A" * 5000, None]
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[(t or "").translate(LOWER)].append(k)
    got = {r["doc_id"]: tuple(r)[1:] for r in exact_duplicates.exact_duplicates(documents(spark, texts)).collect()}
    assert got == {k: (max(own), len(own), k == max(own), hashlib.sha256(t.encode()).hexdigest())
                   for t, own in groups.items() for k in own}


def test_repeated_rows_keep_one(spark):
    rows = exact_duplicates.exact_duplicates(documents(spark, ["x", "x", "X"], [4, 4, None])).collect()
    assert [r["keep_id"] for r in rows] == [4, 4, 4] and sum(r["kept"] for r in rows) == 1


def test_benchmark_overlap(spark):
    item, short = prose(11, 25), "the Short one"
    words = item.split()
    near = " ".join(words[:5] + ["xx"] + words[5:10])
    texts = ODD + [f"a {item} b", " ".join(words[3:13]) + "! " + " ".join(words[3:12]), "so the short, ONE and the short two", near]
    items = spark.createDataFrame([(1, item), (10, short), (2, None), (3, "?"), (1, item), (4, item)], "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"], r["near_item_ids"])
           for r in benchmark_overlap.benchmark_overlap(documents(spark, texts), items).collect()}
    n = len(ODD)
    assert got[n][1:3] == (25, ["1", "4"]) and got[n + 1][:3] == (19, 10, ["1", "4"])
    assert got[n + 2][1:3] == (3, ["10"]) and got[n + 3][1:] == (0, [], ["1", "4"])
    assert all(got[k][1:3] == (0, []) for k in range(n)) and got[0][0] == 0 and len(got) == len(texts)


def test_benchmark_overlap_with_words_in_between(spark):
    words = prose(21, 10).split()
    texts = [" ".join(words[:j] + ["xx"] + words[j:k] + ["yy"] + words[k:]) for j in range(1, 10) for k in range(j, 10)]
    texts += [" ".join(words[:3] + ["xx"] * 3 + words[3:]), " ".join(words[::-1])]  # too far apart, and out of order
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    rows = benchmark_overlap.benchmark_overlap(documents(spark, texts), items).collect()
    assert {r["doc_id"]: r["near_item_ids"] for r in rows} == {k: ["1"] * (k < len(texts) - 2) for k in range(len(texts))}


def test_large_test_sets_are_searched_in_turns(spark, monkeypatch):
    texts = [prose(k, 30) for k in range(20)]
    items = spark.createDataFrame([(k, f"x {t} y") for k, t in enumerate(texts[:12])], "item_id long, text string")
    monkeypatch.setattr(benchmark_overlap, "HELD_WINDOWS", 40)
    monkeypatch.setattr(benchmark_overlap, "SLICE", 7)
    rows = benchmark_overlap.benchmark_overlap(documents(spark, texts), items).collect()
    assert {r["doc_id"]: (r["n_hit"], r["item_ids"]) for r in rows} == {
        k: (30, [str(k)]) if k < 12 else (0, []) for k in range(20)}


def test_mix(spark):
    docs = mixing.measured(documents(spark, ODD[:8] + [prose(k, 20 + k) for k in range(60)]), 7)
    rows = mixing.mixed(docs, mixing.mixing_plan(docs.drop("lang"))).collect()
    assert len(rows) == 68 and rows[0]["label"] == "x"
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r["copies"] <= 3 and r["size"] == len(re.findall("[^\x20\x09-\x0D]+", r["text"] or ""))
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = (r["source_size"], r["target"])
    limits, total = {s: 3 * n for s, n in sizes.items()}, sum(sizes.values())
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (1, 2, 3, 1)))
    expected, free = {}, set(sizes)
    while True:  # fill up by weight until no source is above its limit
        level = (total - sum(expected.values())) / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > limits[s]}
        if not over:
            break
        expected |= {s: limits[s] for s in over}
        free -= over
    expected |= {s: level * weights[s] for s in free}
    for s in sizes:
        assert target[s] == (sizes[s], pytest.approx(expected[s])) and abs(taken[s] - expected[s]) <= 25


def test_lengths_fit_a_budget():
    lengths, counts = np.array([0, 3, 5, 900, 30_000]), np.array([4, 20, 20, 50, 40])
    everything = int((lengths * counts).sum())
    for budget, best in {0: 0, 1: 0, 7: 6, 4_321: 3_760, 700_003: 700_003, 10**7: everything}.items():
        taken = mixing.fit_lengths(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        assert best - (900 if budget == 700_003 else 0) <= (taken * lengths).sum() <= best


def test_few_long_documents_fit_a_budget():
    for lengths, counts in (([50_000, 60_000], [2, 1]), ([50_000, 60_000], [2, 3]), ([49_999, 50_001, 60_000], [1, 1, 2])):
        assert (mixing.fit_lengths(np.array(lengths), np.array(counts), 100_000) * lengths).sum() == 100_000
    draw = np.random.default_rng(2)
    for _ in range(20):
        lengths = np.unique(draw.integers(20_001, 90_000, 9))
        counts, budget = np.ones_like(lengths), int(lengths.sum() * draw.uniform(0.2, 0.9))
        sums = np.array([0])
        for n in lengths:
            sums = np.concatenate([sums, sums + n])
        taken = mixing.fit_lengths(lengths, counts, budget)
        best = sums[sums <= budget].max()
        assert (taken <= counts).all() and best - 200 <= (taken * lengths).sum() <= best


def test_encoder_forgets_rare_words():
    encoder, kept = token_files.WordEncoder(tokenizer_file()), []
    for first in range(0, 1_200_000, 100_000):
        text = " ".join(f"{k:x}" for k in range(first, first + 100_000))
        for block in words.iter_words(pa.array([text]), fold=words.AS_WRITTEN):
            ids, _ = encoder.encode(block, 1)
        kept.append(len(encoder.table.hashes))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]
    assert max(kept) <= 1_000_000


def test_token_jobs_move_few_rows_at_once(spark):
    names = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = [spark.conf.get(name, None) for name in names]
    with token_files.few_rows_at_once(spark):
        sizes = spark.range(0, 2000, 1, 1).mapInArrow(lambda part: (pa.record_batch({"n": [b.num_rows]}) for b in part), "n long").collect()
    assert max(r["n"] for r in sizes) == token_files.ROWS_AT_ONCE
    assert [spark.conf.get(name, None) for name in names] == before


def test_token_files(spark):
    from tokenizers import Tokenizer

    texts = ODD + ["<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "don't 'S ΑΣ. İx ½² x\x85y\u2003z", None, f"{pattern(1024, 'ab')} {pattern(1024, 'ba')}"]
    folder = run_folder(spark, "token-test")
    token_files.write_token_files(documents(spark, texts, [*range(len(texts), 1, -1), None]), tokenizer_file(), folder)
    read = token_files.read_token_files(spark, folder)
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    order = sorted(range(len(texts)), key=lambda k: (k != len(texts) - 1, -k))
    sums = {r["start"]: r for r in token_files.token_checksums(read).collect()}
    for k, row in zip(order, read.orderBy("start").collect()):
        ids = tokenizer.encode(texts[k] or "", add_special_tokens=False).ids + [1]
        assert (row["start"], row["tokens"]) == (start, ids)
        assert sums[start]["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    docs = mixing.measured(none, 7)
    folder = run_folder(spark, "token-test")
    token_files.write_token_files(none, tokenizer_file(), folder)
    for df in (ngram_join.ngram_components(none), exact_duplicates.exact_duplicates(none), mixing.mixed(docs, mixing.mixing_plan(docs)),
               benchmark_overlap.benchmark_overlap(none, items), token_files.read_token_files(spark, folder)):
        assert df.count() == 0
    assert benchmark_overlap.benchmark_overlap(documents(spark, ["x y"]), items).first()["n_hit"] == 0
