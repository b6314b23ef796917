"""Aligned tokens against whole texts, tokenized and compared one by one."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from corpora import ODD, documents, prose

from vireo.llm import token_alignment

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def expected(texts):
    first = tokenizers.Tokenizer.from_file(BYTE_FILE)
    first.encode_special_tokens = True
    letters = {v: k for k, v in first.get_vocab().items()}
    second = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    byte_of = token_alignment._byte_letters()
    found = []
    for text in texts:
        whole = f" {text}".encode() if text else b""
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [[bytes(byte_of[c] for c in letters[i]) for i in a],
                 [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not text or any(b"".join(p) != whole for p in parts):
            found.append(None)
            continue
        spans = []
        for part in parts:
            ends = [sum(map(len, part[:k + 1])) for k in range(len(part))]
            spans.append([(end - len(token), end) for token, end in zip(part, ends)])
        links = [(a[i], b[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[[str(i) for i, (_, e) in zip(ids, own) if lo < e <= hi] for ids, own in zip((a, b), spans)]
                  for lo, hi in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), links, groups))
    documents_with = Counter(link for f in found if f for link in set(f[2]))
    most = {}
    for (a, _), n in documents_with.items():
        most[a] = max(n, most.get(a, 0))
    rows = [(f[0], f[1], len(f[3]), len(f[2]), sum(documents_with[x] == most[x[0]] for x in f[2]), sum(documents_with[x] for x in f[2]),
             hashlib.sha256(";".join("|".join(map(",".join, g)) for g in f[3]).encode()).hexdigest()) if f else (0,) * 6 + ("",)
            for f in found]
    return rows, {(a, b, n) for (a, b), n in documents_with.items()}


# Made-up texts that tokenizers treat in special ways.
UNUSUAL = ["<|endoftext|> <s> </s><unk>", "a▁b", "  two  spaces ", "tab\t here\n\n new  line \n", "It's we'll 'twas 12 345,6!!",
           "naïve é ﬁ ① 漢字かな 🙂🙂 ​﻿", "x y 　z", "a" * 3000, " ", "\n", "\x00 \x1c a \x1f", "ab ab ab"]


@pytest.mark.parametrize("frequent", [500_000, 20])
def test_aligned_documents(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_LINKS", frequent)
    monkeypatch.setattr(token_alignment, "TEXTS_AT_ONCE", 5)
    texts = [t for t in ODD if len(t or "") < 5000] + UNUSUAL + [prose(1, 40)] * 9 + [prose(k, 60) for k in range(5)]
    rows, links = expected(texts)
    found = token_alignment.align_tokenizers(documents(spark, texts), BYTE_FILE, PIECE_FILE)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.documents.collect()} == dict(enumerate(rows))
    assert {tuple(r) for r in found.links.collect()} == links


def test_empty_table(spark):
    found = token_alignment.align_tokenizers(documents(spark, []), BYTE_FILE, PIECE_FILE)
    assert found.documents.count() == found.links.count() == 0
    assert token_alignment.align_tokenizers(documents(spark, [None, ""], [None, None]), BYTE_FILE, PIECE_FILE).documents.count() == 2
