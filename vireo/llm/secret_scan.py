"""Secrets in texts: known forms, and random strings told from ordinary words by two Markov models.

Credentials with a known form are found by patterns. Others are just long random
strings. Two character models, one of random strings and one of ordinary
identifiers, give each long token a log-likelihood ratio per character; a token
that looks random is reported too. Everything is built-in Spark functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
#: Kind, pattern, group that is measured, its least length; in the order in which equal starts are listed.
FORMS = [("assign", ASSIGN, 2, 6), ("access", ACCESS, 0, 20), ("hex", HEX, 0, 24)]

RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Characters that the models tell apart; any other is counted as the last one.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"


def spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost, non-overlapping matches whose ``group`` has ``least`` characters, as structs sorted by start.

    The pieces between matches give the positions, in code points.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    between = F.transform(F.split(text, pattern, -1), F.length)
    rows = F.arrays_zip(found.alias("match"), measured.alias("value"), between.alias("gap"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("out"))

    def step(state: Column, row: Column) -> Column:
        begin = state["at"] + row["gap"]
        end = begin + F.coalesce(F.length(row["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        row["value"].alias("value"))
        out = F.when(F.length(row["value"]) >= least, F.array_append(state["out"], span)).otherwise(state["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    return F.when(F.regexp_instr(text, F.lit(pattern)) > 0,
                  F.aggregate(rows, start, step, lambda s: s["out"])).otherwise(empty)


def _pair(token: Column, at: Column) -> Column:
    """The number of the two characters at ``at`` in the models' table, from 1."""

    def place(i: Column) -> Column:
        return F.pmod(F.position(F.substr(token, i, F.lit(1)), F.lit(ALPHABET)) - 1, F.lit(len(ALPHABET)))

    return (place(at) * len(ALPHABET) + place(at + 1) + 1).cast("int")


def markov_ratios(samples: DataFrame) -> list[float]:
    """Log ratios of the smoothed character transitions in random and ordinary strings.

    ``samples`` has ``value`` and ``is_random``. The table has a number for each
    pair of characters of the alphabet, so its size doesn't depend on the data.
    """
    size = len(ALPHABET)
    steps = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: _pair(F.col("value"), i))
    counts = (samples.where(F.length("value") > 1).select("is_random", F.explode(steps).alias("pair"))
              .groupBy("pair").agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("plain"))).collect()
    random, plain = [1.0] * size * size, [1.0] * size * size
    for row in counts:
        random[row["pair"] - 1] += row["random"]
        plain[row["pair"] - 1] += row["plain"]
    ratios = []
    for first in range(size):
        own = slice(first * size, (first + 1) * size)
        of_random, of_plain = sum(random[own]), sum(plain[own])
        ratios += [math.log(r / of_random) - math.log(p / of_plain) for r, p in zip(random[own], plain[own])]
    return ratios


def labelled_strings(docs: DataFrame, rows: int = 2000) -> DataFrame:
    """Samples for the models: digests in all usual notations as random strings, and the words of some texts.

    Keys are written in hex, base64, base32, or letters of one case with digits.
    Both come from the ``rows`` documents whose ids hash lowest. A word with a
    digit is left out, as it may be a secret itself.
    """
    draw = F.xxhash64("doc_id")
    ids = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(draw, "doc_id").limit(rows)
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    other = F.sha2(digest, 256)

    def in_base(value: Column, base: int) -> Column:  # 60 bits at a time, in digits and capitals
        return F.concat(*(F.conv(F.substring(value, 1 + 15 * k, 15), 16, base) for k in range(4)))

    notations = F.array(
        digest, F.upper(digest), F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(other)), "+/=", "-_"),
        in_base(digest, 36), in_base(other, 36), F.lower(in_base(other, 36)),
        F.translate(in_base(digest, 32), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))
    random = ids.select(F.explode(notations).alias("value"), F.lit(True).alias("is_random"))
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9])[A-Za-z_-]{4,}(?![A-Za-z0-9])"), F.lit(0))
    plain = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").select(
        F.explode(F.array_distinct(words)).alias("value"), F.lit(False).alias("is_random"))
    return random.union(plain)


def find_secrets(docs: DataFrame, samples: DataFrame, min_ratio: float = 1.3) -> DataFrame:
    """``doc_id`` and ``secrets``, all secrets of the whole text, for every row of ``docs``.

    A secret has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``rank`` (the kind's place) and ``value``. Tokens of 20 or more characters
    whose mean log-likelihood ratio reaches ``min_ratio`` and that hold letters
    and digits have the kind ``random``, unless a known form overlaps them. A null
    or empty text has none. Repeated rows are all returned.
    """
    ratios = F.from_json(F.lit(json.dumps([round(r, 4) for r in markov_ratios(samples)])), "array<double>")
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*(spans(text, kind, k, pattern, group, least) for k, (kind, pattern, group, least) in enumerate(FORMS)))

    def looks_random(span: Column) -> Column:
        token = span["value"]
        total = F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
                            lambda a, i: a + F.element_at(F.col("ratios"), _pair(token, i)))
        return token.rlike("[0-9]") & token.rlike("[A-Za-z]") & (total / (F.length(token) - 1) >= min_ratio)

    def is_new(span: Column) -> Column:
        return ~F.exists("known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))

    more = F.filter(spans(text, RANDOM, len(FORMS), CANDIDATE, 0, 20), lambda s: is_new(s) & looks_random(s))
    return (docs.select("doc_id", "text").withColumn("known", known).withColumn("ratios", ratios)
            .select("doc_id", F.array_sort(F.concat("known", more)).alias("secrets")))
