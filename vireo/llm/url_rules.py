"""URL filters: given host and path rules, and rules mined from the urls those decide.

FP-growth finds combinations of URL tokens that stand together often. A
combination becomes a blocking rule when nearly all labelled urls that have it
are blocked, and not by one given rule alone: such a combination would only restate
that rule more loosely. Rules match through an inverted index over their rarest token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCKED = "=block"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def given_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, or null. A rule is a host, which covers its subdomains, and the start of a path."""
    found = []
    for _, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = (host == name) | host.endswith(f".{name}")
        found.append(F.when(fits & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host and path tokens; the host's carry their place from the right, as in ``1:example``."""
    parts = F.reverse(F.split(host, r"[.]"))
    labels = F.transform(parts, lambda p, i: F.concat(i.cast("string"), F.lit(":"), p))
    words = F.flatten(F.transform(parts, lambda p: F.when(p.contains("-"), F.split(p, "-")).otherwise(F.array().cast("array<string>"))))
    steps = F.filter(F.split(path, r"[/._-]"), lambda p: p.rlike("^[A-Za-z]+$"))
    return F.array_distinct(F.concat(labels, F.transform(words, lambda w: F.concat(F.lit("word:"), w)),
                                     F.transform(steps, lambda w: F.concat(F.lit("/"), F.lower(w)))))


def labelled_items(kinds: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Each ``token`` frequent among the labelled ``kinds``, its ``item``, and whether it makes a blocking rule ``alone``.

    Tokens that stand in exactly the same labelled urls share an item, as no rule can
    tell them apart. Else every subset of a template's words would be mined. There
    are at most ``1 / min_support`` times as many tokens as a url has.
    """
    labelled = kinds.where("given IS NOT NULL AND size(tokens) > 0")
    least = F.ceil(F.lit(min_support) * labelled.agg(F.sum("n")).scalar())
    blocked = F.sum(F.when(F.col("given") == "block", F.col("n")).otherwise(0))
    places = [F.bit_xor(F.xxhash64("tokens", "rule", F.lit(seed))).alias(f"places_{seed}") for seed in (0, 1)]
    tokens = labelled.withColumn("token", F.explode("tokens")).groupBy("token").agg(F.sum("n").alias("n"), blocked.alias("blocked"), *places)
    alone = (F.col("blocked") >= least) & (F.col("blocked") >= min_confidence * F.col("n"))
    return (tokens.where(F.col("n") >= least).groupBy("places_0", "places_1", "n", "blocked")
            .agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
            .select("item", F.explode("tokens").alias("token"), alone.alias("alone"), (F.col("blocked") / F.col("n")).alias("confidence")))


def mined_rules(kinds: DataFrame, items: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """``mined``, the items of each blocking rule, and its ``confidence``.

    ``kinds`` are the different urls by their ``items``, with the given verdict and
    their number ``n``. A rule that contains another one is left out, so items that are rules
    alone need no mining, and FP-growth combines the others.
    """
    alone = items.where("alone").select(F.array("item").alias("mined"), "confidence").distinct()
    ready = items.where("alone").agg(F.collect_set("item")).scalar()
    rest = F.array_except("items", ready)
    rows = kinds.where("given IS NOT NULL").select(
        F.when(F.col("given") == "block", F.array_append(rest, F.lit(BLOCKED))).otherwise(rest).alias("items"), "n")
    # Every url counts. A kind of many urls is unfolded in two steps, so that no list grows with their number.
    step = 10_000
    each = rows.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / step))).alias("part")).select(
        "items", F.explode(F.sequence(F.lit(1), F.least(F.lit(step), F.col("n") - F.col("part") * step))))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(each.select("items"))
    rules = stored(model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
                   .select(F.array_sort("antecedent").alias("mined"), "confidence"), "url-rules")
    parts = F.transform(F.sequence(F.lit(1), F.size("mined")), lambda i: F.concat(
        F.slice("mined", F.lit(1), i - 1), F.slice("mined", i + 1, F.size("mined"))))
    shorter = rules.where("size(mined) > 1").select("mined", F.explode(parts).alias("part"))
    redundant = shorter.join(rules.select(F.col("mined").alias("part")), "part", "left_semi").select("mined").distinct()
    return rules.join(redundant, "mined", "left_anti").union(alone)


def matches(kinds: DataFrame, rules: DataFrame) -> DataFrame:
    """``kinds`` with each rule (``mined``, ``confidence``) whose items are all among their ``items``."""
    counts = kinds.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    index = (rules.select("mined", "confidence", F.explode("mined").alias("item"))
             .join(counts, "item").groupBy("mined", "confidence").agg(F.min(F.struct("n", "item"))["item"].alias("item")))
    return (kinds.withColumn("item", F.explode("items")).join(index, "item")
            .where(F.size(F.array_except("mined", "items")) == 0).drop("item"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], min_support: float = 0.01,
               min_confidence: float = 0.95) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` are pairs such as ``("block", "example.com/de/")``; the longest that
    fits decides. The urls it decides are the labels that further blocking rules
    are mined from; those judge the rest, and a url that none fits is allowed. Without
    labelled urls nothing is mined.
    Returns ``page_id``, ``host``, ``path``, the given ``rule`` that fitted,
    ``verdict`` and ``mined``, the tokens of the mined rule that blocked. A null
    url has an empty host and path and is allowed. Repeated rows are all returned.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    verdicts = {rule: verdict for verdict, rule in rules}
    read = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", given_rule(F.col("host"), F.col("path"), rules))
    for_rule = F.create_map(*(F.lit(x) for pair in verdicts.items() for x in pair))
    judged = stored(read.withColumn("given", for_rule[F.col("rule")])
                    .withColumn("tokens", F.when(F.col("host") != "", url_tokens(F.col("host"), F.col("path")))
                                .otherwise(F.array().cast("array<string>"))), "judged-urls")

    # Many pages share a host and the words of their path, so each set of tokens is matched once.
    urls = stored(judged.groupBy("tokens", "rule", "given").agg(F.count("*").alias("n")), "url-kinds")
    items = stored(labelled_items(urls, min_support, min_confidence), "url-items")
    known = F.broadcast(items.select("token", "item"))
    kinds = stored(urls.withColumn("token", F.explode_outer("tokens")).join(known, "token", "left")
                   .groupBy("tokens", "rule", "given", "n").agg(F.collect_set("item").alias("items")), "url-kinds")
    found = stored(matches(kinds, mined_rules(kinds, items, min_support, min_confidence)), "url-rule-matches")
    general = found.groupBy("mined").agg(F.count_distinct("rule").alias("rules")).where("rules > 1").select("mined")
    matched = (found.where("rule is null").join(general, "mined").groupBy("tokens")
               .agg(F.max(F.struct("confidence", "mined"))["mined"].alias("mined")))
    return (judged.join(matched, "tokens", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("given", F.when(F.col("mined").isNotNull(), "block").otherwise("allow")).alias("verdict"),
                    F.when(F.col("given").isNull(), F.col("mined")).alias("mined")))
