"""Corpus jobs over the tables of a folder: each reads whole tables and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.llm import (
    benchmark_overlap, exact_duplicates, mixing, ngram_join, pseudonyms, quality, repeated_lines, secret_scan,
    token_alignment, token_files, toxicity, url_rules,
)
from vireo.llm.storage import stored
from vireo.session import run_folder
from vireo.sources.tables import read_table

MIX_WEIGHTS, MAX_REPEATS, MIX_SEED = (1.0, 2.0, 3.0), 3, 7
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
PSEUDONYM_KEY = "corpus"


def tokenizer_file() -> str:
    """The word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, base_dir: str, label: str) -> DataFrame:
    """The labels that classifiers may learn from."""
    return read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of where those stand, and all places."""
    docs = read_table(spark, base_dir, "documents")
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in secret_scan.FORMS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return secret_scan.find_secrets(docs, secret_scan.labelled_strings(docs)).select(
        "doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    docs = mixing.measured(read_table(spark, base_dir, "documents"), MIX_SEED).select("doc_id", "source", "size", "draw")
    docs = stored(docs, "measured-documents")
    return mixing.mixed(docs, mixing.mixing_plan(docs, MIX_WEIGHTS, MAX_REPEATS)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by similar sets of five-word sequences, with each document's number of links."""
    return ngram_join.ngram_components(read_table(spark, base_dir, "documents"), count_links=True)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and which."""
    found = benchmark_overlap.benchmark_overlap(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_item_ids").alias("n_near_items"))


def equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact_duplicates.exact_duplicates(read_table(spark, base_dir, "documents"))


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from labelled ones that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    return _judged(quality.score_quality(docs, quality.fit_quality(docs, training_labels(spark, base_dir, "quality"))), 0.3)


def private_data_pseudonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text with its personal data replaced by format-preserving pseudonyms."""
    return pseudonyms.pseudonymised(read_table(spark, base_dir, "documents").select("doc_id", "text"), PSEUDONYM_KEY)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labelled ones that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    return _judged(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, training_labels(spark, base_dir, "toxic"))), 0.5)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by given rules or mined ones."""
    return url_rules.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def token_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document into token files; report places, lengths and checksums as read back from them."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), tokenizer_file(), folder)
    return token_files.stored_checksums(spark, folder)


def lines_in_few_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses because ten documents or more hold them, and a digest of what stays."""
    return repeated_lines.without_common_lines(read_table(spark, base_dir, "documents"), threshold=10, min_chars=1).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in every document."""
    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokenizers(read_table(spark, base_dir, "documents"), byte_file, piece_file).documents
