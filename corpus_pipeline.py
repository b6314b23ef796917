"""From raw documents to training tokens: a chain of stages, each written before the next one starts.

Toxic documents go, one document of each group of near copies stays, documents
with benchmark passages go, the sources are mixed to their target weights, and
what is left becomes token files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.llm import benchmark_overlap, mixing, ngram_join, queries, token_files, toxicity
from vireo.llm.storage import stored
from vireo.session import run_folder
from vireo.sources.tables import read_table


def _row_key() -> Column:
    """Tells rows apart even where ids are missing or repeated; only identical documents share it."""
    return F.xxhash64("doc_id", "text")


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows in one column, so that no name in them can clash with a working column."""
    return docs.select(F.struct(*docs.columns).alias("row"), _row_key().alias("row_key"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, queries.training_labels(spark, sf_dir, "toxic")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest id; a row that repeats stays once."""
    ids = docs.select(F.struct("doc_id", _row_key().alias("row_key")).alias("doc_id"), "text")
    groups = ngram_join.ngram_components(ids)
    stay = groups.where("doc_id = component_id").select("doc_id.row_key").distinct()
    return _packed(docs).join(stay, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    keyed = docs.select(_row_key().alias("doc_id"), "text")
    found = benchmark_overlap.benchmark_overlap(keyed, read_table(spark, sf_dir, "benchmark"))
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("row_key")).distinct()
    return _packed(docs).join(hit, "row_key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or up to three times."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text")
    sized = mixing.measured(rows, queries.MIX_SEED)
    plan = mixing.mixing_plan(stored(sized.select("source", "size", "draw"), "measured-documents"),
                              queries.MIX_WEIGHTS, queries.MAX_REPEATS)
    taken = mixing.mixed(sized.select("row", "source", "size", "draw"), plan)
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and each document's place, length and checksum as read back."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(docs, queries.tokenizer_file(), folder)
    return token_files.stored_checksums(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
