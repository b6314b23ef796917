"""Word counts over a text corpus.

A text is split at every run of Unicode white space: the separator class is
the Unicode White_Space property, written out explicitly (space separators of
category Z plus tab, line feed, vertical tab, form feed, carriage return and
next-line), so the rule does not depend on a regex engine's notion of ``\\s``.
Words keep case, punctuation and every other character as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE_RUN = r"[\p{Z}\t\n\x{0B}\f\r\x{85}]+"


def word_counts(texts: DataFrame, column: str = "text") -> DataFrame:
    """One row per distinct word with its number of occurrences.

    Splitting and exploding run in one code-generated stage; the count is
    combined per task before the shuffle, so a word that makes up a large
    share of the corpus costs one partial row per task.
    """
    words = texts.select(F.explode(F.split(F.col(column), WHITE_SPACE_RUN)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
