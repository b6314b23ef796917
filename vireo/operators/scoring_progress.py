"""How far the pictures of uploaded archives have come: embedded, scored, or still waiting.

``pictures`` is the log of embedded pictures (``image_id``, ``archive``,
``member``) and ``scores`` that of predictions (``image_id``, ``scored_at``).
Both repeat rows when a batch is retried or a picture is processed again; only
the first scoring counts. Either log is reduced to one row for each picture
before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _first_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy("image_id").agg(F.min("scored_at").alias("scored_at"))


def ingest_lag(archives: DataFrame, pictures: DataFrame, scores: DataFrame) -> DataFrame:
    """Per archive (``path``, ``modification_time``), when its first picture was scored and how many seconds after upload.

    The lag is negative when a file was uploaded anew after its pictures had been
    scored, and null as long as none has been.
    """
    scored = pictures.select("archive", "image_id").distinct().join(_first_scores(scores), "image_id")
    first = scored.groupBy("archive").agg(F.min("scored_at").alias("first_scored_at"))
    found = archives.select(F.col("path").alias("archive"), "modification_time").join(first, "archive", "left")
    lag = F.timestamp_diff("MICROSECOND", F.col("modification_time"), F.col("first_scored_at")) / 1e6
    return found.select("archive", "modification_time", "first_scored_at", lag.alias("lag_seconds"))


def scoring_backlog(usable: DataFrame, pictures: DataFrame, scores: DataFrame) -> DataFrame:
    """The ``usable`` pictures (``archive``, ``member``, ``label``) without a score, and whether they are embedded yet."""
    known = pictures.select("archive", "member", "image_id").distinct().join(_first_scores(scores), "image_id", "left")
    reached = known.groupBy("archive", "member").agg(F.count("scored_at").alias("scores"))
    return usable.join(reached, ["archive", "member"], "left").where(F.coalesce("scores", F.lit(0)) == 0).select(
        "archive", "member", "label", F.when(F.col("scores").isNull(), "not_embedded").otherwise("not_scored").alias("stage"))
