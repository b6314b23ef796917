"""Picture facts computed on the executors: header, decodability, channel means, histograms.

One Arrow task pass turns each picture into a fixed-size summary row (a few
numbers and a 48-bin histogram), so everything after it is ordinary Spark
aggregation over small rows; pixels never leave the task that decoded them.
Input batches hold ``spark.sql.execution.arrow.maxRecordsPerBatch`` pictures;
size it to the pictures (the session helper sets 256). Their facts leave the
task a few hundred pictures at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.functions import pictures as px

# Per-channel normalisation of the embedding's preprocessing (R, G, B).
CHANNEL_MEAN = (0.485, 0.456, 0.406)
CHANNEL_STD = (0.229, 0.224, 0.225)
CHANNELS = ("r", "g", "b")
BINS = 16

FACT_FIELDS = [
    ("format", T.StringType(), pa.string()),
    ("width", T.IntegerType(), pa.int32()),
    ("height", T.IntegerType(), pa.int32()),
    ("color", T.StringType(), pa.string()),
    ("decodable", T.BooleanType(), pa.bool_()),
    ("reason", T.StringType(), pa.string()),
    ("size_bytes", T.LongType(), pa.int64()),
    ("pixels", T.LongType(), pa.int64()),
    ("mean_r", T.DoubleType(), pa.float64()),
    ("mean_g", T.DoubleType(), pa.float64()),
    ("mean_b", T.DoubleType(), pa.float64()),
    ("hist", T.ArrayType(T.LongType()), pa.list_(pa.int64())),
]


def picture_facts_of(data: bytes | None) -> dict:
    """Header facts, decodability and pixel summaries of one picture."""
    fmt, width, height, color = px.sniff(data)
    rgb = px.try_decode(data) if data else None
    out = {"format": fmt, "width": width, "height": height, "color": color, "decodable": rgb is not None,
           "reason": None, "size_bytes": len(data or b""), "pixels": None, "mean_r": None, "mean_g": None,
           "mean_b": None, "hist": None}
    if rgb is None:
        out["reason"] = "empty" if not data else ("truncated" if fmt else "not_an_image")
        return out
    flat = rgb.reshape(-1, 3)
    n = flat.shape[0]
    sums = flat.sum(axis=0, dtype=np.int64)
    means = [((sums[c] / n) / 255.0 - CHANNEL_MEAN[c]) / CHANNEL_STD[c] for c in range(3)]
    hist = np.concatenate([np.bincount(flat[:, c] >> 4, minlength=BINS) for c in range(3)])
    out.update(pixels=int(n), mean_r=float(means[0]), mean_g=float(means[1]), mean_b=float(means[2]),
               hist=[int(v) for v in hist])
    return out


def picture_facts(images: DataFrame, keep: list[str], content: str = "content") -> DataFrame:
    """``keep`` columns plus the facts of :data:`FACT_FIELDS` for every picture row."""
    kept_fields = [images.schema[c] for c in keep]
    schema = T.StructType(kept_fields + [T.StructField(n, t, True) for n, t, _ in FACT_FIELDS])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in kept_fields]
                             + [pa.field(n, a) for n, _, a in FACT_FIELDS])

    def run(batches):
        for batch in px.few_at_once(batches):
            cols = {c: batch.column(c).to_pylist() for c in keep}
            blobs = batch.column(content)
            rows = []
            for i in range(batch.num_rows):
                facts = picture_facts_of(blobs[i].as_py())
                facts.update({c: cols[c][i] for c in keep})
                rows.append(facts)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return images.select(*keep, content).mapInArrow(run, schema)


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    mapping = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
               T.BooleanType: pa.bool_(), T.DoubleType: pa.float64(), T.DateType: pa.date32(),
               T.TimestampNTZType: pa.timestamp("us")}
    return mapping[type(dtype)]


def header_profile(facts: DataFrame) -> DataFrame:
    return facts.select("archive", "member", "format", "width", "height", "color", "decodable", "label")


def corrupt_report(facts: DataFrame) -> DataFrame:
    return facts.where(~F.col("decodable")).select("archive", "member", "reason", "size_bytes", "label")


def channel_means(facts: DataFrame) -> DataFrame:
    return facts.where("decodable").select("archive", "member", "pixels", "mean_r", "mean_g", "mean_b", "label")


def color_histograms(facts: DataFrame) -> DataFrame:
    """Pixels per label, channel and 16-level bin, summed from per-picture histograms."""
    cells = facts.where("decodable").select("label", F.posexplode("hist").alias("i", "n"))
    channel = F.element_at(F.array(*[F.lit(c) for c in CHANNELS]), (F.floor(F.col("i") / BINS) + 1).cast("int"))
    return (cells.where(F.col("n") > 0)
            .groupBy("label", channel.alias("channel"), (F.col("i") % BINS).cast("int").alias("bin"))
            .agg(F.sum("n").alias("pixels")))
