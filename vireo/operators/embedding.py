"""Picture embedding with a user-supplied network, run in batches on the executors.

The backbone is an ONNX file taking ``float32[N, 3, H, W]`` and returning
``float32[N, D]`` (or ``[N, D, 1, 1]``). It is shipped to every executor with
``SparkContext.addFile`` and loaded once per Python worker. Each task decodes
its pictures, resizes them to the network's input size (bilinear,
antialiased, aspect ratio ignored, no crop), scales to [0, 1],
normalises per channel and runs the network ``batch_size`` pictures at a
time. They are written straight into the one tensor batch (``batch_size x 3 x
H x W`` floats) that a task keeps, and the network gives its working memory
back after each batch. Tensors never cross a shuffle: only the ``D`` floats per picture
leave the task. Pictures that cannot be decoded are dropped (the corrupt
picture report lists them); a failing network fails the job.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.functions import pictures as px
from vireo.operators.pictures import CHANNEL_MEAN, CHANNEL_STD, _arrow_type

DEFAULT_SIZE = (224, 224)
DEFAULT_BATCH = 64

_SESSIONS: dict[str, object] = {}


def _axis_weights(n_in: int, n_out: int) -> np.ndarray:
    """Share of every input pixel in every output pixel along one axis; shrinking widens the filter."""
    scale = n_in / n_out
    centres = (np.arange(n_out) + 0.5) * scale
    distance = np.abs(np.arange(n_in)[None, :] + 0.5 - centres[:, None]) / max(scale, 1.0)
    weights = np.maximum(1.0 - distance, 0.0)
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)


def resize_bilinear(rgb: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize of ``H x W x 3`` uint8 to float32, antialiased where the picture shrinks."""
    h, w = rgb.shape[:2]
    if (h, w) == (height, width):
        return rgb.astype(np.float32)
    rows = np.tensordot(_axis_weights(h, height), rgb.astype(np.float32), axes=(1, 0))
    return np.tensordot(rows, _axis_weights(w, width), axes=(1, 1)).transpose(0, 2, 1)


def to_tensor(rgb: np.ndarray, size: tuple[int, int], mean, std) -> np.ndarray:
    """``3 x H x W`` float32: resized, divided by 255, normalised per channel."""
    img = resize_bilinear(rgb, size[0], size[1]) / 255.0
    img = (img - np.asarray(mean, dtype=np.float32)) / np.asarray(std, dtype=np.float32)
    return np.ascontiguousarray(img.transpose(2, 0, 1), dtype=np.float32)


def _session(path: str):
    if path not in _SESSIONS:
        import onnxruntime as ort

        options = ort.SessionOptions()
        options.intra_op_num_threads = 1
        options.inter_op_num_threads = 1
        options.enable_cpu_mem_arena = False  # an arena would keep the largest batch's memory as long as the worker lives
        _SESSIONS[path] = ort.InferenceSession(path, options, providers=["CPUExecutionProvider"])
    return _SESSIONS[path]


def run_network(path: str, batch: np.ndarray) -> np.ndarray:
    sess = _session(path)
    name = sess.get_inputs()[0].name
    out = sess.run(None, {name: batch})[0]
    return np.asarray(out, dtype=np.float32).reshape(batch.shape[0], -1)


def ship_model(spark, model_path: str) -> str:
    """Make the model file available on every executor; returns the name to look up."""
    spark.sparkContext.addFile(model_path)
    return os.path.basename(model_path)


def embed_pictures(images: DataFrame, model_name: str, keep: list[str], content: str = "content",
                   size: tuple[int, int] = DEFAULT_SIZE, mean=CHANNEL_MEAN, std=CHANNEL_STD,
                   batch_size: int = DEFAULT_BATCH, backbone: str | None = None) -> DataFrame:
    """``keep`` columns plus ``features`` (``array<float>``) and ``backbone`` for every decodable picture.

    ``model_name`` is the name returned by :func:`ship_model`.
    """
    kept_fields = [images.schema[c] for c in keep]
    schema = T.StructType(kept_fields + [T.StructField("features", T.ArrayType(T.FloatType()), False),
                                         T.StructField("backbone", T.StringType(), False)])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in kept_fields]
                             + [pa.field("features", pa.list_(pa.float32()), False),
                                pa.field("backbone", pa.string(), False)])
    label = backbone or os.path.splitext(model_name)[0]

    def flush(path, tensors, carried):
        feats = run_network(path, tensors[:len(carried)])
        cols = {c: [row[c] for row in carried] for c in keep}
        cols["features"] = pa.array(list(feats), type=pa.list_(pa.float32()))
        cols["backbone"] = [label] * len(carried)
        return pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    def run(batches):
        path = SparkFiles.get(model_name)
        tensors, carried = np.empty((batch_size, 3, *size), dtype=np.float32), []
        for batch in px.few_at_once(batches):
            cols = {c: batch.column(c).to_pylist() for c in keep}
            blobs = batch.column(content)
            for i in range(batch.num_rows):
                rgb = px.try_decode(blobs[i].as_py())
                if rgb is None:
                    continue
                tensors[len(carried)] = to_tensor(rgb, size, mean, std)
                carried.append({c: cols[c][i] for c in keep})
                if len(carried) == batch_size:
                    yield flush(path, tensors, carried)
                    carried = []
        if carried:
            yield flush(path, tensors, carried)

    return images.select(*keep, content).mapInArrow(run, schema)


def with_vector_key(features: DataFrame) -> DataFrame:
    """The feature rows with ``source_path`` (archive ``!`` member) as their key."""
    return features.withColumn("source_path", F.concat_ws("!", "archive", "member"))
