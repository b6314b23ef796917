"""Similar-vector search without comparing every pair.

Equal vectors are searched once and their images joined back at the end, so a
heap of copies costs no more than one vector. Two steps give candidates:

* A forest of random-projection trees. At each level a node's vectors are
  projected on a random direction and split at the median, until about
  ``leaf_size`` are left; those are compared with each other in one Arrow task.
  Vectors that lie close together share a leaf in some tree.
* For nearest neighbours, then some rounds that compare all vectors of a leaf
  with the neighbours found so far for any of them. In wide vectors without clear
  clusters a few vectors are near to most others, and no tree would find those;
  what one vector of a leaf has found helps all others there. Each round takes
  the leaves of another tree, so finds spread through the table.

Work grows in proportion to the vectors, and every reported distance is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.session import run_folder

DEFAULT_LEAF_SIZE = 1024
DEFAULT_TREES = 8
DEFAULT_ROUNDS = 3
#: While searching, a vector keeps this many times the neighbours asked for.
KEPT = 4
#: Pairs whose exact distances are computed at a time.
PAIRS = 4096


def _written(df: DataFrame, job: str) -> DataFrame:
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _matrix(features: pd.Series) -> np.ndarray:
    return np.stack(features.to_numpy()).astype(np.float64)


def _copies(vectors: DataFrame) -> DataFrame:
    """``image_id`` and ``content``, 96 bits of hash that equal vectors share."""
    return vectors.select("image_id", F.struct(F.xxhash64("features").alias("a"), F.hash("features").alias("b")).alias("content"))


def _first_copies(copies: DataFrame, count: int) -> DataFrame:
    """The ``count`` smallest ids of each group of equal vectors, with their ``place`` from 1."""
    order = Window.partitionBy("content").orderBy("image_id")
    return copies.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def leaf_assignments(vectors: DataFrame, leaf_size: int = DEFAULT_LEAF_SIZE, trees: int = DEFAULT_TREES,
                     seed: int = 7) -> DataFrame:
    """``tree``, ``leaf`` and ``image_id`` for every vector and tree of the forest.

    The nodes are written after each level, so the plan of a level never holds the ones before.
    """
    levels = max(0, math.ceil(math.log2(max(vectors.count(), 1) / leaf_size)))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        directions = None
        for rows in batches:
            if rows.empty:
                continue
            x = _matrix(rows["features"])
            if directions is None:
                directions = np.random.default_rng(seed).standard_normal((x.shape[1], levels * trees))
            yield pd.DataFrame({"image_id": rows["image_id"], "places": list(x @ directions)})

    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    if not levels:  # trees without splits are all the same
        return vectors.select("image_id", F.lit(0).alias("tree"), F.lit(0).cast("long").alias("leaf"))
    places = vectors.select("image_id", "features").mapInPandas(project, "image_id long, places array<double>")
    own = F.slice("places", F.col("tree") * levels + 1, levels).alias("places")
    nodes = _written(places.select("image_id", "places", tree).select("image_id", "tree", own, F.lit(0).cast("long").alias("leaf")),
                     "forest-level")
    for level in range(levels):
        place = F.col("places")[level]
        medians = nodes.groupBy("tree", "leaf").agg(F.percentile_approx(place, 0.5, 1000).alias("median"))
        coin = F.xxhash64("image_id", "tree", F.lit(level)) % 2 == 0
        right = (place > F.col("median")) | ((place == F.col("median")) & coin)
        nodes = _written(nodes.join(medians, ["tree", "leaf"]).select(
            "image_id", "tree", "places", (F.col("leaf") * 2 + right.cast("long")).alias("leaf")), "forest-level")
    return nodes.select("tree", "leaf", "image_id")


def _nearest(ids: np.ndarray, x: np.ndarray, other_ids: np.ndarray, others: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows of ``others`` nearest to each row of ``x``, itself left out."""
    squares = (x ** 2).sum(1)[:, None] + (others ** 2).sum(1)[None, :] - 2 * x @ others.T
    squares[ids[:, None] == other_ids[None, :]] = np.inf
    count = min(k, len(other_ids))
    columns = np.argpartition(squares, count - 1, axis=1)[:, :count].ravel()
    rows = np.repeat(np.arange(len(ids)), count)
    other = ids[rows] != other_ids[columns]
    rows, columns = rows[other], columns[other]
    distance = [np.sqrt(((x[rows[i:i + PAIRS]] - others[columns[i:i + PAIRS]]) ** 2).sum(1)) for i in range(0, len(rows), PAIRS)]
    return pd.DataFrame({"image_id": ids[rows], "neighbor_id": other_ids[columns], "distance": np.concatenate([np.zeros(0), *distance])})


def _shortest(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest of the neighbours found for each vector, written."""
    pairs = found.groupBy("image_id", "neighbor_id").agg(F.min("distance").alias("distance"))
    lists = pairs.groupBy("image_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbor_id"))), 1, count).alias("near"))
    return _written(lists.select("image_id", F.explode("near").alias("near")).select("image_id", "near.neighbor_id", "near.distance"),
                    "neighbor-lists")


def nearest_neighbors(spark: SparkSession, vectors: DataFrame, k: int = 5, leaf_size: int = DEFAULT_LEAF_SIZE,
                      trees: int = DEFAULT_TREES, rounds: int = DEFAULT_ROUNDS, seed: int = 7) -> DataFrame:
    """Up to ``k`` nearest other images of each by Euclidean distance: ``image_id``, ``rank``, ``neighbor_id``, ``distance``.

    ``vectors`` has one row per ``image_id`` and ``features`` of one width. Equal
    distances rank by id. An empty table gives no rows.
    """
    schema = "image_id long, neighbor_id long, distance double"
    copies = _written(_copies(vectors), "vector-copies")
    heads = _written(_first_copies(copies, k + 1), "first-copies")
    distinct = _written(vectors.select("image_id", "features").join(heads.where("place = 1"), "image_id", "left_semi"), "distinct-vectors")
    if distinct.isEmpty():
        return spark.createDataFrame([], "image_id long, rank int, neighbor_id long, distance double")
    kept = KEPT * k

    def in_leaf(rows: pd.DataFrame) -> pd.DataFrame:
        ids, x = rows["image_id"].to_numpy(), _matrix(rows["features"])
        return _nearest(ids, x, ids, x, kept)

    def to_found(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or others.empty:
            return pd.DataFrame({"image_id": [], "neighbor_id": [], "distance": []})
        return _nearest(rows["image_id"].to_numpy(), _matrix(rows["features"]),
                        others["neighbor_id"].to_numpy(), _matrix(others["near_features"]), kept)

    leaves = leaf_assignments(distinct, leaf_size, trees, seed)
    found = _shortest(leaves.join(distinct, "image_id").groupBy("tree", "leaf").applyInPandas(in_leaf, schema), kept)
    split = not leaves.where("leaf > 0").isEmpty()
    for turn in range(rounds if split else 0):  # a single leaf has compared every pair already
        own = leaves.where(F.col("tree") == turn % trees).select("leaf", "image_id")
        wanted = found.join(own, "image_id").select("leaf", F.col("neighbor_id").alias("image_id")).distinct()
        others = wanted.join(distinct, "image_id").select(F.col("leaf").alias("near_leaf"), F.col("image_id").alias("neighbor_id"),
                                                          F.col("features").alias("near_features"))
        more = own.join(distinct, "image_id").groupBy("leaf").cogroup(others.groupBy("near_leaf")).applyInPandas(to_found, schema)
        found = _shortest(found.union(more), kept)
    found = found.union(distinct.select("image_id", F.col("image_id").alias("neighbor_id"), F.lit(0.0)))

    # From distinct vectors back to images: a group needs no more than the first k + 1 of another's, or of its own.
    first = heads.where("place = 1").select("content", F.col("image_id").alias("first_id"))
    members = heads.join(first, "content").select(F.col("first_id").alias("neighbor_id"), F.col("image_id").alias("member"))
    near = found.join(members, "neighbor_id").groupBy("image_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("distance", "member"))), 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["member"] != F.col("image_id")), 1, k)
    return (copies.join(first, "content").join(near.withColumnRenamed("image_id", "first_id"), "first_id")
            .select("image_id", F.posexplode(others).alias("place", "found"))
            .select("image_id", (F.col("place") + 1).alias("rank"), F.col("found.member").alias("neighbor_id"), "found.distance"))


def _similar_vectors(vectors: DataFrame, threshold: float, leaf_size: int, trees: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Similar pairs of different vectors, and each image with the first one that has the same vector.

    Pairs are ``a``, ``b`` (first images, ``a`` <= ``b``) and ``similarity``; a vector that
    isn't all zeros is also paired with itself. Members are ``first_id`` and ``image_id``.
    """
    copies = _written(_copies(vectors), "vector-copies")
    first = _written(_first_copies(copies, 1), "first-copies")
    distinct = _written(vectors.select("image_id", "features").join(first, "image_id", "left_semi"), "distinct-vectors")

    def in_leaf(rows: pd.DataFrame) -> pd.DataFrame:
        ids, x = rows["image_id"].to_numpy(), _matrix(rows["features"])
        lengths = np.linalg.norm(x, axis=1)
        ids, x = ids[lengths > 0], x[lengths > 0] / lengths[lengths > 0][:, None]
        similar = x @ x.T
        a, b = np.nonzero((similar >= threshold) & (ids[:, None] < ids[None, :]))
        return pd.DataFrame({"a": ids[a], "b": ids[b], "similarity": similar[a, b]})

    leaves = leaf_assignments(distinct, leaf_size, trees, seed).join(distinct, "image_id")
    found = leaves.groupBy("tree", "leaf").applyInPandas(in_leaf, "a long, b long, similarity double")
    equal = distinct.where(F.exists("features", lambda v: v != 0)).select(F.col("image_id").alias("a"), F.col("image_id").alias("b"), F.lit(1.0))
    pairs = found.groupBy("a", "b").agg(F.max("similarity").alias("similarity")).union(equal)
    members = copies.join(first.select("content", F.col("image_id").alias("first_id")), "content").select("first_id", "image_id")
    return pairs, members


def near_duplicate_pairs(spark: SparkSession, vectors: DataFrame, threshold: float = 0.98,
                         leaf_size: int = DEFAULT_LEAF_SIZE, trees: int = DEFAULT_TREES, seed: int = 11) -> DataFrame:
    """Pairs of images whose cosine similarity is at least ``threshold``: ``image_id_a`` < ``image_id_b``, ``similarity``.

    Every pair of equal vectors is listed, so ``n`` copies give ``n * (n - 1) / 2``
    rows. A vector of zeros is similar to none.
    """
    pairs, members = _similar_vectors(vectors, threshold, leaf_size, trees, seed)
    return (pairs.join(members.select(F.col("first_id").alias("a"), F.col("image_id").alias("one")), "a")
            .join(members.select(F.col("first_id").alias("b"), F.col("image_id").alias("two")), "b")
            .where("a != b or one < two")
            .select(F.least("one", "two").alias("image_id_a"), F.greatest("one", "two").alias("image_id_b"), "similarity"))


def near_duplicate_groups(vectors: DataFrame, threshold: float = 0.98, leaf_size: int = DEFAULT_LEAF_SIZE,
                          trees: int = DEFAULT_TREES, seed: int = 11) -> DataFrame:
    """``image_id`` and ``group``, the smallest image it is similar to, directly or through others.

    Only different vectors are linked with each other; copies take the group of
    the first one. Each round hands the smallest group to all neighbours and then
    follows it one step further, until nothing changes. A vector of zeros is alone.
    """
    pairs, members = _similar_vectors(vectors, threshold, leaf_size, trees, seed)
    links = _written(pairs.select("a", "b").union(pairs.select("b", "a")).distinct(), "similar-vectors")
    groups = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("group"))
    while True:
        near = _written(links.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("group").alias("group"), F.max(F.when(F.col("a") == F.col("b"), F.col("group"))).alias("before")), "groups-nearby")
        if near.where("group < before").isEmpty():
            break
        further = near.select(F.col("node").alias("group"), F.col("group").alias("next"))
        groups = near.join(further, "group").select("node", F.col("next").alias("group"))
    found = near.select(F.col("node").alias("first_id"), "group")
    return members.join(found, "first_id", "left").select("image_id", F.coalesce("group", "image_id").alias("group"))
