"""Feature-table operators: validation, batch merge, per-dimension statistics.

The feature table holds one embedding per picture: ``image_id``,
``source_path``, ``backbone``, ``features`` (``array<float>``), ``label``
(1 REAL, 0 FAKE) and ``embedded_at``. Upstream jobs deliver it in batches, so
an id can appear again with a newer embedding, and retried batches repeat rows.

Per-dimension work never explodes vectors into one row per value when it can
be avoided: statistics run through MLlib's ``Summarizer``, a single-pass
vector aggregate with map-side combining, and only the final 1,280-row result
is turned into rows, on the executors.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURE_WIDTH = 1280

# Validation rules in the order they are checked; a row reports the first it breaks.
RULES = ["null_label", "bad_label", "wrong_width", "null_value", "not_finite"]


def _non_finite(x: Column) -> Column:
    return F.isnan(x) | (x == float("inf")) | (x == float("-inf"))


def first_broken_rule(width: int = FEATURE_WIDTH) -> Column:
    """The first rule a feature row breaks, or null for a usable row."""
    feats = F.col("features")
    return (F.when(F.col("label").isNull(), F.lit("null_label"))
            .when(~F.col("label").isin(0, 1), F.lit("bad_label"))
            .when(feats.isNull() | (F.size(feats) != width), F.lit("wrong_width"))
            .when(F.exists(feats, lambda x: x.isNull()), F.lit("null_value"))
            .when(F.exists(feats, _non_finite), F.lit("not_finite")))


def with_reason(vectors: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    return vectors.withColumn("reason", first_broken_rule(width))


def valid_rows(vectors: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Rows training can use: label 0 or 1 and exactly ``width`` finite values."""
    return vectors.where(first_broken_rule(width).isNull())


def rejected_rows(vectors: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """One row per rejected input row: id, embedding time and the first broken rule."""
    return (with_reason(vectors, width).where(F.col("reason").isNotNull())
            .select("image_id", "embedded_at", "reason"))


def latest_per_image(vectors: DataFrame) -> DataFrame:
    """One current row per ``image_id``: the one with the latest ``embedded_at``.

    The latest time of each id comes from the two key columns alone. Whole rows
    then meet it in a hash join, so vectors are moved once and never sorted. Only
    rows that a retried batch repeats, with the same id and time, are aggregated.
    """
    stamps = vectors.groupBy("image_id", "embedded_at").agg(F.count(F.lit(1)).alias("repeats"))
    latest = stamps.groupBy("image_id").agg(F.max(F.struct("embedded_at", "repeats")).alias("latest")).select("image_id", "latest.*")
    current = vectors.join(latest.hint("shuffle_hash"), ["image_id", "embedded_at"])
    repeated = current.where("repeats > 1").groupBy("image_id").agg(F.first(F.struct(*vectors.columns)).alias("row"))
    return current.where("repeats = 1").select(*vectors.columns).union(repeated.select("row.*"))


def merge_batches(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``current``: the latest embedding per id wins.

    Merging a batch that is already merged returns the same rows, because an
    equal row can only tie with itself.
    """
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_image(rows)


def current_valid_vectors(vectors: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """The current row per picture, kept only when it is usable for training."""
    return valid_rows(latest_per_image(vectors), width)


def as_vector(df: DataFrame, column: str = "features", out: str = "vec") -> DataFrame:
    """Add a dense double vector column built from a numeric array column."""
    return df.withColumn(out, array_to_vector(F.col(column)))


def column_stats(valid: DataFrame) -> DataFrame:
    """Per dimension: mean, sample stddev, min, max and share of exact zeros."""
    summary = Summarizer.metrics("mean", "variance", "min", "max", "numNonZeros", "count")
    agg = as_vector(valid).agg(summary.summary(F.col("vec")).alias("s"))
    n = F.col("s.count")
    arrays = agg.select(
        n.alias("n"),
        F.arrays_zip(vector_to_array(F.col("s.mean")).alias("mean"),
                     vector_to_array(F.col("s.variance")).alias("variance"),
                     vector_to_array(F.col("s.min")).alias("min"),
                     vector_to_array(F.col("s.max")).alias("max"),
                     vector_to_array(F.col("s.numNonZeros")).alias("nnz")).alias("z"))
    rows = arrays.select("n", F.posexplode("z").alias("dim", "v"))
    return rows.select(
        F.col("dim").cast("int").alias("dim"),
        F.col("v.mean").alias("mean"),
        F.when(F.col("n") >= 2, F.sqrt(F.col("v.variance"))).alias("stddev"),
        F.col("v.min").alias("min"),
        F.col("v.max").alias("max"),
        ((F.col("n") - F.col("v.nnz")) / F.col("n")).alias("zero_fraction"))


def class_mean_gap(valid: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` dimensions whose REAL and FAKE means differ most.

    Means per class come from one grouped vector aggregate (two rows), so
    the ranking works on 1,280 rows whatever the table size.
    """
    means = (as_vector(valid).groupBy("label")
             .agg(Summarizer.mean(F.col("vec")).alias("m"))
             .select("label", vector_to_array("m").alias("m")))
    pair = means.agg(
        F.max(F.when(F.col("label") == 1, F.col("m"))).alias("real"),
        F.max(F.when(F.col("label") == 0, F.col("m"))).alias("fake"))
    per_dim = pair.select(F.posexplode(F.arrays_zip(F.col("real").alias("r"), F.col("fake").alias("f")))
                          .alias("dim", "v"))
    diffs = per_dim.select(F.col("dim").cast("int").alias("dim"), F.col("v.r").alias("mean_real"),
                           F.col("v.f").alias("mean_fake"), (F.col("v.r") - F.col("v.f")).alias("diff"))
    ranked = diffs.orderBy(F.abs("diff").desc(), F.col("dim")).limit(top)
    order = F.row_number().over(Window.orderBy(F.abs("diff").desc(), F.col("dim")))
    return ranked.select(order.cast("int").alias("rank"), "dim", "mean_real", "mean_fake", "diff")


def approx_quartiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of every dimension.

    Each value becomes a ``(dim, value)`` row inside one code-generated stage
    and a Greenwald-Khanna sketch per dimension is merged map-side, so the
    shuffle carries one sketch per dimension and task. With the default
    accuracy the rank error is at most 1/10,000 of the rows, and every
    returned value is one of the dimension's values.
    """
    cells = valid.select(F.posexplode("features").alias("dim", "v"))
    q = F.percentile_approx(F.col("v").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (cells.groupBy(F.col("dim").cast("int").alias("dim")).agg(q.alias("q"))
            .select("dim", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def label_distribution(vectors: DataFrame) -> DataFrame:
    """Rows per label value, null included as its own group."""
    return vectors.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def pca_variance(valid: DataFrame, components: int = 10) -> DataFrame:
    """Eigenvalues of the sample covariance matrix, largest first, with their shares.

    The covariance is built on the executors: MLlib's correlation matrix comes
    from a tree-aggregated Gramian (one ``width x width`` matrix per task, never
    the rows), and is rescaled by the per-dimension standard deviations from
    ``Summarizer``. Only that ``width x width`` matrix reaches the driver, where
    LAPACK's symmetric eigensolver (``numpy.linalg.eigvalsh``) takes its
    eigenvalues, far faster than a JVM-side SVD of the same matrix. A dimension
    with zero variance has zero covariance with every other.
    """
    import numpy as np
    from pyspark.ml.stat import Correlation

    vecs = as_vector(valid).select("vec")
    corr = Correlation.corr(vecs, "vec").first()[0].toArray()
    variances = vecs.agg(Summarizer.variance(F.col("vec")).alias("v")).first()[0].toArray()
    sd = np.sqrt(np.maximum(variances, 0.0))
    scale = np.outer(sd, sd)
    cov = np.where(scale > 0, np.nan_to_num(corr) * scale, 0.0)
    eig = np.linalg.eigvalsh(cov)[::-1]
    trace = float(np.sum(variances))
    rows, total = [], 0.0
    for i, value in enumerate(eig[:min(components, len(eig))]):
        share = float(value) / trace
        total += share
        rows.append((i + 1, float(value), share, total))
    return valid.sparkSession.createDataFrame(
        rows, "component int, variance double, explained_ratio double, cumulative_ratio double")


def drift_by_day(valid: DataFrame) -> DataFrame:
    """Per backbone and embedding day (UTC): rows, mean vector norm and mean shift.

    ``mean_shift`` is the Euclidean distance between the day's mean vector and
    the backbone's mean over all days; a day far from the rest points at a
    change in the pictures arriving, before it shows in the classifier.
    The rows are read once: a per-day vector sum (combined on the map side,
    so a busy day costs one partial vector per task), and the all-days mean is
    a window sum over those daily rows, one row per backbone and day.
    """
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    daily = (as_vector(valid)
             .groupBy("backbone", F.to_date("embedded_at").alias("embedded_day"))
             .agg(F.count(F.lit(1)).alias("rows"), F.avg(norm).alias("mean_norm"),
                  Summarizer.sum(F.col("vec")).alias("day_sum")))
    per_backbone = Window.partitionBy("backbone")
    joined = daily.select("*", F.sum("rows").over(per_backbone).alias("all_rows"),
                          Summarizer.metrics("sum").summary(F.col("day_sum")).over(per_backbone)["sum"]
                          .alias("all_sum"))
    day_mean = F.transform(vector_to_array("day_sum"), lambda x: x / F.col("rows"))
    all_mean = F.transform(vector_to_array("all_sum"), lambda x: x / F.col("all_rows"))
    sq = F.zip_with(day_mean, all_mean, lambda a, b: (a - b) * (a - b))
    return joined.select("backbone", "embedded_day", "rows", "mean_norm",
                         F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x)).alias("mean_shift"))


def kmeans_clusters(valid: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """Fit k-means (k-means|| start) and report size and class mix per cluster."""
    from pyspark.ml.clustering import KMeans

    vecs = as_vector(valid).select("label", "vec")
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="vec", predictionCol="cluster").fit(vecs)
    assigned = model.transform(vecs)
    return (assigned.groupBy(F.col("cluster").cast("int").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("label") == 1).alias("real"),
                 F.count_if(F.col("label") == 0).alias("fake"))
            .withColumn("real_share", F.col("real") / F.col("rows")))
