"""Quality reports over stored predictions of past model runs.

Input is a predictions table: ``image_id``, ``model_run``, ``label`` (true
class, 1 REAL / 0 FAKE, may be null), ``prediction`` (1.0 / 0.0),
``probability`` (``[p_fake, p_real]``, may be null) and ``scored_at``.
Retried writes leave exact repeats, so every report first drops rows equal in
every column. Metrics are derived from small grouped counts, so each report is
one or two aggregations regardless of how many rows a run scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.functions.labels import class_name

THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def p_real(col: str = "probability") -> Column:
    """Second probability element (REAL); null when absent."""
    return F.try_element_at(F.col(col), F.lit(2))


def distinct_labelled(scored: DataFrame, need_probability: bool = False) -> DataFrame:
    rows = scored.dropDuplicates().where(F.col("label").isNotNull())
    if need_probability:
        rows = rows.where(F.col("probability").isNotNull() & p_real().isNotNull())
    return rows


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts per run, true class and predicted class; empty cells are absent."""
    return (distinct_labelled(scored)
            .groupBy("model_run", "label", "prediction")
            .agg(F.count(F.lit(1)).alias("rows")))


def class_counts(confusion: DataFrame) -> DataFrame:
    """Per run and true class c: support n_c, predicted_c and true positives.

    Built from the confusion cells only (a handful of rows per run).
    """
    support = confusion.groupBy("model_run", "label").agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("prediction") == F.col("label"), F.col("rows")).otherwise(0)).alias("true_positives"))
    predicted = (confusion.groupBy("model_run", F.col("prediction").alias("pred_class"))
                 .agg(F.sum("rows").alias("predicted")))
    joined = support.join(
        predicted,
        (support["model_run"] == predicted["model_run"]) & (support["label"] == predicted["pred_class"]),
        "left")
    return joined.select(support["model_run"], "label", "support",
                         F.coalesce(F.col("predicted"), F.lit(0)).alias("predicted"), "true_positives")


def _with_rates(counts: DataFrame) -> DataFrame:
    precision = F.when(F.col("predicted") == 0, F.lit(0.0)).otherwise(F.col("true_positives") / F.col("predicted"))
    recall = F.col("true_positives") / F.col("support")
    rated = counts.withColumn("precision", precision).withColumn("recall", recall)
    f1 = (F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
          .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    return rated.withColumn("f1", f1)


def per_class_metrics(scored: DataFrame) -> DataFrame:
    rated = _with_rates(class_counts(confusion_matrix(scored)))
    return rated.select("model_run", "label", class_name("label").alias("class_name"), "support", "predicted",
                        "true_positives", "precision", "recall", "f1")


def weighted_metrics(confusion: DataFrame, by: list[str]) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 from confusion cells."""
    rated = _with_rates(class_counts(confusion))
    n = F.sum("support")
    return rated.groupBy(*by).agg(
        n.alias("rows"),
        (F.sum("true_positives") / n).alias("accuracy"),
        (F.sum(F.col("support") * F.col("precision")) / n).alias("weighted_precision"),
        (F.sum(F.col("support") * F.col("recall")) / n).alias("weighted_recall"),
        (F.sum(F.col("support") * F.col("f1")) / n).alias("weighted_f1"))


def classification_metrics(scored: DataFrame) -> DataFrame:
    return weighted_metrics(confusion_matrix(scored), ["model_run"])


def roc_auc(scored: DataFrame, slices: int = 64) -> DataFrame:
    """Exact area under the ROC curve of p_real per run, ties counted half."""
    rows = distinct_labelled(scored, need_probability=True).where(F.col("label").isin(0, 1))
    return auc_by_group(rows.withColumn("score", p_real()), ["model_run"], slices=slices)


def auc_by_group(rows: DataFrame, by: list[str], score: str = "score", label: str = "label",
                 slices: int = 64) -> DataFrame:
    """Exact ROC area per group of ``(score, label in {0, 1})`` rows, ties counted half.

    AUC = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (P * N). Rows are first reduced to one row per distinct
    score; the running count of negatives is then a distributed prefix sum:
    scores are cut into ordered slices at approximate quantiles, each slice
    sums its own prefix, and a small per-slice table supplies the offset of
    earlier slices. The slice is a pure function of the score, so both uses of
    it agree however often the rows are recomputed. No group is ever gathered
    into a single task.
    """
    per_score = rows.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    cuts = score_cuts(rows.select(F.col(score).alias("score")), slices)
    sliced = per_score.withColumn("slice", slice_of(F.col("score"), cuts))
    slice_neg = sliced.groupBy(*by, "slice").agg(F.sum("neg").alias("slice_neg"))
    before = Window.partitionBy(*by).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_neg.select(*by, "slice",
                               F.coalesce(F.sum("slice_neg").over(before), F.lit(0)).alias("neg_offset"))
    within = Window.partitionBy(*by, "slice").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    prefixed = sliced.withColumn("neg_below", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    joined = prefixed.join(offsets, [*by, "slice"])
    wins = F.col("pos") * (F.col("neg_below") + F.col("neg_offset") + F.col("neg") / 2.0)
    totals = joined.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(wins).alias("wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("wins") / (F.col("positives") * F.col("negatives")))
    return totals.select(*by, "positives", "negatives", auc.alias("auc"))


def score_cuts(scores: DataFrame, slices: int) -> list[float]:
    """Up to ``slices - 1`` increasing cut points at approximate score quantiles (one small job)."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    found = scores.where(F.col("score").isNotNull() & ~F.isnan("score")).approxQuantile(
        "score", probs, 1.0 / (4 * slices))
    return sorted(set(found))


def slice_of(score: Column, cuts: list[float]) -> Column:
    """Number of cut points below ``score``: 0 .. len(cuts), increasing with the score."""
    out = F.lit(0)
    for cut in cuts:
        out = out + (score > F.lit(cut)).cast("int")
    return out


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Reliability table: mean predicted REAL probability vs observed REAL share per bin."""
    rows = distinct_labelled(scored, need_probability=True).withColumn("p", p_real())
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    return (rows.groupBy("model_run", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_p"),
                 F.avg((F.col("label") == 1).cast("double")).alias("real_share"))
            .withColumn("gap", F.col("mean_p") - F.col("real_share")))


def threshold_sweep(scored: DataFrame, thresholds: list[float] = THRESHOLDS) -> DataFrame:
    """Confusion counts and REAL precision/recall at each threshold (REAL when p > t).

    Rows are reduced to (run, label, number of thresholds below p) first, so
    the sweep expands a few rows per run, not every scored row.
    """
    rows = distinct_labelled(scored, need_probability=True).withColumn("p", p_real())
    level = sum(((F.col("p") > t).cast("int") for t in thresholds[1:]), (F.col("p") > thresholds[0]).cast("int"))
    counts = rows.groupBy("model_run", "label", level.alias("level")).agg(F.count(F.lit(1)).alias("n"))
    grid = F.array(*[F.struct(F.lit(i + 1).alias("k"), F.lit(t).alias("t")) for i, t in enumerate(thresholds)])
    expanded = counts.select("model_run", "label", "level", "n", F.explode(grid).alias("g"))
    called = F.col("level") >= F.col("g.k")
    real = F.col("label") == 1
    fake = F.col("label") == 0
    out = expanded.groupBy("model_run", F.col("g.t").alias("threshold")).agg(
        F.sum(F.when(called & real, F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(called & fake, F.col("n")).otherwise(0)).alias("fp"),
        F.sum(F.when(~called & fake, F.col("n")).otherwise(0)).alias("tn"),
        F.sum(F.when(~called & real, F.col("n")).otherwise(0)).alias("fn"))
    return out.select(
        "model_run", "threshold", "tp", "fp", "tn", "fn",
        F.when((F.col("tp") + F.col("fp")) > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when((F.col("tp") + F.col("fn")) > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"))


def latest_per_run_and_image(scored: DataFrame) -> DataFrame:
    """One prediction per run and picture: the later ``scored_at`` wins."""
    best = F.max(F.struct("scored_at", "prediction"))
    return (scored.dropDuplicates()
            .groupBy("model_run", "image_id").agg(best.getField("prediction").alias("prediction")))


def run_agreement(scored: DataFrame) -> DataFrame:
    """For each pair of runs: pictures both scored and how many got the same prediction.

    Runs without a common picture are listed too, with a null share.

    Each picture's runs are summarised as one sorted signature (one entry per
    run, so bounded by the number of runs); pictures with equal signatures are
    counted together, and run pairs are expanded per distinct signature only.
    """
    latest = latest_per_run_and_image(scored)
    signatures = (latest.groupBy("image_id")
                  .agg(F.sort_array(F.collect_list(F.struct(F.col("model_run").alias("run"),
                                                            F.col("prediction").alias("pred")))).alias("sig")))
    combos = signatures.groupBy("sig").agg(F.count(F.lit(1)).alias("images"))
    pairs = F.flatten(F.transform(
        "sig",
        lambda x: F.transform(
            F.filter("sig", lambda y: y["run"] > x["run"]),
            lambda y: F.struct(x["run"].alias("run_a"), y["run"].alias("run_b"),
                               (x["pred"] == y["pred"]).alias("same")))))
    expanded = combos.select("images", F.explode(pairs).alias("p"))
    out = expanded.groupBy(F.col("p.run_a").alias("run_a"), F.col("p.run_b").alias("run_b")).agg(
        F.sum("images").alias("shared"),
        F.sum(F.when(F.col("p.same"), F.col("images")).otherwise(0)).alias("agree"))
    runs = scored.agg(F.sort_array(F.collect_set("model_run")).alias("runs"))  # one short name for each model
    every = F.flatten(F.transform("runs", lambda a: F.transform(
        F.filter("runs", lambda b: b > a), lambda b: F.struct(a.alias("run_a"), b.alias("run_b")))))
    out = runs.select(F.explode(every).alias("p")).select("p.*").join(out, ["run_a", "run_b"], "left").fillna(0, ["shared", "agree"])
    return out.withColumn("agree_share", F.when(F.col("shared") > 0, F.col("agree") / F.col("shared")))


def latest_source_paths(vectors: DataFrame) -> DataFrame:
    """Per picture id, the source path of its latest embedding."""
    return vectors.groupBy("image_id").agg(
        F.max(F.struct("embedded_at", "source_path")).getField("source_path").alias("source_path"))


def misclassified(scored: DataFrame, vectors: DataFrame, min_confidence: float = 90.0) -> DataFrame:
    """Confidently wrong predictions, with the picture's source path for review."""
    rows = distinct_labelled(scored, need_probability=True)
    confidence = F.array_max("probability") * 100
    wrong = rows.where((F.col("prediction") != F.col("label")) & (confidence >= min_confidence)).select(
        "model_run", "image_id", class_name("label").alias("actual"),
        class_name("prediction").alias("predicted"), confidence.alias("confidence"), "scored_at")
    joined = wrong.join(latest_source_paths(vectors), "image_id", "left")
    return joined.select("model_run", "image_id", "source_path", "actual", "predicted", "confidence", "scored_at")


def latest_prediction(scored: DataFrame) -> DataFrame:
    """Most recent prediction per picture; equal times go to the greatest run name."""
    best = F.max(F.struct("scored_at", "model_run", "label", "prediction", p_real().alias("p_real")))
    per = scored.groupBy("image_id").agg(best.alias("b"))
    return per.select("image_id", "b.model_run", "b.label", "b.prediction", "b.p_real", "b.scored_at")


def prediction_drift_by_day(scored: DataFrame) -> DataFrame:
    """Per run and scoring day (UTC): volume, REAL share, mean REAL probability, accuracy.

    A shift in the REAL share or mean probability from one day to the next,
    with the model fixed, points at a change in the incoming pictures. Accuracy
    covers only labelled rows and is null on a day with none.
    """
    labelled = F.col("label").isNotNull()
    return (scored.dropDuplicates()
            .groupBy("model_run", F.to_date("scored_at").alias("scored_day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg((F.col("prediction") == 1.0).cast("double")).alias("real_share"),
                 F.avg(p_real()).alias("mean_p_real"),
                 F.count_if(labelled).alias("labelled_rows"),
                 F.avg(F.when(labelled, (F.col("label") == F.col("prediction")).cast("double")))
                 .alias("accuracy")))
