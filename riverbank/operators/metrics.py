"""Classifier evaluation over any (label, score) frame.

Curves are built from per-score counts: one grouping by score, then exact
running sums over the distinct scores, so no row-level sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.operators.ranking import running_sums

def threshold_grid(first: int, last: int, step: int = 1, scale: int = 100) -> list[float]:
    """Thresholds ``k/scale`` for k = first..last, built exactly from integers."""
    return [k / scale for k in range(first, last + 1, step)]


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score, with counts at or above it."""
    g = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    return running_sums(g, [F.col("s").desc()], ["pos", "neg"])


def class_totals(scored: DataFrame, label: str = "label"):
    return scored.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) != 1).alias("N"))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, plus a start row at +infinity."""
    c = score_counts(scored, label, score).crossJoin(F.broadcast(class_totals(scored, label)))
    pts = c.select(F.col("s").alias("threshold"),
                   F.try_divide(F.col("cum_neg"), F.col("N")).alias("fpr"),
                   F.try_divide(F.col("cum_pos"), F.col("P")).alias("tpr"))
    start = class_totals(scored, label).select(
        F.lit(float("inf")).alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(pts)


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoid area under the ROC curve = P(random positive outscores a
    random negative), ties counting half. NULL if a class is absent."""
    g = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    # Negatives strictly below each score: its rank among negatives. Computed
    # with running sums over distinct scores in ascending order.
    r = running_sums(g, [F.col("s").asc()], ["neg"])
    t = r.agg(F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)).alias("num"),
              F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return t.select(F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("num") / (F.col("P") * F.col("N")))
                    .alias("roc_auc"))


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    c = score_counts(scored, label, score).crossJoin(F.broadcast(class_totals(scored, label)))
    return c.select(F.col("s").alias("threshold"),
                    (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                    F.try_divide(F.col("cum_pos"), F.col("P")).alias("recall"),
                    (F.col("P") / (F.col("P") + F.col("N"))).alias("prevalence"))


def average_precision(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Step sum of recall increments times precision, highest score first."""
    c = score_counts(scored, label, score)
    t = c.agg(F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("num"),
              F.sum("pos").alias("P"))
    return t.select(F.when(F.col("P") > 0, F.col("num") / F.col("P")).alias("average_precision"))


def _prf(tp, fp, fn):
    p = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0))
    f = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    return p, r, f


def threshold_sweep(scored: DataFrame, grid: list[float], label: str = "label", score: str = "score") -> DataFrame:
    """tp, fp, fn, precision, recall and F1 of ``score >= t`` for each grid
    point, from one pass: each row is counted in the bucket of the highest
    grid point it reaches, and buckets are summed upwards on the small grid."""
    spark = scored.sparkSession
    arr = F.array(*[F.lit(t) for t in grid])
    # As a value of its own, a score that comes from a model is predicted once per row, not once per grid point.
    bucket = F.transform(F.array(score), lambda x: F.size(F.filter(arr, lambda t: t <= x)))[0]
    b = scored.select(bucket.alias("b"), F.col(label).alias("y")).groupBy("b").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") != 1).alias("neg"))
    g = spark.createDataFrame([(i + 1, float(t)) for i, t in enumerate(grid)], "k int, threshold double")
    tot = b.agg(F.sum("pos").alias("P"))
    j = g.crossJoin(F.broadcast(b)).groupBy("k", "threshold").agg(
        F.sum(F.when(F.col("b") >= F.col("k"), F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("b") >= F.col("k"), F.col("neg")).otherwise(0)).alias("fp"))
    j = j.crossJoin(F.broadcast(tot)).withColumn("fn", F.coalesce(F.col("P"), F.lit(0)) - F.col("tp"))
    tp, fp, fn = F.col("tp").cast("bigint"), F.col("fp").cast("bigint"), F.col("fn").cast("bigint")
    p, r, f = _prf(tp, fp, fn)
    return j.select("threshold", tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
                    p.alias("precision"), r.alias("recall"), f.alias("f1"))


def best_threshold(sweep: DataFrame) -> DataFrame:
    """Lowest threshold with the highest F1; (0.5, 0) if every F1 is 0."""
    best = sweep.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)
    return best.select(F.when(F.col("f1") > 0, F.col("threshold")).otherwise(F.lit(0.5)).alias("threshold"),
                       F.when(F.col("f1") > 0, F.col("f1")).otherwise(F.lit(0.0)).alias("f1"))


def confusion(scored: DataFrame, t: float, label: str = "label", score: str = "score") -> DataFrame:
    flag = F.col(score) >= t
    y = F.col(label) == 1
    return scored.agg(F.count_if(~flag & ~y).alias("tn"), F.count_if(flag & ~y).alias("fp"),
                      F.count_if(~flag & y).alias("fn"), F.count_if(flag & y).alias("tp"))


def classification_report(scored: DataFrame, t: float, label: str = "label", score: str = "score") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    c = confusion(scored, t, label, score)
    tn, fp, fn, tp = (F.col(x).cast("bigint") for x in ("tn", "fp", "fn", "tp"))
    p1, r1, f1 = _prf(tp, fp, fn)
    p0, r0, f0 = _prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0
    acc = F.coalesce(F.try_divide((tp + tn).cast("double"), n.cast("double")), F.lit(0.0))

    def wavg(a, b):
        return F.coalesce(F.try_divide(a * s0 + b * s1, n.cast("double")), F.lit(0.0))

    rows = F.array(
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((f0 + f1) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), wavg(p0, p1).alias("precision"), wavg(r0, r1).alias("recall"),
                 wavg(f0, f1).alias("f1"), n.alias("support")),
    )
    return c.select(F.inline(rows))
