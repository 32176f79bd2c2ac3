"""Profiling of the raw tables and the feature table.

Where an analyst would draw a chart, these return the table behind it.
Wide per-feature statistics are computed in one aggregate pass and then
unpivoted, so the number of scans does not grow with the number of features.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbank.operators.ranking import exact_quantiles, grouped_quantiles
from riverbank.session import checkpoint


def month_range(spark, start: dt.date, end: dt.date) -> DataFrame:
    """Month starts from ``start`` to ``end`` inclusive (a calendar-sized table)."""
    return spark.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{end}', INTERVAL 1 MONTH)) AS month")


def closures_by_month(products: DataFrame, start: dt.date, end: dt.date, core=("ACCOUNTS", "LOANS", "DEPOSITS"),
                      core_label: str = "CORE") -> DataFrame:
    """Closures per month and domain (every domain text present), zero-filled,
    plus a series summing the core domains."""
    spark = products.sparkSession
    months = month_range(spark, start, end)
    p = products.where(F.col("closing_date").isNotNull()).withColumn("month", F.trunc("closing_date", "month"))
    counts = p.where(F.col("product_domain").isNotNull()).groupBy("month", "product_domain").agg(
        F.count(F.lit(1)).alias("closures"))
    core_counts = p.where(F.col("product_domain").isin(*core)).groupBy("month").agg(
        F.count(F.lit(1)).alias("closures")).withColumn("product_domain", F.lit(core_label))
    domains = products.where(F.col("product_domain").isNotNull()).select("product_domain").distinct()
    domains = domains.unionByName(spark.createDataFrame([(core_label,)], "product_domain string")).distinct()
    grid = F.broadcast(months).crossJoin(domains)
    allc = counts.unionByName(core_counts.select("month", "product_domain", "closures"))
    return grid.join(allc, ["month", "product_domain"], "left").select(
        "month", "product_domain", F.coalesce("closures", F.lit(0)).cast("bigint").alias("closures"))


def regime_comparison(products: DataFrame, periods: list[tuple[str, dt.date, dt.date]],
                      core=("ACCOUNTS", "LOANS", "DEPOSITS")) -> DataFrame:
    """Closures per period, per month, and the interpolated median of monthly
    core closures (zero months included). Periods are (name, first month, last month)."""
    spark = products.sparkSession
    p = products.where(F.col("closing_date").isNotNull()).withColumn("month", F.trunc("closing_date", "month"))
    monthly = p.groupBy("month").agg(F.count(F.lit(1)).alias("all_n"),
                                     F.count_if(F.col("product_domain").isin(*core)).alias("core_n"))
    parts = []
    for name, start, end in periods:
        months = month_range(spark, start, end)
        m = months.join(monthly, "month", "left").select(
            "month", F.coalesce("all_n", F.lit(0)).alias("all_n"), F.coalesce("core_n", F.lit(0)).alias("core_n"))
        parts.append(m.agg(F.count(F.lit(1)).cast("int").alias("months"), F.sum("all_n").cast("bigint").alias("closures"),
                           F.median("core_n").alias("core_monthly_median"))
                     .select(F.lit(name).alias("period"), "months", "closures",
                             (F.col("closures") / F.col("months")).alias("closures_per_month"), "core_monthly_median"))
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out


def to_long(df: DataFrame, cols, keys=(), name: str = "feature", value: str = "x") -> DataFrame:
    """Unpivot ``cols`` (as doubles) into (keys..., feature, x)."""
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(keys), list(cols), name, value)


def histograms(df: DataFrame, cols, by: str, k: int = 20) -> DataFrame:
    """Equal-width histograms per column and group over the group's own range.
    Bins are left-closed, the last also right-closed; a constant group puts
    everything in bin 1 and has NULL densities."""
    spark = df.sparkSession
    long = to_long(df, cols, [by]).where(F.col("x").isNotNull())
    bounds = long.groupBy("feature", by).agg(F.min("x").alias("mn"), F.max("x").alias("mx"),
                                             F.count(F.lit(1)).alias("rows"))
    bounds = bounds.withColumn("w", (F.col("mx") - F.col("mn")) / k)
    j = long.join(F.broadcast(bounds), ["feature", by])
    binned = j.withColumn("bin", F.when(F.col("mx") == F.col("mn"), F.lit(1)).otherwise(
        F.least(F.lit(k), (F.floor((F.col("x") - F.col("mn")) / F.col("w")) + 1).cast("int"))))
    counts = binned.groupBy("feature", by, "bin").agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    grid = bounds.crossJoin(F.broadcast(bins))
    g = grid.join(counts, ["feature", by, "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    const = F.col("mx") == F.col("mn")
    return g.select(
        "feature", by, "bin",
        F.when(const, F.col("mn")).otherwise(F.col("mn") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        F.when(const, F.col("mx")).otherwise(F.col("mn") + F.col("bin") * F.col("w")).alias("upper"),
        "n", F.when(~const, F.col("n") / (F.col("rows") * F.col("w"))).alias("density"))


@dataclass(frozen=True)
class Scale:
    """How one measure is drawn: in ``bins`` equal bins, or between fixed ``edges``, outside which values are
    left out. Values above ``cap``, or above the ``quantile`` of their own group, count as that."""

    bins: int = 30
    cap: float | None = None
    quantile: float | None = None
    edges: tuple[float, ...] = ()


def capped_histograms(values: DataFrame, by: str, scales: dict[str, Scale]) -> DataFrame:
    """One histogram per measure and group of ``by``, from rows of (measure, ``by``, x).

    Bins are left-closed, the last also right-closed. Empty bins are listed; groups without values are not. If all
    values of a group are equal and no edges are given, bin 1 holds them and densities are null. Null and NaN values are left out."""
    spark = values.sparkSession
    rules = F.broadcast(spark.createDataFrame(  # one row per measure
        [(m, len(s.edges) - 1 if s.edges else s.bins, None if s.cap is None else float(s.cap), s.quantile, [float(e) for e in s.edges] or None) for m, s in scales.items()],
        "measure string, bins int, cap double, quantile double, edges array<double>"))
    held = checkpoint(values.where(F.col("x").isNotNull() & ~F.isnan("x")).join(rules, "measure"))
    group = ["measure", by]
    asked = sorted({s.quantile for s in scales.values() if s.quantile is not None})
    if asked:
        tops = grouped_quantiles(held.where("quantile is not null").select(F.struct(*group, "quantile").alias("g"), "x"), "g", "x", asked)
        tops = tops.where(F.col("g.quantile") == F.col("p")).select("g.measure", f"g.{by}", F.col("q").alias("top"))
        held = held.join(F.broadcast(tops), group, "left")  # one row per measure and group
        held = held.withColumn("x", F.least("x", "cap", "top"))
    else:
        held = held.withColumn("x", F.least("x", "cap"))
    fixed = F.col("edges").isNotNull()
    held = held.where(~fixed | F.col("x").between(F.get("edges", F.lit(0)), F.get("edges", F.col("bins"))))
    bounds = held.groupBy(*group, "bins", "edges").agg(F.min("x").alias("mn"), F.max("x").alias("mx"), F.count(F.lit(1)).alias("rows"))
    bounds = F.broadcast(checkpoint(bounds.withColumn("w", (F.col("mx") - F.col("mn")) / F.col("bins"))))
    constant = ~fixed & (F.col("mn") == F.col("mx"))
    place = F.when(fixed, F.size(F.filter("edges", lambda e: e <= F.col("x")))).when(constant, 1).otherwise(F.floor((F.col("x") - F.col("mn")) / F.col("w")) + 1)
    counts = held.select(*group, "x").join(bounds, group).groupBy(*group, F.least("bins", place.cast("int")).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("bins")))).join(counts, [*group, "bin"], "left")
    lower, upper = [F.when(fixed, F.get("edges", F.col("bin") - 1 + k)).when(constant, F.col("mn")).otherwise(F.col("mn") + (F.col("bin") - 1 + k) * F.col("w")) for k in (0, 1)]
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    width = F.when(fixed, upper - lower).otherwise(F.col("w"))
    return grid.select(*group, "bin", lower.alias("lower"), upper.alias("upper"), n.alias("n"), F.when(~constant, n / (F.col("rows") * width)).alias("density"))


def describe(df: DataFrame, cols) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum per column."""
    spark = df.sparkSession
    long = to_long(df, cols)
    stats = long.groupBy("feature").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    q = grouped_quantiles(long, "feature", "x", [0.25, 0.5, 0.75])
    qw = q.groupBy("feature").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
    qw = qw.toDF("feature", "p25", "p50", "p75")
    names = spark.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(stats, "feature", "left").join(qw, "feature", "left").select(
        "feature", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
        "p25", "p50", "p75", "max")


def missing_report(df: DataFrame, cols) -> DataFrame:
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot(["_rows"], list(cols), "feature", "n_null")
    return long.select("feature", F.col("n_null").cast("bigint").alias("n_null"),
                       F.coalesce(F.try_divide(100.0 * F.col("n_null"), F.col("_rows")), F.lit(0.0)).alias("pct_null"))


def _moment_partials(cols, shift):
    """Per Arrow batch, the pairwise-complete moments of every column pair:
    counts, sums, sums of squares and cross sums, as one flat array
    (four P x P blocks). Values are shifted by the column means first, so
    the final differences do not cancel."""
    shift = np.asarray(shift, dtype=float)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=float)
            present = ~np.isnan(x)
            x0 = np.where(present, x - shift, 0.0)
            m = present.astype(float)
            blocks = (m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0)
            yield pd.DataFrame({"m": [np.concatenate([b.ravel() for b in blocks]).tolist()]})
    return run


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson r for every ordered pair on pairwise-complete rows, long form.
    NULL (never an error) for a constant column or fewer than two rows.

    One scan builds the moments per Arrow batch; MLlib's vector summariser
    adds them up with map-side partial sums, so only P x P numbers per task
    are shuffled and the driver receives one P x P summary. The P input
    columns are written once under the checkpoint folder, so the means pass
    and the moments pass do not compute the input plan twice."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    cols = list(cols)
    k = len(cols)
    x = checkpoint(df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    means = x.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shift = [float(means[c]) if means[c] is not None else 0.0 for c in cols]
    parts = x.mapInPandas(_moment_partials(cols, shift), "m array<double>")
    total = parts.select(Summarizer.sum(array_to_vector("m")).alias("s")).first().s
    size = k * k
    if total is None:
        total = np.zeros(4 * size)
    blocks = [np.asarray(total.toArray() if hasattr(total, "toArray") else total)[i * size:(i + 1) * size].reshape(k, k)
              for i in range(4)]
    n, sa, saa, sab = blocks
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            cnt = n[i, j]
            r = None
            if cnt > 0:
                sxx = saa[i, j] - sa[i, j] ** 2 / cnt
                syy = saa[j, i] - sa[j, i] ** 2 / cnt
                sxy = sab[i, j] - sa[i, j] * sa[j, i] / cnt
                if sxx * syy > 0:
                    r = 1.0 if i == j else float(max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy))))
            rows.append((a, b, r))
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, r double")


def collinear_pairs(matrix: DataFrame, cols, cut: float = 0.8) -> DataFrame:
    order = {c: i for i, c in enumerate(cols)}
    spark = matrix.sparkSession
    pos = spark.createDataFrame(list(order.items()), "f string, i int")
    m = (matrix.join(F.broadcast(pos.withColumnRenamed("f", "feature_a").withColumnRenamed("i", "ia")), "feature_a")
         .join(F.broadcast(pos.withColumnRenamed("f", "feature_b").withColumnRenamed("i", "ib")), "feature_b"))
    m = m.where((F.col("ia") < F.col("ib")) & (F.abs("r") > cut))
    w = Window.orderBy(F.abs("r").desc(), "feature_a", "feature_b")    # at most (20 choose 2) rows
    return m.select(F.row_number().over(w).cast("int").alias("rank"), "feature_a", "feature_b", "r")


def target_correlation(matrix: DataFrame, label: str) -> DataFrame:
    m = matrix.where((F.col("feature_b") == label) & (F.col("feature_a") != label))
    w = Window.orderBy(F.abs("r").desc_nulls_last(), "feature_a")       # one row per feature
    return m.select(F.col("feature_a").alias("feature"), "r", F.abs("r").alias("abs_r"),
                    F.row_number().over(w).cast("int").alias("rank"))


def share_crosstab(df: DataFrame, dimension: str, level: str, by: str) -> DataFrame:
    """Counts and shares of ``level`` within each ``by`` value (NULL levels dropped)."""
    g = df.where(F.col(level).isNotNull()).groupBy(by, F.col(level).alias("level")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(by)          # the cross table is small: levels x classes
    return g.select(F.lit(dimension).alias("dimension"), "level", F.col(by).cast("int").alias(by),
                    F.col("n").cast("bigint").alias("n"), (F.col("n") / F.sum("n").over(w)).alias("share"))
