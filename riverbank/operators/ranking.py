"""Exact ranks, running sums, quantiles and bins that stay distributed at any size.

A window without ``partitionBy``, or one with a huge group, runs in a single
task. Here rows are range-partitioned on the full sort key instead (tie-break included,
so even one repeated value spreads over many tasks), summed inside each range and
shifted by the totals of the ranges before it. Small and large inputs take the same path.
Rows whose group is null form a group of their own.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbank.session import checkpoint

ROWS_PER_RANGE = 1_000_000


def _same(cols: list[str]) -> Column:
    """Equal values in ``cols`` and in those of the other frame, which begin with an underscore; null equals null."""
    return reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols])


def running_sums(df: DataFrame, order: list, cols: list[str], group: list | tuple = ()) -> DataFrame:
    """Add ``cum_<col>``: the sum of ``col`` over the rows of the ``group`` up to and
    including this one in ``order``, which must be a total order."""
    return _stored_sums(checkpoint(df), order, cols, list(group))


def _stored_sums(df: DataFrame, order: list, cols: list[str], group: list) -> DataFrame:
    """``running_sums`` of a frame that is cheap to read more than once."""
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    parts = max(1, min(df.sparkSession.sparkContext.defaultParallelism, 64), math.ceil(df.count() / ROWS_PER_RANGE))
    ranged = checkpoint(df.repartitionByRange(parts, *[F.col(g) for g in group], *keys).withColumn("part", F.spark_partition_id()))
    within = Window.partitionBy("part", *group).orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*[f"_{g}" for g in group]).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(F.col("part").alias("_part"), *[F.col(g).alias(f"_{g}") for g in group]).agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    # Only groups that began in an earlier range need a shift: one per range at most, however many groups there are.
    offsets = totals.select("_part", *[f"_{g}" for g in group], F.count(F.lit(1)).over(before).alias("_before"),
                            *[F.sum(f"_t_{c}").over(before).alias(f"_o_{c}") for c in cols]).where("_before > 0")
    local = ranged.select("*", *[F.sum(c).over(within).alias(f"_l_{c}") for c in cols])
    joined = local.join(F.broadcast(offsets), _same(["part", *group]), "left")
    return joined.select(*df.columns, *[(F.col(f"_l_{c}") + F.coalesce(F.col(f"_o_{c}"), F.lit(0))).alias(f"cum_{c}") for c in cols])


def ordinal_rank(df: DataFrame, order: list, group: list | tuple = (), rank_col: str = "rank", size_col: str = "n") -> DataFrame:
    """Add the 1-based position of each row in ``order`` within its ``group`` (no shared
    ranks: ``order`` must end in a unique key), and the group size."""
    group = list(group)
    stored = checkpoint(df.withColumn("_one", F.lit(1).cast("long")))
    ranked = _stored_sums(stored, order, ["_one"], group).withColumnRenamed("cum__one", rank_col)
    sizes = stored.groupBy(*[F.col(g).alias(f"_{g}") for g in group]).agg(F.count(F.lit(1)).alias(size_col))
    joined = ranked.join(sizes, _same(group)) if group else ranked.crossJoin(F.broadcast(sizes))
    return joined.select(*df.columns, rank_col, size_col)


def rank_normalize(df: DataFrame, value: str, key: str, group=(), out: str = "rank_norm") -> DataFrame:
    """``(ordinal rank - 1) / (n - 1)`` by ``value`` then ``key``; 0 for a
    one-row group. Ties get different ranks."""
    r = ordinal_rank(df, [value, key], group, "_r", "_n")
    return (r.withColumn(out, F.when(F.col("_n") > 1, (F.col("_r") - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0)))
            .drop("_r", "_n"))


def with_normalized_ranks(df: DataFrame, ranks: dict[str, str], key: str, group=()) -> DataFrame:
    """Add each column ``ranks`` names: the ``rank_normalize`` of the column it maps to. Only that column,
    ``key`` (unique) and ``group`` are sorted; the rest of the row waits for the join."""
    for out, value in ranks.items():
        df = df.join(rank_normalize(df.select(key, *group, value), value, key, group, out).select(key, out), key)
    return df


def rank_bins(df: DataFrame, value: str, key: str, k: int, group=(), out: str = "bin") -> DataFrame:
    """Quantile bins of the ordinal rank, so ties split:
    ``max(1, ceil((r - 1) * k / (n - 1)))``, 1 for a one-row group."""
    r = ordinal_rank(df, [value, key], group, "_r", "_n")
    b = F.when(F.col("_n") > 1, F.greatest(F.lit(1), F.ceil((F.col("_r") - 1) * k / (F.col("_n") - 1)))).otherwise(1)
    return r.withColumn(out, b.cast("int")).drop("_r", "_n")


def grouped_quantiles(long: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of the non-null values of each group, as (group, p, q)."""
    x = F.col(value).cast("double")
    values = checkpoint(long.where(x.isNotNull() & ~F.isnan(x)).groupBy(F.col(group), x.alias("x")).agg(F.count(F.lit(1)).alias("c")))
    summed = _stored_sums(values, ["x"], ["c"], [group])
    sizes = values.groupBy(F.col(group).alias(f"_{group}")).agg(F.sum("c").alias("size"))
    place = (F.col("size") - 1) * F.col("p")
    at = summed.join(sizes, _same([group])).select(
        group, "x", "size", (F.col("cum_c") - F.col("c")).alias("lo"), F.col("cum_c").alias("hi"), F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    low, high = [(F.col("lo") <= r) & (F.col("hi") > r) for r in (F.floor(place), F.ceil(place))]
    ends = at.where(low | high).groupBy(group, "p", place.alias("h")).agg(F.max(F.when(low, F.col("x"))).alias("a"), F.max(F.when(high, F.col("x"))).alias("b"))
    return ends.select(group, "p", (F.col("a") + (F.col("h") - F.floor("h")) * (F.col("b") - F.col("a"))).alias("q"))


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """The quantiles of one whole column; only they reach the driver."""
    found = {r["p"]: r["q"] for r in grouped_quantiles(df.select(F.lit(0).alias("g"), F.col(col).alias("v")), "g", "v", sorted(set(probs))).collect()}
    return [found.get(float(p)) for p in probs]


def quantile_edges(df: DataFrame, col: str, k: int) -> list[float]:
    """The k+1 interpolated edges at 0, 1/k, ..., 1."""
    return exact_quantiles(df, col, [i / k for i in range(k + 1)])


def quantile_bins(df: DataFrame, col: str, k: int, out: str = "bin", edges: list[float] | None = None) -> DataFrame:
    """Right-closed bins at interpolated quantile edges, minimum included:
    bin 1 for ``x <= e1``, else the ``d`` with ``e(d-1) < x <= e(d)``.
    Colliding edges are an error."""
    edges = edges if edges is not None else quantile_edges(df, col, k)
    if any(e is None for e in edges):
        return df.withColumn(out, F.lit(None).cast("int"))
    if len(set(edges)) < len(edges):
        raise ValueError(f"quantile edges of {col} collide: {edges}")
    inner = F.array(*[F.lit(float(e)) for e in edges[1:-1]])
    x = F.col(col)
    b = F.lit(1) + F.size(F.filter(inner, lambda e: e < x))
    return df.withColumn(out, F.when(x.isNotNull(), b.cast("int")))


def fixed_bins(c, edges: list[float], labels: list[str] | None = None):
    """Right-closed bins (e0, e1], (e1, e2], ...; anything else is NULL.
    Returns (bin column, label column)."""
    x = F.col(c) if isinstance(c, str) else c
    b = None
    lab = None
    for i in range(len(edges) - 1):
        cond = (x > edges[i]) & (x <= edges[i + 1])
        b = F.when(cond, F.lit(i + 1)) if b is None else b.when(cond, F.lit(i + 1))
        if labels:
            lab = F.when(cond, F.lit(labels[i])) if lab is None else lab.when(cond, F.lit(labels[i]))
    return b, lab
