"""Learning a retention policy from the decision log.

One ridge-regression reward model per action, refitted after each month on
all training rows so far. Because logged actions never depend on the learned
policy and the sufficient statistics (counts, X'X, X'r) add up, the month
loop disappears: each task builds one partial Gram matrix per month and action,
Spark sums them with map-side combining, they are accumulated over months, and
only the small 28 x 28 systems are solved in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbank.config import FEATURES, PolicySpec
from riverbank.functions.columns import dot, keyed_uniform
from riverbank.operators.decisions import decision_months
from riverbank.operators.economics import relationship_depth
from riverbank.operators.ranking import ordinal_rank, running_sums, with_normalized_ranks
from riverbank.session import checkpoint
from riverbank.sources.sinks import stored

# Scaled inputs of the context, after the bias term, in order.
CONTEXT_INPUTS = (*FEATURES, "risk", "value", "risk_x_value", "r_digital", "r_depth",
                  "value_x_r_digital", "value_x_r_depth")
DIM = 1 + len(CONTEXT_INPUTS)


def context_inputs(dec: DataFrame) -> DataFrame:
    """The 27 unscaled inputs; ranks span the whole frame."""
    d = with_normalized_ranks(dec.withColumn("depth", relationship_depth()), {"r_digital": "digital_txn_ratio", "r_depth": "depth"}, "decision_id")
    return (d.withColumn("risk", F.col("churn_risk_score")).withColumn("value", F.col("customer_value_score"))
            .withColumn("risk_x_value", F.col("risk") * F.col("value"))
            .withColumn("value_x_r_digital", F.col("value") * F.col("r_digital"))
            .withColumn("value_x_r_depth", F.col("value") * F.col("r_depth")))


@dataclass
class ContextScaler:
    """Means and population deviations of the 27 inputs, fixed at fit time,
    and the fitted population's values of the two ranked inputs."""

    means: dict
    stds: dict
    digital_values: DataFrame
    depth_values: DataFrame

    def transform(self, inputs: DataFrame) -> DataFrame:
        zs = [F.lit(1.0)]
        for c in CONTEXT_INPUTS:
            sd = self.stds[c]
            zs.append(F.lit(0.0) if not sd else (F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(sd))
        return inputs.withColumn("context", F.array(*zs))

    def save(self, out_dir: str | None = None) -> None:
        """Write the means and deviations, and the values that new rows are ranked against."""
        spark = self.depth_values.sparkSession
        rows = [(c, float(self.means[c]) if self.means[c] is not None else None,
                 float(self.stds[c]) if self.stds[c] is not None else None) for c in CONTEXT_INPUTS]
        stored(spark.createDataFrame(rows, "input string, mean double, std double"), "context_scaler", out_dir=out_dir)
        stored(self.digital_values, "context_digital_ranks", out_dir=out_dir)
        stored(self.depth_values, "context_depth_ranks", out_dir=out_dir)

    def rank_new(self, df: DataFrame, col: str, fitted: DataFrame, out: str) -> DataFrame:
        """Rank new rows against the fitted values: the share of fitted values
        strictly below ``x``, scaled as ``(count below) / (n - 1)`` and clipped."""
        n = fitted.count()
        both = (fitted.select(F.col("x"), F.lit(1).cast("long").alias("fitted"))
                .unionByName(df.select(F.col(col).cast("double").alias("x"), F.lit(0).cast("long").alias("fitted"))))
        values = running_sums(both.groupBy("x").agg(F.sum("fitted").alias("fitted")), ["x"], ["fitted"])
        ranks = values.select(F.col("x").alias("_x"), F.least(F.lit(1.0), (F.col("cum_fitted") - F.col("fitted")) / F.lit(max(n - 1, 1))).alias(out))
        return df.join(ranks, F.col(col).cast("double").eqNullSafe(F.col("_x"))).drop("_x")


def fit_context(dec: DataFrame) -> tuple[ContextScaler, DataFrame]:
    """Fit the scaler on ``dec`` and return it with ``dec`` plus ``context``. The
    ranked inputs are stored, so the log is ranked once for both."""
    inp = checkpoint(context_inputs(dec))
    aggs = []
    for c in CONTEXT_INPUTS:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = inp.agg(*aggs).first()
    scaler = ContextScaler({c: row[f"m_{c}"] for c in CONTEXT_INPUTS}, {c: row[f"s_{c}"] for c in CONTEXT_INPUTS},
                           inp.select(F.col("digital_txn_ratio").cast("double").alias("x")),
                           inp.select(F.col("depth").cast("double").alias("x")))
    return scaler, scaler.transform(inp)


def ramp_selection(dec: DataFrame, spec: PolicySpec = PolicySpec(), months: DataFrame | None = None) -> DataFrame:
    """``train`` per decision: in the first ``call_ramp_months`` months only
    ``floor(c*m/months)`` of a month's ``c`` ramped-action decisions train,
    chosen by a keyed uniform; every other decision trains.

    ``months`` (month, m) gives each month's position in the whole log; it is
    derived from ``dec`` when ``dec`` holds every month."""
    months = F.broadcast(months if months is not None else decision_months(dec))
    d = dec.join(months, "month")
    ramp = d.where((F.col("action") == spec.ramp_action) & (F.col("m") < spec.call_ramp_months))
    ranked = ordinal_rank(ramp.select("decision_id", "month", "m",
                                      keyed_uniform(spec.seed, "ramp", "decision_id").alias("u")),
                          ["u", "decision_id"], ["month"], "_r", "_c")
    keep = ranked.select("decision_id", (F.col("_r") <= F.floor(F.col("_c") * F.col("m") / spec.call_ramp_months)).alias("_keep"))
    out = d.join(keep, "decision_id", "left")
    return out.withColumn("train", F.coalesce("_keep", F.lit(True))).drop("_keep")


_SUMS_SCHEMA = "month date, action string, sums array<double>"
_GRAM_SCHEMA = "month date, action string, n bigint, xtx array<double>, xtr array<double>"


def _partial_grams(batches):
    """One row per month and action of the task: n, X'X and X'r in one flat array."""
    sums = {}
    for pdf in batches:
        for key, g in pdf.groupby(["month", "action"], sort=False):
            x = np.vstack(g["context"].to_numpy()).astype(float)
            part = np.concatenate([[len(g)], (x.T @ x).ravel(), x.T @ g["reward"].to_numpy(dtype=float)])
            sums[key] = sums[key] + part if key in sums else part
    if sums:
        yield pd.DataFrame([(*key, part) for key, part in sums.items()], columns=["month", "action", "sums"])


def _accumulate(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("month")
    zero_xtx, zero_xtr = np.zeros(DIM * DIM), np.zeros(DIM)
    xtx = np.cumsum(np.vstack([np.asarray(v) if v is not None else zero_xtx for v in pdf["xtx"]]), axis=0)
    xtr = np.cumsum(np.vstack([np.asarray(v) if v is not None else zero_xtr for v in pdf["xtr"]]), axis=0)
    n = np.cumsum(pdf["n"].fillna(0).astype("int64").to_numpy())
    return pd.DataFrame({"month": pdf["month"].to_numpy(), "action": pdf["action"].to_numpy(), "n": n,
                         "xtx": [row.tolist() for row in xtx], "xtr": [row.tolist() for row in xtr]})


def month_partials(train: DataFrame) -> DataFrame:
    """Per (month, action) sums n, X'X and X'r of training rows
    (month, action, context, reward)."""
    partial = train.select("month", "action", "context", "reward").mapInPandas(_partial_grams, _SUMS_SCHEMA)
    total = partial.groupBy("month", "action").agg(Summarizer.sum(array_to_vector("sums")).alias("v"))
    s = F.col("s")
    return total.select("month", "action", vector_to_array("v").alias("s")).select(
        "month", "action", s[0].cast("bigint").alias("n"), F.slice(s, 2, DIM * DIM).alias("xtx"),
        F.slice(s, 2 + DIM * DIM, DIM).alias("xtr"))


def accumulate(partials: DataFrame, months: DataFrame, actions: DataFrame) -> DataFrame:
    """Cumulative sums over months for every month and action, even those
    without rows (the grid is months x actions, small at any data size)."""
    grid = F.broadcast(months.select("month")).crossJoin(F.broadcast(actions.select("action")))
    full = grid.join(partials, ["month", "action"], "left")
    return full.groupBy("action").applyInPandas(_accumulate, _GRAM_SCHEMA)


def gram_statistics(train: DataFrame, months: DataFrame, actions: DataFrame) -> DataFrame:
    """Cumulative n, X'X (row-major, DIM*DIM) and X'r per action and month,
    for every month and action, even those without rows.

    ``train``: (month, action, context, reward) training rows.
    """
    return accumulate(month_partials(train), months, actions)


_POLICY_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("m", T.IntegerType()),
    T.StructField("action", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("fitted", T.BooleanType()), T.StructField("theta", T.ArrayType(T.DoubleType())),
])


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for row in pdf.itertuples(index=False):
        n = int(row.n)
        if n >= DIM:
            a = np.asarray(row.xtx, dtype=float).reshape(DIM, DIM) + float(row.alpha) * np.eye(DIM)
            theta = np.linalg.solve(a, np.asarray(row.xtr, dtype=float)).tolist()
            fitted = True
        else:
            theta, fitted = [0.0] * DIM, False
        out.append((row.month, int(row.m), row.action, n, fitted, theta))
    return pd.DataFrame(out, columns=["month", "m", "action", "n", "fitted", "theta"])


def fit_policy(stats: DataFrame, schedule: DataFrame) -> DataFrame:
    """``theta = (X'X + alpha I)^-1 X'r`` per month and action (bias penalised
    too); 28 zeros and ``fitted = false`` until ``n >= 28``. Every month's
    snapshot is kept."""
    j = stats.join(schedule.select("month", "m", "action", "alpha"), ["month", "action"])
    return j.groupBy("month", "action").applyInPandas(_solve, _POLICY_SCHEMA)


def predict(contexts: DataFrame, policy: DataFrame, on=("month",)) -> DataFrame:
    """``theta . context`` for every action, using the snapshot matched on ``on``.
    The policy table has one row per month and action, so it is small."""
    pol = F.broadcast(policy.select(*on, "action", "theta"))
    j = contexts.select("decision_id", *on, "context").join(pol, list(on))
    return j.select("decision_id", "action", dot("theta", "context").alias("predicted"))


def action_options(policy: DataFrame, catalog: DataFrame, *keys: str) -> DataFrame:
    """The actions to choose from, as one array ``options`` per value of ``keys`` (months or
    snapshots: few rows at any data size)."""
    named = policy.join(F.broadcast(catalog.select("action", "action_idx")), "action")
    return named.groupBy(*keys).agg(F.collect_list(F.struct("theta", "action_idx", "action")).alias("options"))


def best_option() -> Column:
    """The row's best of its ``options`` for its ``context``, as (predicted, order, action):
    the highest prediction, and the lower action_idx on a tie."""
    return F.array_max(F.transform("options", lambda o: F.struct(
        dot(o["theta"], F.col("context")).alias("predicted"), (-o["action_idx"]).alias("order"), o["action"].alias("action"))))


def with_greedy_action(contexts: DataFrame, policy: DataFrame, catalog: DataFrame) -> DataFrame:
    """``contexts`` with ``policy_action`` and its ``predicted`` reward under the
    snapshot of the row's month. Chosen inside each row, without a shuffle."""
    j = contexts.join(F.broadcast(action_options(policy, catalog, "month")), "month").withColumn("_best", best_option())
    return j.select(*contexts.columns, F.col("_best.action").alias("policy_action"), F.col("_best.predicted").alias("predicted"))


def epsilon_greedy(greedy_actions: DataFrame, eps: DataFrame, actions: list[str], seed: int = 42) -> DataFrame:
    """With probability epsilon (per month) a uniform action, else the greedy one.
    ``greedy_actions``: (decision_id, month, policy_action); ``eps``: (month, epsilon)."""
    j = greedy_actions.join(F.broadcast(eps), "month")
    u1 = keyed_uniform(seed, "explore", "decision_id")
    u2 = keyed_uniform(seed, "explore_action", "decision_id")
    pick = F.element_at(F.array(*[F.lit(a) for a in actions]), (F.floor(u2 * len(actions)) + 1).cast("int"))
    explored = u1 < F.col("epsilon")
    return j.select("decision_id", explored.alias("explored"),
                    F.when(explored, pick).otherwise(F.col("policy_action")).alias("chosen_action"))
