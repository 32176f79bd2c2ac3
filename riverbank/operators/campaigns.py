"""Planning a retention campaign within a budget, and reading what its actions changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.operators.off_policy import allowed_since
from riverbank.operators.ranking import running_sums
from riverbank.session import checkpoint

RISK_BANDS = (0.10, 0.25)


def upgrade_paths(dec: DataFrame, eligibility: DataFrame, catalog: list, free: str = "no_action") -> DataFrame:
    """(decision_id, client_id, month, path): the allowed actions of each decision that are worth
    their cost, from the cheapest to the most valuable.

    ``path`` starts at the best of the cheapest actions. Each next entry is the one that gains most per EUR
    over the entry before, which is its ``rate``, so rates fall along a path. Actions that cost more and gain less than a mix
    of others are left out. ``catalog``: rows of action, action_idx and cost."""
    actions = [c.action for c in catalog]
    rows = dec.join(allowed_since(eligibility, actions), "client_id", "left")

    def option(c) -> Column:
        gain = F.lit(0.0) if c.action == free else F.col(f"er_{c.action}") - F.col(f"er_{free}")
        open_to = F.lit(True) if c.action == free else F.col(f"since_{c.action}") <= F.col("reference_date")
        return F.when(open_to & (gain >= 0) & ~F.isnan(gain), F.struct(
            F.lit(float(c.cost)).alias("cost"), gain.alias("gain"), F.lit(-c.action_idx).alias("order"), F.lit(c.action).alias("action")))

    rows = rows.select("decision_id", "client_id", "month", F.filter(F.array(*map(option, catalog)), lambda o: o.isNotNull()).alias("options"))

    def entry(rate: Column, o: Column) -> Column:
        return F.struct(rate.alias("rate"), o["gain"].alias("gain"), o["order"].alias("order"), o["action"].alias("action"), o["cost"].alias("cost"))

    least = F.array_min(F.transform("options", lambda o: o["cost"]))
    first = F.array_max(F.transform(F.filter("options", lambda o: o["cost"] == F.col("least")), lambda o: entry(F.lit(float("inf")), o)))
    rows = rows.withColumn("least", least).withColumn("s0", first)
    for k in range(1, len(catalog)):
        last = F.col(f"s{k - 1}")
        better = F.filter("options", lambda o: (o["gain"] > last["gain"]) & (o["cost"] > last["cost"]))
        # A rate never exceeds the one before, not even by rounding, so steps are taken in order.
        rate = lambda o: F.least(last["rate"], (o["gain"] - last["gain"]) / (o["cost"] - last["cost"]))
        rows = rows.withColumn(f"s{k}", F.array_max(F.transform(better, lambda o: entry(rate(o), o))))
    steps = F.array(*[F.col(f"s{k}") for k in range(len(catalog))])
    return rows.select("decision_id", "client_id", "month", F.filter(steps, lambda s: s.isNotNull()).alias("path"))


def budget_plan(dec: DataFrame, eligibility: DataFrame, catalog: DataFrame, per_decision: float) -> DataFrame:
    """One allowed action per decision, (decision_id, client_id, month, action, cost, gain), so that no month
    costs more than ``per_decision`` times its number of decisions.

    Every decision starts with its cheapest action. A month's budget then buys the upgrades of all its decisions in the order
    of what they gain per EUR, until one doesn't fit. The total gain misses the best possible one by less than
    that upgrade's gain. Running costs are summed over sorted ranges, so a month is not bound to one task."""
    paths = checkpoint(upgrade_paths(dec, eligibility, catalog.orderBy("action_idx").collect()))  # a handful of actions
    budgets = paths.groupBy(F.col("month").alias("_month")).agg(
        (F.count(F.lit(1)) * per_decision - F.sum(F.col("path")[0]["cost"])).alias("budget"))  # one row per calendar month
    steps = paths.select("decision_id", "month", "path", F.posexplode("path").alias("step", "s")).where("step > 0")
    steps = steps.select("decision_id", "month", "step", (-F.col("s.rate")).alias("rank"),
                         (F.col("s.cost") - F.get("path", F.col("step") - 1)["cost"]).alias("extra"))
    bought = running_sums(steps, ["rank", "decision_id", "step"], ["extra"], ["month"]).join(
        F.broadcast(budgets), F.col("month").eqNullSafe(F.col("_month"))).where("cum_extra <= budget")
    taken = bought.groupBy("decision_id").agg(F.max("step").alias("step"))
    chosen = F.get("path", F.coalesce("step", F.lit(0)))
    return paths.join(taken, "decision_id", "left").withColumn("s", chosen).select(
        "decision_id", "client_id", "month", "s.action", "s.cost", "s.gain")


def action_effects_by_band(dec: DataFrame, catalog: DataFrame, control: str = "no_action") -> DataFrame:
    """What each action changed in churn and reward against ``control``, per risk band and over all bands (band null).

    Riskier clients were contacted more often, so plain means would blame the actions for the clients' risk.
    Within a band actions were drawn at random, and there means can be compared. The bands are then weighted by their share of
    all decisions. The decisions are read once, into a few sums per band and action."""
    risk = F.col("churn_risk_score")
    band = F.when(risk < RISK_BANDS[0], 0).when(risk < RISK_BANDS[1], 1).otherwise(2)
    outcomes = {"churn": "churned_90d", "reward": "reward"}
    sums = checkpoint(dec.groupBy(band.alias("band"), "action").agg(F.count(F.lit(1)).alias("n"), *[
        f(c).alias(f"{out}_{name}") for out, c in outcomes.items() for name, f in (("known", F.count), ("mean", F.avg), ("var", F.var_samp))]))
    base = sums.where(F.col("action") == control).drop("action")
    base = base.toDF("band", *[f"c_{c}" for c in base.columns[1:]])
    sizes = sums.groupBy("band").agg(F.sum("n").alias("size"))
    bands = dec.sparkSession.range(len(RISK_BANDS) + 1).select(F.col("id").cast("int").alias("band"))
    grid = catalog.where(F.col("action") != control).select("action").distinct().crossJoin(bands)  # a few rows
    rows = grid.join(sums, ["action", "band"], "left").join(base, "band", "left").join(sizes, "band", "left")
    rows = rows.withColumns({"n_action": F.coalesce("n", F.lit(0)), "n_control": F.coalesce("c_n", F.lit(0))})
    for out in outcomes:
        enough = (F.col(f"{out}_known") > 1) & (F.col(f"c_{out}_known") > 1)
        rows = rows.withColumns({
            f"{out}_effect": F.when(enough, F.col(f"{out}_mean") - F.col(f"c_{out}_mean")),
            f"{out}_error": F.when(enough, F.sqrt(F.col(f"{out}_var") / F.col(f"{out}_known") + F.col(f"c_{out}_var") / F.col(f"c_{out}_known")))})
    found = ["action", "band", "n_action", "n_control", *[f"{out}_{x}" for out in outcomes for x in ("effect", "error")]]

    def pooled(out: str) -> list[Column]:
        effect, error, size = F.col(f"{out}_effect"), F.col(f"{out}_error"), F.col("size")
        weight = F.sum(F.when(effect.isNotNull(), size))
        return [(F.sum(size * effect) / weight).alias(f"{out}_effect"), (F.sqrt(F.sum(F.pow(size * error, F.lit(2)))) / weight).alias(f"{out}_error")]

    total = rows.groupBy("action").agg(F.lit(None).cast("int").alias("band"), F.sum("n_action").alias("n_action"),
                                       F.sum("n_control").alias("n_control"), *pooled("churn"), *pooled("reward"))
    return rows.select(found).unionByName(total)
