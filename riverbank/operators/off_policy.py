"""What policies would have earned, judged by logged actions and rewards alone, and a plan
that keeps to opt-outs and contact limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.functions.columns import dot
from riverbank.operators.economics import treatment_probability


def policy_estimates(dec: DataFrame, actions: list[str], thetas: dict[str, list[float]]) -> DataFrame:
    """One row per policy: each action always, ``random``, and ``learned`` (the best prediction).

    ``dec``: logged action, reward, risk and context. ``thetas``: each action's reward model, in
    tie-break order; an action without one predicts 0. ``matched`` counts decisions whose logged action the policy
    might take. ``ips`` weighs rewards by how much likelier the policy takes the logged
    action than the log did, ``snips`` divides by the sum of weights instead, and ``dr`` corrects the
    models' prediction by the weighted error on logged rewards. All policies are summed in one pass."""
    zero = F.lit(0.0)
    models = [dot(F.array(*map(F.lit, map(float, thetas[a]))), "context") if a in thetas else zero for a in actions]
    rows = dec.where(F.col("reward").isNotNull()).select(
        "action", "reward", treatment_probability("action", actions).alias("logged"), F.array(*models).alias("predicted"))
    own = F.coalesce(*[F.when(F.col("action") == a, F.lit(i)) for i, a in enumerate(actions)])
    best = F.array_position("predicted", F.array_max("predicted")) - 1  # the first of equal ones
    rows = rows.select("*", own.alias("own"), best.alias("best")).withColumn("g", F.coalesce(F.get("predicted", F.col("own")), zero))
    total = F.aggregate("predicted", zero, lambda a, v: a + v)
    policies: dict[str, tuple[Column, Column]] = {a: ((F.col("own") == i).cast("double"), F.get("predicted", F.lit(i))) for i, a in enumerate(actions)}
    policies["random"] = F.when(F.col("own").isNotNull(), 1.0 / len(actions)), total / len(actions)
    policies["learned"] = (F.col("own") == F.col("best")).cast("double"), F.array_max("predicted")
    sums = []
    for name, (chance, value) in policies.items():
        weight = F.coalesce(F.try_divide(chance, F.col("logged")), zero)
        sums.append(F.struct(F.lit(name).alias("policy"), F.count_if(weight > 0).alias("matched"), F.sum(weight * F.col("reward")).alias("earned"),
                             F.sum(weight).alias("weight"), F.avg(value + weight * (F.col("reward") - F.col("g"))).alias("dr"), F.count(F.lit(1)).alias("n")))
    return rows.agg(F.array(*sums).alias("policies")).select(F.inline("policies")).select(
        "policy", "matched", F.try_divide("earned", F.col("n").cast("double")).alias("ips"), F.try_divide("earned", "weight").alias("snips"), "dr")


def allowed_since(eligibility: DataFrame, actions: list[str]) -> DataFrame:
    """One row per client: since when each action is allowed, null for those it never is."""
    return eligibility.groupBy("client_id").agg(*[F.min(F.when(F.col("action") == a, F.col("allowed_since"))).alias(f"since_{a}") for a in actions])


def contact_plan(options: DataFrame, eligibility: DataFrame, actions: list[str], limited: str = "call", days: int = 30, free: str = "no_action") -> DataFrame:
    """The best allowed action per decision, with at most one ``limited`` action per client in ``days`` days.

    ``options``: (decision_id, client_id, reference_date, predicted: an array in the order of ``actions``).
    ``blocked`` says why the best prediction isn't taken: ``opt_out`` or ``cooldown``.

    A client's days are taken in order, since each call depends on the plan's own earlier ones. Only
    days on which a call would be best matter, and only the first decision of a day can get it, so
    a client brings at most one date per day to the fold, however many decisions there are."""
    j = options.join(allowed_since(eligibility, actions), "client_id", "left")
    # best first: highest prediction, then catalog order
    ranked = F.reverse(F.array_sort(F.array(*[F.struct(
        F.get("predicted", F.lit(i)).alias("predicted"), F.lit(-i).alias("order"), F.lit(a).alias("action"),
        F.coalesce(F.lit(a == free) | (F.col(f"since_{a}") <= F.col("reference_date")), F.lit(False)).alias("allowed")) for i, a in enumerate(actions)])))
    j = j.select("decision_id", "client_id", "reference_date", ranked.alias("ranked"))
    allowed = F.filter("ranked", lambda o: o["allowed"])
    j = j.select("*", F.get("ranked", F.lit(0))["action"].alias("greedy"), F.get(allowed, F.lit(0))["action"].alias("best"),
                 F.get(F.filter(allowed, lambda o: o["action"] != limited), F.lit(0))["action"].alias("other"))

    wanted = j.where(F.col("best") == limited).groupBy("client_id", "reference_date").agg(F.min("decision_id").alias("decision_id"))
    day = F.struct(F.col("reference_date").alias("day"), "decision_id")
    granted = F.aggregate(F.array_sort(F.collect_list(day)), F.array().cast("array<struct<day: date, decision_id: bigint>>"),
                          lambda given, d: F.when((F.size(given) == 0) | (F.date_diff(d["day"], F.element_at(given, -1)["day"]) >= days),
                                                  F.concat(given, F.array(d))).otherwise(given))
    calls = wanted.groupBy("client_id").agg(granted.alias("given")).select(F.explode("given.decision_id").alias("decision_id"), F.lit(True).alias("granted"))
    j = j.join(calls, "decision_id", "left")
    cooling = (F.col("best") == limited) & F.col("granted").isNull()
    return j.select("decision_id", "client_id", "reference_date", F.when(cooling, F.col("other")).otherwise(F.col("best")).alias("action"),
                    F.when(F.col("greedy") != F.col("best"), "opt_out").when(cooling, "cooldown").alias("blocked"))
