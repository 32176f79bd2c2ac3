"""Customer value, risk scorecard, action effects, assignment and rewards.

The coefficients are defaults to override, not findings: they describe how a
retention team values customers and how much each action is assumed to cut
churn.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.functions.columns import clip, keyed_uniform
from riverbank.operators.ranking import with_normalized_ranks


@dataclass(frozen=True)
class ValueWeights:
    balance: float = 0.35
    balance_scale: float = 10000.0
    amount: float = 0.30
    amount_scale: float = 500.0
    products: float = 0.15
    products_scale: float = 8.0
    deposit: float = 0.10
    loan: float = 0.10
    mix_features: float = 0.55
    mix_noise: float = 0.45
    floor: float = 100.0
    span: float = 19900.0
    power: float = 2.5


def value_score(w: ValueWeights = ValueWeights(), u=0.5):
    """``floor + span * (mix_f*f + mix_u*u)^power``; ``u`` is a column or constant."""
    f = (w.balance * clip(F.col("avg_balance") / w.balance_scale)
         + w.amount * clip(F.col("avg_txn_amount") / w.amount_scale)
         + w.products * clip(F.col("n_products") / w.products_scale)
         + w.deposit * F.col("has_deposit") + w.loan * F.col("has_loan"))
    uu = u if not isinstance(u, (int, float)) else F.lit(float(u))
    return F.lit(w.floor) + F.lit(w.span) * F.pow(w.mix_features * f + w.mix_noise * uu, F.lit(w.power))


# Scorecard terms: (feature, weight, clip low, clip high). The last term is the
# age curvature, handled separately.
SCORECARD_INTERCEPT = -2.10
SCORECARD_TERMS = (
    ("n_complaint_contacts", 0.80, 0, 5),
    ("n_contacts", 0.35, 0, 10),
    ("recency_days", 0.007, 0, 275),
    ("txn_trend", -0.50, -5, 5),
    ("balance_trend", -0.0002, -5000, 5000),
    ("avg_txn_per_month", -0.03, 0, 50),
    ("digital_txn_ratio", -1.0, 0, 1),
    ("tenure_years", -0.02, 0, 50),
    ("credit_rating", 0.06, 1, 20),
)
SCORECARD_AGE = (0.08, 50.0, 20.0)


def scorecard_z():
    z = F.lit(SCORECARD_INTERCEPT)
    for col, w, lo, hi in SCORECARD_TERMS:
        z = z + F.lit(w) * clip(F.col(col), lo, hi)
    a, centre, scale = SCORECARD_AGE
    return z + F.lit(a) * F.pow((F.col("age") - centre) / scale, F.lit(2.0))


def risk_scorecard(df: DataFrame) -> DataFrame:
    z = scorecard_z()
    return df.select("decision_id", z.alias("z"), (1 / (1 + F.exp(-z))).alias("risk"))


def relationship_depth():
    """``0.40*clip(tenure/30) + 0.35*clip(n_products/8) + 0.25*receives_salary``."""
    return (0.40 * clip(F.col("tenure_years") / 30.0) + 0.35 * clip(F.col("n_products") / 8.0)
            + 0.25 * F.col("receives_salary"))


# Churn multipliers: fixed for no action and push; email and call depend on
# within-month ranks of digital use and relationship depth.
PUSH_MULTIPLIER = 0.95
EMAIL_BASE, EMAIL_SLOPE = 1.10, 0.75
CALL_BASE, CALL_SLOPE = 0.75, 0.45


def _with_multipliers(dec: DataFrame, by, *keep: str) -> DataFrame:
    """Per decision, the ``keep`` columns and ``multipliers``: what each action does to its churn risk."""
    d = dec.select("decision_id", *by, *keep, "digital_txn_ratio", relationship_depth().alias("depth"))
    d = with_normalized_ranks(d, {"r_digital": "digital_txn_ratio", "r_depth": "depth"}, "decision_id", list(by))
    return d.select("decision_id", *keep, F.array(
        F.struct(F.lit("no_action").alias("action"), F.lit(1.0).alias("multiplier")),
        F.struct(F.lit("push_notification").alias("action"), F.lit(PUSH_MULTIPLIER).alias("multiplier")),
        F.struct(F.lit("email").alias("action"), (EMAIL_BASE - EMAIL_SLOPE * F.col("r_digital")).alias("multiplier")),
        F.struct(F.lit("call").alias("action"), (CALL_BASE - CALL_SLOPE * F.col("r_depth")).alias("multiplier")),
    ).alias("multipliers"))


def action_effects(dec: DataFrame, by=("month",)) -> DataFrame:
    """Per decision and action, the churn multiplier (long form)."""
    return _with_multipliers(dec, by).select("decision_id", F.inline("multipliers"))


# Treatment probabilities per risk band, in catalog order
# (no_action, push_notification, email, call), with the band's upper risk bound.
TREATMENT_BANDS = (
    (0.10, (0.45, 0.25, 0.18, 0.12)),
    (0.25, (0.20, 0.25, 0.30, 0.25)),
    (None, (0.10, 0.15, 0.40, 0.35)),
)


def assign_treatments(dec: DataFrame, actions: list[str], seed: int = 42, risk: str = "churn_risk_score") -> DataFrame:
    """Random action per decision, drawn with its risk band's probabilities
    from a keyed uniform, with the exact propensity of the drawn action."""
    r = F.col(risk)
    band = F.when(r < TREATMENT_BANDS[0][0], 1).when(r < TREATMENT_BANDS[1][0], 2).otherwise(3)
    u = keyed_uniform(seed, "treatment", "decision_id")
    d = dec.select("decision_id", band.alias("band"), u.alias("u"))
    action = None
    prop = None
    for b, (_, probs) in enumerate(TREATMENT_BANDS, start=1):
        cum = 0.0
        for a, p in zip(actions, probs):
            cum = round(cum + p, 10)
            cond = (F.col("band") == b) & (F.col("u") < cum)
            action = F.when(cond, F.lit(a)) if action is None else action.when(cond, F.lit(a))
            prop = F.when(cond, F.lit(p)) if prop is None else prop.when(cond, F.lit(p))
        last = F.col("band") == b
        action = action.when(last, F.lit(actions[-1]))
        prop = prop.when(last, F.lit(probs[-1]))
    return d.select("decision_id", F.col("band").cast("int"), action.alias("assigned_action"),
                    prop.alias("propensity"))


def treatment_probability(action: str, actions: list[str], risk: str = "churn_risk_score"):
    """The probability that ``assign_treatments`` draws the action in column ``action``; null outside ``actions``."""
    r, out = F.col(risk), F.lit(None).cast("double")
    for bound, probs in reversed(TREATMENT_BANDS):
        band = F.coalesce(*[F.when(F.col(action) == a, F.lit(p)) for a, p in zip(actions, probs)])
        out = band if bound is None else F.when(r < bound, band).otherwise(out)
    return out


def realized_reward(dec: DataFrame, catalog: DataFrame, lam: float = 1.0) -> DataFrame:
    """``(1 - churned)*value - lam*cost`` of the logged action; NULL for an
    action missing from the catalog."""
    j = dec.join(F.broadcast(catalog.select("action", "cost")), "action", "left")
    return j.select("decision_id",
                    ((1 - F.col("churned_90d")) * F.col("customer_value_score") - lam * F.col("cost")).alias("reward"))


RISK_FLOOR, RISK_CAP = 0.001, 0.95


def rewards_per_decision(dec: DataFrame, catalog: DataFrame, by=("month",)) -> DataFrame:
    """Per decision, ``rewards``: each catalog action's expected reward
    ``(1 - clip(risk*multiplier, 0.001, 0.95))*value - cost``, computed inside the row."""
    actions = catalog.agg(F.collect_list(F.struct("action", "action_idx", "cost")).alias("actions"))  # a handful
    d = _with_multipliers(dec, by, "churn_risk_score", "customer_value_score").crossJoin(F.broadcast(actions))
    known = F.filter("actions", lambda a: F.exists("multipliers", lambda m: m["action"] == a["action"]))

    def reward(a):
        multiplier = F.filter("multipliers", lambda m: m["action"] == a["action"])[0]["multiplier"]
        risk = clip(F.col("churn_risk_score") * multiplier, RISK_FLOOR, RISK_CAP)
        return F.struct(((1 - risk) * F.col("customer_value_score") - a["cost"]).alias("expected_reward"), (-a["action_idx"]).alias("order"), a["action"].alias("action"))

    return d.select("decision_id", F.transform(known, reward).alias("rewards"))


def expected_rewards(rewards: DataFrame) -> DataFrame:
    """One row per decision and action of ``rewards_per_decision``."""
    return rewards.select("decision_id", F.inline("rewards")).select("decision_id", "action", "expected_reward")


def best_expected(rewards: DataFrame) -> DataFrame:
    """Highest expected reward per decision; the lower action_idx wins a tie."""
    best = rewards.select("decision_id", F.array_max("rewards").alias("b"))
    return best.select("decision_id", F.col("b.action").alias("best_action"), F.col("b.expected_reward").alias("best_reward"))
