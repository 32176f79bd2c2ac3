"""Parameters of the feature job and the retention economics.

Every constant the jobs depend on lives here as a frozen dataclass so a caller
can override it per run instead of editing code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


def months_after(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + months, 12)
    return dt.date(y, m + 1, d.day)


@dataclass(frozen=True)
class FeatureSpec:
    """Point-in-time definition of the churn label and the feature window.

    The window is inclusive at both ends and ends at midnight *starting* its
    last day, so events later that day are outside it.
    """

    ref: dt.date = dt.date(2026, 1, 1)
    end: dt.date = dt.date(2026, 3, 31)
    window_start: dt.datetime = dt.datetime(2025, 4, 1)
    window_end: dt.datetime = dt.datetime(2025, 12, 31)
    # Product domains whose loss counts as churn.
    core_domains: tuple[str, ...] = ("ACCOUNTS", "LOANS", "DEPOSITS")
    # Channels counted as digital transactions.
    digital_channels: tuple[str, ...] = ("Retail internet banking", "SEPA Instant")
    # Contact case types counted as complaints (complaint, collection).
    complaint_types: tuple[str, ...] = ("Prigovor", "Naplata")

    @property
    def recency_fill(self) -> int:
        """Days from the window start to the reference date (275 by default)."""
        return (self.ref - self.window_start.date()).days

    @property
    def ref_ts(self) -> dt.datetime:
        return dt.datetime(self.ref.year, self.ref.month, self.ref.day)

    @classmethod
    def as_of(cls, ref: dt.date, months: int = 9, horizon_days: int = 89, **kw) -> "FeatureSpec":
        """The spec for another reference date: a `months` window ending the day
        before `ref`, and a horizon `horizon_days` after it."""
        start = months_after(ref, -months)
        last = ref - dt.timedelta(days=1)
        return cls(
            ref=ref,
            end=ref + dt.timedelta(days=horizon_days),
            window_start=dt.datetime(start.year, start.month, start.day),
            window_end=dt.datetime(last.year, last.month, last.day),
            **kw,
        )

    def with_(self, **kw) -> "FeatureSpec":
        return replace(self, **kw)


# The raw text that marks a product as still open (matched before parsing).
OPEN_PLACEHOLDER = "1/1/2023/"

# The twenty features in the order of the enhanced feature table; the first ten
# are the baseline set.
BASELINE_FEATURES = (
    "tenure_years", "n_products", "has_loan", "receives_salary", "avg_txn_per_month",
    "avg_txn_amount", "txn_trend", "avg_balance", "balance_trend", "n_contacts",
)
ADDED_FEATURES = (
    "age", "credit_rating", "has_deposit", "digital_txn_ratio", "debit_credit_ratio",
    "balance_volatility", "txn_amount_std", "recency_days", "n_complaint_contacts",
    "avg_product_age_years",
)
FEATURES = BASELINE_FEATURES + ADDED_FEATURES


@dataclass(frozen=True)
class PolicySpec:
    """Parameters of the monthly ridge-regression retention policy."""

    ridge_alpha: float = 1.0
    cost_reg_scale: float = 1.0
    cost_reg_decay: float = 0.85
    epsilon_start: float = 0.25
    epsilon_decay: float = 0.90
    epsilon_floor: float = 0.02
    call_ramp_months: int = 10
    ramp_action: str = "call"
    holdout_months: int = 6
    seed: int = 42


@dataclass(frozen=True)
class Portfolio:
    """Assumptions used to scale per-customer gains to a whole book."""

    accounts: int = 500_000
    revenue_per_year: float = 600.0
    churn_rate: float = 0.08


@dataclass(frozen=True)
class ModelSpec:
    """Settings of the churn-model training job."""

    seed: int = 42
    test_share: float = 0.2
    folds: int = 5
    minority_ratio: float = 0.3
    neighbours: int = 5
    trials: int = 2
    max_iter: int = 10
    # The final fit has up to so many trees: as many as suit rows kept aside for that best.
    most_trees: int = 40
    stopping_share: float = 0.15
    # Fold fits run side by side as concurrent Spark jobs.
    parallelism: int = 5
    search_grid: tuple[int, int, int] = (5, 93, 2)   # thresholds 0.05 .. 0.93 by 0.02
    final_grid: tuple[int, int, int] = (5, 94, 1)    # thresholds 0.05 .. 0.94 by 0.01
    params: dict = field(default_factory=lambda: {
        "stepSize": 0.1, "maxDepth": 4, "minInstancesPerNode": 5,
        "subsamplingRate": 1.0, "featureSubsetStrategy": "all",
    })
