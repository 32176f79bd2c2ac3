"""Point-in-time population and churn labels from product validity intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.config import FeatureSpec


def active_at(t: dt.date) -> Column:
    """A product row is live at ``t`` when it opened on or before ``t`` and is
    not closed by then; a NULL opening date is never live."""
    t = F.lit(t)
    return (F.col("opening_date").isNotNull() & (F.col("opening_date") <= t)
            & (F.col("closing_date").isNull() | (F.col("closing_date") > t)))


def _any(cond: Column) -> Column:
    """True when ``cond`` holds for some row; a NULL domain never matches."""
    return F.coalesce(F.bool_or(F.coalesce(cond, F.lit(False))), F.lit(False))


def product_status(products: DataFrame, spec: FeatureSpec) -> DataFrame:
    """One grouping of the typed products per client gives the population,
    the label and the product features together (one shuffle).

    Columns: client_id, churned, n_products, has_loan, has_deposit,
    avg_product_age_years; only at-risk clients are kept.
    """
    live = active_at(spec.ref)
    core = F.col("product_domain").isin(*spec.core_domains)
    live_end = active_at(spec.end)
    age_days = F.datediff(F.lit(spec.ref), F.col("opening_date"))
    g = (products.where(F.col("client_id").isNotNull())
         .groupBy("client_id")
         .agg(_any(live).alias("at_risk"),
              _any(live & core).alias("core_ref"),
              _any(live_end & core).alias("core_end"),
              F.count_if(live).alias("n_products"),
              _any(live & (F.col("product_domain") == "LOANS")).alias("has_loan"),
              _any(live & (F.col("product_domain") == "DEPOSITS")).alias("has_deposit"),
              F.avg(F.when(live, age_days)).alias("avg_age_days")))
    return g.where("at_risk").select(
        "client_id",
        (F.col("core_ref") & ~F.col("core_end")).cast("int").alias("churned"),
        F.col("n_products").cast("bigint").alias("n_products"),
        F.col("has_loan").cast("int").alias("has_loan"),
        F.col("has_deposit").cast("int").alias("has_deposit"),
        (F.col("avg_age_days") / 365.25).alias("avg_product_age_years"),
    )


def at_risk_population(products: DataFrame, ref: dt.date) -> DataFrame:
    """Distinct clients with a product of any domain live at ``ref``."""
    return (products.where(F.col("client_id").isNotNull() & active_at(ref))
            .select("client_id").distinct())


def churn_labels(products: DataFrame, spec: FeatureSpec) -> DataFrame:
    """At-risk clients with ``churned = 1`` when they held a core product at
    the reference date and none at the horizon. Only the two dates count."""
    return product_status(products, spec).select("client_id", "churned")


def labels_at(products: DataFrame, clients: DataFrame, ref_col: str, end_col: str,
              core_domains=("ACCOUNTS", "LOANS", "DEPOSITS")) -> DataFrame:
    """The churn rule evaluated at each row's own dates: ``clients`` holds
    (key..., client_id, ref_col, end_col); returns it with ``churned``.
    A client without a core product at its reference date gets 0."""
    p = products.where(F.col("client_id").isNotNull()).select(
        "client_id", "product_domain", "opening_date", "closing_date")
    j = clients.join(p, "client_id", "left")
    core = F.col("product_domain").isin(*core_domains)

    def live(t):
        return (F.col("opening_date").isNotNull() & (F.col("opening_date") <= F.col(t))
                & (F.col("closing_date").isNull() | (F.col("closing_date") > F.col(t))))

    keys = [c for c in clients.columns]
    g = j.groupBy(*keys).agg(
        F.coalesce(F.bool_or(live(ref_col) & core), F.lit(False)).alias("_core_ref"),
        F.coalesce(F.bool_or(live(end_col) & core), F.lit(False)).alias("_core_end"))
    return g.select(*keys, (F.col("_core_ref") & ~F.col("_core_end")).cast("int").alias("churned"))
