"""Population, label and feature queries over the raw bank exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.config import BASELINE_FEATURES, FEATURES, FeatureSpec
from riverbank.operators import features as FT
from riverbank.operators.labels import at_risk_population as _at_risk, churn_labels as _labels
from riverbank.plans.ingest import load_typed
from riverbank.session import checkpoint, in_parallel
from riverbank.sources.sinks import stored
from riverbank.plans.sqlparts import (
    TYPED_BALANCES_SELECT, TYPED_CONTACTS_SELECT, TYPED_HOLDERS_SELECT, TYPED_PRODUCTS_SELECT,
    TYPED_TRANSACTIONS_SELECT,
)

DEFAULT_SPEC = FeatureSpec()
# Month starts at which point-in-time snapshots are built by default.
SNAPSHOT_REFS = (dt.date(2025, 10, 1), dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1))


def at_risk_population(spark: SparkSession, base_dir: str, ref: dt.date = DEFAULT_SPEC.ref) -> DataFrame:
    return _at_risk(load_typed(spark, base_dir)["bank_products"], ref)


def churn_labels(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    return _labels(load_typed(spark, base_dir)["bank_products"], spec)


def class_balance(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Population, churned and active counts and rates."""
    lab = churn_labels(spark, base_dir, spec)
    g = lab.agg(F.count(F.lit(1)).alias("population"),
                F.coalesce(F.sum("churned"), F.lit(0)).cast("bigint").alias("churned"))
    return g.select("population", "churned", (F.col("population") - F.col("churned")).alias("active"),
                    F.try_divide(F.col("churned"), F.col("population")).alias("churn_rate"),
                    F.try_divide(F.col("population") - F.col("churned"), F.col("population")).alias("active_rate"))


def windowed_owner_transactions(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    t = load_typed(spark, base_dir)
    return FT.windowed_owner_transactions(t["bank_products"], t["bank_transactions"], spec)


def feature_tables(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> dict:
    return FT.feature_tables(load_typed(spark, base_dir), spec)


def churn_features_raw(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the baseline features, unfilled, and return them."""
    raw = FT.raw_features(load_typed(spark, base_dir), spec)
    return stored(raw.select("client_id", *BASELINE_FEATURES, "churned"), "features_raw")


def churn_features_clean(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the filled baseline features, and beside them how many values each rule filled."""
    tables = feature_tables(spark, base_dir, spec)
    report = FT.imputation_report(tables["raw20"], tables["imputation"])
    stored(report.where(F.col("feature").isin(*BASELINE_FEATURES)), "features_clean_fills")
    return stored(tables["clean"], "features_clean")


def churn_features_enhanced(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the raw, the clean and the enhanced feature table, all from one run, and return the last. Clients
    listed with conflicting attributes are written beside them; their attributes count as unknown."""
    typed = load_typed(spark, base_dir)
    stored(FT.holder_conflicts(typed["account_holders"]), "conflicting_holders")
    tables = FT.feature_tables(typed, spec)
    stored(tables["raw"], "features_raw")
    stored(tables["clean"], "features_clean")
    return stored(tables["enhanced"], "features_enhanced")


def raw_twenty(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """All twenty features before any fill."""
    return FT.raw_features(load_typed(spark, base_dir), spec)


def imputation_report(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    ft = feature_tables(spark, base_dir, spec)
    return FT.imputation_report(ft["raw20"], ft["imputation"])


def shared_tables(typed: dict[str, DataFrame], specs: list[FeatureSpec]) -> dict[str, DataFrame]:
    """What the feature jobs of all ``specs`` read, stored once for them to share. The ledger is read once, as
    sums per product and month; of the other tables, the parsed rows of all windows together are kept."""
    every = specs[0].with_(window_start=min(s.window_start for s in specs), window_end=max(s.window_end for s in specs))
    tables = {name: df for name, df in typed.items() if name != "bank_transactions"}
    tables["ledger_sums"] = FT.ledger_sums(typed["bank_transactions"].where(FT.in_window("txn_time", every)), every)
    tables["bank_balances"] = tables["bank_balances"].where((F.col("balance_type") == "ACCOUNT_BALANCE") & FT.in_window("valid_from", every))
    tables["bank_contacts"] = tables["bank_contacts"].where(FT.in_window("created_at", every))
    return dict(zip(tables, in_parallel(checkpoint, tables.values(), len(tables))))


def monthly_feature_snapshots(spark: SparkSession, base_dir: str, refs=SNAPSHOT_REFS) -> DataFrame:
    """The enhanced feature table as of each reference date, with that date's
    own window, horizon, recency fill and medians; written with one partition per date."""
    typed = shared_tables(load_typed(spark, base_dir), [FeatureSpec.as_of(ref) for ref in refs])

    def one(ref):
        return FT.feature_tables(typed, FeatureSpec.as_of(ref))["enhanced"].select(F.lit(ref).alias("ref_date"), "*")

    snaps = in_parallel(one, refs, len(refs))
    out = snaps[0]
    for snap in snaps[1:]:
        out = out.unionByName(snap)
    return stored(out, "monthly_feature_snapshots", ["ref_date"]).select(out.columns)


# ---------------------------------------------------------------------------
# The same queries stated in SQL (DuckDB) over the raw tables.


def feature_sql(spec: FeatureSpec = DEFAULT_SPEC, variant: str = "enhanced") -> str:
    """SQL for the raw, clean or enhanced feature table (or ``raw20``)."""
    ref, end = f"DATE '{spec.ref}'", f"DATE '{spec.end}'"
    ws, we = f"TIMESTAMP '{spec.window_start}'", f"TIMESTAMP '{spec.window_end}'"
    core = ", ".join(f"'{d}'" for d in spec.core_domains)
    dig = ", ".join(f"'{d}'" for d in spec.digital_channels)
    comp = ", ".join(f"'{d}'" for d in spec.complaint_types)

    def live(t):
        return f"(opening_date IS NOT NULL AND opening_date <= {t} AND (closing_date IS NULL OR closing_date > {t}))"

    def anyof(cond):
        return f"coalesce(bool_or(coalesce({cond}, false)), false)"

    ctes = f"""
p AS ({TYPED_PRODUCTS_SELECT}),
st AS (SELECT client_id, {anyof(live(ref))} AS at_risk,
         {anyof(live(ref) + f" AND product_domain IN ({core})")} AS core_ref,
         {anyof(live(end) + f" AND product_domain IN ({core})")} AS core_end,
         count(*) FILTER (WHERE {live(ref)}) AS n_products,
         {anyof(live(ref) + " AND product_domain = 'LOANS'")} AS has_loan,
         {anyof(live(ref) + " AND product_domain = 'DEPOSITS'")} AS has_deposit,
         avg(CASE WHEN {live(ref)} THEN date_diff('day', opening_date, {ref}) END) / 365.25 AS avg_product_age_years
       FROM p WHERE client_id IS NOT NULL GROUP BY client_id),
pop AS (SELECT * FROM st WHERE at_risk),
own AS (SELECT DISTINCT product_id, client_id FROM p
        WHERE product_id IS NOT NULL AND client_id IN (SELECT client_id FROM pop)),
t AS ({TYPED_TRANSACTIONS_SELECT}),
tw AS (SELECT o.client_id, t.* FROM t JOIN own o USING (product_id) WHERE t.txn_time BETWEEN {ws} AND {we}),
tm AS (SELECT client_id, date_trunc('month', txn_time) AS m, count(*) AS n FROM tw GROUP BY 1, 2),
tmx AS (SELECT client_id, count(*) AS months, regr_slope(n, year(m) * 12 + month(m)) AS slope FROM tm GROUP BY 1),
tx AS (SELECT client_id, count(*) AS n_rows, avg(amount) AS avg_amt, stddev_samp(amount) AS std_amt,
         count(*) FILTER (WHERE channel IN ({dig})) AS n_dig, count(*) FILTER (WHERE direction = 'D') AS n_d,
         count(*) FILTER (WHERE direction = 'C') AS n_c, max(txn_time) AS last_ts FROM tw GROUP BY 1),
b AS ({TYPED_BALANCES_SELECT}),
bw AS (SELECT o.client_id, b.* FROM b JOIN own o USING (product_id)
       WHERE balance_type = 'ACCOUNT_BALANCE' AND CAST(valid_from AS TIMESTAMP) BETWEEN {ws} AND {we}),
bm AS (SELECT client_id, date_trunc('month', valid_from) AS m, median(balance) AS med, sum(balance) AS s,
         count(balance) AS n FROM bw GROUP BY 1, 2),
bx AS (SELECT client_id, sum(s) / nullif(sum(n), 0) AS avg_balance, count(*) AS months,
         count(*) FILTER (WHERE med IS NULL) AS null_months, regr_slope(med, year(m) * 12 + month(m)) AS slope,
         stddev_samp(med) AS vol FROM bm GROUP BY 1),
c AS ({TYPED_CONTACTS_SELECT}),
cx AS (SELECT client_id, count(*) AS n_contacts,
         nullif(count(*) FILTER (WHERE case_type IN ({comp})), 0) AS n_compl
       FROM c WHERE client_id IS NOT NULL AND created_at BETWEEN {ws} AND {we} GROUP BY 1),
h AS (SELECT DISTINCT * FROM ({TYPED_HOLDERS_SELECT}) WHERE client_id IS NOT NULL),
hx AS (SELECT client_id, CASE WHEN count(*) = 1 THEN min(first_relationship_date) END AS frd,
         CASE WHEN count(*) = 1 THEN min(receives_salary_at_bank) END AS sal,
         CASE WHEN count(*) = 1 THEN min(age) END AS age,
         CASE WHEN count(*) = 1 THEN min(credit_rating) END AS credit_rating FROM h GROUP BY 1),
raw AS (
  SELECT pop.client_id,
    date_diff('day', hx.frd, {ref}) / 365.25 AS tenure_years,
    pop.n_products::BIGINT AS n_products, pop.has_loan::INT AS has_loan,
    coalesce((hx.sal = 'YES')::INT, 0) AS receives_salary,
    tx.n_rows / tmx.months AS avg_txn_per_month,
    tx.avg_amt AS avg_txn_amount,
    CASE WHEN tmx.months = 1 THEN 0.0 ELSE tmx.slope END AS txn_trend,
    bx.avg_balance,
    CASE WHEN bx.null_months > 0 THEN NULL WHEN bx.months = 1 THEN 0.0 ELSE bx.slope END AS balance_trend,
    cx.n_contacts::BIGINT AS n_contacts,
    hx.age, hx.credit_rating, pop.has_deposit::INT AS has_deposit,
    tx.n_dig / tx.n_rows AS digital_txn_ratio,
    tx.n_d / (tx.n_c + 1) AS debit_credit_ratio,
    bx.vol AS balance_volatility,
    tx.std_amt AS txn_amount_std,
    floor((epoch(CAST({ref} AS TIMESTAMP)) - epoch(tx.last_ts)) / 86400)::BIGINT AS recency_days,
    cx.n_compl::BIGINT AS n_complaint_contacts,
    pop.avg_product_age_years,
    (pop.core_ref AND NOT pop.core_end)::INT AS churned
  FROM pop LEFT JOIN tx USING (client_id) LEFT JOIN tmx USING (client_id) LEFT JOIN bx USING (client_id)
    LEFT JOIN cx USING (client_id) LEFT JOIN hx USING (client_id))"""
    zero = set(FT.ZERO_FILL)
    med = set(FT.MEDIAN_FILL)

    def filled(f):
        t = FT.feature_type(f).upper()
        if f in zero:
            return f"coalesce({f}, 0)::{t} AS {f}"
        if f in med:
            return f"coalesce({f}, (SELECT median({f}) FROM raw))::{t} AS {f}"
        if f == "recency_days":
            return f"coalesce({f}, {spec.recency_fill})::BIGINT AS {f}"
        return f

    if variant == "raw":
        sel = ", ".join(["client_id", *BASELINE_FEATURES, "churned"])
    elif variant == "raw20":
        sel = ", ".join(["client_id", *FEATURES, "churned"])
    elif variant == "clean":
        sel = ", ".join(["client_id", *[filled(f) for f in BASELINE_FEATURES], "churned"])
    else:
        sel = ", ".join(["client_id", *[filled(f) for f in FEATURES], "churned"])
    return f"WITH {ctes}\nSELECT {sel} FROM raw"


CHURN_FEATURES_RAW_SQL = feature_sql(DEFAULT_SPEC, "raw")
CHURN_FEATURES_CLEAN_SQL = feature_sql(DEFAULT_SPEC, "clean")
CHURN_FEATURES_ENHANCED_SQL = feature_sql(DEFAULT_SPEC, "enhanced")


def _labels_sql(spec: FeatureSpec = DEFAULT_SPEC) -> str:
    return feature_sql(spec, "raw").rsplit("SELECT", 1)[0] + "SELECT client_id, churned FROM raw"


CHURN_LABELS_SQL = _labels_sql()

AT_RISK_POPULATION_SQL = f"""
WITH p AS ({TYPED_PRODUCTS_SELECT})
SELECT DISTINCT client_id FROM p
WHERE client_id IS NOT NULL AND opening_date IS NOT NULL AND opening_date <= DATE '2026-01-01'
  AND (closing_date IS NULL OR closing_date > DATE '2026-01-01')"""

CLASS_BALANCE_SQL = f"""
WITH l AS ({CHURN_LABELS_SQL})
SELECT count(*) AS population, coalesce(sum(churned), 0)::BIGINT AS churned,
       (count(*) - coalesce(sum(churned), 0))::BIGINT AS active,
       CASE WHEN count(*) > 0 THEN coalesce(sum(churned), 0) / count(*) END AS churn_rate,
       CASE WHEN count(*) > 0 THEN (count(*) - coalesce(sum(churned), 0)) / count(*) END AS active_rate
FROM l"""

WINDOWED_OWNER_TRANSACTIONS_SQL = feature_sql(DEFAULT_SPEC, "raw").rsplit("raw AS (", 1)[0].rstrip().rstrip(",") + """
SELECT client_id, product_id, txn_time, CAST(date_trunc('month', txn_time) AS DATE) AS month, amount, channel, direction
FROM tw"""


def _imputation_sql() -> str:
    raw = feature_sql(DEFAULT_SPEC, "raw20").rsplit("SELECT", 1)[0]
    rows = []
    for f in FEATURES:
        if f in FT.ZERO_FILL:
            rows.append(f"SELECT '{f}' AS feature, 'zero' AS rule, 0.0 AS fill_value, count(*) FILTER (WHERE {f} IS NULL) AS n_filled FROM raw")
        elif f in FT.WINDOW_FILL:
            rows.append(f"SELECT '{f}' AS feature, 'window_days' AS rule, {float(DEFAULT_SPEC.recency_fill)} AS fill_value, count(*) FILTER (WHERE {f} IS NULL) AS n_filled FROM raw")
        elif f in FT.MEDIAN_FILL:
            rows.append(f"SELECT '{f}' AS feature, 'median' AS rule, median({f})::DOUBLE AS fill_value, count(*) FILTER (WHERE {f} IS NULL) AS n_filled FROM raw")
    return raw + " UNION ALL ".join(rows)


IMPUTATION_REPORT_SQL = _imputation_sql()


def _snapshots_sql(refs=SNAPSHOT_REFS) -> str:
    parts = []
    for ref in refs:
        body = feature_sql(FeatureSpec.as_of(ref), "enhanced")
        parts.append(f"SELECT DATE '{ref}' AS ref_date, * FROM ({body})")
    return " UNION ALL ".join(parts)


MONTHLY_FEATURE_SNAPSHOTS_SQL = _snapshots_sql()
