"""The churn feature job: label and twenty behavioural features per at-risk client.

Plan shape: facts are windowed, then **pre-aggregated per product and month
before the owner join**, so the join and the per-client grouping work on
partial sums rather than raw rows. This keeps a hot product (a clearing
account can carry a tenth of all ledger rows) from landing in one task: its
rows are combined map-side into one partial row per month. Balances need
monthly medians, which do not decompose, so they join at row level and rely
on adaptive skew-join splitting. Each source then yields one row per client,
and four left joins on ``client_id`` (all sides hash-partitioned on that key)
assemble the table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbank.config import ADDED_FEATURES, BASELINE_FEATURES, FEATURES, FeatureSpec
from riverbank.functions.columns import month_number, month_start
from riverbank.operators.labels import product_status

LONG_FEATURES = ("n_products", "n_contacts", "recency_days", "n_complaint_contacts")
INT_FEATURES = ("has_loan", "receives_salary", "has_deposit")

# Fill rules applied after the raw features are built.
ZERO_FILL = ("avg_txn_per_month", "avg_txn_amount", "txn_trend", "avg_balance", "balance_trend",
             "n_contacts", "digital_txn_ratio", "debit_credit_ratio", "balance_volatility",
             "txn_amount_std", "n_complaint_contacts")
MEDIAN_FILL = ("tenure_years", "age", "credit_rating", "avg_product_age_years")
WINDOW_FILL = ("recency_days",)


def feature_type(name: str) -> str:
    if name in LONG_FEATURES:
        return "bigint"
    if name in INT_FEATURES:
        return "int"
    return "double"


def in_window(c, spec: FeatureSpec):
    """Inclusive time window; a DATE compares as its midnight.

    Spark moves this filter next to the scan and puts the text parser in place of each mention of the
    column. Measuring the distance from the middle mentions it once, so the text isn't parsed anew for both
    ends. Both sides are doubled, as the middle may lie between two microseconds."""
    x = (F.col(c) if isinstance(c, str) else c).cast("timestamp_ntz")
    length = F.lit(spec.window_end - spec.window_start)
    return F.abs((x - F.lit(spec.window_start)) * 2 - length) <= length


def owners(products: DataFrame) -> DataFrame:
    """Distinct (product_id, client_id) pairs of all products, closed ones too.
    A product with two owners gives each the full fact row."""
    return (products.where(F.col("product_id").isNotNull() & F.col("client_id").isNotNull())
            .select("product_id", "client_id").distinct())


def population_owners(products: DataFrame, population: DataFrame) -> DataFrame:
    return owners(products).join(population.select("client_id"), "client_id", "left_semi")


def windowed_owner_transactions(products: DataFrame, transactions: DataFrame, spec: FeatureSpec,
                                population: DataFrame | None = None) -> DataFrame:
    """In-window transactions given to every at-risk owner of their product.
    Row level: each input row appears once per owner."""
    if population is None:
        population = product_status(products, spec).select("client_id")
    t = transactions.where(F.col("product_id").isNotNull() & in_window("txn_time", spec))
    return t.join(population_owners(products, population), "product_id").select(
        "client_id", "product_id", "txn_time", month_start("txn_time").alias("month"),
        "amount", "channel", "direction")


def ledger_sums(transactions: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Partial sums per product and month, from which every window that begins with a month and ends at the
    start of a month's last day is put together. ``late`` rows are those of that last day."""
    amount, month = F.col("amount"), month_start("txn_time")
    last_day = F.last_day("txn_time").cast("timestamp_ntz")
    return transactions.where(F.col("product_id").isNotNull()).groupBy(
        "product_id", month.alias("month"), (F.col("txn_time").cast("timestamp_ntz") > last_day).alias("late")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(amount).alias("n_amt"),
        F.sum(amount).alias("s_amt"),
        (F.var_pop(amount) * F.count(amount)).alias("own_dev"),
        F.count_if(F.col("channel").isin(*spec.digital_channels)).alias("n_dig"),
        F.count_if(F.col("direction") == "D").alias("n_d"),
        F.count_if(F.col("direction") == "C").alias("n_c"),
        F.max("txn_time").alias("last_ts"))


def sums_in_window(sums: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The partial sums that make up the window of ``spec``."""
    start, end = spec.window_start, spec.window_end
    if (start.day, start.time()) != (1, dt.time()) or ((end + dt.timedelta(days=1)).day, end.time()) != (1, dt.time()):
        raise ValueError(f"monthly sums don't make up the window {start} to {end}")
    last = F.col("month") == F.lit(end.date().replace(day=1))
    return sums.where(F.col("month").between(F.lit(start.date()), F.lit(end.date())) & ~(last & F.col("late")))


def transaction_features(partial: DataFrame, pop_owners: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per client: rows, active months, amount moments, monthly-count slope,
    channel and direction counts, and recency, from the window's ``ledger_sums``."""
    sums = ["n_rows", "n_amt", "s_amt", "dev", "n_dig", "n_d", "n_c"]
    # Squares around the client's own mean: subtracting large sums of squares would lose digits.
    client = Window.partitionBy("client_id")
    mean = F.try_divide(F.sum("s_amt").over(client), F.sum("n_amt").over(client))
    apart = F.try_divide(F.col("s_amt"), F.col("n_amt")) - mean
    monthly = (partial.join(pop_owners, "product_id")
               .withColumn("dev", F.coalesce(F.col("own_dev") + F.col("n_amt") * apart * apart, F.lit(0.0)))
               .groupBy("client_id", "month")
               .agg(*[F.sum(c).alias(c) for c in sums], F.max("last_ts").alias("last_ts")))
    c = monthly.groupBy("client_id").agg(
        *[F.sum(x).alias(x) for x in sums],
        F.count(F.lit(1)).alias("months"),
        F.max("last_ts").alias("last_ts"),
        F.regr_slope(F.col("n_rows").cast("double"), month_number("month").cast("double")).alias("slope"))
    n_amt = F.col("n_amt")
    var = F.col("dev") / (n_amt - 1)
    return c.select(
        "client_id",
        (F.col("n_rows") / F.col("months")).alias("avg_txn_per_month"),
        F.when(n_amt > 0, F.col("s_amt") / n_amt).alias("avg_txn_amount"),
        F.when(F.col("months") == 1, F.lit(0.0)).otherwise(F.col("slope")).alias("txn_trend"),
        (F.col("n_dig") / F.col("n_rows")).alias("digital_txn_ratio"),
        (F.col("n_d") / (F.col("n_c") + 1)).alias("debit_credit_ratio"),
        F.when(n_amt > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("txn_amount_std"),
        F.timestamp_diff("DAY", F.col("last_ts"), F.lit(spec.ref_ts)).cast("bigint").alias("recency_days"))


def balance_features(balances: DataFrame, pop_owners: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per client: mean snapshot balance, slope and sample deviation of the
    monthly median balance. A month whose median is NULL makes the slope NULL."""
    b = balances.where((F.col("balance_type") == "ACCOUNT_BALANCE") & in_window("valid_from", spec))
    monthly = (b.join(pop_owners, "product_id")
               .groupBy("client_id", month_start("valid_from").alias("month"))
               .agg(F.median("balance").alias("med"), F.sum("balance").alias("s"),
                    F.count("balance").alias("n")))
    c = monthly.groupBy("client_id").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("med").isNull()).alias("null_months"),
        F.regr_slope("med", month_number("month").cast("double")).alias("slope"),
        F.stddev_samp("med").alias("vol"))
    return c.select(
        "client_id",
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avg_balance"),
        F.when(F.col("null_months") > 0, F.lit(None).cast("double"))
         .when(F.col("months") == 1, F.lit(0.0)).otherwise(F.col("slope")).alias("balance_trend"),
        F.col("vol").alias("balance_volatility"))


def contact_features(contacts: DataFrame, spec: FeatureSpec) -> DataFrame:
    c = contacts.where(F.col("client_id").isNotNull() & in_window("created_at", spec))
    return c.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_contacts"),
        F.nullif(F.count_if(F.col("case_type").isin(*spec.complaint_types)), F.lit(0)).alias("n_complaint_contacts"))


def holder_conflicts(holders: DataFrame) -> DataFrame:
    """Clients listed more than once with different values (exact repeats are fine)."""
    return (holders.where(F.col("client_id").isNotNull()).distinct()
            .groupBy("client_id").agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1))


def holder_features(holders: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Client attributes. A client with conflicting rows is not trusted: its
    attributes are left NULL (and later filled) rather than picked at random."""
    h = holders.where(F.col("client_id").isNotNull()).distinct()
    one = F.count(F.lit(1)) == 1
    g = h.groupBy("client_id").agg(
        F.when(one, F.min("first_relationship_date")).alias("frd"),
        F.when(one, F.min("receives_salary_at_bank")).alias("salary"),
        F.when(one, F.min("age")).alias("age"),
        F.when(one, F.min("credit_rating")).alias("credit_rating"))
    return g.select(
        "client_id",
        (F.datediff(F.lit(spec.ref), F.col("frd")) / 365.25).alias("tenure_years"),
        F.col("salary"),
        "age", "credit_rating")


def raw_features(tables: dict[str, DataFrame], spec: FeatureSpec) -> DataFrame:
    """All twenty features and the label before any fill.

    ``tables`` holds the typed frames under their raw names
    (account_holders, bank_products, bank_transactions, bank_balances, bank_contacts).
    Stored ``ledger_sums`` among them take the place of the transactions.
    """
    products = tables["bank_products"]
    status = product_status(products, spec)
    pop_owners = population_owners(products, status)
    sums = tables.get("ledger_sums")
    sums = ledger_sums(tables["bank_transactions"].where(in_window("txn_time", spec)), spec) if sums is None else sums_in_window(sums, spec)
    txn = transaction_features(sums, pop_owners, spec)
    bal = balance_features(tables["bank_balances"], pop_owners, spec)
    con = contact_features(tables["bank_contacts"], spec)
    hol = holder_features(tables["account_holders"], spec)
    j = (status.join(txn, "client_id", "left").join(bal, "client_id", "left")
         .join(con, "client_id", "left").join(hol, "client_id", "left"))
    j = j.withColumn("receives_salary", F.coalesce((F.col("salary") == "YES").cast("int"), F.lit(0)))
    return j.select("client_id", *[F.col(f).cast(feature_type(f)).alias(f) for f in FEATURES], "churned")


@dataclass
class Imputation:
    """Fill values per feature and the rule that produced them."""

    rules: dict[str, tuple[str, float]]

    def apply(self, df: DataFrame) -> DataFrame:
        cols = []
        for c in df.columns:
            if c in self.rules:
                cols.append(F.coalesce(F.col(c), F.lit(self.rules[c][1]).cast(feature_type(c))).alias(c))
            else:
                cols.append(F.col(c))
        return df.select(*cols)


def fit_imputation(raw: DataFrame, spec: FeatureSpec, features=FEATURES) -> Imputation:
    """Zero for behavioural counts and ratios, the window length for recency,
    the interpolated population median for the four client attributes."""
    from riverbank.operators.profiling import grouped_quantiles, to_long

    medians = [f for f in features if f in MEDIAN_FILL]
    found = {}
    if medians:
        q = grouped_quantiles(to_long(raw, medians), "feature", "x", [0.5]).collect()
        found = {r.feature: r.q for r in q}
    rules = {}
    for f in features:
        if f in ZERO_FILL:
            rules[f] = ("zero", 0.0)
        elif f in WINDOW_FILL:
            rules[f] = ("window_days", float(spec.recency_fill))
        elif f in MEDIAN_FILL:
            rules[f] = ("median", found.get(f))
    return Imputation(rules)


def imputation_report(raw: DataFrame, imp: Imputation) -> DataFrame:
    """How many values each fill rule replaced, and with what."""
    counts = raw.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in imp.rules]).first()
    rows = [(f, rule, None if val is None else float(val), int(counts[f])) for f, (rule, val) in imp.rules.items()]
    return raw.sparkSession.createDataFrame(rows, "feature string, rule string, fill_value double, n_filled bigint")


def feature_tables(tables: dict[str, DataFrame], spec: FeatureSpec) -> dict[str, DataFrame]:
    """The raw (baseline, unfilled), clean (baseline, filled) and enhanced
    (all twenty, filled) feature tables, plus the imputation."""
    from riverbank.session import checkpoint

    raw = checkpoint(raw_features(tables, spec))
    imp = fit_imputation(raw, spec)
    base = ["client_id", *BASELINE_FEATURES, "churned"]
    clean_rules = Imputation({f: imp.rules[f] for f in BASELINE_FEATURES if f in imp.rules})
    return {
        "raw20": raw,
        "raw": raw.select(*base),
        "clean": clean_rules.apply(raw.select(*base)),
        "enhanced": imp.apply(raw),
        "imputation": imp,
    }


def enhanced_features(tables: dict[str, DataFrame], spec: FeatureSpec) -> DataFrame:
    return feature_tables(tables, spec)["enhanced"]


def client_transaction_totals(transactions: DataFrame, pop_owners: DataFrame, spec: FeatureSpec) -> DataFrame:
    """In-window transaction rows and mean non-null amount per client, from
    per-product partial sums (so a hot product is combined map-side)."""
    t = transactions.where(F.col("product_id").isNotNull() & in_window("txn_time", spec))
    partial = t.groupBy("product_id").agg(F.count(F.lit(1)).alias("k"), F.count("amount").alias("na"),
                                          F.sum("amount").alias("sa"))
    c = partial.join(pop_owners, "product_id").groupBy("client_id").agg(
        F.sum("k").alias("n_txn"), F.sum("na").alias("na"), F.sum("sa").alias("sa"))
    return c.select("client_id", "n_txn", F.when(F.col("na") > 0, F.col("sa") / F.col("na")).alias("mean_amount"))
