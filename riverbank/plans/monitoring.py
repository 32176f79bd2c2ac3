"""Watching the book and the models: what the policy gains and costs by risk, how long core
relationships last, how active clients are, and whether features and the churn model drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbank.config import FEATURES, FeatureSpec
from riverbank.operators import metrics as MT
from riverbank.operators import model as MD
from riverbank.operators.labels import at_risk_population
from riverbank.operators.profiling import month_range, to_long
from riverbank.operators.ranking import exact_quantiles, running_sums
from riverbank.plans.decisions import SWEEP_GRID
from riverbank.plans.features import monthly_feature_snapshots
from riverbank.plans.ingest import load_typed
from riverbank.plans.model import trained_run
from riverbank.plans.policy import holdout_policy, load_run
from riverbank.session import in_parallel
from riverbank.sources.sinks import stored

REF = FeatureSpec().ref


def policy_gain_by_risk_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gain per holdout customer of the learned policy over no action, and the share it calls,
    by risk decile (10 is the riskiest). Equal scores share a decile, so one may be absent."""
    h = holdout_policy(load_run(spark, base_dir)).where(F.col("churn_risk_score").isNotNull())
    edges = [e for e in exact_quantiles(h, "churn_risk_score", [k / 10 for k in range(1, 10)]) if e is not None]
    below = F.filter(F.lit(edges).cast("array<double>"), lambda e: e < F.col("churn_risk_score"))
    return h.groupBy((F.size(below) + 1).alias("decile")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("churn_risk_score").alias("mean_risk"),
        F.avg(F.col("policy_er") - F.col("er_no_action")).alias("policy_gain"),
        F.avg((F.col("policy_action") == "call").cast("double")).alias("call_share"))


def campaign_economics_by_threshold(spark: SparkSession, base_dir: str, grid=SWEEP_GRID) -> DataFrame:
    """Reach, spend and gain in the holdout when only customers above each risk threshold get
    their learned action. Decisions are summed once between neighbouring thresholds."""
    run = load_run(spark, base_dir)
    h = holdout_policy(run).join(F.broadcast(run.catalog.select(F.col("action").alias("policy_action"), "cost")), "policy_action")
    passed = F.size(F.filter(F.lit(list(grid)), lambda t: t < F.col("churn_risk_score")))
    parts = h.groupBy(passed.alias("passed")).agg(
        F.count(F.lit(1)).alias("activated"), F.count_if(F.col("policy_action") != "no_action").alias("contacted"),
        F.sum("cost").alias("spend"), F.sum(F.col("policy_er") - F.col("er_no_action")).alias("gain"))
    thresholds = spark.createDataFrame(list(enumerate(grid)), "i int, threshold double")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (
        ("activated", "bigint"), ("contacted", "bigint"), ("spend", "double"), ("gain", "double"))]
    return thresholds.join(F.broadcast(parts), F.col("passed") > F.col("i"), "left").groupBy("threshold").agg(*sums)


def relationship_survival(products: DataFrame, as_of: dt.date, core=FeatureSpec().core_domains) -> DataFrame:
    """Survival curve of unbroken core relationships (days from the first open core product until
    none is open). Overlapping and touching products join; a later return starts a new spell."""
    opened, closed = F.col("opening_date"), F.coalesce("closing_date", F.lit(dt.date(9999, 12, 31)))
    p = products.where(F.col("client_id").isNotNull() & F.col("product_domain").isin(*core) & (closed > opened))
    # At most one row per client and day, however many products a client holds.
    days = p.groupBy("client_id", opened.alias("start")).agg(F.max(closed).alias("stop"))
    w = Window.partitionBy("client_id").orderBy("start")
    before = F.max("stop").over(w.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("opens", (before.isNull() | (F.col("start") > before)).cast("int"))
    spells = days.withColumn("spell", F.sum("opens").over(w)).groupBy("client_id", "spell").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")).where(F.col("start") <= F.lit(as_of))
    lasted = F.datediff(F.least("stop", F.lit(as_of)), "start")
    curve = spells.groupBy(lasted.alias("duration_days")).agg(
        F.count(F.lit(1)).alias("spells"), F.count_if(F.col("stop") <= F.lit(as_of)).alias("lost"))
    longer = Window.orderBy(F.col("duration_days").desc())      # one row per duration in days: small
    curve = curve.withColumn("at_risk", F.sum("spells").over(longer)).where(F.col("lost") > 0)
    upto = Window.orderBy("duration_days").rowsBetween(Window.unboundedPreceding, 0)
    return curve.select("duration_days", "at_risk", "lost",
                        F.product(1 - F.col("lost") / F.col("at_risk")).over(upto).alias("survival"))


def core_relationship_survival(spark: SparkSession, base_dir: str, as_of: dt.date = FeatureSpec().end) -> DataFrame:
    """How long clients keep a core banking relationship, as known on ``as_of``."""
    return relationship_survival(load_typed(spark, base_dir)["bank_products"], as_of)


def activity_panel(tables: dict[str, DataFrame], ref: dt.date, first: dt.date, last: dt.date) -> DataFrame:
    """One row per at-risk client and month from ``first`` to ``last``. Transactions count for every
    owner of their product; they are summed per product and month before the owners join."""
    products = tables["bank_products"]
    clients = at_risk_population(products, ref).select("client_id")
    owners = products.where(F.col("client_id").isNotNull()).select("product_id", "client_id").distinct()
    txn = tables["bank_transactions"].groupBy("product_id", F.trunc("txn_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("k"), F.sum("amount").alias("a"))
    txn = txn.where(F.col("month").between(first, last)).join(owners, "product_id").groupBy("client_id", "month").agg(
        F.sum("k").alias("n_txn"), F.sum("a").alias("amount"))
    contacts = tables["bank_contacts"].groupBy("client_id", F.trunc("created_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_contacts"))
    months = month_range(products.sparkSession, first, last).toDF("month")
    panel = clients.crossJoin(F.broadcast(months)).join(txn, ["client_id", "month"], "left").join(
        contacts, ["client_id", "month"], "left").fillna(0, ["n_txn", "amount", "n_contacts"])
    w = Window.partitionBy("client_id").orderBy("month")        # one row per month

    def rolling(n):
        return F.when(F.row_number().over(w) >= n, F.avg("n_txn").over(w.rowsBetween(1 - n, 0)))

    panel = panel.withColumn("txn_mean_3m", rolling(3)).withColumn("txn_mean_6m", rolling(6))
    return panel.withColumn("txn_change", F.col("txn_mean_3m") - F.lag("txn_mean_3m", 3).over(w)).select(
        "client_id", "month", "n_txn", "amount", "n_contacts", "txn_mean_3m", "txn_mean_6m", "txn_change")


def client_activity_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the monthly activity of every at-risk client over the year before the reference date."""
    panel = activity_panel(load_typed(spark, base_dir), REF, dt.date(REF.year - 1, 1, 1), dt.date(REF.year - 1, 12, 1))
    return stored(panel, "client_activity_panel")


def stability_index(snapshots: DataFrame, base: dt.date, features=FEATURES, floor: float = 0.0001) -> DataFrame:
    """Population stability index of each feature and ``ref_date`` against the snapshot of ``base``:
    sum of (p - q) ln(p / q) over the bins between the base's deciles. Missing values are a bin of their own."""
    long = to_long(snapshots, features, ("ref_date",)).withColumn("x", F.round("x", 6))
    values = stored(long.groupBy("ref_date", "feature", "x").agg(F.count(F.lit(1)).alias("k")), "feature_value_counts")
    counts = values.where((F.col("ref_date") == F.lit(base)) & F.col("x").isNotNull()).select("feature", "x", "k")
    total = F.broadcast(counts.groupBy("feature").agg(F.sum("k").alias("n")))
    ranked = running_sums(counts, ["x"], ["k"], ["feature"]).join(total, "feature")
    edges = ranked.groupBy("feature").agg(F.array_sort(F.array_distinct(F.array(*[
        F.min(F.when(F.col("cum_k") * 10 >= F.col("n") * k, F.col("x"))) for k in range(1, 10)]))).alias("edges"))
    place = F.when(F.col("x").isNull(), -1).otherwise(F.size(F.filter("edges", lambda e: e < F.col("x"))))
    bins = values.join(F.broadcast(edges), "feature").groupBy("ref_date", "feature", place.alias("bin")).agg(F.sum("k").alias("k"))
    sizes = values.groupBy("ref_date", "feature").agg(F.sum("k").alias("n"))
    # From here on there are a few rows per date and feature.
    every = sizes.join(edges, "feature").select("ref_date", "feature", "n", F.explode(F.sequence(F.lit(-1), F.size("edges"))).alias("bin"))
    share = every.join(bins, ["ref_date", "feature", "bin"], "left").withColumn(
        "p", F.greatest(F.coalesce(F.col("k") / F.col("n"), F.lit(0.0)), F.lit(floor)))
    q = share.where(F.col("ref_date") == F.lit(base)).select("feature", "bin", F.col("p").alias("q"))
    return share.join(q, ["feature", "bin"]).groupBy("ref_date", "feature").agg(
        F.first("n").alias("n"), F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("psi"))


def feature_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each monthly snapshot's features lie from those that the churn model learned from."""
    return stability_index(monthly_feature_snapshots(spark, base_dir), REF)


def churn_model_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trained model's ROC AUC and average precision on each monthly snapshot, over all
    clients and over those that its training never used."""
    run = trained_run(spark, base_dir)
    snapshots = monthly_feature_snapshots(spark, base_dir)
    rows = snapshots.select("ref_date", "client_id", F.col("churned").alias("label"), *[F.col(c).cast("double") for c in FEATURES])
    used = run.split.where(F.col("split") == "train").select("client_id", F.lit(True).alias("used"))
    scored = stored(MD.probability(run.bundle.model, rows).select("ref_date", "client_id", "label", "score")
                    .join(used, "client_id", "left"), "snapshot_scores")

    def one(date):
        s = scored.where(F.col("ref_date") == F.lit(date))
        unseen = s.where(F.col("used").isNull())
        n = s.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("churned")).first()
        return (date, n.n, n.churned, MT.roc_auc(s).first()[0], MT.average_precision(s).first()[0],
                MT.roc_auc(unseen).first()[0], MT.average_precision(unseen).first()[0])

    dates = [r.ref_date for r in scored.select("ref_date").distinct().orderBy("ref_date").collect()]
    return spark.createDataFrame(in_parallel(one, dates, 4), "ref_date date, n bigint, churned bigint, roc_auc double, "
                                 "average_precision double, unseen_roc_auc double, unseen_average_precision double")
