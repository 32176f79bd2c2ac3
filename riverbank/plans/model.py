"""Churn-model queries: split, folds, oversampling, search, training,
rescoring, out-of-fold scores, calibration, importance and attributions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.config import FEATURES, ModelSpec
from riverbank.operators import metrics as MT
from riverbank.operators import model as MD
from riverbank.operators.sampling import oversample_minority, stratified_folds, stratified_split
from riverbank.plans.features import churn_features_enhanced
from riverbank.session import checkpoint, in_parallel
from riverbank.sources.sinks import stored
from riverbank.sources.tables import RAW_TABLES, files_version

SPEC = ModelSpec()


_FEATURES: dict = {}


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written feature table. It is built once per session and state of the raw tables, so a
    query that trains a model and then scores clients runs the feature job once."""
    key = (id(spark), base_dir, files_version(spark, base_dir, RAW_TABLES))
    if key not in _FEATURES:
        _FEATURES[key] = churn_features_enhanced(spark, base_dir)
    return _FEATURES[key]


def stratified_split_query(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> DataFrame:
    f = features(spark, base_dir)
    return stratified_split(f, "churned", spec.test_share, spec.seed).select("client_id", "churned", "split")


def training_rows(f: DataFrame, spec: ModelSpec) -> DataFrame:
    return stratified_split(f, "churned", spec.test_share, spec.seed).where(F.col("split") == "train").drop("split")


def stratified_folds_query(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> DataFrame:
    tr = training_rows(features(spark, base_dir), spec)
    return stratified_folds(tr, "churned", spec.folds, spec.seed).select("client_id", "churned", "fold")


def minority_oversampling(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> DataFrame:
    tr = training_rows(features(spark, base_dir), spec)
    out = oversample_minority(tr, FEATURES, "churned", spec.minority_ratio, spec.neighbours, spec.seed)
    return out.select("client_id", "synthetic", "churned", *FEATURES)


def hyperparameter_search(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> DataFrame:
    tr = training_rows(features(spark, base_dir), spec)
    folds = MD.prepare_folds(tr.select("client_id", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                                       F.col("churned").cast("int").alias("churned")), spec)
    rows, _, _ = MD.search(folds, spec, spec.trials)
    return MD.trials_frame(spark, rows)


_RUNS: dict = {}


def trained_run(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> MD.TrainingRun:
    """Train once per session, settings and state of the raw tables; later
    queries reuse the saved bundle until a table's files change."""
    key = (id(spark), base_dir, repr(spec), files_version(spark, base_dir, RAW_TABLES))
    if key not in _RUNS:
        _RUNS[key] = MD.train_churn_model(features(spark, base_dir), spec)
    return _RUNS[key]


def churn_model_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, save the model bundle, and write every client's score, highest risk first."""
    scores = trained_run(spark, base_dir).scores.select("client_id", "churn_risk_score", "predicted_churn")
    return stored(scores.orderBy(F.col("churn_risk_score").desc(), "client_id"), "churn_scores")


def churn_model_rescore(spark: SparkSession, base_dir: str, bundle_path: str | None = None) -> DataFrame:
    path = bundle_path or trained_run(spark, base_dir).path
    bundle = MD.Bundle.load(spark, path)
    return MD.score_with(bundle, features(spark, base_dir))


def _fold_models(spark, base_dir, spec: ModelSpec):
    f = features(spark, base_dir)
    folded = checkpoint(stratified_folds(f, "churned", spec.folds, spec.seed))
    x = folded.select("client_id", "fold", F.col("churned").cast("int").alias("churned"),
                      *[F.col(c).cast("double").alias(c) for c in FEATURES])

    def one(k):
        fit_rows = x.where(F.col("fold") != k)
        over = oversample_minority(fit_rows.drop("fold"), FEATURES, "churned", spec.minority_ratio, spec.neighbours, spec.seed)
        return k, MD.pipeline(spec.params, FEATURES, spec.seed, spec.max_iter).fit(over)

    return x, in_parallel(one, range(spec.folds), spec.parallelism)


def out_of_fold_scores(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> DataFrame:
    """Score each client with the model that never saw it; the scores are written, with their
    pooled ROC AUC and average precision beside them."""
    x, models = _fold_models(spark, base_dir, spec)
    parts = [MD.probability(m, x.where(F.col("fold") == k), "oof_score").select("client_id", "fold", "churned", "oof_score")
             for k, m in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = stored(out, "out_of_fold_scores")
    stored(oof_metrics(out), "out_of_fold_metrics")
    return out


def oof_metrics(oof: DataFrame) -> DataFrame:
    s = oof.select(F.col("churned").alias("label"), F.col("oof_score").alias("score"))
    return MT.roc_auc(s).crossJoin(MT.average_precision(s))


def score_calibration(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> DataFrame:
    """Platt scaling per fold (a sigmoid of the fold model's score, fitted on the
    held-out fold), averaged over the folds' calibrated outputs."""
    scored, models = _fold_models(spark, base_dir, spec)
    for k, m in models:
        scored = MD.probability(m, scored, f"s{k}")
    scored = checkpoint(scored)
    label = F.col("churned").cast("double").alias("label")
    fits = in_parallel(lambda k: MD.calibration(scored.where(F.col("fold") == k).select(F.col(f"s{k}").alias("score"), label)), range(spec.folds), spec.parallelism)
    parts = [1 / (1 + F.exp(-(F.lit(slope) * F.col(f"s{k}") + F.lit(start)))) for k, (slope, start) in enumerate(fits)]
    return scored.select("client_id", F.col("churned").cast("int").alias("churned"), (sum(parts[1:], parts[0]) / len(parts)).alias("calibrated_probability"))


def _nodes(spark, base_dir):
    run = trained_run(spark, base_dir)
    return run, MD.tree_nodes(run.bundle.model, os.path.join(run.path, "trees"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    _, nodes = _nodes(spark, base_dir)
    return MD.importance(nodes).select("feature", "group", "total_gain", "split_count", "gain_rank")


def shapley_attributions(spark: SparkSession, base_dir: str) -> DataFrame:
    run, nodes = _nodes(spark, base_dir)
    return MD.shapley_frame(features(spark, base_dir), nodes)


def attribution_summary(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    a = shapley_attributions(spark, base_dir).where(F.col("feature") != "expected_value")
    g = a.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("mean_abs_attribution").desc(), "feature")     # one row per feature
    return g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
