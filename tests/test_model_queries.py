"""The churn model's jobs on made-up clients whose churn follows two features."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riverbank.config import FEATURES, ModelSpec
from riverbank.functions.columns import keyed_uniform
from riverbank.operators import metrics as MT
from riverbank.operators import model as MD
from riverbank.plans import model

SPEC = ModelSpec(folds=3, trials=2, max_iter=8)


@pytest.fixture(scope="module")
def clients(spark):
    noise = {f: F.floor(keyed_uniform(1, f, "id") * 40) for f in FEATURES}
    rows = spark.range(900).select(F.format_string("C%04d", "id").alias("client_id"), *[v.cast("double").alias(f) for f, v in noise.items()])
    risk = 0.02 + 0.5 * (F.col("age") < 8).cast("int") + 0.3 * (F.col("n_contacts") > 33).cast("int")
    return rows.withColumn("churned", (keyed_uniform(1, "churn", "client_id") < risk).cast("int")).cache()


@pytest.fixture(scope="module")
def run(clients):
    return MD.train_churn_model(clients, SPEC)


@pytest.fixture()
def jobs(clients, run, monkeypatch):
    monkeypatch.setattr(model, "features", lambda *_: clients)
    monkeypatch.setattr(model, "trained_run", lambda *_: run)
    return model


def test_training_stops_early_and_ranks_unseen_clients(run):
    assert MD.trees_of(run.bundle.model) < SPEC.most_trees
    assert run.bundle.metrics["roc_auc"] >= 0.65
    assert run.split.where("split = 'test'").count() == sum(run.bundle.metrics[k] for k in ("tn", "fp", "fn", "tp"))
    assert run.trials.count() == 2 and run.trials.where("best").count() == 1


def test_best_length_waits_for_the_whole_stretch():
    assert MD.best_length([3, 2, 2, 2, 1], 2) == (2, True)
    assert MD.best_length([3, 2, 2, 2, 1], 4) == (5, False)
    assert MD.best_length([3, 3, 3], 2) == (1, True)


def test_threshold_sweep_predicts_each_row_once(run, clients):
    """The model is not asked again for each threshold of the grid."""
    scored = MD.probability(run.bundle.model, clients).select(F.col("churned").alias("label"), "score")
    plan = MT.threshold_sweep(scored, [0.1, 0.2, 0.3])._jdf.queryExecution().optimizedPlan().toString()
    inside = [line.split("lambdafunction", 1)[1] for line in plan.splitlines() if "lambdafunction" in line]
    assert "UDF" in plan and inside and not any("UDF" in text for text in inside)


def test_early_stopping_cuts_the_model_instead_of_fitting_it_again(clients, monkeypatch, tmp_path):
    lengths, rows, build = [], MD.with_weight(clients, 1.0), MD.pipeline
    monkeypatch.setattr(MD, "pipeline", lambda params, features, seed, n, weighted: lengths.append(n) or build(params, features, seed, n, weighted))
    opposite = rows.withColumn("churned", 1 - F.col("churned"))  # each further tree is worse there
    model, tried = MD.fit_with_patience(rows, opposite, SPEC.params, 42, 12, 4)
    assert (MD.trees_of(model), tried, lengths) == (1, 5, [12])
    long, short = [build(SPEC.params, FEATURES, 42, n, True).fit(rows) for n in (6, 3)]
    MD.first_trees(long, 3).write().save(str(tmp_path / "cut"))
    cut = PipelineModel.load(str(tmp_path / "cut"))
    both = MD.probability(cut, MD.probability(short, clients, "want"), "got")
    assert MD.trees_of(cut) == 3 and both.where("abs(got - want) > 1e-12").isEmpty()


def test_search_keeps_every_trial(spark, jobs):
    trials = jobs.hyperparameter_search(spark, "", SPEC).toPandas()
    assert list(trials["trial"]) == [0, 1] and trials["mean_best_f1"].between(0.2, 1).all()
    assert trials["best"].to_list() == [i == trials["mean_best_f1"].idxmax() for i in trials.index]


def test_out_of_fold_scores_come_from_models_of_the_other_folds(spark, jobs, clients, monkeypatch):
    found = jobs.out_of_fold_scores(spark, "", SPEC)
    assert jobs.oof_metrics(found).first()[0] >= 0.65 and found.select("client_id").distinct().count() == 900
    assert found.where("oof_score NOT BETWEEN 0 AND 1").isEmpty()
    own = clients.join(found.where("fold = 0").select("client_id", "oof_score"), "client_id", "left")
    changed = own.withColumn("age", F.when(F.col("oof_score").isNotNull(), 39 - F.col("age")).otherwise(F.col("age"))).drop("oof_score")
    monkeypatch.setattr(model, "features", lambda *_: changed)  # other values in fold 0 change every model but its own
    _, models = jobs._fold_models(spark, "", SPEC)
    again = [MD.probability(m, own.where("oof_score IS NOT NULL"), "again").where("abs(again - oof_score) > 1e-9").count() for _, m in models]
    assert again[0] == 0 and again[1] > 0


def test_attributions_add_up_to_the_margin(spark, jobs, clients, run):
    found = jobs.shapley_attributions(spark, "")
    sums = found.groupBy("client_id").agg(F.sum("attribution").alias("total"), F.count("*").alias("n")).where("n = 21")
    assert sums.join(MD.margins(run.bundle.model, clients), "client_id").where("abs(total - log_odds) < 1e-6").count() == 900
    top = jobs.attribution_summary(spark, "").orderBy("rank").collect()
    assert len(top) == 20 and {r.feature for r in top[:2]} == {"age", "n_contacts"}


def test_calibration_keeps_order_and_stays_inside(spark, jobs):
    found = jobs.score_calibration(spark, "", SPEC)
    rows = found.toPandas()
    assert len(rows) == 900 and rows["calibrated_probability"].between(0, 1, inclusive="neither").all()
    assert abs(rows["calibrated_probability"].mean() - rows["churned"].mean()) < 0.05
    for labels in ([1, 1, 0, 0], [0, 0, 0, 0], [1, 1, 1, 1], [0, 0, 1, 1]):  # against the scores, one class only, along with them
        held = spark.createDataFrame([(i / 10, float(y)) for i, y in enumerate(labels)], "score double, label double")
        slope, start = MD.calibration(held)
        ends = 1 / (1 + np.exp(-(slope * np.array([0, 1]) + start)))
        assert slope >= 0 and (0 < ends).all() and (ends < 1).all()


def test_importance_finds_the_features_that_matter(spark, jobs):
    found = {r.feature: r for r in jobs.feature_importance(spark, "").collect()}
    assert len(found) == 20 and found["age"].gain_rank == 1 and found["n_contacts"].gain_rank == 2
    assert found["age"].group == "added" and found["n_contacts"].group == "baseline" and found["age"].split_count > 0
