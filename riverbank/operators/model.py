"""Churn-risk model: boosted trees trained with MLlib, tuned by stratified
cross-validation with oversampling inside the training folds, thresholded on
validation scores, saved as a bundle and explained with tree Shapley values."""

from __future__ import annotations

import json
import math
import os
import random
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbank.config import FEATURES, ModelSpec
from riverbank.operators import metrics as MT
from riverbank.operators.sampling import oversample_minority, stratified_folds, stratified_split
from riverbank.session import checkpoint, ensure_checkpoint_dir, in_parallel

LABEL = "churned"


def pipeline(params: dict, features=FEATURES, seed: int = 42, max_iter: int = 10, weighted: bool = False) -> Pipeline:
    gbt = GBTClassifier(featuresCol="features", labelCol=LABEL, maxIter=max_iter, seed=seed,
                        stepSize=params.get("stepSize", 0.1), maxDepth=int(params.get("maxDepth", 4)),
                        minInstancesPerNode=int(params.get("minInstancesPerNode", 1)),
                        subsamplingRate=params.get("subsamplingRate", 1.0),
                        featureSubsetStrategy=str(params.get("featureSubsetStrategy", "all")))
    if weighted:
        gbt.setWeightCol("weight")
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep"), gbt])


def trees_of(model: PipelineModel) -> int:
    return model.stages[-1].getNumTrees


def first_trees(model: PipelineModel, n: int) -> PipelineModel:
    """The model as it was after ``n`` trees."""
    gbt = model.stages[-1]
    trees = [tree._java_obj for tree in gbt.trees[:n]]
    jvm = SparkContext._active_spark_context._jvm
    arrays = (JavaWrapper._new_java_array(trees, jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel),
              JavaWrapper._new_java_array([float(w) for w in gbt.treeWeights[:n]], jvm.double))
    cut = GBTClassificationModel(JavaWrapper._new_java_obj("org.apache.spark.ml.classification.GBTClassificationModel", gbt.uid, *arrays))
    return PipelineModel([*model.stages[:-1], gbt._copyValues(cut)])


def best_length(losses: list[float], patience: int) -> tuple[int, bool]:
    """How many trees reach the lowest loss before ``patience`` trees in a row bring none lower, and
    whether that many were seen."""
    best = 0
    for i, loss in enumerate(losses):
        if i - best >= patience and not loss < losses[best]:
            return best + 1, True
        if loss < losses[best]:
            best = i
    return best + 1, False


def fit_with_patience(rows: DataFrame, stopping: DataFrame, params: dict, seed: int, most: int = 1000, patience: int = 50,
                      features=FEATURES) -> tuple[PipelineModel, int]:
    """Boosted trees cut at the lowest log loss on ``stopping``, once ``patience`` more trees bring none
    lower or ``most`` are reached; also how many trees that took.

    MLlib gives up at the first tree without a gain. Trees depend only on those before them, so
    longer and longer ensembles are fitted until one shows the whole stretch, and that one is cut at the best
    length. Fewer than four times the trees tried are fitted in all."""
    rows, length = checkpoint(rows), min(most, patience + 14)
    while True:
        model = pipeline(params, features, seed, length, True).fit(rows)
        losses = model.stages[-1].evaluateEachIteration(model.stages[0].transform(stopping))
        trees, done = best_length(losses, patience)
        if done or length == most:
            break
        length = min(most, 2 * length)
    return first_trees(model, trees) if trees < length else model, min(most, trees + patience)


def with_weight(df: DataFrame, positive_weight: float) -> DataFrame:
    return df.withColumn("weight", F.when(F.col(LABEL) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)))


def probability(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Churn probability (class 1) of each row."""
    s = model.transform(df)
    return s.withColumn(out, vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability",
                                                                        "prediction")


def sample_params(rng: random.Random) -> dict:
    """One draw from the search space (learning rate on a log scale)."""
    return {
        "stepSize": math.exp(rng.uniform(math.log(0.01), math.log(0.15))),
        "maxDepth": rng.randint(3, 10),
        "minInstancesPerNode": rng.randint(5, 80),
        "subsamplingRate": rng.uniform(0.5, 1.0),
        "featureSubset": rng.uniform(0.4, 1.0),
        "positive_weight": rng.uniform(1.0, 20.0),
    }


def _gbt_params(p: dict) -> dict:
    q = {k: p[k] for k in ("stepSize", "maxDepth", "minInstancesPerNode", "subsamplingRate") if k in p}
    if "featureSubset" in p:
        q["featureSubsetStrategy"] = f"{min(1.0, max(0.01, p['featureSubset'])):.4f}"
    return q


@dataclass
class FoldData:
    """Per fold: the oversampled training rows and the untouched validation rows."""

    train: list
    valid: list


def prepare_folds(train: DataFrame, spec: ModelSpec, features=FEATURES) -> FoldData:
    """Assign folds and oversample each fold's training part once, so every
    trial reuses the same data."""
    folded = checkpoint(stratified_folds(train, LABEL, spec.folds, spec.seed))

    def one(f):
        fit_rows = folded.where(F.col("fold") != f).drop("fold")
        over = oversample_minority(fit_rows, features, LABEL, spec.minority_ratio, spec.neighbours, spec.seed)
        return checkpoint(over), folded.where(F.col("fold") == f).drop("fold")

    parts = in_parallel(one, range(spec.folds), spec.parallelism)
    return FoldData([p[0] for p in parts], [p[1] for p in parts])


def ranking_metrics(scored: DataFrame) -> dict:
    """ROC AUC and average precision of (label, score)."""
    return {"roc_auc": MT.roc_auc(scored).first()[0], "average_precision": MT.average_precision(scored).first()[0]}


def calibration(held: DataFrame) -> tuple[float, float]:
    """Slope and intercept of the sigmoid that turns ``score`` into the probability of ``label``.

    The slope is never negative, so calibration keeps the order of scores. As Platt proposed, labels
    are drawn in by one row of each class, which keeps outputs inside (0, 1) even if a class is missing."""
    n = held.agg(F.count_if(F.col("label") == 1).alias("yes"), F.count_if(F.col("label") == 0).alias("no")).first()
    target = F.when(F.col("label") == 1, (n.yes + 1) / (n.yes + 2)).otherwise(1 / (n.no + 2))
    sides = F.inline(F.array(F.struct(F.lit(1.0).alias("label"), target.alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - target).alias("weight"))))
    rows = held.select(array_to_vector(F.array("score")).alias("features"), sides)
    fit = LogisticRegression(weightCol="weight", maxIter=100, lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0])).fit(rows)
    return float(fit.coefficients[0]), float(fit.intercept)


def best_f1(scored: DataFrame, grid) -> float:
    r = MT.best_threshold(MT.threshold_sweep(scored, grid)).first()
    return float(r.f1)


def search(folds: FoldData, spec: ModelSpec, trials: int, features=FEATURES):
    """Random search: each trial's score is the mean over folds of the fold's
    best F1 on the search grid. Returns (trial rows, best params, best trial's
    pooled validation scores)."""
    rng = random.Random(spec.seed)
    grid = MT.threshold_grid(*spec.search_grid)
    params = [sample_params(rng) for _ in range(trials)]
    pairs = list(zip(folds.train, folds.valid))

    def fit(job):
        t, f = job
        p, (tr, va) = params[t], pairs[f]
        model = pipeline(_gbt_params(p), features, spec.seed, spec.max_iter, True).fit(with_weight(tr, p["positive_weight"]))
        s = checkpoint(probability(model, va).select("client_id", F.col(LABEL).alias("label"), "score"))
        return best_f1(s, grid), s

    # Trials are drawn up front in order, so every (trial, fold) fit is
    # independent and all of them run side by side.
    res = in_parallel(fit, [(t, f) for t in range(trials) for f in range(len(pairs))], spec.parallelism)
    rows, best, best_scores = [], None, None
    for t, p in enumerate(params):
        mine = res[t * len(pairs):(t + 1) * len(pairs)]
        f1s, scores = [r[0] for r in mine], [r[1] for r in mine]
        mean_f1 = float(np.mean(f1s))
        rows.append((t, p["stepSize"], int(p["maxDepth"]), int(p["minInstancesPerNode"]), p["subsamplingRate"],
                     p["featureSubset"], p["positive_weight"], mean_f1))
        if best is None or mean_f1 > best[1]:
            best, best_scores = (p, mean_f1), scores
    pooled = best_scores[0]
    for s in best_scores[1:]:
        pooled = pooled.unionByName(s)
    return rows, best[0], pooled


TRIAL_SCHEMA = ("trial int, learning_rate double, max_depth int, min_rows_per_leaf int, subsample double, "
                "feature_subsample double, positive_weight double, mean_best_f1 double")


def trials_frame(spark, rows) -> DataFrame:
    df = spark.createDataFrame(rows, TRIAL_SCHEMA)
    best = max(rows, key=lambda r: (r[-1], -r[0]))[0] if rows else None
    return df.withColumn("best", F.col("trial") == F.lit(best))


@dataclass
class Bundle:
    """A trained model with its threshold, feature order, metrics and settings."""

    model: PipelineModel
    threshold: float
    features: list
    metrics: dict = field(default_factory=dict)
    params: dict = field(default_factory=dict)
    score_range: tuple = (None, None)

    def save(self, path: str) -> None:
        self.model.write().save(os.path.join(path, "model"))
        meta = {"threshold": self.threshold, "features": self.features, "metrics": self.metrics,
                "params": self.params, "score_range": list(self.score_range)}
        from pyspark.sql import SparkSession
        SparkSession.getActiveSession().createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.json(
            os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark, path: str) -> "Bundle":
        model = PipelineModel.load(os.path.join(path, "model"))
        meta = json.loads(spark.read.json(os.path.join(path, "meta")).first().meta)
        return cls(model, meta["threshold"], meta["features"], meta["metrics"], meta["params"],
                   tuple(meta.get("score_range", (None, None))))


def rescale(scored: DataFrame, score: str, threshold: float, key: str = "client_id") -> DataFrame:
    """Min-max rescale over the frame; flag rescaled >= threshold mapped onto
    the same scale (constant scores stay unscaled)."""
    mm = scored.agg(F.min(score).alias("lo"), F.max(score).alias("hi"))
    j = scored.crossJoin(F.broadcast(mm))
    s, lo, hi = F.col(score), F.col("lo"), F.col("hi")
    const = hi == lo
    scaled = F.when(const, s).otherwise((s - lo) / (hi - lo))
    t = F.when(const, F.lit(threshold)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.lit(threshold) - lo) / (hi - lo))))
    return j.withColumn("churn_risk_score", scaled).withColumn("predicted_churn", (scaled >= t).cast("int")).drop("lo", "hi")


def score_with(bundle: Bundle, features: DataFrame) -> DataFrame:
    """Raw probability, rescaled score and flag per client. Feature columns
    are bound by name; a missing one is an error, extras are ignored."""
    missing = [c for c in bundle.features if c not in features.columns]
    if missing:
        raise ValueError(f"feature table lacks {missing}")
    x = features.select("client_id", *[F.col(c).cast("double").alias(c) for c in bundle.features])
    p = probability(bundle.model, x, "churn_probability").select("client_id", "churn_probability")
    return rescale(p, "churn_probability", bundle.threshold).select(
        "client_id", "churn_probability", "churn_risk_score", "predicted_churn")


def fit_fixed(features: DataFrame, spec: ModelSpec) -> Bundle:
    """One fit with the settings' own parameters, without a search. Churners weigh together
    ``minority_ratio`` times as much as the rest, and never less than their number."""
    rows = features.select(*[F.col(c).cast("double").alias(c) for c in FEATURES], F.col(LABEL).cast("int").alias(LABEL))
    n = rows.agg(F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg")).first()
    weight = max(1.0, spec.minority_ratio * n.neg / max(n.pos, 1))
    model = pipeline(spec.params, FEATURES, spec.seed, spec.max_iter, True).fit(with_weight(rows, weight))
    return Bundle(model, 0.5, list(FEATURES), params={"positive_weight": weight})


@dataclass
class TrainingRun:
    bundle: Bundle
    split: DataFrame
    trials: DataFrame
    scores: DataFrame
    path: str


def train_churn_model(features: DataFrame, spec: ModelSpec = ModelSpec(), path: str | None = None) -> TrainingRun:
    """Split, tune, threshold, fit, evaluate, save and score.

    Test rows never reach fitting or oversampling; the threshold is chosen on
    the pooled validation scores of the best trial.
    """
    spark = features.sparkSession
    feats = features.select("client_id", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                            F.col(LABEL).cast("int").alias(LABEL))
    split = checkpoint(stratified_split(feats, LABEL, spec.test_share, spec.seed))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    folds = prepare_folds(train, spec)
    rows, best, pooled = search(folds, spec, spec.trials)
    sweep = MT.threshold_sweep(pooled, MT.threshold_grid(*spec.final_grid))
    thr = MT.best_threshold(sweep).first()
    parts = checkpoint(stratified_split(train, LABEL, spec.stopping_share, spec.seed + 1))
    over = oversample_minority(parts.where(F.col("split") == "train").drop("split"), FEATURES, LABEL, spec.minority_ratio, spec.neighbours, spec.seed)
    stopping = parts.where(F.col("split") == "test").drop("split")
    weighted = [with_weight(rows, best["positive_weight"]) for rows in (over, stopping)]
    model, _ = fit_with_patience(*weighted, _gbt_params(best), spec.seed, spec.most_trees, spec.most_trees)
    ts = checkpoint(probability(model, test).select(F.col(LABEL).alias("label"), "score"))
    metrics = ranking_metrics(ts)
    conf = MT.confusion(ts, float(thr.threshold)).first().asDict()
    metrics.update({k: int(v) for k, v in conf.items()})
    metrics["validation_f1"] = float(thr.f1)
    metrics["train_rows"] = parts.where(F.col("split") == "train").count()
    bundle = Bundle(model, float(thr.threshold), list(FEATURES), metrics,
                    {k: float(v) for k, v in best.items()})
    if path is None:
        path = os.path.join(ensure_checkpoint_dir(spark), f"churn-model-{uuid.uuid4().hex[:12]}")
    bundle.save(path)
    scores = score_with(bundle, features)
    return TrainingRun(bundle, split, trials_frame(spark, rows), scores, path)


# ---------------------------------------------------------------------------
# Tree structure, importance and Shapley attributions.


def tree_nodes(model: PipelineModel, path: str) -> DataFrame:
    """The saved node table of the boosted trees with tree weights:
    (tree, weight, id, left, right, feature, threshold, value, cover, gain)."""
    from pyspark.sql import SparkSession
    s = SparkSession.getActiveSession()
    gbt = model.stages[-1]
    gpath = os.path.join(path, "gbt")
    gbt.write().overwrite().save(gpath)
    data = s.read.parquet(os.path.join(gpath, "data"))
    # Tree metadata rows are (tree id, tree params as JSON, tree weight).
    weights = s.read.parquet(os.path.join(gpath, "treesMetadata")).select(
        F.col("_1").alias("treeID"), F.col("_3").alias("weights"))
    n = data.select("treeID", F.col("nodeData.*"))
    return n.join(weights, "treeID").select(
        F.col("treeID").alias("tree"), F.col("weights").alias("weight"), F.col("id"),
        F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("feature"),
        F.try_element_at(F.col("split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"),
        F.col("prediction").alias("value"), F.try_element_at(F.col("impurityStats"), F.lit(1)).alias("cover"),
        F.col("gain"))


def importance(nodes: DataFrame, features=FEATURES, baseline=10) -> DataFrame:
    spark = nodes.sparkSession
    splits = nodes.where(F.col("left") >= 0).groupBy("feature").agg(
        F.sum("gain").alias("total_gain"), F.count(F.lit(1)).alias("split_count"))
    names = spark.createDataFrame([(i, f, "baseline" if i < baseline else "added") for i, f in enumerate(features)],
                                  "feature_idx int, feature string, group string")
    j = names.join(splits.withColumnRenamed("feature", "feature_idx"), "feature_idx", "left")
    from pyspark.sql import Window
    w = Window.orderBy(F.col("total_gain").desc(), "feature")       # twenty rows
    j = j.select("feature", "group", F.coalesce("total_gain", F.lit(0.0)).alias("total_gain"),
                 F.coalesce("split_count", F.lit(0)).cast("bigint").alias("split_count"))
    return j.withColumn("gain_rank", F.row_number().over(w).cast("int"))


@dataclass
class LeafPaths:
    """All leaves of an ensemble as arrays. On its path, a leaf splits on some features; each of them
    bounds the value (``low`` < x <= ``high``) and has a ``share``: how much of the
    training rows goes this way where the value isn't known. Shorter paths are filled up with
    features that change nothing."""

    value: np.ndarray    # (leaves,), with the tree's weight
    feature: np.ndarray  # (leaves, longest path)
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, nodes: pd.DataFrame) -> "LeafPaths":
        leaves = []
        for _, tree in nodes.groupby("tree"):
            rows = {int(r.id): r for r in tree.itertuples()}
            open_ = [(rows[0], {})]
            while open_:
                node, path = open_.pop()
                if node.left < 0:
                    leaves.append((node.weight * node.value, path))
                    continue
                for side, below in (("low", rows[int(node.right)]), ("high", rows[int(node.left)])):
                    low, high, share = path.get(int(node.feature), (-np.inf, np.inf, 1.0))
                    low, high = (max(low, node.threshold), high) if side == "low" else (low, min(high, node.threshold))
                    open_.append((below, path | {int(node.feature): (low, high, share * below.cover / node.cover)}))
        width = max([1, *(len(path) for _, path in leaves)])
        filled = [[(f, *bounds) for f, bounds in path.items()] + [(0, -np.inf, np.inf, 1.0)] * (width - len(path)) for _, path in leaves]
        table = np.array(filled, float).reshape(len(leaves), width, 4)
        return cls(np.array([v for v, _ in leaves], float), table[..., 0].astype(int), *np.moveaxis(table[..., 1:], 2, 0))

    @property
    def mean(self) -> float:
        """The ensemble's value when no feature is known."""
        return float((self.value * self.share.prod(1)).sum())

    def attributions(self, x: np.ndarray, cells: int = 1 << 22) -> np.ndarray:
        """Path-dependent tree Shapley values of each row and feature.

        A leaf gives feature f its value times (met - share) times the mean, over all orders of the other
        features, of the product of ``met`` for those before f and ``share`` for those after. That mean is the
        integral over t in (0, 1) of the product of (1 - t) share + t met: a polynomial, so a
        few Gauss points give it exactly."""
        points, weights = np.polynomial.legendre.leggauss(self.feature.shape[1] // 2 + 1)
        out = np.zeros(x.shape)
        leaves = max(1, cells // max(1, self.feature.shape[1] * len(x)))
        for at in range(0, len(self.value), leaves):
            feature, low, high, share = (a[at:at + leaves] for a in (self.feature, self.low, self.high, self.share))
            known = x[:, feature]
            change = ((known > low) & (known <= high)) - share
            inner = np.zeros(change.shape)
            for t, weight in zip((points + 1) / 2, weights / 2):
                terms = share + t * change
                inner += weight * terms.prod(2, keepdims=True) / terms
            parts = (change * inner * self.value[at:at + leaves, None]).reshape(len(x), -1)
            out += parts @ (feature.reshape(-1, 1) == np.arange(x.shape[1]))
        return out


def shapley_frame(features: DataFrame, nodes: DataFrame, feature_names=FEATURES, key: str = "client_id") -> DataFrame:
    """Per client and feature, the tree Shapley value of the log-odds margin
    (Spark's probability is sigmoid(2 * margin)), plus 'expected_value'.
    The trees are small and go to every task; clients are processed in Arrow
    batches."""
    names = list(feature_names)
    paths = features.sparkSession.sparkContext.broadcast(LeafPaths.of(nodes.toPandas()))

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                values = paths.value.attributions(rows[names].to_numpy(dtype=float))
                values = np.column_stack([2.0 * values, np.full(len(rows), 2.0 * paths.value.mean)])
                yield pd.DataFrame({key: np.repeat(rows[key].to_numpy(), len(names) + 1),
                                    "feature": np.tile([*names, "expected_value"], len(rows)), "attribution": values.ravel()})

    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("feature", T.StringType()),
                           T.StructField("attribution", T.DoubleType())])
    return features.select(key, *[F.col(c).cast("double").alias(c) for c in names]).mapInPandas(run, schema)


def margins(model: PipelineModel, features: DataFrame, key: str = "client_id") -> DataFrame:
    """The model's log-odds (twice the boosted margin) per client."""
    s = model.transform(features.select(key, *[F.col(c).cast("double").alias(c) for c in FEATURES]))
    return s.select(key, (2.0 * vector_to_array("rawPrediction")[1]).alias("log_odds"))
