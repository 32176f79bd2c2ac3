"""Ranks, running sums and quantiles with null groups, ties and one hot value, and what builds on them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbank.operators import ranking
from riverbank.operators.policy import ContextScaler


@pytest.fixture()
def rows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 50)  # several ranges, as large inputs have
    data = [(i, None if i % 10 == 0 else "ab"[i % 2], 1.0 if i % 3 else float(i % 7)) for i in range(600)]
    return data, spark.createDataFrame(data, "id long, g string, x double")


def test_ranks_keep_null_groups_and_split_ties(rows):
    data, df = rows
    found = {r["id"]: (r["rank"], r["n"]) for r in ranking.ordinal_rank(df, ["x", "id"], ["g"]).collect()}
    assert len(found) == 600
    for group in (None, "a", "b"):
        own = sorted((x, i) for i, g, x in data if g == group)
        assert [found[i] for _, i in own] == [(k + 1, len(own)) for k in range(len(own))]


def test_ranks_of_many_small_groups(rows):
    _, df = rows
    found = ranking.ordinal_rank(df.withColumn("g", F.expr("id div 7")), ["id"], ["g"])
    assert sorted((r["id"], r["rank"]) for r in found.collect()) == [(i, i % 7 + 1) for i in range(600)]


def test_quantiles_match_numpy(rows):
    data, df = rows
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    assert np.allclose(ranking.exact_quantiles(df, "x", probs), np.quantile([x for _, _, x in data], probs))
    for r in ranking.grouped_quantiles(df, "g", "x", probs).collect():
        assert np.isclose(r["q"], np.quantile([x for _, g, x in data if g == r["g"]], r["p"]))
    assert ranking.exact_quantiles(df.where("false"), "x", [0.5]) == [None]


def test_new_rows_rank_by_value_whatever_the_join(spark):
    fitted = spark.range(101).select(F.col("id").cast("double").alias("x"))
    new = spark.createDataFrame([(k, float(v)) for k, v in enumerate([-5, 0, 50, 50, 100, 900])], "client_id long, depth double")
    scaler = ContextScaler({}, {}, fitted, fitted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit in ("-1", before):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            found = {r["client_id"]: r["rank"] for r in scaler.rank_new(new.repartition(4), "depth", fitted, "rank").collect()}
            assert found == {0: 0.0, 1: 0.0, 2: 0.5, 3: 0.5, 4: 1.0, 5: 1.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
