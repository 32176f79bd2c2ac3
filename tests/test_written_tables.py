"""What the jobs write: whole tables, readable where they lie, and no repeats after a second run."""

from __future__ import annotations

import os
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from riverbank.config import FEATURES, ModelSpec
from riverbank.operators import model as MD
from riverbank.plans import decisions, features, ingest, model, policy
from riverbank.sources.sinks import stored
from riverbank.sources.tables import RAW_COLUMNS, files_version, read_raw_csv

JOBS = {
    "typed_holders": (ingest.typed_holders, None),
    "typed_products": (ingest.typed_products, None),
    "typed_transactions": (ingest.typed_transactions, "month="),
    "typed_balances": (ingest.typed_balances, None),
    "typed_contacts": (ingest.typed_contacts, None),
    "features_raw": (features.churn_features_raw, None),
    "features_clean": (features.churn_features_clean, None),
    "features_enhanced": (features.churn_features_enhanced, None),
    "monthly_feature_snapshots": (features.monthly_feature_snapshots, "ref_date="),
    "decision_log": (decisions.decision_log_append, "month="),
    "policy": (policy.policy_learning_run, None),
}


def table_folder(df, name: str) -> str:
    path = unquote(df.inputFiles()[0])
    head, tail = path.split(f"/{name}/version-")
    return f"{head}/{name}/version-{tail.split('/')[0]}"


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_writes_what_it_returns(spark, odd, name):
    job, partition = JOBS[name]
    first, second = job(spark, odd), job(spark, odd)
    folders = [table_folder(df, name) for df in (first, second)]
    assert folders[0] != folders[1]
    n = first.count()
    for folder in folders:
        written = spark.read.parquet(folder)
        assert written.count() == n and set(first.columns) <= set(written.columns)
    if partition:
        assert any(f"/{partition}" in f for f in first.inputFiles())


def test_a_version_is_never_overwritten(spark, tmp_path):
    one = stored(spark.range(3), "numbers", out_dir=str(tmp_path))
    two = stored(spark.range(5), "numbers", out_dir=str(tmp_path))
    assert (one.count(), two.count()) == (3, 5)
    empty = stored(spark.range(0), "none", out_dir=str(tmp_path))
    assert empty.dtypes == [("id", "bigint")] and empty.isEmpty()


def test_files_version_follows_the_files(spark, tmp_path):
    base = str(tmp_path)
    spark.range(3).write.parquet(f"{base}/t.parquet")
    before = files_version(spark, base, ["t"])
    assert files_version(spark, base, ["t"]) == before
    spark.range(3).write.mode("append").parquet(f"{base}/t.parquet")
    assert files_version(spark, base, ["t"]) != before


def test_files_version_lists_files_without_reading_rows(spark, tmp_path):
    base = str(tmp_path)
    spark.range(3).write.parquet(f"{base}/t.parquet")
    before = files_version(spark, base, ["t"])
    spark.range(0).write.mode("append").parquet(f"{base}/t.parquet")
    assert files_version(spark, base, ["t"]) != before


def test_csv_export_reads_like_the_parquet_one(spark, odd, tmp_path):
    """Reordered and extra columns do not matter; empty cells and the named null tokens are null."""
    path = str(tmp_path / "holders.csv")
    names = RAW_COLUMNS["account_holders"]
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(["extra", *reversed(names)]) + "\n")
        f.write('1,"RETAIL, NORTH",7,YES,3/7/2019/,40,C00000000001\n')
        f.write("2,NULL,,YES ,n/a,NULL,C00000000002\n")
    rows = read_raw_csv(spark, path, "account_holders", null_tokens=("NULL",)).orderBy("client_id").collect()
    assert rows[0].asDict() == dict(zip(names, ["C00000000001", "40", "3/7/2019/", "YES", "7", "RETAIL, NORTH"]))
    assert rows[1].asDict() == dict(zip(names, ["C00000000002", None, "n/a", "YES ", None, None]))
    with pytest.raises(ValueError):
        read_raw_csv(spark, path, "bank_products")


def test_saved_model_scores_the_same(spark, tmp_path):
    rows = spark.range(80).select(
        F.format_string("C%02d", "id").alias("client_id"), (F.col("id") % 4 == 0).cast("int").alias("churned"),
        *[((F.col("id") * (i + 3)) % 11).cast("double").alias(f) for i, f in enumerate(FEATURES)])
    bundle = MD.fit_fixed(rows, ModelSpec(max_iter=3))
    path = os.path.join(str(tmp_path), "bundle")
    bundle.save(path)
    loaded = MD.Bundle.load(spark, path)
    assert (loaded.threshold, loaded.features, loaded.params) == (bundle.threshold, bundle.features, bundle.params)
    assert MD.score_with(loaded, rows).exceptAll(MD.score_with(bundle, rows)).isEmpty()
    with pytest.raises(ValueError):
        MD.score_with(loaded, rows.drop(FEATURES[3]))


def test_models_share_one_feature_table(spark, small):
    first = model.features(spark, small)
    assert model.features(spark, small).inputFiles() == first.inputFiles()
