"""Reading dates from text, feature windows, and the inputs that feature jobs of several dates share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riverbank.config import FeatureSpec
from riverbank.functions.parse import day_first_date, day_first_timestamp
from riverbank.operators.features import feature_tables, in_window
from riverbank.plans.features import shared_tables


def test_day_first_text(spark):
    texts = ["3/7/2025/", " 03/07/2025 ", "29/2/2023/", "3/7/2025//", "2025-07-03", "3/7/2025/ 9:05:00", "3/7/2025 09:5:0", "3/7/2025/ 24:00:00", "3/7/2025/ 9:05", "30/3/2025/ 2:30:00", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", day_first_date("t").alias("day"), day_first_timestamp("t").alias("time")).collect()
    day, time = dt.date(2025, 7, 3), dt.datetime(2025, 7, 3, 9, 5)
    assert {r.t: r.day for r in rows if r.day} == {"3/7/2025/": day, " 03/07/2025 ": day}
    assert {r.t: r.time for r in rows if r.time} == {"3/7/2025/ 9:05:00": time, "3/7/2025 09:5:0": time, "30/3/2025/ 2:30:00": dt.datetime(2025, 3, 30, 2, 30)}


def test_times_are_read_from_one_search_of_the_text(spark):
    texts = ["3/7/2025/ 9:05:00\n", "x 3/7/2025/ 9:05:00", "3/7/2025/  9:05:00", "3/7/12025/ 9:05:00", "\n", "", "$1", "3/7/2025/ 9:05:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", day_first_timestamp("t").alias("time")).collect()
    assert [r.t for r in rows if r.time] == texts[-1:]
    assert str(day_first_timestamp("a_column")).count("a_column") == 1


def test_window_holds_both_ends_and_mentions_its_column_once(spark):
    step, first, last = dt.timedelta(microseconds=1), dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 30, 23, 59, 59, 999999)
    spec = FeatureSpec(window_start=first, window_end=last)
    times = spark.createDataFrame([(t,) for t in (first - step, first, last, last + step, None)], "t timestamp_ntz")
    assert [r.t for r in times.where(in_window("t", spec)).orderBy("t").collect()] == [first, last]
    assert str(in_window("a_column", spec)).count("a_column") == 1


def test_dates_share_one_reading_of_the_ledger(spark, tmp_path):
    day, time = dt.date(2020, 1, 1), dt.datetime
    frames = {
        "account_holders": ([("a", 30.0, day, "YES", 5.0, "x"), ("b", 50.0, day, "NO", 7.0, "x")], "client_id string, age double, first_relationship_date date, receives_salary_at_bank string, credit_rating double, segment string"),
        "bank_products": ([("p", "a", "ACCOUNTS", day, None), ("q", "b", "LOANS", day, dt.date(2025, 12, 1))], "product_id string, client_id string, product_domain string, opening_date date, closing_date date"),
        "bank_transactions": ([(p, time(2025, m, d, 12), float(m * d), "ATM", "D") for p in "pq" for m in range(1, 13) for d in (1, 9, 28, 30) if (m, d) != (2, 30)], "product_id string, txn_time timestamp_ntz, amount double, channel string, direction string"),
        "bank_balances": ([(p, "ACCOUNT_BALANCE", dt.date(2025, m, 5), float(m * m)) for p in "pq" for m in range(1, 13)], "product_id string, balance_type string, valid_from date, balance double"),
        "bank_contacts": ([(str(m), "a", time(2025, m, 3), "Upit", "") for m in range(1, 13)], "case_id string, client_id string, created_at timestamp_ntz, case_type string, note string"),
    }
    typed = {}
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        typed[name] = spark.read.parquet(str(tmp_path / name))
    specs = [FeatureSpec.as_of(dt.date(2025, m, 1)) for m in (9, 12)]
    shared = shared_tables(typed, specs)
    assert not any(str(tmp_path) in f for df in shared.values() for f in df.inputFiles())
    for spec in specs:
        found, alone = [feature_tables(t, spec)["enhanced"].orderBy("client_id") for t in (shared, typed)]
        rounded = [F.round(F.col(c).cast("double"), 9).alias(c) for c in alone.columns if c != "client_id"]
        assert found.select("client_id", *rounded).collect() == alone.select("client_id", *rounded).collect()
