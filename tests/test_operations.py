"""Decision logs that grow, and online updates against the plain loop."""

from __future__ import annotations

import datetime as dt

import numpy as np
from riverbank.plans.decisions import append_months


def test_months_are_appended_with_their_repeats(spark, tmp_path):
    days = [dt.date(2025, 1, 31), dt.date(2025, 1, 31), dt.date(2025, 3, 1), dt.date(2025, 2, 1)]
    log = spark.createDataFrame([(i // 2, d) for i, d in enumerate(days)], "decision_id long, reference_date date")
    path = str(tmp_path / "log")
    assert append_months(log, path).exceptAll(log).isEmpty() and append_months(log, path).count() == 8
    assert {r.month.month for r in spark.read.parquet(path).select("month").distinct().collect()} == {1, 2, 3}
