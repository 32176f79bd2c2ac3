"""The backtest, the off-policy estimates and the contact plan against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import os
import random
from bisect import bisect_left

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riverbank.operators.economics import TREATMENT_BANDS, relationship_depth
from riverbank.operators.off_policy import contact_plan
from riverbank.operators.policy import ramp_selection
from riverbank.plans import policy
from riverbank.plans.decisions import load

ACTIONS = ["no_action", "push_notification", "email", "call"]


@pytest.fixture(scope="module")
def log(spark, data_root):
    """A log of 1,200 decisions, so that every action is fitted in time: each decision twice, under two ids."""
    dec, catalog = load(spark, os.path.join(data_root, "sf0.01"))
    twice = dec.withColumn("copy", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("decision_id", F.col("decision_id") * 2 + F.col("copy"))
    return twice.withColumn("age", F.col("age") + F.col("copy")).drop("copy").cache(), catalog


def _rank(values, ids, new_values, new_ids):
    fitted = sorted(zip(values, ids))
    return np.minimum(1, np.array([bisect_left(fitted, x) for x in zip(new_values, new_ids)]) / max(len(fitted) - 1, 1))


def test_contact_plan_equals_a_loop_over_each_client(spark):
    rng = random.Random(4)
    start = dt.date(2025, 1, 1)
    since = [(f"c{c}", a, start + dt.timedelta(rng.choice([-5, 40]))) for c in range(12) for a in ACTIONS[1:] if rng.random() < 0.8]
    rows = [(i, f"c{rng.randrange(12)}", start + dt.timedelta(rng.randrange(200)), [float(rng.randrange(4)) for _ in ACTIONS]) for i in range(2000)]
    options = spark.createDataFrame(rows, "decision_id long, client_id string, reference_date date, predicted array<double>")
    found = {r.decision_id: (r.action, r.blocked) for r in contact_plan(
        options, spark.createDataFrame(since * 2, "client_id string, action string, allowed_since date"), ACTIONS).collect()}
    allowed, last, expected = {(c, a): d for c, a, d in since}, {}, {}
    for i, client, day, predicted in sorted(rows, key=lambda r: (r[2], r[0])):
        order = sorted(range(4), key=lambda a: (-predicted[a], a))
        may = [a for a in order if a == 0 or allowed.get((client, ACTIONS[a]), dt.date.max) <= day]
        cooling = client in last and (day - last[client]).days < 30
        pick = next(a for a in may if a != 3 or not cooling)
        if pick == 3:
            last[client] = day
        expected[i] = ACTIONS[pick], "opt_out" if may[0] != order[0] else "cooldown" if pick != may[0] else None
    assert found == expected and {b for _, b in expected.values()} == {None, "opt_out", "cooldown"}
