"""The decision log: one row per retention decision, with its context,
logged action, matured outcome and the expected reward of every action."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.functions.columns import month_start


def decisions(log: DataFrame) -> DataFrame:
    """One row per decision: a replayed decision (same id) is a copy and
    counts once. Adds ``month``, the first day of the decision month."""
    return log.dropDuplicates(["decision_id"]).withColumn("month", month_start("reference_date"))


def decision_months(dec: DataFrame) -> DataFrame:
    """Distinct decision months with their zero-based position ``m``.
    Months are calendar months, so this table is small at any data size."""
    months = dec.select("month").distinct()
    from pyspark.sql import Window
    return months.withColumn("m", (F.row_number().over(Window.orderBy("month")) - 1).cast("int"))


def with_month_index(dec: DataFrame) -> DataFrame:
    return dec.join(F.broadcast(decision_months(dec)), "month")


def last_periods(dec: DataFrame, n: int = 6) -> DataFrame:
    """Decisions in the ``n`` latest distinct months, with ``m``."""
    months = decision_months(dec)
    total = months.count()
    keep = months.where(F.col("m") >= total - n)
    return dec.join(F.broadcast(keep), "month")


def catalog_actions(catalog: DataFrame) -> list[str]:
    """Catalog actions in tie-break order (the catalog is a handful of rows)."""
    return [r.action for r in catalog.orderBy("action_idx").select("action").collect()]


def expected_reward_array(actions: list[str]):
    """The log's ``er_<action>`` columns as an array in catalog order."""
    return F.array(*[F.col(f"er_{a}") for a in actions])


def pick(actions: list[str], idx_col):
    """Action name at a 1-based position of the catalog order."""
    return F.element_at(F.array(*[F.lit(a) for a in actions]), idx_col)


def best_of(actions: list[str], values):
    """(action, value) of the largest value; the first action wins a tie."""
    pos = F.array_position(values, F.array_max(values)).cast("int")
    return pick(actions, pos), F.element_at(values, pos)
