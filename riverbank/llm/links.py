"""Groups of linked items, found with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label linked items: ``edges`` (a, b: long) becomes one row (item,
    component) per item that has a link to another item, where ``component`` is the smallest
    item reachable.

    Every round hangs the larger neighbours of an item, then the smaller ones,
    on its smallest neighbour, until each group is a star around its smallest
    item. The number of rounds grows with the logarithm of a group's size. Each
    round is written to the shared checkpoint folder, so a lost executor costs
    one round, and no item's neighbours are ever collected in one place.
    """
    edges = checkpoint(
        edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    while True:
        both = edges.unionAll(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("at", "to")
        least = both.groupBy("at").agg(F.least(F.min("to"), F.first("at")).alias("root"))
        larger = both.where("to > at").join(least, "at").select(F.col("to").alias("hi"), F.col("root").alias("lo"))
        larger = checkpoint(larger.where("hi <> lo").distinct())
        least = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        joined = larger.join(least, "hi")
        smaller = joined.select(F.col("lo").alias("hi"), F.col("root").alias("lo")).where("hi <> lo")
        new = checkpoint(smaller.unionAll(least.select("hi", F.col("root").alias("lo"))).distinct())
        roots = new.select(F.col("lo").alias("root")).distinct()
        if new.join(roots.withColumnRenamed("root", "hi"), "hi", "left_semi").isEmpty() and new.groupBy("hi").count().where("count > 1").isEmpty():
            return new.select(F.col("hi").alias("item"), F.col("lo").alias("component")).unionAll(
                roots.select(F.col("root").alias("item"), F.col("root").alias("component")))
        edges = new
