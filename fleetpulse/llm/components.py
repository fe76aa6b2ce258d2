"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import materialize


def _hung(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger neighbours, or the smaller ones and the node, on the smallest node in sight.

    Links go from the larger id `a` to the smaller id `b`.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    if larger:
        return (edges.join(least.withColumnRenamed("a", "b"), "b", "left")
                .select("a", F.coalesce("low", "b").alias("b")).distinct())
    return (edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b"))).filter("a <> b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in `edges` (columns a and b); component is its smallest id.

    Alternates two steps that move links towards the smallest ids, in a number of
    rounds that grows with the logarithm of the longest path. Each round is
    stored, so that a lost executor does not bring back earlier ones. Links with
    a null end or from an id to itself are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                         (F.col("a") == F.col("b")).alias("self")).filter("not self").select("a", "b").distinct()
    edges, seen = materialize(edges), None
    while True:
        # links are stored from the larger to the smaller id
        edges = materialize(_hung(_hung(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
