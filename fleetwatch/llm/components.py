"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: for every node of ``a, b`` edges, the smallest node it reaches.

    Each round links all larger neighbours of a node to its smallest neighbour, then all smaller
    ones, until every component is a star around its smallest node. The number of rounds grows
    with the logarithm of the longest path. Loops, repeated edges and edges with a null are
    harmless; a node without any other end is not returned.
    """
    scratch = Scratch(edges.sparkSession, "components")
    stars = scratch.save(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = _digest(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        outer = _with_lowest(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        inner = _with_lowest(outer)
        joined = inner.select(F.explode(F.array(F.struct("v", "low"), F.struct(F.col("u").alias("v"), "low"))).alias("e"))
        following = scratch.save(joined.select(F.col("e.v").alias("u"), F.col("e.low").alias("v")).filter("u <> v").distinct())
        scratch.drop(stars)
        stars, after = following, _digest(following)
        if after == before:
            roots = stars.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        before = after


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """Adds ``low``, the smallest of ``u`` and all its neighbours ``v``."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("low"))
    return pairs.join(lowest, "u")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
