"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest vertex that each linked vertex can reach.

    ``links`` has two long columns ``a`` and ``b``, in any direction, repeated
    or not. Returns ``vertex, component`` for every vertex with a link to
    another one that isn't the smallest of its component. Large and small
    stars alternate: each pass joins every vertex's neighbours to the smallest
    of them, and the passes needed grow with the logarithm of the longest path.
    """
    edges = stored(_down(links.select("a", "b")), "links")
    state = None
    while state != (state := _state(edges)):
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller vertex."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))
    return _down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    below = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _down(below.union(least))
