"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import stored


def _toward_smallest(links: DataFrame, near: DataFrame) -> DataFrame:
    """Point every ``b`` in ``links`` (a, b) at the smallest node next to its ``a`` in ``near``."""
    smallest = stored(near.groupBy("a").agg(F.min("b").alias("low")), "smallest")
    return links.join(smallest, "a").select(F.greatest("b", "low").alias("a"),
                                            F.least("b", "low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links``, a table of node pairs (a, b).

    Returns ``id`` and ``component`` for every node with a link to another one; nulls, self-links
    and repeated links are allowed.  Links are moved in turns, first to the smallest neighbour of
    a node and then to the smallest one below it, until every node points at its root.  That takes
    a number of turns that grows with the logarithm of the longest path.  Each turn is written to
    the shared folder; a node with very many links is spread over tasks by the joins.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .filter("a > b").distinct(), "links")
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, after = None, now.select(state).first()[0]
    while after != before:
        both = now.union(now.select("b", "a"))
        # Neighbours above a node move to the smallest of the node and all its neighbours.
        nearest = both.union(now.select("b", "b"))
        spread = stored(_toward_smallest(now.select(F.col("b").alias("a"), F.col("a").alias("b")),
                                         nearest).filter("a > b").distinct(), "links")
        # Neighbours below a node, and the node itself, move to the smallest of them.
        now = stored(_toward_smallest(spread.union(spread.select("a", "a")), spread)
                     .filter("a > b").distinct(), "links")
        before, after = after, now.select(state).first()[0]
    return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
