"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``, both long; a component is its smallest node.

    Each round hangs the neighbours of every node on the smallest of them, first the larger
    neighbours, then the smaller ones.  Trees become stars that way, and the number of rounds grows
    with the logarithm of the longest chain.  A round's links are written to the shared folder,
    never gathered.  Nodes linked only to themselves are components of their own; links with a
    null end are ignored.
    """
    known = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a is not null and b is not null")
    current = materialize(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(current)
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b >= a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        hung = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = materialize(hung.union(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, state = state, _state(current)
        if state == before:
            return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    """A count and a hash sum of the links, which stay the same once no link moves."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())
