"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged


def _lowest(links: DataFrame) -> DataFrame:
    """Smallest neighbour of each node, or the node itself. Stored, so that the
    join with it can be split at nodes with very many links."""
    low = links.groupBy("node").agg(F.least("node", F.min("peer")).alias("low"))
    return staged(low, "component-lows")


def _digest(links: DataFrame) -> tuple:
    mark = F.xxhash64("node", "peer")
    return tuple(links.agg(F.count("*"), F.bit_xor(mark), F.min(mark), F.max(mark)).first())


def components(links: DataFrame, one: str, other: str) -> DataFrame:
    """(node, component) for each id found in a link; the component is its smallest id.

    Rounds of the large-star and small-star steps: each node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour,
    until every node hangs on its component's smallest id. The number of
    rounds grows with the logarithm of the longest chain.
    """
    current = staged(
        links.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("node"), F.least(one, other).alias("peer"))
        .distinct(),
        "component-links",
    )
    before = _digest(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("peer").alias("node"), F.col("node").alias("peer")))
        large = staged(
            both.join(_lowest(both), "node")
            .where("peer > node")
            .select(F.col("peer").alias("node"), F.col("low").alias("peer"))
            .distinct(),
            "component-large",
        )
        small = large.join(_lowest(large), "node")
        current = staged(
            small.select(F.col("peer").alias("node"), F.col("low").alias("peer"))
            .unionByName(small.select("node", F.col("low").alias("peer")))
            .where("node != peer")
            .distinct(),
            "component-links",
        )
        after = _digest(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("peer").alias("node"), F.col("peer").alias("component")).distinct()
    return current.select("node", F.col("peer").alias("component")).unionByName(roots)
