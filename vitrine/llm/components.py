"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has two columns of node ids, in either direction, repeated or
    not. Returns ``node`` and ``root``. Each round first ties the larger
    neighbours of every node to its smallest neighbour, then the smaller ones,
    until every node points at its root; the number of rounds grows with the
    logarithm of the longest path. A node with very many neighbours is handled
    by partial aggregation and a join, never as one group.
    """
    a, b = edges.columns[:2]
    links = keep(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    )
    state = _state(links)
    while True:
        links = keep(_tie_smaller(_tie_larger(links)))
        now = _state(links)
        if now == state:
            return links.union(links.select("root", "root").distinct())
        state = now


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.hash("node", "root"))).first())


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
    return (
        both.where("root > node")
        .join(least, "node")
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
        .where("node != root")
        .distinct()
    )


def _tie_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    return (
        links.join(least, "node")
        .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e"))
        .select("e.*")
        .where("node != root")
        .distinct()
    )
