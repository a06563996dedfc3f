"""Connected components of a table of links, by repeated aggregation and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import written


def _with_least(edges: DataFrame) -> DataFrame:
    """Each directed edge with the least of its source and the source's neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """The ``node`` of every link with its ``root``, the smallest node that links reach from it.

    ``links`` has two columns of one type. Every pass hangs the neighbours of a
    node on the least of them, first the larger ones and then the smaller, until
    each component is a star. The number of passes grows with the logarithm of
    the longest chain, and each is written before the next.
    """
    edges = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        found = _with_least(large)
        small = found.select("a", F.col("least").alias("b")).unionByName(found.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = written(small.where("a <> b").distinct(), "links")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
