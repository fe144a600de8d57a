"""Connected components of an edge table, computed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.llm.storage import StagedTables


def components(edges: DataFrame, tables: StagedTables) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has integer columns ``a`` and ``b``. Returns (node, root) for all
    nodes but the roots themselves. Rounds of large-star and small-star
    contraction rewrite the edge table until every edge points at its root;
    their number grows with the logarithm of the longest path.
    """
    edges = tables.keep(edges.where("a <> b").select("a", "b").distinct())
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = tables.keep(
            both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        )
        large = tables.keep(
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        # Every edge now leads from a node to a smaller one.
        lowest = tables.keep(large.groupBy("a").agg(F.min("b").alias("low")))
        edges = tables.keep(
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
