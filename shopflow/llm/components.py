"""Connected components of a link table, computed by Spark joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.inputs import keep


def connected_components(links: DataFrame, spark: SparkSession) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is its smallest node.

    Alternates two rewrites until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. Each round halves long chains, so rounds grow with
    the logarithm of the longest path. Every round is written to the shared folder; no neighbour
    list is ever gathered in one task. An empty table gives an empty result.
    """
    edges = keep(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).filter("hi != lo").distinct(),
        spark,
        "components",
    )
    state = _checksum(edges)
    while state[0]:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.filter("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo"))
        edges = larger.filter("hi != lo").distinct()
        least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = edges.join(least, "hi").select(
            F.explode(
                F.array(
                    F.struct(F.col("hi").alias("hi"), F.col("least").alias("lo")),
                    F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")),
                )
            ).alias("e")
        )
        edges = keep(smaller.select("e.*").filter("hi != lo").distinct(), spark, "components")
        before, state = state, _checksum(edges)
        if before == state:
            break
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots).distinct()


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))
    ).first()
    return tuple(row)
