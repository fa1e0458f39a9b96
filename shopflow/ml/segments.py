"""Segments of shoppers with similar behavior, by k-means over their counts of actions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.sources.storage import materialize

COUNTS = ["pv_count", "buy_count", "cart_count", "fav_count"]
STARTS = 4


def user_segments(spark: SparkSession, profiles: DataFrame, scratch: str, k: int = 5, seed: int = 7) -> DataFrame:
    """``(user_id, segment)`` for every row of ``profiles``, with segments 1 to ``k``.

    Counts are compared by their logarithm, centered and scaled over all users; a count that is the same for
    everyone says nothing. Users of equal counts are fitted as one point with their number as its weight,
    so they share a segment and the fit does not grow with the number of users. Of several starts, the
    tightest segments are taken. ``profiles`` is read several times, so it should be a written table.
    """
    logs = [F.log1p(c) for c in COUNTS]
    spread = profiles.agg(*[F.avg(c) for c in logs], *[F.stddev_samp(c) for c in logs]).first()
    scaled = [(c - F.lit(m)) / F.lit(s) if s else F.lit(0.0) for c, m, s in zip(logs, spread[:4], spread[4:], strict=True)]
    points = profiles.groupBy(*COUNTS).agg(F.count(F.lit(1)).cast("double").alias("users"))
    # In a fixed order, so that the same users always give the same segments.
    points = points.withColumn("features", array_to_vector(F.array(*scaled))).repartition(*COUNTS).sortWithinPartitions(*COUNTS)
    points = materialize(points, spark, f"{scratch}/points")
    if points.count() <= k:
        # So few different users are segments of their own.
        placed = points.select(*COUNTS, F.row_number().over(Window.orderBy(*COUNTS)).alias("segment"))
        return profiles.join(placed, COUNTS).select("user_id", "segment")
    fits = [KMeans(k=k, seed=seed + i, weightCol="users", maxIter=100, tol=1e-6).fit(points) for i in range(STARTS)]
    best = min(fits, key=lambda m: m.summary.trainingCost)
    placed = best.transform(points).select(*COUNTS, (F.col("prediction") + 1).alias("segment"))
    return profiles.join(placed, COUNTS).select("user_id", "segment")
