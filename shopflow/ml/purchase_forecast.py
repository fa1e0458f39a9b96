"""Forecast early in a session whether a purchase will still follow.

The features of a session are taken from its first minutes only, so nothing that happens later can
change its forecast. Shoppers, not sessions, are split into parts: a model is never tested on people
it has learned from.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import behavior_is, utc_hour, utc_weekday
from shopflow.ml.selection import SPLIT_PARTS, SPLIT_SEED, SPLIT_WEIGHTS
from shopflow.operators.sampling import weighted_split

OBSERVED_SECONDS = 300
BEHAVIORS = ("pv", "cart", "fav", "buy")
KEYS = ["user_id", "session_no"]


def session_examples(rows: DataFrame, observed_seconds: int = OBSERVED_SECONDS, seed: int = SPLIT_SEED) -> DataFrame:
    """``(user_id, session_no, part, bought_later, features)`` for every session of ``rows``, the log with session
    numbers. ``rows`` is read twice, so it should be a written table."""
    starts = rows.groupBy(*KEYS).agg(F.min("ts").alias("start_ts"))
    timed = rows.join(starts, KEYS).withColumn("_after", F.col("ts") - F.col("start_ts"))
    seen = F.col("_after") <= observed_seconds
    counts = [F.count_if(seen & behavior_is(b)).alias(b) for b in BEHAVIORS]
    sums = timed.groupBy(*KEYS, "start_ts").agg(
        F.max((~seen & behavior_is("buy")).cast("int")).alias("bought_later"),
        *counts,
        F.count_if(seen).alias("steps"),
        # The largest of structs makes Spark sort the rows and sum up one session after another. In a hash table,
        # the sketches below would take kilobytes for every session of a task at once.
        F.max(F.when(seen, F.struct("_after")))["_after"].alias("last_step"),
        F.max(F.when(seen & ~behavior_is("pv"), F.col("_after"))).alias("last_other"),
        # Sketches take the same memory however long a session is.
        F.approx_count_distinct(F.when(seen, F.col("item_id")), 0.02).alias("items"),
        F.approx_count_distinct(F.when(seen, F.col("category_id")), 0.02).alias("categories"),
    )
    numbers = [*BEHAVIORS, "steps", "last_step", "items", "categories"]
    features = [F.col(c).cast("double") for c in numbers]
    features += [F.coalesce(F.col("last_other").cast("double"), F.lit(-1.0)), utc_hour("start_ts").cast("double"), utc_weekday("start_ts").cast("double")]
    examples = sums.select(*KEYS, F.coalesce("bought_later", F.lit(0)).alias("bought_later"), array_to_vector(F.array(*features)).alias("features"))
    return weighted_split(examples, SPLIT_WEIGHTS, "user_id", seed=seed, labels=SPLIT_PARTS)


def fit(examples: DataFrame, seed: int = SPLIT_SEED) -> GBTClassificationModel:
    """Boosted trees fitted on the training part."""
    trees = GBTClassifier(labelCol="bought_later", maxIter=20, maxDepth=4, stepSize=0.2, seed=seed)
    return trees.fit(examples.where("part = 'train'"))


def forecast(model: GBTClassificationModel, examples: DataFrame) -> DataFrame:
    """``examples`` with the ``probability`` that a purchase follows, without their features."""
    scored = model.transform(examples)
    return scored.select(*KEYS, "part", "bought_later", vector_to_array("probability")[1].alias("probability"))
