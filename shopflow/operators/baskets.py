"""Per-user time-window baskets of non-view items and frequent itemsets mined from them."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import is_non_view
from shopflow.operators.behavior import valid_actions

DAY_SECONDS = 86400
# The legacy basket width: 84,600 s (23.5 hours).
AS_WRITTEN_WIDTH_SECONDS = 84600


def time_span(df: DataFrame) -> tuple[int | None, int | None]:
    """(min ts, max ts) over valid rows, views included: one small aggregate."""
    row = valid_actions(df).agg(F.min("ts").alias("t0"), F.max("ts").alias("t1")).first()
    return row["t0"], row["t1"]


def daily_baskets(df: DataFrame, width_seconds: int = DAY_SECONDS, t0: int | None = None) -> DataFrame:
    """``(user_id, window_no, window_start, items)`` for consecutive half-open windows from ``t0``.

    ``t0`` defaults to the first valid event time (views included); the last partial window is
    kept. ``items`` are the distinct non-view items in ascending order.
    """
    if t0 is None:
        t0, _ = time_span(df)
    nv = valid_actions(df).where(is_non_view())
    if t0 is None:
        return nv.select(
            "user_id",
            F.lit(0).cast("long").alias("window_no"),
            F.lit(0).cast("long").alias("window_start"),
            F.array().cast("array<bigint>").alias("items"),
        ).limit(0)
    # ts >= t0 for every valid row, so integer division is the floor.
    window_no = ((F.col("ts") - F.lit(t0)) / F.lit(width_seconds)).cast("long")
    return (
        nv.withColumn("window_no", window_no)
        .groupBy("user_id", "window_no")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .withColumn("window_start", (F.lit(t0) + F.lit(width_seconds) * F.col("window_no")).cast("long"))
        .select("user_id", "window_no", "window_start", "items")
    )


def baskets_as_written(df: DataFrame, width_seconds: int = AS_WRITTEN_WIDTH_SECONDS) -> DataFrame:
    """Baskets over the legacy windows: both ends inclusive, trailing partial window dropped.

    Windows ``w = 0 .. D - 1`` with ``D = floor((t1 - t0) / width)`` cover
    ``[t0 + width * w, t0 + width * (w + 1)]``; a row on a boundary belongs to both windows.
    """
    t0, t1 = time_span(df)
    nv = valid_actions(df).where(is_non_view())
    if t0 is None:
        return nv.select("user_id", F.lit(0).cast("long").alias("window_no"), F.array().cast("array<bigint>").alias("items")).limit(0)
    full_windows = (t1 - t0) // width_seconds
    offset = F.col("ts") - F.lit(t0)
    w = (offset / F.lit(width_seconds)).cast("long")
    on_boundary = (F.pmod(offset, F.lit(width_seconds)) == 0) & (w > 0)
    candidates = F.when(on_boundary, F.array(w - 1, w)).otherwise(F.array(w))
    return (
        nv.withColumn("window_no", F.explode(candidates))
        .where(F.col("window_no") < F.lit(full_windows))
        .groupBy("user_id", "window_no")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.2) -> DataFrame:
    """Itemsets contained in at least ``ceil(min_support * N)`` of the ``N`` baskets.

    Mined with Spark ML's parallel FP-Growth; each basket is one transaction and items are
    returned in ascending order.
    """
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets.select("items"))
    return model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("long"))


def association_rules(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules ``antecedent -> consequent`` (one consequent item) among frequent itemsets.

    ``confidence = freq(antecedent + consequent) / freq(antecedent)``, ``lift = confidence /
    share of baskets holding the consequent`` and ``support = freq(all items) / baskets``; rules
    below ``min_confidence`` are left out. Mined with Spark ML's FP-Growth.
    """
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        baskets.select("items")
    )
    return model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.sort_array("consequent").alias("consequent"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
        F.col("support").cast("double"),
    )
