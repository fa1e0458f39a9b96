"""Importance of items by the movement of shoppers between them (a damped random walk)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.storage import materialize

DAMPING = 0.85
HOPS_PER_TABLE = 8


def _reaches(damping: float) -> list[float]:
    """How far each hop of a table goes, as a multiple of the way to the flow from the value before the last.

    The first and the last hop follow the flow alone, the last to tell how far the values still change.
    """
    found = [1.0, 1 / (1 - damping**2 / 2)]
    while len(found) < HOPS_PER_TABLE - 1:
        found.append(1 / (1 - damping**2 * found[-1] / 4))
    return [*found, 1.0]


def item_importance(
    spark: SparkSession, items: DataFrame, transitions: DataFrame, scratch: str, damping: float = DAMPING, tolerance: float = 2e-4
) -> DataFrame:
    """``(item_id, importance)``: the share of time that an endless walk spends on each item.

    The walk follows ``transitions`` (``item_id, next_item_id, probability``) and jumps to any item with
    probability ``1 - damping``, and always after an item without transitions. ``items`` holds every item
    and its number of ``rows``, by which the first estimate is made; without items the result is empty.

    Every item has the value 1 plus ``damping`` times what flows in. Jumps reach all items alike, so they
    only scale the values, which are divided by their sum at the end. Once no value changes by more
    than ``tolerance`` in a hop, all are within that share of their limits: what is still to come is a sum
    over the same paths that make up the values themselves. That holds for any values, so most hops
    go further than the flow alone would take them (Chebyshev iteration), which suits walks that go back
    about as often as forth. Where it does not bring the values closer faster than plain hops, these
    take over. Values are written below ``scratch`` after every few hops.
    """
    n, rows = items.agg(F.count(F.lit(1)), F.sum("rows")).first()
    # A move to itself without weight keeps items that nothing flows into, and brings their last value along.
    stay = items.select("item_id", F.col("item_id").alias("next_item_id"), F.lit(0.0).alias("probability"))
    # Cached by item for all hops; what a lost executor held is read again from the written tables.
    moves = transitions.select(stay.columns).union(stay).repartition("item_id").persist()

    def hop(values: DataFrame, reach: float) -> DataFrame:
        own = F.col("probability") == 0
        flow = values.join(moves, "item_id").groupBy(F.col("next_item_id").alias("item_id")).agg(
            (1 + damping * F.sum(F.col("value") * F.col("probability"))).alias("flow"),
            F.max(F.when(own, F.col("value"))).alias("value"),
            F.max(F.when(own, F.col("before"))).alias("before"),
        )
        further = F.col("before") + F.lit(reach) * (F.col("flow") - F.col("before"))
        return flow.select("item_id", (F.col("flow") if reach == 1 else further).alias("value"), F.col("value").alias("before"))

    try:
        first = (1 + damping / (1 - damping) * n * F.col("rows") / F.lit(rows or 1)).alias("value")
        values = items.select("item_id", first, F.lit(0.0).alias("before"))
        reaches, step, change = _reaches(damping), 0, None
        while step == 0 or (change is not None and change > tolerance):
            later = values
            for reach in reaches:
                later = hop(later, reach)
            later = materialize(later, spark, f"{scratch}/hops-{step}")
            last, (change, total) = change, later.agg(F.max(F.abs(F.col("value") - F.col("before"))), F.sum("value")).first()
            step += 1
            if last is not None and max(reaches) > 1 and change > last * damping**HOPS_PER_TABLE:
                reaches, change = [1.0] * HOPS_PER_TABLE, last
            else:
                values = later
        return values.select("item_id", (F.col("value") / F.lit(total)).alias("importance"))
    finally:
        moves.unpersist()
