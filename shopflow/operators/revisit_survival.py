"""How long purchases stay without a revisit, with recent ones counted only while they were observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import SECONDS_PER_DAY, behavior_is
from shopflow.operators.behavior import SPAN_END, SPAN_START, valid_actions
from shopflow.operators.ordered import previous_values


def survival_curve(df: DataFrame, start: int = SPAN_START, end: int = SPAN_END, days: int = 28) -> DataFrame:
    """``(day, at_risk, revisited, survival)`` for days 1 to ``days`` after a purchase (Kaplan-Meier).

    A purchase leaves the count at its first revisit, the shopper's next later action on the item, or
    with the last whole day before ``end``. Repeated rows are purchases of their own. Without any
    purchase at risk, a day leaves the curve as it is. Rows outside ``start <= ts < end`` are left out.
    """
    pair = ["user_id", "item_id"]
    log = valid_actions(df).where((F.col("ts") >= start) & (F.col("ts") < end))
    bought = log.where(behavior_is("buy")).select(*pair).distinct()
    # Times run backwards, so that the row before is the next later second.
    seconds = log.join(bought, pair, "left_semi").groupBy(*pair, (-F.col("ts")).alias("back")).agg(F.count_if(behavior_is("buy")).alias("buys"))
    followed = previous_values(seconds, pair, ["back", "buys"]).where("buys > 0")

    observed = F.least(F.lit(days), F.floor((F.lit(end - 1) + F.col("back")) / SECONDS_PER_DAY))
    revisit_day = F.ceil((F.col("back") - F.col("previous.back")) / SECONDS_PER_DAY)
    last = followed.select("buys", F.least(observed, revisit_day).cast("int").alias("last_day"), F.coalesce(revisit_day <= observed, F.lit(False)).alias("came"))
    ends = last.groupBy("last_day", "came").agg(F.sum("buys").alias("n"))
    # At most two rows a day are left here, so each can be repeated for all days that it was at risk.
    at_risk = ends.where("last_day > 0").select(
        F.explode(F.sequence(F.lit(1), "last_day")).alias("day"), "n", F.when(F.col("came") & (F.col("day") == F.col("last_day")), F.col("n")).otherwise(0).alias("r")
    )
    every_day = df.sparkSession.range(1, days + 1).select(F.col("id").cast("int").alias("day"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("r"))
    curve = at_risk.union(every_day).groupBy("day").agg(F.sum("n").alias("at_risk"), F.sum("r").alias("revisited"))
    stay = F.when(F.col("at_risk") > 0, 1 - F.col("revisited") / F.col("at_risk")).otherwise(1.0)
    return curve.select("day", "at_risk", "revisited", F.product(stay).over(Window.orderBy("day")).alias("survival"))
