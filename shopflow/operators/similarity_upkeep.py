"""A stored item similarity table that follows the last four weeks of the log, week by week.

Only shoppers who were active in the arriving or in a leaving week change any sum, and of their pairs only
those with an item whose count changed. A refresh therefore adds up these changes and leaves all other
pairs as stored, instead of building every pair again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import is_non_view
from shopflow.operators.behavior import valid_actions
from shopflow.operators.recommend import both_ways, pair_changes
from shopflow.sources.versioned import committed_versions

WINDOW_WEEKS = 4
KEYS = ["item_id", "other_item_id"]
STORE_SCHEMA = "item_id long, other_item_id long, similarity double, shared_users long, c long, c_back long, o long, change string"


def week_of(time: Column) -> Column:
    """The Monday (UTC) of a timestamp's week, as days since 1970-01-01, which was a Thursday."""
    day = F.floor(F.unix_seconds(time) / 86400)
    return (day - F.pmod(day + 3, F.lit(7))).cast("int")


def weekly_interactions(log: DataFrame) -> DataFrame:
    """``(week, user_id, item_id, n)``: non-view rows per week of arrival, user and item, repeats counting."""
    rows = valid_actions(log.withColumn("week", week_of(F.col("received_at")))).where(is_non_view())
    return rows.where("week is not null").groupBy("week", "user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))


def _window(week: int | None) -> set[int]:
    return set() if week is None else {week - 7 * k for k in range(WINDOW_WEEKS)}


def refresh(spark: SparkSession, store: str, weekly: DataFrame, week: int) -> dict[str, int]:
    """Bring the table at ``store`` to the window that ends with ``week``; return what changed.

    ``weekly`` has the rows of ``weekly_interactions``, best stored by week. Every refresh commits one
    snapshot, numbered by its week, so a refresh that is repeated changes nothing and one that was
    interrupted leaves the last snapshot in use. Weeks are refreshed in order.
    """
    done = committed_versions(spark, store)
    last = done[-1] if done else None
    stored = spark.read.schema(STORE_SCHEMA).parquet(f"{store}/v={last}") if done else spark.createDataFrame([], STORE_SCHEMA)
    before = stored.count()
    if last is not None and last >= week:
        return {"inserted": 0, "updated": 0, "unchanged": before, "deleted": 0, "stored": before}
    old, new = _window(last), _window(week)
    active = weekly.where(F.col("week").isin(sorted(old ^ new))).select("user_id").distinct()
    affected = weekly.join(active, "user_id", "left_semi").where(F.col("week").isin(sorted(old | new)))
    within = lambda weeks: F.sum(F.when(F.col("week").isin(sorted(weeks)), F.col("n")).otherwise(0))
    delta = pair_changes(affected.groupBy("user_id", "item_id").agg(F.struct(within(old).alias("old"), within(new).alias("new")).alias("n")))
    # Either row of a pair has all sums of both, so one of them is enough to go on from.
    kept = stored.where("item_id < other_item_id").selectExpr(
        "item_id AS i", "other_item_id AS j", "shared_users AS s_users", "c_back AS s_i", "c AS s_j"
    )
    changed = lambda stored, by: F.coalesce(stored, F.lit(0)) + F.coalesce(by, F.lit(0))
    sums = kept.join(delta, ["i", "j"], "full_outer").select(
        "i", "j", "s_i", "s_j", changed("s_users", "d_users").alias("users"), changed("s_i", "d_i").alias("c_i"), changed("s_j", "d_j").alias("c_j")
    )
    row = lambda *names: [F.col(name).alias(to) for name, to in zip(names, [*KEYS, "shared_users", "c", "c_back", "s_c"], strict=True)]
    pairs = both_ways(sums.where("users > 0"), row("i", "j", "users", "c_j", "c_i", "s_j"), row("j", "i", "users", "c_i", "c_j", "s_i"))
    totals = weekly.where(F.col("week").isin(sorted(old | new))).groupBy("item_id").agg(within(old).alias("s_o"), within(new).alias("o"))
    # Fractions are compared crosswise, in decimals that hold the products.
    wide = lambda name: F.col(name).cast("decimal(19)")
    same = wide("c") * wide("s_o") == wide("s_c") * wide("o")
    rows = pairs.join(totals, "item_id").select(
        *KEYS,
        F.sqrt(F.col("c") / F.col("o")).alias("similarity"),
        "shared_users",
        "c",
        "c_back",
        "o",
        F.when(F.col("s_c").isNull(), "inserted").when(same, "unchanged").otherwise("updated").alias("change"),
    )
    rows.write.mode("overwrite").parquet(f"{store}/v={week}")
    counts = dict(spark.read.schema(STORE_SCHEMA).parquet(f"{store}/v={week}").groupBy("change").count().collect())
    found = {name: counts.get(name, 0) for name in ("inserted", "updated", "unchanged")}
    return found | {"deleted": before - found["updated"] - found["unchanged"], "stored": sum(found.values())}
