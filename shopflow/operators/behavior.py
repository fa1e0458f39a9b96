"""Behavior-log analytics: summaries, per-user profiles, timelines and post-purchase revisits.

Inputs are behavior-log DataFrames with ``user_id, item_id, category_id, behavior, ts``.
Unless a function says otherwise it works on *valid* rows (user, item and time present);
repeated rows count every time and behaviors match exactly (case and spaces count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import (
    BEHAVIORS,
    behavior_is,
    epoch_seconds,
    is_non_view,
    is_valid_action,
)
from shopflow.operators.ordered import previous_values, running_total, sequence_actions, time_bucket

# 28 days: the post-purchase revisit horizon.
REVISIT_HORIZON_SECONDS = 2419200
# Relative precision of the HyperLogLog sketches: 2^14 registers, about 0.8% standard error.
HLL_LG_CONFIG_K = 14


def valid_actions(df: DataFrame) -> DataFrame:
    """Rows with user, item and time present."""
    return df.where(is_valid_action())


def table_summary(df: DataFrame) -> DataFrame:
    """One row: all rows, valid rows, distinct users and items and the time range of valid rows."""
    valid = is_valid_action()
    return df.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(valid, F.col("item_id"))).alias("items"),
        F.min(F.when(valid, F.col("ts"))).alias("first_ts"),
        F.max(F.when(valid, F.col("ts"))).alias("last_ts"),
    )


def approx_table_summary(df: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Like ``table_summary`` on valid rows, with HyperLogLog distinct counts.

    The sketches merge across partitions (no shuffle of raw keys), ignore repeats and row order,
    and count small sets exactly.
    """
    v = valid_actions(df)
    return v.agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users_approx"),
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", lg_config_k)).alias("items_approx"),
    )


def engaged_items(df: DataFrame) -> DataFrame:
    """Items with a non-view action: distinct engaged users and non-view rows."""
    nv = valid_actions(df).where(is_non_view())
    return nv.groupBy("item_id").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows")
    )


def approx_item_reach(df: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Per engaged item: exact non-view rows and a HyperLogLog estimate of distinct users."""
    nv = valid_actions(df).where(is_non_view())
    return nv.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users_approx"),
    )


def user_profile(df: DataFrame) -> DataFrame:
    """One row per user with zero-filled counts of pv, buy, cart and fav rows.

    A single conditional aggregate replaces four per-behavior queries and their join.
    """
    return (
        valid_actions(df)
        .groupBy("user_id")
        .agg(*[F.count_if(behavior_is(b)).alias(f"{b}_count") for b in ("pv", "buy", "cart", "fav")])
    )


def user_timeline(df: DataFrame) -> DataFrame:
    """Every valid row numbered ``seq`` = 1, 2, ... per user in (ts, item, behavior, category) order."""
    seq = sequence_actions(valid_actions(df))
    return seq.select("user_id", "seq", "ts", "item_id", "category_id", "behavior")


def event_gaps(df: DataFrame) -> DataFrame:
    """Seconds since the same user's previous action (NULL for the first)."""
    seq = sequence_actions(valid_actions(df))
    return seq.select("user_id", "seq", "ts", "gap")


def time_range(df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Valid rows with ``lo <= ts <= hi``; the bounds reach the Parquet scan as pushed filters."""
    return valid_actions(df).where(F.col("ts").between(F.lit(lo), F.lit(hi)))


def purchase_revisits(df: DataFrame, horizon_seconds: int = REVISIT_HORIZON_SECONDS) -> DataFrame:
    """One row per purchase row: later rows of the same user and item within the horizon.

    ``revisits = C(t + horizon) - C(t)`` where ``C(x)`` counts the pair's rows with ``ts <= x``.
    Both counts come from one running sum over the pair's rows merged with two probe points per
    purchase second, at ``t`` and at ``t + horizon`` (probes sort after the rows of their
    second); one small aggregate per purchase second then subtracts them. The running sum is
    bucketed by day, so a hot (user, item) pair spreads over many tasks and the cost stays
    linear in its rows.
    """
    v = valid_actions(df).select("user_id", "item_id", "ts", behavior_is("buy").cast("int").alias("is_buy"))
    # Only pairs with a purchase matter.
    pairs = v.where(F.col("is_buy") == 1).select("user_id", "item_id").distinct()
    rows = v.join(pairs, ["user_id", "item_id"], "left_semi")
    per_second = rows.groupBy("user_id", "item_id", "ts").agg(
        F.count(F.lit(1)).alias("w"), F.sum("is_buy").alias("buys")
    )

    def point(kind: int, offset: int, hi: int) -> Column:
        return F.struct(
            (F.col("ts") + F.lit(offset)).alias("pos"),
            F.lit(kind).alias("kind"),
            (F.col("w") if kind == 0 else F.lit(0).cast("long")).alias("w"),
            F.col("ts").alias("t"),
            F.col("buys").alias("buys"),
            F.lit(hi).alias("hi"),
        )

    # Each second's rows, and for a second with purchases its two probes, from one pass.
    row, here, later = point(0, 0, 0), point(1, 0, 0), point(1, horizon_seconds, 1)
    points = per_second.select(
        "user_id", "item_id", F.inline(F.when(F.col("buys") > 0, F.array(row, here, later)).otherwise(F.array(row)))
    ).withColumn("_day", time_bucket("pos", 86400))
    run = running_total(points, ["user_id", "item_id"], ["pos", "kind"], "w", "_day", out="c")
    counted = (
        run.where(F.col("kind") == 1)
        .groupBy("user_id", "item_id", "t")
        .agg(
            (F.max(F.when(F.col("hi") == 1, F.col("c"))) - F.max(F.when(F.col("hi") == 0, F.col("c")))).alias("revisits"),
            F.max("buys").alias("buys"),
        )
    )
    # One output row per purchase row: repeat each second's result once per purchase in it.
    return counted.select(
        "user_id",
        "item_id",
        F.col("t").alias("ts"),
        F.col("revisits").cast("long").alias("revisits"),
        F.explode(F.array_repeat(F.lit(0), F.col("buys").cast("int"))).alias("_copy"),
    ).drop("_copy")


def item_revisit_counts(df: DataFrame, horizon_seconds: int = REVISIT_HORIZON_SECONDS) -> DataFrame:
    """Per item of the valid rows: purchases and summed post-purchase revisits (zeros if never bought).

    Built as one aggregate over the union of all valid rows and the per-purchase results, so no
    join is needed to keep never-purchased items.
    """
    v = valid_actions(df)
    base = v.select("item_id", behavior_is("buy").cast("long").alias("p"), F.lit(0).cast("long").alias("r"))
    rev = purchase_revisits(df, horizon_seconds).select(
        "item_id", F.lit(0).cast("long").alias("p"), F.col("revisits").alias("r")
    )
    return (
        base.unionByName(rev)
        .groupBy("item_id")
        .agg(F.sum("p").cast("long").alias("purchases"), F.sum("r").cast("long").alias("revisits"))
    )


def revisit_totals(item_counts: DataFrame):
    """Totals for the revisit score: (sum of purchases, sum of revisits, items purchased)."""
    row = item_counts.agg(
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("b"),
        F.coalesce(F.sum(F.when(F.col("purchases") > 0, F.col("revisits"))), F.lit(0)).alias("r"),
        F.count_if(F.col("purchases") > 0).alias("k"),
    ).first()
    return int(row["b"]), int(row["r"]), int(row["k"])


def revisit_scores(item_counts: DataFrame, epsilon: float = 0.001) -> DataFrame:
    """Purchase-weighted, L2-normalized deviation of each item's revisits from their mean.

    ``m = sum(r) / #items bought + epsilon``, ``raw = b / sum(b) * |r - m|`` (0 if never bought),
    ``score = raw / ||raw||``. Totals are two small aggregates; the scores are a projection with
    the totals as literals, so nothing is broadcast that grows with the data. With no purchases
    every raw and score is 0. ``item_counts`` should be a materialized table: it is read twice.
    """
    b_total, r_total, bought = revisit_totals(item_counts)
    if b_total == 0:
        return item_counts.select(
            "item_id", "purchases", "revisits", F.lit(0.0).alias("raw"), F.lit(0.0).alias("score")
        )
    mean = r_total / bought + epsilon
    raw = F.when(
        F.col("purchases") > 0,
        F.col("purchases").cast("double") / F.lit(float(b_total)) * F.abs(F.col("revisits") - F.lit(mean)),
    ).otherwise(F.lit(0.0))
    with_raw = item_counts.select("item_id", "purchases", "revisits", raw.alias("raw"))
    norm = with_raw.agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("n")).first()["n"] or 0.0
    score = F.col("raw") / F.lit(norm) if norm > 0 else F.lit(0.0)
    return with_raw.withColumn("score", score)


def number_batches(items: DataFrame, batch_size: int = 100, range_rows: int = 1_000_000) -> DataFrame:
    """Add ``batch_no``: items in ascending id order, ``batch_size`` to a batch, counted from 0.

    ``items`` has one row per ``item_id`` and should be a materialized table. Ids are split into
    ranges of about ``range_rows`` at approximate quantiles, numbered per range and offset by the
    sizes of the lower ranges, so no task holds all ids.
    """
    ranges = items.count() // range_rows + 1
    cuts = items.approxQuantile("item_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    below = F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("item_id")) if cuts else F.array()
    ranged = items.withColumn("_range", F.size(below)).withColumn("_one", F.lit(1))
    numbered = running_total(ranged, [], ["item_id"], "_one", "_range", out="_k")
    return numbered.withColumn("batch_no", F.floor((F.col("_k") - 1) / batch_size).cast("long")).drop(
        "_range", "_one", "_k"
    )


def batch_revisit_scores(scored: DataFrame, epsilon: float = 0.001) -> DataFrame:
    """Add ``batch_score``: the revisit score with totals over the item's own batch.

    The windows hold one batch each, so their size is the batch size.
    """
    batch = Window.partitionBy("batch_no")
    bought = F.sum((F.col("purchases") > 0).cast("int")).over(batch)
    with_totals = scored.withColumn("_b", F.sum("purchases").over(batch)).withColumn(
        "_mean", F.sum("revisits").over(batch) / F.nullif(bought, F.lit(0)) + F.lit(epsilon)
    )
    share = F.col("purchases") / F.nullif(F.col("_b"), F.lit(0))
    raw = F.coalesce(share * F.abs(F.col("revisits") - F.col("_mean")), F.lit(0.0))
    with_raw = with_totals.withColumn("_raw", raw)
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(batch))
    return with_raw.withColumn(
        "batch_score", F.coalesce(F.col("_raw") / F.nullif(norm, F.lit(0.0)), F.lit(0.0))
    ).drop("_b", "_mean", "_raw")


def item_batch(df: DataFrame, offset: int = 500, size: int = 100) -> DataFrame:
    """Distinct valid item ids ranked ``offset + 1`` to ``offset + size`` in ascending order.

    Planned as a top-(offset + size) per partition plus a final merge, never a full sort.
    """
    return valid_actions(df).select("item_id").distinct().orderBy("item_id").offset(offset).limit(size)


def behavior_value_counts(df: DataFrame) -> DataFrame:
    """Rows and distinct users per exact behavior value; NULL is its own group."""
    return df.groupBy("behavior").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))


# The logged span: 2025-02-03 00:00:00 UTC (inclusive) to 2025-03-31 00:00:00 UTC (exclusive).
SPAN_START = 1738540800
SPAN_END = 1743379200
# Three days: rows stored later than this after their event time count as late arrivals.
LATE_ARRIVAL_SECONDS = 259200

QUALITY_CHECKS = (
    "null_item",
    "null_ts",
    "null_behavior",
    "unknown_behavior",
    "ts_outside_span",
    "ts_after_arrival",
    "late_arrival",
    "exact_duplicate",
)


def quality_report(
    df: DataFrame,
    span_start: int = SPAN_START,
    span_end: int = SPAN_END,
    late_seconds: int = LATE_ARRIVAL_SECONDS,
) -> DataFrame:
    """Rows failing each data-quality check, one row per check (0 when none fail).

    All checks but the last are one aggregate over the scan. Exact duplicates are rows minus distinct
    rows, NULL fields being equal. Hardly any rows are alike, so they are dealt out before they are
    compared: a scan task would otherwise hold nearly all of its rows.
    """
    r = epoch_seconds("received_at")
    b = F.col("behavior")
    ts = F.col("ts")
    known = b.isin(*BEHAVIORS)
    copies = df.repartition(*df.columns).groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_copies"))
    duplicates = copies.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"))
    scanned = df.agg(
        F.count_if(F.col("item_id").isNull()).alias("null_item"),
        F.count_if(ts.isNull()).alias("null_ts"),
        F.count_if(b.isNull()).alias("null_behavior"),
        F.count_if(b.isNotNull() & ~known).alias("unknown_behavior"),
        F.count_if(ts.isNotNull() & ((ts < F.lit(span_start)) | (ts >= F.lit(span_end)))).alias("ts_outside_span"),
        F.count_if(ts > r).alias("ts_after_arrival"),
        F.count_if(r - ts > F.lit(late_seconds)).alias("late_arrival"),
    )
    names = [c for c in QUALITY_CHECKS if c != "exact_duplicate"]
    stack = ", ".join(f"'{c}', cast({c} as bigint)" for c in names)
    report = scanned.selectExpr(f"stack({len(names)}, {stack}) as (check, rows)")
    return report.union(duplicates.select(F.lit("exact_duplicate"), F.col("rows").cast("long")))


def item_conversion_funnel(df: DataFrame) -> DataFrame:
    """Per item: distinct users who viewed, carted and bought it, and the view-to-buy rate.

    ``view_to_buy`` is buyers / viewers (NULL without viewers). Rows are first summed to one per
    item and user, so a popular item is spread over many tasks and no row is copied per count.
    """
    per_user = valid_actions(df).groupBy("item_id", "user_id").agg(
        F.count_if(behavior_is("pv")).alias("_views"),
        F.count_if(behavior_is("cart")).alias("_carts"),
        F.count_if(behavior_is("buy")).alias("_buys"),
    )
    return per_user.groupBy("item_id").agg(
        F.count_if(F.col("_views") > 0).alias("viewers"),
        F.count_if(F.col("_carts") > 0).alias("carters"),
        F.count_if(F.col("_buys") > 0).alias("buyers"),
        F.sum("_buys").alias("purchases"),
    ).withColumn(
        "view_to_buy",
        F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers")).cast("double"),
    )


def category_behavior_counts(df: DataFrame) -> DataFrame:
    """Per category (NULL as its own group): rows of each exact behavior and distinct users."""
    v = valid_actions(df)
    return v.groupBy("category_id").agg(
        *[F.count_if(behavior_is(b)).alias(f"{b}_rows") for b in ("pv", "buy", "cart", "fav")],
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
    )


def hourly_behavior_profile(df: DataFrame) -> DataFrame:
    """Rows and distinct users per UTC hour of day of the event and exact behavior value."""
    from shopflow.functions.columns import utc_hour

    v = valid_actions(df)
    return v.groupBy(utc_hour("ts").alias("hour_of_day"), "behavior").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )


def distinct_keys(df: DataFrame) -> DataFrame:
    """``(kind, key)``: every distinct user, item and category id of the valid rows.

    One scan emits each row's three keys and one distinct aggregate removes repeats, with
    map-side de-duplication before the shuffle.
    """
    v = valid_actions(df)
    keys = F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("key")),
        F.struct(F.lit("item").alias("kind"), F.col("item_id").alias("key")),
        F.struct(F.lit("category").alias("kind"), F.col("category_id").alias("key")),
    )
    return v.select(F.inline(keys)).where(F.col("key").isNotNull()).distinct()


def clean_events(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log's events, each once, and its unusable rows with a ``reason``.

    Behaviors lose surrounding white space and their case. A row is unusable when it lacks user, item
    or time (``incomplete``) or its behavior is none of the four (``unknown_behavior``). Rows of the
    same event are merged into the earliest arrival, with their number in ``copies``. Few rows are merged,
    so they are dealt out by event first, which spares the scan tasks a table of all their events.
    """
    event = ["user_id", "item_id", "category_id", "behavior", "ts"]
    behavior = F.lower(F.btrim("behavior", F.lit(" \t\n\x0b\x0c\r")))
    reason = F.when(
        F.col("user_id").isNull() | F.col("item_id").isNull() | F.col("ts").isNull(), F.lit("incomplete")
    ).when(~F.coalesce(behavior.isin(*BEHAVIORS), F.lit(False)), F.lit("unknown_behavior"))
    events = (
        df.where(reason.isNull())
        .withColumn("behavior", behavior)
        .repartition(*event)
        .groupBy(*event)
        .agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))
    )
    return events, df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def item_transitions(df: DataFrame, gap_seconds: int = 1200) -> DataFrame:
    """How often and how likely an action on ``item_id`` is followed by one on ``next_item_id``.

    Only actions of the same session count: at most ``gap_seconds`` apart. Actions of one second are
    ordered by item.
    """
    steps = previous_values(valid_actions(df), ["user_id"], ["ts", "item_id"])
    counts = (
        steps.where(F.col("ts") - F.col("previous.ts") <= F.lit(gap_seconds))
        .groupBy(F.col("previous.item_id").alias("item_id"), F.col("item_id").alias("next_item_id"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    totals = counts.groupBy("item_id").agg(F.sum("transitions").alias("_all"))
    return counts.join(totals, "item_id").select(
        "item_id", "next_item_id", "transitions", (F.col("transitions") / F.col("_all")).alias("probability")
    )
