"""Behavior-log jobs: summaries, profiles, timelines, data quality and revisit scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.ml import segments
from shopflow.operators import behavior as ops
from shopflow.operators import item_importance as importance_ops
from shopflow.operators import revisit_survival
from shopflow.sources import tables
from shopflow.sources.storage import materialize, new_run_dir, output_dir, scratch_dir, write_table

# Valid rows of the log, shared by the DuckDB check queries below.
VALID_ACTIONS_SQL = "SELECT * FROM user_actions WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL"
ORDER_SQL = "ts, item_id NULLS FIRST, behavior NULLS FIRST, category_id NULLS FIRST"

# One week of February 2025, both ends inclusive.
RANGE_LO = 1739145600
RANGE_HI = 1739750399


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts, distinct users and items, and the time range of the behavior log."""
    return ops.table_summary(tables.user_actions(spark, folder))


TABLE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS all_rows,
       count(*) FILTER (WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL)::BIGINT AS valid_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL)::BIGINT AS users,
       count(DISTINCT item_id) FILTER (WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL)::BIGINT AS items,
       min(ts) FILTER (WHERE user_id IS NOT NULL AND item_id IS NOT NULL) AS first_ts,
       max(ts) FILTER (WHERE user_id IS NOT NULL AND item_id IS NOT NULL) AS last_ts
FROM user_actions
"""


def approx_table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap log summary with HyperLogLog distinct counts."""
    return ops.approx_table_summary(tables.user_actions(spark, folder))


def engaged_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items with non-view actions: engaged users and non-view rows."""
    return ops.engaged_items(tables.user_actions(spark, folder))


ENGAGED_ITEMS_SQL = f"""
SELECT item_id, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS rows
FROM ({VALID_ACTIONS_SQL}) v WHERE behavior IS NOT NULL AND behavior <> 'pv'
GROUP BY item_id
"""


def approx_item_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per engaged item: non-view rows and an estimate of distinct engaged users."""
    return ops.approx_item_reach(tables.user_actions(spark, folder))


def user_behavior_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: counts of views, purchases, cart adds and favorites."""
    return ops.user_profile(tables.user_actions(spark, folder))


USER_BEHAVIOR_PROFILE_SQL = f"""
SELECT user_id,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS pv_count,
       count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buy_count,
       count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS cart_count,
       count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS fav_count
FROM ({VALID_ACTIONS_SQL}) v GROUP BY user_id
"""


def user_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's actions numbered in time order."""
    return ops.user_timeline(tables.user_actions(spark, folder))


USER_TIMELINE_SQL = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY {ORDER_SQL})::BIGINT AS seq,
       ts, item_id, category_id, behavior
FROM ({VALID_ACTIONS_SQL}) v
"""


def time_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows of one week (2025-02-10 to 2025-02-16 UTC), both ends inclusive."""
    return ops.time_range(tables.user_actions(spark, folder), RANGE_LO, RANGE_HI)


TIME_RANGE_FILTER_SQL = f"""
SELECT user_id, item_id, category_id, behavior, ts, received_at
FROM ({VALID_ACTIONS_SQL}) v WHERE ts BETWEEN {RANGE_LO} AND {RANGE_HI}
"""


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since each user's previous action."""
    return ops.event_gaps(tables.user_actions(spark, folder))


EVENT_GAPS_SQL = f"""
SELECT user_id, row_number() OVER w::BIGINT AS seq, ts, ts - lag(ts) OVER w AS gap
FROM ({VALID_ACTIONS_SQL}) v
WINDOW w AS (PARTITION BY user_id ORDER BY {ORDER_SQL})
"""


def purchase_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase: the same user's later actions on the item within 28 days."""
    return ops.purchase_revisits(tables.user_actions(spark, folder))


# An interval join, a different formulation from the running counts of the job.
PURCHASE_REVISITS_SQL = f"""
WITH v AS ({VALID_ACTIONS_SQL}),
p AS (SELECT user_id, item_id, ts, row_number() OVER () AS pid FROM v WHERE behavior = 'buy')
SELECT p.user_id, p.item_id, p.ts, count(v.ts)::BIGINT AS revisits
FROM p LEFT JOIN v
  ON v.user_id = p.user_id AND v.item_id = p.item_id AND v.ts BETWEEN p.ts + 1 AND p.ts + 2419200
GROUP BY p.pid, p.user_id, p.item_id, p.ts
"""


def item_revisit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: purchases and 28-day post-purchase revisits, zeros for never-bought items."""
    return ops.item_revisit_counts(tables.user_actions(spark, folder))


ITEM_REVISIT_COUNTS_SQL = f"""
WITH v AS ({VALID_ACTIONS_SQL}),
p AS (SELECT user_id, item_id, ts, row_number() OVER () AS pid FROM v WHERE behavior = 'buy'),
r AS (SELECT p.pid, p.item_id, count(v.ts) AS revisits FROM p LEFT JOIN v
        ON v.user_id = p.user_id AND v.item_id = p.item_id AND v.ts BETWEEN p.ts + 1 AND p.ts + 2419200
      GROUP BY p.pid, p.item_id),
items AS (SELECT DISTINCT item_id FROM v)
SELECT i.item_id, count(r.pid)::BIGINT AS purchases, coalesce(sum(r.revisits), 0)::BIGINT AS revisits
FROM items i LEFT JOIN r ON r.item_id = i.item_id GROUP BY i.item_id
"""


def _score_sql(items_sql: str) -> str:
    return f"""
WITH v AS ({VALID_ACTIONS_SQL}),
i AS ({items_sql}),
p AS (SELECT v.user_id, v.item_id, v.ts, row_number() OVER () AS pid FROM v JOIN i USING (item_id) WHERE behavior = 'buy'),
r AS (SELECT p.pid, p.item_id, count(v.ts) AS revisits FROM p LEFT JOIN v
        ON v.user_id = p.user_id AND v.item_id = p.item_id AND v.ts BETWEEN p.ts + 1 AND p.ts + 2419200
      GROUP BY p.pid, p.item_id),
c AS (SELECT i.item_id, count(r.pid) AS purchases, coalesce(sum(r.revisits), 0) AS revisits
      FROM i LEFT JOIN r ON r.item_id = i.item_id GROUP BY i.item_id),
t AS (SELECT sum(purchases) AS b, sum(revisits) AS rs, count(*) FILTER (WHERE purchases > 0) AS k FROM c),
w AS (SELECT c.*, CASE WHEN c.purchases > 0 THEN c.purchases / t.b * abs(c.revisits - (t.rs / t.k + 0.001)) ELSE 0.0 END AS raw
      FROM c, t),
n AS (SELECT sqrt(sum(raw * raw)) AS norm FROM w)
SELECT item_id, purchases::BIGINT AS purchases, revisits::BIGINT AS revisits, raw::DOUBLE AS raw,
       (CASE WHEN n.norm > 0 THEN raw / n.norm ELSE 0.0 END)::DOUBLE AS score
FROM w, n
"""


def item_batch_revisit_score(spark: SparkSession, folder: str) -> DataFrame:
    """Revisit scores of the 501st to 600th item by id, totals over that batch only."""
    log = tables.user_actions(spark, folder)
    batch = ops.item_batch(log, offset=500, size=100)
    # The batch holds at most 100 ids, so broadcasting it is bounded.
    rows = ops.valid_actions(log).join(F.broadcast(batch), "item_id", "left_semi")
    counts = materialize(
        ops.item_revisit_counts(rows), spark, new_run_dir(spark, "item_batch_revisit_score") + "/counts"
    )
    return ops.revisit_scores(counts)


ITEM_BATCH_REVISIT_SCORE_SQL = _score_sql(
    f"SELECT DISTINCT item_id FROM ({VALID_ACTIONS_SQL}) x ORDER BY item_id LIMIT 100 OFFSET 500"
)


def revisit_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log summary, user profiles and the purchase-weighted revisit score of every item.

    Writes ``summary``, ``user_profile``, ``item_counts`` and ``item_scores`` tables into the
    job's stable output folder for this log (a rerun replaces them) and returns the item scores.
    """
    run = output_dir(spark, "revisit_score_report", [tables.table_path(folder, "user_actions")])
    log = tables.user_actions(spark, folder)
    write_table(ops.table_summary(log).select("valid_rows", "users", "items"), f"{run}/summary")
    write_table(ops.user_profile(log), f"{run}/user_profile")
    counts = materialize(ops.item_revisit_counts(log), spark, f"{run}/item_counts")
    scores = ops.revisit_scores(counts)
    return materialize(scores, spark, f"{run}/item_scores")


REVISIT_SCORE_REPORT_SQL = _score_sql(f"SELECT DISTINCT item_id FROM ({VALID_ACTIONS_SQL}) x")


def item_revisit_score_all_items(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame:
    """Every item's revisit score, with totals over all items and over its batch of 100 by id.

    ``batch`` picks the rows of one batch and changes no score.
    """
    log = tables.user_actions(spark, folder)
    run = new_run_dir(spark, "item_revisit_score_all_items")
    counts = materialize(ops.item_revisit_counts(log), spark, f"{run}/counts")
    scored = ops.batch_revisit_scores(ops.number_batches(ops.revisit_scores(counts)))
    rows = scored if batch is None else scored.where(F.col("batch_no") == batch)
    return rows.select("item_id", "batch_no", "purchases", "revisits", "score", "batch_score")


ITEM_REVISIT_SCORE_ALL_ITEMS_SQL = f"""
WITH s AS ({REVISIT_SCORE_REPORT_SQL}),
k AS (SELECT *, (row_number() OVER (ORDER BY item_id) - 1) // 100 AS batch_no FROM s),
t AS (SELECT batch_no, sum(purchases) AS b, sum(revisits) / nullif(count(*) FILTER (WHERE purchases > 0), 0) + 0.001 AS m
      FROM k GROUP BY batch_no),
w AS (SELECT k.*, CASE WHEN t.b > 0 THEN purchases / t.b * abs(revisits - t.m) ELSE 0.0 END AS batch_raw
      FROM k JOIN t USING (batch_no)),
n AS (SELECT batch_no, sqrt(sum(batch_raw * batch_raw)) AS norm FROM w GROUP BY batch_no)
SELECT item_id, batch_no::BIGINT AS batch_no, purchases, revisits, score,
       (CASE WHEN norm > 0 THEN batch_raw / norm ELSE 0.0 END)::DOUBLE AS batch_score
FROM w JOIN n USING (batch_no)
"""


def clean_behavior_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log with usual behavior spellings and each event once; unusable rows go to a quarantine table.

    Writes ``events`` and ``quarantine`` into the job's stable output folder and returns the events.
    """
    run = output_dir(spark, "clean_behavior_log", [tables.table_path(folder, "user_actions")])
    events, unusable = ops.clean_events(tables.user_actions(spark, folder))
    write_table(unusable, f"{run}/quarantine")
    return materialize(events, spark, f"{run}/events")


CLEAN_BEHAVIOR_LOG_SQL = f"""
WITH c AS (SELECT * REPLACE (lower(trim(behavior, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS behavior)
           FROM ({VALID_ACTIONS_SQL}) v)
SELECT user_id, item_id, category_id, behavior, ts, min(received_at) AS received_at, count(*)::BIGINT AS copies
FROM c WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY user_id, item_id, category_id, behavior, ts
"""


def item_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a shopper's next action in a session is on each item, given the item of this one."""
    return ops.item_transitions(tables.user_actions(spark, folder))


ITEM_TRANSITION_MATRIX_SQL = f"""
WITH n AS (SELECT item_id, ts, lead(item_id) OVER w AS next_item_id, lead(ts) OVER w AS next_ts
           FROM ({VALID_ACTIONS_SQL}) v WINDOW w AS (PARTITION BY user_id ORDER BY ts, item_id)),
c AS (SELECT item_id, next_item_id, count(*) AS transitions FROM n WHERE next_ts - ts <= 1200 GROUP BY ALL)
SELECT item_id, next_item_id, transitions::BIGINT AS transitions,
       transitions / sum(transitions) OVER (PARTITION BY item_id) AS probability
FROM c
"""


def user_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Shoppers in ``k`` segments of similar behavior, from rare visitors to frequent buyers."""
    run = output_dir(spark, "user_segments", [tables.table_path(folder, "user_actions")])
    with scratch_dir(spark, "user_segments") as scratch:
        profiles = materialize(user_behavior_profile(spark, folder), spark, f"{scratch}/profiles")
        return materialize(segments.user_segments(spark, profiles, scratch, k), spark, f"{run}/segments")


def item_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the shoppers' movement between items flows through each item; all items sum to 1."""
    run = output_dir(spark, "item_importance", [tables.table_path(folder, "user_actions")])
    log = tables.user_actions(spark, folder)
    with scratch_dir(spark, "item_importance") as scratch:
        items = ops.valid_actions(log).groupBy("item_id").agg(F.count(F.lit(1)).alias("rows"))
        items = materialize(items, spark, f"{scratch}/items")
        transitions = materialize(ops.item_transitions(log), spark, f"{scratch}/transitions")
        found = importance_ops.item_importance(spark, items, transitions, scratch)
        return materialize(found, spark, f"{run}/importance")


def revisit_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Of the purchases observed for 1 to 28 days, how many had no revisit until then."""
    return revisit_survival.survival_curve(tables.user_actions(spark, folder))


REVISIT_SURVIVAL_CURVE_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_ACTIONS_SQL}) x WHERE ts >= {ops.SPAN_START} AND ts < {ops.SPAN_END}),
p AS (SELECT ts, min(ts) OVER (PARTITION BY user_id, item_id ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ts,
             behavior FROM v),
c AS (SELECT d.day::INTEGER AS day,
             count(*) FILTER (next_ts IS NULL OR next_ts > ts + 86400 * (d.day - 1)) AS at_risk,
             count(*) FILTER (next_ts > ts + 86400 * (d.day - 1) AND next_ts <= ts + 86400 * d.day) AS revisited
      FROM range(1, 29) d(day) JOIN p ON behavior = 'buy' AND ts + 86400 * d.day < {ops.SPAN_END} GROUP BY ALL)
SELECT d.day::INTEGER AS day, coalesce(at_risk, 0) AS at_risk, coalesce(revisited, 0) AS revisited,
       product(CASE WHEN at_risk > 0 THEN 1 - revisited / at_risk ELSE 1 END) OVER (ORDER BY d.day) AS survival
FROM range(1, 29) d(day) LEFT JOIN c ON c.day = d.day
"""


def behavior_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and users per exact behavior value, through SQL over a registered view."""
    tables.user_actions(spark, folder).createOrReplaceTempView("user_actions")
    return spark.sql(
        "SELECT behavior, count(*) AS rows, count(DISTINCT user_id) AS users FROM user_actions GROUP BY behavior"
    )


BEHAVIOR_VALUE_COUNTS_SQL = """
SELECT behavior, count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users
FROM user_actions GROUP BY behavior
"""


def behavior_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each data-quality check of the behavior log."""
    return ops.quality_report(tables.user_actions(spark, folder))


BEHAVIOR_QUALITY_REPORT_SQL = """
WITH a AS (SELECT *, epoch_us(received_at) // 1000000 AS r FROM user_actions),
c AS (
  SELECT
    count(*) FILTER (WHERE item_id IS NULL) AS null_item,
    count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    count(*) FILTER (WHERE behavior IS NULL) AS null_behavior,
    count(*) FILTER (WHERE behavior IS NOT NULL AND behavior NOT IN ('pv', 'buy', 'cart', 'fav')) AS unknown_behavior,
    count(*) FILTER (WHERE ts IS NOT NULL AND (ts < 1738540800 OR ts >= 1743379200)) AS ts_outside_span,
    count(*) FILTER (WHERE ts > r) AS ts_after_arrival,
    count(*) FILTER (WHERE r - ts > 259200) AS late_arrival,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_actions)) AS exact_duplicate
  FROM a)
SELECT "check", rows::BIGINT AS rows FROM c
UNPIVOT (rows FOR "check" IN (null_item, null_ts, null_behavior, unknown_behavior, ts_outside_span,
                              ts_after_arrival, late_arrival, exact_duplicate))
"""


def item_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: distinct viewers, carters and buyers, purchases and the view-to-buy rate."""
    return ops.item_conversion_funnel(tables.user_actions(spark, folder))


ITEM_CONVERSION_FUNNEL_SQL = f"""
SELECT item_id,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv')::BIGINT AS viewers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'cart')::BIGINT AS carters,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy')::BIGINT AS buyers,
       count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS purchases,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') > 0
            THEN count(DISTINCT user_id) FILTER (WHERE behavior = 'buy')
                 / count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') END::DOUBLE AS view_to_buy
FROM ({VALID_ACTIONS_SQL}) v GROUP BY item_id
"""


def category_behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: rows of each exact behavior, all rows and distinct users."""
    return ops.category_behavior_counts(tables.user_actions(spark, folder))


CATEGORY_BEHAVIOR_COUNTS_SQL = f"""
SELECT category_id,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS pv_rows,
       count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buy_rows,
       count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS cart_rows,
       count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS fav_rows,
       count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users
FROM ({VALID_ACTIONS_SQL}) v GROUP BY category_id
"""


def hourly_behavior_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and users per UTC hour of day and exact behavior."""
    return ops.hourly_behavior_profile(tables.user_actions(spark, folder))


HOURLY_BEHAVIOR_PROFILE_SQL = f"""
SELECT hour(make_timestamp(ts * 1000000))::INTEGER AS hour_of_day, behavior,
       count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users
FROM ({VALID_ACTIONS_SQL}) v GROUP BY hour_of_day, behavior
"""


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct user, item and category id of the valid log rows."""
    return ops.distinct_keys(tables.user_actions(spark, folder))


DISTINCT_KEYS_SQL = f"""
SELECT DISTINCT 'user' AS kind, user_id AS key FROM ({VALID_ACTIONS_SQL}) v
UNION ALL SELECT DISTINCT 'item', item_id FROM ({VALID_ACTIONS_SQL}) v
UNION ALL SELECT DISTINCT 'category', category_id FROM ({VALID_ACTIONS_SQL}) v WHERE category_id IS NOT NULL
"""
