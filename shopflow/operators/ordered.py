"""Skew-safe ordered scans over a key's rows.

A plain ``Window.partitionBy(user)`` puts every row of a user into one task, and the behavior log
holds crawler accounts with a large share of all rows. These helpers split each key's rows into
time buckets, run the window per ``(key, bucket)`` and stitch buckets together with a small
per-bucket summary (one row per key and bucket). The result equals the unbucketed window while
the largest task holds one key's rows of one bucket only. Session numbers need no row-level
window at all (see ``session_numbers``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width: one hour of event time.
DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: str | Column, width_seconds: int) -> Column:
    """Bucket number of epoch seconds ``ts``: floor(ts / width)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return ((t - F.pmod(t, F.lit(width_seconds))) / F.lit(width_seconds)).cast("long")


def _ordered(cols: Sequence[str]) -> list[Column]:
    # Ascending with NULLs first, Spark's default for ascending order.
    return [F.col(c).asc_nulls_first() for c in cols]


def sequence_actions(
    df: DataFrame,
    keys: Sequence[str] = ("user_id",),
    ts: str = "ts",
    ties: Sequence[str] = ("item_id", "behavior", "category_id"),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Order each key's rows by ``ts`` then ``ties`` and add, per row:

    - ``seq``: 1-based position in that order;
    - ``gap``: ``ts`` minus the previous row's ``ts`` (NULL for the first row).

    Rows with a NULL ``ts`` or key must be filtered out by the caller.
    """
    keys = list(keys)
    order = _ordered([ts, *ties])
    bkeys = [*keys, "_bucket"]
    w_local = Window.partitionBy(*bkeys).orderBy(*order)
    bucketed = df.withColumn("_bucket", time_bucket(ts, bucket_seconds))
    local = bucketed.withColumn("_local_seq", F.row_number().over(w_local)).withColumn(
        "_local_prev", F.lag(ts).over(w_local)
    )
    # One row per (key, bucket), from a hash aggregate over the rows (no second sort).
    summary = bucketed.groupBy(*bkeys).agg(F.count(F.lit(1)).alias("_n"), F.max(ts).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(
        *bkeys,
        F.lag("_last").over(w_b).alias("_prev_last"),
        F.coalesce(F.sum("_n").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_row_offset"),
    )
    out = local.join(summary, on=bkeys, how="inner")
    out = out.withColumn("seq", (F.col("_row_offset") + F.col("_local_seq")).cast("long")).withColumn(
        "gap", (F.col(ts) - F.coalesce(F.col("_local_prev"), F.col("_prev_last"))).cast("long")
    )
    return out.drop("_bucket", "_local_seq", "_local_prev", "_prev_last", "_row_offset")


def previous_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Only ``keys``, ``order`` and ``previous``: the struct of the key's previous row's ``order`` values.

    ``order`` starts with epoch seconds and holds no NULLs. ``previous`` is NULL for a key's first row.
    """
    bkeys = [*keys, "_bucket"]
    bucketed = df.select(*keys, *order, F.struct(*order).alias("_row"), time_bucket(order[0], bucket_seconds).alias("_bucket"))
    local = bucketed.withColumn("_local", F.lag("_row").over(Window.partitionBy(*bkeys).orderBy("_row")))
    last = bucketed.groupBy(*bkeys).agg(F.max("_row").alias("_last"))
    before = last.select(*bkeys, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_before"))
    return local.join(before, bkeys).select(*keys, *order, F.coalesce("_local", "_before").alias("previous"))


def session_numbers(
    df: DataFrame, keys: Sequence[str] = ("user_id",), ts: str = "ts", gap_seconds: int = 1200
) -> DataFrame:
    """Add ``session_no`` (1-based, a new session after a gap over ``gap_seconds``) and
    ``last_session_no`` (the key's number of sessions) to every row, without sorting the rows.

    Rows are bucketed by ``gap_seconds`` of time. Two rows of one bucket are less than
    ``gap_seconds`` apart, so a session can only start at a bucket's first row: when the gap from
    the previous non-empty bucket's last second exceeds ``gap_seconds``. Session numbers are then
    a running count over each key's buckets, computed on one summary row per (key, bucket) and
    joined back to the rows; the largest group is one key's ``gap_seconds`` of rows.
    """
    keys = list(keys)
    bkeys = [*keys, "_bucket"]
    bucketed = df.withColumn("_bucket", time_bucket(ts, gap_seconds))
    summary = bucketed.groupBy(*bkeys).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(w_b)
    starts = summary.withColumn(
        "_start", F.when(prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap_seconds)), 1).otherwise(0)
    )
    numbered = starts.select(
        *bkeys,
        F.sum("_start").over(w_b.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int").alias("session_no"),
        F.sum("_start").over(Window.partitionBy(*keys)).cast("int").alias("last_session_no"),
    )
    return bucketed.join(numbered, on=bkeys, how="inner").drop("_bucket")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: str,
    out: str = "running",
) -> DataFrame:
    """Add ``out`` = running sum of ``value`` per ``keys`` in ``(bucket, *order)`` order.

    ``bucket`` must be a column that never decreases along ``order`` (a time bucket of the
    ordering time). Local running sums are taken per ``(keys, bucket)`` and offset by the totals
    of the key's earlier buckets, so one hot key is spread over many tasks.
    """
    keys = list(keys)
    bkeys = [*keys, bucket]
    w_local = Window.partitionBy(*bkeys).orderBy(*[F.col(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = df.withColumn("_local_run", F.sum(value).over(w_local))
    # Bucket totals from the window's output: the input here is usually a derived table, and
    # reusing the window's shuffle is cheaper than computing that input a second time.
    totals = local.groupBy(*bkeys).agg(F.sum(value).alias("_bucket_total"))
    w_b = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*bkeys, F.coalesce(F.sum("_bucket_total").over(w_b), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, on=bkeys, how="inner")
        .withColumn(out, F.col("_offset") + F.col("_local_run"))
        .drop("_local_run", "_offset")
    )
