"""Reusable Column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen and
never depends on the session time zone: calendar fields are computed from epoch seconds with
integer arithmetic in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four behavior values the log defines; any other spelling is an unknown behavior.
BEHAVIORS = ("pv", "buy", "cart", "fav")

SECONDS_PER_DAY = 86400
# 1970-01-01 was a Thursday; with Monday = 0 that is weekday 3.
EPOCH_WEEKDAY = 3


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_action(user="user_id", item="item_id", ts="ts") -> Column:
    """A row analytics can use: user, item and time are all present."""
    return _c(user).isNotNull() & _c(item).isNotNull() & _c(ts).isNotNull()


def is_non_view(behavior="behavior") -> Column:
    """A present behavior that is not exactly 'pv' (so 'PV', ' pv', '' and 'share' count)."""
    b = _c(behavior)
    return b.isNotNull() & (b != F.lit("pv"))


def behavior_is(value: str, behavior="behavior") -> Column:
    """Exact match: case, spaces and tabs count. NULL behaviors never match."""
    return F.coalesce(_c(behavior) == F.lit(value), F.lit(False))


def utc_day_number(ts="ts") -> Column:
    t = _c(ts)
    return ((t - F.pmod(t, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("long")


def utc_day_start(ts="ts") -> Column:
    """UTC midnight at or before ``ts`` (epoch seconds)."""
    t = _c(ts)
    return (t - F.pmod(t, F.lit(SECONDS_PER_DAY))).cast("long")


def utc_weekday(ts="ts") -> Column:
    """Weekday of epoch seconds in UTC, Monday = 0 ... Sunday = 6."""
    return F.pmod(utc_day_number(ts) + F.lit(EPOCH_WEEKDAY), F.lit(7)).cast("int")


def utc_hour(ts="ts") -> Column:
    """Hour of day (0-23) of epoch seconds in UTC."""
    return (F.pmod(_c(ts), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def epoch_seconds(timestamp="received_at") -> Column:
    """Whole epoch seconds of a timestamp, rounded down; independent of the session zone."""
    return F.unix_seconds(_c(timestamp))


def hash_uniform(seed: int | str, *keys: str | Column) -> Column:
    """A reproducible uniform number in [0, 1) drawn from ``seed`` and the row's key columns.

    It depends only on the key values, never on partitioning or row order, so the same seed
    always assigns a row the same number. The first 32 bits of md5(seed ':' key) are used.
    """
    parts = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit(":"), _c(k).cast("string")]
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
