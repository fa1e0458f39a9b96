"""Column expressions shared by the operators. All are built-in Spark expressions (JVM-side)."""

from shopflow.functions.columns import (
    BEHAVIORS,
    behavior_is,
    epoch_seconds,
    hash_uniform,
    is_non_view,
    is_valid_action,
    utc_day_start,
    utc_hour,
    utc_weekday,
)

__all__ = [
    "BEHAVIORS",
    "behavior_is",
    "epoch_seconds",
    "hash_uniform",
    "is_non_view",
    "is_valid_action",
    "utc_day_start",
    "utc_hour",
    "utc_weekday",
]
