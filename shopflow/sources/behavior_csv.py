"""Parse raw behavior CSV export lines (``user_id,item_id,category_id,behavior,ts``).

Lines are parsed with built-in string and regex expressions, so every line is checked inside
whole-stage codegen, in parallel, with no Python. A line is cleaned of one trailing carriage
return and one leading byte-order mark and split on commas. It is accepted when it has exactly
five fields and the four integer fields, trimmed of spaces, are an optional minus sign and
decimal digits that fit a signed 64-bit integer. Everything else is rejected with the first
failing reason: ``empty``, ``field_count`` or ``bad_integer``. The behavior field is kept
exactly as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.sources.storage import write_table

INTEGER_TEXT = r"\A-?[0-9]+\z"
FIELD_COUNT = 5
# Field positions (0-based) of the integer columns and the behavior text.
INTEGER_FIELDS = {"user_id": 0, "item_id": 1, "category_id": 2, "ts": 4}
BEHAVIOR_FIELD = 3


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return, then one leading byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(no_cr, r"\A\x{FEFF}", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parse result to every line: typed fields and ``reason`` (NULL when accepted)."""
    clean = clean_line(F.col("line"))
    fields = F.split(clean, ",", -1)
    parsed = lines.withColumn("_clean", clean).withColumn("_fields", fields)
    for name, pos in INTEGER_FIELDS.items():
        t = F.trim(F.get(F.col("_fields"), pos))
        parsed = parsed.withColumn(f"_{name}", F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint")))
    all_ints = None
    for name in INTEGER_FIELDS:
        ok = F.col(f"_{name}").isNotNull()
        all_ints = ok if all_ints is None else all_ints & ok
    reason = (
        F.when(F.col("_clean") == "", F.lit("empty"))
        .when(F.size("_fields") != FIELD_COUNT, F.lit("field_count"))
        .when(~all_ints, F.lit("bad_integer"))
    )
    return parsed.withColumn("reason", reason).withColumn("_behavior", F.get(F.col("_fields"), BEHAVIOR_FIELD))


def accepted_actions(parsed: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Typed behavior rows of the accepted lines, after the line's columns in ``keep``."""
    return parsed.where(F.col("reason").isNull()).select(
        *keep,
        F.col("_user_id").alias("user_id"),
        F.col("_item_id").alias("item_id"),
        F.col("_category_id").alias("category_id"),
        F.col("_behavior").alias("behavior"),
        F.col("_ts").alias("ts"),
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with where they came from and the first failing reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def ingest(lines: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Write accepted rows as a typed table and rejected lines to a quarantine table.

    Lines are read and parsed for each of the two writes, which is cheaper than keeping them. Both
    overwrite, so a rerun replaces the outputs instead of appending.
    """
    parsed = parse_lines(lines)
    write_table(accepted_actions(parsed), accepted_path)
    write_table(rejected_lines(parsed), rejected_path)
