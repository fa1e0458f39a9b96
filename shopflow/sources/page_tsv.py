"""Parse raw page TSV lines (labeled and unlabeled page files) into typed records.

The files are read as text lines, not with a quote-aware CSV reader: every double quote is
deleted and one trailing carriage return removed. A line equal to its file's first line (cleaned
the same way) is a header and is dropped. Other lines are split on tabs and accepted when they
have the expected field count, every numeric field (4 to 25) is ``?`` or a decimal number, and,
for labeled files, field 26 is ``0`` or ``1``. Rejected lines carry the first failing reason:
``empty``, ``field_count``, ``bad_number`` or ``bad_label``.

The header of each file is found with one aggregate (one row per file) joined back on the file
name; all checks are built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELED_FIELDS = 27
UNLABELED_FIELDS = 26
FIRST_NUMERIC = 4
NUMERIC_COUNT = 22
NUMERIC_FIELDS = range(FIRST_NUMERIC, FIRST_NUMERIC + NUMERIC_COUNT)
LABEL_FIELD = 26
# A decimal number with optional sign, fraction and exponent; spaces around are allowed.
DECIMAL_TEXT = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
MISSING = "?"


def clean_line(line: Column) -> Column:
    """Delete every double quote and one trailing carriage return."""
    return F.regexp_replace(F.replace(line, F.lit('"'), F.lit("")), r"\r\z", "")


def _with_headers(lines: DataFrame) -> DataFrame:
    cleaned = lines.withColumn("_clean", clean_line(F.col("line")))
    # The first line number comes from a hash aggregate of numbers; only those lines' texts move on.
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    headers = cleaned.join(first, ["file_name", "line_no"]).groupBy("file_name").agg(F.min("_clean").alias("_header"))
    return cleaned.join(headers, "file_name")


def _numeric_fields(fields: Column) -> Column:
    return F.slice(fields, FIRST_NUMERIC + 1, NUMERIC_COUNT)


def parse_lines(lines: DataFrame, labeled: bool) -> DataFrame:
    """Every line with ``is_header``, ``reason`` (NULL when accepted) and the parsed fields."""
    expected = LABELED_FIELDS if labeled else UNLABELED_FIELDS
    parsed = _with_headers(lines)
    fields = F.split(F.col("_clean"), "\t", -1)
    parsed = parsed.withColumn("_fields", fields).withColumn("is_header", F.col("_clean") == F.col("_header"))
    numbers_ok = F.forall(_numeric_fields(F.col("_fields")), lambda x: (x == F.lit(MISSING)) | x.rlike(DECIMAL_TEXT))
    reason = (
        F.when(F.col("_clean") == "", F.lit("empty"))
        .when(F.size("_fields") != expected, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    if labeled:
        reason = reason.when(~F.get(F.col("_fields"), LABEL_FIELD).isin("0", "1"), F.lit("bad_label"))
    return parsed.withColumn("reason", F.when(~F.col("is_header"), reason))


def records(parsed: DataFrame, labeled: bool, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Accepted records: the line's columns in ``keep``, ``url, page_id, category, numeric`` (NULL where '?')
    and ``label``."""
    f = F.col("_fields")
    numeric = F.transform(
        _numeric_fields(f), lambda x: F.when(x == F.lit(MISSING), F.lit(None)).otherwise(F.trim(x).cast("double"))
    )
    cols = [
        *keep,
        F.get(f, 0).alias("url"),
        F.get(f, 1).alias("page_id"),
        F.get(f, 3).alias("category"),
        numeric.alias("numeric"),
    ]
    if labeled:
        cols.append(F.get(f, LABEL_FIELD).cast("double").alias("label"))
    return parsed.where(~F.col("is_header") & F.col("reason").isNull()).select(*cols)


def rejects(parsed: DataFrame) -> DataFrame:
    """Lines that are neither headers nor accepted, with the first failing reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def header_field_names(lines: DataFrame) -> list[str]:
    """Field names from the header of the first file (by name), which is its line of the smallest number."""
    first = lines.select("file_name", "line_no").orderBy("file_name", "line_no").first()
    if first is None:
        return []
    header = lines.where((F.col("file_name") == first["file_name"]) & (F.col("line_no") == first["line_no"]))
    return header.agg(F.min(clean_line(F.col("line")))).first()[0].split("\t")
