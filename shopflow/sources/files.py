"""Raw text files as line tables, and the generated table of uniform integers.

``read_lines`` turns exported files (behavior CSV, page TSV) into the ``(line_id, file_name,
line_no, line)`` table the parsers take, so files on disk go through exactly the same parsing and
quarantine as the line tables. Files are read as text lines, never with a quote-aware reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import hash_uniform


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with its file's name and 1-based line number.

    Only a newline ends a line. A large file is read in splits by many tasks: within a split, lines are
    numbered as they are read, and a small table with one row per split adds the lines of the file's
    earlier splits. No task ever holds a whole file.
    """
    split = ["file_name", "_start"]
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    sizes = raw.groupBy(*split).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*split, (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    numbered = raw.join(offsets, split).withColumn("line_no", F.col("_pos") + F.col("_offset"))
    return numbered.select(
        F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no", "line"
    )


def uniform_integers(
    spark: SparkSession, start: int, stop: int, length: int, seed: int = 42, partitions: int = 10
) -> DataFrame:
    """``(sample_id, value)``: ``|length|`` integers uniform on ``[start, stop]`` (bounds swapped if
    reversed), drawn from a seeded hash of the id, so the table is the same for any partitioning."""
    lo, hi = min(start, stop), max(start, stop)
    n = abs(length)
    ids = spark.range(0, n, 1, partitions).withColumnRenamed("id", "sample_id")
    u = hash_uniform(seed, "sample_id")
    return ids.withColumn("value", (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("long"))
