"""Integer-exercise jobs over the ``int_samples`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import integers as ops
from shopflow.sources import tables


def int_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample doubled and plus 100."""
    return ops.int_map(tables.int_samples(spark, folder))


INT_MAP_SQL = "SELECT sample_id, value, value * 2 AS doubled, value + 100 AS plus_100 FROM int_samples"


def int_filter_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of samples below 50."""
    return ops.count_below(tables.int_samples(spark, folder), 50)


INT_FILTER_COUNT_SQL = "SELECT count(*) FILTER (WHERE value < 50)::BIGINT AS below_50 FROM int_samples"


def int_filter_compound(spark: SparkSession, folder: str) -> DataFrame:
    """Samples strictly between 19 and 70, or above 90."""
    return ops.compound_filter(tables.int_samples(spark, folder))


INT_FILTER_COMPOUND_SQL = "SELECT sample_id, value FROM int_samples WHERE (value > 19 AND value < 70) OR value > 90"


def int_split(spark: SparkSession, folder: str) -> DataFrame:
    """Samples split 0.2 / 0.6 / 0.2 at random by a seeded hash of the sample id."""
    return ops.split_parts(tables.int_samples(spark, folder))


# The same seeded hash in DuckDB: the first 32 bits of md5('42:' || sample_id) over 2^32.
_SPLIT_U = "(('0x' || substr(md5('42:' || sample_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0)"
INT_SPLIT_SQL = f"""
SELECT sample_id, value, (CASE WHEN {_SPLIT_U} < 0.2 THEN 0 WHEN {_SPLIT_U} < 0.8 THEN 1 ELSE 2 END)::INTEGER AS split
FROM int_samples
"""


def int_group_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Samples grouped by value mod 3 = 1 or not, each value with its multiplicity."""
    return ops.group_sorted(tables.int_samples(spark, folder))


INT_GROUP_SORTED_SQL = """
SELECT CASE WHEN value % 3 = 1 THEN 'group1' ELSE 'group2' END AS grp, value, count(*)::BIGINT AS n
FROM int_samples GROUP BY grp, value
"""


def int_union(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of parts 0 and 2 of the random split."""
    return ops.union_of_parts(tables.int_samples(spark, folder))


INT_UNION_SQL = f"SELECT sample_id, value FROM ({INT_SPLIT_SQL}) s WHERE split IN (0, 2)"


def int_head(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 samples with the smallest ids."""
    return ops.head(tables.int_samples(spark, folder), 13)


INT_HEAD_SQL = """
SELECT row_number() OVER (ORDER BY sample_id)::INTEGER AS pos, sample_id, value
FROM int_samples ORDER BY sample_id LIMIT 13
"""


def int_bottom_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 1,500 smallest values, ties by sample id."""
    return ops.bottom_k(tables.int_samples(spark, folder), 1500)


INT_BOTTOM_K_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY value, sample_id)::INTEGER AS rank, sample_id, value FROM int_samples)
WHERE rank <= 1500
"""


def int_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 3,000 largest values, ties by sample id."""
    return ops.top_k(tables.int_samples(spark, folder), 3000)


INT_TOP_K_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY value DESC, sample_id)::INTEGER AS rank, sample_id, value FROM int_samples)
WHERE rank <= 3000
"""


def int_exercise_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole integer exercise as one report of (metric, value) rows."""
    return ops.exercise_report(tables.int_samples(spark, folder))
