"""The integer exercise over a table of ``(sample_id, value)`` samples: maps, filters, a random
split, grouping, bag union, head and bottom/top-k, each as one DataFrame plan.

Every limit has a total order (value, then sample_id), so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.sampling import weighted_split

SPLIT_WEIGHTS = (0.2, 0.6, 0.2)
SPLIT_SEED = 42


def int_map(df: DataFrame) -> DataFrame:
    return df.select("sample_id", "value", (F.col("value") * 2).alias("doubled"), (F.col("value") + 100).alias("plus_100"))


def count_below(df: DataFrame, bound: int = 50) -> DataFrame:
    return df.agg(F.count_if(F.col("value") < F.lit(bound)).alias(f"below_{bound}"))


def compound_filter(df: DataFrame) -> DataFrame:
    """Values strictly between 19 and 70, or above 90."""
    v = F.col("value")
    return df.where(((v > 19) & (v < 70)) | (v > 90)).select("sample_id", "value")


def split_parts(df: DataFrame, weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED) -> DataFrame:
    return weighted_split(df, weights, "sample_id", seed=seed, out="split").select(
        "sample_id", "value", F.col("split").cast("int")
    )


def group_sorted(df: DataFrame) -> DataFrame:
    """Bucket 'group1' when value mod 3 = 1, else 'group2': each bucket's values with multiplicity.

    ``(bucket, value, n)`` is the sorted list with duplicates in bounded size: a hot bucket never
    becomes one unbounded array.
    """
    grp = F.when(F.pmod(F.col("value"), F.lit(3)) == 1, F.lit("group1")).otherwise(F.lit("group2"))
    return df.groupBy(grp.alias("grp"), "value").agg(F.count(F.lit(1)).alias("n"))


def union_of_parts(df: DataFrame, first: int = 0, second: int = 2, weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED) -> DataFrame:
    """Bag union of two parts of the random split: rows of ``first`` then rows of ``second``."""
    parts = split_parts(df, weights, seed)
    a = parts.where(F.col("split") == first).select("sample_id", "value")
    b = parts.where(F.col("split") == second).select("sample_id", "value")
    return a.unionByName(b)


def head(df: DataFrame, n: int = 13) -> DataFrame:
    """The ``n`` rows with the smallest sample_id, numbered ``pos`` 1..n."""
    top = df.orderBy("sample_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("sample_id")).cast("int").alias("pos"), "sample_id", "value")


def bottom_k(df: DataFrame, k: int = 1500) -> DataFrame:
    """The ``k`` smallest values, ties by sample_id, ranked 1..k (a top-k sort, not a full sort)."""
    top = df.orderBy(F.asc("value"), F.asc("sample_id")).limit(k)
    w = Window.orderBy(F.asc("value"), F.asc("sample_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sample_id", "value")


def top_k(df: DataFrame, k: int = 3000) -> DataFrame:
    """The ``k`` largest values, ties by sample_id, ranked 1..k."""
    top = df.orderBy(F.desc("value"), F.asc("sample_id")).limit(k)
    w = Window.orderBy(F.desc("value"), F.asc("sample_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sample_id", "value")


def exercise_report(df: DataFrame) -> DataFrame:
    """The whole exercise as ``(step, metric, value)`` rows.

    Counts, map sums, filter and split sizes, group sizes and the union size come from one
    aggregate over the samples; head and top-k are bounded top-k sorts.
    """
    parts = split_parts(df)
    v = F.col("value")
    grp1 = F.pmod(v, F.lit(3)) == 1
    stats = parts.agg(
        F.count(F.lit(1)).alias("count_rows"),
        F.sum(v * 2).alias("map_sum_doubled"),
        F.sum(v + 100).alias("map_sum_plus_100"),
        F.count_if(v < 50).alias("filter_below_50"),
        F.count_if(((v > 19) & (v < 70)) | (v > 90)).alias("filter_compound"),
        F.count_if(F.col("split") == 0).alias("split_part_0"),
        F.count_if(F.col("split") == 1).alias("split_part_1"),
        F.count_if(F.col("split") == 2).alias("split_part_2"),
        F.count_if(grp1).alias("group_group1_rows"),
        F.count_if(~grp1).alias("group_group2_rows"),
        F.count_if(F.col("split") != 1).alias("union_rows"),
    )
    names = [c for c in stats.columns]
    stack = ", ".join(f"'{c}', cast({c} as bigint)" for c in names)
    metrics = stats.selectExpr(f"stack({len(names)}, {stack}) as (metric, value)")
    heads = head(df).select(F.concat(F.lit("head_"), F.col("pos").cast("string")).alias("metric"), F.col("sample_id").alias("value"))
    tops = top_k(df).agg(
        F.min("value").alias("top_k_min_value"), F.max("value").alias("top_k_max_value"), F.count(F.lit(1)).alias("top_k_rows")
    )
    tk = tops.selectExpr(
        "stack(3, 'top_k_min_value', cast(top_k_min_value as bigint), 'top_k_max_value', cast(top_k_max_value as bigint), "
        "'top_k_rows', cast(top_k_rows as bigint)) as (metric, value)"
    )
    return metrics.unionByName(heads).unionByName(tk)
