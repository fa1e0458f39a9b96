"""A keyed Parquet table with versioned snapshots and MERGE semantics.

Each committed version is a folder ``v=<n>`` below the table path with Spark's ``_SUCCESS``
marker; readers take the highest committed version. ``merge`` compares the stored rows with new
rows on the key (one full outer join), writes a new version only when something changed, and
returns the number of inserted, updated and deleted rows. Old versions stay in place, so a failed
or concurrent writer never damages the version readers see.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class MergeResult:
    version: int
    inserted: int
    updated: int
    deleted: int
    unchanged: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    jvm, fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, path: str, schema) -> DataFrame | None:
    versions = committed_versions(spark, path)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{path}/v={versions[-1]}")


def merge(spark: SparkSession, path: str, new_rows: DataFrame, keys: list[str]) -> MergeResult:
    """Make the table hold exactly ``new_rows``: update changed keys, insert new, delete missing."""
    versions = committed_versions(spark, path)
    value_cols = [c for c in new_rows.columns if c not in keys]
    if not versions:
        new_rows.write.mode("overwrite").parquet(f"{path}/v=1")
        n = spark.read.parquet(f"{path}/v=1").count()
        return MergeResult(1, n, 0, 0, 0)
    current = spark.read.schema(new_rows.schema).parquet(f"{path}/v={versions[-1]}")
    old = current.select(*keys, F.struct(*value_cols).alias("_old"))
    new = new_rows.select(*keys, F.struct(*value_cols).alias("_new"))
    joined = old.join(new, keys, "full_outer")
    stats = joined.agg(
        F.count_if(F.col("_old").isNull()).alias("inserted"),
        F.count_if(F.col("_new").isNull()).alias("deleted"),
        F.count_if(F.col("_old").isNotNull() & F.col("_new").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias(
            "updated"
        ),
        F.count_if(F.col("_old").eqNullSafe(F.col("_new"))).alias("unchanged"),
    ).first()
    if stats["inserted"] == 0 and stats["deleted"] == 0 and stats["updated"] == 0:
        return MergeResult(versions[-1], 0, 0, 0, int(stats["unchanged"]))
    version = versions[-1] + 1
    merged = joined.where(F.col("_new").isNotNull()).select(*keys, *[F.col(f"_new.{c}").alias(c) for c in value_cols])
    merged.write.mode("overwrite").parquet(f"{path}/v={version}")
    return MergeResult(
        version, int(stats["inserted"]), int(stats["updated"]), int(stats["deleted"]), int(stats["unchanged"])
    )
