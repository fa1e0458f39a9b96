"""Shards of even size: vector bin packing of groups of documents.

Every group has a size in several measures at once, such as bytes, tokens and rows. Groups are placed
from the largest to the smallest, each in the shard where the dot product of the group's sizes and
the shard's remaining capacity is highest: there it uses up what is left over most.

Rows of one group share a shard. There can be billions of groups, so small ones are packed by the
thousand: a hash of the group deals them into a fixed number of parcels, and parcels are packed. Only
a group that exceeds what one shard can hold is cut, into parcels of its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.inputs import keep, read_documents
from shopflow.llm.token_counts import with_token_counts

SHARDS = 40
PARCELS = 1024  # parcels to a shard, on average
ROW_BYTES = 16  # what a document takes besides its text


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``sizes`` (items by measures)."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1e-300) * shards  # 1 is a full shard
    left = np.ones((shards, sizes.shape[1]))
    chosen = np.zeros(len(sizes), np.int64)
    for item in np.lexsort((np.arange(len(sizes)), -share.max(axis=1))):
        chosen[item] = np.argmax(left @ share[item])
        left[chosen[item]] -= share[item]
    return chosen


def assign_shards(
    spark: SparkSession, rows: DataFrame, group_col: str, order_col: str, size_cols: list[str], shards: int = SHARDS
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in it, without gaps.

    ``size_cols`` are the measures to balance, besides the number of rows; a null size counts as 0.
    Rows with equal ``group_col`` (nulls are one group) stay together unless they exceed one shard.
    Repeated rows are placed one by one. An empty table gives an empty result.
    """
    parcels = shards * PARCELS
    sized = rows.select(
        "*",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_size_{i}") for i, c in enumerate(size_cols)],
        F.xxhash64(F.col(group_col)).alias("_group"),
        F.rand(7).alias("_deal"),
    )
    # Written once, so that the random deal of large groups is the same for every later step.
    sized = keep(sized, spark, "shards")
    measures = [F.sum(f"_size_{i}").alias(f"m{i}") for i in range(len(size_cols))] + [F.count("*").alias("rows")]
    names = [f"m{i}" for i in range(len(size_cols))] + ["rows"]
    total = sized.agg(*measures).first()
    # No more than `shards` groups per measure can each exceed a shard's share.
    exceeds = [F.col(n) / F.lit(float(total[n] or 1)) * shards for n in names]
    large = sized.groupBy("_group").agg(*measures).withColumn("shares", F.greatest(*exceeds)).filter("shares > 1")
    large = large.select("_group", F.ceil(F.col("shares") * 64).cast("int").alias("_cuts"))
    cut = sized.join(F.broadcast(large), "_group", "left")
    parcel = F.when(F.col("_cuts").isNull(), F.pmod("_group", F.lit(parcels))).otherwise(
        F.xxhash64("_group", F.floor(F.col("_deal") * F.col("_cuts")))
    )
    cut = cut.withColumn("_parcel", parcel).drop("_cuts", "_group", "_deal")

    # At most `parcels` rows, and 64 for each shard that large groups fill.
    loads = cut.groupBy("_parcel").agg(*measures).orderBy("_parcel").collect()
    if not loads:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    counts = np.array([r["rows"] for r in loads])
    chosen = pack(np.array([[float(r[n]) for n in names] for r in loads]), shards)
    first = np.zeros(len(loads), np.int64)
    for shard in range(shards):
        own = np.flatnonzero(chosen == shard)
        first[own] = np.cumsum(counts[own]) - counts[own]
    placed = spark.createDataFrame(
        [(r["_parcel"], int(s), int(f)) for r, s, f in zip(loads, chosen, first, strict=True)], "_parcel long, shard int, _first long"
    )
    within = Window.partitionBy("_parcel").orderBy(F.col(order_col))
    numbered = cut.withColumn("_place", F.row_number().over(within) - 1).join(F.broadcast(placed), "_parcel")
    return numbered.select(
        *[F.col(f"`{c}`") for c in rows.columns], "shard", (F.col("_first") + F.col("_place")).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards are even in bytes, tokens and rows, and equal texts
    share one."""
    text = F.coalesce("text", F.lit(""))
    sized = read_documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        "text",
    )
    placed = assign_shards(spark, with_token_counts(spark, sized), "text_hash", "doc_id", ["size", "n_tokens"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
