"""Nearest vectors by a permutation index.

Every vector is represented by its nearest pivots in order, nearest first: vectors that see the same
pivots in the same order lie close together. A block of vectors posts these ranks in one inverted
file per pivot. A query walks only the files of its own nearest pivots and sums the rank differences
(Spearman's footrule, a missing pivot counting as the last rank). The vectors with the smallest sums
are ranked again by their exact cosine.

The pivots are a bounded sample; every vector is indexed. Vectors are dealt into blocks and queries
into groups, and each pair of them is one unit of work with bounded memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.sources.tables import table_path
from shopflow.llm.inputs import keep

PIVOTS = 256
PREFIX = 128  # nearest pivots that represent a vector
CANDIDATE_SHARE = 0.25  # share of a block that is ranked again by cosine ...
LEAST_CANDIDATES = 1000  # ... and at least so many vectors of each block
BLOCK_VECTORS = 16384
GROUP_QUERIES = 1024


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :PREFIX]


def _searcher(pivots: np.ndarray, k: int):
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and block.num_rows:
            vectors, wanted = _unit(block.column("unit")), _unit(queries.column("unit"))
            seen = _nearest_pivots(vectors, pivots)
            prefix = seen.shape[1]
            # The inverted files: for each pivot, who lists it and at which rank.
            order = np.argsort(seen.ravel(), kind="stable")
            starts = np.searchsorted(seen.ravel()[order], np.arange(len(pivots) + 1))
            owner, rank = (order // prefix).astype(np.int32), (order % prefix).astype(np.int32)
            ids = block.column("ids").combine_chunks()
            id_starts, id_values = ids.offsets.to_numpy(), ids.values.to_numpy()
            size = min(len(vectors), max(LEAST_CANDIDATES, int(len(vectors) * CANDIDATE_SHARE)))
            own_ids = queries.column("query_id").to_numpy()
            for query, own, mine in zip(wanted, own_ids, _nearest_pivots(wanted, pivots), strict=True):
                footrule = np.zeros(len(vectors), np.int32)
                for at, pivot in enumerate(mine):
                    files = slice(starts[pivot], starts[pivot + 1])
                    footrule[owner[files]] += np.abs(rank[files] - at) - prefix
                near = np.argpartition(footrule, size - 1)[:size]
                score = (vectors[near] * query).sum(axis=1)
                best = near[np.argsort(-score, kind="stable")[: k + 1]]
                floor = (vectors[best[-1]] * query).sum()
                chosen = near[score >= floor]  # ties at the end of the list included
                counts = id_starts[chosen + 1] - id_starts[chosen]
                hits = np.concatenate([id_values[id_starts[c] : id_starts[c + 1]] for c in chosen])
                values = np.repeat(score[score >= floor], counts)
                other = hits != own
                hits, values = hits[other], values[other]
                top = np.lexsort((hits, -values))[:k]
                found.append((np.full(len(top), own), hits[top], values[top]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table(
            {n: pa.array(c, t) for n, c, t in zip(("query_id", "id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)}
        )

    return search


def nearest_vectors(
    spark: SparkSession, vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, <id>, score)``: the ``k`` nearest other vectors of each row where ``is_query``
    holds, by cosine in double precision, ties to the smaller id.

    A null id, a null, empty or zero vector, and one that holds a null or a non-finite number take no
    part, nor do vectors of another length than most have. Rows repeated exactly count once. Equal
    vectors are indexed as one with their ``k + 1`` smallest ids, which is all that any answer can
    need. An empty table gives an empty result. Other columns are ignored.
    """
    wide = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    valid = (
        vectors.select(F.col(id_col).cast("long").alias("id"), wide.alias("vector"), is_query.alias("asked"))
        .filter(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .filter(finite)
        .withColumn("norm", norm)
        .filter("norm > 0")
        .select("id", "asked", F.transform("vector", lambda x: x / F.col("norm")).alias("unit"))
        .distinct()
    )
    valid = keep(valid, spark, "vector-search")
    lengths = valid.groupBy(F.size("unit").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    same = valid.filter(F.size("unit") == lengths["n"])

    sample = same.select("unit", F.xxhash64("unit").alias("h")).distinct().orderBy("h").limit(PIVOTS).collect()
    pivots = np.array([row["unit"] for row in sample])

    first = Window.partitionBy("unit").orderBy("id")
    classes = same.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
    classes = classes.groupBy("unit").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    count, asked = same.count(), same.filter("asked").count()
    blocks, groups = -(-count // BLOCK_VECTORS), max(1, -(-asked // GROUP_QUERIES))

    posted = classes.select(
        "unit",
        "ids",
        F.pmod(F.xxhash64("unit"), F.lit(blocks).cast("long")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"),
    )
    queries = same.filter("asked").select(
        F.col("id").alias("query_id"),
        "unit",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"),
    )
    found = (
        queries.groupBy("block", "part")
        .cogroup(posted.groupBy("block", "part"))
        .applyInArrow(_searcher(pivots, k), "query_id long, id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest_vectors(spark, vectors, F.col("vec_id") % 50 == 0)
