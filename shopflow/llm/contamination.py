"""Benchmark passages inside documents, found with DataFrame functions alone.

Texts are compared as five-word shingles of lower-case letters and digits, so case, marks and line
breaks do not hide a copy. The search narrows down in four steps:

1. A window can only resemble an item if it shares a shingle with it. Each shared shingle tells where
   a copy of the item would start, which places a window of the item's own size.
2. Windows and items get 64-bit SimHash fingerprints: each bit is the vote of all shingles, repeated
   ones voting as often as they occur.
3. Fingerprints are cut into 8 blocks. Of two within distance 23, one block differs in at most two
   bits, so a join on every block, with up to two bits flipped on the items' side, finds all of them.
   Windows right at the least similarity lie further apart about once in 100,000 times.
4. The pairs are confirmed by their exact weighted similarity: the shingles both have, counted as often
   as both have them, over those that either has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.inputs import keep, read_documents, settle
from shopflow.sources.tables import table_path

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 23
BLOCKS = 8  # of 8 bits; 23 // 8 = 2 differing bits allowed in a block


def _with_shingles(df: DataFrame, text_col: str) -> DataFrame:
    """Replace the text by ``shingles``, hashes of every five successive words; null for shorter texts."""
    words = F.filter(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashes(found: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(found) - SHINGLE), lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(SHINGLE)]))
        return F.when(F.size(found) >= SHINGLE, each)

    # As the argument of a function the words are split once, not again for every shingle.
    return df.withColumn("shingles", F.get(F.transform(F.array(words), hashes), F.lit(0))).drop(text_col)


def _fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each window's ``shingles``. Two bits are counted in one long, 32 bits apart."""
    votes = windows.select(*keys, F.explode("shingles").alias("h"))
    pair = F.lit((1 << 32) | 1)
    counted = votes.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.sum(F.shiftrightunsigned("h", k).bitwiseAND(pair)).alias(f"v{k}") for k in range(32)]
    )
    bits = F.lit(0).cast("long")
    for k in range(32):
        low, high = F.col(f"v{k}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftright(f"v{k}", 32)
        for votes_for, place in ((low, k), (high, k + 32)):
            bits = bits.bitwiseOR(F.when(votes_for * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), place)).otherwise(F.lit(0)))
    return counted.select(*keys, bits.alias("fingerprint"))


def _block(i: int) -> Column:
    return F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255)).cast("int")


def benchmark_passages(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(<id>, row_key, <item>, similarity, first_word, n_words)``: each item that a document holds, at
    the place where it fits best. ``row_key`` hashes the document's text.

    Documents without such a passage give no row. Null and blank texts, and items or documents of fewer
    than five words, never match. Repeated documents give a row once for each id; equal items match
    alike. Items without an id are found too, and different items that share an id give a row each.
    Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("row_key"), F.col(text_col).alias("text"))
    named = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    # Ids may be missing or stand for several items, so the text is part of the key.
    item = _with_shingles(named.withColumn("item_key", F.xxhash64(F.col("item").isNull(), F.xxhash64("item"), F.xxhash64("text"))), "text")
    item = keep(item.filter("shingles is not null").withColumn("size", F.size("shingles")), spark, "benchmark-items")
    posted = item.select("size", F.posexplode("shingles").alias("item_at", "h")).distinct()

    # Equal texts are searched once.
    positions = _with_shingles(source.select("row_key", "text"), "text").select("row_key", F.posexplode("shingles").alias("at", "h"))
    windows = positions.join(posted, "h").select("row_key", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start"), "size")
    windows = keep(windows.distinct(), spark, "benchmark-windows")

    # The few texts with a window are picked out first. Their keys are a table of their own, so Spark knows
    # its size and sends it to the texts, rather than all texts to it, for as long as it is small.
    found = keep(windows.select("row_key").distinct(), spark, "benchmark-texts")
    texts = source.select("row_key", "text").join(found, "row_key", "left_semi").dropDuplicates(["row_key"])
    hit = windows.groupBy("row_key").agg(F.collect_set(F.struct("start", "size")).alias("windows"))
    texts = texts.join(hit, "row_key")
    placed = _with_shingles(texts, "text").select("row_key", "shingles", F.explode("windows").alias("w"))
    window = placed.select("row_key", "w.start", "w.size", F.slice("shingles", F.col("w.start") + 1, F.col("w.size")).alias("shingles"))
    window = keep(window, spark, "benchmark-windows")

    of_window, of_item = ["row_key", "start", "size"], ["item_key", "size"]
    marked = keep(_fingerprints(window, of_window), spark, "benchmark-fingerprints")
    item_marked = keep(_fingerprints(item, of_item), spark, "benchmark-fingerprints")
    blocks = F.explode(F.array(*[F.struct(F.lit(i).alias("block"), _block(i).alias("value")) for i in range(BLOCKS)]))
    flips = F.explode(F.array(*[F.lit(f) for f in range(256) if f.bit_count() <= RADIUS // BLOCKS]))
    known = item_marked.select(*of_item, F.col("fingerprint").alias("item_print"), blocks.alias("b")).withColumn("flip", flips)
    variant = F.struct(F.col("b.block").alias("block"), F.col("b.value").bitwiseXOR(F.col("flip")).alias("value"))
    known = known.select(*of_item, "item_print", variant.alias("b"))
    near = (
        marked.select(*of_window, "fingerprint", blocks.alias("b"))
        .join(known, ["size", "b"])
        .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select(*of_window, "item_key")
        .distinct()
    )

    def weights(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return df.select(*keys, F.explode("shingles").alias("h")).groupBy(*keys, "h").agg(F.count("*").alias(name))

    both = near.join(weights(window, of_window, "in_window"), of_window).join(weights(item, of_item, "in_item"), [*of_item, "h"])
    shared = both.groupBy(*of_window, "item_key").agg(F.sum(F.least("in_window", "in_item")).alias("shared"))
    lengths = window.select(*of_window, F.size("shingles").alias("held"))
    scored = shared.join(lengths, of_window).withColumn("similarity", F.col("shared") / (F.col("held") + F.col("size") - F.col("shared")))
    best = (
        scored.filter(F.col("similarity") >= SIMILARITY)
        .groupBy("row_key", "item_key")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("from"), "size")).alias("best"))
    )
    return (
        source.select("id", "row_key")
        .distinct()
        .join(best.join(item.select("item_key", "item"), "item_key"), "row_key")
        .select(
            F.col("id").alias(id_col),
            "row_key",
            F.col("item").alias(item_col),
            "best.similarity",
            (-F.col("best.from")).alias("first_word"),
            (F.col("best.size") + SHINGLE - 1).alias("n_words"),
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns, whatever their names."""

    def found() -> DataFrame:
        passages = benchmark_passages(spark, docs, items, id_col=text_col, text_col=text_col)
        return passages.select(F.col("row_key").alias("key")).distinct()

    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(text_col).alias("key"))
    return keyed.join(settle(spark, "contaminated", found), "key", "left_anti").select("row.*")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return benchmark_passages(spark, read_documents(spark, folder), items).drop("row_key")
