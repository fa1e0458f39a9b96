"""Mixing sources to target weights.

Taken as they are, large sources drown small ones. Raising each source's share of all tokens to a power
below one and normalising evens the shares out. The power is found by bisection, so that the mix
reaches a wanted entropy or repeats no source more often than allowed.

The weights are then realised in blocks of equal token budget. In every pass over a source its
documents are permuted afresh; they are dealt into the blocks in that order, so each block holds the
sources in the target proportions, and documents within a block are permuted again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.inputs import read_documents
from shopflow.llm.token_counts import with_token_counts

REPEATS = 2.0  # passes over the most repeated source while the least repeated one is seen once
BLOCK_TOKENS = 1 << 20
BINS = 1024  # parts of a source's permutation that are ordered on their own
MOST_SOURCES = 100_000


def weights_at(tokens: dict, power: float) -> dict:
    """Each source's share of all tokens, raised to ``power`` and normalised."""
    largest = max(tokens.values())
    raised = {s: (n / largest) ** power for s, n in tokens.items()}
    total = math.fsum(raised.values())
    return {s: r / total for s, r in raised.items()}


def _bisect(fits: Callable[[float], bool]) -> float:
    """The largest power in [0, 1] that fits, where smaller powers fit whenever larger ones do; or 0."""
    low, high = 0.0, 1.0
    if fits(high):
        return high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if fits(middle) else (low, middle)
    return low


def power_for_entropy(tokens: dict, bits: float) -> float:
    """The power closest to 1 whose weights have an entropy of at least ``bits``."""
    return _bisect(lambda p: -math.fsum(w * math.log2(w) for w in weights_at(tokens, p).values() if w > 0) >= bits)


def power_for_repeats(tokens: dict, most: float) -> float:
    """The power closest to 0 at which no source is passed over more than ``most`` times as often as
    another."""

    def passes(power: float) -> float:
        ratios = [w / tokens[s] for s, w in weights_at(tokens, power).items()]
        return max(ratios) / min(ratios)

    return 1 - _bisect(lambda evened: passes(1 - evened) <= most)


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    tokens: Column,
    source_col: str = "source",
    key_cols: tuple[str, ...] = ("doc_id",),
    repeats: float = REPEATS,
    entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """``docs`` in the target mix: a row for each time a document is drawn, with ``mix_weight`` (its
    source's), ``mix_pass`` (from 0), ``mix_block`` and ``mix_rank``, which orders a block.

    With ``entropy``, in bits, the weights are as even as that asks; otherwise as even as ``repeats``
    allows. The budget is such that the source repeated least is passed over once: every document is
    drawn at least once. Of the last, partial pass over a source, those documents are drawn that start
    within the budget.

    Null sources are one source of their own. A null or non-positive number of tokens counts as one.
    Rows with equal keys are drawn alike. An empty table gives an empty result.
    """
    size = F.greatest(F.coalesce(tokens.cast("long"), F.lit(1)), F.lit(1))
    # The caller's columns travel in one struct, so they may have any names.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    keyed = docs.select(row, size.alias("_tokens"), F.xxhash64(F.col(source_col)).alias("_source"), F.xxhash64(*key_cols).alias("_key"))
    sums = keyed.groupBy("_source").agg(F.sum("_tokens").alias("n")).limit(MOST_SOURCES + 1).collect()
    if len(sums) > MOST_SOURCES:
        raise ValueError(f"{source_col} has more than {MOST_SOURCES} values, too many to be sources")
    total = {r["_source"]: r["n"] for r in sums} or {0: 1}
    power = power_for_repeats(total, repeats) if entropy is None else power_for_entropy(total, entropy)
    weights = weights_at(total, power)
    budget = max(total[s] / w for s, w in weights.items())
    rows = [(s, w, w * budget, w * block_tokens, max(1, math.ceil(w * budget / total[s] - 1e-9))) for s, w in weights.items()]
    plan = spark.createDataFrame(rows, "_source long, mix_weight double, _budget double, _per_block double, _passes int")

    # Each pass permutes a source by a hash; bins of the hash give every task a short stretch to order.
    drawn = (
        keyed.join(F.broadcast(plan), "_source")
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)))
        .withColumn("mix_rank", F.xxhash64("_key", "mix_pass"))
        .withColumn("_bin", F.pmod("mix_rank", F.lit(BINS)))
    )
    bin_cols = ["_source", "mix_pass", "_bin"]
    earlier = Window.partitionBy("_source").orderBy("mix_pass", "_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = drawn.groupBy(*bin_cols).agg(F.sum("_tokens").alias("_sum"))
    bins = bins.select(*bin_cols, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*bin_cols).orderBy("mix_rank").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("_before") + F.coalesce(F.sum("_tokens").over(within), F.lit(0))
    placed = drawn.join(bins, bin_cols).withColumn("_at", at).filter((F.col("mix_pass") == 0) | (F.col("_at") < F.col("_budget")))
    return placed.select(
        "_row.*",
        "mix_weight",
        "mix_pass",
        F.floor(F.col("_at") / F.col("_per_block")).cast("long").alias("mix_block"),
        "mix_rank",
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every draw of every document in a mix that repeats no source more than twice as often as another."""
    docs = with_token_counts(spark, read_documents(spark, folder).select("doc_id", "source", "text"))
    return mix_sources(spark, docs, F.col("n_tokens"))
