"""Orders in which shoppers act on items within a session."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import is_non_view


def item_sequences(rows: DataFrame) -> DataFrame:
    """``(user_id, session_no, sequence)`` of each session with a non-view action: its items second by second.

    ``rows`` is the log with session numbers. Items of the same second stand together, without an order.
    """
    seconds = rows.where(is_non_view()).groupBy("user_id", "session_no", "ts").agg(F.collect_set("item_id").alias("items"))
    steps = F.array_sort(F.collect_list(F.struct("ts", "items")))
    return seconds.groupBy("user_id", "session_no").agg(steps.getField("items").alias("sequence"))


def frequent_patterns(sequences: DataFrame, min_support: float = 0.001) -> DataFrame:
    """``(items, freq)``: every order of items that at least two sequences and the share ``min_support`` of them hold.

    Other actions may lie between a pattern's items, and an item may recur. ``sequences`` is read several
    times, so it should be a written table. Patterns have no greatest length.
    """
    n = sequences.count()
    need = max(2, ceil(Decimal(str(min_support)) * n))
    if n < need:
        return sequences.sparkSession.createDataFrame([], "items array<bigint>, freq bigint")
    # Half a sequence less, for the miner rounds the share up to whole sequences.
    miner = PrefixSpan(minSupport=(need - 0.5) / n, maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(sequences)
    # The miner also finds items of the same second, which have no order.
    ordered = found.where(F.forall("sequence", lambda step: F.size(step) == 1))
    return ordered.select(F.flatten("sequence").alias("items"), "freq")
