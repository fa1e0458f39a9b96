"""Probability of whole texts under a byte model trained on the corpus, beside a word-count base.

Two tables are counted over all training documents: words, and grams of six bytes. The grams make up a
partial-matching model (``byte_model``), which is divided by the latest bytes of the context, so it may
be larger than any task's memory. Only common words and grams travel with the tasks that read the texts;
all others, those never counted too, are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.byte_model import SHARED, ByteModel, Lookup, grams
from shopflow.llm.hashing import constants, word_hashes
from shopflow.llm.inputs import held_out, keep, read_documents, text_groups

ORDER = 5  # bytes of the longest context
# What is sent to every task at most; rarer grams and words are looked up by a join instead.
MODEL_GRAMS = 4_000_000
COMMON_WORDS = 500_000
HELD_ROWS = 2_000_000  # counts gathered in a task before they are passed on
PART_GRAMS = 1_000_000  # grams of the model that a task holds at a time, or those of one context if more

END_WORD = constants(7, 1)[0]  # the token that ends every text


def _words(text: bytes) -> np.ndarray:
    return np.append(word_hashes(text), END_WORD)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[bool, list] = {True: [], False: []}

    def passed_on(least: int) -> Iterator[pa.RecordBatch]:
        for is_word, parts in held.items():
            if sum(len(k) for k, _ in parts) > least:
                keys, counts = _merged(parts)
                held[is_word] = [(keys, counts)]
                if len(keys) > least:
                    held[is_word] = []
                    for at in range(0, len(keys), 1 << 18):
                        part = slice(at, at + (1 << 18))
                        size = len(keys[part])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(size, is_word)), pa.array(keys[part].view(np.int64)), pa.array(counts[part])],
                            names=["is_word", "key", "n"],
                        )

    for batch in batches:
        for _, texts in text_groups(batch):
            lowered = [t.lower() for t in texts]
            held[True].append(np.unique(np.concatenate([_words(t) for t in lowered]), return_counts=True))
            held[False].append(np.unique(np.concatenate([g for t in lowered for g in grams(t, ORDER)]), return_counts=True))
            yield from passed_on(HELD_ROWS)
    yield from passed_on(0)


def _threshold(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` of the counts reach."""
    steps = [1 << j for j in range(41)]
    row = counts.agg(*[F.count(F.when(F.col("n") >= s, 1)).alias(f"at_{s}") for s in steps]).first()
    return next((s for s in steps if row[f"at_{s}"] <= most), steps[-1])


def _arrays(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.select("key", "n").toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table.column("n").to_numpy()[order]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches sorted by context into tables that hold whole contexts."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        context = batch.column("context").to_numpy()
        last = int(np.searchsorted(context, context[-1]))
        if last and size + last >= PART_GRAMS:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, size, batch = [], 0, batch.slice(last)
        held.append(batch)
        size += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _gram_logs(counts: DataFrame, wanted: DataFrame, shared: Broadcast) -> DataFrame:
    """``(key, log)``: the log10 probability of each of the ``wanted`` grams under all ``counts``."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            keys, n = part.column("key").to_numpy().view(np.uint64), part.column("n").to_numpy()
            asked = keys[n == 0]
            if len(asked):
                model = ByteModel(keys[n > 0], n[n > 0], ORDER, shared.value)
                yield pa.RecordBatch.from_arrays([pa.array(asked.view(np.int64)), pa.array(model.log10(asked))], names=["key", "log"])

    rows = counts.select("key", "n").union(wanted.select("key", F.lit(0).cast("long")))
    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * (SHARED + 1)) - 1))
    return rows.withColumn("context", context).repartition("context").sortWithinPartitions("context").mapInArrow(rate, "key long, log double")


def _scorer(common_grams: Broadcast, common_words: Broadcast):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = common_words.value
        lookup, gram_logs = common_grams.value
        for batch in batches:
            for start, texts in text_groups(batch):
                rows = []
                for text in texts:
                    lowered = text.lower()
                    words = _words(lowered)
                    at = np.searchsorted(known, words)
                    hit = at < len(known)
                    hit[hit] = known[at[hit]] == words[hit]
                    chance, rare = 0.0, []
                    for own in grams(lowered, ORDER):
                        place = lookup.find(own)
                        chance += float(gram_logs[place[place >= 0]].sum())
                        rare.append(own[place < 0].view(np.int64))
                    rows.append(
                        (len(words), int(hit.sum()), float(logs[at[hit]].sum()), chance, words[~hit].view(np.int64), np.concatenate(rare))
                    )
                columns = list(zip(*rows, strict=True))
                others = [
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(r) for r in c]).astype(np.int32)), pa.array(np.concatenate(c)))
                    for c in columns[4:]
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(start, len(texts)),
                        pa.array(columns[0], pa.int64()),
                        pa.array(columns[1], pa.int64()),
                        pa.array(columns[2], pa.float64()),
                        pa.array(columns[3], pa.float64()),
                        *others,
                    ],
                    names=["id", "n_tokens", "n_common", "common_log", "common_score", "others", "other_grams"],
                )

    return score


def text_probabilities(
    spark: SparkSession, docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(<id>, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    A-Z are lower-cased. ``score`` is the log10 probability of the text's bytes and its end under the
    byte model; ``base_score`` that of its words and its end, each taken alone with its count in
    ``training`` plus one. Null texts count as empty, which still have an end. With an empty
    ``training`` no token is known. Repeated rows, null ids and other columns change nothing.
    """
    learned = training.select(F.col(text_col).alias("text")).mapInArrow(_count, "is_word boolean, key long, n long")
    counts = keep(learned.groupBy("is_word", "key").agg(F.sum("n").alias("n")), spark, "text-counts")
    words, bytes_ = counts.filter("is_word"), counts.filter("not is_word")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds")).first()

    # No more than the grams of three bytes that UTF-8 allows and texts use.
    shortened = bytes_.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (SHARED + 1)) - 1)).alias("key")).agg(F.sum("n").alias("n"))
    shared = spark.sparkContext.broadcast(_arrays(shortened))
    common = _gram_logs(bytes_, bytes_.filter(F.col("n") >= _threshold(bytes_, MODEL_GRAMS)), shared).toArrow()
    common_grams = Lookup(common.column("key").to_numpy().view(np.uint64)), common.column("log").to_numpy()
    common_from = _threshold(words, COMMON_WORDS)
    keys, seen = _arrays(words.filter(F.col("n") >= common_from))
    sent = spark.sparkContext.broadcast(common_grams), spark.sparkContext.broadcast((keys, np.log10(seen + 1.0)))

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, n_common long, common_log double, common_score double, others array<long>, other_grams array<long>"
    scored = keep(source.mapInArrow(_scorer(*sent), schema).withColumn("row", F.monotonically_increasing_id()), spark, "text-scores")

    rare = words.filter(F.col("n") < common_from).select("key", F.log10(F.col("n") + 1.0).alias("log"))
    others = scored.select("row", F.explode("others").alias("key")).join(rare, "key")
    others = others.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum("log").alias("rare_log"))
    rare_grams = scored.select("row", F.explode("other_grams").alias("key"))
    rare_grams = rare_grams.join(_gram_logs(bytes_, rare_grams.select("key").distinct(), shared), "key")
    rare_grams = rare_grams.groupBy("row").agg(F.sum("log").alias("rare_score"))
    tokens, kinds = int(totals["tokens"]), int(totals["kinds"])
    base = F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))
    return scored.join(others, "row", "left").join(rare_grams, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from the six folds that are not held out."""
    docs = read_documents(spark, folder)
    scored = text_probabilities(spark, docs, docs.filter(~held_out(7)))
    return scored.select(
        "doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
