"""How the vocabulary of each source departs from the other sources and from its language.

Terms are counted per document with a byte table, a split and a counter, and summed sparsely: only
terms that occur in a source have a row. The divergence of two sources runs over all kept terms of the
language, including those that one or both lack. A term's part depends on its two counts alone, so
the terms that only one source has are summed by count, those that neither has in one step, and
single terms are only visited where both sources share them.

All arithmetic is on whole numbers, as the figures are compared between runs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.inputs import keep, read_documents, text_groups

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
HELD_TERMS = 200_000  # distinct terms a task holds before it passes their counts on

# A-Z are lower-cased and other ASCII characters but letters blanked, in one pass.
_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def summed() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        # A term of None says that the group occurs, even if its documents have no terms.
        rows += [(*group, None, 0, 0) for group in counts]
        counts.clear()
        documents.clear()
        lang, source, term, n, docs = zip(*rows)
        term = pa.array(term, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), term, pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
            names=["lang", "source", "term", "n", "documents"],
        )

    for batch in batches:
        groups = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
        for start, texts in text_groups(batch):
            for group, text in zip(groups[start:], texts):
                terms = Counter(text.translate(_LETTERS).split())
                counts[group].update(terms)
                documents[group].update(terms.keys())
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield summed()
    if counts:
        yield summed()


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, documents)``: occurrences of each term in each source of a language, and
    the documents that hold it. Each source also has one row with a null term.

    Null texts, languages and sources count as empty; repeated rows count every time.
    """
    empty = F.lit("")
    source = docs.select(*[F.coalesce(F.col(c), empty).alias(c) for c in ("text", "lang", "source")])
    counted = source.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: str, total: str, terms: str) -> str:
    """SQL for a term's share in billionths, plus one so that none is zero. Every term counts once more than
    it occurs. The product is a decimal, as it may exceed 64 bits."""
    product = f"(cast({SCALE} as decimal(10)) * cast({n} + 1 as decimal(19)))"
    return f"(1 + {product} div cast(greatest({total} + {terms}, 1) as decimal(19)))"


# The departure of the share p from the share q; it stays below 10**18, and so do its sums over a source.
DEPARTURE = "((p - q) * (p - q)) div q"


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how far each source departs from others.

    Part ``pair`` has every other source of the language, with the departures of all kept terms summed.
    Part ``term`` has the 200 terms that the source uses most above its language. Kept are the terms in
    at least three documents of the language; without any, all pairs have the value 0. Ranks go by
    value, then by item in byte order. Null texts, languages and sources count as empty, repeated rows
    count every time, other columns change nothing, and an empty table gives no rows.
    """
    counts = keep(term_counts(docs), spark, "term-counts")
    kept = (
        counts.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .drop("documents")
    )
    used = keep(counts.drop("documents").join(kept, ["lang", "term"]), spark, "kept-terms")
    # One row per source with its totals and those of its language.
    of_source = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("own"))
    of_lang = used.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    groups = counts.where("term is null").select("lang", "source").join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
    groups = keep(groups.fillna(0), spark, "source-totals")

    term = used.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), F.expr(_share("n", "total", "terms")).alias("p"), F.expr(_share("lang_n", "lang_total", "terms")).alias("q")
    )
    term = _ranked(term.where("p > q").select("lang", "source", "item", F.expr(DEPARTURE).alias("value"))).where(F.col("rank") <= TOP_TERMS)

    # How many terms have the counts n here and m there. Terms of one source alone come from its own
    # counts, as if the other had none of them; those that both share are then moved to where they belong.
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"), F.col("own").alias("item_own"))
    pairs = groups.join(other, "lang").where("source != item")
    by_count = used.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("k"))
    names = pairs.select("lang", "source", "item")
    here = names.join(by_count, ["lang", "source"]).select("lang", "source", "item", "n", F.lit(0).alias("m"), "k")
    there = names.join(by_count.withColumnRenamed("source", "item"), ["lang", "item"]).select(
        "lang", "source", "item", F.lit(0).alias("n"), F.col("n").alias("m"), "k"
    )
    nowhere = pairs.select("lang", "source", "item", F.lit(0).alias("n"), F.lit(0).alias("m"), F.expr("terms - own - item_own").alias("k"))
    both = (
        used.select("lang", "term", "source", "n")
        .join(used.select("lang", "term", F.col("source").alias("item"), F.col("n").alias("m")), ["lang", "term"])
        .where("source < item")  # the other way round is read off the sums
        .groupBy("lang", "source", "item", "n", "m")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    ways = "named_struct('source', source, 'item', item, 'n', n, 'm', m), named_struct('source', item, 'item', source, 'n', m, 'm', n)"
    both = both.selectExpr("lang", "k", f"inline(array({ways}))")
    moves = ("n", "m", "k"), ("n", "0L", "-k"), ("0L", "m", "-k"), ("0L", "0L", "k")
    moves = ", ".join(f"named_struct('n', {n}, 'm', {m}, 'k', {k})" for n, m, k in moves)
    moved = both.selectExpr("lang", "source", "item", f"inline(array({moves}))")
    cells = here.union(there).union(nowhere).union(moved).groupBy("lang", "source", "item", "n", "m").agg(F.sum("k").alias("k"))
    shares = cells.join(pairs, ["lang", "source", "item"]).select(
        "lang", "source", "item", "k", F.expr(_share("n", "total", "terms")).alias("p"), F.expr(_share("m", "item_total", "terms")).alias("q")
    )
    pair = _ranked(shares.groupBy("lang", "source", "item").agg(F.sum(F.col("k") * F.expr(DEPARTURE)).alias("value")))
    parts = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in (("pair", pair), ("term", term))]
    return parts[0].union(parts[1])


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of the documents depart from each other and from their language."""
    return source_divergence(spark, read_documents(spark, folder))
