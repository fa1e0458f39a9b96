"""Language of a text by cross-parsing: how few phrases of known text does it take to write it?

For each language, a suffix automaton holds every substring of some labelled text. A document is cut
into phrases, each the longest string that the language's text contains; the next phrase starts where
the match broke off. A language needs few, long phrases for its own documents. The number of phrases,
times the bits that point into the labelled text and divided by the document's length, estimates the
cross-entropy in bits a byte, and the language with the least wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.inputs import held, held_out, read_documents, text_groups

UNKNOWN = "und"  # of texts without any letter
# The labelled text that a language is learned from: so many documents, so many bytes of each.
SAMPLE_TEXTS = 128
SAMPLE_BYTES = 400
# A text that needs so many times the bits of typical known text is in none of the learned languages.
FOREIGN = 2.0
SEGMENT = 256  # bytes parsed in one go; a longer text is parsed as several such parts

_LETTER = re.compile(r"[^\W\d_]")


def labelled_sample(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, bytes]:
    """Up to ``SAMPLE_TEXTS`` pieces of text of each language, picked by a hash of the text."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and text is not null")
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    picked = hashed.groupBy("lang", F.pmod("hash", F.lit(SAMPLE_TEXTS)).alias("slot")).agg(F.min("hash").alias("hash"))
    # At most SAMPLE_TEXTS rows a language.
    texts = hashed.join(F.broadcast(picked.select("lang", "hash")), ["lang", "hash"])
    # The middle of a text is more typical of it than its start.
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - SAMPLE_BYTES) / 2).cast("int"))
    pieces = texts.select("lang", "hash", F.substr("text", middle, F.lit(SAMPLE_BYTES)).alias("piece")).distinct()
    sample: dict[str, list[str]] = {}
    for row in pieces.orderBy("lang", "hash").collect():
        sample.setdefault(row["lang"], []).append(row["piece"])
    return {lang: "\n".join(parts).encode() for lang, parts in sample.items()}


def _suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that reads every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return moves


class CrossParser:
    """Counts the phrases of many texts in all languages at once, one byte of each per step."""

    def __init__(self, sample: dict[str, bytes]):
        self.languages = sorted(sample)
        texts = [np.frombuffer(sample[lang], np.uint8) for lang in self.languages]
        # Class 0 fills up short parts, 1 is a byte that no sample holds and 2 any ASCII character but
        # letters, for digits and marks tell little of a language. Letters and longer characters follow.
        seen = np.unique(np.concatenate(texts)) if texts else np.empty(0, np.uint8)
        lower = np.arange(ord("a"), ord("z") + 1)
        letters = np.union1d(lower, seen[seen >= 128])
        self.classes = np.ones(256, np.uint8)
        self.classes[:128] = 2
        self.classes[letters] = np.arange(3, len(letters) + 3)
        self.classes[lower - 32] = self.classes[lower]
        self.width = len(letters) + 3
        # An automaton has fewer than two states a byte; rows that stay unused take no memory.
        table = np.empty((sum(2 * len(text) + 1 for text in texts), self.width), np.int32)
        roots, first = [], 0
        for text in texts:
            moves = _suffix_automaton(self.classes[text])
            own = table[first : first + len(moves)]
            own[:] = -1
            for state, row in enumerate(moves):
                own[state, list(row)] = list(row.values())
            broken = own < 0
            # Where a match breaks off, the next phrase starts with the same byte.
            np.copyto(own, np.maximum(own[0], 0), where=broken)
            own += first
            own[:, 0], broken[:, 0] = np.arange(len(moves)) + first, False
            own <<= 1
            own |= broken
            roots.append(first)
            first += len(moves)
        self.table = table[:first].ravel()
        self.roots = np.array(roots, np.int32)
        self.pointer_bits = np.log2([max(2, len(t)) for t in texts])

    def bits_per_byte(self, texts: list[bytes]) -> np.ndarray:
        """Estimated cross-entropy of each text (rows) in each language (columns)."""
        sizes = np.array([len(t) for t in texts])
        parts = -(-sizes // SEGMENT)
        first = np.concatenate([[0], np.cumsum(parts)])
        codes = np.zeros((first[-1], SEGMENT), np.uint8)
        flat = codes.ravel()
        for text, row in zip(texts, first, strict=False):
            flat[row * SEGMENT : row * SEGMENT + len(text)] = self.classes[np.frombuffer(text, np.uint8)]
        phrases = np.zeros((len(self.languages), len(codes)), np.int32)
        for start in range(0, len(codes), 4096):
            part = np.ascontiguousarray(codes[start : start + 4096].T)
            state = np.repeat(self.roots[:, None], part.shape[1], axis=1)
            count = phrases[:, start : start + 4096]
            for column in part:
                found = self.table[state * self.width + column]
                count += found & 1
                state = found >> 1
            count += state != self.roots[:, None]
        sums = np.concatenate([np.zeros((len(self.languages), 1), np.int64), np.cumsum(phrases, axis=1)], axis=1)
        total = sums[:, first[1:]] - sums[:, first[:-1]]
        return (total * self.pointer_bits[:, None] / np.maximum(sizes, 1)).T


def _predictor(sample: tuple[tuple[str, bytes], ...], keep_text: bool = False, typical: tuple[bytes, ...] = ()):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = held(("parser", sample), lambda: CrossParser(dict(sample)))
        most = np.inf
        if typical and parser.languages:
            most = FOREIGN * float(np.median(parser.bits_per_byte(list(typical)).min(axis=1)))
        for batch in batches:
            languages, scores = [], []
            for _, texts in text_groups(batch):
                bits = parser.bits_per_byte(texts) if parser.languages else np.zeros((len(texts), 0))
                for text, own in zip(texts, bits, strict=True):
                    # One phrase is free, for even a short known word takes a whole one.
                    foreign = len(own) and (own.min() - most) * len(text) > parser.pointer_bits.max()
                    if not len(own) or foreign or not _LETTER.search(text.decode()):
                        languages.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    order = np.argsort(own, kind="stable")
                    languages.append(parser.languages[order[0]])
                    scores.append(float(1 - own[order[0]] / own[order[1]]) if len(own) > 1 else 1.0)
            names = [n for n in batch.schema.names if keep_text or n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=[*names, "lang_pred", "score"],
            )

    return predict


def predict_languages(docs: DataFrame, sample: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id>, lang_pred, score)`` for every row of ``docs``; only the text decides.

    ``score`` is how far ahead the best language is: 0 if the next one fits as well, near 1 if it needs
    many times the phrases. Equal fits go to the first name in the alphabet. A text that is null or
    has no letter gets ``und`` and 0, and so does every text if nothing was learned.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    learned = tuple(sorted(sample.items()))
    found = source.mapInArrow(_predictor(learned), f"id {kind}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)


def drop_unknown_language(
    docs: DataFrame, sample: dict[str, bytes], text_col: str = "text", others: dict[str, bytes] | None = None
) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, with all their columns.

    Texts that are null or have no letter go. So does every row if nothing was learned. ``others`` is
    labelled text that was not learned from. It shows how well known text fits; texts that fit far worse
    go too, such as random letters or a language of another family. Without it they stay.
    """
    typical = tuple(t[i : i + SAMPLE_BYTES] for t in (others or {}).values() for i in range(0, len(t), SAMPLE_BYTES))
    names = ["text" if c == text_col else f"c{i}" for i, c in enumerate(docs.columns)]
    carried = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names, strict=True)])
    fields = ", ".join(f"{n} {carried.schema[n].dataType.simpleString()}" for n in names)
    learned = tuple(sorted(sample.items()))
    predicted = carried.mapInArrow(_predictor(learned, keep_text=True, typical=typical), f"{fields}, lang_pred string, score double")
    kept = predicted.filter(F.col("lang_pred") != UNKNOWN)
    return kept.select(*[F.col(n).alias(c) for c, n in zip(docs.columns, names, strict=True)])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the three folds that are not held out."""
    docs = read_documents(spark, folder)
    sample = labelled_sample(docs.filter(~held_out(4)))
    predicted = predict_languages(docs, sample)
    return predicted.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")
