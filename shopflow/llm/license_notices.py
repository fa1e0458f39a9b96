"""License notices inside texts, also where they are misspelled or lightly edited.

A text is searched as its words, lower-cased and one space apart, so line breaks, marks and letter
case make no difference. Exact places come from plain string search. A notice of at least
``LETTERS_PER_ERROR`` characters may differ in one character for each such stretch: cut into one part
more than it may have errors, it keeps at least one part whole, so these parts are the seeds that lead
to all candidate places. The regex library then matches the whole notice around each seed within the
same number of errors.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.inputs import read_documents, text_groups

# Names of licenses, and the labels they stand for.
NAMES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
# Opening words of license texts that are often quoted without the name.
OPENINGS = (
    ("this program is free software you can redistribute it", "gpl"),
    ("licensed under the apache license", "apache"),
    ("creative commons attribution", "cc-by"),
    ("permission is hereby granted free of charge to any person", "mit"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("mozilla public license", "mpl"),
)
LETTERS_PER_ERROR = 12

# Letters, digits and everything beyond ASCII belong to words; all else becomes a space. UTF-8 writes
# characters beyond ASCII with bytes from 128 on only, so the table may work on bytes.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))

SCHEMA = (
    "id {id}, n_words long, notices array<struct<label: string, phrase: string, errors: int, "
    "first_word: long, last_word: long, start: long, end: long>>"
)


class Hit(NamedTuple):
    label: str
    phrase: str
    errors: int
    start: int
    end: int


class Notice:
    """One phrase to look for, with its seeds and its pattern."""

    def __init__(self, phrase: str, label: str):
        self.phrase, self.label = phrase, label
        self.exact = b" " + phrase.encode() + b" "
        self.size = len(self.exact) - 2
        self.errors = self.size // LETTERS_PER_ERROR if self.size >= LETTERS_PER_ERROR else 0
        cuts = [self.size * k // (self.errors + 1) for k in range(self.errors + 2)]
        self.seeds = [(a, self.exact[1 + a : 1 + b]) for a, b in itertools.pairwise(cuts)]
        self.pattern = regex.compile(rb"(?e)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(self.exact[1:-1]), self.errors))

    def windows(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Stretches of ``text`` that hold all places around a seed, in order and without overlap."""
        spans = []
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = at - offset - self.errors
                spans.append((max(0, start - 1), start + self.size + 2 * self.errors + 1))
                at = text.find(seed, at + 1)
        spans.sort()
        while spans:
            merged, start, end = [], *spans[0]
            for a, b in spans[1:]:
                if a > end:
                    merged.append((start, end))
                    start, end = a, b
                end = max(end, b)
            yield from [*merged, (start, end)]
            return

    def find(self, text: bytes) -> Iterator[Hit]:
        """All exact places, and those with errors that overlap none of them."""
        exact = []
        at = text.find(self.exact)
        while at >= 0:
            exact.append(at + 1)
            yield Hit(self.label, self.phrase, 0, at + 1, at + 1 + self.size)
            at = text.find(self.exact, at + 1)
        if not self.errors:
            return
        known = iter([*exact, len(text) + self.size])
        upcoming = next(known)
        for start, end in self.windows(text):
            for found in self.pattern.finditer(text, start, end + 1):
                while upcoming + self.size <= found.start():
                    upcoming = next(known)
                if found.end() <= upcoming and text[found.end() : found.end() + 1] == b" ":
                    yield Hit(self.label, self.phrase, sum(found.fuzzy_counts), found.start(), found.end())


@functools.cache
def _notices(phrases: tuple[tuple[str, str], ...]) -> list[Notice]:
    return [Notice(*p) for p in phrases]


def search(data: bytes, notices: Sequence[Notice]) -> tuple[int, list[tuple]]:
    """The number of words of a text in UTF-8, and ``(label, phrase, errors, first word, last word,
    start, end)`` of each notice in it; start and end are bytes of the text as it was given."""
    blanked = data.translate(_WORD_BYTES)
    words = blanked.split()
    if not words:
        return 0, []
    text = b" " + b" ".join(words) + b" "
    hits = sorted((h for n in notices for h in n.find(text)), key=lambda h: (h.start, h.phrase))
    if not hits:
        return len(words), []
    bounds = [m.span() for m in regex.finditer(rb"[^ ]+", blanked)]
    found, at, word = [], 0, -1
    for hit in hits:
        word += text.count(b" ", at, hit.start)  # a word's number is that of the spaces before it, less one
        at = hit.start
        last = word + text.count(b" ", hit.start, hit.end)
        found.append((hit.label, hit.phrase, hit.errors, word, last, bounds[word][0], bounds[last][1]))
    return len(words), found


def find_notices(
    docs: DataFrame, phrases: Sequence[tuple[str, str]] = NAMES + OPENINGS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(<id>, n_words, notices)`` for every row of ``docs``; ``phrases`` are pairs of phrase and label.

    ``notices`` lists each place with its errors (0: exact), its first and last word, counted from 0, and its
    first and past-the-end byte in the text. Phrases are written in lower case with single spaces. A
    null, empty or wordless text has no notices. Repeated rows each keep their own result; null ids
    and other columns change nothing. Texts are searched whole, one at a time.
    """
    phrases = tuple(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = _notices(phrases)
        kind = pa.list_(
            pa.struct(
                [("label", pa.string()), ("phrase", pa.string()), ("errors", pa.int32())]
                + [(name, pa.int64()) for name in ("first_word", "last_word", "start", "end")]
            )
        )
        names = [field.name for field in kind.value_type]
        for batch in batches:
            for start, texts in text_groups(batch):
                found = [search(text, notices) for text in texts]
                hits = [[dict(zip(names, h)) for h in hits] for _, hits in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(texts)), pa.array([n for n, _ in found], pa.int64()), pa.array(hits, kind)],
                    names=["id", "n_words", "notices"],
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = SCHEMA.format(id=source.schema["id"].dataType.simpleString())
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where license names stand, and the labels of all notices, edited ones included.

    ``score`` is how much of the best notice is as it should be: 1 for an exact one, 0 without any.
    """
    named = F.filter("notices", lambda n: (n["errors"] == 0) & n["phrase"].isin([phrase for phrase, _ in NAMES]))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    whole = F.transform("notices", lambda n: 1 - n["errors"] / F.length(n["phrase"]))
    return find_notices(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda n: n["first_word"])).alias("first_word"),
        F.array_max(F.transform(named, lambda n: n["first_word"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(whole), F.lit(0.0)).alias("score"),
    )
