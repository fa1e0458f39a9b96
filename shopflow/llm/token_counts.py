"""Exact token counts of whole texts and of every prefix of them.

The last token of a prefix decides the rest: what stands before it is cut as if it stood alone. So a
prefix has one token more than the prefix without its last token, and that token is the one that
stays whole next to the token before it. Going through a text once gives the number of tokens at
every character, which answers how many tokens a truncated text has, and where to cut a text to fit a
budget, without encoding anything again.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.inputs import keep, read_documents

LIMIT = 4096  # tokens of the longest text that fits a context window
SPACE = "▁"  # how the pieces write a space
BATCH_TEXTS = 256
BATCH_CHARS = 4_000_000
CACHED_WORDS = 2**18
CACHED_CHARS = 40  # longer words seldom come twice; at most 4 tokens each, so the counts fit into bytes
CACHED_STEMS = 2**16
STEM_CHARS = 6  # how many words begin is worked out once
CACHED_PAIRS = 2**20


class PiecePrefixes:
    """Token counts of prefixes by a sentencepiece model that merges pieces and leaves texts as they are."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        special = (self.model.is_byte, self.model.is_control, self.model.is_unknown)
        pieces = {self.model.id_to_piece(i) for i in ids if not any(s(i) for s in special)}
        sample = " a  B\t½　 "
        if any(SPACE in p.lstrip(SPACE) for p in pieces) or self.model.normalize(sample) != (" " + sample).replace(" ", SPACE):
            raise ValueError(f"{path} has pieces that run over the end of a word, or rewrites texts")
        self.longest = max(map(len, pieces))
        # Pieces never reach over this character, so what follows it is cut as if it stood alone.
        self.wall = next(c for c in map(chr, range(1, 32)) if not any(c in p for p in pieces))
        self.before = len(self.model.encode(self.wall))
        # For each piece, the tokens known to leave it whole, or not, when they stand before it.
        self.known: dict[str, dict[str, bool]] = {p: {} for p in pieces}
        self.pairs = 0
        self.stem = functools.lru_cache(CACHED_STEMS)(lambda stem: self._extend(stem, [0], [""]))
        self.frequent = functools.lru_cache(CACHED_WORDS)(lambda word: bytes(self.word(word)))

    def _stays(self, left: str, piece: str) -> bool:
        """Whether a token and a piece after it are cut into just these two."""
        if self.pairs == CACHED_PAIRS:
            for lefts in self.known.values():
                lefts.clear()
            self.pairs = 0
        found = self.model.encode(self.wall + left + piece, out_type=str)[self.before :]
        alone = [left] if left in self.known else [f"<0x{b:02X}>" for b in left.encode()]
        stays = self.known[piece][left] = found == [*(alone if left else []), piece]
        self.pairs += 1
        return stays

    def word(self, word: str) -> list[int]:
        """The number of tokens of each prefix of a word, which begins with its spaces."""
        counts, last = self.stem(word[:STEM_CHARS])
        return self._extend(word, counts[:], last[:])[0][1:]

    def _extend(self, word: str, counts: list[int], last: list[str]) -> tuple[list[int], list[str]]:
        """Carry on the counts and last tokens of a word's shorter prefixes, the empty one included, to its end."""
        known, longest, at = self.known, self.longest, len(counts) - 1 - len(last[-1])
        for end in range(len(counts), len(word) + 1):
            # A token mostly grows or is followed by a new one, so its start and what follows are tried first.
            for start in chain(range(at, end), range(max(0, end - longest), at)):
                piece = word[start:end]
                lefts = known.get(piece)
                if lefts is not None:
                    stays = lefts.get(last[start])
                    if stays or (stays is None and self._stays(last[start], piece)):
                        counts.append(counts[start] + 1)
                        last.append(piece)
                        at = start
                        break
            else:
                # A character without a piece is written as its bytes.
                counts.append(counts[-1] + len(word[end - 1].encode()))
                last.append(word[end - 1])
                at = end - 1
        return counts, last

    def words(self, text: str) -> list[Sequence[int]]:
        """``word`` of each word of a text, the first of which gets a space of its own."""
        found = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE)) if text else []
        return [self.frequent(w) if len(w) <= CACHED_CHARS else self.word(w) for w in found]


def at_every_character(words: list[Sequence[int]]) -> np.ndarray:
    """The number of tokens of a text's first 1, 2, ... characters."""
    if not words:
        return np.zeros(0, np.int32)
    before = np.cumsum([0] + [w[-1] for w in words[:-1]])
    inside = np.concatenate([np.frombuffer(w, np.uint8) if isinstance(w, bytes) else np.array(w) for w in words])
    return (inside + np.repeat(before, [len(w) for w in words]))[1:].astype(np.int32)


@functools.cache
def _pieces(path: str) -> PiecePrefixes:
    return PiecePrefixes(path)


@functools.cache
def _library(path: str) -> Callable[[str], int]:
    """The number of tokens of a whole text, as the tokenizer's own library cuts it."""
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(pieces.encode(text, num_threads=1))
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return lambda text: len(model.encode(text, add_special_tokens=False).ids)


def _count(path: str, text: str, budget: int | None) -> tuple[int, int | None]:
    if budget is None or path.endswith(".json"):
        n = _library(path)(text)
        return n, len(text) if budget is not None and n <= budget else None
    words = _pieces(path).words(text)
    n = sum(w[-1] for w in words)
    if n <= budget:
        return n, len(text)
    fitting = np.flatnonzero(at_every_character(words) <= budget)
    return n, int(fitting[-1]) + 1 if len(fitting) else 0


def _counts(path: str, budget: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(start, BATCH_TEXTS)
                sizes, found = [], []
                for value in batch.column("text"):
                    text = value.as_py() or ""
                    sizes.append(len(text.encode()))
                    found.append(_count(path, text, budget))
                columns = [pa.array(c, pa.int64()) for c in (sizes, [n for n, _ in found], [fit for _, fit in found])]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "n_bytes", "n_tokens", "fitting_chars"])

    return run


def _tables(path: str):
    def table(ids: list, tables: list[np.ndarray], kind: pa.DataType) -> pa.RecordBatch:
        offsets = np.cumsum([0] + [len(t) for t in tables]).astype(np.int32)
        values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tables)))
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), values], names=["id", "prefix_tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.schema.field("id").type
            ids, tables, size = [], [], 0
            for key, text in zip(batch.column("id"), batch.column("text"), strict=True):
                ids.append(key.as_py())
                tables.append(at_every_character(_pieces(path).words(text.as_py() or "")))
                size += len(tables[-1])
                if size > BATCH_CHARS:
                    yield table(ids, tables, kind)
                    ids, tables, size = [], [], 0
            if ids:
                yield table(ids, tables, kind)

    return run


def _source(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source, source.schema["id"].dataType.simpleString()


def token_prefixes(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id>, prefix_tokens)`` for every row of ``docs``: the tokens of its text's first 1, 2, ... characters.

    ``tokenizer`` is a sentencepiece ``.model`` that every executor can read. No begin, end or other special
    token is added. A null text counts as empty and has no prefixes. Repeated rows, null ids and other
    columns change nothing.
    """
    source, kind = _source(docs, id_col, text_col)
    return source.mapInArrow(_tables(tokenizer), f"id {kind}, prefix_tokens array<int>").withColumnRenamed("id", id_col)


def token_counts(docs: DataFrame, tokenizer: str, budget: int | None = LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id>, n_bytes, n_tokens, fitting_chars)`` for every row of ``docs``, as ``token_prefixes`` has them.

    ``fitting_chars`` is the number of characters of the longest prefix of at most ``budget`` tokens. ``tokenizer`` may
    also be a ``.json`` file of the tokenizers library. Its rules look ahead for where words end, so it counts whole
    texts only, and ``fitting_chars`` is null for texts beyond the budget. Without a budget, no prefixes are
    counted, which is faster, and ``fitting_chars`` is null. A null text counts as empty.
    """
    source, kind = _source(docs, id_col, text_col)
    schema = f"id {kind}, n_bytes long, n_tokens long, fitting_chars long"
    return source.mapInArrow(_counts(tokenizer, budget), schema).withColumnRenamed("id", id_col)


def with_token_counts(
    spark: SparkSession, rows: DataFrame, tokenizer: str | None = None, text_col: str = "text", keep_text: bool = False
) -> DataFrame:
    """``rows`` with ``n_tokens``, the exact number of tokens of their text; without the text, unless it is
    to be kept. Written once, as encoding costs more than reading."""
    carried = [c for c in rows.columns if keep_text or c != text_col]
    # Plain names inside, for columns may be called anything.
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carried)])
    counted = token_counts(rows.select(row.alias("row"), F.col(text_col).alias("text")), tokenizer or default_tokenizer(), None, "row")
    named = counted.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(carried)], "n_tokens")
    return keep(named, spark, "token-counts")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, whether it is too long for the context window, and how many of its
    characters fit."""
    counted = token_counts(read_documents(spark, folder), tokenizer or default_tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"), "fitting_chars")
