"""Which tokens of two tokenizers cover the same characters, and how firmly each pair belongs together.

Both tokenizers write the same bytes, so their tokens can be laid side by side: tokens are linked where
they overlap, and a group ends wherever both end. How often a pair of tokens is linked in the whole
corpus is counted in an inverted index. For each pair it holds bitmaps over the documents of a block:
plane k has the documents whose number of links has bit k set. The planes joined by OR are the
documents that link the pair; the planes' set bits, weighted by 2**k, are its links. Going through the
same postings once more brings the pairs' counts back to the documents.

A block has at most ``BLOCK_DOCUMENTS`` documents and, but for a single very long one, about
``BLOCK_LINKS`` pairs, so no task holds more than that whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.inputs import held, keep, read_documents, text_groups

BLOCK_DOCUMENTS = 1 << 16
BLOCK_LINKS = 4_000_000
GROUP_BYTES = 1 << 19  # of text that is encoded at once
SPACE = "▁"  # how the pieces write a space

BITMAP_BYTES = BLOCK_DOCUMENTS // 8  # a plane with at least half as many documents is written as a bitmap
FIGURES = ("n_a", "n_b", "n_groups", "n_links")


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 characters are
    themselves, the other bytes follow from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A tokenizer with the bytes and the decimal digits of each of its ids."""

    def __init__(self, pieces: list[bytes]):
        self.bytes = pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        # An id is written with a comma, a bar or a semicolon after it.
        self.digits = [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(len(pieces))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError


class ByteVocabulary(Vocabulary):
    def __init__(self, path: str):
        # A task has one core; the library's own threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model.no_truncation()
        self.model.no_padding()
        table = _byte_level()
        tokens = [self.model.id_to_token(i) for i in range(self.model.get_vocab_size(with_added_tokens=True))]
        super().__init__([bytes(table[c] for c in t) if all(c in table for c in t) else t.encode() for t in tokens])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]


class PieceVocabulary(Vocabulary):
    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        super().__init__(
            [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Lays the tokens of texts side by side."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.digits = a.digits + b.digits

    def align(self, texts: list[bytes]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """The figures of each text (one row each, columns as in ``FIGURES``), the digests of their groups,
        and for every link the text it is in and its pair of ids in one number, ``a * size of b + b``.

        Texts that are empty or that a tokenizer does not write back byte by byte have no tokens.
        """
        a, b = self.a, self.b
        decoded = [t.decode() for t in texts]
        ids = [v.encode(decoded) for v in (a, b)]
        whole = [
            bool(text) and all(b"".join(map(v.bytes.__getitem__, own)) == b" " + text for v, own in ((a, x), (b, y)))
            for text, x, y in zip(texts, *ids)
        ]
        counts = np.array([[len(own) if ok else 0 for own, ok in zip(side, whole)] for side in ids], np.int64)
        x, y = (np.fromiter((i for own, ok in zip(side, whole) if ok for i in own), np.int64, n.sum()) for side, n in zip(ids, counts))
        figures, digests = np.zeros((len(texts), len(FIGURES)), np.int64), [""] * len(texts)
        if not len(x):
            return figures, digests, x, y
        # Where tokens end in all texts laid end to end: bit 0 for the first tokenizer, bit 1 for the second.
        marks = np.zeros(int(a.sizes[x].sum()) + 1, np.uint8)
        marks[np.cumsum(a.sizes[x])] |= 1
        marks[np.cumsum(b.sizes[y])] |= 2
        kinds = marks[np.flatnonzero(marks)]
        # From one end to the next there is one token on each side, and no other stretch has the same two:
        # each stretch is a link.
        x_ends, y_ends, both = (kinds & 1) > 0, (kinds & 2) > 0, kinds == 3
        x_of, y_of, group = (np.cumsum(e) - e for e in (x_ends, y_ends, both))
        text_of = np.repeat(np.arange(len(texts)), counts[0])[x_of]
        figures[:, :2] = counts.T
        figures[:, 2] = np.bincount(text_of[both], minlength=len(texts))
        figures[:, 3] = np.bincount(text_of, minlength=len(texts))
        self._digest(x, y, group[x_ends], group[y_ends], counts.sum(axis=0), digests)
        return figures, digests, text_of, x[x_of] * len(b.bytes) + y[y_of]

    def _digest(self, x, y, x_group, y_group, sizes, digests) -> None:
        """Write every group as ``a1,a2|b1;`` and hash each text's groups, without the last semicolon."""
        x_count, y_count = (np.bincount(g, minlength=x_group[-1] + 1) for g in (x_group, y_group))
        x_last, y_last = (np.append(g[1:] != g[:-1], True) for g in (x_group, y_group))
        order = np.empty(len(x) + len(y), np.int64)
        # A group's second tokens stand after all of its first ones, which stand after the groups before.
        order[np.arange(len(x)) + (np.cumsum(y_count) - y_count)[x_group]] = x + x_last * len(self.a.bytes)
        order[np.arange(len(y)) + np.cumsum(x_count)[y_group]] = len(self.a.digits) + y + y_last * 2 * len(self.b.bytes)
        written = list(map(self.digits.__getitem__, order.tolist()))
        start = 0
        for i, n in enumerate(sizes.tolist()):
            if n:
                digests[i] = hashlib.sha256(b"".join(written[start : start + n])[:-1]).hexdigest()
                start += n


def _planes(pair_of: np.ndarray, document: np.ndarray, links: np.ndarray) -> tuple[pa.ListArray, np.ndarray]:
    """The bitmaps of pairs 0, 1, ... from entries (pair, document, links) in ascending order, and how many
    links they hold. A plane of few documents is written as their numbers, two bytes each."""
    tops = np.zeros(pair_of[-1] + 1, np.int64)
    np.maximum.at(tops, pair_of, links)
    depth = np.frexp(tops.astype(float))[1].astype(np.int64)
    first = np.cumsum(depth) - depth
    cell, member = [], []
    for k in range(depth.max()):
        chosen = (links >> k & 1) > 0
        cell.append(first[pair_of[chosen]] + k)
        member.append(document[chosen])
    cell, member = np.concatenate(cell), np.concatenate(member).astype("<u2")
    order = np.argsort(cell, kind="stable")
    member = member[order]
    sizes = np.bincount(cell, minlength=depth.sum())
    total = np.add.reduceat(sizes << (np.arange(len(sizes)) - np.repeat(first, depth)), first)
    lengths, pieces, start = sizes * 2, [], 0
    ends = np.cumsum(sizes)
    for dense in np.flatnonzero(lengths >= BITMAP_BYTES):
        bits = np.zeros(BLOCK_DOCUMENTS, bool)
        bits[member[ends[dense] - sizes[dense] : ends[dense]]] = True
        pieces += [member[start : ends[dense] - sizes[dense]].tobytes(), np.packbits(bits).tobytes()]
        lengths[dense], start = BITMAP_BYTES, ends[dense]
    data = b"".join([*pieces, member[start:].tobytes()])
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    planes = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.ListArray.from_arrays(pa.array(np.append(first, len(sizes)).astype(np.int32)), planes), total


def _index(tokenizers: tuple[str, str], schema: pa.Schema):
    """Rows of two kinds: documents with their figures, and postings of a block's pairs."""

    def batch_of(n: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = held(("aligner", tokenizers), lambda: Aligner(ByteVocabulary(tokenizers[0]), PieceVocabulary(tokenizers[1])))
        size = len(aligner.b.bytes)
        block, documents, keys, counts = TaskContext.get().partitionId() << 32, 0, [], []

        def postings() -> pa.RecordBatch:
            key, links = np.concatenate(keys), np.concatenate(counts)
            order = np.argsort(key)
            key, links = key[order], links[order]
            pair, first, entries = np.unique(key // BLOCK_DOCUMENTS, return_index=True, return_counts=True)
            planes, total = _planes(np.repeat(np.arange(len(pair)), entries), key % BLOCK_DOCUMENTS, links)
            return batch_of(
                len(pair),
                block=pa.array(np.full(len(pair), block)),
                a=pa.array((pair // size).astype(np.int32)),
                b=pa.array((pair % size).astype(np.int32)),
                links=pa.array(total),
                documents=pa.array(entries),
                planes=planes.cast(schema.field("planes").type),
            )

        for batch in batches:
            for start, texts in text_groups(batch, GROUP_BYTES):
                if documents + len(texts) > BLOCK_DOCUMENTS or sum(map(len, keys)) > BLOCK_LINKS:
                    if keys:
                        yield postings()
                    block, documents, keys, counts = block + 1, 0, [], []
                figures, digests, text_of, pairs = aligner.align(texts)
                if len(pairs):
                    found = np.unique(pairs * BLOCK_DOCUMENTS + text_of + documents, return_counts=True)
                    keys.append(found[0])
                    counts.append(found[1])
                yield batch_of(
                    len(texts),
                    block=pa.array(np.full(len(texts), block)),
                    document=pa.array(np.arange(documents, documents + len(texts)).astype(np.int32)),
                    id=batch.column("id").slice(start, len(texts)),
                    groups_sha256=pa.array(digests),
                    **{name: pa.array(np.ascontiguousarray(figures[:, k])) for k, name in enumerate(FIGURES)},
                )
                documents += len(texts)
        if keys:
            yield postings()

    return run


def _scores(postings: pa.Table) -> pa.Table:
    """Add up, for each document of one block, what its links' pairs count in the corpus."""
    planes = postings.column("planes").combine_chunks()
    depth = np.diff(planes.offsets.to_numpy())
    weight = np.repeat(postings.column("count").to_numpy(), depth), np.repeat(postings.column("best").to_numpy(), depth)
    starts = np.cumsum(depth) - depth
    times = np.int64(1) << (np.arange(depth.sum()) - np.repeat(starts, depth))
    best, total = np.zeros(BLOCK_DOCUMENTS, np.int64), np.zeros(BLOCK_DOCUMENTS, np.int64)
    seen = np.zeros(BLOCK_DOCUMENTS, bool)
    cells = planes.flatten()
    _, offsets, data = cells.buffers()
    bounds = np.frombuffer(offsets, np.int32)[cells.offset : cells.offset + len(cells) + 1]
    lengths = np.diff(bounds)
    dense = lengths == BITMAP_BYTES
    content = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    members = content[np.repeat(~dense, lengths)].view("<u2")
    sparse = np.repeat(np.flatnonzero(~dense), lengths[~dense] // 2)
    np.add.at(total, members, (times * weight[0])[sparse])
    np.add.at(best, members, (times * weight[1])[sparse])
    seen[members] = True
    for cell in np.flatnonzero(dense):
        held_by = np.unpackbits(content[bounds[cell] - bounds[0] : bounds[cell + 1] - bounds[0]]).view(bool)
        total[held_by] += times[cell] * weight[0][cell]
        best[held_by] += times[cell] * weight[1][cell]
        seen |= held_by
    found = np.flatnonzero(seen)
    return pa.table(
        {
            "block": pa.array(np.full(len(found), postings.column("block")[0].as_py())),
            "document": pa.array(found.astype(np.int32)),
            "n_best": pa.array(best[found]),
            "count_sum": pa.array(total[found]),
        }
    )


def _counted_scores(postings: pa.Table, counts: pa.Table) -> pa.Table:
    """The scores of one block from its postings and its pairs' counts, which come in any order."""
    pairs, counted = ((t.column("a").to_numpy().astype(np.int64) << 32) + t.column("b").to_numpy() for t in (postings, counts))
    order = np.argsort(counted)
    place = order[np.searchsorted(counted, pairs, sorter=order)]
    columns = {name: pa.array(counts.column(name).to_numpy()[place]) for name in ("count", "best")}
    return _scores(pa.table({"block": postings.column("block"), "planes": postings.column("planes"), **columns}))


def token_alignment(
    spark: SparkSession, docs: DataFrame, tokenizers: tuple[str, str], id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Two tables: the documents' alignments, and the pairs of token ids that are linked anywhere.

    ``tokenizers`` are a byte-level ``.json`` file and a sentencepiece ``.model`` file that every executor can read.
    The first encodes a space and the text, as the second adds one by itself.

    Documents: ``(<id>, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``. ``count_sum`` adds up,
    over a document's links, how many links of the corpus have the same pair; ``n_best`` counts the links
    whose pair is the most common one of its second token. Pairs: ``(a, b, links, documents, best)``.

    Texts that are null or empty, or that a tokenizer does not keep byte by byte, have no tokens: all
    figures are 0 and the digest is empty. Repeated rows count every time and keep their own row; null ids
    and other columns change nothing.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType
    columns = f"block long, document int, id {kind.simpleString()}, groups_sha256 string, " + ", ".join(f"{f} long" for f in FIGURES)
    columns += ", a int, b int, links long, documents long, planes array<binary>"
    schema = spark.createDataFrame([], columns).toArrow().schema
    index = keep(source.mapInArrow(_index(tokenizers, schema), columns), spark, "token-pairs")
    postings = index.where("a is not null")
    pairs = postings.groupBy("a", "b").agg(F.sum("links").alias("links"), F.sum("documents").alias("documents"))
    pairs = pairs.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))
    pairs = keep(pairs, spark, "token-pair-counts")
    # The bitmaps make up nearly all of the postings, so they are moved once, to their block; only the pairs' ids
    # are joined with the counts.
    counts = pairs.select("a", "b", F.col("links").alias("count"), F.col("best").cast("long").alias("best"))
    counted = postings.select("block", "a", "b").join(counts, ["a", "b"])
    counted = counted.select("block", "a", "b", "count", "best").toDF("block", "a", "b", "count", "best")  # columns of its own
    blocks = postings.select("block", "a", "b", "planes").groupBy("block").cogroup(counted.groupBy("block"))
    scores = blocks.applyInArrow(_counted_scores, "block long, document int, n_best long, count_sum long")
    aligned = index.where("document is not null").join(scores, ["block", "document"], "left")
    figures = [F.coalesce(name, F.lit(0)).alias(name) for name in (*FIGURES, "n_best", "count_sum")]
    return aligned.select(F.col("id").alias(id_col), *figures, "groups_sha256"), pairs


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document. ``tokenizers`` is their folder."""
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model"))
    return token_alignment(spark, read_documents(spark, folder), paths)[0]
