"""Token ids of a corpus in binary files, in ascending document order.

A file is one array of ids, two bytes each where the vocabulary allows it and four otherwise. After it
stand the documents' keys and their boundaries, the latter Elias-Fano coded, so that a document's
range comes from two selects and takes about two bytes a document instead of eight. A footer of fixed
size tells where each part lies; files are written front to back and read by ranges.

Tasks name their files freshly on every attempt. The table of files, written last, lists those of the
successful attempts, so a lost executor leaves at most an unlisted file.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.elias_fano import EliasFano
from shopflow.llm.inputs import held, keep, read_documents, small_batches, text_groups
from shopflow.llm.shared_files import new_file, open_storage
from shopflow.sources.storage import new_run_dir

END_ID = 2
MAGIC = b"TOKENS01"
# ids, documents, documents without a key, bytes an id, low bits, bytes of the low and high parts, magic
FOOTER = "<QQQIIQQ8s"
CACHED_WORDS = 500_000
ENCODED_TEXTS = 1 << 12
SPLIT_BYTES = 1 << 20  # of text that is cut into words at once, which takes many times that in memory
READ_DOCUMENTS = 4096
READ_BYTES = 16 << 20

_MARKS = re.escape(string.punctuation)
_LATIN = string.ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x250)) if c.isalpha())


class Encoder:
    """Encodes texts with the tokenizers library, each distinct word once where words are independent.

    They are if the tokenizer drops white space and never joins what it parted; both are read off the
    tokenizer's own description. Otherwise whole texts are encoded.
    """

    def __init__(self, path: str):
        # A task has one core; the library's own threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        self.dtype = "<u2" if self.model.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4"
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        steps = (described["pre_tokenizer"] or {}).get("pretokenizers", [])
        # Keeps only runs of letters, single digits and runs of other marks: never white space.
        self.by_word = (
            described["post_processor"] is None
            and any(
                s["type"] == "Split" and s["invert"] and s["behavior"] == "Removed" and s["pattern"].get("Regex", "").endswith(r"[^\s\p{L}\p{N}]+")
                for s in steps
            )
            and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in described["added_tokens"])
        )
        # What the steps before the model make of a letter does not depend on the Latin letters around it, so
        # the model alone can encode a word of them, which takes a fifth of the time.
        self.letters = {ord(c): pieces[0] for c in _LATIN if self.by_word and len(pieces := self._pieces(c)) == 1}
        known = "".join(map(chr, self.letters))
        tokens = [t["content"] for t in described["added_tokens"]]
        apart = self._pieces(known) == ["".join(self.letters.values())] and not any(re.fullmatch(f"[{_LATIN}]*[{_MARKS}]*", t) for t in tokens)
        self.letters_then_marks = re.compile(f"([{known}]+)([{_MARKS}]*)" if apart else "(?!)")
        self.vocabulary = self.model.model
        self.words: dict[bytes, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        """What the model gets to encode, piece by piece."""
        normal = self.model.normalizer.normalize_str(text) if self.model.normalizer else text
        return [piece for piece, _ in self.model.pre_tokenizer.pre_tokenize_str(normal)] if self.model.pre_tokenizer else [normal]

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        ids = []
        # The library's results are many times the size of the ids, so only a few texts' exist at once.
        for part in itertools.batched(texts, ENCODED_TEXTS):
            found = self.model.encode_batch_fast([t.decode() for t in part], add_special_tokens=False)
            ids += [np.array(f.ids, self.dtype).tobytes() for f in found]
        return ids

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words; marks after a last letter are tokens of their own, so they are cut off."""
        known, others, marked, size = self.words, set(), [], int(self.dtype[-1])
        for word in words:
            parts = self.letters_then_marks.fullmatch(word.decode())
            if not parts:
                others.add(word)
                continue
            letters, marks = parts.groups()
            key = letters.encode() if marks else word
            if key not in known:
                found = self.vocabulary.tokenize(letters.translate(self.letters))
                known[key] = b"".join([token.id.to_bytes(size, "little") for token in found])
            if marks:
                marked.append((word, key, marks.encode()))
        others.update(marks for _, _, marks in marked if marks not in known)
        known.update(zip(others, self._encode(list(others)), strict=True))
        for word, letters, marks in marked:
            known[word] = known[letters] + known[marks]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        if len(self.words) > CACHED_WORDS:
            # Common words were met early; most of the later ones never come again.
            self.words = dict(itertools.islice(self.words.items(), CACHED_WORDS // 2))
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.large_binary()).to_pylist()
        self._learn([w for w in distinct if w not in self.words])
        ids = pa.array(map(self.words.__getitem__, distinct), pa.large_binary()).take(words.indices)
        _, offsets, data = ids.buffers()
        edges = np.frombuffer(offsets, np.int64, len(ids) + 1)[split.offsets.to_numpy()].tolist()
        data = data.to_pybytes() if data else b""
        return [data[a:b] for a, b in itertools.pairwise(edges)]


def _writer(folder: str, tokenizer: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(("encoder", tokenizer), lambda: Encoder(tokenizer))
        end = np.array([end_id], encoder.dtype).tobytes()
        stream, name, ends, keys, nulls, total, first = None, "", [], [], 0, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if stream is None:
                name, storage, path = new_file(folder, ".tokens")
                stream = storage.open_output_stream(path, compression=None)
                first = (batch.column("id")[0].as_py(), batch.column("tie")[0].as_py())
            nulls += batch.column("id").null_count
            keys.append(batch.column("id").fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
            for _, texts in text_groups(batch, SPLIT_BYTES):
                encoded = encoder.encode(texts)
                stream.write(end.join(encoded) + end)
                lengths = np.array([len(e) for e in encoded], np.int64) // len(end) + 1
                ends.append(total + np.cumsum(lengths))
                total = int(ends[-1][-1])
        if stream is None:
            return
        bounds = EliasFano.encode(np.concatenate(ends))
        for part in (np.concatenate(keys), bounds.ranks.astype("<u4"), bounds.low, bounds.high):
            stream.write(part.tobytes())
        stream.write(struct.pack(FOOTER, total, bounds.n, nulls, len(end), bounds.low_bits, len(bounds.low), len(bounds.high), MAGIC))
        stream.close()
        yield pa.RecordBatch.from_pydict(
            {"file": [name], "first_id": pa.array([first[0]], pa.int64()), "first_tie": [first[1]], "documents": [bounds.n], "ids": [total]}
        )

    return write


def write_token_files(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer: str,
    folder: str | None = None,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every row of ``docs`` and write the ids to files below ``folder`` (a fresh one by default).

    Returns the table of files in document order: ``(folder, file, documents, ids, start)``, where
    ``start`` counts the ids in earlier files. Rows with a null id come first; rows that share an id
    stand in an order fixed by their text. A null text is an empty one: only the end id. An empty
    table gives no file. Other columns are ignored.
    """
    folder = folder or new_run_dir(spark, "token-files")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("tie"), F.col(text_col).alias("text"))
    ordered = source.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    schema = "file string, first_id long, first_tie long, documents long, ids long"
    with small_batches(spark):
        files = keep(ordered.mapInArrow(_writer(folder, tokenizer, end_id), schema), spark, "token-files", lasting=True)
    # One row per file, so the running total is taken here.
    rows = files.orderBy(F.asc_nulls_first("first_id"), "first_tie").select("file", "documents", "ids").collect()
    starts = np.cumsum([0] + [r["ids"] for r in rows]).tolist()
    listed = [(folder, r["file"], r["documents"], r["ids"], start) for r, start in zip(rows, starts, strict=False)]
    return spark.createDataFrame(listed, "folder string, file string, documents long, ids long, start long")


def _read_range(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for row in batch.to_pylist():
            storage, path = open_storage(row["folder"])
            with storage.open_input_file(f"{path}/{row['file']}") as file:
                yield from _documents(file, row["first"], min(READ_DOCUMENTS, row["documents"] - row["first"]), row["start"])


def _documents(file: pa.NativeFile, first: int, count: int, start: int) -> Iterator[pa.RecordBatch]:
    size = file.size()
    total, n, nulls, width, low_bits, low_size, high_size, magic = struct.unpack(
        FOOTER, file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER))
    )
    if magic != MAGIC:
        raise ValueError("not a file of token ids")
    keys_at = total * width
    ranks_at = keys_at + 8 * n
    ranks_size = 4 * (high_size * 8 // 512)
    parts = file.read_at(ranks_size + low_size + high_size, ranks_at)
    bounds = EliasFano(
        n,
        low_bits,
        np.frombuffer(parts, np.uint8, low_size, ranks_size),
        np.frombuffer(parts, np.uint8, high_size, ranks_size + low_size),
        np.frombuffer(parts, "<u4", ranks_size // 4),
    )
    places = np.arange(first - 1, first + count)
    edges = np.where(places < 0, 0, bounds.select(np.maximum(places, 0)))
    keys = np.frombuffer(file.read_at(8 * count, keys_at + 8 * first), "<i8")
    absent = np.arange(first, first + count) < nulls
    at = 0
    while at < count:
        # As many documents as fit the buffer, one at least.
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + READ_BYTES // width, side="right")) - 1)
        ids = np.frombuffer(file.read_at(int(edges[to] - edges[at]) * width, int(edges[at]) * width), f"<u{width}")
        offsets = ((edges[at : to + 1] - edges[at]) * 4).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys[at:to], mask=absent[at:to]),
                pa.array(start + edges[at:to]),
                pa.array(np.diff(edges[at : to + 1])),
                pa.Array.from_buffers(pa.binary(), to - at, buffers),
            ],
            names=["id", "start", "n_tokens", "token_ids"],
        )
        at = to


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(<id>, start, n_tokens, token_ids)`` of every document in ``files``, read back by ranges.

    ``start`` counts the ids of all documents before it; ``token_ids`` holds the document's ids, the
    end id included, as little-endian unsigned 32-bit integers.
    """
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("documents") - 1, F.lit(READ_DOCUMENTS).cast("long")))
    ranges = files.filter("documents > 0").withColumn("first", first)
    ranges = ranges.repartition(F.xxhash64("file", "first"))
    read = ranges.mapInArrow(_read_range, "id long, start long, n_tokens long, token_ids binary")
    return read.withColumnRenamed("id", id_col)


def document_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read the files back and return each document's place,
    length and checksum."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(spark, read_documents(spark, folder), tokenizer)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
