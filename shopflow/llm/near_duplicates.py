"""Near-duplicate documents: a multi-index Hamming join of b-bit MinHash signatures.

Every document becomes the set of its distinct five-word shingles. Its signature holds 48 MinHash
values cut to 16 bits. How many may differ follows from how alike two sets must be: at 85 % it is 17
of the 48 values but for about one pair in ten thousand right at the threshold. The signature is then
split into 9 chunks. By the pigeonhole principle, signatures within distance 17 have a chunk with at most
one differing value, so indexing every chunk with each single value left out finds all of them.

Candidates are confirmed on the full shingle sets. Two things keep the work in proportion to the
input when thousands of copies of a text exist:

* documents with equal sets are joined as one class before anything else;
* each document is first checked against its nearest candidates only. Once these links have merged
  the dense groups, the second pass checks every remaining pair of candidates that still lie in
  different groups. No pair is left out: a skipped one would link documents already linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.hashing import constants, mix, shingle_set, word_hashes
from shopflow.llm.inputs import keep, read_documents, release, settle

THRESHOLD = 85  # percent of the union that two sets must share, unless told otherwise
VALUES = 48  # MinHash values in a signature, 16 bits each
# A second, finer estimate for pairs that share a chunk: one bit of each of 1,024 more MinHash values.
SKETCH_BITS = 1024
# Share of the pairs right at the threshold that each of the two estimates may miss.
MISSED, SKETCH_MISSED = 1.2e-4, 1e-5
BLOCK_ROWS = 4096  # rows of one index key compared in one task at a time

_FACTORS = (constants(3, VALUES + SKETCH_BITS) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _most_differing(n: int, chance: float, missed: float) -> int:
    """The least number of differing values that at most a share of ``missed`` of all cases exceeds, if each
    of ``n`` values differs with this ``chance``."""
    within = 0.0
    for k in range(n + 1):
        within += math.comb(n, k) * chance**k * (1 - chance) ** (n - k)
        if 1 - within <= missed:
            return k
    return n


class Limits:
    """How far two signatures may differ whose sets share at least ``threshold`` percent of their union."""

    def __init__(self, threshold: int):
        self.threshold = threshold
        differ = 1 - threshold / 100
        self.distance = _most_differing(VALUES, differ, MISSED)
        self.sketch_distance = _most_differing(SKETCH_BITS, differ / 2, SKETCH_MISSED)
        # So many chunks that one of them has at most one differing value.
        chunks = np.array_split(np.arange(VALUES), self.distance // 2 + 1)
        self.chunk_starts = [c[0] for c in chunks]
        self.chunk_of = np.concatenate([np.full(len(c), i) for i, c in enumerate(chunks)])


def signature(shingles: np.ndarray) -> bytes:
    """MinHash values of a non-empty set: 48 of 16 bits, then 1,024 single bits."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 2048):
        part = low[k : k + 2048]
        np.minimum(least, (part[None, :] * _FACTORS[:, None]).min(axis=1), out=least)
    least = mix(least.astype(np.uint64) + constants(4, len(_FACTORS)))
    return least[:VALUES].astype("<u2").tobytes() + np.packbits((least[VALUES:] & np.uint64(1)).astype(bool)).tobytes()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release()
    for batch in batches:
        sizes, nodes, signatures = [], [], []
        for text in batch.column("text"):
            found = shingle_set(word_hashes((text.as_py() or "").encode()))
            sizes.append(len(found))
            # Equal sets get equal ids; the sum does not depend on the order of the set.
            nodes.append(int(mix(np.add.reduce(mix(found), keepdims=True)).view(np.int64)[0]) if len(found) else None)
            signatures.append(signature(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("row_key"),
                pa.array(sizes, pa.int64()),
                pa.array(nodes, pa.int64()),
                pa.array(signatures, pa.binary()),
            ],
            names=["id", "row_key", "n_shingles", "node", "signature"],
        )


def _binary_matrix(column: pa.Array, dtype: str) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, dtype).reshape(len(column), -1)


def _index_keys(batches: Iterator[pa.RecordBatch], limits: Limits) -> Iterator[pa.RecordBatch]:
    """One key per signature and left-out value: the rest of the value's chunk."""
    factors = constants(5, VALUES)
    for batch in batches:
        if not batch.num_rows:
            continue
        values = _binary_matrix(batch.column("signature"), "<u2")[:, :VALUES].astype(np.uint64)
        terms = mix((values + np.uint64(1)) * factors)
        sums = np.add.reduceat(terms, limits.chunk_starts, axis=1)[:, limits.chunk_of]
        keys = mix(sums - terms + constants(6, VALUES))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys.view(np.int64).ravel()),
                pa.array(np.repeat(batch.column("node").to_numpy(zero_copy_only=False), VALUES)),
                pa.array(np.tile(np.arange(VALUES, dtype=np.int32), len(values))),
            ],
            names=["key", "node", "left_out"],
        )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join the rows of sorted batches into tables that hold whole groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch.column("group").to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(group, group[-1]))
        if last or (held and held[-1].column("group")[-1].as_py() != group[0]):
            whole = [*held, batch.slice(0, last)]
            held = []
            yield pa.Table.from_batches(whole)
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _candidates(nearest_only: bool, limits: Limits):
    """Pairs of one group within both distances, each in the first key that holds it alone."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches):
            if not table.num_rows:
                continue
            column = {name: table.column(name).to_numpy() for name in ("group", "node", "left_out", "n", "component", "side")}
            raw = _binary_matrix(table.column("signature").combine_chunks(), "u1")
            values = np.ascontiguousarray(raw[:, : 2 * VALUES]).view("<u2")
            bits = np.ascontiguousarray(raw[:, 2 * VALUES :]).view("<u8")
            i = np.arange(table.num_rows)
            best = np.full(table.num_rows, SKETCH_BITS + 1)
            partner = np.full(table.num_rows, -1)
            step, found = 0, []
            while len(i):
                step += 1
                i = i[i + step < table.num_rows]
                i = i[column["group"][i] == column["group"][i + step]]
                a, b = i, i + step
                sizes = np.sort(np.stack([column["n"][a], column["n"][b]]), axis=0)
                fits = (column["component"][a] != column["component"][b]) & (100 * sizes[0] >= limits.threshold * sizes[1])
                # Rows of two blocks meet here; pairs inside one block belong to that block's own group.
                fits &= (column["side"][a] == 0) | (column["side"][a] != column["side"][b])
                a, b = a[fits], b[fits]
                apart = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
                near = apart <= limits.sketch_distance
                a, b, apart = a[near], b[near], apart[near]
                if not len(a):
                    continue
                differ = values[a] != values[b]
                errors = np.add.reduceat(differ, limits.chunk_starts, axis=1, dtype=np.int64)
                # The pair meets in every key that leaves out its only differing value, or in all keys
                # of an equal chunk. It is reported in the first of these.
                meets = (errors[:, limits.chunk_of] == 0) | ((errors[:, limits.chunk_of] == 1) & differ)
                own = (meets.argmax(axis=1) == column["left_out"][a]) & (errors.sum(axis=1) <= limits.distance)
                a, b, apart = a[own], b[own], apart[own]
                if nearest_only:
                    for x, y in ((a, b), (b, a)):
                        closer = apart < best[x]
                        best[x[closer]], partner[x[closer]] = apart[closer], y[closer]
                else:
                    found.append(np.stack([column["node"][a], column["node"][b]]))
            if nearest_only:
                x = np.flatnonzero(partner >= 0)
                found = [np.stack([column["node"][x], column["node"][partner[x]]])]
            if found:
                pairs = np.sort(np.concatenate(found, axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return find


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(word_hashes((t.as_py() or "").encode())).tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch], limits: Limits) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            short, long = (x, y) if len(x) <= len(y) else (y, x)
            at = np.searchsorted(long, short)
            shared = int((long[np.minimum(at, len(long) - 1)] == short).sum())
            good.append(100 * shared >= limits.threshold * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _row_key(id_col: str, text_col: str):
    """A key of a row's id and text: the two are hashed apart, so a null in either still counts."""
    return F.xxhash64(F.xxhash64(F.col(id_col)), F.xxhash64(F.col(text_col)), F.col(text_col).isNull(), F.col(id_col).isNull())


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = THRESHOLD
) -> DataFrame:
    """``(<id>, row_key, n_shingles, group_key, component_id, kept)`` for every row of ``docs``.

    Documents are linked if their sets share at least ``threshold`` percent of their union.
    ``component_id`` is the smallest id reachable over links of near-equal documents and ``kept``
    marks the rows that carry it. ``row_key`` hashes the row's id and text; ``group_key`` names the group
    even where ids repeat, and is null for an empty set.

    A null or blank text has an empty set, links with nothing and keeps its own id. Rows repeated
    with the same id share their group. A null id never becomes a group's id unless no member has
    one; such a group has a null ``component_id`` and keeps all its rows. Other columns are ignored.
    """
    limits = Limits(threshold)
    source = docs.select(F.col(id_col).alias("id"), _row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sketches = keep(
        source.mapInArrow(_sketches, f"id {id_type}, row_key long, n_shingles long, node long, signature binary"),
        spark,
        "near-duplicate-sketches",
    )
    classes = keep(
        sketches.filter("node is not null")
        .groupBy("node", "signature", F.col("n_shingles").alias("n"))
        .agg(F.min("id").alias("id"), F.min("row_key").alias("row_key")),
        spark,
        "near-duplicate-classes",
    )
    keys = keep(
        classes.select("node", "signature").mapInArrow(partial(_index_keys, limits=limits), "key long, node long, left_out int"), spark, "near-duplicate-keys"
    )
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    members = (
        keys.join(shared, "key")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    )
    members = keep(members.select("key", "node", "left_out", "blocks", "block"), spark, "near-duplicate-members")

    addresses = classes.join(members.select("node").distinct(), "node").select("node", "row_key")
    texts = source.select("row_key", "text").join(addresses, "row_key").select("node", "text")
    sets = keep(
        texts.mapInArrow(_sets, "node long, shingles binary").dropDuplicates(["node"]), spark, "near-duplicate-sets"
    )

    def confirmed(groups: DataFrame, nearest_only: bool) -> DataFrame:
        rows = groups.repartition("group").sortWithinPartitions("group")
        pairs = rows.mapInArrow(_candidates(nearest_only, limits), "a long, b long").distinct()
        with_b = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        with_both = with_b.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        return with_both.select("a", "b", "set_a", "set_b").mapInArrow(partial(_confirmed, limits=limits), "a long, b long")

    signed = classes.select("node", "signature", "n")
    first = members.select(F.xxhash64("key", "block").alias("group"), "node", "left_out", F.lit(0).alias("side"))
    first = first.join(signed, "node").withColumn("component", F.col("node"))
    links = keep(confirmed(first, nearest_only=True), spark, "near-duplicate-links")
    merged = keep(connected_components(links, spark), spark, "near-duplicate-merged")

    labelled = members.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    open_keys = labelled.join(mixed.filter("least != most").select("key"), "key")
    # Every block of a key meets every other block once; keys of one block, nearly all, stay single rows.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    second = open_keys.withColumn("other", other).select(
        F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("group"),
        "node",
        "left_out",
        "component",
        F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"),
    )
    more = keep(confirmed(second.join(signed, "node"), nearest_only=False), spark, "near-duplicate-links")
    final = connected_components(links.union(more), spark)

    grouped = classes.join(final, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    named = grouped.join(smallest, "component").select("node", "component_id", F.col("component").alias("group_key"))
    result = sketches.select("id", "row_key", "n_shingles", "node").join(named, "node", "left")
    component = F.when(F.col("group_key").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return result.select(
        F.col("id").alias(id_col),
        "row_key",
        "n_shingles",
        "group_key",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = THRESHOLD
) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group stays, with all its columns,
    whatever their names.

    Rows without any word are kept as they are, but for exact repeats of a row's id and text.
    """

    def chosen() -> DataFrame:
        kept = near_duplicate_groups(spark, docs, id_col, text_col, threshold).filter("kept")
        with_words = kept.filter("group_key is not null").groupBy("group_key").agg(F.min("row_key").alias("key"))
        return with_words.select("key").union(kept.filter("group_key is null").select("row_key").distinct())

    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _row_key(id_col, text_col).alias("key"))
    return keyed.join(settle(spark, "near-duplicate-choice", chosen), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: its set size, group id and whether it stays."""
    groups = near_duplicate_groups(spark, read_documents(spark, folder))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
