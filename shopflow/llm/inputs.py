"""Readers and small helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.storage import materialize, new_run_dir, remove_folder
from shopflow.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def held_out(modulus: int, remainder: int = 2, key: str = "doc_id") -> Column:
    """Whether a row belongs to the held-out fold: crc32 of the key's text, mod ``modulus``, equals
    ``remainder``. A null key is never held out."""
    fold = F.crc32(F.col(key).cast("string").cast("binary")) % modulus
    return F.coalesce(fold == remainder, F.lit(False))


_PASSING: list[list[str]] = []  # the tables written inside each open call of settle


def keep(df: DataFrame, spark: SparkSession, job: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` once to a fresh table in the cluster's shared folder and read it back, so later
    steps neither recompute it nor depend on any one executor. Inside ``settle`` the table only lasts until
    the result is written, unless it is ``lasting``."""
    path = new_run_dir(spark, job)
    if _PASSING and not lasting:
        _PASSING[-1].append(path)
    return materialize(df, spark, path)


def settle(spark: SparkSession, job: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``make()`` in a table of their own, without the tables that led to it.

    These are removed only once the result is written: until then, a lost executor's work is done again
    from them.
    """
    _PASSING.append([])
    path = new_run_dir(spark, job)
    try:
        result = materialize(make(), spark, path)
    finally:
        for passing in _PASSING.pop():
            remove_folder(spark, passing)
    if _PASSING:
        _PASSING[-1].append(path)
    return result


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Tables written inside the block hand at most ``rows`` rows to Python at once.

    Both the executor and its Python workers hold a whole batch, which for texts is far larger than
    for the short rows that the usual batch size is meant for.
    """
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


_HELD: dict = {}


def held[T](key: Hashable, make: Callable[[], T]) -> T:
    """The large object ``key`` of this Python worker, made on first use and kept for later tasks.

    A worker outlives the stage that started it, so asking for another object releases the last one.
    """
    if key not in _HELD:
        release()
        _HELD[key] = make()
    return _HELD[key]


def release() -> None:
    """Drop this worker's large object and give unused memory back to the system.

    Freed memory otherwise stays with the process, which limits what other workers of the executor get.
    """
    _HELD.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def text_groups(batch: pa.RecordBatch, size: int = 1 << 22) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of a batch in UTF-8, a few megabytes at a time, each group with the place of its
    first row. A null text is empty."""
    start, held, total = 0, [], 0
    for text in batch.column("text"):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        held.append(data)
        total += len(data)
        if total >= size:
            yield start, held
            start, held, total = start + len(held), [], 0
    if held:
        yield start, held
