"""Shared storage for job outputs, checkpoints and saved models.

Jobs write into the folder the cluster names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``), so outputs and lineage cuts survive the loss of any executor.
A machine-local temporary folder is never used.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and written tables.

    The configured ``spark.checkpoint.dir`` comes first: it is the same for every application,
    so outputs keyed below it stay put across runs. Without it, the folder given to
    ``SparkContext.setCheckpointDir`` (which Spark extends with a per-application id) is used.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/shopflow/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; ``overwrite`` makes a rerun replace the output instead of appending."""
    df.write.mode(mode).parquet(path)


def materialize(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage at a durable table."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for the intermediate tables of one run, removed with all it holds at the end.

    Whatever is to outlast the run must be written elsewhere before the block ends.
    """
    path = new_run_dir(spark, job)
    try:
        yield path
    finally:
        remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has made itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the inputs' files: where they lie, their sizes and modification times.

    Saved models and reports are stored under this digest, so they are reused only while their
    inputs are unchanged. Only the list of files is read, not what they hold.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    digest = files.agg(
        F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", F.col("modificationTime").cast("double")))
    ).first()
    return hashlib.sha1(repr((sorted(paths), *digest)).encode()).hexdigest()[:16]


def output_dir(spark: SparkSession, job: str, inputs: list[str]) -> str:
    """The stable output folder of ``job`` over ``inputs`` below the shared folder.

    It depends on where the inputs lie, not on what they hold: every rerun replaces (or merges into)
    what an earlier one left there, also after the inputs have changed.
    """
    places = "\n".join(p.rstrip("/") for p in inputs)
    return f"{shared_dir(spark)}/shopflow/{job}/{hashlib.sha1(places.encode()).hexdigest()[:16]}"
