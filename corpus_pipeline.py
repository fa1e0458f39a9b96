"""From raw documents to token files: the steps that prepare a training corpus.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, where ``docs`` is what the
step before it kept and ``sf_dir`` the folder of the other tables. All but the last return rows with
the columns of the documents table; the last returns where each document's tokens lie.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.contamination import drop_contaminated
from shopflow.llm.inputs import held_out, read_documents, settle
from shopflow.llm.language import drop_unknown_language, labelled_sample
from shopflow.llm.mixing import mix_sources
from shopflow.llm.near_duplicates import drop_near_duplicates
from shopflow.llm.token_counts import with_token_counts
from shopflow.llm.token_files import read_token_files, write_token_files
from shopflow.sources.tables import table_path


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones know; noise and texts without any letter go."""
    return drop_unknown_language(docs, labelled_sample(docs.filter(~held_out(4))), others=labelled_sample(docs.filter(held_out(4))))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, linked from 80 % of shared shingles up."""
    return drop_near_duplicates(spark, docs, threshold=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(spark, docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Even out the sources: every document stays, those of small sources may come twice."""
    # Documents are drawn without their texts, so each text is written and moved once, however often it is drawn.
    columns = [F.col(f"`{c}`") for c in docs.columns]
    every = [*columns, *[F.isnull(c) for c in columns]]
    keys = ["_row", "_row_too"]
    keyed = docs.select("*", F.xxhash64(*every).alias("_row"), F.hash(*every).alias("_row_too"))
    counted = with_token_counts(spark, keyed.select("doc_id", "source", "text", *keys), _tokenizer())
    draws = mix_sources(spark, counted, F.col("n_tokens")).groupBy(*keys).agg(F.count(F.lit(1)).alias("_draws"))
    drawn = keyed.dropDuplicates(keys).join(draws, keys)
    return drawn.withColumn("_draw", F.explode(F.sequence(F.lit(1), F.col("_draws").cast("int")))).select(*columns)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids and return each one's place in the files."""
    files = write_token_files(spark, docs, _tokenizer())
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


STAGES = [
    ("known_language", known_language),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmarks", without_benchmarks),
    ("mixed_sources", mixed_sources),
    ("token_files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents table, each one's result written before the next begins.

    Only the last result and the token files stay in the shared folder.
    """

    def places() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for name, step in STAGES[:-1]:
            docs = settle(spark, name, lambda: step(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return settle(spark, STAGES[-1][0], places)
