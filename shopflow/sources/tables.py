"""Typed readers for the input tables. Every table is read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The behavior log: one row per user action as it landed at the collector.
USER_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Raw text lines of exported files (behavior CSV exports, page TSV files).
RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PAGE_CLASSES_SCHEMA = T.StructType(
    [T.StructField("label", T.IntegerType()), T.StructField("class_name", T.StringType())]
)

INT_SAMPLES_SCHEMA = T.StructType(
    [T.StructField("sample_id", T.LongType()), T.StructField("value", T.LongType())]
)

SCHEMAS = {
    "user_actions": USER_ACTIONS_SCHEMA,
    "action_csv_lines": RAW_LINES_SCHEMA,
    "page_train_tsv": RAW_LINES_SCHEMA,
    "page_test_tsv": RAW_LINES_SCHEMA,
    "page_classes": PAGE_CLASSES_SCHEMA,
    "int_samples": INT_SAMPLES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def user_actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_actions")


def action_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "action_csv_lines")


def page_train_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_train_tsv")


def page_test_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_test_tsv")


def page_classes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_classes")


def int_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "int_samples")
