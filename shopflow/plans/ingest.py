"""Ingestion of raw lines and files: typed rows for accepted lines, a quarantine table for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources import behavior_csv, page_tsv, tables
from shopflow.sources.files import read_lines
from shopflow.sources.storage import output_dir, write_table


def behavior_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw CSV export lines; write accepted rows and quarantined lines; return accepted rows.

    Both tables live in the job's stable output folder for these lines, so a rerun replaces them.
    """
    run = output_dir(spark, "behavior_csv_ingest", [tables.table_path(folder, "action_csv_lines")])
    behavior_csv.ingest(tables.action_csv_lines(spark, folder), f"{run}/actions", f"{run}/rejects")
    return spark.read.parquet(f"{run}/actions")


def behavior_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw CSV line that does not parse, with the first failing reason."""
    return behavior_csv.rejected_lines(behavior_csv.parse_lines(tables.action_csv_lines(spark, folder)))


_CSV_PARSED_SQL = r"""
WITH c AS (
  SELECT line_id, file_name, line_no,
         regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS clean
  FROM action_csv_lines),
f AS (SELECT *, string_split(clean, ',') AS parts FROM c),
t AS (SELECT *,
        [CASE WHEN regexp_full_match(trim(parts[k]), '-?[0-9]+') THEN TRY_CAST(trim(parts[k]) AS BIGINT) END
         FOR k IN [1, 2, 3, 5]] AS ints
      FROM f)
SELECT *,
  CASE WHEN clean = '' THEN 'empty'
       WHEN len(parts) <> 5 THEN 'field_count'
       WHEN list_count(ints) < 4 THEN 'bad_integer' END AS reason
FROM t
"""

BEHAVIOR_CSV_REJECTS_SQL = f"SELECT line_id, file_name, line_no, reason FROM ({_CSV_PARSED_SQL}) p WHERE reason IS NOT NULL"

BEHAVIOR_CSV_INGEST_SQL = f"""
SELECT line_id, ints[1] AS user_id, ints[2] AS item_id, ints[3] AS category_id, parts[4] AS behavior, ints[4] AS ts
FROM ({_CSV_PARSED_SQL}) p WHERE reason IS NULL
"""


def import_text_files(spark: SparkSession, behavior: str, labeled_pages: str, unlabeled_pages: str, out: str) -> DataFrame:
    """Import three folders of text files into typed tables below ``out``; report what became of each file.

    ``behavior`` holds CSV exports of the log, the others page TSV files. Accepted records go to one table per
    kind, rejected lines with their file and reason to ``rejects``; a rerun replaces all of them. One
    row per file with at least one line: ``(kind, file_name, lines, header_lines, accepted, rejected)``.
    """
    place = ("line_id", "file_name", "line_no")
    sources = {"behavior": behavior, "labeled_page": labeled_pages, "unlabeled_page": unlabeled_pages}
    reports = []
    for kind, folder in sources.items():
        lines = read_lines(spark, folder)
        if kind == "behavior":
            parsed = behavior_csv.parse_lines(lines).withColumn("is_header", F.lit(False))
            accepted, rejected = behavior_csv.accepted_actions(parsed, place), behavior_csv.rejected_lines(parsed)
        else:
            parsed = page_tsv.parse_lines(lines, labeled=kind == "labeled_page")
            accepted, rejected = page_tsv.records(parsed, kind == "labeled_page", place), page_tsv.rejects(parsed)
        write_table(accepted, f"{out}/{kind}")
        write_table(rejected, f"{out}/rejects/kind={kind}")
        # What was written is counted, not what should have been.
        counts = [
            lines.select("file_name", F.lit("lines").alias("what")),
            spark.read.parquet(f"{out}/{kind}").select("file_name", F.lit("accepted").alias("what")),
            spark.read.parquet(f"{out}/rejects/kind={kind}").select("file_name", F.lit("rejected").alias("what")),
            parsed.where("is_header").select("file_name", F.lit("header_lines").alias("what")),
        ]
        report = counts[0].union(counts[1]).union(counts[2]).union(counts[3]).groupBy("file_name")
        names = ("lines", "header_lines", "accepted", "rejected")
        reports.append(report.agg(*[F.count_if(F.col("what") == n).alias(n) for n in names]).select(F.lit(kind).alias("kind"), "*"))
    return reports[0].union(reports[1]).union(reports[2])
