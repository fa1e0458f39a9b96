"""Incremental similarity, time-split evaluation, purchase forecasts and file import on small inputs."""

import random

import pytest
from pyspark.sql import functions as F

from shopflow.ml import purchase_forecast
from shopflow.operators import similarity_upkeep
from shopflow.plans import ingest
from shopflow.sources.files import read_lines

MONDAY = 20_122  # 2025-02-03


def test_weeks_begin_on_monday_in_utc(spark):
    times = ["1969-12-28 23:59:59", "1969-12-29 00:00:00", "2025-02-02 23:59:59", "2025-02-03 00:00:00", "2025-02-09 23:59:59"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(similarity_upkeep.week_of(F.to_timestamp(F.concat("t", F.lit("+00:00")))))
    assert [r[0] for r in df.collect()] == [-10, -3, MONDAY - 7, MONDAY, MONDAY]


def test_sessions_are_summed_up_one_by_one(spark):
    rows = [(1, 1, 1000 + i, i % 4, i % 2, "pv") for i in range(9)] + [(1, 1, 1301, 9, 9, "buy"), (2, 1, 5, 1, None, "cart")]
    log = spark.createDataFrame(rows, "user_id long, session_no int, ts long, item_id long, category_id long, behavior string")
    examples = purchase_forecast.session_examples(log)
    assert {r["user_id"]: list(r["features"])[4:8] for r in examples.collect()} == {1: [9, 8, 4, 2], 2: [1, 0, 1, 0]}
    # The aggregate by session and start has the sketches, which a hash table would hold for all sessions of a task.
    plan = examples._jdf.queryExecution().executedPlan().toString()
    kinds = [line for line in plan.splitlines() if "Aggregate" in line and "start_ts" in line.split("functions")[0]]
    assert kinds and all("SortAggregate" in line for line in kinds)


def test_lines_of_a_file_read_in_many_splits_are_numbered(spark, tmp_path):
    rng = random.Random(3)
    files = {f"{name}.txt": ["x" * rng.randint(0, 40) + rng.choice(["", "\r", "ü"]) for _ in range(n)] for name, n in (("a", 900), ("b", 1), ("c", 350))}
    for name, lines in files.items():
        end = "" if name == "c.txt" and lines[-1] else "\n"  # the last line may lack its newline
        (tmp_path / name).write_bytes(("\n".join(lines) + end).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        read = read_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        got = sorted((r["file_name"], r["line_no"], r["line"]) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == [(name, i, line) for name, lines in sorted(files.items()) for i, line in enumerate(lines, 1)]


def test_import_reports_every_file_and_replaces_its_tables(spark, tmp_path):
    # Made-up exports: accepted, rejected and header lines.
    page = "\t".join(["u", "1", "{}", "?"] + ["0.5"] * 22)
    files = {
        "behavior/day1.csv": "1,2,3,pv,100\nuser_id,item_id\n\n1,2,3,buy,101\r\n",
        "behavior/day2.csv": "1,2,3,pv,100\n",
        "labeled/train.tsv": f"url\tlabel\n{page}\t1\n{page}\t7\nurl\tlabel\n",
        "unlabeled/test.tsv": f"url\n{page}\n{page}\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, newline="")
    want = {
        ("behavior", "day1.csv", 4, 0, 2, 2),
        ("behavior", "day2.csv", 1, 0, 1, 0),
        ("labeled_page", "train.tsv", 4, 2, 1, 1),
        ("unlabeled_page", "test.tsv", 3, 1, 2, 0),
    }
    out = str(tmp_path / "out")
    for _ in range(2):
        report = ingest.import_text_files(spark, *[str(tmp_path / d) for d in ("behavior", "labeled", "unlabeled")], out)
        assert {tuple(r) for r in report.collect()} == want
        assert spark.read.parquet(f"{out}/behavior").count() == 3
        rejects = spark.read.parquet(f"{out}/rejects")
        assert {(r["kind"], r["file_name"], r["line_no"], r["reason"]) for r in rejects.collect()} == {
            ("behavior", "day1.csv", 2, "field_count"),
            ("behavior", "day1.csv", 3, "empty"),
            ("labeled_page", "train.tsv", 3, "bad_label"),
        }
