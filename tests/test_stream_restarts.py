"""Streaming jobs stopped and restarted between deliveries keep exact counts (made-up rows)."""

import datetime as dt

from pyspark.sql import functions as F

from shopflow.sources.tables import USER_ACTIONS_SCHEMA
from shopflow.streaming import behavior_stream as bs
from shopflow.streaming.behavior_stream import StreamPaths

DAY = 86400
T0 = 1738540800


def _deliveries(spark):
    """Three deliveries of behavior rows in arrival order, made up for the test."""
    batches = []
    for k in range(3):
        rows = []
        for u in range(5):
            for j in range(4):
                ts = T0 + k * DAY + u * 100 + j * 30
                arrival = dt.datetime.fromtimestamp(ts + 5, tz=dt.timezone.utc)
                rows.append((u, 10 + j, 1, ["pv", "buy", "cart", "PV"][j], ts, arrival))
        # One late row and one incomplete row per delivery.
        late = dt.datetime.fromtimestamp(T0 + k * DAY + 10 * DAY, tz=dt.timezone.utc)
        rows.append((9, 1, 1, "pv", T0 + k * DAY, late))
        rows.append((9, None, 1, "pv", T0 + k * DAY, late))
        batches.append(spark.createDataFrame(rows, USER_ACTIONS_SCHEMA))
    return batches


def test_user_counts_survive_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    paths = StreamPaths(checkpoint=str(tmp_path / "ck"), sink=str(tmp_path / "sink"))
    batches = _deliveries(spark)
    for b in batches:
        b.coalesce(1).write.mode("append").parquet(landing)
        bs.run_user_counts(spark, bs.read_actions(spark, landing), paths)
        # A rerun with nothing new must not change anything.
        bs.run_user_counts(spark, bs.read_actions(spark, landing), paths)
    got = {r["user_id"]: tuple(r)[1:] for r in bs.read_user_counts(spark, paths).collect()}
    assert got == {u: (12, 3, 3, 3, 0) for u in range(5)}


def test_daily_counts_close_days_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    paths = StreamPaths(checkpoint=str(tmp_path / "ck"), sink=str(tmp_path / "sink"))
    for b in _deliveries(spark):
        b.coalesce(1).write.mode("append").parquet(landing)
        bs.run_to_sink(bs.daily_behavior_counts_stream(spark, bs.read_actions(spark, landing), paths), paths)
    bs.close_input(spark, paths)
    bs.run_to_sink(bs.daily_behavior_counts_stream(spark, bs.read_actions(spark, landing), paths), paths)
    got = {(r["day_start"], r["behavior"]): r["rows"] for r in spark.read.parquet(paths.sink).collect()}
    want = {(T0 + k * DAY, b): 5 for k in range(3) for b in ("pv", "buy", "cart", "PV")}
    assert got == want


def test_quarantine_appends_each_row_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    paths = StreamPaths(checkpoint=str(tmp_path / "ck"), sink=str(tmp_path / "sink"))
    for b in _deliveries(spark):
        b.coalesce(1).write.mode("append").parquet(landing)
        bs.run_to_sink(bs.late_rows_stream(bs.read_actions(spark, landing)), paths)
        bs.run_to_sink(bs.late_rows_stream(bs.read_actions(spark, landing)), paths)
    got = spark.read.parquet(paths.sink).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in got} == {"late": 3, "incomplete": 3}
    assert spark.read.parquet(paths.sink).where(F.col("user_id") != 9).count() == 0


def test_a_large_batch_is_read_in_small_partitions(spark, tmp_path):
    landing = str(tmp_path / "landing")
    paths = StreamPaths(checkpoint=str(tmp_path / "ck"), sink=str(tmp_path / "sink"))
    before, cores = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.sparkContext.defaultParallelism
    # One row a file, each too late to be used. Opening a file counts as much as reading 4 MB.
    ids = spark.range(0, 10 * cores, numPartitions=10 * cores)
    late = F.timestamp_seconds(F.lit(T0 + 10 * DAY))
    values = {"user_id": F.col("id"), "item_id": F.col("id"), "behavior": F.lit("pv"), "ts": F.lit(T0), "received_at": late}
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in USER_ACTIONS_SCHEMA.fields]
    ids.select(columns).write.parquet(landing)
    bs.run_to_sink(bs.late_rows_stream(bs.read_actions(spark, landing)), paths)
    found = spark.read.parquet(paths.sink)
    assert found.count() == 10 * cores and len(found.inputFiles()) > 2 * cores
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
