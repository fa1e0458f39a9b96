"""Streaming jobs over the behavior log: session features, running profiles, daily counts and the
quarantine of rows a stream must ignore.

Acceptance: a streamed row is used when user, item and time are present and its event time lies
within ``[r - 3 days, r + 5 minutes]`` of its arrival second ``r``. Rows arrive in ``received_at``
order, so the largest accepted event time seen so far is at most the current arrival second plus
five minutes. With a watermark delay of 3 days + 5 minutes + one session gap, no accepted row is
ever behind the watermark and no session is closed while an accepted row could still extend it.

End of input: a stream has no natural end. ``close_input`` appends one marker row with a
far-future event time to a control stream that every job unions with the log; it moves the
watermark past every open window so the final sessions and days are emitted. The marker never
reaches any output. Each job keeps its progress and state in its checkpoint folder and writes
through Spark's file sink, whose commit log makes every batch land exactly once across restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.columns import behavior_is, epoch_seconds, is_valid_action, utc_hour, utc_weekday
from shopflow.sources.tables import USER_ACTIONS_SCHEMA

LATE_SECONDS = 259200
FUTURE_SECONDS = 300
SESSION_GAP_SECONDS = 1200
SESSION_WATERMARK_SECONDS = LATE_SECONDS + FUTURE_SECONDS + SESSION_GAP_SECONDS
DAY_WATERMARK_SECONDS = LATE_SECONDS + FUTURE_SECONDS
# Event time of the end-of-input marker: 9999-12-31 23:59:59 UTC.
END_OF_INPUT_TS = 253402300799

# Settings of a running stream. Session windows are merged within each input partition before the shuffle, so a
# very active user sends sessions instead of rows to the task that holds the user's state. That sorts the partition's
# rows, so partitions are kept small: their number grows with a batch, not their size.
STREAM_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
}

CONTROL_SCHEMA = T.StructType([T.StructField("marker_ts", T.LongType())])


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint, its control stream and its output."""

    checkpoint: str
    sink: str

    @property
    def control(self) -> str:
        return f"{self.checkpoint}/_control"


def arrival_seconds() -> Column:
    return epoch_seconds("received_at")


def is_accepted() -> Column:
    r = arrival_seconds()
    ts = F.col("ts")
    return is_valid_action() & (ts >= r - F.lit(LATE_SECONDS)) & (ts <= r + F.lit(FUTURE_SECONDS))


def ignore_reason() -> Column:
    """'incomplete', 'late' or 'future' for rows a stream ignores; NULL for accepted rows."""
    r = arrival_seconds()
    ts = F.col("ts")
    return (
        F.when(~is_valid_action(), F.lit("incomplete"))
        .when(ts < r - F.lit(LATE_SECONDS), F.lit("late"))
        .when(ts > r + F.lit(FUTURE_SECONDS), F.lit("future"))
    )


def read_actions(
    spark: SparkSession, source: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The behavior log as a stream of the Parquet files in folder ``source``, with the declared schema.

    ``file_pattern`` (a glob on file names) picks the log's files in a folder that holds others.
    """
    reader = spark.readStream.schema(USER_ACTIONS_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def _with_control(spark: SparkSession, actions: DataFrame, paths: StreamPaths) -> DataFrame:
    """The accepted log rows plus end-of-input markers, with ``event_time`` and ``_marker``."""
    _mkdirs(spark, paths.control)
    # One control file per batch: the first marker advances the watermark, the second batch
    # then runs under it and emits every window the marker closed.
    control = spark.readStream.schema(CONTROL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(paths.control)
    markers = control.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in USER_ACTIONS_SCHEMA.fields if f.name != "ts"],
        F.col("marker_ts").alias("ts"),
        F.lit(True).alias("_marker"),
    )
    rows = actions.where(is_accepted()).withColumn("_marker", F.lit(False))
    both = rows.unionByName(markers)
    return both.withColumn("event_time", F.timestamp_seconds(F.col("ts")))


def drop_markers(rows: DataFrame) -> DataFrame:
    """Remove marker rows after the watermark has seen them.

    The condition references the event-time column on purpose: Catalyst pushes filters that do
    not reference it below the watermark operator, which would hide the markers from it.
    """
    keep = F.when(F.col("event_time").isNotNull(), ~F.col("_marker")).otherwise(F.lit(False))
    return rows.where(keep)


def close_input(spark: SparkSession, paths: StreamPaths) -> None:
    """Signal end of input: far-future markers in the job's control stream.

    Two marker files make two batches: the first moves the watermark to the far future, the
    second runs under it and evicts (emits) every open window.
    """
    marker = spark.createDataFrame([(END_OF_INPUT_TS,)], CONTROL_SCHEMA).coalesce(1)
    for _ in range(2):
        marker.write.mode("append").parquet(paths.control)


def session_features_stream(spark: SparkSession, actions: DataFrame, paths: StreamPaths) -> DataFrame:
    """Per-session features, emitted once a session can no longer grow (append mode)."""
    rows = (
        _with_control(spark, actions, paths)
        .withWatermark("event_time", f"{SESSION_WATERMARK_SECONDS} seconds")
        .transform(drop_markers)
    )
    sessions = rows.groupBy("user_id", F.session_window("event_time", f"{SESSION_GAP_SECONDS} seconds")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("steps"),
        F.count_if(behavior_is("pv")).alias("pv_count"),
        F.count_if(behavior_is("buy")).alias("buy_count"),
        F.count_if(behavior_is("fav")).alias("fav_count"),
        F.count_if(behavior_is("cart")).alias("cart_count"),
    )
    return sessions.select(
        "user_id",
        "start_ts",
        "end_ts",
        (F.col("end_ts") - F.col("start_ts")).alias("duration"),
        utc_weekday("start_ts").alias("day_of_week"),
        utc_hour("start_ts").alias("hour_of_day"),
        "steps",
        "pv_count",
        "buy_count",
        "fav_count",
        "cart_count",
        (F.col("buy_count") > 0).cast("int").alias("has_buy"),
        (F.col("fav_count") > 0).cast("int").alias("has_fav"),
        (F.col("cart_count") > 0).cast("int").alias("has_cart"),
    ).where(F.col("duration") >= 1)


def daily_behavior_counts_stream(spark: SparkSession, actions: DataFrame, paths: StreamPaths) -> DataFrame:
    """Accepted rows per UTC day of event time and exact behavior, final once the day is closed."""
    rows = (
        _with_control(spark, actions, paths)
        .withWatermark("event_time", f"{DAY_WATERMARK_SECONDS} seconds")
        .transform(drop_markers)
    )
    counts = rows.groupBy(F.window("event_time", "1 day"), "behavior").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(F.unix_seconds(F.col("window.start")).alias("day_start"), "behavior", "rows")


def late_rows_stream(actions: DataFrame) -> DataFrame:
    """Rows a stream ignores, with the first reason (stateless, appended as they arrive)."""
    return actions.withColumn("reason", ignore_reason()).where(F.col("reason").isNotNull())


def user_counts_stream(actions: DataFrame) -> DataFrame:
    """Running per-user counts over accepted rows (emitted in update mode)."""
    rows = actions.where(is_accepted())
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(behavior_is("pv")).alias("pv_count"),
        F.count_if(behavior_is("buy")).alias("buy_count"),
        F.count_if(behavior_is("cart")).alias("cart_count"),
        F.count_if(behavior_is("fav")).alias("fav_count"),
    )


def run_to_sink(stream: DataFrame, paths: StreamPaths, mode: str = "append") -> None:
    """Process everything available now into a Parquet file sink, then stop."""
    conf = stream.sparkSession.conf
    before = {name: conf.get(name) for name in STREAM_SETTINGS}
    for name, value in STREAM_SETTINGS.items():
        conf.set(name, value)
    try:
        query = (
            stream.writeStream.format("parquet")
            .outputMode(mode)
            .option("path", paths.sink)
            .option("checkpointLocation", paths.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            conf.set(name, value)


# ---------------------------------------------------------------- running per-user profile


def _upsert_batch(spark: SparkSession, sink: str):
    """A ``foreachBatch`` writer keeping one current row per user as versioned snapshots.

    Batch ``b`` writes snapshot ``v=b`` = the previous snapshot with the batch's updated users
    replaced. Rewriting ``v=b`` when a batch is replayed after a failure gives the same rows, so
    commits are idempotent across restarts.
    """
    from shopflow.sources import versioned

    def write(batch: DataFrame, batch_id: int) -> None:
        versions = [v for v in versioned.committed_versions(spark, sink) if v < batch_id]
        updates = batch
        if versions:
            current = spark.read.schema(batch.schema).parquet(f"{sink}/v={versions[-1]}")
            updates = current.join(batch.select("user_id"), "user_id", "left_anti").unionByName(batch)
        updates.write.mode("overwrite").parquet(f"{sink}/v={batch_id}")

    return write


def run_user_counts(spark: SparkSession, actions: DataFrame, paths: StreamPaths) -> None:
    query = (
        user_counts_stream(actions)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert_batch(spark, paths.sink))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_user_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame | None:
    from shopflow.sources import versioned

    schema = T.StructType(
        [T.StructField("user_id", T.LongType())]
        + [T.StructField(c, T.LongType()) for c in ("rows", "pv_count", "buy_count", "cart_count", "fav_count")]
    )
    return versioned.read_current(spark, paths.sink, schema)
