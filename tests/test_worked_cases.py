"""Hand-computed cases on small rows built here, covering boundaries the tables rarely hit."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from shopflow.ml import features as feat
from shopflow.operators import baskets, behavior, integers
from shopflow.sources import behavior_csv, page_tsv
from shopflow.sources.tables import RAW_LINES_SCHEMA, USER_ACTIONS_SCHEMA

MONDAY = 1704067200  # 2024-01-01 00:00:00 UTC, a Monday


def actions(spark, rows):
    """Rows of (user, item, category, behavior, ts); arrival one second after the event."""
    full = [
        (u, i, c, b, t, dt.datetime.fromtimestamp((t or 0) + 1, tz=dt.timezone.utc)) for (u, i, c, b, t) in rows
    ]
    return spark.createDataFrame(full, USER_ACTIONS_SCHEMA)


def test_timeline_does_not_depend_on_bucket_width(spark, sf001):
    from shopflow.operators.ordered import sequence_actions
    from shopflow.sources import tables

    log = behavior.valid_actions(tables.user_actions(spark, sf001))
    a = sequence_actions(log, bucket_seconds=600).select("user_id", "seq", "ts", "gap")
    b = sequence_actions(log, bucket_seconds=10**9).select("user_id", "seq", "ts", "gap")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_revisit_score_worked_example(spark):
    rows = [
        (1, 1, 1, "buy", 100),
        (1, 1, 1, "pv", 100),
        (1, 1, 1, "pv", 101),
        (1, 1, 1, "buy", 200),
        (1, 1, 1, "fav", 2419300),
        (1, 1, 1, "pv", 2419401),
        (1, 2, 1, "buy", 100),
        (1, 3, 1, "pv", 100),
    ]
    counts = behavior.item_revisit_counts(actions(spark, rows))
    got = {r["item_id"]: r for r in behavior.revisit_scores(counts).collect()}
    assert (got[1]["purchases"], got[1]["revisits"]) == (2, 4)
    assert got[1]["raw"] == pytest.approx(1.332667, abs=1e-6)
    assert got[1]["score"] == pytest.approx(0.894248, abs=1e-6)
    assert got[2]["raw"] == pytest.approx(0.667, abs=1e-6)
    assert got[2]["score"] == pytest.approx(0.447571, abs=1e-6)
    assert got[3]["raw"] == 0.0 and got[3]["score"] == 0.0


def test_revisit_horizon_edges(spark):
    h = behavior.REVISIT_HORIZON_SECONDS
    rows = [(7, 5, 1, "buy", 1000), (7, 5, 1, "pv", 1000), (7, 5, 1, "pv", 1000 + h), (7, 5, 1, "pv", 1001 + h)]
    got = behavior.purchase_revisits(actions(spark, rows)).collect()
    assert [r["revisits"] for r in got] == [1]


def test_no_purchases_give_zero_scores(spark):
    counts = behavior.item_revisit_counts(actions(spark, [(1, 1, 1, "pv", 5), (2, 2, 1, "cart", 9)]))
    assert {(r["raw"], r["score"]) for r in behavior.revisit_scores(counts).collect()} == {(0.0, 0.0)}


def test_profile_of_view_only_user(spark):
    got = behavior.user_profile(actions(spark, [(9, 1, 1, "pv", 10), (8, 1, 1, None, 11)])).collect()
    by_user = {r["user_id"]: tuple(r)[1:] for r in got}
    assert by_user == {9: (1, 0, 0, 0), 8: (0, 0, 0, 0)}


def test_basket_boundary(spark):
    t0 = 5000
    rows = [(1, 100, 1, "pv", t0), (1, 1, 1, "buy", t0), (1, 2, 1, "cart", t0 + 86399), (1, 3, 1, "fav", t0 + 86400)]
    got = {r["window_no"]: r["items"] for r in baskets.daily_baskets(actions(spark, rows)).collect()}
    assert got == {0: [1, 2], 1: [3]}


def test_baskets_as_written_boundaries(spark):
    t0 = 0
    w = baskets.AS_WRITTEN_WIDTH_SECONDS
    rows = [(1, 9, 1, "pv", t0), (1, 1, 1, "buy", w), (1, 2, 1, "buy", 2 * w + 5), (1, 3, 1, "buy", 3 * w)]
    got = {r["window_no"]: r["items"] for r in baskets.baskets_as_written(actions(spark, rows)).collect()}
    # Three full windows; the row at the first boundary is in windows 0 and 1; 3w closes window 2.
    assert got == {0: [1], 1: [1], 2: [2, 3]}


def test_itemsets_worked_example(spark):
    b = spark.createDataFrame([([1, 2],), ([1, 2],), ([1, 3],), ([4],)], "items array<bigint>")
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(b, min_support=0.3).collect()}
    assert got == {(1,): 3, (2,): 2, (1, 2): 2}


def test_scaling_worked_example(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0, 5.0])], "id int, features array<double>")
    vec = feat.to_vector(df)
    got = {r["id"]: r["features"] for r in feat.scale(vec, feat.fit_scaler(vec)).collect()}
    assert got == {1: [-1.0, 0.0], 2: [0.0, 0.0], 3: [1.0, 0.0]}


def test_tsv_header_quotes_and_missing(spark):
    # A tiny page file made up for the test: a repeated header, doubled quotes, a CR and an empty line.
    header = '"url"\t"page_id"\t"b"\t"category"\t' + "\t".join(f'"f{i}"' for i in range(22)) + '\t"label"'
    good = '"u"\t"1"\t"a""b"\t"news"\t"?"\t' + "\t".join(["0.5"] * 21) + '\t"1"'
    lines = [(1, "f.tsv", 1, header), (2, "f.tsv", 2, good), (3, "f.tsv", 3, header), (4, "f.tsv", 4, good + "\r"), (5, "f.tsv", 5, "")]
    df = spark.createDataFrame(lines, RAW_LINES_SCHEMA)
    parsed = page_tsv.parse_lines(df, labeled=True)
    recs = page_tsv.records(parsed, labeled=True).collect()
    assert [r["line_id"] for r in recs] == [2, 4]
    assert recs[0]["numeric"][0] is None and recs[0]["label"] == 1.0
    assert [r["reason"] for r in page_tsv.rejects(parsed).collect()] == ["empty"]
    raw = parsed.where("line_id = 2").select(F.get("_fields", 2).alias("b")).first()["b"]
    assert raw == "ab"


def test_csv_line_rules(spark):
    # Deliberately malformed export lines, made up for the test.
    lines = [
        (1, "a.csv", 1, "\ufeff1,2,3,pv,100"),
        (2, "a.csv", 2, "1,2,3,pv,100\r"),
        (3, "a.csv", 3, " 1 ,2, 3 ,\"pv\",-5"),
        (4, "a.csv", 4, "user_id,item_id,category_id,behavior,ts"),
        (5, "a.csv", 5, "1,2,3,pv"),
        (6, "a.csv", 6, "1,2,3,pv,1738541234.0"),
        (7, "a.csv", 7, "1,2,3,pv,99999999999999999999"),
        (8, "a.csv", 8, ""),
        (9, "a.csv", 9, "1,2,,buy,7"),
        (10, "a.csv", 10, "1,2,3,fav\t,7,8"),
    ]
    parsed = behavior_csv.parse_lines(spark.createDataFrame(lines, RAW_LINES_SCHEMA))
    ok = {r["line_id"]: r for r in behavior_csv.accepted_actions(parsed).collect()}
    assert set(ok) == {1, 2, 3}
    assert ok[3]["behavior"] == '"pv"' and ok[3]["ts"] == -5 and ok[3]["category_id"] == 3
    bad = {r["line_id"]: r["reason"] for r in behavior_csv.rejected_lines(parsed).collect()}
    assert bad == {4: "bad_integer", 5: "field_count", 6: "bad_integer", 7: "bad_integer", 8: "empty", 9: "bad_integer", 10: "field_count"}


def test_compound_filter_edges(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([19, 20, 69, 70, 90, 91])], "sample_id long, value long")
    assert [r["value"] for r in integers.compound_filter(df).orderBy("value").collect()] == [20, 69, 91]


def test_weekday_and_hour_are_utc(spark):
    from shopflow.functions.columns import utc_hour, utc_weekday

    ts = [MONDAY - 1, MONDAY, MONDAY + 6 * 86400 + 23 * 3600, 0, -1]
    df = spark.createDataFrame([(t,) for t in ts], "ts long")
    got = [(r[0], r[1]) for r in df.select(utc_weekday("ts"), utc_hour("ts")).collect()]
    want = []
    for t in ts:
        d = dt.datetime.fromtimestamp(t, tz=dt.timezone.utc)
        want.append((d.weekday(), d.hour))
    assert got == want


def test_score_vector_has_unit_norm(spark, sf001):
    from shopflow.sources import tables

    counts = behavior.item_revisit_counts(tables.user_actions(spark, sf001)).persist()
    scores = behavior.revisit_scores(counts)
    norm = scores.agg(F.sqrt(F.sum(F.col("score") ** 2))).first()[0]
    assert math.isclose(norm, 1.0, rel_tol=1e-9)
    assert scores.where("score < 0").count() == 0
    counts.unpersist()


def test_text_files_parse_like_line_tables(spark, tmp_path):
    # Two small export files made up for the test, one with a byte-order mark and a header line.
    (tmp_path / "a.csv").write_text("\ufeffuser_id,item_id,category_id,behavior,ts\n1,2,3,pv,10\n1,2,3,buy,11\n")
    (tmp_path / "b.csv").write_text("5,6,7,cart,12\nbad\n")
    from shopflow.sources.files import read_lines

    lines = read_lines(spark, str(tmp_path))
    parsed = behavior_csv.parse_lines(lines)
    ok = sorted((r["user_id"], r["behavior"]) for r in behavior_csv.accepted_actions(parsed).collect())
    assert ok == [(1, "buy"), (1, "pv"), (5, "cart")]
    bad = {(r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["reason"]) for r in behavior_csv.rejected_lines(parsed).collect()}
    assert bad == {("a.csv", 1, "bad_integer"), ("b.csv", 2, "field_count")}


def test_uniform_integers(spark):
    from shopflow.sources.files import uniform_integers

    df = uniform_integers(spark, 100, 1, -10000, seed=1, partitions=10)
    stats = df.agg(F.count("*"), F.min("value"), F.max("value"), F.countDistinct("value")).first()
    assert tuple(stats) == (10000, 1, 100, 100)
    again = uniform_integers(spark, 1, 100, 10000, seed=1, partitions=3)
    assert df.exceptAll(again).count() == 0


def test_item_batches_do_not_depend_on_ranges(spark):
    items = spark.range(0, 3000, 7).withColumnRenamed("id", "item_id")
    got = behavior.number_batches(items, batch_size=10, range_rows=50).collect()
    assert {r["item_id"]: r["batch_no"] for r in got} == {i: n // 10 for n, i in enumerate(range(0, 3000, 7))}


def test_clean_log_merges_spellings_and_sets_unusable_rows_aside(spark):
    # Misspelled behaviors and missing fields are made up for this test.
    log = actions(
        spark,
        [(1, 2, None, " PV\r", 5), (1, 2, None, "pv", 5), (1, 2, 3, "buy", 5), (1, None, 3, "x", 5), (1, 2, 3, None, 5)],
    )
    events, unusable = behavior.clean_events(log)
    got = {(r["category_id"], r["behavior"], r["copies"]) for r in events.collect()}
    assert got == {(None, "pv", 2), (3, "buy", 1)}
    assert sorted(r["reason"] for r in unusable.collect()) == ["incomplete", "unknown_behavior"]


def test_events_are_dealt_out_before_they_are_compared(spark):
    log = spark.createDataFrame([(1, 2, 3, "pv", 4, None)] * 3 + [(1, 2, None, "pv", 4, None)] * 2, USER_ACTIONS_SCHEMA)
    report = behavior.quality_report(log)
    assert {r["check"]: r["rows"] for r in report.collect()}["exact_duplicate"] == 3
    for df in (behavior.quality_report(log), behavior.clean_events(log)[0]):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" not in plan.split("Exchange hashpartitioning(user_id")[-1]
