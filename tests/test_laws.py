"""Laws that must hold on the real tables: completeness, bounds, symmetry, round trips, reruns."""

import math

import pytest
from compare import scale_dir
from pyspark.sql import functions as F
from shopflow.operators import integers as int_ops
from shopflow.plans import behavior, ingest, integers, pages
from shopflow.sources import page_tsv, tables


def _within(count, n, w):
    return abs(count - n * w) <= 5 * math.sqrt(n * w * (1 - w))


def test_int_split_is_complete_bounded_and_stable(spark, sf001):
    parts = integers.int_split(spark, sf001)
    n = tables.int_samples(spark, sf001).count()
    counts = {r["split"]: r["count"] for r in parts.groupBy("split").count().collect()}
    assert sum(counts.values()) == n == parts.select("sample_id").distinct().count()
    for k, w in enumerate((0.2, 0.6, 0.2)):
        assert _within(counts.get(k, 0), n, w)
    per_value = parts.groupBy("value", "split").count().collect()
    totals = {r["value"]: r["count"] for r in parts.groupBy("value").count().collect()}
    for r in per_value:
        assert _within(r["count"], totals[r["value"]], (0.2, 0.6, 0.2)[r["split"]])
    reshuffled = int_ops.split_parts(tables.int_samples(spark, sf001).repartition(7, "value"))
    assert parts.exceptAll(reshuffled).count() == 0


def test_union_is_parts_zero_and_two(spark, sf001):
    u = integers.int_union(spark, sf001)
    s = integers.int_split(spark, sf001).where("split IN (0, 2)").select("sample_id", "value")
    assert u.count() == u.select("sample_id").distinct().count()
    assert u.exceptAll(s).count() == 0 and s.exceptAll(u).count() == 0


def test_page_split_bounds(spark, sf001):
    parts = pages.labeled_page_split(spark, sf001)
    n = parts.count()
    counts = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    for name, w in (("train", 0.8), ("test", 0.1), ("validation", 0.1)):
        assert _within(counts.get(name, 0), n, w)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approximate_counts_are_within_bounds(spark, scale):
    folder = scale_dir(scale)
    approx = behavior.approx_table_summary(spark, folder).first()
    exact = behavior.table_summary(spark, folder).first()
    for a, e in ((approx["users_approx"], exact["users"]), (approx["items_approx"], exact["items"])):
        assert a == e if e < 100 else abs(a - e) <= 0.05 * e
    reach = recommend_reach(spark, folder)
    for r in reach:
        e, a = r["users"], r["users_approx"]
        assert a >= 1 and (a == e if e < 100 else abs(a - e) <= 0.05 * e)


def recommend_reach(spark, folder):
    approx = behavior.approx_item_reach(spark, folder)
    exact = behavior.engaged_items(spark, folder)
    joined = approx.join(exact, "item_id", "full_outer")
    assert joined.where(F.col("users").isNull() | F.col("users_approx").isNull()).count() == 0
    return joined.collect()


def test_csv_lines_are_accepted_or_rejected_once(spark, sf001):
    lines = tables.action_csv_lines(spark, sf001).count()
    ok = ingest.behavior_csv_ingest(spark, sf001)
    bad = ingest.behavior_csv_rejects(spark, sf001)
    assert ok.count() + bad.count() == lines
    assert ok.join(bad, "line_id").count() == 0


def test_tsv_lines_are_records_rejects_or_headers(spark, sf001):
    for name, labeled in (("page_train_tsv", True), ("page_test_tsv", False)):
        lines = tables.read_table(spark, sf001, name)
        parsed = page_tsv.parse_lines(lines, labeled)
        recs = page_tsv.records(parsed, labeled).count()
        rej = page_tsv.rejects(parsed).count()
        headers = parsed.where("is_header").count()
        assert recs + rej + headers == lines.count()


def test_value_counts_sum_to_rows(spark, sf001):
    total = behavior.behavior_value_counts(spark, sf001).agg(F.sum("rows")).first()[0]
    assert total == tables.user_actions(spark, sf001).count()


def test_top_k_ranks(spark, sf001):
    bottom = integers.int_bottom_k(spark, sf001).orderBy("rank").collect()
    top = integers.int_top_k(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in bottom] == list(range(1, len(bottom) + 1))
    samples = tables.int_samples(spark, sf001)
    assert samples.where(F.col("value") < bottom[-1]["value"]).count() <= len(bottom)
    assert samples.where(F.col("value") > top[-1]["value"]).count() <= len(top)
