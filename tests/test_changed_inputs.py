"""Jobs over inputs that are stored as folders, change between runs or hold awkward numbers."""

import gc
import weakref

import pytest
from shopflow.operators.baskets import baskets_as_written
from shopflow.plans import pages
from shopflow.sources import behavior_csv, page_tsv, tables


@pytest.fixture(scope="module")
def small_log(spark, sf001):
    return tables.user_actions(spark, sf001).filter("user_id % 20 = 0").cache()


def test_numbers_followed_by_a_carriage_return_are_rejected(spark):
    # Made-up lines: two carriage returns at the end, and one inside a field.
    rows = [(1, "f", 1, "1,2,3,pv,100\r"), (2, "f", 2, "1,2,3,pv,100\r\r"), (3, "f", 3, "1\r,2,3,pv,100")]
    lines = spark.createDataFrame(rows, tables.RAW_LINES_SCHEMA)
    assert [r["line_id"] for r in behavior_csv.rejected_lines(behavior_csv.parse_lines(lines)).orderBy("line_id").collect()] == [2, 3]
    page = "\t".join(["u", "1", "{}", "?"] + ["0.5"] * 22)
    rows = [(1, "f", 1, "header"), (2, "f", 2, page), (3, "f", 3, page + "\r\r")]
    parsed = page_tsv.parse_lines(spark.createDataFrame(rows, tables.RAW_LINES_SCHEMA), labeled=False)
    assert [r["line_id"] for r in page_tsv.rejects(parsed).collect()] == [3]


def test_baskets_of_an_empty_log_have_their_types(spark, small_log):
    assert dict(baskets_as_written(small_log.limit(0)).dtypes)["items"] == "array<bigint>"


SMALL_GRID = [("gini", 3, 5, 5), ("gini", 3, 5, 9), ("entropy", 4, 5, 5)]


@pytest.fixture(scope="module")
def small_forests():
    """The forest selection with three candidates instead of the whole grid."""
    whole = pages.SELECTIONS["forest"]
    pages.SELECTIONS["forest"] = lambda *a: whole(*a, grid=SMALL_GRID)
    yield
    pages.SELECTIONS["forest"] = whole


def test_saved_forest_scores_and_explains_pages(spark, sf001, small_forests):
    report = {r["family"]: r for r in pages.model_test_report(spark, sf001).collect()}
    assert set(report) == {"forest", "logistic"} and report["forest"]["best_candidate"] in (1, 2, 3)
    run = pages.selected(spark, sf001, "forest")
    scored = pages.page_scoring(spark, sf001).collect()
    assert len(scored) == pages.unlabeled_tsv_scan(spark, sf001).count()
    assert {(r["prediction"], r["class_name"]) for r in scored} <= {(0, "ephemeral"), (1, "evergreen")}
    shares = pages.forest_feature_importance(spark, sf001).orderBy("feature_index").collect()
    categories = [r["category"] for r in shares if r["feature"] == "category"]
    assert [r["feature_index"] for r in shares] == list(range(len(categories) + 22))
    assert categories[:-1] == sorted(categories[:-1]) and categories[-1] is None
    assert shares[len(categories) - 1]["importance"] == 0 and shares[len(categories)]["feature"] == "category_score"
    assert all(r["importance"] >= 0 for r in shares) and sum(r["importance"] for r in shares) == pytest.approx(1)
    assert pages.selected(spark, sf001, "forest") == run  # none of them fitted the forests again


def test_header_names_come_from_the_smallest_line_number(spark):
    rows = [(1, "b", 1, "x\ty"), (2, "a", 7, "later"), (3, "a", 0, '"url"\t"page_id"\r')]
    assert page_tsv.header_field_names(spark.createDataFrame(rows, tables.RAW_LINES_SCHEMA)) == ["url", "page_id"]
