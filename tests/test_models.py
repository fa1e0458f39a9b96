"""Model quality at sf0.1 (the first scale with over 1,000 labeled records) and exact solvers."""

import os

import numpy as np
import pytest

from compare import scale_dir
from shopflow.plans import pages


@pytest.fixture(scope="module")
def sf01():
    return scale_dir("sf0.1")


def test_enough_records(spark, sf01):
    assert pages.labeled_records(spark, sf01).count() >= 1000


def _scaled(spark, folder):
    rows = pages._scaled_all(spark, folder).select("line_id", "features", "label").collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    return x, y


def test_full_batch_sgd_matches_numpy(spark, sf01):
    got = np.array([r["weight"] for r in pages.logistic_sgd(spark, sf01).orderBy("idx").collect()])
    x, y = _scaled(spark, sf01)
    w = np.zeros(x.shape[1])
    prev = None
    for t in range(1, 11):
        eta = 10.0 / np.sqrt(t)
        g = ((1 / (1 + np.exp(-(x @ w))) - y)[:, None] * x).mean(axis=0)
        new = w * (1 - 0.01 * eta) - eta * g
        stop = prev is not None and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
        prev, w = w, new
        if stop:
            break
    assert got == pytest.approx(w, rel=1e-9, abs=1e-9)


def test_lbfgs_reaches_the_optimum(spark, sf01):
    w = np.array([r["weight"] for r in pages.logistic_lbfgs(spark, sf01).orderBy("idx").collect()])
    x, y = _scaled(spark, sf01)
    p = 1 / (1 + np.exp(-(x @ w)))
    grad = ((p - y)[:, None] * x).mean(axis=0)
    assert np.linalg.norm(grad) <= 1e-4
    constant = np.all(x == 0, axis=0)
    assert np.all(w[constant] == 0)


def test_tree_grid_quality(spark, sf01):
    board = pages.tree_grid_search(spark, sf01).collect()
    assert sorted(r["candidate"] for r in board) == list(range(1, 33))
    best = [r for r in board if r["is_best"]]
    assert len(best) == 1 and best[0]["auc_score"] >= 0.62


def test_logistic_selection_quality(spark, sf01):
    board = pages.logistic_model_selection(spark, sf01).collect()
    assert sorted(r["candidate"] for r in board) == list(range(1, 151))
    best = [r for r in board if r["is_best"]]
    assert len(best) == 1 and best[0]["auc_score"] >= 0.65
    top = max(board, key=lambda r: (r["auc_hard"] is not None, r["auc_hard"] or 0, -r["candidate"]))
    assert top["candidate"] == best[0]["candidate"]


@pytest.mark.skipif(not os.environ.get("SHOPFLOW_SLOW_TESTS"), reason="128 forests at sf0.1 take several minutes")
def test_forest_selection_report_and_scoring(spark, sf01):
    board = pages.forest_model_selection(spark, sf01).collect()
    assert sorted(r["candidate"] for r in board) == list(range(1, 129))
    best = [r for r in board if r["is_best"]]
    assert len(best) == 1 and best[0]["auc_score"] >= 0.70
    report = {r["family"]: r for r in pages.model_test_report(spark, sf01).collect()}
    assert report["forest"]["test_auc_score"] >= 0.65
    assert report["logistic"]["test_auc_score"] >= 0.60
    scored = pages.page_scoring(spark, sf01)
    assert scored.count() == pages.unlabeled_tsv_scan(spark, sf01).count()
    assert scored.where("(prediction = 1) != (class_name = 'evergreen')").count() == 0
