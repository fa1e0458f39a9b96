"""Page parsing, features, evaluation and CSV ingestion against DuckDB check queries."""

import pytest
from compare import assert_same

from shopflow.plans import ingest, pages

CASES = [
    (ingest.behavior_csv_ingest, ingest.BEHAVIOR_CSV_INGEST_SQL),
    (ingest.behavior_csv_rejects, ingest.BEHAVIOR_CSV_REJECTS_SQL),
    (pages.labeled_tsv_scan, pages.LABELED_TSV_SCAN_SQL),
    (pages.unlabeled_tsv_scan, pages.UNLABELED_TSV_SCAN_SQL),
    (pages.tsv_rejects, pages.TSV_REJECTS_SQL),
    (pages.category_index, pages.CATEGORY_INDEX_SQL),
    (pages.one_hot_features, pages.ONE_HOT_FEATURES_SQL),
    (pages.impute_missing, pages.IMPUTE_MISSING_SQL),
    (pages.feature_assembly, pages.FEATURE_ASSEMBLY_SQL),
    (pages.standard_scale, pages.STANDARD_SCALE_SQL),
    (pages.auc_score, pages.AUC_SCORE_SQL),
    (pages.auc_hard, pages.AUC_HARD_SQL),
    (pages.labeled_page_split, pages.LABELED_PAGE_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)
