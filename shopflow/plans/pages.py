"""Labeled-page classifier jobs: parsing, features, evaluation, models, model selection, scoring."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.ml import evaluation, selection, sgd, trees
from shopflow.ml import features as feat
from shopflow.sources import page_tsv, tables
from shopflow.sources.runs import open_run, publish, published
from shopflow.sources.storage import (
    input_fingerprint,
    materialize,
    new_run_dir,
    output_dir,
    scratch_dir,
    shared_dir,
    write_table,
)

# Single-tree settings: entropy impurity, depth 5, 5 bins.
TREE_IMPURITY, TREE_DEPTH, TREE_BINS = "entropy", 5, 5
# Forest of 100 trees; impurity, depth and bins are ours.
FOREST_TREES, FOREST_IMPURITY, FOREST_DEPTH, FOREST_BINS = 100, "gini", 10, 32


# ---------------------------------------------------------------- parsing


def labeled_records(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.page_train_lines(spark, folder)
    return page_tsv.records(page_tsv.parse_lines(lines, labeled=True), labeled=True)


def labeled_tsv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled page lines parsed into typed records (headers dropped, malformed lines rejected)."""
    return labeled_records(spark, folder)


def unlabeled_tsv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabeled page lines parsed into typed records for scoring."""
    lines = tables.page_test_lines(spark, folder)
    return page_tsv.records(page_tsv.parse_lines(lines, labeled=False), labeled=False)


def tsv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled and unlabeled page lines that are neither headers nor accepted records."""
    train = page_tsv.rejects(page_tsv.parse_lines(tables.page_train_lines(spark, folder), labeled=True))
    test = page_tsv.rejects(page_tsv.parse_lines(tables.page_test_lines(spark, folder), labeled=False))
    return train.select(F.lit("page_train_tsv").alias("source_table"), "*").unionByName(
        test.select(F.lit("page_test_tsv").alias("source_table"), "*")
    )


def _tsv_parsed_sql(table: str, fields: int) -> str:
    label_check = "WHEN parts[27] NOT IN ('0', '1') THEN 'bad_label'" if fields == 27 else ""
    return rf"""
WITH c AS (SELECT line_id, file_name, line_no, regexp_replace(replace(line, '"', ''), '\r$', '') AS clean FROM {table}),
h AS (SELECT file_name, arg_min(clean, line_no) AS header FROM c GROUP BY file_name),
f AS (SELECT c.*, c.clean = h.header AS is_header, string_split(c.clean, chr(9)) AS parts FROM c JOIN h USING (file_name))
SELECT *,
  CASE WHEN is_header THEN NULL
       WHEN clean = '' THEN 'empty'
       WHEN len(parts) <> {fields} THEN 'field_count'
       WHEN NOT list_bool_and([x = '?' OR regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                              FOR x IN parts[5:26]]) THEN 'bad_number'
       {label_check}
  END AS reason
FROM f
"""


_NUMERIC_SQL = "[CASE WHEN x = '?' THEN NULL ELSE trim(x)::DOUBLE END FOR x IN parts[5:26]]"
LABELED_TSV_SCAN_SQL = f"""
SELECT line_id, parts[1] AS url, parts[2] AS page_id, parts[4] AS category, {_NUMERIC_SQL} AS numeric,
       parts[27]::DOUBLE AS label
FROM ({_tsv_parsed_sql('page_train_tsv', 27)}) p WHERE NOT is_header AND reason IS NULL
"""
UNLABELED_TSV_SCAN_SQL = f"""
SELECT line_id, parts[1] AS url, parts[2] AS page_id, parts[4] AS category, {_NUMERIC_SQL} AS numeric
FROM ({_tsv_parsed_sql('page_test_tsv', 26)}) p WHERE NOT is_header AND reason IS NULL
"""
TSV_REJECTS_SQL = f"""
SELECT 'page_train_tsv' AS source_table, line_id, file_name, line_no, reason
FROM ({_tsv_parsed_sql('page_train_tsv', 27)}) a WHERE reason IS NOT NULL
UNION ALL
SELECT 'page_test_tsv' AS source_table, line_id, file_name, line_no, reason
FROM ({_tsv_parsed_sql('page_test_tsv', 26)}) b WHERE reason IS NOT NULL
"""

# ---------------------------------------------------------------- features


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """The category dictionary of labeled records with record counts."""
    records = labeled_records(spark, folder)
    return feat.category_index(records, feat.fit_dictionary(records, unseen_slot=False))


_RECORDS_SQL = f"SELECT * FROM ({LABELED_TSV_SCAN_SQL}) r"
CATEGORY_INDEX_SQL = f"""
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS idx, records
FROM (SELECT category, count(*)::BIGINT AS records FROM ({_RECORDS_SQL}) r GROUP BY category) x
"""
_ONE_HOT_SQL = f"""
WITH d AS ({CATEGORY_INDEX_SQL}), k AS (SELECT count(*) AS k FROM d)
SELECT r.line_id, [CASE WHEN i = d.idx THEN 1.0 ELSE 0.0 END FOR i IN range(k.k)] AS category_vector,
       [coalesce(x, 0.0) FOR x IN r.numeric] AS numeric, r.label
FROM ({_RECORDS_SQL}) r JOIN d USING (category), k
"""


def _all_records_features(spark: SparkSession, folder: str) -> DataFrame:
    records = labeled_records(spark, folder)
    dictionary = feat.fit_dictionary(records, unseen_slot=False)
    return feat.assemble(records, dictionary, keep=("line_id", "category", "numeric", "label"))


def one_hot_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each labeled record's category as a one-hot vector over all categories."""
    records = labeled_records(spark, folder)
    dictionary = feat.fit_dictionary(records, unseen_slot=False)
    size = feat.one_hot_size(dictionary)
    return dictionary.transform(records).select(
        "line_id", feat.one_hot(F.col("category_idx"), size).alias("category_vector")
    )


ONE_HOT_FEATURES_SQL = f"SELECT line_id, category_vector FROM ({_ONE_HOT_SQL}) x"


def impute_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The 22 numeric page features with the missing marker as 0.0."""
    return labeled_records(spark, folder).select("line_id", feat.imputed(F.col("numeric")).alias("numeric"))


IMPUTE_MISSING_SQL = f"SELECT line_id, [coalesce(x, 0.0) FOR x IN numeric] AS numeric FROM ({_RECORDS_SQL}) r"


def feature_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot category then the imputed numbers, with the label."""
    return _all_records_features(spark, folder).select("line_id", "features", "label")


FEATURE_ASSEMBLY_SQL = f"SELECT line_id, list_concat(category_vector, numeric) AS features, label FROM ({_ONE_HOT_SQL}) x"


def _scaled_all(spark: SparkSession, folder: str) -> DataFrame:
    vec = feat.to_vector(_all_records_features(spark, folder))
    return feat.scale(vec, feat.fit_scaler(vec))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Every assembled feature centered and divided by its sample deviation (constants -> 0)."""
    return _scaled_all(spark, folder).select("line_id", "features")


STANDARD_SCALE_SQL = f"""
WITH a AS ({FEATURE_ASSEMBLY_SQL}),
e AS (SELECT line_id, unnest(features) AS x, generate_subscripts(features, 1) AS p FROM a),
s AS (SELECT p, avg(x) AS m, stddev_samp(x) AS sd FROM e GROUP BY p)
SELECT line_id, list(CASE WHEN sd > 0 THEN (x - m) / sd ELSE 0.0 END ORDER BY p) AS features
FROM e JOIN s USING (p) GROUP BY line_id
"""

# ---------------------------------------------------------------- evaluation


def _field_names(spark: SparkSession, folder: str) -> DataFrame:
    names = page_tsv.header_field_names(tables.page_train_lines(spark, folder))
    rows = [(i, names[i] if i < len(names) else None) for i in page_tsv.NUMERIC_FIELDS]
    return spark.createDataFrame(rows, "field_no int, field_name string")


def _feature_scores(spark: SparkSession, folder: str) -> DataFrame:
    records = labeled_records(spark, folder)
    return records.select("label", F.posexplode(feat.imputed(F.col("numeric"))).alias("_p", "value")).withColumn(
        "field_no", (F.col("_p") + F.lit(page_tsv.FIRST_NUMERIC)).cast("int")
    )


def auc_score(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of each raw numeric feature as a score for the evergreen label."""
    auc = evaluation.auc_by_group(_feature_scores(spark, folder), ["field_no"], "value", "label")
    # The name table has 22 rows, so broadcasting it is bounded.
    return F.broadcast(_field_names(spark, folder)).join(auc, "field_no", "left").select("field_no", "field_name", "auc")


def auc_hard(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of 0/1 predictions thresholding each numeric feature at 0.5."""
    hard = _feature_scores(spark, folder).withColumn("value", (F.col("value") > 0.5).cast("double"))
    auc = evaluation.auc_by_group(hard, ["field_no"], "value", "label")
    return F.broadcast(_field_names(spark, folder)).join(auc, "field_no", "left").select("field_no", "field_name", "auc")


def _auc_sql(score_expr: str) -> str:
    return rf"""
WITH r AS ({_RECORDS_SQL}),
e AS (SELECT label, generate_subscripts(numeric, 1) + 3 AS field_no, unnest(numeric) AS v FROM r),
s AS (SELECT label, field_no::INTEGER AS field_no, {score_expr} AS s FROM e),
pos AS (SELECT * FROM s WHERE label = 1), neg AS (SELECT * FROM s WHERE label = 0),
w AS (SELECT p.field_no, sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS wins
      FROM pos p JOIN neg n USING (field_no) GROUP BY p.field_no),
c AS (SELECT field_no, count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn FROM s GROUP BY field_no),
h AS (SELECT string_split(regexp_replace(replace(line, '"', ''), '\r$', ''), chr(9)) AS names
      FROM page_train_tsv WHERE line_no = 1 ORDER BY file_name LIMIT 1)
SELECT c.field_no, h.names[c.field_no + 1] AS field_name,
       CASE WHEN np > 0 AND nn > 0 THEN coalesce(w.wins, 0) / (np * nn) END AS auc
FROM c LEFT JOIN w USING (field_no), h
"""


AUC_SCORE_SQL = _auc_sql("coalesce(v, 0.0)")
AUC_HARD_SQL = _auc_sql("CASE WHEN coalesce(v, 0.0) > 0.5 THEN 1.0 ELSE 0.0 END")


def labeled_page_split(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled records split 8:1:1 into train, test and validation by a seeded hash."""
    return selection.split(labeled_records(spark, folder)).select("line_id", "label", "part")


_SPLIT_U = "(('0x' || substr(md5('42:' || line_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0)"
LABELED_PAGE_SPLIT_SQL = f"""
SELECT line_id, label, CASE WHEN {_SPLIT_U} < 0.8 THEN 'train' WHEN {_SPLIT_U} < 0.9 THEN 'test' ELSE 'validation' END AS part
FROM ({_RECORDS_SQL}) r
"""

# ---------------------------------------------------------------- single models


def _held_out_predictions(spark: SparkSession, folder: str, estimator) -> DataFrame:
    prepared = selection.prepare(labeled_records(spark, folder), scaled=False)
    try:
        model = estimator.fit(prepared.part("train"))
        held_out = prepared.data.where(F.col("part") != "train")
        pred = trees.predict(model, held_out).select("line_id", "part", "label", "probability", "prediction")
        return materialize(pred, spark, new_run_dir(spark, "held_out_predictions"))
    finally:
        prepared.release()


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """One entropy tree (depth 5, 5 bins) fitted on train, predicting test and validation records."""
    return _held_out_predictions(spark, folder, trees.decision_tree(TREE_IMPURITY, TREE_DEPTH, TREE_BINS))


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """A forest of 100 trees fitted on train, predicting test and validation records."""
    est = trees.random_forest(FOREST_IMPURITY, FOREST_DEPTH, FOREST_BINS, FOREST_TREES)
    return _held_out_predictions(spark, folder, est)


def _scaled_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _scaled_all(spark, folder).select(F.col("line_id").alias("key"), "line_id", "features", "label")


def _weights_frame(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], "idx int, weight double")


def _fit_one(spark: SparkSession, folder: str, candidate: sgd.Candidate) -> np.ndarray:
    rows = _scaled_training_rows(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return sgd.fit_candidates(rows, [candidate])[0]
    finally:
        rows.unpersist()


def logistic_sgd(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of full-batch gradient descent (10 iterations, step 10) on scaled page features."""
    return _weights_frame(spark, _fit_one(spark, folder, sgd.Candidate(10, 10.0, 1.0)))


def logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and 0/1 prediction of the full-batch logistic model for every labeled record."""
    weights = _fit_one(spark, folder, sgd.Candidate(10, 10.0, 1.0))
    rows = _scaled_training_rows(spark, folder)
    return sgd.score(rows, weights).select("line_id", "label", "probability", "prediction")


def logistic_sgd_minibatch(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of mini-batch gradient descent: 20 iterations, step 10, batches of 10%."""
    return _weights_frame(spark, _fit_one(spark, folder, sgd.Candidate(20, 10.0, 0.1)))


def logistic_lbfgs(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-likelihood logistic weights (no intercept, no penalty) on scaled page features."""
    vec = feat.to_vector(_scaled_all(spark, folder))
    estimator = trees.unpenalized_logistic()
    model = estimator.fit(vec)
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise RuntimeError(f"the fit has not converged after {estimator.getMaxIter()} iterations")
    return _weights_frame(spark, np.asarray(model.coefficients.toArray()))


# ---------------------------------------------------------------- model selection


def tree_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """32 single trees (impurity x depth x bins) ranked on validation AUC."""
    prepared = selection.prepare(labeled_records(spark, folder), scaled=False)
    try:
        with scratch_dir(spark, "tree_grid") as scratch:
            rows, best = selection.run_grid(prepared, selection.make_tree, selection.TREE_GRID, scratch)
    finally:
        prepared.release()
    return selection.leaderboard(spark, rows, selection.TREE_PARAMS, best)


def _quarantine(spark: SparkSession, folder: str, path: str) -> None:
    lines = tables.page_train_lines(spark, folder)
    write_table(page_tsv.rejects(page_tsv.parse_lines(lines, labeled=True)), path)


def _test_report(pred_test: DataFrame) -> tuple[float | None, float | None]:
    row = evaluation.hard_and_soft_auc(pred_test.withColumn("_g", F.lit(0)), ["_g"]).first()
    return (row["auc_hard"], row["auc_score"]) if row else (None, None)


REPORT_SCHEMA = "family string, best_candidate int, validation_auc_score double, test_auc_hard double, test_auc_score double"


# Forests fitted at the same time. The driver holds these and the best one so far.
FORESTS_AT_ONCE = 8


def run_forest_selection(spark: SparkSession, folder: str, run: str, grid=selection.FOREST_GRID) -> None:
    """Grid-search forests; save the best model, the dictionary, leaderboard and test report below ``run``.

    Called again with the same ``run``, it fits only the forests that an interrupted call had not.
    """
    _quarantine(spark, folder, f"{run}/rejects")
    prepared = selection.prepare(labeled_records(spark, folder), scaled=False)
    try:
        prepared.dictionary.write().overwrite().save(f"{run}/dictionary")
        rows, best = selection.run_grid(prepared, selection.make_forest, grid, run, parallelism=FORESTS_AT_ONCE)
        write_table(selection.leaderboard(spark, rows, selection.FOREST_PARAMS, best), f"{run}/leaderboard")
        model = RandomForestClassificationModel.load(selection.model_path(run, best))
        test_hard, test_soft = _test_report(trees.predict(model, prepared.part("test")))
        report = spark.createDataFrame([("forest", best, rows[best - 1][-2], test_hard, test_soft)], REPORT_SCHEMA)
        write_table(report, f"{run}/test_report")
    finally:
        prepared.release()


def run_logistic_selection(spark: SparkSession, folder: str, run: str) -> None:
    """Grid-search SGD logistic models; save leaderboard, test report, weights, dictionary, scaler."""
    _quarantine(spark, folder, f"{run}/rejects")
    prepared = selection.prepare(labeled_records(spark, folder), scaled=True)
    try:
        rows, best, _ = selection.run_logistic_grid(prepared, selection.LOGISTIC_GRID)
        write_table(_weights_frame(spark, best.model), f"{run}/weights")
        prepared.dictionary.write().overwrite().save(f"{run}/dictionary")
        prepared.scaler.write().overwrite().save(f"{run}/scaler")
        write_table(selection.leaderboard(spark, rows, selection.LOGISTIC_PARAMS, best.candidate), f"{run}/leaderboard")
        test_hard, test_soft = _test_report(sgd.score(prepared.part("test"), best.model))
        val_soft = rows[best.candidate - 1][-2]
        report = spark.createDataFrame([("logistic", best.candidate, val_soft, test_hard, test_soft)], REPORT_SCHEMA)
        write_table(report, f"{run}/test_report")
    finally:
        prepared.release()


SELECTIONS = {"forest": run_forest_selection, "logistic": run_logistic_selection}


def selected(spark: SparkSession, folder: str, family: str, rerun: bool = False) -> str:
    """The folder of the finished selection for these inputs, which is only run if there is none yet or
    ``rerun`` asks for it. A replaced selection stays in use until the new one is complete."""
    inputs = input_fingerprint(spark, [tables.table_path(folder, "page_train_tsv")])
    home = f"{shared_dir(spark)}/shopflow/models/{inputs}/{family}"
    run = None if rerun else published(spark, home)
    if run is None:
        run = open_run(spark, home)
        SELECTIONS[family](spark, folder, run)
        publish(spark, home, run)
    return run


def _best_forest(spark: SparkSession, run: str) -> tuple[RandomForestClassificationModel, StringIndexerModel]:
    """The saved best forest of a selection, with its category dictionary."""
    best = spark.read.parquet(f"{run}/leaderboard").where("is_best").first()["candidate"]
    return RandomForestClassificationModel.load(selection.model_path(run, best)), StringIndexerModel.load(f"{run}/dictionary")


def forest_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """128 random forests, each fitted on its own, ranked on validation AUC; the best is saved."""
    return spark.read.parquet(f"{selected(spark, folder, 'forest', rerun=True)}/leaderboard")


def logistic_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """150 SGD logistic models ranked on validation AUC; the best is saved with its feature steps."""
    return spark.read.parquet(f"{selected(spark, folder, 'logistic', rerun=True)}/leaderboard")


def model_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Settings and test-part AUC of the chosen forest and logistic models (reusing saved selections)."""
    forest, logistic = (spark.read.parquet(f"{selected(spark, folder, f)}/test_report") for f in ("forest", "logistic"))
    return forest.unionByName(logistic)


def page_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score unlabeled pages with the saved best forest and name the predicted classes."""
    model, dictionary = _best_forest(spark, selected(spark, folder, "forest"))
    run = output_dir(
        spark, "page_scoring", [tables.table_path(folder, "page_test_tsv"), tables.table_path(folder, "page_train_tsv")]
    )
    lines = tables.page_test_lines(spark, folder)
    parsed = page_tsv.parse_lines(lines, labeled=False)
    write_table(page_tsv.rejects(parsed), f"{run}/rejects")
    records = page_tsv.records(parsed, labeled=False)
    vec = selection.featurize(records, dictionary, keep=("line_id", "url", "page_id"))
    pred = trees.predict(model, vec)
    # The class dictionary has one row per class, so broadcasting it is bounded.
    classes = F.broadcast(tables.page_classes(spark, folder))
    out = pred.join(classes, pred["prediction"] == classes["label"], "left").select(
        "line_id", "url", "page_id", "prediction", "class_name"
    )
    return materialize(out, spark, f"{run}/predictions")


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each position of the feature vector contributes to the saved best forest.

    A position's importance is its share of the impurity decrease of a tree's splits, averaged over the
    trees. One row per position: the categories of the training part, the slot for unseen ones, then
    the numeric fields under their names in the header.
    """
    model, dictionary = _best_forest(spark, selected(spark, folder, "forest"))
    names = page_tsv.header_field_names(tables.page_train_lines(spark, folder))
    numeric = [names[i] if i < len(names) else None for i in page_tsv.NUMERIC_FIELDS]
    categories = [*dictionary.labelsArray[0], None]
    positions = [("category", c) for c in categories] + [(name, None) for name in numeric]
    rows = [(i, *p, float(x)) for i, (p, x) in enumerate(zip(positions, model.featureImportances.toArray(), strict=True))]
    return spark.createDataFrame(rows, "feature_index int, feature string, category string, importance double")
