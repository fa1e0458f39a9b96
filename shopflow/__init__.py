"""shopflow: Spark-native analytics for shop behavior logs and labeled web pages.

Every function builds a DataFrame plan; nothing is computed on the driver beyond
small scalars (totals, model parameters, metrics). Subpackages:

- ``sources``: typed readers for the behavior log, raw CSV and TSV exports, shared storage.
- ``functions``: reusable Column expressions (validity, behavior tests, UTC calendar, hashing).
- ``operators``: DataFrame -> DataFrame building blocks (profiles, sessions, similarity, ...).
- ``ml``: feature pipelines, AUC, gradient-descent logistic regression, tree model selection.
- ``streaming``: Structured Streaming jobs over the behavior log.
- ``plans``: end-to-end jobs taking ``(spark, folder)`` where ``folder`` holds the input tables.
"""

__version__ = "0.1.0"
