"""End-to-end jobs. Each job takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``<name>.parquet``, and returns its result as a DataFrame. Jobs that persist results write
them below the shared folder (``spark.checkpoint.dir``) and return what they wrote.

Where a job's result can be stated in SQL, a DuckDB query over the same tables sits beside it
as a ``*_SQL`` constant; the tests compare the two.
"""
