"""Feature vectors for page records: one-hot category followed by the 22 imputed numbers.

The category dictionary is a Spark ML ``StringIndexer`` in ascending code-point order, so it can
be saved with a model and reapplied to new records. With ``unseen_slot=True`` the indexer keeps
one extra position for categories never seen when fitting (instead of failing). One-hot slots and
imputation are built-in expressions, and the vector carries no ML attribute metadata, so tree
learners treat every position as continuous.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, StandardScalerModel, StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_dictionary(records: DataFrame, unseen_slot: bool) -> StringIndexerModel:
    """Fit the category dictionary (a dense 0-based index in ascending code-point order)."""
    indexer = StringIndexer(
        inputCol="category",
        outputCol="category_idx",
        stringOrderType="alphabetAsc",
        handleInvalid="keep" if unseen_slot else "error",
    )
    return indexer.fit(records)


def one_hot_size(dictionary: StringIndexerModel) -> int:
    size = len(dictionary.labelsArray[0])
    return size + 1 if dictionary.getHandleInvalid() == "keep" else size


def category_index(records: DataFrame, dictionary: StringIndexerModel) -> DataFrame:
    """``(category, idx, records)``: the dictionary with record counts per category."""
    counts = records.groupBy("category").agg(F.count(F.lit(1)).alias("records"))
    return dictionary.transform(counts).select(
        "category", F.col("category_idx").cast("int").alias("idx"), "records"
    )


def one_hot(idx: F.Column, size: int) -> F.Column:
    """An array of ``size`` doubles, 1.0 at ``idx`` and 0.0 elsewhere."""
    return F.array(*[F.when(idx == F.lit(float(i)), F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(size)])


def imputed(numeric: F.Column) -> F.Column:
    """The numeric fields with the missing marker (NULL) replaced by 0.0."""
    return F.transform(numeric, lambda x: F.coalesce(x, F.lit(0.0)))


def assemble(records: DataFrame, dictionary: StringIndexerModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``features`` (array<double>): one-hot category then the imputed numbers."""
    size = one_hot_size(dictionary)
    indexed = dictionary.transform(records)
    return indexed.select(
        *keep,
        F.concat(one_hot(F.col("category_idx"), size), imputed(F.col("numeric"))).alias("features"),
    )


def to_vector(df: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))


def fit_scaler(vectors: DataFrame, col: str = "vec") -> StandardScalerModel:
    """Center and scale by the sample standard deviation; constant positions become 0."""
    return StandardScaler(inputCol=col, outputCol="scaled", withMean=True, withStd=True).fit(vectors)


def scale(vectors: DataFrame, scaler: StandardScalerModel) -> DataFrame:
    """Replace ``features`` with the scaled array (positions with zero deviation are 0.0)."""
    out = scaler.transform(vectors)
    return out.withColumn("features", vector_to_array(F.col("scaled"))).drop("scaled")
