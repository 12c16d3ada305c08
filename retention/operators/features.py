"""Feature coding for the models.

Prepared rows are assembled into a vector in the prepared feature order.
Slots with at most two distinct training values are treated as categorical
and re-coded from 0 (``VectorIndexer``). Every coding is learned from
training rows only and then applied unchanged to any other table, so the
test file can never flip the label or a category's code.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.functions.columns import FLAGS, PREPARED_FEATURES


def assembler(features: list[str] = PREPARED_FEATURES, output: str = "features") -> VectorAssembler:
    """Pack features into one vector; a NULL feature fails the job."""
    return VectorAssembler(inputCols=features, outputCol=output, handleInvalid="error")


def indexer(max_categories: int = 2, source: str = "features", output: str = "indexed_features") -> VectorIndexer:
    """Slots with at most ``max_categories`` training values become
    categorical; an unseen test category fails the job."""
    return VectorIndexer(
        inputCol=source, outputCol=output, maxCategories=max_categories, handleInvalid="error"
    )


def coding_stages(features: list[str] = PREPARED_FEATURES, max_categories: int = 2) -> list:
    return [assembler(features), indexer(max_categories)]


def fit_coding(train: DataFrame, features: list[str] = PREPARED_FEATURES, max_categories: int = 2) -> PipelineModel:
    return Pipeline(stages=coding_stages(features, max_categories)).fit(train)


def with_binary_flags(
    df: DataFrame, column: str = "features", features: list[str] = PREPARED_FEATURES, flags: list[str] = FLAGS
) -> DataFrame:
    """Declare the plan flags as binary categorical slots of ``column``.

    Tree learners read this ML attribute metadata and split the flags as
    categories instead of thresholds.
    """
    numeric = [{"idx": i, "name": n} for i, n in enumerate(features) if n not in flags]
    nominal = [
        {"idx": i, "name": n, "vals": ["0", "1"]} for i, n in enumerate(features) if n in flags
    ]
    meta = {"ml_attr": {"attrs": {"numeric": numeric, "nominal": nominal}, "num_attrs": len(features)}}
    return df.withColumn(column, F.col(column).alias(column, metadata=meta))


def assembled_with_flags(df: DataFrame, features: list[str] = PREPARED_FEATURES) -> DataFrame:
    """Assemble prepared rows and mark the plan flags categorical."""
    return with_binary_flags(assembler(features).transform(df), "features", features)


def as_arrays(df: DataFrame, *columns: str) -> DataFrame:
    """Vector columns as array<double>, for plain tabular output."""
    return df.withColumns({c: vector_to_array(F.col(c)) for c in columns})
