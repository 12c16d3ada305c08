"""Classifiers, scoring and model inspection.

Estimators are stock ``pyspark.ml`` learners configured with the project's
parameters; fitting runs as Spark jobs and only the model comes back to the
driver. Scoring keeps the key and returns plain columns: the churn
probability, the 0/1 prediction and the label.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from retention.functions.columns import KEY, LABEL

SEED = 42


def naive_bayes(features="features", smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes; features must be non-negative."""
    return NaiveBayes(featuresCol=features, labelCol="label", smoothing=smoothing, modelType="multinomial")


def decision_tree(features="features", depth: int = 2, bins: int = 32) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=features, labelCol="label", maxDepth=depth, maxBins=bins, impurity="gini", seed=SEED
    )


def random_forest(features="features", trees: int = 20, depth: int = 5, bins: int = 32) -> RandomForestClassifier:
    """Bootstrapped Gini trees choosing among about sqrt(d) features per split."""
    return RandomForestClassifier(
        featuresCol=features, labelCol="label", numTrees=trees, maxDepth=depth, maxBins=bins,
        impurity="gini", featureSubsetStrategy="sqrt", bootstrap=True, seed=SEED,
    )


def boosted_trees(features="features", rounds: int = 20, depth: int = 5, bins: int = 32, step: float = 0.1) -> GBTClassifier:
    """Logistic-loss boosting of regression trees, no row subsampling."""
    return GBTClassifier(
        featuresCol=features, labelCol="label", maxIter=rounds, maxDepth=depth, maxBins=bins,
        stepSize=step, lossType="logistic", subsamplingRate=1.0, seed=SEED,
    )


def linear_svm(features="features", reg: float = 0.01, iterations: int = 100) -> LinearSVC:
    """Hinge-loss linear classifier on standardised features, with intercept."""
    return LinearSVC(
        featuresCol=features, labelCol="label", regParam=reg, maxIter=iterations,
        standardization=True, fitIntercept=True,
    )


def with_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Expose the 0/1 churn label as ``label`` for the learners."""
    return df if label == "label" else df.withColumn("label", F.col(label))


def churn_probability(column: str = "probability"):
    """The class-1 element of a probability vector."""
    return vector_to_array(F.col(column))[1]


def scored(predictions: DataFrame, key: str = KEY) -> DataFrame:
    """key, probability, prediction (probability > 0.5) and label."""
    p = churn_probability()
    return predictions.select(
        key,
        p.alias("probability"),
        F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        F.col("label"),
    )


def margins(predictions: DataFrame, key: str = KEY) -> DataFrame:
    """key, signed margin, prediction (margin > 0) and label, for linear models."""
    m = vector_to_array(F.col("rawPrediction"))[1]
    return predictions.select(
        key,
        m.alias("margin"),
        F.when(m > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        F.col("label"),
    )


TREE_NODE_SCHEMA = StructType(
    [
        StructField("node_id", IntegerType()),
        StructField("depth", IntegerType()),
        StructField("is_leaf", BooleanType()),
        StructField("feature", StringType()),
        StructField("threshold", DoubleType()),
        StructField("left_values", ArrayType(DoubleType())),
        StructField("prediction", DoubleType()),
        StructField("churn_share", DoubleType()),
        StructField("rows", LongType()),
    ]
)


def tree_nodes(spark: SparkSession, model, feature_names: list[str]) -> DataFrame:
    """A fitted tree as a node table: root 0, children of n at 2n+1 (left)
    and 2n+2 (right). The tree is a model parameter of bounded size."""
    rows = []
    stack = [(model._call_java("rootNode"), 0, 0)]
    while stack:
        node, node_id, depth = stack.pop()
        stats = list(node.impurityStats().stats())
        total = float(sum(stats))
        share = float(stats[1]) / total if total > 0 and len(stats) > 1 else 0.0
        count = int(node.impurityStats().rawCount())
        is_leaf = node.getClass().getSimpleName() == "LeafNode"
        feature = threshold = left = None
        if not is_leaf:
            split = node.split()
            feature = feature_names[split.featureIndex()]
            if split.getClass().getSimpleName() == "ContinuousSplit":
                threshold = float(split.threshold())
            else:
                left = sorted(float(v) for v in split.leftCategories())
            stack.append((node.leftChild(), 2 * node_id + 1, depth + 1))
            stack.append((node.rightChild(), 2 * node_id + 2, depth + 1))
        rows.append((node_id, depth, is_leaf, feature, threshold, left, float(node.prediction()), share, count))
    rows.sort(key=lambda r: r[0])
    return spark.createDataFrame(rows, TREE_NODE_SCHEMA)


def importances(spark: SparkSession, model, feature_names: list[str]) -> DataFrame:
    """Normalised impurity-decrease importance per feature, with rank
    (ties by feature order)."""
    values = model.featureImportances.toArray().tolist()
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(feature_names[i], float(values[i]), rank[i]) for i in range(len(values))]
    schema = StructType(
        [StructField("feature", StringType()), StructField("importance", DoubleType()), StructField("rank", IntegerType())]
    )
    return spark.createDataFrame(rows, schema)
