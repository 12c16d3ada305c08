"""Sampling, splitting and balancing of prepared training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention.functions.columns import KEY, LABEL, key_uniform_sql
from retention.operators import sampling
from retention.operators.preparation import distinct_rows, prepare, prepared_rows, usable_rows
from retention.plans.exploration import PREPARED_TRAIN_SQL
from retention.sources.tables import read_table

SEED = 42


def prepared_train(spark: SparkSession, data_dir: str, many_fits: bool = False) -> DataFrame:
    """Prepared rows of the training export, dealt out for the learners.

    They fill as many partitions as their number is worth, but no more than the
    session shuffles into, and fewer for ``many_fits`` side by side. Rows are sorted within each partition (prepared rows
    are distinct, so the order is total): learners that draw per-partition
    samples, such as the forest's bootstrap, then repeat exactly for a fixed
    seed, whatever order the shuffle delivered the rows in, kept or not.
    """
    table = read_table(spark, data_dir, "churn_train")
    # The file footers tell the number of rows.
    worth = (sampling.shared_learning_tasks if many_fits else sampling.learning_tasks)(table.count())
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), worth)
    # Copies are dropped before the rows are dealt, so no task gathers them.
    rows = prepare(usable_rows(distinct_rows(table).repartition(tasks, *table.columns)))
    return rows.sortWithinPartitions(*rows.columns)


def prepared_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows of the final-test export."""
    return prepared_rows(read_table(spark, data_dir, "churn_test"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 side of each prepared training row, decided per account."""
    rows = prepared_train(spark, data_dir)
    return rows.select(KEY, sampling.split_sides(rows, 0.8, SEED).alias("side"))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT account_id, CASE WHEN {key_uniform_sql('account_id', 'split', SEED)} < 0.8 THEN 'train' ELSE 'test' END AS side
FROM ({PREPARED_TRAIN_SQL})
"""


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every churner and about a quarter of the other prepared rows."""
    rows = prepared_train(spark, data_dir)
    return sampling.stratified(rows, LABEL, {1.0: 1.0, 0.0: 0.25}, SEED)


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smaller churn class whole, larger one down-sampled to its size."""
    return sampling.balance(prepared_train(spark, data_dir), LABEL, SEED)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cross-validation folds, one per account."""
    rows = prepared_train(spark, data_dir)
    return rows.select(KEY, sampling.fold_column(5, SEED).alias("fold"))


KFOLD_ASSIGN_SQL = f"""
SELECT account_id, CAST(least(4, floor({key_uniform_sql('account_id', 'fold', SEED)} * 5)) AS INTEGER) AS fold
FROM ({PREPARED_TRAIN_SQL})
"""
