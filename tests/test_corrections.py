"""Cases at the edge of what the jobs promise."""

import uuid

import pytest

from retention.functions.columns import expected_charge
from retention.operators import sampling
from retention.plans import modelling
from retention.sources import lake


def test_missing_categories_differ_from_new_ones(spark):
    schema = "income_band string, dwelling string"
    coding = modelling.category_coding().fit(spark.createDataFrame([("<25k", "urban"), (">150k", "rural")], schema))
    got = coding.transform(spark.createDataFrame([("<25k", "rural"), (None, None), ("25k-50k", "suburban")], schema))
    assert [(r.income_band_code, r.dwelling_code) for r in got.collect()] == [(0.0, 0.0), (-1.0, -1.0), (2.0, 2.0)]


def test_balancing_one_class_keeps_nothing(spark):
    assert sampling.balance(spark.range(50).selectExpr("id as account_id", "1.0D as churn")).count() == 0


def test_expected_charge_rounds_exact_half_cents_up(spark):
    rows = spark.createDataFrame([(100.3,), (0.1,)], "minutes double")
    from pyspark.sql import functions as F

    # 100.3 minutes cost 8.5255, 0.1 minutes 0.0085; 2.5 minutes at 0.17 cost 0.425 exactly.
    assert [r[0] for r in rows.select(expected_charge(F.col("minutes"), 0.085)).collect()] == [8.53, 0.01]
    assert spark.range(1).select(expected_charge(F.lit(2.5), 0.17)).first()[0] == 0.43


def _newest(spark, table):
    return {r.k: r.v for r in lake.newest_rows(spark, table, "k int, v int", ["k"]).collect()}


def test_batch_can_run_again_after_a_stop(spark):
    """A stop after a batch's write and before Spark records it runs the batch again."""
    table = f"{lake.workspace(spark, 'batches')}/{uuid.uuid4().hex}"
    assert _newest(spark, table) == {} and lake.last_batch(spark, table) is None
    for n in range(6):
        lake.add_batch(spark.createDataFrame([(n, n), (None, n)], "k int, v int"), table, n)
    lake.add_batch(spark.createDataFrame([(5, 50)], "k int, v int"), table, 5)
    assert _newest(spark, table) == {None: 4, 0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 50}
    assert lake.last_batch(spark, table) == 5


def test_removed_keys_leave_until_they_return(spark):
    table = f"{lake.workspace(spark, 'batches')}/{uuid.uuid4().hex}"
    lake.add_batch(spark.range(100).selectExpr("int(id) AS k", "0 AS v"), table, 0)
    for n in range(1, 5):
        changed = [(n, n, False), (n + 50, None, True), (n + 49, n, False)]
        lake.add_batch(spark.createDataFrame(changed, "k int, v int, is_removed boolean"), table, n)
    got = _newest(spark, table)
    assert len(got) == 99 and 54 not in got
    assert [got[n] for n in (0, 1, 4, 50, 51, 53)] == [0, 1, 4, 1, 2, 4]


def test_stopped_rewrite_leaves_the_old_table(spark):
    out = f"{lake.workspace(spark, 'replaced')}/{uuid.uuid4().hex}"
    lake.write_table(spark.range(3), out)
    with pytest.raises(Exception, match="stopped"):
        lake.write_table(spark.range(5).selectExpr("id", "raise_error('stopped') AS x"), out)
    assert lake.read_lake(spark, out).count() == 3
