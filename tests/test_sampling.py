import math

from pyspark.sql import functions as F

from retention.operators import sampling
from retention.plans import sampling as plans
from retention.plans.sampling import prepared_train
from tests.conftest import data_dirs, rows
from tests.oracle import assert_same


def test_split_and_folds_match_duckdb(spark):
    d = data_dirs()[0]
    assert_same(plans.train_test_split(spark, d), plans.TRAIN_TEST_SPLIT_SQL, d)
    assert_same(plans.kfold_assign(spark, d), plans.KFOLD_ASSIGN_SQL, d)


def test_split_is_per_account_and_layout_free(spark):
    d = data_dirs()[-1]
    rows_ = prepared_train(spark, d)
    a = rows_.repartition(2).select("account_id", sampling.split_sides(rows_, 0.8, 1).alias("side"))
    b = rows_.repartition(5).select("account_id", sampling.split_sides(rows_, 0.8, 1).alias("side"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.groupBy("account_id").agg(F.count_distinct("side").alias("n")).where("n > 1").count() == 0
    n = rows_.select("account_id").distinct().count()
    k = a.where("side = 'train'").select("account_id").distinct().count()
    assert abs(k - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1
    fit, holdout = sampling.split(rows_, 0.8, 1)
    assert fit.count() + holdout.count() == rows_.count()
    assert fit.join(holdout, "account_id").count() == 0


def test_folds_cover_and_balance(spark):
    d = data_dirs()[0]
    folds = plans.kfold_assign(spark, d)
    n = folds.select("account_id").distinct().count()
    per = {r["fold"]: r["n"] for r in rows(folds.groupBy("fold").agg(F.count_distinct("account_id").alias("n")))}
    assert set(per) == {0, 1, 2, 3, 4}
    assert all(abs(v - n / 5) <= 4 * math.sqrt(0.16 * n) + 1 for v in per.values())


def test_balance_keeps_the_smaller_class(spark):
    d = data_dirs()[0]
    train = prepared_train(spark, d)
    sizes = sampling.class_sizes(train)
    s, l = min(sizes.values()), max(sizes.values())
    out = plans.balance_classes(spark, d)
    got = sampling.class_sizes(out)
    small = min(sizes, key=sizes.get)
    large = max(sizes, key=sizes.get)
    assert got[small] == s
    assert abs(got[large] - s) <= 4 * math.sqrt(s * (1 - s / l)) + 1
    assert out.subtract(train).count() == 0
    again = plans.balance_classes(spark, d)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.repartition(3).collect()))


def test_balance_when_positive_class_is_larger(spark):
    df = spark.createDataFrame([(i, 1.0 if i % 4 else 0.0) for i in range(400)], "account_id long, churn double")
    out = sampling.balance(df, "churn", 3)
    got = sampling.class_sizes(out)
    assert got[0.0] == 100
    assert abs(got[1.0] - 100) <= 4 * math.sqrt(100 * (1 - 100 / 300)) + 1


def test_stratified_drops_unlisted_classes(spark):
    d = data_dirs()[0]
    out = plans.stratified_sample(spark, d)
    train = prepared_train(spark, d)
    n1 = train.where("churn = 1.0").count()
    n0 = train.where("churn = 0.0").count()
    assert out.where("churn = 1.0").count() == n1
    k = out.where("churn = 0.0").count()
    assert abs(k - 0.25 * n0) <= 4 * math.sqrt(0.1875 * n0) + 1
    df = spark.createDataFrame([(1, 0.0), (2, 2.0)], "account_id long, churn double")
    assert sampling.stratified(df, "churn", {0.0: 1.0}).count() == 1
