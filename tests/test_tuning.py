import threading

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from retention.operators import features as fc
from retention.operators import models as ml
from retention.operators import sampling
from retention.plans import modelling as mp
from retention.plans.sampling import prepared_test, prepared_train
from tests.conftest import data_dirs, rows


@pytest.fixture(scope="module")
def d():
    return data_dirs()[0]


def test_cross_validate_folds_cover_training_rows(spark, d):
    got = rows(mp.cross_validate(spark, d))
    n = prepared_train(spark, d).count()
    per_model = {}
    for r in got:
        per_model.setdefault(r["model"], []).append(r)
        assert 0.0 <= r["weighted_f1"] <= 1.0
    assert set(per_model) == {"NB", "RF", "GBT"}
    sizes = {m: sorted((r["fold"], r["held_out_rows"]) for r in v) for m, v in per_model.items()}
    assert all(sum(h for _, h in v) == n for v in sizes.values())
    assert sizes["NB"] == sizes["RF"] == sizes["GBT"]


def test_grid_search_picks_the_best_mean(spark, d):
    got = rows(mp.grid_search(spark, d))
    assert len(got) == 3 + 4 + 4
    for model in ("NB", "RF", "GBT"):
        mine = [r for r in got if r["model"] == model]
        best = [r for r in mine if r["is_best"]]
        assert len(best) == 1 and best[0]["test_f1"] is not None
        assert best[0]["mean_f1"] == max(r["mean_f1"] for r in mine)
        assert all(r["test_f1"] is None for r in mine if not r["is_best"])
    assert {r["params"] for r in got if r["model"] == "RF"} == {
        "maxDepth=5;numTrees=20", "maxDepth=8;numTrees=20", "maxDepth=5;numTrees=50", "maxDepth=8;numTrees=50"
    }


def test_comparison_identities(spark, d):
    for r in rows(mp.cv_model_comparison(spark, d)):
        assert r["w_recall_train"] == pytest.approx(r["accuracy_train"], abs=1e-3)
        assert r["w_recall_test"] == pytest.approx(r["accuracy_test"], abs=1e-3)
        assert all(0.0 <= r[k] <= 1.0 for k in r if k != "classifier")


def test_roc_areas_equal_spark_evaluator(spark, d):
    train, test = mp.balanced_vectorized(spark, d)
    areas = {r["model"]: r["auc_score"] for r in rows(mp.roc_comparison(spark, d).select("model", "auc_score").distinct())}
    for name, est in mp.three_models():
        scored = ml.scored(est.fit(train).transform(test)).withColumn("score", F.col("probability"))
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
        assert areas[name] == pytest.approx(ev.evaluate(scored), abs=1e-9)


def test_forest_and_boosting_rank_held_out_churners(spark, d):
    from retention.operators import metrics

    for job in (mp.random_forest, mp.boosted_trees):
        s = job(spark, d).withColumnRenamed("probability", "score")
        auc = metrics.auc_score(s).first()["auc_score"]
        assert auc > 0.6


def test_tree_leaf_probability_is_training_churn_share(spark, d):
    train = prepared_train(spark, d)
    model = ml.decision_tree().fit(fc.assembled_with_flags(ml.with_label(train)))
    leaves = model.transform(fc.assembled_with_flags(ml.with_label(train)))
    p = ml.churn_probability()
    shares = leaves.groupBy(p.alias("p")).agg(F.avg("label").alias("share")).collect()
    for r in shares:
        assert r["share"] == pytest.approx(r["p"], abs=1e-12)


def test_votes_count_the_three_voters(spark, d):
    vote = mp.voting_ensemble(spark, d)
    assert vote.count() == prepared_test(spark, d).count()
    dist = {r["votes"]: r["count"] for r in vote.groupBy("votes").count().collect()}
    assert set(dist) <= {0, 1, 2, 3}


def test_tasks_of_a_fit_follow_the_training_rows(spark, d):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        train = prepared_train(spark, d).persist()
        assert train.rdd.getNumPartitions() == 12
        train.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert [sampling.learning_tasks(n) for n in (0, 160_000, 1_600_000, 9_600_000)] == [12, 12, 12, 24]


def test_cross_validation_equals_sparks(spark):
    made = [(i, float(i % 3 == 0), Vectors.dense(i % 3 + i % 5, i % 7, 1.0 + i % 2)) for i in range(400)]
    train = mp.with_folds(spark.createDataFrame(made, ["account_id", "label", "indexed_features"])).persist()
    nb = ml.naive_bayes("indexed_features")
    grid = ParamGridBuilder().addGrid(nb.smoothing, [0.5, 1.0, 200.0]).build()
    got = mp.cross_validated(train, {"NB": (nb, grid)})["NB"]
    theirs = CrossValidator(
        estimator=nb, estimatorParamMaps=grid, evaluator=mp.f1_evaluator(), foldCol="fold", numFolds=mp.FOLDS
    ).fit(train)
    train.unpersist()
    assert got.means == pytest.approx(theirs.avgMetrics, abs=1e-12)
    assert got.best_model.theta.toArray() == pytest.approx(theirs.bestModel.theta.toArray())
    assert [len(fold) for fold in got.sub_models] == [3] * mp.FOLDS


def test_fits_side_by_side_have_fewer_tasks_each(spark, d):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        train, _, _ = mp.vectorized(spark, d, many_fits=True)
        assert train.rdd.getNumPartitions() == 6
        assert train.count() == prepared_train(spark, d).count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert [sampling.shared_learning_tasks(n) for n in (0, 160_000, 1_600_000, 9_600_000)] == [6, 6, 12, 24]
    assert [mp.fits_at_once(tasks) for tasks in (1, 6, 12, 24, 100)] == [12, 8, 4, 2, 2]


def test_refit_without_a_choice_does_not_wait_for_folds(spark):
    made = [(i, float(i % 3 == 0), Vectors.dense(i % 3 + i % 5, 1.0)) for i in range(200)]
    train = mp.with_folds(spark.createDataFrame(made, ["account_id", "label", "indexed_features"]).coalesce(1)).persist()
    refitted = threading.Event()

    class Estimator:
        def fit(self, rows, params):
            if rows is train:
                refitted.set()
            else:
                assert refitted.wait(60), "the folds were fitted first"
            return ml.naive_bayes("indexed_features").fit(rows, params)

    got = mp.cross_validated(train, {"NB": (Estimator(), [{}])})["NB"]
    train.unpersist()
    assert got.best == 0 and len(got.sub_models) == mp.FOLDS
