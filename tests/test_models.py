import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from retention.functions.columns import PREPARED_FEATURES
from retention.operators import features as fc
from retention.operators import models as ml
from retention.plans import modelling as mp
from retention.plans import training
from retention.plans.sampling import prepared_test, prepared_train
from tests.conftest import data_dirs, rows
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def d():
    return data_dirs()[0]


def test_naive_bayes_known_case(spark):
    df = spark.createDataFrame(
        [(0.0, Vectors.dense([3.0, 1.0])), (0.0, Vectors.dense([2.0, 0.0])), (1.0, Vectors.dense([1.0, 3.0]))],
        ["label", "features"],
    )
    model = ml.naive_bayes().fit(df)
    test = spark.createDataFrame([(1.0, Vectors.dense([1.0, 2.0]))], ["label", "features"]).withColumn("account_id", F.lit(1))
    p = ml.scored(model.transform(test)).first()["probability"]
    assert p == pytest.approx(0.6781, abs=1e-4)


def test_naive_bayes_matches_closed_form(spark, d):
    assert_same(mp.naive_bayes(spark, d), mp.NAIVE_BAYES_SQL, d)


def test_indexer_codes_two_valued_slots(spark):
    # Slots: {0,1} and {5,7} are categorical, {1,2,3} is not, {1} is constant.
    data = [(0.0, 5.0, 1.0, 1.0), (1.0, 7.0, 2.0, 1.0), (0.0, 7.0, 3.0, 1.0)]
    df = spark.createDataFrame(data, "a double, b double, c double, e double")
    model = fc.fit_coding(df, ["a", "b", "c", "e"])
    out = fc.as_arrays(model.transform(df), "indexed_features").collect()
    assert [r["indexed_features"] for r in out] == [[0.0, 0.0, 1.0, 0.0], [1.0, 1.0, 2.0, 0.0], [0.0, 1.0, 3.0, 0.0]]
    unseen = spark.createDataFrame([(0.0, 6.0, 1.0, 1.0)], df.schema)
    with pytest.raises(Exception):
        model.transform(unseen).collect()


def test_vectorization_learns_from_train_only(spark, d):
    out = mp.feature_vectorization(spark, d)
    assert out.where("file = 'train'").count() == prepared_train(spark, d).count()
    assert out.where("file = 'test'").count() == prepared_test(spark, d).count()
    row = out.where("file = 'test' AND label = 1.0").first()
    assert row is not None and len(row["features"]) == 13


def test_decision_tree_laws(spark, d):
    scores = mp.decision_tree(spark, d)
    assert scores.count() == prepared_test(spark, d).count()
    assert scores.select("probability").distinct().count() <= 4
    assert scores.where("(probability > 0.5) <> (prediction = 1.0)").count() == 0
    nodes = {r["node_id"]: r for r in rows(mp.tree_rules(spark, d))}
    assert nodes[0]["rows"] == prepared_train(spark, d).count()
    for n, r in nodes.items():
        assert r["depth"] <= 2
        if not r["is_leaf"]:
            assert nodes[2 * n + 1]["rows"] + nodes[2 * n + 2]["rows"] == r["rows"]
            assert r["feature"] in PREPARED_FEATURES
            assert (r["threshold"] is None) != (r["left_values"] is None)


def test_flags_are_categorical_in_the_tree(spark, d):
    frame = fc.assembled_with_flags(ml.with_label(prepared_train(spark, d)))
    meta = frame.schema["features"].metadata["ml_attr"]["attrs"]
    assert [a["idx"] for a in meta["nominal"]] == [1, 2]


@pytest.mark.parametrize("job", [mp.random_forest, mp.boosted_trees, mp.shallow_forest])
def test_ensembles_score_every_test_row_repeatably(spark, d, job):
    a = job(spark, d)
    n = prepared_test(spark, d).count()
    assert a.count() == n
    assert a.where("probability < 0 OR probability > 1").count() == 0
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, job(spark, d).collect()))


def test_svm_and_vote_agree_with_their_outputs(spark, d):
    svm = mp.linear_svm(spark, d)
    assert svm.where("(margin > 0) <> (prediction = 1.0)").count() == 0
    vote = mp.voting_ensemble(spark, d)
    assert vote.count() == prepared_test(spark, d).count()
    assert vote.where("(votes >= 2) <> (prediction = 1.0) OR votes < 0 OR votes > 3").count() == 0


def test_feature_importance_laws(spark, d):
    got = rows(mp.feature_importance(spark, d))
    assert len(got) == 13
    assert sum(r["importance"] for r in got) == pytest.approx(1.0)
    assert sorted(r["rank"] for r in got) == list(range(1, 14))


def test_holdout_evaluations_are_consistent(spark, d):
    for job in (mp.tree_split_evaluation, mp.balanced_forest_evaluation, mp.naive_bayes_training_fit):
        m = {r["metric"]: r["value"] for r in rows(job(spark, d))}
        assert m["weighted_recall"] == pytest.approx(m["accuracy"])
        for k in ("precision_1", "recall_0", "weighted_f1"):
            assert 0.0 <= m[k] <= 1.0


def test_churn_model_round_trip(spark, d):
    m = {r["metric"]: r["value"] for r in rows(training.churn_model_training(spark, d))}
    assert m["tp"] + m["fn"] + m["tn"] + m["fp"] > 0
    assert 0.5 <= m["auc_score"] <= 1.0
    first = training.batch_churn_scoring(spark, d).count()
    assert first == prepared_test(spark, d).count()
    # A rerun replaces the scores table instead of adding to it.
    assert training.batch_churn_scoring(spark, d).count() == first
    top = rows(training.retention_targets(spark, d))
    assert len(top) == 1000 or len(top) == training.scored_latest_snapshots(spark, d).count()
    probs = [r["probability"] for r in sorted(top, key=lambda r: r["rank"])]
    assert probs == sorted(probs, reverse=True)
    assert len({r["account_id"] for r in top}) == len(top)


def test_model_comparisons(spark, d):
    h = rows(mp.holdout_accuracy(spark, d))
    assert {r["model"] for r in h} == {"Naive Bayes", "Random Forest", "Gradient Boosted Tree"}
    assert len({r["test_rows"] for r in h}) == 1
    roc = mp.roc_comparison(spark, d)
    for r in rows(roc.where("threshold IS NULL")):
        assert (r["fpr"], r["tpr"]) == (0.0, 0.0)
    assert roc.groupBy("model").agg(F.max("fpr").alias("f"), F.max("tpr").alias("t")).where("f < 1 OR t < 1").count() == 0


def test_calibration_covers_the_holdout(spark, d):
    bands = rows(training.churn_calibration(spark, d))
    assert sum(r["rows"] for r in bands) == training.holdout_rows(spark, d).count()
    for r in bands:
        assert 0 <= r["band"] <= 9
        assert r["lower"] <= r["mean_probability"] <= r["upper"]
        assert 0.0 <= r["observed_rate"] <= 1.0


def test_live_score_drift_starts_at_zero(spark, d):
    weeks = sorted(rows(training.live_score_drift(spark, d)), key=lambda r: r["week"])
    assert weeks[0]["psi_vs_first"] == pytest.approx(0.0, abs=1e-12)
    assert all(r["psi_vs_first"] >= 0 and r["rows"] > 0 for r in weeks)
    for r in weeks:
        assert r["week"].weekday() == 0


def test_training_entry_point_commits_each_run(spark, d):
    import tempfile

    out = tempfile.mkdtemp(prefix="retention-model-")
    assert training.main(["--input", d, "--output", out]) == 0
    assert training.committed_runs(spark, out) == [0]
    assert training.main(["--input", d, "--output", out]) == 0
    assert training.latest_run(spark, out).endswith("run=1")
    first = spark.read.parquet(f"{out}/run=0/metrics").orderBy("metric").collect()
    second = spark.read.parquet(f"{out}/run=1/metrics").orderBy("metric").collect()
    assert first == second


def test_training_rerun_replaces_a_stopped_run(spark, d):
    import os
    import tempfile

    out = tempfile.mkdtemp(prefix="retention-model-")
    # A stopped run: metrics half written, no commit marker.
    spark.range(2).write.parquet(f"{out}/run=0/metrics")
    assert training.latest_run(spark, out) is None
    assert training.main(["--input", d, "--output", out]) == 0
    assert training.committed_runs(spark, out) == [0]
    got = {r["metric"] for r in spark.read.parquet(f"{out}/run=0/metrics").collect()}
    assert got == {"tp", "fn", "tn", "fp", "accuracy", "weighted_f1", "auc_score"}
    assert os.path.isdir(os.path.join(out, "run=0", "model"))


def test_odd_rows_naive_bayes_and_tree(spark):
    odd = data_dirs()[-1]
    assert_same(mp.naive_bayes(spark, odd), mp.NAIVE_BAYES_SQL, odd)
    scores = mp.decision_tree(spark, odd)
    assert scores.count() == prepared_test(spark, odd).count()
    assert scores.select("probability").distinct().count() <= 4
