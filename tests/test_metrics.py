import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from retention.operators import metrics
from tests.conftest import rows

# Ten labelled scores with known answers: TP 3, FP 2, FN 1, TN 4.
LABELS = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.55, 0.4, 0.4, 0.3, 0.2, 0.1]


@pytest.fixture(scope="module")
def scored(spark):
    data = [(i, float(l), s, 1.0 if s > 0.5 else 0.0) for i, (l, s) in enumerate(zip(LABELS, SCORES))]
    return spark.createDataFrame(data, "id long, label double, score double, prediction double")


def test_report_matches_known_values(scored):
    r = rows(metrics.metrics_report(scored))[0]
    assert (r["tp"], r["fn"], r["tn"], r["fp"]) == (3, 1, 4, 2)
    assert r["precision_1"] == pytest.approx(0.6)
    assert r["recall_1"] == pytest.approx(0.75)
    assert r["f1_1"] == pytest.approx(0.666667, abs=1e-6)
    assert r["precision_0"] == pytest.approx(0.8)
    assert r["recall_0"] == pytest.approx(0.666667, abs=1e-6)
    assert r["f1_0"] == pytest.approx(0.727273, abs=1e-6)
    assert r["weighted_precision"] == pytest.approx(0.72)
    assert r["weighted_recall"] == pytest.approx(0.7)
    assert r["weighted_f1"] == pytest.approx(0.703030, abs=1e-6)
    assert r["accuracy"] == pytest.approx(0.7)


def test_report_equals_spark_evaluators(scored):
    r = rows(metrics.metrics_report(scored))[0]
    for name, key in (("f1", "weighted_f1"), ("weightedPrecision", "weighted_precision"),
                      ("weightedRecall", "weighted_recall"), ("accuracy", "accuracy")):
        ev = MulticlassClassificationEvaluator(metricName=name, labelCol="label", predictionCol="prediction")
        assert r[key] == pytest.approx(ev.evaluate(scored), abs=1e-9)


def test_aucs(spark, scored):
    assert rows(metrics.auc_hard(scored))[0]["auc_hard"] == pytest.approx(0.708333, abs=1e-6)
    got = rows(metrics.auc_score(scored))[0]
    assert got["auc_score"] == pytest.approx(0.833333, abs=1e-6)
    assert (got["positives"], got["negatives"]) == (4, 6)
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    assert got["auc_score"] == pytest.approx(ev.evaluate(scored), abs=1e-9)


def test_roc_points_with_ties(scored):
    pts = rows(metrics.roc_points(metrics.score_totals(scored, ranges=3)))
    got = sorted((r["fp"], r["tp"]) for r in pts)
    assert got == [(0, 0), (0, 1), (1, 2), (1, 3), (2, 3), (3, 4), (4, 4), (5, 4), (6, 4)]
    origin = [r for r in pts if r["threshold"] is None][0]
    assert (origin["fpr"], origin["tpr"]) == (0.0, 0.0)


def test_confusion_matrix_keeps_zero_cells(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    cells = {(r["label"], r["prediction"]): r["rows"] for r in rows(metrics.confusion_matrix(df))}
    assert cells == {(0.0, 0.0): 2, (0.0, 1.0): 0, (1.0, 0.0): 1, (1.0, 1.0): 0}
    r = rows(metrics.metrics_report(df))[0]
    assert r["precision_1"] == 0.0 and r["f1_1"] == 0.0
    assert r["weighted_f1"] == pytest.approx(0.533333, abs=1e-6)


def test_one_class_gives_null_auc(spark):
    df = spark.createDataFrame([(0.0, 0.2, 0.0), (0.0, 0.7, 1.0)], "label double, score double, prediction double")
    assert rows(metrics.auc_score(df))[0]["auc_score"] is None
    assert rows(metrics.auc_hard(df))[0]["auc_hard"] is None
    assert rows(metrics.binned_auc(df))[0]["auc"] is None


def test_empty_input_gives_one_row(spark):
    df = spark.createDataFrame([], "label double, score double, prediction double")
    r = rows(metrics.auc_score(df))[0]
    assert (r["auc_score"], r["positives"], r["negatives"]) == (None, 0, 0)


def _brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 1), st.integers(0, 20)), min_size=1, max_size=60),
    st.integers(1, 9),
)
def test_auc_and_curves_match_brute_force(spark, pairs, ranges):
    labels = [p[0] for p in pairs]
    scores = [p[1] / 20.0 for p in pairs]
    df = spark.createDataFrame([(float(l), s) for l, s in zip(labels, scores)], "label double, score double")
    totals = metrics.score_totals(df, ranges=ranges)
    auc = rows(metrics.auc_from_totals(totals))[0]["auc_score"]
    want = _brute_auc(labels, scores)
    assert (auc is None and want is None) or auc == pytest.approx(want, abs=1e-12)
    for r in rows(totals):
        assert r["pos_ge"] == sum(1 for l, s in zip(labels, scores) if l == 1 and s >= r["score"])
        assert r["neg_ge"] == sum(1 for l, s in zip(labels, scores) if l == 0 and s >= r["score"])
    binned = rows(metrics.binned_auc(df, bins=20 * 4))[0]["auc"]
    assert (binned is None and want is None) or binned == pytest.approx(want, abs=1e-12)


def test_hard_auc_from_totals_equals_that_of_predictions(scored):
    named = scored.withColumns({"m": F.lit("x"), "prediction": (F.col("score") > 0.5).cast("double")})
    assert rows(metrics.auc_hard_from_totals(metrics.score_totals(named, by=["m"]), ["m"])) == rows(metrics.auc_hard(named, by=["m"]))


def test_lift_deciles_share_ranks(spark):
    df = spark.createDataFrame([(1.0, 0.9), (0.0, 0.9), (0.0, 0.1), (1.0, 0.5)], "label double, score double")
    got = {r["decile"]: r for r in rows(metrics.lift_table(metrics.score_totals(df)))}
    assert sum(r["rows"] for r in got.values()) == 4
    assert got[3]["rows"] == 2 and got[3]["lift"] == pytest.approx(1.0)


def test_precision_recall_monotone(scored):
    pts = sorted(rows(metrics.precision_recall(metrics.score_totals(scored))), key=lambda r: -r["threshold"])
    assert all(a["predicted"] <= b["predicted"] and a["tp"] <= b["tp"] for a, b in zip(pts, pts[1:]))
    assert pts[-1]["recall"] == 1.0


def test_segment_report_sums_to_whole(spark, scored):
    seg = scored.withColumn("seg", (F.col("id") % 3).cast("int"))
    parts = rows(metrics.segment_report(seg, ["seg"]))
    whole = rows(metrics.metrics_report(scored))[0]
    for k in ("tp", "fn", "tn", "fp"):
        assert sum(p[k] for p in parts) == whole[k]


def test_totals_consistent_on_shuffled_input(spark):
    import random

    rnd = random.Random(5)
    data = [(float(rnd.random() < 0.3), round(rnd.random(), 4)) for _ in range(6000)]
    df = spark.createDataFrame(data, "label double, score double").repartition(7)
    for _ in range(2):
        totals = rows(metrics.score_totals(df, ranges=32))
        scores = sorted({s for _, s in data})
        assert sorted(r["score"] for r in totals) == scores
        assert sum(r["pos"] for r in totals) == sum(1 for l, _ in data if l == 1.0)
        top = max(totals, key=lambda r: -r["score"])
        assert (top["pos_ge"], top["neg_ge"]) == (top["P"], top["N"])
