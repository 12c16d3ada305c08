import itertools

import pytest
from pyspark.ml import PipelineModel

from retention.plans import outcomes, training
from retention.sources import lake
from tests.conftest import data_dirs, rows
from tests.oracle import assert_same


@pytest.mark.parametrize("directory", data_dirs())
def test_trend_matches_duckdb_and_backtest(spark, directory):
    trend = outcomes.churn_rate_trend(spark, directory)
    assert_same(trend.drop("mean_probability"), outcomes.CHURN_RATE_SQL, directory)
    assert trend.where("NOT mean_probability BETWEEN 0 AND 1").count() == 0
    weeks, tested = {}, {}
    for total, table in ((weeks, trend), (tested, outcomes.live_score_backtest(spark, directory))):
        for r in rows(table):
            accounts, churners = total.get(r["week_start"], (0, 0))
            total[r["week_start"]] = (accounts + r["accounts"], churners + r["churners"])
    assert weeks == tested


def test_backtest_counts_pairs(spark):
    scored = [("a", 1.0, 0.9), ("a", 0.0, 0.9), ("a", 0.0, 0.2), ("a", 1.0, 0.4), ("b", 0.0, 0.7)]
    got = {r["g"]: r for r in rows(outcomes.backtest(spark.createDataFrame(scored, "g string, label double, score double"), ["g"]))}
    a = [(label, score) for g, label, score in scored if g == "a"]
    pairs = [(p > n) + (p == n) / 2 for (x, p), (y, n) in itertools.product(a, a) if x == 1 and y == 0]
    assert got["a"]["auc_score"] == pytest.approx(sum(pairs) / len(pairs))
    assert [got["a"][c] for c in ("accounts", "churners", "tp", "fn", "tn", "fp")] == [4, 2, 1, 1, 1, 1]
    assert got["b"]["auc_score"] is None and got["b"]["precision"] == 0 and got["b"]["recall"] == 0


@pytest.mark.parametrize("directory", data_dirs())
def test_cancellation_costs_match_duckdb(spark, directory):
    assert_same(outcomes.cancellation_cost_by_reason(spark, directory), outcomes.CANCELLATION_COST_SQL, directory)


def test_retraining_compares_both_models_and_keeps_the_current_one(spark):
    d = data_dirs()[0]
    current = training.saved_run(spark, d)[0]
    report = {(r["model"], r["in_training"]): r for r in rows(outcomes.churn_model_retraining(spark, d))}
    assert {m for m, _ in report} == {"current", "retrained"}
    for seen in {s for _, s in report}:
        one, other = report["current", seen], report["retrained", seen]
        assert (one["test_rows"], one["churners"]) == (other["test_rows"], other["churners"])
    weeks = outcomes.account_weeks(spark, d).where("snapshot_at >= timestamp '2026-03-01 00:00:00'")
    assert sum(r["test_rows"] for (m, _), r in report.items() if m == "current") == weeks.count()
    assert sum(r["churners"] for (m, _), r in report.items() if m == "retrained") == weeks.where("churned").count()
    assert training.saved_run(spark, d)[0] == current
    retrained = training.latest_run(spark, lake.workspace(spark, "churn_model_retrained", d))
    assert len(PipelineModel.load(f"{retrained}/model").stages) == len(training.saved_model(spark, d).stages)
