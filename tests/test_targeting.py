import numpy as np
import pytest
from pyspark.sql import functions as F

from retention.functions.columns import LABEL, PREPARED_FEATURES
from retention.plans import targeting
from retention.plans.sampling import prepared_train
from retention.plans.training import saved_model, scored_latest_snapshots
from retention.sources import lake
from tests.conftest import data_dirs, rows


def test_drivers_are_the_effect_of_one_feature(spark):
    d = data_dirs()[0]
    drivers = rows(targeting.account_churn_drivers(spark, d))
    scores = {r["account_id"]: r["probability"] for r in rows(scored_latest_snapshots(spark, d))}
    typical = targeting.typical_values(prepared_train(spark, d))
    columns = {c: sorted(r[c] for r in rows(prepared_train(spark, d).select(c))) for c in PREPARED_FEATURES}
    assert typical == {c: v[(len(v) + 1) // 2 - 1] for c, v in columns.items()}
    assert {r["account_id"] for r in drivers} <= scores.keys() and len(drivers) > 100
    by_account = {}
    for r in drivers:
        assert r["typical_value"] == typical[r["feature"]] != r["value"]
        assert 0 < r["effect"] <= r["probability"] == pytest.approx(scores[r["account_id"]], abs=1e-12)
        by_account.setdefault(r["account_id"], []).append((r["rank"], -r["effect"]))
    for ranked in by_account.values():
        assert [x[0] for x in sorted(ranked)] == list(range(1, len(ranked) + 1)) and sorted(ranked) == sorted(ranked, key=lambda x: (x[1], x[0]))


def test_effect_equals_scoring_the_changed_row(spark):
    d = data_dirs()[0]
    model, typical = saved_model(spark, d), targeting.typical_values(prepared_train(spark, d))
    account = prepared_train(spark, d).limit(1).drop(LABEL).cache()
    for r in targeting.score_drivers(model, account, typical).collect():
        changed = model.transform(account.withColumn(r.feature, F.lit(typical[r.feature]))).first().probability[1]
        assert r.effect == pytest.approx(r.probability - changed, abs=1e-12)


@pytest.mark.parametrize("directory", data_dirs())
def test_segments_are_nearest_means(spark, directory):
    report = sorted(rows(targeting.customer_segments(spark, directory)), key=lambda r: r["segment"])
    train = prepared_train(spark, directory)
    assert sum(r["customers"] for r in report) == train.count()
    assert [r["segment"] for r in report] == [1, 2, 3, 4, 5]
    assert [-r["customers"] for r in report] == sorted(-r["customers"] for r in report)
    table = lake.read_lake(spark, lake.workspace(spark, "customer_segments", directory)).toPandas()
    values = table[PREPARED_FEATURES].to_numpy()
    spread = values.std(axis=0, ddof=1)
    scaled = values[:, spread > 0] / spread[spread > 0]
    segment = table["segment"].to_numpy()
    means = np.stack([scaled[segment == s].mean(axis=0) for s in range(1, 6)])
    nearest = ((scaled[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest != segment).mean() <= 0.01
    again = sorted(rows(targeting.customer_segments(spark, directory)), key=lambda r: r["segment"])
    assert [r["customers"] for r in again] == [r["customers"] for r in report]


def test_few_distinct_customers_are_segments_themselves(spark):
    few = spark.createDataFrame([(1, 1.0, 2.0)] * 3 + [(2, 5.0, 2.0)], "account_id long, a double, b double")
    assert sorted(r.segment for r in targeting.segments(few, features=["a", "b"]).collect()) == [1, 1, 1, 2]
    assert targeting.segments(few.limit(0), features=["a", "b"]).count() == 0
