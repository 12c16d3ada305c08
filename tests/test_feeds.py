import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F

from retention.operators import changes as cdc
from retention.plans import feeds
from retention.sources import lake
from retention.sources.tables import read_table
from tests.conftest import data_dirs, rows
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (feeds.account_cdc_merge, feeds.ACCOUNT_CDC_MERGE_SQL),
    (feeds.account_scd_history, feeds.ACCOUNT_SCD_HISTORY_SQL),
    (feeds.account_as_of, feeds.ACCOUNT_AS_OF_SQL),
    (feeds.demographic_enrichment, feeds.DEMOGRAPHIC_ENRICHMENT_SQL),
    (feeds.late_snapshot_report, feeds.LATE_SNAPSHOT_REPORT_SQL),
    (feeds.feature_drift, feeds.FEATURE_DRIFT_SQL),
    (feeds.account_master_reconciliation, feeds.ACCOUNT_MASTER_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("directory", data_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, directory):
    assert_same(job(spark, directory), sql, directory)


def _master(spark):
    return f"{lake.workspace(spark, 'master')}/{uuid.uuid4().hex}"


def _table(df):
    return sorted(map(tuple, cdc.live_accounts(df).collect()))


def test_merge_is_idempotent_and_splits_compose(spark):
    changes = read_table(spark, data_dirs()[-1], "account_changes")
    master = _master(spark)
    whole = _table(feeds.merge_feed(changes, master))
    assert _table(feeds.merge_feed(changes, master)) == whole
    cut = changes.approxQuantile("lsn", [0.5], 0.0)[0]
    older, newer = changes.where(F.col("lsn") <= cut), changes.where(F.col("lsn") > cut)
    parts = _master(spark)
    feeds.merge_feed(older, parts)
    assert _table(feeds.merge_feed(newer, parts)) == whole
    # Replaying the older half after the newer one changes nothing either.
    assert _table(feeds.merge_feed(older, parts)) == whole


def test_merge_ignores_stale_insert_after_delete(spark):
    schema = read_table(spark, data_dirs()[0], "account_changes").schema
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up changes for the test: an insert, then a delete of the account.
    base = [(1, "I", t, 7, "NY", 415, 10, "No", "No", None), (2, "D", t, 7, None, None, None, None, None, None)]
    master = _master(spark)
    assert _table(feeds.merge_feed(spark.createDataFrame(base, schema), master)) == []
    assert _table(feeds.merge_feed(spark.createDataFrame(base[:1], schema), master)) == []


def test_history_laws(spark):
    hist = feeds.account_scd_history(spark, data_dirs()[-1])
    assert hist.groupBy("account_id").agg(F.count_if("is_current").alias("n")).where("n > 1").count() == 0
    assert hist.where("valid_to IS NOT NULL AND valid_to < valid_from").count() == 0


def test_as_of_at_the_end_equals_merge(spark):
    d = data_dirs()[0]
    end = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    as_of = feeds.account_as_of(spark, d, end)
    merged = feeds.account_cdc_merge(spark, d).drop("updated_at")
    assert sorted(map(tuple, as_of.collect())) == sorted(map(tuple, merged.select(*as_of.columns).collect()))


def test_approx_distinct_within_error(spark):
    d = data_dirs()[0]
    exact = duckdb_frame(
        "SELECT CAST(timezone('UTC', snapshot_at) AS DATE) AS day, count(DISTINCT account_id) AS n "
        "FROM account_snapshots WHERE account_id IS NOT NULL GROUP BY 1", d
    )
    want = {str(r.day)[:10]: r.n for r in exact.itertuples()}
    got = {str(r["day"]): r["accounts"] for r in rows(feeds.approx_distinct_accounts(spark, d))}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n + 1


def test_differing_snapshots_are_written(spark):
    d = data_dirs()[-1]
    report = rows(feeds.account_master_reconciliation(spark, d))
    written = lake.read_lake(spark, f"{lake.workspace(spark, 'account_master_reconciliation', d)}/differing")
    assert written.count() == sum(r["differing"] for r in report) > 0
    assert written.where("lower(trim(seen_value)) <=> lower(trim(master_value))").count() == 0


def test_psi_non_negative(spark):
    for r in rows(feeds.feature_drift(spark, data_dirs()[0])):
        assert r["psi"] >= 0 and not math.isnan(r["psi"])


def test_rerun_of_the_same_feed_writes_no_new_version(spark):
    d = data_dirs()[0]
    first = sorted(map(tuple, feeds.account_cdc_merge(spark, d).collect()))
    table = f"{lake.workspace(spark, 'account_master', d)}/batches"
    before = lake.last_batch(spark, table)
    again = sorted(map(tuple, feeds.account_cdc_merge(spark, d).collect()))
    assert again == first
    assert lake.last_batch(spark, table) == before == 0


def test_files_of_a_stopped_merge_are_ignored(spark):
    d = data_dirs()[0]
    first = sorted(map(tuple, feeds.account_cdc_merge(spark, d).collect()))
    table = f"{lake.workspace(spark, 'account_master', d)}/batches"
    current = lake.last_batch(spark, table)
    # A stopped merge leaves its files in Spark's staging folder.
    spark.range(3).write.parquet(f"{table}/.spark-staging-{uuid.uuid4().hex}/batch_number={current + 1}")
    assert lake.last_batch(spark, table) == current
    again = sorted(map(tuple, feeds.account_cdc_merge(spark, d).collect()))
    assert again == first
    assert_same(feeds.account_cdc_merge(spark, d), feeds.ACCOUNT_CDC_MERGE_SQL, d)
