import os
import shutil
import tempfile
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from retention.plans.training import saved_model, scored_latest_snapshots
from retention.sources import lake
from retention.sources.schemas import SNAPSHOT_SCHEMA
from retention.sources.tables import read_table
from retention.streaming import snapshot_stream as ss
from tests.conftest import data_dirs, rows
from tests.oracle import assert_same


@pytest.mark.parametrize("directory", data_dirs())
def test_stream_results_match_duckdb(spark, directory):
    assert_same(ss.snapshot_ingest(spark, directory), ss.SNAPSHOT_INGEST_SQL, directory)
    assert_same(ss.latest_snapshot_per_account(spark, directory), ss.LATEST_SNAPSHOT_PER_ACCOUNT_SQL, directory)
    assert_same(ss.snapshot_volume_windows(spark, directory), ss.SNAPSHOT_VOLUME_WINDOWS_SQL, directory)


def _split_feed(src: str, parts: int) -> list[str]:
    """Copy the tables and cut the feed into ``parts`` files in file order."""
    folder = tempfile.mkdtemp(prefix="retention-feed-")
    for name in os.listdir(src):
        if name != "account_snapshots.parquet":
            shutil.copy(os.path.join(src, name), folder)
    table = pq.read_table(os.path.join(src, "account_snapshots.parquet"))
    feed = os.path.join(folder, "feed")
    os.makedirs(feed)
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(feed, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return folder, files


def test_a_message_delivered_thousands_of_times_counts_once(spark):
    one, two = read_table(spark, data_dirs()[0], "account_snapshots").dropDuplicates(["snapshot_id"]).orderBy("snapshot_id").limit(2).collect()
    feed = spark.createDataFrame([one] * 5000 + [two] + [one] * 5000, SNAPSHOT_SCHEMA).repartition(4)
    assert sorted(ss.distinct_messages(feed).collect()) == [one, two]


def test_restart_continues_without_loss_or_duplicates(spark):
    src = data_dirs()[0]
    folder, files = _split_feed(src, 3)
    staged = os.path.join(folder, "account_snapshots.parquet")
    os.makedirs(staged)
    # First run sees one file; later runs resume from the checkpoint.
    shutil.move(files[0], staged)
    ss.snapshot_ingest(spark, folder)
    ss.latest_snapshot_per_account(spark, folder)
    ss.snapshot_volume_windows(spark, folder)
    for f in files[1:]:
        shutil.move(f, staged)
    ingested = ss.snapshot_ingest(spark, folder)
    latest = ss.latest_snapshot_per_account(spark, folder)
    windows = ss.snapshot_volume_windows(spark, folder)
    assert_same(ingested, ss.SNAPSHOT_INGEST_SQL, src)
    assert_same(latest, ss.LATEST_SNAPSHOT_PER_ACCOUNT_SQL, src)
    assert_same(windows, ss.SNAPSHOT_VOLUME_WINDOWS_SQL, src)
    assert ingested.count() == ingested.select("snapshot_id").distinct().count()


def test_live_scores_equal_batch_scores(spark):
    d = data_dirs()[0]
    live = {r["account_id"]: r["probability"] for r in rows(ss.live_churn_scoring(spark, d))}
    batch = {r["account_id"]: r["probability"] for r in rows(scored_latest_snapshots(spark, d))}
    assert live.keys() == batch.keys()
    assert all(abs(live[k] - batch[k]) < 1e-12 for k in live)


def test_alerts_equal_batch_rule(spark):
    from pyspark.sql import functions as F

    from retention.operators.snapshots import valid_versions
    from retention.streaming.snapshot_stream import score_snapshots

    d = data_dirs()[0]
    alerts = {r["account_id"]: r for r in rows(ss.risk_threshold_alerts(spark, d))}
    model = saved_model(spark, d)
    valid = valid_versions(read_table(spark, d, "account_snapshots"))
    scored = score_snapshots(model, valid, ["snapshot_at", "snapshot_id"]).where("probability >= 0.5")
    first = scored.groupBy("account_id").agg(F.min("snapshot_at").alias("alert_at"))
    want = {r["account_id"]: r["alert_at"] for r in rows(first)}
    assert alerts.keys() == want.keys()
    assert all(alerts[k]["alert_at"] == want[k] for k in want)


def test_ingest_quarantines_each_unusable_message_once(spark):
    d = data_dirs()[-1]
    ss.snapshot_ingest(spark, d)
    out = lake.workspace(spark, f"snapshot_ingest-v{ss.STATE_VERSION}", d)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    feed = read_table(spark, d, "account_snapshots").dropDuplicates(["snapshot_id"])
    want = feed.where(ss.unusable_message()).count()
    assert quarantine.count() == want
    assert quarantine.select("snapshot_id").distinct().count() == want


def test_scores_and_alerts_survive_a_restart(spark):
    from pyspark.sql import functions as F

    from retention.operators.snapshots import valid_versions
    from retention.streaming.snapshot_stream import score_snapshots

    src = data_dirs()[0]
    folder, files = _split_feed(src, 2)
    staged = os.path.join(folder, "account_snapshots.parquet")
    os.makedirs(staged)
    shutil.move(files[0], staged)
    ss.live_churn_scoring(spark, folder)
    ss.risk_threshold_alerts(spark, folder)
    shutil.move(files[1], staged)
    live = {r["account_id"]: r["probability"] for r in rows(ss.live_churn_scoring(spark, folder))}
    alerts = {r["account_id"]: r["alert_at"] for r in rows(ss.risk_threshold_alerts(spark, folder))}
    model = saved_model(spark, folder)
    batch = {r["account_id"]: r["probability"] for r in rows(scored_latest_snapshots(spark, folder, model))}
    assert live.keys() == batch.keys()
    assert all(abs(live[k] - batch[k]) < 1e-12 for k in live)
    valid = valid_versions(read_table(spark, folder, "account_snapshots"))
    first = score_snapshots(model, valid, ["snapshot_at"]).where("probability >= 0.5").groupBy("account_id").agg(
        F.min("snapshot_at").alias("alert_at")
    )
    assert alerts == {r["account_id"]: r["alert_at"] for r in rows(first)}


def test_stop_between_write_and_commit_loses_nothing(spark, monkeypatch):
    src = data_dirs()[-1]
    folder, files = _split_feed(src, 5)
    staged = os.path.join(folder, "account_snapshots.parquet")
    os.makedirs(staged)
    for f in files:
        shutil.move(f, staged)
    monkeypatch.setattr(ss, "FILES_PER_BATCH", 1)
    write = lake.add_batch

    def stops(rows, table, batch):
        write(rows, table, batch)
        if batch == 3:
            raise RuntimeError("stopped after the write")

    jobs = [
        (ss.latest_snapshot_per_account, ss.LATEST_SNAPSHOT_PER_ACCOUNT_SQL),
        (ss.snapshot_volume_windows, ss.SNAPSHOT_VOLUME_WINDOWS_SQL),
    ]
    for job, sql in jobs:
        monkeypatch.setattr(lake, "add_batch", stops)
        with pytest.raises(StreamingQueryException):
            job(spark, folder)
        monkeypatch.setattr(lake, "add_batch", write)
        assert_same(job(spark, folder), sql, src)


def test_reading_tasks_keep_no_ids_between_batches():
    def held_after(batches: int) -> int:
        feed = (pa.record_batch({"snapshot_id": list(range(i * 5000, i * 5000 + 5000)) * 2}) for i in range(batches))
        tracemalloc.start()
        try:
            deliveries = ss.first_deliveries(feed)
            assert all(next(deliveries).num_rows == 5000 for _ in range(batches))
            return tracemalloc.get_traced_memory()[0]
        finally:
            tracemalloc.stop()

    assert held_after(40) < held_after(4) + 1_000_000
