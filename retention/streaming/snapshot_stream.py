"""Streaming jobs over the live snapshot feed.

Each job reads ``account_snapshots`` with the file stream source, keeps its
state (seen snapshot_ids, each account's best snapshot, per-window counts)
in the checkpointed state store, and hands every micro-batch to
``foreachBatch``. A batch writes its changes under its own number, and a
retried batch replaces them, so output is exactly once across stops and
restarts. Late messages are never dropped: state is kept without a
watermark, bounded by accounts and windows rather than by time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from retention.functions.columns import KEY, MINUTES_COLUMNS, NUMERIC_FEATURES, usable_condition
from retention.operators import models as ml
from retention.operators.preparation import prepare_features
from retention.operators.snapshots import SNAPSHOT_COLUMNS
from retention.sources import lake
from retention.sources.schemas import SNAPSHOT_SCHEMA
from retention.sources.tables import stream_table

FEED = "account_snapshots"
# Part of every checkpoint path: a changed streaming plan starts new state
# instead of resuming state written by an incompatible plan.
STATE_VERSION = 3
# Files of the feed in one micro-batch, at most, so that a backlog comes in
# batches of bounded size.
FILES_PER_BATCH = 200
_ORDER = ["snapshot_at", "received_at", "snapshot_id"]


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


AVAILABLE_NOW = {"availableNow": True}


def _start(stream: DataFrame, writer, checkpoint: str, mode: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a foreachBatch query. ``trigger`` takes the keyword arguments of
    ``DataStreamWriter.trigger``; the default processes what is available
    and stops, a processing-time trigger keeps the job running."""
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def _paths(spark: SparkSession, job: str, data_dir: str) -> str:
    return lake.workspace(spark, f"{job}-v{STATE_VERSION}", data_dir)


def distinct_messages(stream: DataFrame) -> DataFrame:
    """The first delivery of each snapshot_id.

    Spark sends all deliveries of an id to the task that keeps its state. Each
    task that reads the feed therefore drops the repeats within each Arrow batch
    first, so a message delivered any number of times arrives there once per
    batch. No ids are kept between batches: memory does not grow with the feed.
    """
    return stream.mapInArrow(first_deliveries, stream.schema).dropDuplicates(["snapshot_id"])


def first_deliveries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch with the first row of each of its snapshot_ids."""
    for batch in batches:
        rows = pa.table({"id": batch.column("snapshot_id"), "row": pa.array(range(batch.num_rows), pa.int64())})
        yield batch.take(rows.group_by("id").aggregate([("row", "min")])["row_min"].combine_chunks())


# --- ingest -----------------------------------------------------------------

def unusable_message():
    """Unresolved account or a negative minutes value."""
    bad = F.col(KEY).isNull()
    for c in MINUTES_COLUMNS:
        bad = bad | F.coalesce(F.col(c) < 0, F.lit(False))
    return bad


def start_ingest(spark: SparkSession, data_dir: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each new snapshot_id once to ``out``/snapshots and each
    unusable message once to ``out``/quarantine."""
    stream = distinct_messages(stream_table(spark, data_dir, FEED, FILES_PER_BATCH))

    def handle(batch: DataFrame, batch_id: int):
        batch = batch.withColumn("_bad", unusable_message()).persist()
        for name, cond in (("snapshots", ~F.col("_bad")), ("quarantine", F.col("_bad"))):
            rows = batch.where(cond).drop("_bad")
            rows.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
        batch.unpersist()

    return _start(stream, handle, f"{out}/checkpoint", "append", trigger)


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into the snapshot lake table exactly once."""
    out = _paths(spark, "snapshot_ingest", data_dir)
    run_available(start_ingest(spark, data_dir, out))
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{out}/snapshots").select(*SNAPSHOT_COLUMNS)


# --- current state per account ---------------------------------------------

def best_snapshot_per_account(stream: DataFrame) -> DataFrame:
    """Streaming state: each account's greatest (snapshot_at, received_at,
    snapshot_id) and its count of distinct snapshot_ids."""
    others = [c for c in SNAPSHOT_COLUMNS if c not in _ORDER and c != KEY]
    return (
        distinct_messages(stream)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max(F.struct(*_ORDER, *others)).alias("s"), F.count(F.lit(1)).alias("versions"))
        .select(*[F.col(KEY) if c == KEY else F.col(f"s.{c}") for c in SNAPSHOT_COLUMNS], F.col("versions").cast("bigint"))
    )


LATEST_SCHEMA = StructType(SNAPSHOT_SCHEMA.fields + [StructField("versions", LongType())])


def start_latest(spark: SparkSession, data_dir: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    stream = best_snapshot_per_account(stream_table(spark, data_dir, FEED, FILES_PER_BATCH))
    return _start(
        stream, lambda batch, number: lake.add_batch(batch, f"{out}/current", number), f"{out}/checkpoint", "update", trigger
    )


def latest_snapshot_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table of each account's latest snapshot."""
    out = _paths(spark, "latest_snapshot_per_account", data_dir)
    run_available(start_latest(spark, data_dir, out))
    return lake.newest_rows(spark, f"{out}/current", LATEST_SCHEMA, [KEY])


# --- live scoring --------------------------------------------------------------

def score_snapshots(model: PipelineModel, snapshots: DataFrame, keep: list[str]) -> DataFrame:
    """Usable snapshots prepared like training rows, with the churn
    probability; snapshots with a NULL or negative feature are left out."""
    prepared = prepare_features(snapshots.where(usable_condition()), KEY, keep)
    return model.transform(prepared).select(KEY, *keep, ml.churn_probability().alias("probability"))


def score_changes(model: PipelineModel, snapshots: DataFrame, keep: list[str]) -> DataFrame:
    """All snapshots with their churn probability. Unusable ones have none and
    are marked as removed, so a batch is computed only once for both."""
    usable = usable_condition()
    cleared = {c: F.when(usable, F.col(c)).otherwise(F.lit(0)) for c in NUMERIC_FEATURES}
    prepared = prepare_features(snapshots.withColumns(cleared | {lake.REMOVED: ~usable}), KEY, [*keep, lake.REMOVED])
    probability = F.when(~F.col(lake.REMOVED), ml.churn_probability()).alias("probability")
    return model.transform(prepared).select(KEY, *keep, probability, lake.REMOVED)


LIVE_SCORE_SCHEMA = "account_id bigint, snapshot_id bigint, snapshot_at timestamp, probability double, prediction double"


def start_live_scoring(
    spark: SparkSession, data_dir: str, out: str, model: PipelineModel, trigger: dict | None = None
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int):
        # An account whose current snapshot is unusable loses its score.
        scored = score_changes(model, batch, ["snapshot_id", "snapshot_at"])
        lake.add_batch(scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double")), f"{out}/scores", batch_id)

    stream = best_snapshot_per_account(stream_table(spark, data_dir, FEED, FILES_PER_BATCH))
    return _start(stream, handle, f"{out}/checkpoint", "update", trigger)


def live_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one current churn score per account as the feed arrives."""
    from retention.plans.training import saved_run

    # Each model run has its own scores and checkpoint, so a table never
    # mixes the scores of two models.
    run, model = saved_run(spark, data_dir)
    out = f"{_paths(spark, 'live_churn_scoring', data_dir)}/model-{run}"
    run_available(start_live_scoring(spark, data_dir, out, model))
    return lake.newest_rows(spark, f"{out}/scores", LIVE_SCORE_SCHEMA, [KEY])


# --- threshold alerts ----------------------------------------------------------

def valid_versions(stream: DataFrame) -> DataFrame:
    """Streaming state: per (account, snapshot_at) the latest received
    version (then greatest snapshot_id). Redeliveries leave it unchanged."""
    others = [c for c in SNAPSHOT_COLUMNS if c not in (KEY, "snapshot_at", "received_at", "snapshot_id")]
    return (
        stream.where(F.col(KEY).isNotNull())
        .groupBy(KEY, "snapshot_at")
        .agg(F.max(F.struct("received_at", "snapshot_id", *others)).alias("s"))
        .select(*[F.col(c) if c in (KEY, "snapshot_at") else F.col(f"s.{c}") for c in SNAPSHOT_COLUMNS])
    )


CROSSING_SCHEMA = "account_id bigint, snapshot_at timestamp, snapshot_id bigint, probability double"


def threshold_crossings(spark: SparkSession, out: str) -> DataFrame:
    """Valid snapshots that score at or above the threshold."""
    return lake.newest_rows(spark, f"{out}/crossings", CROSSING_SCHEMA, [KEY, "snapshot_at"])


def start_alerts(
    spark: SparkSession, data_dir: str, out: str, model: PipelineModel, threshold: float, trigger: dict | None = None
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int):
        scored = score_changes(model, batch, ["snapshot_at", "snapshot_id"])
        # A restated snapshot that no longer reaches the threshold leaves the table.
        below = F.coalesce(F.col("probability") < threshold, F.lit(True))
        lake.add_batch(scored.withColumn(lake.REMOVED, below), f"{out}/crossings", batch_id)

    stream = valid_versions(stream_table(spark, data_dir, FEED, FILES_PER_BATCH))
    return _start(stream, handle, f"{out}/checkpoint", "update", trigger)


def first_alerts(crossings: DataFrame) -> DataFrame:
    """One alert per account, at its earliest crossing."""
    first = F.min_by(F.struct("snapshot_at", "snapshot_id", "probability"), "snapshot_at").alias("a")
    return crossings.groupBy(KEY).agg(first).select(
        KEY, F.col("a.snapshot_at").alias("alert_at"), "a.snapshot_id", "a.probability"
    )


def risk_threshold_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """One alert per account at its first snapshot scoring at or above the
    threshold."""
    from retention.plans.training import saved_run

    run, model = saved_run(spark, data_dir)
    out = f"{_paths(spark, 'risk_threshold_alerts', data_dir)}/model-{run}"
    run_available(start_alerts(spark, data_dir, out, model, threshold))
    lake.write_table(first_alerts(threshold_crossings(spark, out)), f"{out}/alerts")
    return lake.read_lake(spark, f"{out}/alerts")


# --- volume windows ------------------------------------------------------------

ACCOUNT_HOUR_SCHEMA = "window_start timestamp, collector string, account_id bigint, messages bigint"


def account_hours(spark: SparkSession, out: str) -> DataFrame:
    """Messages of each account per hour and collector."""
    return lake.newest_rows(spark, f"{out}/account_hours", ACCOUNT_HOUR_SCHEMA, ["window_start", "collector", KEY])


def start_windows(spark: SparkSession, data_dir: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    feed = stream_table(spark, data_dir, FEED, FILES_PER_BATCH).select("snapshot_id", "snapshot_at", "collector", KEY)
    stream = (
        distinct_messages(feed)
        .groupBy(F.window("snapshot_at", "1 hour").start.alias("window_start"), "collector", KEY)
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return _start(
        stream, lambda batch, number: lake.add_batch(batch, f"{out}/account_hours", number), f"{out}/checkpoint", "update", trigger
    )


def hourly_volume(hours: DataFrame) -> DataFrame:
    """Messages and distinct accounts per hour and collector."""
    totals = hours.groupBy("window_start", "collector").agg(
        F.sum("messages").alias("messages"), F.count(KEY).alias("accounts")
    )
    end = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end")
    return totals.select("window_start", end, "collector", "messages", "accounts")


def snapshot_volume_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly message and account counts per collector."""
    out = _paths(spark, "snapshot_volume_windows", data_dir)
    run_available(start_windows(spark, data_dir, out))
    return hourly_volume(account_hours(spark, out))


_COLUMNS_SQL = ", ".join(SNAPSHOT_COLUMNS)

SNAPSHOT_INGEST_SQL = f"""
SELECT {_COLUMNS_SQL} FROM (SELECT DISTINCT * FROM account_snapshots)
WHERE account_id IS NOT NULL
  AND NOT coalesce(total_day_minutes < 0, false) AND NOT coalesce(total_eve_minutes < 0, false)
  AND NOT coalesce(total_night_minutes < 0, false) AND NOT coalesce(total_intl_minutes < 0, false)
"""

LATEST_SNAPSHOT_PER_ACCOUNT_SQL = f"""
SELECT {_COLUMNS_SQL}, count(*) OVER (PARTITION BY account_id)::BIGINT AS versions
FROM (SELECT DISTINCT * FROM account_snapshots WHERE account_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY snapshot_at DESC, received_at DESC, snapshot_id DESC) = 1
"""

SNAPSHOT_VOLUME_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, snapshot_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, snapshot_at) + INTERVAL 1 HOUR AS window_end,
       collector, count(*)::BIGINT AS messages, count(DISTINCT account_id)::BIGINT AS accounts
FROM (SELECT DISTINCT * FROM account_snapshots)
GROUP BY 1, 2, 3
"""
