"""Batch views of the live snapshot feed.

A redelivery repeats a snapshot_id exactly; a restatement is a new
snapshot_id for the same account and snapshot_at, received later, and wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.sources.schemas import SNAPSHOT_SCHEMA

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]
_ORDER = ["snapshot_at", "received_at", "snapshot_id"]


def utc_day(ts: str | Column) -> Column:
    """Calendar day in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 10**6)).cast("int"))


def utc_week(ts: str | Column) -> Column:
    """Monday of the calendar week in UTC."""
    return F.date_trunc("week", utc_day(ts)).cast("date")


def utc_hour_start(ts: str | Column) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def delay_seconds(received: str = "received_at", event: str = "snapshot_at") -> Column:
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(event))) / F.lit(1e6)


def latest_per_account(snapshots: DataFrame, columns: list[str], by: dict[str, Column] | None = None) -> DataFrame:
    """``columns`` of each account's snapshot with the greatest (snapshot_at,
    received_at, snapshot_id), which come too. With ``by``, of each account and
    value of those expressions.

    ``max`` over a struct ordered by those fields is a partial aggregation,
    so redeliveries and busy accounts are reduced before the shuffle. Only the
    named columns are read.
    """
    best = F.max(F.struct(*_ORDER, *columns)).alias("s")
    groups = {"account_id": F.col("account_id"), **(by or {})}
    known = snapshots.where(F.col("account_id").isNotNull())
    return known.groupBy(*[c.alias(name) for name, c in groups.items()]).agg(best).select(*groups, "s.*")


def valid_versions(snapshots: DataFrame) -> DataFrame:
    """Per (account, snapshot_at), the latest received version."""
    others = [c for c in SNAPSHOT_COLUMNS if c not in ("account_id", "snapshot_at", "received_at", "snapshot_id")]
    best = F.max(F.struct("received_at", "snapshot_id", *others)).alias("s")
    agg = snapshots.where(F.col("account_id").isNotNull()).groupBy("account_id", "snapshot_at").agg(best)
    return agg.select(
        *[F.col(c) if c in ("account_id", "snapshot_at") else F.col(f"s.{c}") for c in SNAPSHOT_COLUMNS]
    )


def arrival_report(snapshots: DataFrame, late_after: float = 3600.0) -> DataFrame:
    """Per UTC day of snapshot_at: messages, late ones, longest delay and
    restated messages (received after another version of the same account
    and snapshot_at).

    Every step is an aggregation with map-side combine or a join against
    one row per key, so neither a message redelivered many times nor a
    heavily restated snapshot gathers its rows in one task.
    """
    keys = ["account_id", "snapshot_at"]
    unique = snapshots.groupBy(*keys, "snapshot_id").agg(F.max("received_at").alias("received_at"))
    first = unique.where(F.col("account_id").isNotNull()).groupBy(*keys).agg(
        F.min("received_at").alias("first_received")
    )
    # NULL accounts find no match, so they never count as restated.
    flagged = unique.join(first, keys, "left").select(
        utc_day("snapshot_at").alias("day"),
        delay_seconds().alias("delay"),
        F.coalesce(F.col("received_at") > F.col("first_received"), F.lit(False)).alias("restated"),
    )
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay") > late_after).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
        F.count_if("restated").alias("restated"),
    ).select(
        "day",
        F.col("messages").cast("bigint"),
        F.col("late").cast("bigint"),
        (F.col("late") / F.col("messages")).alias("late_share"),
        "max_delay_seconds",
        F.col("restated").cast("bigint"),
    )
