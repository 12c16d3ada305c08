"""Change-data-capture over the account master's change feed.

Changes are ordered by ``lsn``; a replayed change repeats an lsn exactly.
Picking the greatest-lsn change per account with ``max_by`` is a partial
aggregation, so replays cost nothing and a busy account does not gather all
its changes in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.operators.ordering import next_within_key

IMAGE = ["state", "area_code", "account_length", "international_plan", "voice_mail_plan"]
MASTER_SCHEMA = (
    "account_id bigint, state string, area_code int, account_length int, international_plan string, "
    "voice_mail_plan string, last_lsn bigint, updated_at timestamp, is_deleted boolean"
)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The greatest-lsn change of each account (op, image, lsn, commit)."""
    image = F.struct("op", "committed_at", *IMAGE)
    return changes.groupBy("account_id").agg(
        F.max("lsn").alias("last_lsn"), F.max_by(image, "lsn").alias("c")
    ).select("account_id", "last_lsn", "c.op", F.col("c.committed_at").alias("updated_at"), *[f"c.{c}" for c in IMAGE])


def newer_changes(master: DataFrame, changes: DataFrame) -> DataFrame:
    """The master's new rows: each account's latest change, where it is newer than the master's.

    A deleted account keeps a row (``is_deleted``), so that an older change
    replayed later cannot bring it back. Comparing lsns makes merging
    idempotent and independent of the order of batches.
    """
    latest = latest_changes(changes).withColumn("is_deleted", F.col("op") == "D").drop("op")
    known = master.select("account_id", F.col("last_lsn").alias("known_lsn"))
    return latest.join(known, "account_id", "left").where(
        F.col("known_lsn").isNull() | (F.col("last_lsn") > F.col("known_lsn"))
    ).drop("known_lsn")


def live_accounts(master: DataFrame) -> DataFrame:
    """The master without tombstones."""
    return master.where(~F.col("is_deleted")).drop("is_deleted")


def version_history(changes: DataFrame) -> DataFrame:
    """One version per insert or update, valid until the account's next change.

    The next change is found with a range-partitioned sort rather than a
    window per account, so an account with a huge share of the feed is
    split across tasks.
    """
    unique = changes.dropDuplicates(["lsn"]).drop("note")
    return (
        next_within_key(unique, "account_id", "lsn", "committed_at", "valid_to")
        .where(F.col("op") != "D")
        .select(
            "account_id",
            "lsn",
            F.col("committed_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            *IMAGE,
        )
    )


def as_of(changes: DataFrame, instant) -> DataFrame:
    """The master as it stood at ``instant``."""
    before = changes.where(F.col("committed_at") <= F.lit(instant))
    return (
        latest_changes(before)
        .where(F.col("op") != "D")
        .select("account_id", *IMAGE, "last_lsn")
    )
