"""Jobs over the operational feeds: the account change feed, the vendor
demographics file and the live snapshot feed read as a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retention.functions.columns import KEY, MINUTES_COLUMNS, NUMERIC_FEATURES, usable_condition
from retention.operators import changes as cdc
from retention.operators import snapshots as snap
from retention.operators.ordering import next_within_key, running_max
from retention.operators.profiling import equal_width_bin, long_form, ranges
from retention.sources import lake
from retention.sources.tables import read_table

AS_OF_INSTANT = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


def merge_feed(changes: DataFrame, master: str) -> DataFrame:
    """Merge a change feed into the master table at a path and return all of it.

    Only accounts with a newer change are written, as one batch. A merge that
    stops before that batch is committed has changed nothing, and a feed
    without news writes nothing.
    """
    spark = changes.sparkSession
    newer = cdc.newer_changes(account_master(spark, master), changes).persist()
    if not newer.isEmpty():
        last = lake.last_batch(spark, master)
        lake.add_batch(newer, master, 0 if last is None else last + 1)
    newer.unpersist()
    return account_master(spark, master)


def account_master(spark: SparkSession, path: str) -> DataFrame:
    return lake.newest_rows(spark, path, cdc.MASTER_SCHEMA, [KEY])


def account_cdc_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the lake's account master, idempotently."""
    master = f"{lake.workspace(spark, 'account_master', data_dir)}/batches"
    return cdc.live_accounts(merge_feed(read_table(spark, data_dir, "account_changes"), master))


ACCOUNT_CDC_MERGE_SQL = """
SELECT account_id, state, area_code, account_length, international_plan, voice_mail_plan,
       lsn AS last_lsn, committed_at AS updated_at
FROM (SELECT DISTINCT * FROM account_changes)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC) = 1 AND op <> 'D'
"""


def account_scd_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each account with its validity interval.

    The history is rebuilt from the whole feed and replaces the table, so a
    rerun over replays leaves it unchanged.
    """
    out = lake.workspace(spark, "account_history", data_dir)
    history = cdc.version_history(read_table(spark, data_dir, "account_changes"))
    lake.write_table(history, out)
    return lake.read_lake(spark, out)


ACCOUNT_SCD_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * EXCLUDE (note) FROM account_changes),
n AS (SELECT *, lead(committed_at) OVER (PARTITION BY account_id ORDER BY lsn) AS valid_to FROM u)
SELECT account_id, lsn, committed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       state, area_code, account_length, international_plan, voice_mail_plan
FROM n WHERE op <> 'D'
"""


MASTER_TEXTS = ["state", "international_plan", "voice_mail_plan"]


def master_comparison(snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Each snapshot against the account master as it stood then: one row per
    check, with both values and whether they differ.

    Snapshots and changes are sorted together, so each snapshot meets the
    newest change before it without joining all of an account's rows.
    """
    change = F.struct("lsn", "op", *cdc.IMAGE)
    seen = snap.valid_versions(snapshots).select(
        KEY, F.col("snapshot_at").alias("at"), F.lit(1).alias("kind"), F.struct("snapshot_id", "collector", *cdc.IMAGE).alias("seen")
    )
    known = changes.where(F.col(KEY).isNotNull()).select(KEY, F.col("committed_at").alias("at"), F.lit(0).alias("kind"), change.alias("change"))
    events = seen.unionByName(known, allowMissingColumns=True)
    met = running_max(events, KEY, ["at", "kind"], "change", "master").where("kind = 1 AND master IS NOT NULL")
    deleted = F.col("master.op") == "D"
    checks = [F.struct(F.lit("deleted").alias("check"), F.lit("live").alias("seen_value"), F.when(deleted, "deleted").otherwise("live").alias("master_value"), deleted.alias("differs"))]
    for c in [*MASTER_TEXTS, "area_code"]:
        seen_value, master_value = (F.col(f"{side}.{c}").cast("string") for side in ("seen", "master"))
        plain = [F.lower(F.trim(v)) for v in (seen_value, master_value)]
        checks.append(F.when(~deleted, F.struct(F.lit(c).alias("check"), seen_value.alias("seen_value"), master_value.alias("master_value"), (~plain[0].eqNullSafe(plain[1])).alias("differs"))))
    return met.select(KEY, "seen.snapshot_id", F.col("at").alias("snapshot_at"), "seen.collector", F.explode(F.array_compact(F.array(*checks))).alias("c")).select(
        KEY, "snapshot_id", "snapshot_at", "collector", "c.*"
    )


def account_master_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often live snapshots disagree with the account master, per collector
    and check. The differing snapshots are written to a table."""
    compared = lake.pinned(master_comparison(read_table(spark, data_dir, "account_snapshots"), read_table(spark, data_dir, "account_changes")))
    out = lake.workspace(spark, "account_master_reconciliation", data_dir)
    lake.write_table(compared.where("differs").drop("differs"), f"{out}/differing")
    return compared.groupBy("collector", "check").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if("differs").alias("differing"), F.avg(F.col("differs").cast("double")).alias("differing_share")
    )


ACCOUNT_MASTER_RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT * FROM account_snapshots WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_at ORDER BY received_at DESC, snapshot_id DESC) = 1),
m AS (
  SELECT s.collector, c.op = 'D' AS deleted, {", ".join(f"lower(trim(s.{x}::VARCHAR, ' ')) IS DISTINCT FROM lower(trim(c.{x}::VARCHAR, ' ')) AS {x}" for x in [*MASTER_TEXTS, "area_code"])}
  FROM s JOIN account_changes c ON s.account_id = c.account_id AND c.committed_at <= s.snapshot_at
  QUALIFY row_number() OVER (PARTITION BY s.account_id, s.snapshot_at ORDER BY c.lsn DESC) = 1),
l AS (
  SELECT collector, 'deleted' AS "check", deleted AS differs FROM m
  {" ".join(f"UNION ALL SELECT collector, '{x}', {x} FROM m WHERE NOT deleted" for x in [*MASTER_TEXTS, "area_code"])})
SELECT collector, "check", count(*)::BIGINT AS compared, count(*) FILTER (WHERE differs)::BIGINT AS differing,
       count(*) FILTER (WHERE differs) / count(*) AS differing_share
FROM l GROUP BY ALL
"""


def account_as_of(spark: SparkSession, data_dir: str, instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """The account master as it stood at ``instant``."""
    return cdc.as_of(read_table(spark, data_dir, "account_changes"), instant)


ACCOUNT_AS_OF_SQL = """
SELECT account_id, state, area_code, account_length, international_plan, voice_mail_plan, lsn AS last_lsn
FROM (SELECT DISTINCT * FROM account_changes WHERE committed_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC) = 1 AND op <> 'D'
"""


def vendor_choice(demographics: DataFrame) -> DataFrame:
    """Each account's latest vendor record, cleaned.

    Among records sharing the latest as_of, the greatest by (age,
    household_size, income_band, dwelling), NULL lowest: a ``max`` over a
    struct, which aggregates partially before the shuffle.
    """
    best = F.max(F.struct("as_of", "age", "household_size", "income_band", "dwelling")).alias("v")
    chosen = demographics.groupBy(KEY).agg(best)
    age = F.col("v.age")
    return chosen.select(
        KEY,
        F.col("v.as_of").alias("as_of"),
        F.when(age.isin(0, 999), F.lit(None).cast("int")).otherwise(age).alias("age"),
        F.col("v.household_size").alias("household_size"),
        F.lower(F.trim(F.col("v.income_band"))).alias("income_band"),
        F.col("v.dwelling").alias("dwelling"),
    )


def enrich(accounts: DataFrame, demographics: DataFrame) -> DataFrame:
    """Attach the chosen vendor record to each account (left join)."""
    return accounts.join(vendor_choice(demographics), KEY, "left")


def demographic_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training customers with their latest vendor household record."""
    out = lake.workspace(spark, "enriched_customers", data_dir)
    accounts = read_table(spark, data_dir, "churn_train").select(KEY).distinct()
    enriched = enrich(accounts, read_table(spark, data_dir, "demographics"))
    lake.write_table(enriched, out)
    return lake.read_lake(spark, out)


DEMOGRAPHIC_ENRICHMENT_SQL = """
WITH v AS (
  SELECT * FROM (SELECT DISTINCT * FROM demographics)
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY as_of DESC, age DESC NULLS LAST,
    household_size DESC NULLS LAST, income_band COLLATE "C" DESC NULLS LAST, dwelling COLLATE "C" DESC NULLS LAST) = 1
)
SELECT a.account_id, v.as_of, CASE WHEN v.age IN (0, 999) THEN NULL ELSE v.age END AS age,
       v.household_size, lower(trim(v.income_band)) AS income_band, v.dwelling
FROM (SELECT DISTINCT account_id FROM churn_train) a LEFT JOIN v ON v.account_id = a.account_id
"""


def late_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrival delay of the live feed."""
    return snap.arrival_report(read_table(spark, data_dir, "account_snapshots"))


LATE_SNAPSHOT_REPORT_SQL = """
WITH u AS (SELECT DISTINCT * FROM account_snapshots),
f AS (
  SELECT CAST(timezone('UTC', snapshot_at) AS DATE) AS day,
         (epoch_us(received_at) - epoch_us(snapshot_at)) / 1e6 AS delay,
         account_id IS NOT NULL AND received_at > min(received_at) OVER (PARTITION BY account_id, snapshot_at) AS restated
  FROM u
)
SELECT day, count(*)::BIGINT AS messages, count(*) FILTER (WHERE delay > 3600)::BIGINT AS late,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share,
       max(delay)::DOUBLE AS max_delay_seconds, count(*) FILTER (WHERE restated)::BIGINT AS restated
FROM f GROUP BY day
"""


def approx_distinct_accounts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts sending snapshots per UTC day.

    HyperLogLog++ sketches merge across partitions, so one pass with bounded
    state per day suffices.
    """
    s = read_table(spark, data_dir, "account_snapshots").where(F.col(KEY).isNotNull())
    return s.groupBy(snap.utc_day("snapshot_at").alias("day")).agg(
        F.approx_count_distinct(KEY, rsd).cast("bigint").alias("accounts")
    )


def population_stability(reference: DataFrame, live: DataFrame, features: list[str], bins: int = 10) -> DataFrame:
    """PSI of each feature between a reference and a live population.

    Bins are equal-width on the reference range (two numbers per feature
    reach the driver); shares are floored at 0.0001. Row counts come out of
    the same per-bin aggregation, so each side is read once more only.
    """
    lims = ranges(reference, features)

    def counts(df: DataFrame, side: str) -> DataFrame:
        binned = df.select(*[equal_width_bin(c, *lims[c], bins).alias(c) for c in features])
        long = long_form(binned, features, [], "feature", "bin")
        return long.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias(f"{side}_n"))

    grid = [F.struct(F.lit(f).alias("feature"), F.lit(float(b)).alias("bin")) for f in features for b in range(bins)]
    cells = reference.sparkSession.range(1).select(F.explode(F.array(*grid)).alias("g")).select("g.*")
    joined = cells.join(counts(reference, "ref"), ["feature", "bin"], "left").join(
        counts(live, "live"), ["feature", "bin"], "left"
    ).fillna(0, subset=["ref_n", "live_n"])
    # The grid holds features x bins rows; totals per feature over it are cheap.
    per_feature = Window.partitionBy("feature")
    with_totals = joined.withColumns(
        {"ref_rows": F.sum("ref_n").over(per_feature), "live_rows": F.sum("live_n").over(per_feature)}
    )
    p_ref = F.greatest(F.try_divide(F.col("ref_n"), F.col("ref_rows")), F.lit(0.0001))
    p_live = F.greatest(F.try_divide(F.col("live_n"), F.col("live_rows")), F.lit(0.0001))
    p_ref, p_live = F.coalesce(p_ref, F.lit(0.0001)), F.coalesce(p_live, F.lit(0.0001))
    return with_totals.groupBy("feature").agg(
        F.sum((p_live - p_ref) * F.log(p_live / p_ref)).alias("psi"),
        F.max("ref_rows").cast("bigint").alias("ref_rows"),
        F.max("live_rows").cast("bigint").alias("live_rows"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of each numeric feature, training export
    against the accounts' latest live snapshots."""
    reference = read_table(spark, data_dir, "churn_train").distinct().where(usable_condition())
    live = snap.latest_per_account(read_table(spark, data_dir, "account_snapshots"), NUMERIC_FEATURES).where(usable_condition())
    return population_stability(
        reference.select(*NUMERIC_FEATURES), live.select(*NUMERIC_FEATURES), NUMERIC_FEATURES
    )


def _psi_sql() -> str:
    parts = []
    for c in NUMERIC_FEATURES:
        b = (
            f"CASE WHEN (SELECT max({c}) FROM r) = (SELECT min({c}) FROM r) THEN 0 ELSE "
            f"least(9, greatest(0, floor(10 * ({c} - (SELECT min({c}) FROM r)) / ((SELECT max({c}) FROM r) - (SELECT min({c}) FROM r))))) END"
        )
        parts.append(
            f"""SELECT '{c}' AS feature, g.b,
  greatest(coalesce((SELECT count(*) FROM r WHERE {b} = g.b), 0) / (SELECT count(*) FROM r), 0.0001) AS pr,
  greatest(coalesce((SELECT count(*) FROM l WHERE {b} = g.b), 0) / (SELECT count(*) FROM l), 0.0001) AS pl
FROM range(10) g(b)"""
        )
    return " UNION ALL ".join(parts)


_USABLE_SQL = " AND ".join(f"{c} IS NOT NULL AND {c} >= 0" for c in NUMERIC_FEATURES)

FEATURE_DRIFT_SQL = f"""
WITH r AS (SELECT * FROM (SELECT DISTINCT * FROM churn_train) WHERE {_USABLE_SQL}),
l AS (
  SELECT * FROM account_snapshots WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY snapshot_at DESC, received_at DESC, snapshot_id DESC) = 1
),
l2 AS (SELECT * FROM l WHERE {_USABLE_SQL}),
p AS ({_psi_sql().replace('FROM l ', 'FROM l2 ').replace('FROM l)', 'FROM l2)')})
SELECT feature, sum((pl - pr) * ln(pl / pr)) AS psi, (SELECT count(*) FROM r)::BIGINT AS ref_rows,
       (SELECT count(*) FROM l2)::BIGINT AS live_rows
FROM p GROUP BY feature
"""


def behavioural_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach each training customer's behaviour in the live feed: number of
    snapshots, latest usage against the mean, most service calls and the
    longest silence. Restated snapshots count once, with their latest values.
    """
    usage = sum((F.when(F.col(c) >= 0, F.col(c)) for c in MINUTES_COLUMNS[1:]), F.when(F.col(MINUTES_COLUMNS[0]) >= 0, F.col(MINUTES_COLUMNS[0])))
    valid = (
        read_table(spark, data_dir, "account_snapshots")
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, "snapshot_at")
        .agg(F.max(F.struct("received_at", "snapshot_id", usage.alias("usage"), "customer_service_calls")).alias("s"))
        .select(KEY, "snapshot_at", "s.usage", "s.customer_service_calls")
    )
    gaps = next_within_key(valid, KEY, "snapshot_at", "snapshot_at", "next_at")
    days = (F.unix_micros("next_at") - F.unix_micros("snapshot_at")) / F.lit(86_400_000_000.0)
    behaviour = gaps.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.max(F.when(F.col("usage").isNotNull(), F.struct("snapshot_at", "usage"))).alias("latest"),
        F.avg("usage").alias("mean"),
        F.max("customer_service_calls").alias("service_calls_max"),
        F.max(days).alias("longest_gap_days"),
    )
    customers = read_table(spark, data_dir, "churn_train").select(KEY).distinct()
    enriched = customers.join(behaviour, KEY, "left").select(
        KEY,
        F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots"),
        F.when(F.col("mean") != 0, F.col("latest.usage") / F.col("mean")).alias("usage_ratio"),
        "service_calls_max",
        "longest_gap_days",
    )
    out = lake.workspace(spark, "behavioural_enrichment", data_dir)
    lake.write_table(enriched, f"{out}/customers")
    return lake.read_lake(spark, f"{out}/customers")


BEHAVIOURAL_ENRICHMENT_SQL = """
WITH valid AS (
  SELECT account_id, snapshot_at, customer_service_calls,
         CASE WHEN total_day_minutes >= 0 AND total_eve_minutes >= 0 AND total_night_minutes >= 0 AND total_intl_minutes >= 0
              THEN total_day_minutes + total_eve_minutes + total_night_minutes + total_intl_minutes END AS usage
  FROM account_snapshots WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_at ORDER BY received_at DESC, snapshot_id DESC) = 1),
gaps AS (
  SELECT *, (epoch_us(lead(snapshot_at) OVER (PARTITION BY account_id ORDER BY snapshot_at)) - epoch_us(snapshot_at)) / 86400000000.0 AS gap FROM valid),
behaviour AS (
  SELECT account_id, count(*) AS snapshots, arg_max(usage, snapshot_at) FILTER (usage IS NOT NULL) / nullif(avg(usage), 0) AS usage_ratio,
         max(customer_service_calls) AS service_calls_max, max(gap) AS longest_gap_days
  FROM gaps GROUP BY account_id)
SELECT account_id, coalesce(snapshots, 0)::BIGINT AS snapshots, usage_ratio, service_calls_max, longest_gap_days
FROM (SELECT DISTINCT account_id FROM churn_train) LEFT JOIN behaviour USING (account_id)
"""
