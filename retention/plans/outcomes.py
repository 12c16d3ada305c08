"""Live accounts and the cancellations that followed: how well scores foretold
them, what they cost, and models trained on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.functions.columns import FLAGS, KEY, NUMERIC_FEATURES, PERIODS, usable_condition
from retention.operators import metrics
from retention.operators import models as ml
from retention.operators.preparation import prepare_features
from retention.operators.snapshots import latest_per_account, utc_day, utc_week
from retention.plans.modelling import fit_on
from retention.plans.training import churn_pipeline, saved_model, save_run
from retention.sources import lake
from retention.sources.tables import read_table
from retention.streaming.snapshot_stream import score_snapshots

# A customer who gives notice within this time after a snapshot churns.
HORIZON = "INTERVAL 720 HOURS"


def account_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's last snapshot of each week, with what followed.

    Accounts that had given notice by then are left out, and so are weeks whose
    last snapshot is unusable. An account's first notice decides both, so the
    join has one row per account however often a customer wrote.
    """
    snapshots = read_table(spark, data_dir, "account_snapshots")
    last = latest_per_account(
        snapshots, [*NUMERIC_FEATURES, *FLAGS, "collector"], {"week_start": utc_week("snapshot_at")}
    )
    notices = read_table(spark, data_dir, "cancellations").where(F.col(KEY).isNotNull())
    first = notices.groupBy(KEY).agg(F.min("notice_at").alias("notice_at"))
    active = last.join(first, KEY, "left").where("notice_at IS NULL OR notice_at > snapshot_at")
    return active.where(usable_condition()).withColumns(
        {f"has_{c}": F.coalesce(F.col(c) == "Yes", F.lit(False)) for c in FLAGS}
        | {"churned": F.coalesce(F.expr(f"notice_at <= snapshot_at + {HORIZON}"), F.lit(False))}
    )


def scored_account_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-weeks with the saved model's churn probability."""
    keep = ["week_start", "collector", *[f"has_{c}" for c in FLAGS], "churned"]
    return score_snapshots(saved_model(spark, data_dir), account_weeks(spark, data_dir), keep)


def training_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of the training export, whose labels the churn model has seen."""
    return read_table(spark, data_dir, "churn_train").select(KEY).distinct().withColumn("in_training", F.lit(True))


def churn_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly churn rate and mean predicted probability per collector and plan."""
    flags = [F.col(f"has_{c}").alias(c) for c in FLAGS]
    return (
        scored_account_weeks(spark, data_dir)
        .groupBy("week_start", "collector", *flags)
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_if("churned").alias("churners"),
            F.avg(F.col("churned").cast("double")).alias("churn_rate"),
            F.avg("probability").alias("mean_probability"),
        )
    )


# All columns but the mean probability, which needs the model.
CHURN_RATE_SQL = f"""
WITH last AS (
  SELECT *, CAST(date_trunc('week', timezone('UTC', snapshot_at)) AS DATE) AS week_start
  FROM account_snapshots WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, week_start ORDER BY snapshot_at DESC, received_at DESC, snapshot_id DESC) = 1),
w AS (
  SELECT week_start, collector, coalesce(international_plan = 'Yes', false) AS international_plan,
         coalesce(voice_mail_plan = 'Yes', false) AS voice_mail_plan,
         EXISTS (FROM cancellations c WHERE c.account_id = last.account_id
                 AND c.notice_at > snapshot_at AND c.notice_at <= snapshot_at + INTERVAL 720 HOURS) AS churned
  FROM last
  WHERE {" AND ".join(f"{c} >= 0" for c in NUMERIC_FEATURES)}
    AND NOT EXISTS (FROM cancellations c WHERE c.account_id = last.account_id AND c.notice_at <= snapshot_at))
SELECT week_start, collector, international_plan, voice_mail_plan, count(*)::BIGINT AS accounts,
       count(*) FILTER (WHERE churned)::BIGINT AS churners, count(*) FILTER (WHERE churned) / count(*) AS churn_rate
FROM w GROUP BY ALL
"""


def backtest(scored: DataFrame, by: list[str]) -> DataFrame:
    """Counts, precision, recall and exact AUC of ``score`` against ``label`` per group."""
    predicted = scored.withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    counts = metrics.confusion_counts(predicted, by=by)
    areas = metrics.auc_score(scored, by=by).select(*by, "auc_score")

    def share(of: str, other: str):
        return F.coalesce(F.try_divide(F.col(of).cast("double"), F.col(of) + F.col(other)), F.lit(0.0))

    return counts.join(areas, by).select(
        *by,
        F.expr("tp + fn + tn + fp").alias("accounts"),
        F.expr("tp + fn").alias("churners"),
        "tp", "fn", "tn", "fp",
        share("tp", "fp").alias("precision"),
        share("tp", "fn").alias("recall"),
        "auc_score",
    )


def live_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well live scores foretold cancellations, week by week, apart for
    accounts whose labels the model has seen. The scored account-weeks are
    written to the lake first, as each measure reads them."""
    scored = scored_account_weeks(spark, data_dir).join(training_accounts(spark, data_dir), KEY, "left").select(
        KEY,
        "week_start",
        F.coalesce("in_training", F.lit(False)).alias("in_training"),
        F.col("churned").cast("double").alias("label"),
        F.col("probability").alias("score"),
    )
    out = lake.workspace(spark, "scored_account_weeks", data_dir)
    lake.write_table(scored, out)
    return backtest(lake.read_lake(spark, out), ["week_start", "in_training"])


# Outcomes known by then train a new model; newer snapshots test it.
RETRAINING_CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def retrain(spark: SparkSession, data_dir: str, output: str, cutoff: dt.datetime = RETRAINING_CUTOFF) -> str:
    """Fit the churn model anew on account-weeks whose outcome was known at
    ``cutoff``, and compare it with the current model on those since.

    The new model and the comparison are saved as a run in ``output``; the
    current model stays in place. Returns the run folder.
    """
    at = F.lit(cutoff)
    weeks = prepare_features(account_weeks(spark, data_dir), KEY, ["snapshot_at", "churned"])
    weeks = weeks.withColumn("label", F.col("churned").cast("double"))
    known = weeks.where(F.expr(f"snapshot_at + {HORIZON}") < at)
    newer = weeks.where(F.col("snapshot_at") >= at).join(training_accounts(spark, data_dir), KEY, "left")
    newer = newer.withColumn("in_training", F.coalesce("in_training", F.lit(False)))
    current = saved_model(spark, data_dir)

    def compare(retrained) -> DataFrame:
        test = lake.pinned(newer)
        scores = None
        for name, model in (("current", current), ("retrained", retrained)):
            scored = model.transform(test).select(F.lit(name).alias("model"), "in_training", "label", ml.churn_probability().alias("score"))
            scores = scored if scores is None else scores.unionByName(scored)
        return model_comparison(lake.pinned(scores), ["model", "in_training"])

    return save_run(spark, fit_on(known, churn_pipeline(), "label"), output, compare)


def model_comparison(scores: DataFrame, by: list[str]) -> DataFrame:
    """Rows, churners, weighted F1 and exact AUC of ``score`` per group."""
    report = metrics.metrics_report(scores.withColumn("prediction", (F.col("score") > 0.5).cast("double")), by=by)
    areas = metrics.auc_score(scores, by=by).select(*by, "auc_score")
    return report.join(areas, by).select(
        *by, F.expr("tp + fn + tn + fp").alias("test_rows"), F.expr("tp + fn").alias("churners"), "weighted_f1", "auc_score"
    )


def churn_model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current churn model against one retrained on live accounts."""
    run = retrain(spark, data_dir, lake.workspace(spark, "churn_model_retrained", data_dir))
    return spark.read.parquet(f"{run}/metrics")


CHARGES = [f"total_{p}_charge" for p in PERIODS]


def cancellation_cost_by_reason(spark: SparkSession, data_dir: str, rare_percent: int = 1) -> DataFrame:
    """Monthly charges lost by month and reason of an account's first notice.

    An account's charge comes from its last complete snapshot before the
    notice. Reasons given in fewer than ``rare_percent`` per cent of the notices
    are summed up as 'other'.
    """
    notices = read_table(spark, data_dir, "cancellations").where(F.col(KEY).isNotNull())
    first = notices.groupBy(KEY).agg(F.min(F.struct("notice_at", "notice_id", "reason")).alias("n")).select(
        KEY, F.col("n.notice_at").alias("notice_at"), F.lower(F.trim("n.reason")).alias("reason")
    )
    complete = read_table(spark, data_dir, "account_snapshots").dropna(subset=CHARGES)
    before = complete.join(first.select(KEY, "notice_at"), KEY).where("snapshot_at <= notice_at")
    charges = latest_per_account(before, CHARGES).select(KEY, sum(F.col(c) for c in CHARGES).alias("charge"))
    month = F.trunc(utc_day("notice_at"), "month").alias("month")
    costs = first.join(charges, KEY, "left").groupBy(month, "reason").agg(
        F.count(F.lit(1)).alias("accounts"), F.count("charge").alias("priced_accounts"), F.sum("charge").alias("lost_charge")
    )
    costs = lake.pinned(costs)
    total = costs.agg(F.sum("accounts")).first()[0] or 0
    common = costs.where("reason IS NOT NULL").groupBy("reason").agg(F.sum("accounts").alias("n"))
    common = common.where(F.col("n") * 100 >= rare_percent * total).select("reason", F.lit(True).alias("common"))
    named = F.when(F.col("reason").isNull() | F.col("common"), F.col("reason")).otherwise(F.lit("other"))
    return costs.join(common, "reason", "left").groupBy("month", named.alias("reason")).agg(
        *[F.sum(c).alias(c) for c in ("accounts", "priced_accounts", "lost_charge")]
    )


CANCELLATION_COST_SQL = f"""
WITH f AS (
  SELECT account_id, notice_at, lower(trim(reason, ' ')) AS reason FROM cancellations WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY notice_at, notice_id) = 1),
c AS (
  SELECT s.account_id, {" + ".join(CHARGES)} AS charge
  FROM account_snapshots s JOIN f ON s.account_id = f.account_id AND snapshot_at <= notice_at
  WHERE {" AND ".join(f"{x} IS NOT NULL" for x in CHARGES)}
  QUALIFY row_number() OVER (PARTITION BY s.account_id ORDER BY snapshot_at DESC, received_at DESC, snapshot_id DESC) = 1),
r AS (SELECT *, count(*) OVER (PARTITION BY reason) AS n, count(*) OVER () AS total FROM f)
SELECT CAST(date_trunc('month', timezone('UTC', notice_at)) AS DATE) AS month,
       CASE WHEN reason IS NULL OR 100 * n >= total THEN reason ELSE 'other' END AS reason,
       count(*)::BIGINT AS accounts, count(charge)::BIGINT AS priced_accounts, sum(charge) AS lost_charge
FROM r LEFT JOIN c USING (account_id) GROUP BY ALL
"""
