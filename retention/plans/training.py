"""The production churn model: training entry point and batch scoring.

``churn_model_training`` prepares the training export, splits it 80/20 by
account, fits one pipeline holding the feature coding and boosted trees on
the fitting part, saves it and writes its holdout metrics. Each run writes
into a new numbered folder and marks it committed only when the model and
the metrics are both written, so readers never see a mix of two runs.

Run from the command line::

    python -m retention.plans.training --input <data folder> --output <model folder>
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retention.functions.columns import KEY, PREPARED_FEATURES, usable_condition
from retention.operators import metrics
from retention.operators import models as ml
from retention.operators import sampling
from retention.operators.preparation import prepare_features
from retention.operators.snapshots import latest_per_account, utc_week, valid_versions
from retention.plans.modelling import fit_on, with_coding
from retention.plans.sampling import SEED, prepared_test, prepared_train
from retention.sources import lake
from retention.sources.tables import read_table

COMMIT_MARKER = "_COMMITTED"


def churn_pipeline() -> Pipeline:
    """Feature coding and boosted trees as one estimator."""
    return with_coding(ml.boosted_trees("indexed_features"))


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """tp, fn, tn, fp, accuracy, weighted F1 and exact AUC as (metric, value)."""
    names = ["tp", "fn", "tn", "fp", "accuracy", "weighted_f1"]
    report = metrics.metrics_report(scored).select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
        ).alias("m")
    ).select("m.*")
    auc = metrics.auc_score(scored.withColumnRenamed("probability", "score")).select(
        F.lit("auc_score").alias("metric"), F.col("auc_score").alias("value")
    )
    return report.unionByName(auc)


def _mark_committed(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMMIT_MARKER}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(path, True).close()


def committed_runs(spark: SparkSession, output: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(output)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    runs = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("run=") and fs.exists(status.getPath().suffix(f"/{COMMIT_MARKER}")):
            runs.append(int(name[4:]))
    return sorted(runs)


def latest_run(spark: SparkSession, output: str) -> str | None:
    runs = committed_runs(spark, output)
    return f"{output}/run={runs[-1]}" if runs else None


def train_model(spark: SparkSession, data_dir: str, output: str) -> str:
    """Fit, save and evaluate the churn model; returns the run folder."""
    fit, holdout = sampling.split(ml.with_label(prepared_train(spark, data_dir)), 0.8, SEED)

    def evaluate(model: PipelineModel) -> DataFrame:
        # Each holdout row is scored once for all metrics.
        return holdout_metrics(lake.pinned(ml.scored(model.transform(holdout))))

    return save_run(spark, fit_on(fit, churn_pipeline(), "label"), output, evaluate)


def save_run(spark: SparkSession, model: PipelineModel, output: str, evaluate: Callable[[PipelineModel], DataFrame]) -> str:
    """Save a model and its evaluation as the next run; returns the run folder."""
    runs = committed_runs(spark, output)
    run = f"{output}/run={(runs[-1] + 1) if runs else 0}"
    model.write().overwrite().save(f"{run}/model")
    evaluate(PipelineModel.load(f"{run}/model")).write.mode("overwrite").parquet(f"{run}/metrics")
    _mark_committed(spark, run)
    return run


def model_folder(spark: SparkSession, data_dir: str) -> str:
    return lake.workspace(spark, "churn_model", data_dir)


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn model into the session's work folder and return its
    holdout metrics."""
    run = train_model(spark, data_dir, model_folder(spark, data_dir))
    return spark.read.parquet(f"{run}/metrics")


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The newest committed churn model, trained first if there is none."""
    return saved_run(spark, data_dir)[1]


def saved_run(spark: SparkSession, data_dir: str) -> tuple[int, PipelineModel]:
    """The newest committed churn model with the number of its run."""
    folder = model_folder(spark, data_dir)
    run = latest_run(spark, folder) or train_model(spark, data_dir, folder)
    return int(run.rsplit("=", 1)[1]), PipelineModel.load(f"{run}/model")


def score_rows(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """account_id, churn probability and prediction (probability > 0.5)."""
    p = ml.churn_probability()
    return model.transform(prepared).select(
        KEY, p.alias("probability"), F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction")
    )


def batch_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every prepared final-test row with the saved model and replace
    the scores table."""
    model = saved_model(spark, data_dir)
    scores = ml.scored(model.transform(ml.with_label(prepared_test(spark, data_dir))))
    out = lake.workspace(spark, "churn_scores", data_dir)
    lake.write_table(scores, out)
    return lake.read_lake(spark, out)


def scored_latest_snapshots(spark: SparkSession, data_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Each account's latest snapshot, prepared and scored; accounts whose
    latest snapshot is unusable are left out."""
    model = model or saved_model(spark, data_dir)
    latest = latest_per_account(read_table(spark, data_dir, "account_snapshots"), PREPARED_FEATURES)
    return score_rows(model, prepare_features(latest.where(usable_condition())))


def top_accounts(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest probabilities, ties by smaller account_id.

    The ordered limit runs as a per-partition top-k and a final merge of at
    most k rows per partition.
    """
    order = [F.desc("probability"), F.asc(KEY)]
    top = scores.orderBy(*order).limit(k)
    # At most k rows remain here.
    return top.select(KEY, "probability", F.row_number().over(Window.orderBy(*order)).alias("rank"))


def retention_targets(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The accounts most likely to churn, from their latest snapshots."""
    return top_accounts(scored_latest_snapshots(spark, data_dir), k)


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared training rows the churn model did not see (its 20%)."""
    _, holdout = sampling.split(ml.with_label(prepared_train(spark, data_dir)), 0.8, SEED)
    return holdout


def calibration_bands(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Predicted against observed churn per equal-width probability band."""
    band = F.least(F.lit(bands - 1), F.floor(F.col("probability") * F.lit(float(bands)))).cast("int")
    return (
        scored.groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("probability").alias("mean_probability"),
            F.avg("label").alias("observed_rate"),
        )
        .select(
            "band",
            (F.col("band") / F.lit(float(bands))).alias("lower"),
            ((F.col("band") + 1) / F.lit(float(bands))).alias("upper"),
            F.col("rows").cast("bigint"),
            "mean_probability",
            "observed_rate",
            (F.col("observed_rate") - F.col("mean_probability")).alias("gap"),
        )
    )


def churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the saved model's probabilities match observed churn on its
    own holdout, per tenth of the probability range."""
    model = saved_model(spark, data_dir)
    return calibration_bands(ml.scored(model.transform(holdout_rows(spark, data_dir))))


def live_score_drift(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Weekly distribution of live churn probabilities and its population
    stability index against the first week of the feed.

    Every valid snapshot version (latest received per account and
    snapshot_at) with usable features is scored; weeks start on Monday,
    UTC.
    """
    from retention.streaming.snapshot_stream import score_snapshots

    model = saved_model(spark, data_dir)
    snapshots = valid_versions(read_table(spark, data_dir, "account_snapshots"))
    scored = score_snapshots(model, snapshots, ["snapshot_at"])
    b = F.least(F.lit(bins - 1), F.floor(F.col("probability") * F.lit(float(bins)))).cast("int")
    counts = scored.groupBy(utc_week("snapshot_at").alias("week"), b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("probability").alias("p")
    )
    # counts holds weeks x bins rows, so the windows below run on a small table.
    # It is kept, as they use it several times and scoring is the costly part.
    lake.shared_root(spark)
    counts = counts.checkpoint()
    per_week = Window.partitionBy("week")
    shares = counts.withColumns(
        {"rows": F.sum("n").over(per_week), "mass": F.sum("p").over(per_week)}
    ).withColumn("share", F.col("n") / F.col("rows"))
    first_week = shares.agg(F.min("week").alias("week")).join(shares, "week").select(
        "bin", F.col("share").alias("first_share")
    )
    weeks = shares.select("week", "rows", "mass").distinct()
    cells = weeks.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = (
        cells.join(shares.select("week", "bin", "share"), ["week", "bin"], "left")
        .join(F.broadcast(first_week), "bin", "left")
        .fillna(0.0, subset=["share", "first_share"])
    )
    p_now = F.greatest(F.col("share"), F.lit(0.0001))
    p_first = F.greatest(F.col("first_share"), F.lit(0.0001))
    return full.groupBy("week").agg(
        F.max("rows").cast("bigint").alias("rows"),
        (F.max("mass") / F.max("rows")).alias("mean_probability"),
        F.sum((p_now - p_first) * F.log(p_now / p_first)).alias("psi_vs_first"),
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Train the churn model and write its holdout metrics.")
    parser.add_argument("--input", required=True, help="folder holding churn_train.parquet")
    parser.add_argument("--output", required=True, help="folder for model runs")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("churn-model-training").getOrCreate()
    run = train_model(spark, args.input, args.output)
    print(run)
    return 0


if __name__ == "__main__":
    sys.exit(main())
