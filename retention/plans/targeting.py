"""Why customers may leave, and groups to design offers for."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retention.functions.columns import KEY, LABEL, PREPARED_FEATURES, usable_condition
from retention.operators import features as fc
from retention.operators import models as ml
from retention.operators.preparation import prepare_features
from retention.operators.snapshots import latest_per_account
from retention.plans.sampling import SEED, prepared_train
from retention.plans.training import saved_model
from retention.sources import lake
from retention.sources.tables import read_table


def typical_values(rows: DataFrame, features: list[str] = PREPARED_FEATURES) -> dict[str, float]:
    """Each feature's lower median: its smallest value with at least half of the rows at or below it."""
    return rows.agg(*[F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").alias(c) for c in features]).first().asDict()


def score_drivers(model: PipelineModel, accounts: DataFrame, typical: dict[str, float]) -> DataFrame:
    """Features that raise an account's churn probability, strongest first.

    A feature's effect is the account's probability less the one that the model
    gives when only that feature has its typical value.
    """
    scored = model.transform(accounts).select(KEY, *PREPARED_FEATURES, ml.churn_probability().alias("own"))
    changed = [
        F.when(
            F.col(c) != typical[c],
            F.struct(
                F.lit(i).alias("place"), F.lit(c).alias("feature"), F.col(c).alias("value"), F.lit(typical[c]).alias("typical_value"),
                *[(F.lit(typical[c]) if x == c else F.col(x)).alias(x) for x in PREPARED_FEATURES],
            ),
        )
        for i, c in enumerate(PREPARED_FEATURES)
    ]
    variants = scored.select(KEY, "own", F.explode(F.array_compact(F.array(*changed))).alias("v")).select(KEY, "own", "v.*")
    effect = F.col("own") - ml.churn_probability()
    effects = model.transform(variants).withColumn("effect", effect).where("effect > 0")
    rank = F.row_number().over(Window.partitionBy(KEY).orderBy(F.desc("effect"), "place"))  # at most one row per feature
    return effects.select(KEY, "feature", "value", "typical_value", F.col("own").alias("probability"), "effect", rank.alias("rank"))


def account_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What raises each live account's predicted churn, written for the agents' CRM."""
    latest = latest_per_account(read_table(spark, data_dir, "account_snapshots"), PREPARED_FEATURES)
    accounts = prepare_features(latest.where(usable_condition()))
    drivers = score_drivers(saved_model(spark, data_dir), accounts, typical_values(prepared_train(spark, data_dir)))
    out = lake.workspace(spark, "account_churn_drivers", data_dir)
    lake.write_table(drivers, out)
    return lake.read_lake(spark, out)


def segments(rows: DataFrame, count: int = 5, features: list[str] = PREPARED_FEATURES) -> DataFrame:
    """Add ``segment``, from 1 for the largest: k-means over features in units of their standard deviation.

    Rows with equal features share a segment. With no more distinct rows than
    ``count``, each is one.
    """
    rows = lake.pinned(rows)
    distinct = rows.select(*features).distinct().limit(count + 1).count()
    if distinct <= count:
        grouped = rows.withColumn("cluster", F.struct(*features))
    else:
        vectors = fc.assembler(features, "unscaled").transform(rows)
        scaled = StandardScaler(inputCol="unscaled", outputCol="scaled").fit(vectors).transform(vectors)
        # Small steps at the end still move rows between segments, so it goes on until none is left.
        model = KMeans(featuresCol="scaled", predictionCol="cluster", k=count, seed=SEED, maxIter=500, tol=1e-9).fit(scaled)
        grouped = model.transform(scaled).drop("unscaled", "scaled")
    sizes = grouped.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    # One row per segment.
    numbered = sizes.select("cluster", F.row_number().over(Window.orderBy(F.desc("n"), "cluster")).alias("segment"))
    return grouped.join(F.broadcast(numbered), "cluster").drop("cluster")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, churn rate and mean features of five groups of customers. Each customer's segment is written to a table."""
    out = lake.workspace(spark, "customer_segments", data_dir)
    lake.write_table(segments(prepared_train(spark, data_dir)), out)
    return lake.read_lake(spark, out).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(LABEL).alias("churn_rate"), *[F.avg(c).alias(c) for c in PREPARED_FEATURES]
    )
