"""Evaluation of scored tables.

A scored table has a 0/1 ``label``, a ``prediction`` and, for ranking
metrics, a continuous ``score``. Count-based metrics come from one grouped
aggregation. Curves need running totals by falling score; instead of one
global window (which runs in a single task), distinct scores are sorted by
ranges, and running sums are taken within each range in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.sources import lake

CLASS_NAMES = {0.0: "Non-churn", 1.0: "Churn"}


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, label="label", prediction="prediction", by=()) -> DataFrame:
    """tp, fn, tn, fp (class 1 positive) in one aggregation, per ``by`` group."""
    y = F.col(label) == 1.0
    p = F.col(prediction) == 1.0
    aggs = [
        F.count_if(y & p).alias("tp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(~y & p).alias("fp"),
    ]
    grouped = scored.groupBy(*by) if by else scored
    out = grouped.agg(*aggs)
    return out.select(*by, *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fn", "tn", "fp")])


def confusion_matrix(scored: DataFrame, label="label", prediction="prediction") -> DataFrame:
    """Four cells (true label x predicted), zero cells included."""
    counts = confusion_counts(scored, label, prediction)
    cells = [
        (1.0, 1.0, "tp"),
        (1.0, 0.0, "fn"),
        (0.0, 0.0, "tn"),
        (0.0, 1.0, "fp"),
    ]
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(l).alias("label"),
                        F.lit(p).alias("prediction"),
                        F.col(c).alias("rows"),
                        F.lit(CLASS_NAMES[l]).alias("label_name"),
                    )
                    for l, p, c in cells
                ]
            )
        ).alias("c")
    ).select("c.*")


def metric_columns(tp="tp", fn="fn", tn="tn", fp="fp") -> dict[str, Column]:
    """Per-class, weighted and overall metrics from confusion-count columns."""
    tp, fn, tn, fp = (F.col(c).cast("double") for c in (tp, fn, tn, fp))
    n = tp + fn + tn + fp
    p1, p0 = _ratio(tp, tp + fp), _ratio(tn, tn + fn)
    r1, r0 = _ratio(tp, tp + fn), _ratio(tn, tn + fp)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    return {
        "precision_1": p1,
        "precision_0": p0,
        "recall_1": r1,
        "recall_0": r0,
        "f1_1": f1,
        "f1_0": f0,
        "weighted_precision": _ratio(p1 * s1 + p0 * s0, n),
        "weighted_recall": _ratio(r1 * s1 + r0 * s0, n),
        "weighted_f1": _ratio(f1 * s1 + f0 * s0, n),
        "accuracy": _ratio(tp + tn, n),
    }


def metrics_report(scored: DataFrame, label="label", prediction="prediction", by=()) -> DataFrame:
    """Confusion counts and all metrics in one row per ``by`` group."""
    counts = confusion_counts(scored, label, prediction, by)
    return counts.select(*by, "tp", "fn", "tn", "fp", *[c.alias(n) for n, c in metric_columns().items()])


METRIC_ORDER = [
    "tp", "fn", "tn", "fp",
    "precision_1", "precision_0", "recall_1", "recall_0", "f1_1", "f1_0",
    "weighted_precision", "weighted_recall", "weighted_f1", "accuracy",
]


def metrics_long(scored: DataFrame, label="label", prediction="prediction") -> DataFrame:
    """The report as (metric, value) rows."""
    report = metrics_report(scored, label, prediction)
    return report.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRIC_ORDER]
            )
        ).alias("m")
    ).select("m.*")


def per_class_metrics(scored: DataFrame, label="label", prediction="prediction") -> DataFrame:
    """Support, predicted count, precision, recall and F1 of each class."""
    counts = confusion_counts(scored, label, prediction)
    m = metric_columns()
    rows = []
    for cls, support, predicted, correct in (
        (0.0, F.col("tn") + F.col("fp"), F.col("tn") + F.col("fn"), "0"),
        (1.0, F.col("tp") + F.col("fn"), F.col("tp") + F.col("fp"), "1"),
    ):
        rows.append(
            F.struct(
                F.lit(cls).alias("class"),
                support.cast("bigint").alias("support"),
                predicted.cast("bigint").alias("predicted"),
                m[f"precision_{correct}"].alias("precision"),
                m[f"recall_{correct}"].alias("recall"),
                m[f"f1_{correct}"].alias("f1"),
            )
        )
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def auc_hard_column() -> Column:
    """Mean of both class recalls; NULL when a class has no rows."""
    tp, fn, tn, fp = (F.col(c).cast("double") for c in ("tp", "fn", "tn", "fp"))
    return F.when(
        (tp + fn > 0) & (tn + fp > 0), (tp / (tp + fn) + tn / (tn + fp)) / 2.0
    )


def auc_hard(scored: DataFrame, label="label", prediction="prediction", by=()) -> DataFrame:
    """Area under the ROC curve of hard 0/1 predictions."""
    return confusion_counts(scored, label, prediction, by).select(*by, auc_hard_column().alias("auc_hard"))


def score_totals(
    scored: DataFrame, score="score", label="label", by=(), ranges: int | None = None
) -> DataFrame:
    """Per distinct score: pos, neg, and running totals pos_ge, neg_ge of
    rows scoring at least as high, plus group totals P and N.

    The scored rows are read once, into counts per distinct score. These are
    sorted by ranges (``ranges`` of them, by default as many as the session's
    shuffle partitions) and kept, so running sums go on within each range in
    parallel, offset by the totals of the ranges before it.
    """
    keys = list(by)
    y = F.col(label) == 1.0
    counts = scored.groupBy(*keys, F.col(score).alias("score")).agg(
        F.count_if(y).cast("bigint").alias("pos"), F.count_if(~y).cast("bigint").alias("neg")
    )
    order = [*keys, F.desc("score")]
    dealt = counts.repartitionByRange(ranges, *order) if ranges else counts.repartitionByRange(*order)
    ranged = lake.pinned(dealt).withColumn("_range", F.spark_partition_id())
    # At most one row per range and group that meets it.
    totals = ranged.groupBy(*keys, "_range").agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "_range",
        F.coalesce(F.sum("_pos").over(before), F.lit(0)).alias("_pos_before"),
        F.coalesce(F.sum("_neg").over(before), F.lit(0)).alias("_neg_before"),
        F.sum("_pos").over(whole).alias("P"),
        F.sum("_neg").over(whole).alias("N"),
    )
    running = Window.partitionBy(*keys, "_range").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return ranged.join(offsets, [*keys, "_range"]).select(
        *keys,
        "score",
        "pos",
        "neg",
        (F.col("_pos_before") + F.sum("pos").over(running)).alias("pos_ge"),
        (F.col("_neg_before") + F.sum("neg").over(running)).alias("neg_ge"),
        "P",
        "N",
    )


def auc_hard_from_totals(totals: DataFrame, by=(), threshold: float = 0.5) -> DataFrame:
    """``auc_hard`` of the predictions score > ``threshold``."""
    above = F.col("score") > threshold
    counts = totals.groupBy(*by).agg(
        *[
            F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(name)
            for name, side, c in (("tp", above, "pos"), ("fn", ~above, "pos"), ("fp", above, "neg"), ("tn", ~above, "neg"))
        ]
    )
    return counts.select(*by, auc_hard_column().alias("auc_hard"))


def roc_points(totals: DataFrame, by=()) -> DataFrame:
    """ROC points (threshold, fp, tp, fpr, tpr) plus the (0, 0) origin."""
    by = list(by)
    points = totals.select(
        *by,
        F.col("score").alias("threshold"),
        F.col("neg_ge").alias("fp"),
        F.col("pos_ge").alias("tp"),
        F.try_divide(F.col("neg_ge").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("pos_ge").cast("double"), F.col("P")).alias("tpr"),
    )
    grouped = totals.groupBy(*by) if by else totals
    origin = grouped.agg(F.max("P").alias("P"), F.max("N").alias("N")).select(
        *by,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("bigint").alias("fp"),
        F.lit(0).cast("bigint").alias("tp"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return points.unionByName(origin)


def auc_from_totals(totals: DataFrame, by=()) -> DataFrame:
    """Exact AUC: each negative counts the positives above it, ties half.

    Without ``by`` an empty table still yields one row (NULL area, zero
    counts)."""
    by = list(by)
    grouped = totals.groupBy(*by) if by else totals
    area = F.sum(F.col("neg") * (F.col("pos_ge") - F.col("pos") + F.col("pos") / 2.0))
    out = grouped.agg(
        area.alias("_s"),
        F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
    )
    return out.select(
        *by,
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_s") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc_score"),
        F.col("positives").cast("bigint"),
        F.col("negatives").cast("bigint"),
    )


def auc_score(scored: DataFrame, score="score", label="label", by=(), ranges: int | None = None) -> DataFrame:
    """Exact area under the ROC curve of continuous scores, ties half."""
    return auc_from_totals(score_totals(scored, score, label, by, ranges), by)


def precision_recall(totals: DataFrame) -> DataFrame:
    """Precision and recall at every distinct score threshold."""
    predicted = F.col("pos_ge") + F.col("neg_ge")
    return totals.select(
        F.col("score").alias("threshold"),
        predicted.cast("bigint").alias("predicted"),
        F.col("pos_ge").alias("tp"),
        (F.col("pos_ge") / predicted).alias("precision"),
        F.try_divide(F.col("pos_ge").cast("double"), F.col("P")).alias("recall"),
    )


def lift_table(totals: DataFrame, groups: int = 10) -> DataFrame:
    """Churn rate and lift per score decile (ties share a rank)."""
    n = F.col("P") + F.col("N")
    rank = F.lit(1) + (F.col("pos_ge") + F.col("neg_ge") - F.col("pos") - F.col("neg"))
    decile = F.ceil(F.lit(float(groups)) * rank / n).cast("int")
    return (
        totals.withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.sum(F.col("pos") + F.col("neg")).alias("rows"),
            F.sum("pos").alias("churners"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.first("P").alias("P"),
            F.first(n).alias("n"),
        )
        .select(
            "decile",
            F.col("rows").cast("bigint"),
            F.col("churners").cast("bigint"),
            (F.col("churners") / F.col("rows")).alias("churn_rate"),
            F.when(F.col("P") > 0, (F.col("churners") / F.col("rows")) / (F.col("P") / F.col("n"))).alias("lift"),
            "min_score",
            "max_score",
        )
    )


def binned_auc(
    scored: DataFrame, score="score", label="label", bins: int = 1000, lo: float = 0.0, hi: float = 1.0
) -> DataFrame:
    """AUC from a fixed grid of score bins: one pass, bounded state.

    Rows in one bin count as ties, so the error is bounded by the share of
    positive-negative pairs that fall in the same bin.
    """
    y = F.col(label) == 1.0
    b = F.least(
        F.lit(bins - 1),
        F.greatest(F.lit(0), F.floor(F.lit(float(bins)) * (F.col(score) - F.lit(lo)) / F.lit(hi - lo))),
    ).cast("int")
    per_bin = scored.groupBy(b.alias("bin")).agg(F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))
    # per_bin holds at most ``bins`` rows, so one ordered window is cheap.
    above = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    acc = per_bin.select("pos", "neg", F.coalesce(F.sum("pos").over(above), F.lit(0)).alias("pos_above"))
    area = acc.agg(
        F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("_s"),
        F.coalesce(F.sum("pos"), F.lit(0)).alias("P"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("N"),
    )
    return area.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_s") / (F.col("P").cast("double") * F.col("N"))).alias("auc"),
        F.col("P").cast("bigint").alias("positives"),
        F.col("N").cast("bigint").alias("negatives"),
    )


def segment_report(scored: DataFrame, by: list[str], label="label", prediction="prediction") -> DataFrame:
    """Counts, class-1 precision and recall and accuracy per segment."""
    counts = confusion_counts(scored, label, prediction, by)
    m = metric_columns()
    return counts.select(
        *by,
        (F.col("tp") + F.col("fn") + F.col("tn") + F.col("fp")).cast("bigint").alias("rows"),
        "tp", "fn", "tn", "fp",
        m["precision_1"].alias("precision_1"),
        m["recall_1"].alias("recall_1"),
        m["accuracy"].alias("accuracy"),
    )
