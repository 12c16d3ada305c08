"""Model fitting, scoring, comparison and tuning jobs.

Every model trains on prepared training rows and is scored on prepared
final-test rows. Feature coding is learned from training rows only. Fitted
models stay in memory unless a job saves them; scores come back as
DataFrames and metrics are computed with grouped aggregations.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.functions.columns import KEY, LABEL, PREPARED_FEATURES
from retention.operators import features as fc
from retention.operators import metrics
from retention.operators import models as ml
from retention.operators import sampling
from retention.operators.profiling import round_doubles
from retention.plans.data_quality import PREPARED_SQL
from retention.plans.sampling import SEED, prepared_test, prepared_train
from retention.sources import lake

FOLDS = 5


def _bounded_result(result: DataFrame, *cached: DataFrame) -> DataFrame:
    """Materialise a result bounded by models, folds or metrics, then
    release the frames cached to compute it."""
    try:
        local = result.collect()
        return result.sparkSession.createDataFrame(local, result.schema)
    finally:
        for df in cached:
            df.unpersist()


def fit_on(train: DataFrame, estimator, label: str = LABEL):
    """Fit on training rows that are prepared once, however often the
    estimator reads them."""
    train = ml.with_label(train, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(train)
    finally:
        train.unpersist()


def with_coding(estimator) -> Pipeline:
    """Feature coding and ``estimator`` as one; both learn from training rows."""
    return Pipeline(stages=[*fc.coding_stages(), estimator])


def vectorized(spark: SparkSession, data_dir: str, many_fits: bool = False):
    """Prepared train and test rows with ``features`` and
    ``indexed_features``; the coding is fitted on training rows."""
    train, test = prepared_train(spark, data_dir, many_fits), prepared_test(spark, data_dir)
    coding = fc.fit_coding(train)
    return coding.transform(ml.with_label(train)), coding.transform(ml.with_label(test)), coding


def feature_vectorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors and indexed vectors of both files, learned on train."""
    train, test, _ = vectorized(spark, data_dir)
    out = train.select(F.lit("train").alias("file"), "*").unionByName(test.select(F.lit("test").alias("file"), "*"))
    return fc.as_arrays(out, "features", "indexed_features").select(
        "file", KEY, "features", "label", "indexed_features"
    )


def _flags_frame(df: DataFrame) -> DataFrame:
    return fc.assembled_with_flags(ml.with_label(df))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-2 Gini tree (flags categorical) fitted on all prepared training
    rows; scores every prepared test row."""
    model = fit_on(_flags_frame(prepared_train(spark, data_dir)), ml.decision_tree(), "label")
    return ml.scored(model.transform(_flags_frame(prepared_test(spark, data_dir))))


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The depth-2 tree's nodes with feature names, thresholds and shares."""
    model = fit_on(_flags_frame(prepared_train(spark, data_dir)), ml.decision_tree(), "label")
    return ml.tree_nodes(spark, model, PREPARED_FEATURES)


def shallow_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten depth-2 trees on balanced training rows; scores the test rows."""
    balanced = sampling.balance(prepared_train(spark, data_dir), LABEL, SEED)
    model = fit_on(_flags_frame(balanced), ml.random_forest(trees=10, depth=2), "label")
    return ml.scored(model.transform(_flags_frame(prepared_test(spark, data_dir))))


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on the 13 prepared features."""
    train = fc.assembler().transform(ml.with_label(prepared_train(spark, data_dir)))
    test = fc.assembler().transform(ml.with_label(prepared_test(spark, data_dir)))
    return ml.scored(ml.naive_bayes().fit(train).transform(test))


def _nb_weights_sql() -> str:
    sums = ", ".join(f"sum({c}) AS s_{i}" for i, c in enumerate(PREPARED_FEATURES))
    total = " + ".join(f"s_{i}" for i in range(len(PREPARED_FEATURES)))
    weights = ", ".join(
        f"ln((s_{i} + 1) / ({total} + {len(PREPARED_FEATURES)})) AS w_{i}" for i in range(len(PREPARED_FEATURES))
    )
    return f"""
cls AS (SELECT churn AS c, count(*) AS n, {sums} FROM tr GROUP BY churn),
w AS (SELECT c, ln((n + 1) / ((SELECT count(*) FROM tr) + 2)) AS prior, {weights} FROM cls)"""


def _nb_score_sql(cls: float) -> str:
    terms = " + ".join(f"te.{c} * w.w_{i}" for i, c in enumerate(PREPARED_FEATURES))
    return f"(SELECT prior + {terms} FROM w WHERE w.c = {cls})"


NAIVE_BAYES_SQL = f"""
WITH p AS ({PREPARED_SQL}),
tr AS (SELECT * FROM p WHERE file = 'train'),
te AS (SELECT * FROM p WHERE file = 'test'),
{_nb_weights_sql()},
s AS (SELECT te.account_id, te.churn AS label, {_nb_score_sql(0.0)} AS s0, {_nb_score_sql(1.0)} AS s1 FROM te)
SELECT account_id, 1 / (1 + exp(s0 - s1)) AS probability,
       CASE WHEN 1 / (1 + exp(s0 - s1)) > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction, label
FROM s
"""


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default forest (20 trees, depth 5) on indexed training vectors."""
    model = fit_on(prepared_train(spark, data_dir), with_coding(ml.random_forest("indexed_features")))
    return ml.scored(model.transform(ml.with_label(prepared_test(spark, data_dir))))


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default boosting (20 rounds, depth 5, step 0.1) on indexed vectors."""
    model = fit_on(prepared_train(spark, data_dir), with_coding(ml.boosted_trees("indexed_features")))
    return ml.scored(model.transform(ml.with_label(prepared_test(spark, data_dir))))


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear hinge-loss classifier on standardised prepared features."""
    train = fc.assembler().transform(ml.with_label(prepared_train(spark, data_dir)))
    test = fc.assembler().transform(ml.with_label(prepared_test(spark, data_dir)))
    return ml.margins(ml.linear_svm().fit(train).transform(test))


def _named_outputs(estimator, prefix: str):
    return estimator.setPredictionCol(f"{prefix}_prediction").setRawPredictionCol(f"{prefix}_raw")


def voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority vote of the depth-2 tree, boosted trees and linear SVM.

    The three models are applied one after another to the same rows, so
    every test row keeps its own votes even when account_ids repeat.
    """
    train, test, _ = vectorized(spark, data_dir)
    train, test = fc.with_binary_flags(train), fc.with_binary_flags(test)
    tree = _named_outputs(ml.decision_tree(), "tree").setProbabilityCol("tree_probability").fit(train)
    gbt = _named_outputs(ml.boosted_trees("indexed_features"), "gbt").setProbabilityCol("gbt_probability").fit(train)
    svm = _named_outputs(ml.linear_svm(), "svm").fit(train)
    scored = svm.transform(gbt.transform(tree.transform(test)))
    tree_vote = (ml.churn_probability("tree_probability") > 0.5).cast("int")
    gbt_vote = (ml.churn_probability("gbt_probability") > 0.5).cast("int")
    svm_vote = (F.col("svm_prediction") == 1.0).cast("int")
    votes = tree_vote + gbt_vote + svm_vote
    return scored.select(
        KEY,
        votes.alias("votes"),
        F.when(votes >= 2, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        "label",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-decrease importance of each feature in the default forest."""
    model = fit_on(prepared_train(spark, data_dir), with_coding(ml.random_forest("indexed_features")))
    return ml.importances(spark, model.stages[-1], PREPARED_FEATURES)


def tree_split_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of training rows, depth-2 tree, holdout metrics.

    The tree's splits, with feature names, are written beside the metrics.
    """
    fit, holdout = sampling.split(prepared_train(spark, data_dir), 0.8, SEED)
    model = ml.decision_tree().fit(_flags_frame(fit))
    out = lake.workspace(spark, "tree_split_evaluation", data_dir)
    lake.write_table(ml.tree_nodes(spark, model, PREPARED_FEATURES), f"{out}/tree_rules")
    return metrics.metrics_long(ml.scored(model.transform(_flags_frame(holdout))))


def balanced_forest_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split, balance the fitting part, ten depth-2 trees, holdout metrics."""
    fit, holdout = sampling.split(prepared_train(spark, data_dir), 0.8, SEED)
    balanced = sampling.balance(fit, LABEL, SEED)
    model = ml.random_forest(trees=10, depth=2).fit(_flags_frame(balanced))
    return metrics.metrics_long(ml.scored(model.transform(_flags_frame(holdout))))


def balanced_vectorized(spark: SparkSession, data_dir: str):
    """Balanced training vectors (coding learned on all training rows) and
    all test vectors."""
    train, test = prepared_train(spark, data_dir), prepared_test(spark, data_dir)
    coding = fc.fit_coding(train)
    balanced = sampling.balance(train, LABEL, SEED)
    return coding.transform(ml.with_label(balanced)), coding.transform(ml.with_label(test))


def naive_bayes_training_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes scored on the same balanced rows it was fitted on."""
    balanced, _ = balanced_vectorized(spark, data_dir)
    balanced = balanced.persist(StorageLevel.MEMORY_AND_DISK)
    model = ml.naive_bayes("indexed_features").fit(balanced)
    return _bounded_result(metrics.metrics_long(ml.scored(model.transform(balanced))), balanced)


def three_models(prefix_names: bool = False) -> list[tuple[str, object]]:
    """The project's three compared models on indexed feature vectors."""
    names = ("NB", "RF", "GBT") if prefix_names else ("Naive Bayes", "Random Forest", "Gradient Boosted Tree")
    return [
        (names[0], ml.naive_bayes("indexed_features")),
        (names[1], ml.random_forest("indexed_features")),
        (names[2], ml.boosted_trees("indexed_features")),
    ]


def _scored_by_model(models, train: DataFrame, test: DataFrame) -> DataFrame:
    parts = None
    for name, est in models:
        s = ml.scored(est.fit(train).transform(test)).select(F.lit(name).alias("model"), "*")
        parts = s if parts is None else parts.unionByName(s)
    return parts


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of each model fitted on balanced training rows."""
    train, test = balanced_vectorized(spark, data_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    s = _scored_by_model(three_models(), train, test)
    report = metrics.metrics_report(s, by=["model"]).select(
        "model", "accuracy", (F.col("tp") + F.col("fn") + F.col("tn") + F.col("fp")).cast("bigint").alias("test_rows")
    )
    return _bounded_result(report, train)


def roc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points, exact AUC and hard-prediction AUC of the three models.

    Every row is scored once per model; points and areas come from the totals
    per score."""
    train, test = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in balanced_vectorized(spark, data_dir))
    scores = _scored_by_model(three_models(), train, test)
    totals = lake.pinned(metrics.score_totals(scores, "probability", "label", ["model"]))
    for df in (train, test):
        df.unpersist()
    points = metrics.roc_points(totals, ["model"]).select("model", "threshold", "fpr", "tpr")
    areas = metrics.auc_from_totals(totals, ["model"]).select("model", "auc_score")
    hard = metrics.auc_hard_from_totals(totals, ["model"])
    # areas and hard hold one row per model: bounded broadcasts.
    return points.join(F.broadcast(areas), "model").join(F.broadcast(hard), "model")


def f1_evaluator() -> MulticlassClassificationEvaluator:
    """Weighted F1 of the hard predictions (0.0 where undefined)."""
    return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")


def with_folds(df: DataFrame, k: int = FOLDS) -> DataFrame:
    """What cross-validation reads of training vectors, with each row's ``fold``."""
    return df.select(KEY, "label", "indexed_features").withColumn("fold", sampling.fold_column(k, SEED))


# The small jobs of one fit leave most cores idle, so several run at once. Each
# holds a copy of its training rows: the more rows, the fewer fits.
TASKS_AT_ONCE, MOST_FITS_AT_ONCE = 48, 12


def fits_at_once(tasks: int) -> int:
    """Fits that run side by side when each stage of one has ``tasks`` tasks."""
    return min(MOST_FITS_AT_ONCE, max(2, TASKS_AT_ONCE // tasks))


@dataclass
class Validated:
    """One estimator's cross-validation, by parameter set in the order given."""

    sub_models: list[list]  # per fold, a model for each parameter set
    means: list[float]
    best: int
    best_model: object


def cross_validated(train: DataFrame, searches: dict[str, tuple[object, list[dict]]], k: int = FOLDS) -> dict[str, Validated]:
    """k-fold cross-validation of several estimators, each with its parameter
    sets, on the ``fold`` column of the persisted ``train``.

    Every parameter set is fitted without each fold in turn and scored on it by
    weighted F1. The set with the best mean (ties: the first) is refitted on all
    rows. Fits of all estimators, sets and folds run side by side, and so does
    the refit of an estimator with a single set, as there is nothing to choose.
    """
    # This also fills the cache once, before many fits ask for it.
    filled = {r["fold"] for r in train.groupBy("fold").count().collect()}
    if len(filled) < k:
        raise ValueError(f"no training rows in folds {sorted(set(range(k)) - filled)}")

    def fold_fit(estimator, params: dict, fold: int):
        model = estimator.fit(train.where(F.col("fold") != fold), params)
        return model, f1_evaluator().evaluate(model.transform(train.where(F.col("fold") == fold)))

    with ThreadPoolExecutor(fits_at_once(train.rdd.getNumPartitions())) as pool:

        def start(work, *args):
            return pool.submit(inheritable_thread_target(train.sparkSession)(work), *args)

        # The last estimators take longest, so they begin first.
        refits, fits = {}, {}
        for name, (est, grid) in reversed(searches.items()):
            if len(grid) == 1:
                refits[name] = start(est.fit, train, grid[0])
            fits[name] = [[start(fold_fit, est, params, fold) for params in grid] for fold in range(k)]
        done = {name: [[fit.result() for fit in fold] for fold in folds] for name, folds in fits.items()}
        means = {name: [sum(f1 for _, f1 in of_set) / k for of_set in zip(*folds)] for name, folds in done.items()}
        best = {name: max(range(len(m)), key=lambda i: (m[i], -i)) for name, m in means.items()}
        for name, (est, grid) in reversed(searches.items()):
            if name not in refits:
                refits[name] = start(est.fit, train, grid[best[name]])
        return {
            name: Validated([[m for m, _ in fold] for fold in done[name]], means[name], best[name], refits[name].result())
            for name in searches
        }


def _without_grid(models) -> dict[str, tuple[object, list[dict]]]:
    return {name: (est, [{}]) for name, est in models}


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold weighted F1 of NB, RF and GBT on training vectors.

    Folds are assigned per account by key hash, the same for every model;
    each model is refitted on all training rows after its folds.
    """
    train, _, _ = vectorized(spark, data_dir, many_fits=True)
    train = with_folds(train).persist(StorageLevel.MEMORY_AND_DISK)
    held_out = None
    for name, validated in cross_validated(train, _without_grid(three_models(prefix_names=True))).items():
        for fold, (sub,) in enumerate(validated.sub_models):
            s = ml.scored(sub.transform(train.where(F.col("fold") == fold)))
            s = s.select(F.lit(name).alias("model"), F.lit(fold).alias("fold"), "*")
            held_out = s if held_out is None else held_out.unionByName(s)
    report = metrics.metrics_report(held_out, by=["model", "fold"]).select(
        "model",
        F.col("fold").cast("int"),
        (F.col("tp") + F.col("fn") + F.col("tn") + F.col("fp")).cast("bigint").alias("held_out_rows"),
        "weighted_f1",
    )
    return _bounded_result(report, train)


_COMPARISON_METRICS = [
    ("under_roc", "auc_hard"),
    ("accuracy", "accuracy"),
    ("f1", "weighted_f1"),
    ("w_precision", "weighted_precision"),
    ("w_recall", "weighted_recall"),
]


def compare_models(train: DataFrame, test: DataFrame, digits: int = 3) -> DataFrame:
    """Cross-validate each model, refit, and report train and test metrics.

    Scores of all models on both splits are unioned and evaluated in one
    grouped aggregation.
    """
    train = with_folds(train).persist(StorageLevel.MEMORY_AND_DISK)
    parts = None
    for name, validated in cross_validated(train, _without_grid(three_models(prefix_names=True))).items():
        for split, df in (("train", train), ("test", test)):
            s = ml.scored(validated.best_model.transform(df)).select(F.lit(name).alias("classifier"), F.lit(split).alias("split"), "*")
            parts = s if parts is None else parts.unionByName(s)
    report = metrics.metrics_report(parts, by=["classifier", "split"]).withColumn("auc_hard", metrics.auc_hard_column())
    cols = []
    for out, src in _COMPARISON_METRICS:
        for split in ("train", "test"):
            cols.append(F.max(F.when(F.col("split") == split, F.col(src))).alias(f"{out}_{split}"))
    return _bounded_result(round_doubles(report.groupBy("classifier").agg(*cols), digits), train)


def cv_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated NB, RF and GBT compared on train and test metrics."""
    train, test, _ = vectorized(spark, data_dir, many_fits=True)
    return compare_models(train, test)


def balancing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model comparison on original and on class-balanced training rows,
    against the same test rows. The balanced set is drawn once."""
    train, test = prepared_train(spark, data_dir, many_fits=True), prepared_test(spark, data_dir)
    coding = fc.fit_coding(train)
    vec_test = coding.transform(ml.with_label(test)).persist(StorageLevel.MEMORY_AND_DISK)
    original = coding.transform(ml.with_label(train))
    balanced = coding.transform(ml.with_label(sampling.balance(train, LABEL, SEED)))
    both = compare_models(original, vec_test).select(F.lit("original").alias("training_set"), "*").unionByName(
        compare_models(balanced, vec_test).select(F.lit("balanced").alias("training_set"), "*")
    )
    return _bounded_result(both, vec_test)


def _grids():
    nb = ml.naive_bayes("indexed_features")
    rf = ml.random_forest("indexed_features")
    gbt = ml.boosted_trees("indexed_features")
    return [
        ("NB", nb, ParamGridBuilder().addGrid(nb.smoothing, [0.5, 1.0, 2.0]).build()),
        ("RF", rf, ParamGridBuilder().addGrid(rf.numTrees, [20, 50]).addGrid(rf.maxDepth, [5, 8]).build()),
        ("GBT", gbt, ParamGridBuilder().addGrid(gbt.maxIter, [20, 50]).addGrid(gbt.maxDepth, [3, 5]).build()),
    ]


def _param_text(param_map) -> str:
    items = sorted((p.name, v) for p, v in param_map.items())
    return ";".join(f"{n}={v}" for n, v in items)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model grid search by mean 5-fold weighted F1, best set refitted
    on all training rows and scored on the test rows."""
    train, test, _ = vectorized(spark, data_dir, many_fits=True)
    train = with_folds(train).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    tests = None
    searches = {name: (est, grid) for name, est, grid in _grids()}
    for name, validated in cross_validated(train, searches).items():
        for i, pm in enumerate(searches[name][1]):
            rows.append((name, _param_text(pm), validated.means[i], i == validated.best))
        s = ml.scored(validated.best_model.transform(test)).select(F.lit(name).alias("model"), "*")
        tests = s if tests is None else tests.unionByName(s)
    test_f1 = metrics.metrics_report(tests, by=["model"]).select("model", F.col("weighted_f1").alias("test_f1"))
    table = spark.createDataFrame(rows, "model string, params string, mean_f1 double, is_best boolean")
    # One row per model on the right: a bounded broadcast.
    joined = table.join(F.broadcast(test_f1), "model", "left")
    result = joined.select(
        "model", "params", "mean_f1", "is_best", F.when(F.col("is_best"), F.col("test_f1")).alias("test_f1")
    )
    return _bounded_result(result, train)


CATEGORIES = ["income_band", "dwelling"]
ENRICHED_FEATURES = PREPARED_FEATURES + ["age_code", "household_code", *[f"{c}_code" for c in CATEGORIES]]


def category_coding() -> Pipeline:
    """Codes vendor categories alphabetically. Values first seen in test rows
    share an extra code; a missing value is coded -1, apart from all real ones."""
    known = [
        StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORIES
    ]
    codes = ", ".join(f"if({c} is null, -1D, {c}_index) AS {c}_code" for c in CATEGORIES)
    return Pipeline(stages=[*known, SQLTransformer(statement=f"SELECT *, {codes} FROM __THIS__")])


def _enriched_frame(df: DataFrame, vendor: DataFrame) -> DataFrame:
    """Prepared rows with vendor attributes; a missing number is coded -1,
    below every real value."""
    joined = df.join(vendor.drop("as_of"), KEY, "left")
    return joined.withColumns(
        {
            "age_code": F.coalesce(F.col("age").cast("double"), F.lit(-1.0)),
            "household_code": F.coalesce(F.col("household_size").cast("double"), F.lit(-1.0)),
        }
    )


def enriched_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with and without vendor household features, scored on
    the same test rows."""
    from retention.plans.feeds import vendor_choice
    from retention.sources.tables import read_table

    train = ml.with_label(prepared_train(spark, data_dir))
    test = ml.with_label(prepared_test(spark, data_dir))
    vendor = vendor_choice(read_table(spark, data_dir, "demographics"))
    sets = {
        "base": (Pipeline(stages=[fc.assembler(), ml.boosted_trees()]), train, test),
        "enriched": (
            Pipeline(stages=[category_coding(), fc.assembler(ENRICHED_FEATURES), ml.boosted_trees()]),
            _enriched_frame(train, vendor),
            _enriched_frame(test, vendor),
        ),
    }
    parts = None
    for name, (pipeline, tr, te) in sets.items():
        s = ml.scored(fit_on(tr, pipeline, "label").transform(te)).select(F.lit(name).alias("feature_set"), "*")
        parts = s if parts is None else parts.unionByName(s)
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
    report = metrics.metrics_report(parts, by=["feature_set"])
    auc = metrics.auc_score(parts.withColumnRenamed("probability", "score"), by=["feature_set"])
    result = report.join(auc, "feature_set").select(
        "feature_set",
        (F.col("tp") + F.col("fn") + F.col("tn") + F.col("fp")).cast("bigint").alias("test_rows"),
        "accuracy",
        "weighted_f1",
        "auc_score",
    )
    return _bounded_result(result, parts)
