import os
import tempfile

from pyspark.sql import functions as F
from retention.sources.schemas import TRAIN_SCHEMA
from retention.sources.tables import read_csv_export, read_table, snake_case_columns
from tests.conftest import data_dirs


def test_csv_round_trip_with_declared_and_inferred_schema(spark):
    train = read_table(spark, data_dirs()[0], "churn_train")
    folder = os.path.join(tempfile.mkdtemp(prefix="retention-csv-"), "train")
    # Headers written the way billing tools do: capitalised, with spaces.
    spaced = train.toDF(*[c.replace("_", " ").capitalize() for c in train.columns])
    spaced.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(folder)
    declared = snake_case_columns(read_csv_export(spark, folder)).select(
        *[F.col(f.name).cast(f.dataType) for f in TRAIN_SCHEMA.fields]
    )
    assert declared.columns == train.columns
    assert declared.exceptAll(train).count() == 0 and train.exceptAll(declared).count() == 0
    typed = read_csv_export(spark, folder, TRAIN_SCHEMA.__class__(
        [f.__class__(n, f.dataType) for n, f in zip(spaced.columns, TRAIN_SCHEMA.fields)]
    ))
    assert snake_case_columns(typed).exceptAll(train).count() == 0


def test_csv_without_line_breaks_is_read_by_several_tasks(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="retention-csv-"), "t")
    spark.range(50_000).selectExpr("id", "'a, \"b\"' AS t").coalesce(1).write.option("header", True).option("escape", '"').csv(folder)
    smallest = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        whole, split = (read_csv_export(spark, folder, line_breaks=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.exceptAll(whole).count() == 0 and split.count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", smallest)
