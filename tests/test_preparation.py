from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from retention.functions.columns import NUMERIC_FEATURES, flag_value, label_value, usable_condition
from retention.operators.preparation import prepare, prepared_rows
from retention.sources.schemas import TEST_SCHEMA, TRAIN_SCHEMA


def test_flags_match_only_exact_yes(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("yes",), (" Yes",), (None,)], "f string")
    assert [r[0] for r in df.select(flag_value("f")).collect()] == [1.0, 0.0, 0.0, 0.0, 0.0]


def test_label_by_type(spark):
    b = spark.createDataFrame([(True,), (False,), (None,)], "c boolean")
    assert [r[0] for r in b.select(label_value("c", BooleanType())).collect()] == [1.0, 0.0, 0.0]
    s = spark.createDataFrame([("True",), (" true ",), ("FALSE",), ("yes",), (None,)], "c string")
    assert [r[0] for r in s.select(label_value("c", StringType())).collect()] == [1.0, 1.0, 0.0, 0.0, 0.0]


def _export_row(account_id, churn, **over):
    """A made-up export row for the test, with usable values by default."""
    values = {f.name: None for f in TRAIN_SCHEMA.fields}
    values.update(account_id=account_id, churn=churn, international_plan="Yes", voice_mail_plan="No")
    for c in NUMERIC_FEATURES:
        values[c] = 1.0 if "minutes" in c else 1
    values.update(over)
    return tuple(values[f.name] for f in TRAIN_SCHEMA.fields)


def test_prepared_rows_drop_repeats_and_unusable(spark):
    data = [
        _export_row(1, True),
        _export_row(1, True),  # exact repeat: kept once
        _export_row(1, False, account_length=7),  # another version of the key
        _export_row(2, False, total_day_minutes=-1.0),  # sentinel: unusable
        _export_row(3, None, customer_service_calls=None),  # missing: unusable
    ]
    df = spark.createDataFrame(data, TRAIN_SCHEMA)
    out = prepared_rows(df)
    assert out.count() == 2
    assert out.columns[0] == "account_id" and out.columns[-1] == "churn"
    assert sorted(r["churn"] for r in out.collect()) == [0.0, 1.0]
    assert all(t == "double" for _, t in out.dtypes[1:])


def test_text_label_train_and_test_agree(spark):
    train = spark.createDataFrame([_export_row(1, True), _export_row(2, False)], TRAIN_SCHEMA)
    test_rows = [tuple("True" if v is True else v for v in _export_row(3, True))]
    test = spark.createDataFrame(test_rows, TEST_SCHEMA)
    assert prepare(train).where("account_id = 1").first()["churn"] == 1.0
    assert prepare(test).first()["churn"] == 1.0


def test_usable_condition_rejects_null_and_negative(spark):
    df = spark.createDataFrame([(1, 2), (None, 2), (-1, 2)], "a int, b int")
    assert df.where(usable_condition(["a", "b"])).count() == 1
