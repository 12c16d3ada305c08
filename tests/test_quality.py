import pytest

from retention.plans import data_quality as dq
from retention.sources import lake
from tests.conftest import data_dirs, rows
from tests.oracle import assert_same

CASES = [
    (dq.account_files_load, dq.ACCOUNT_FILES_LOAD_SQL),
    (dq.account_preparation, dq.ACCOUNT_PREPARATION_SQL),
    (dq.account_validation, dq.ACCOUNT_VALIDATION_SQL),
    (dq.schema_drift_check, dq.SCHEMA_DRIFT_CHECK_SQL),
    (dq.duplicate_accounts, dq.DUPLICATE_ACCOUNTS_SQL),
    (dq.train_test_leakage, dq.TRAIN_TEST_LEAKAGE_SQL),
    (dq.charge_consistency_check, dq.CHARGE_CONSISTENCY_CHECK_SQL),
]


@pytest.mark.parametrize("directory", data_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, directory):
    assert_same(job(spark, directory), sql, directory)


def test_files_load_writes_usable_rows_and_rerun_is_stable(spark):
    directory = data_dirs()[0]
    first = {r["file"]: r for r in rows(dq.account_files_load(spark, directory))}
    out = lake.workspace(spark, "account_files_load", directory)
    written = lake.read_lake(spark, f"{out}/accounts_train")
    n_written = written.count()
    assert n_written == first["train"]["rows_usable"]
    assert written.distinct().count() == n_written
    quarantine = lake.read_lake(spark, f"{out}/quarantine")
    assert quarantine.where("file = 'train'").count() == first["train"]["rows_quarantined"]
    assert "failing_columns" in quarantine.columns
    again = {r["file"]: r for r in rows(dq.account_files_load(spark, directory))}
    assert again == first
    assert lake.read_lake(spark, f"{out}/accounts_train").count() == n_written


def test_validation_lists_every_check_for_both_files(spark):
    got = rows(dq.account_validation(spark, data_dirs()[0]))
    assert len(got) == 16
    assert {r["check"] for r in got} == set(
        ["repeated_row", "null_feature", "negative_value", "bad_flag", "bad_state",
         "null_label", "charge_mismatch", "shared_key"]
    )


def test_schema_drift_flags_the_label(spark):
    got = {r["column_name"]: r for r in rows(dq.schema_drift_check(spark, data_dirs()[0]))}
    assert got["churn"]["type_train"] == "boolean"
    assert got["churn"]["type_test"] == "string"
    assert got["churn"]["same_type"] is False
    assert got["account_id"]["same_type"] is True


def test_duplicate_accounts_laws(spark):
    for r in rows(dq.duplicate_accounts(spark, data_dirs()[-1])):
        assert r["copies"] >= 2
        assert 1 <= r["versions"] <= r["copies"]


def test_preparation_writes_prepared_tables_and_quarantine(spark):
    from pyspark.sql import functions as F

    from retention.functions.columns import usable_condition
    from retention.sources.tables import read_exports

    directory = data_dirs()[-1]
    returned = dq.account_preparation(spark, directory)
    n_returned = {r["file"]: r["count"] for r in returned.groupBy("file").count().collect()}
    out = lake.workspace(spark, "account_preparation", directory)
    train, test = read_exports(spark, directory)
    for file, df in (("train", train), ("test", test)):
        distinct = df.distinct()
        assert lake.read_lake(spark, f"{out}/prepared_{file}").count() == distinct.where(usable_condition()).count()
        assert n_returned[file] == distinct.where(usable_condition()).count()
    quarantine = lake.read_lake(spark, f"{out}/quarantine")
    bad = train.distinct().where(~usable_condition()).count() + test.distinct().where(~usable_condition()).count()
    assert quarantine.count() == bad
    assert quarantine.where(F.size("failing_columns") == 0).count() == 0


def test_validation_quarantine_names_failed_checks(spark):
    from pyspark.sql import functions as F

    directory = data_dirs()[-1]
    counts = {(r["file"], r["check"]): r["rows"] for r in rows(dq.account_validation(spark, directory))}
    quarantine = lake.read_lake(spark, f"{lake.workspace(spark, 'account_validation', directory)}/quarantine")
    assert quarantine.where(F.size("failed_checks") == 0).count() == 0
    for file in ("train", "test"):
        mine = quarantine.where(F.col("file") == file)
        for check in ("null_feature", "bad_flag", "bad_state", "charge_mismatch", "shared_key"):
            listed = mine.where(F.array_contains("failed_checks", check)).count()
            assert listed == counts[(file, check)], (file, check)
