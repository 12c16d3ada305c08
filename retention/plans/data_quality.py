"""Loading, validating and reconciling the billing exports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, IntegerType, BooleanType

from retention.functions.columns import KEY, NUMERIC_FEATURES, usable_condition
from retention.operators import quality
from retention.operators.preparation import prepare, quarantined_rows
from retention.sources import lake
from retention.sources.schemas import TRAIN_SCHEMA, export_schema
from retention.sources.tables import read_as_stored, read_csv_export, read_exports, read_table, snake_case_columns

# Columns between the key and the label, in export order.
PROFILE_COLUMNS = [f.name for f in TRAIN_SCHEMA.fields[1:-1]]


def _files(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    train, test = read_exports(spark, data_dir)
    return [("train", train), ("test", test)]


def account_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both exports with declared schemas into lake tables.

    Exact repeats are kept once. Usable rows go to ``accounts_<file>``; the
    other distinct rows go to ``quarantine`` with their failing columns.
    Tables are replaced as a whole, so a rerun leaves them unchanged.
    Returns read, distinct, usable and quarantined counts per file.
    """
    out = lake.workspace(spark, "account_files_load", data_dir)
    counts = []
    quarantine = None
    staged = []
    for file, df in _files(spark, data_dir):
        distinct = quality.distinct_with_copies(df).persist(StorageLevel.MEMORY_AND_DISK)
        staged.append(distinct)
        rows = distinct.drop("copies")
        lake.write_table(rows.where(usable_condition()), f"{out}/accounts_{file}")
        q = quarantined_rows(rows).select(F.lit(file).alias("file"), "*")
        q = q.withColumn("churn", F.col("churn").cast("string"))
        quarantine = q if quarantine is None else quarantine.unionByName(q)
        counts.append(
            distinct.agg(
                F.sum("copies").alias("rows_read"),
                F.count(F.lit(1)).alias("rows_distinct"),
                F.count_if(usable_condition()).alias("rows_usable"),
            ).select(F.lit(file).alias("file"), "*")
        )
    lake.write_table(quarantine, f"{out}/quarantine")
    result = counts[0].unionByName(counts[1]).select(
        "file",
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.col("rows_distinct").cast("bigint"),
        F.col("rows_usable").cast("bigint"),
        (F.col("rows_distinct") - F.col("rows_usable")).cast("bigint").alias("rows_quarantined"),
    )
    local = result.collect()
    for d in staged:
        d.unpersist()
    return spark.createDataFrame(local, result.schema)


ACCOUNT_FILES_LOAD_SQL = f"""
WITH f AS (
  SELECT 'train' AS file, * EXCLUDE (churn), CAST(churn AS VARCHAR) AS churn FROM churn_train
  UNION ALL
  SELECT 'test' AS file, * FROM churn_test
), d AS (
  SELECT *, count(*) AS copies FROM f GROUP BY ALL
)
SELECT file,
       CAST(sum(copies) AS BIGINT) AS rows_read,
       CAST(count(*) AS BIGINT) AS rows_distinct,
       CAST(count(*) FILTER (WHERE {' AND '.join(f'{c} IS NOT NULL AND {c} >= 0' for c in NUMERIC_FEATURES)}) AS BIGINT) AS rows_usable,
       CAST(count(*) FILTER (WHERE NOT ({' AND '.join(f'coalesce({c} >= 0, false)' for c in NUMERIC_FEATURES)})) AS BIGINT) AS rows_quarantined
FROM d GROUP BY file
"""


def account_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared training and test tables, written to the lake.

    Exact repeats are kept once and unusable rows are quarantined; every
    model reads the prepared tables. Returns both files' prepared rows.
    """
    out = lake.workspace(spark, "account_preparation", data_dir)
    quarantine = None
    for file, df in _files(spark, data_dir):
        distinct = df.distinct()
        lake.write_table(prepare(distinct.where(usable_condition())), f"{out}/prepared_{file}")
        q = quarantined_rows(distinct).select(F.lit(file).alias("file"), "*")
        q = q.withColumn("churn", F.col("churn").cast("string"))
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    lake.write_table(quarantine, f"{out}/quarantine")
    return lake.read_lake(spark, f"{out}/prepared_train").select(
        F.lit("train").alias("file"), "*"
    ).unionByName(
        lake.read_lake(spark, f"{out}/prepared_test").select(F.lit("test").alias("file"), "*")
    )


def _usable_sql(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return " AND ".join(f"{p}{c} IS NOT NULL AND {p}{c} >= 0" for c in NUMERIC_FEATURES)


def _prepared_select_sql(label_expr: str) -> str:
    cols = []
    from retention.functions.columns import FLAGS, PREPARED_FEATURES

    for c in PREPARED_FEATURES:
        if c in FLAGS:
            cols.append(f"CASE WHEN {c} = 'Yes' THEN 1.0 ELSE 0.0 END::DOUBLE AS {c}")
        else:
            cols.append(f"CAST({c} AS DOUBLE) AS {c}")
    return ", ".join(["account_id"] + cols + [f"{label_expr}::DOUBLE AS churn"])


TRAIN_LABEL_SQL = "CASE WHEN churn THEN 1.0 ELSE 0.0 END"
TEST_LABEL_SQL = "CASE WHEN lower(trim(churn)) = 'true' THEN 1.0 ELSE 0.0 END"

# Prepared rows of both exports, as DuckDB SQL; other queries build on it.
PREPARED_SQL = f"""
SELECT 'train' AS file, {_prepared_select_sql(TRAIN_LABEL_SQL)}
FROM (SELECT DISTINCT * FROM churn_train) WHERE {_usable_sql()}
UNION ALL
SELECT 'test' AS file, {_prepared_select_sql(TEST_LABEL_SQL)}
FROM (SELECT DISTINCT * FROM churn_test) WHERE {_usable_sql()}
"""

ACCOUNT_PREPARATION_SQL = PREPARED_SQL


def account_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows failing each data-quality check, per file.

    Checks count distinct rows, except repeated_row (rows minus distinct
    rows). Both files are checked in one pass, grouped by file. Failing
    distinct rows are written to a quarantine table with the names of the
    checks they fail.
    """
    out = lake.workspace(spark, "account_validation", data_dir)
    rates = quality.rate_map(read_table(spark, data_dir, "rate_card"))
    both = None
    for file, df in _files(spark, data_dir):
        tagged = df.withColumn("churn", F.col("churn").cast("string")).select(F.lit(file).alias("file"), "*")
        both = tagged if both is None else both.unionByName(tagged)
    flagged = quality.validate(both, rates, ["file"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lake.write_table(quality.failed_checks(flagged), f"{out}/quarantine")
        counts = quality.check_counts(flagged, ["file"])
        # Two files x eight checks: a bounded result.
        return spark.createDataFrame(counts.collect(), counts.schema)
    finally:
        flagged.unpersist()


def _validation_sql(table: str, file: str) -> str:
    null_feature = " OR ".join(f"{c} IS NULL" for c in NUMERIC_FEATURES)
    negative = " OR ".join(f"coalesce({c} < 0, false)" for c in NUMERIC_FEATURES)
    flags = " OR ".join(
        f"NOT coalesce({c} IN ('Yes', 'No'), false)" for c in ("international_plan", "voice_mail_plan")
    )
    mismatch = " OR ".join(
        f"(total_{p}_minutes IS NOT NULL AND total_{p}_charge IS NOT NULL AND total_{p}_minutes >= 0 "
        f"AND abs(total_{p}_charge - total_{p}_minutes * (SELECT rate_per_minute FROM rate_card WHERE period = '{p}')) > 0.006)"
        for p in ("day", "eve", "night", "intl")
    )
    return f"""
SELECT * FROM (
WITH d AS (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL),
k AS (SELECT account_id FROM d GROUP BY account_id HAVING count(*) > 1)
SELECT '{file}' AS file, c."check", c.rows FROM (
  SELECT
    CAST(sum(copies) - count(*) AS BIGINT) AS repeated_row,
    CAST(count(*) FILTER (WHERE {null_feature}) AS BIGINT) AS null_feature,
    CAST(count(*) FILTER (WHERE {negative}) AS BIGINT) AS negative_value,
    CAST(count(*) FILTER (WHERE {flags}) AS BIGINT) AS bad_flag,
    CAST(count(*) FILTER (WHERE NOT coalesce(length(state) = 2 AND regexp_matches(state, '^[A-Z][A-Z]'), false)) AS BIGINT) AS bad_state,
    CAST(count(*) FILTER (WHERE churn IS NULL) AS BIGINT) AS null_label,
    CAST(count(*) FILTER (WHERE {mismatch}) AS BIGINT) AS charge_mismatch,
    CAST(count(*) FILTER (WHERE account_id IN (SELECT account_id FROM k)) AS BIGINT) AS shared_key
  FROM d
) UNPIVOT (rows FOR "check" IN (repeated_row, null_feature, negative_value, bad_flag, bad_state, null_label, charge_mismatch, shared_key)) c
)"""


ACCOUNT_VALIDATION_SQL = (
    _validation_sql("churn_train", "train") + "\nUNION ALL\n" + _validation_sql("churn_test", "test")
)


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare column names, positions and types of the two exports as read.

    Only the files' schemas are read; the result has one row per column name.
    """
    train = read_as_stored(spark, data_dir, "churn_train").schema
    test = read_as_stored(spark, data_dir, "churn_test").schema
    pos_train = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(train.fields)}
    pos_test = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(test.fields)}
    names = list(pos_train) + [n for n in pos_test if n not in pos_train]
    rows = []
    for n in names:
        a = pos_train.get(n, (None, None))
        b = pos_test.get(n, (None, None))
        rows.append((n, a[0], b[0], a[1], b[1], a[1] is not None and a[1] == b[1]))
    schema = StructType(
        [
            StructField("column_name", StringType()),
            StructField("position_train", IntegerType()),
            StructField("position_test", IntegerType()),
            StructField("type_train", StringType()),
            StructField("type_test", StringType()),
            StructField("same_type", BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


_DUCK_TYPES = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
  WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
  WHEN 'DATE' THEN 'date' WHEN 'FLOAT' THEN 'float' WHEN 'SMALLINT' THEN 'smallint'
  WHEN 'TINYINT' THEN 'tinyint' ELSE lower(data_type) END"""

SCHEMA_DRIFT_CHECK_SQL = f"""
WITH c AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS pos, {_DUCK_TYPES} AS t
  FROM information_schema.columns WHERE table_name IN ('churn_train', 'churn_test')
), a AS (SELECT * FROM c WHERE table_name = 'churn_train'),
b AS (SELECT * FROM c WHERE table_name = 'churn_test')
SELECT coalesce(a.column_name, b.column_name) AS column_name,
       a.pos AS position_train, b.pos AS position_test,
       a.t AS type_train, b.t AS type_test,
       coalesce(a.t = b.t, false) AS same_type
FROM a FULL OUTER JOIN b ON a.column_name = b.column_name
"""


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts on two or more rows of a file, with copies and versions."""
    parts = []
    for file, df in _files(spark, data_dir):
        per_version = quality.distinct_with_copies(df).select(KEY, "copies")
        parts.append(
            per_version.groupBy(KEY)
            .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2)
            .select(
                F.lit(file).alias("file"),
                KEY,
                F.col("copies").cast("bigint"),
                F.col("versions").cast("bigint"),
            )
        )
    return parts[0].unionByName(parts[1])


DUPLICATE_ACCOUNTS_SQL = """
SELECT 'train' AS file, account_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS n FROM churn_train GROUP BY ALL) GROUP BY account_id HAVING sum(n) >= 2
UNION ALL
SELECT 'test' AS file, account_id, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT)
FROM (SELECT *, count(*) AS n FROM churn_test GROUP BY ALL) GROUP BY account_id HAVING sum(n) >= 2
"""


def train_test_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts present in both exports, and whether a profile repeats.

    same_profile is true when a training row and a test row of the account
    agree on every column between the key and the label (NULLs equal).
    """
    train, test = read_exports(spark, data_dir)
    train_rows = train.groupBy(KEY).agg(F.count(F.lit(1)).alias("train_rows"))
    test_rows = test.groupBy(KEY).agg(F.count(F.lit(1)).alias("test_rows"))
    a = train.select(KEY, *PROFILE_COLUMNS).distinct().alias("a")
    b = test.select(KEY, *PROFILE_COLUMNS).distinct().alias("b")
    cond = F.col(f"a.{KEY}") == F.col(f"b.{KEY}")
    for c in PROFILE_COLUMNS:
        cond = cond & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    same = a.join(b, cond, "left_semi").select(KEY).distinct().withColumn("same_profile", F.lit(True))
    return (
        train_rows.join(test_rows, KEY)
        .join(same, KEY, "left")
        .select(
            KEY,
            F.col("train_rows").cast("bigint"),
            F.col("test_rows").cast("bigint"),
            F.coalesce(F.col("same_profile"), F.lit(False)).alias("same_profile"),
        )
    )


TRAIN_TEST_LEAKAGE_SQL = f"""
WITH tr AS (SELECT account_id, count(*) AS train_rows FROM churn_train GROUP BY 1),
te AS (SELECT account_id, count(*) AS test_rows FROM churn_test GROUP BY 1),
m AS (
  SELECT DISTINCT a.account_id FROM churn_train a JOIN churn_test b
  ON a.account_id = b.account_id AND {' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in PROFILE_COLUMNS)}
)
SELECT tr.account_id, CAST(train_rows AS BIGINT) AS train_rows, CAST(test_rows AS BIGINT) AS test_rows,
       m.account_id IS NOT NULL AS same_profile
FROM tr JOIN te ON tr.account_id = te.account_id LEFT JOIN m ON m.account_id = tr.account_id
"""


def charge_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every charge that disagrees with minutes times the per-minute rate."""
    rates = quality.rate_map(read_table(spark, data_dir, "rate_card"))
    parts = []
    for file, df in _files(spark, data_dir):
        parts.append(
            quality.charge_mismatches(df.distinct(), rates).select(F.lit(file).alias("file"), "*")
        )
    return parts[0].unionByName(parts[1])


def _charge_sql(table: str, file: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{file}' AS file, account_id, '{p}' AS period, total_{p}_minutes AS minutes,
  total_{p}_charge AS charge, CAST(round(CAST(total_{p}_minutes AS DECIMAL(14,6)) * CAST(r.rate_per_minute AS DECIMAL(8,4)), 2) AS DOUBLE) AS expected_charge
FROM (SELECT DISTINCT * FROM {table}) d, rate_card r
WHERE r.period = '{p}' AND total_{p}_minutes IS NOT NULL AND total_{p}_charge IS NOT NULL
  AND total_{p}_minutes >= 0 AND abs(total_{p}_charge - total_{p}_minutes * r.rate_per_minute) > 0.006"""
        for p in ("day", "eve", "night", "intl")
    )


CHARGE_CONSISTENCY_CHECK_SQL = (
    _charge_sql("churn_train", "train") + "\nUNION ALL\n" + _charge_sql("churn_test", "test")
)


CSV_SCHEMA = export_schema(StringType())


def load_csv_exports(spark: SparkSession, train_path: str, test_path: str, out: str) -> DataFrame:
    """Load the exports from CSV files with headers into typed tables.

    The header names become column names, the types are declared, the label
    stays text and an empty field is NULL. ``out``/train and ``out``/test are
    replaced as a whole. Returns the rows of both with their file.
    """
    parts = []
    for file, path in (("train", train_path), ("test", test_path)):
        rows = snake_case_columns(read_csv_export(spark, path, CSV_SCHEMA))
        texts = [f.name for f in CSV_SCHEMA if f.dataType == StringType()]
        rows = rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})
        lake.write_table(rows, f"{out}/{file}")
        parts.append(lake.read_lake(spark, f"{out}/{file}").select(F.lit(file).alias("file"), "*"))
    return parts[0].unionByName(parts[1])
