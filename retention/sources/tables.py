"""Readers of the exports and feeds.

Every table lives in ``<data_dir>/<name>.parquet`` (a file or a folder of part
files). Reads use the declared schema, so a producer that changes a column's
type fails the read instead of silently changing the data downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retention.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one table with its declared schema (or ``schema``)."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The labelled training export and the final-test export."""
    return read_table(spark, data_dir, "churn_train"), read_table(spark, data_dir, "churn_test")


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV export with a header.

    With ``schema`` the types are declared; without it they are inferred,
    which costs an extra pass and can make two files disagree. Quoted text may
    hold line breaks, so each file is read by one task. Turn ``line_breaks`` off
    for large files without any; several tasks then share a file.
    """
    # Values are kept as written: stray spaces in flags are data to check.
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # Quotes in quoted text are doubled.
        .option("escape", '"')
        .option("multiLine", line_breaks)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename headers such as 'Total day minutes' to 'total_day_minutes'.

    Exports written with spaced, capitalised headers then match the declared
    schemas; the values are untouched.
    """
    import re

    names = [re.sub(r"[^0-9a-z]+", "_", c.strip().lower()).strip("_") for c in df.columns]
    return df.toDF(*names)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a feed as a stream, file by file in arrival order.

    The file source watches ``data_dir`` and picks up ``<name>.parquet`` and
    any later files matching it; offsets are kept in the query's checkpoint.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    from retention.sources.lake import is_folder

    if is_folder(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1) if "/" in path else (".", path)
    return reader.option("pathGlobFilter", name).parquet(parent)
