"""Cleaning and encoding of the billing exports.

A usable row has all eleven numeric features present and non-negative. The
prepared form keeps the key, the thirteen model features as doubles (plan
flags encoded to 0/1) and the churn label as 0/1; state, area code and the
four charges are dropped because they duplicate other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.functions.columns import (
    FLAGS,
    KEY,
    LABEL,
    PREPARED_FEATURES,
    failing_features,
    flag_value,
    label_value,
    usable_condition,
)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep exact repeated rows once (NULLs compare equal)."""
    return df.distinct()


def usable_rows(df: DataFrame) -> DataFrame:
    return df.where(usable_condition())


def quarantined_rows(df: DataFrame) -> DataFrame:
    """Unusable rows with the names of their failing columns."""
    return df.where(~usable_condition()).withColumn("failing_columns", failing_features())


def prepare(df: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Project an export to key, 13 double features and a 0/1 label."""
    label_type = df.schema[label].dataType
    cols = [F.col(key)]
    for name in PREPARED_FEATURES:
        if name in FLAGS:
            cols.append(flag_value(name).alias(name))
        else:
            cols.append(F.col(name).cast("double").alias(name))
    cols.append(label_value(label, label_type).alias(label))
    return df.select(*cols)


def prepared_rows(df: DataFrame) -> DataFrame:
    """Distinct usable rows of an export, prepared."""
    return prepare(usable_rows(distinct_rows(df)))


def prepare_features(df: DataFrame, key: str = KEY, keep: list[str] = ()) -> DataFrame:
    """Key, ``keep`` columns and the 13 model features of unlabelled rows
    (live snapshots)."""
    cols = [F.col(key), *[F.col(c) for c in keep]]
    for name in PREPARED_FEATURES:
        cols.append(flag_value(name).alias(name) if name in FLAGS else F.col(name).cast("double").alias(name))
    return df.select(*cols)
