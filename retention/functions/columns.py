"""Column names, encodings and validity rules of the account tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

KEY = "account_id"
LABEL = "churn"

# The eleven raw usage and tenure measures that every model needs.
NUMERIC_FEATURES = [
    "account_length",
    "number_vmail_messages",
    "total_day_minutes",
    "total_day_calls",
    "total_eve_minutes",
    "total_eve_calls",
    "total_night_minutes",
    "total_night_calls",
    "total_intl_minutes",
    "total_intl_calls",
    "customer_service_calls",
]

FLAGS = ["international_plan", "voice_mail_plan"]

# Prepared feature order: the export's column order with state, area code and
# the four charges removed. Slots 1 and 2 are the binary plan flags.
PREPARED_FEATURES = [
    "account_length",
    "international_plan",
    "voice_mail_plan",
    "number_vmail_messages",
    "total_day_minutes",
    "total_day_calls",
    "total_eve_minutes",
    "total_eve_calls",
    "total_night_minutes",
    "total_night_calls",
    "total_intl_minutes",
    "total_intl_calls",
    "customer_service_calls",
]

PERIODS = ["day", "eve", "night", "intl"]

MINUTES_COLUMNS = [f"total_{p}_minutes" for p in PERIODS]


def flag_value(c: str | Column, positive: str = "Yes") -> Column:
    """1.0 for the exact positive text, else 0.0 (NULL included)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def label_value(c: str | Column, data_type: DataType) -> Column:
    """Churn as 0.0/1.0.

    A boolean column is tested directly; any other type is compared as text,
    trimmed and case-insensitively, with 'true'. NULL is 0.0.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, BooleanType):
        cond = c
    else:
        cond = F.lower(F.trim(c.cast("string"))) == F.lit("true")
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def usable_condition(features: list[str] = NUMERIC_FEATURES) -> Column:
    """True when every numeric feature is present and non-negative."""
    cond = F.lit(True)
    for name in features:
        cond = cond & F.col(name).isNotNull() & (F.col(name) >= 0)
    return cond


def failing_features(features: list[str] = NUMERIC_FEATURES) -> Column:
    """Array of the feature names that are NULL or negative on a row."""
    return F.filter(
        F.array(
            *[
                F.when(F.col(n).isNull() | (F.col(n) < 0), F.lit(n))
                for n in features
            ]
        ),
        lambda x: x.isNotNull(),
    )


def key_uniform(key: str | Column, salt: str, seed: int = 0) -> Column:
    """A repeatable uniform draw in [0, 1) per key.

    The first 32 bits of md5('<salt>:<seed>:<key>'). It depends only on the
    key, so samples, splits and folds do not change with partitioning, and a
    different salt per purpose keeps the draws independent.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def key_uniform_sql(key_sql: str, salt: str, seed: int = 0) -> str:
    """The same draw as :func:`key_uniform`, in DuckDB SQL."""
    return (
        f"(CAST(concat('0x', substr(md5(concat('{salt}:{seed}:', CAST({key_sql} AS VARCHAR))), 1, 8)) "
        f"AS BIGINT) / 4294967296.0)"
    )


def expected_charge(minutes: Column, rate: float) -> Column:
    """Minutes times the rate in cents, half a cent rounded up.

    Decimals, because doubles miss products that end in exactly half a cent.
    """
    return F.round(minutes.cast("decimal(18,6)") * F.lit(Decimal(str(rate))), 2).cast("double")
