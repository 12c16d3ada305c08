"""Declared schemas of the exports and feeds."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _profile_fields() -> list[StructField]:
    fields = [
        StructField("state", StringType()),
        StructField("account_length", IntegerType()),
        StructField("area_code", IntegerType()),
        StructField("international_plan", StringType()),
        StructField("voice_mail_plan", StringType()),
        StructField("number_vmail_messages", IntegerType()),
    ]
    for period in ("day", "eve", "night", "intl"):
        fields += [
            StructField(f"total_{period}_minutes", DoubleType()),
            StructField(f"total_{period}_calls", IntegerType()),
            StructField(f"total_{period}_charge", DoubleType()),
        ]
    fields.append(StructField("customer_service_calls", IntegerType()))
    return fields


def export_schema(label_type: DataType) -> StructType:
    """Billing export: key, profile and usage, then the churn label."""
    return StructType(
        [StructField("account_id", LongType(), False)]
        + _profile_fields()
        + [StructField("churn", label_type)]
    )


TRAIN_SCHEMA = export_schema(BooleanType())
TEST_SCHEMA = export_schema(StringType())

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType(), False),
        StructField("account_id", LongType()),
        StructField("snapshot_at", TimestampType(), False),
        StructField("collector", StringType(), False),
    ]
    + _profile_fields()
    + [StructField("received_at", TimestampType(), False)]
)

CHANGE_SCHEMA = StructType(
    [
        StructField("lsn", LongType(), False),
        StructField("op", StringType(), False),
        StructField("committed_at", TimestampType(), False),
        StructField("account_id", LongType(), False),
        StructField("state", StringType()),
        StructField("area_code", IntegerType()),
        StructField("account_length", IntegerType()),
        StructField("international_plan", StringType()),
        StructField("voice_mail_plan", StringType()),
        StructField("note", StringType()),
    ]
)

DEMOGRAPHICS_SCHEMA = StructType(
    [
        StructField("account_id", LongType(), False),
        StructField("as_of", DateType(), False),
        StructField("age", IntegerType()),
        StructField("household_size", IntegerType()),
        StructField("income_band", StringType()),
        StructField("dwelling", StringType()),
    ]
)

RATE_CARD_SCHEMA = StructType(
    [
        StructField("period", StringType(), False),
        StructField("rate_per_minute", DoubleType(), False),
        StructField("valid_from", TimestampType(), False),
    ]
)

SCHEMAS = {
    "churn_train": TRAIN_SCHEMA,
    "churn_test": TEST_SCHEMA,
    "account_snapshots": SNAPSHOT_SCHEMA,
    "account_changes": CHANGE_SCHEMA,
    "demographics": DEMOGRAPHICS_SCHEMA,
    "rate_card": RATE_CARD_SCHEMA,
}
