"""Data-quality checks over the billing exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.functions.columns import (
    FLAGS,
    KEY,
    NUMERIC_FEATURES,
    PERIODS,
    expected_charge,
)

CHARGE_TOLERANCE = 0.006

CHECKS = [
    "repeated_row",
    "null_feature",
    "negative_value",
    "bad_flag",
    "bad_state",
    "null_label",
    "charge_mismatch",
    "shared_key",
]


def rate_map(rate_card: DataFrame, limit: int = 64) -> dict[str, float]:
    """Per-minute rate per period. The card has one row per period, so it is
    bounded; a card larger than ``limit`` rows is rejected."""
    rows = rate_card.select("period", "rate_per_minute").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"rate card holds more than {limit} rows")
    return {r["period"]: float(r["rate_per_minute"]) for r in rows}


def charge_mismatch_condition(period: str, rate: float):
    minutes = F.col(f"total_{period}_minutes")
    charge = F.col(f"total_{period}_charge")
    return (
        minutes.isNotNull()
        & charge.isNotNull()
        & (minutes >= 0)
        & (F.abs(charge - minutes * F.lit(rate)) > F.lit(CHARGE_TOLERANCE))
    )


def check_flags(df: DataFrame, rates: dict[str, float]) -> DataFrame:
    """Add one boolean column per row-level check (all but repeated_row and
    shared_key, which need the whole file)."""
    null_feature = F.lit(False)
    negative = F.lit(False)
    for n in NUMERIC_FEATURES:
        null_feature = null_feature | F.col(n).isNull()
        negative = negative | F.coalesce(F.col(n) < 0, F.lit(False))
    bad_flag = F.lit(False)
    for n in FLAGS:
        bad_flag = bad_flag | ~F.coalesce(F.col(n).isin("Yes", "No"), F.lit(False))
    state = F.col("state")
    bad_state = ~F.coalesce(
        (F.length(state) == 2) & state.rlike("^[A-Z][A-Z]"), F.lit(False)
    )
    mismatch = F.lit(False)
    for p in PERIODS:
        mismatch = mismatch | charge_mismatch_condition(p, rates[p])
    return df.withColumns(
        {
            "null_feature": null_feature,
            "negative_value": negative,
            "bad_flag": bad_flag,
            "bad_state": bad_state,
            "null_label": F.col("churn").isNull(),
            "charge_mismatch": mismatch,
        }
    )


def distinct_with_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with ``copies``, the number of times each occurs.

    Partial aggregation collapses repeats before the shuffle, so a row copied
    many times costs no more than once.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def shared_keys(distinct: DataFrame, key: str = KEY, by: list[str] = ()) -> DataFrame:
    """Keys carried by more than one distinct row (per ``by`` group)."""
    by = list(by)
    return (
        distinct.groupBy(*by, key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
        .select(*by, key, F.lit(True).alias("shared_key"))
    )


def validate(df: DataFrame, rates: dict[str, float], by: list[str] = ()) -> DataFrame:
    """Distinct rows with ``copies`` and one boolean column per check.

    ``by`` columns (such as the source file) keep groups apart: rows are
    distinct and keys shared only within a group.
    """
    by = list(by)
    distinct = distinct_with_copies(df)
    flagged = check_flags(distinct, rates)
    flagged = flagged.join(shared_keys(distinct, KEY, by), [*by, KEY], "left").withColumn(
        "shared_key", F.coalesce(F.col("shared_key"), F.lit(False))
    )
    return flagged.withColumn("repeated_row", F.col("copies") > 1)


def check_counts(flagged: DataFrame, by: list[str] = ()) -> DataFrame:
    """One row per group and check: distinct failing rows, and repeats for
    repeated_row; zero counts included."""
    by = list(by)
    aggs = [(F.sum("copies") - F.count(F.lit(1))).alias("repeated_row")]
    aggs += [F.count_if(F.col(c)).alias(c) for c in CHECKS if c != "repeated_row"]
    wide = flagged.groupBy(*by).agg(*aggs) if by else flagged.agg(*aggs)
    return wide.select(
        *by,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows"))
                    for c in CHECKS
                ]
            )
        ).alias("r"),
    ).select(*by, "r.check", "r.rows")


def failed_checks(flagged: DataFrame) -> DataFrame:
    """Distinct rows failing a check, with the names of the checks."""
    names = F.filter(
        F.array(*[F.when(F.col(c), F.lit(c)) for c in CHECKS if c != "repeated_row"]),
        lambda x: x.isNotNull(),
    )
    checks = [c for c in CHECKS if c != "repeated_row"]
    return (
        flagged.withColumn("failed_checks", names)
        .where(F.size("failed_checks") > 0)
        .drop(*checks, "repeated_row")
    )


def charge_mismatches(df: DataFrame, rates: dict[str, float]) -> DataFrame:
    """One row per (row, period) whose charge disagrees with minutes x rate."""
    parts = []
    for p in PERIODS:
        minutes = F.col(f"total_{p}_minutes")
        charge = F.col(f"total_{p}_charge")
        parts.append(
            F.when(
                charge_mismatch_condition(p, rates[p]),
                F.struct(
                    F.lit(p).alias("period"),
                    minutes.alias("minutes"),
                    charge.alias("charge"),
                    expected_charge(minutes, rates[p]).alias("expected_charge"),
                ),
            )
        )
    return (
        df.select(KEY, F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("m"))
        .select(KEY, "m.*")
    )
