"""Repeatable sampling, splitting and balancing.

Draws come from hashes of the key or of the whole row, never from a
per-partition random stream, so a sample does not change when the input is
repartitioned, and a lost task recomputes exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.functions.columns import KEY, LABEL, key_uniform


def row_uniform(df: DataFrame, salt: str, seed: int = 0) -> Column:
    """A uniform draw in [0, 1) from the content of the whole row.

    Distinct rows get independent draws, including rows sharing a key.
    """
    h = F.xxhash64(F.lit(salt), F.lit(seed), *[F.col(c) for c in df.columns])
    return F.pmod(h, F.lit(4294967296)).cast("double") / F.lit(4294967296.0)


def bernoulli(df: DataFrame, fraction: float, seed: int = 0, key: str | None = None) -> DataFrame:
    """Keep each row (or each key) with probability ``fraction``."""
    if key is None:
        return df.sample(False, fraction, seed)
    return df.where(key_uniform(key, "sample", seed) < F.lit(fraction))


def split_sides(
    df: DataFrame, weight: float = 0.8, seed: int = 0, key: str = KEY,
    names: tuple[str, str] = ("train", "test"),
) -> Column:
    """Side of each row: ``names[0]`` with probability ``weight`` per key."""
    return F.when(key_uniform(key, "split", seed) < F.lit(weight), F.lit(names[0])).otherwise(
        F.lit(names[1])
    )


def split(df: DataFrame, weight: float = 0.8, seed: int = 0, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Disjoint fit and holdout parts; all rows of a key share a side."""
    u = key_uniform(key, "split", seed)
    return df.where(u < F.lit(weight)), df.where(u >= F.lit(weight))


def fold_column(k: int = 5, seed: int = 0, key: str = KEY) -> Column:
    """Fold 0..k-1 per key, equally likely and unstratified."""
    return F.least(F.lit(k - 1), F.floor(key_uniform(key, "fold", seed) * F.lit(k))).cast("int")


def stratified(
    df: DataFrame, label: str, fractions: dict[float, float], seed: int = 0
) -> DataFrame:
    """Keep each row with its class's fraction; unlisted classes are dropped."""
    keep = None
    u = row_uniform(df, "stratify", seed)
    for value, fraction in fractions.items():
        cond = (F.col(label) == F.lit(value)) & (u < F.lit(float(fraction)))
        keep = cond if keep is None else keep | cond
    return df.where(keep if keep is not None else F.lit(False))


def class_sizes(df: DataFrame, label: str = LABEL, limit: int = 1000) -> dict[float, int]:
    """Rows per class. The number of classes is small and checked."""
    rows = df.groupBy(label).count().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} classes in {label}")
    return {r[label]: r["count"] for r in rows}


def balance_fractions(sizes: dict[float, int]) -> dict[float, float]:
    """Keep the smallest class whole; sample the others down to its size."""
    if not sizes:
        return {}
    smallest = min(sizes.values())
    return {c: (1.0 if n == smallest else smallest / n) for c, n in sizes.items()}


# A learner runs two stages per tree level over all of its rows, hundreds in one
# fit. Many small tasks would cost more than the work in them, and each sends its
# statistics to the driver.
LEAST_TASKS, ROWS_PER_TASK = 12, 400_000


def learning_tasks(rows: int) -> int:
    """Tasks that share ``rows`` training rows in each stage of a fit."""
    return max(LEAST_TASKS, -(-rows // ROWS_PER_TASK))


# Fits that run side by side fill the cores together, so each needs fewer tasks.
LEAST_SHARED_TASKS, ROWS_PER_SHARED_TASK = 6, 100_000


def shared_learning_tasks(rows: int) -> int:
    """``learning_tasks`` of each of many fits that run side by side."""
    return min(learning_tasks(rows), max(LEAST_SHARED_TASKS, -(-rows // ROWS_PER_SHARED_TASK)))


CLASSES = (0.0, 1.0)


def balance(df: DataFrame, label: str = LABEL, seed: int = 0) -> DataFrame:
    """Down-sample every class but the smallest to the smallest's size in
    expectation; no row is repeated. A label without rows is the smallest
    class, and then no row stays."""
    sizes = dict.fromkeys(CLASSES, 0) | class_sizes(df, label)
    return stratified(df, label, balance_fractions(sizes), seed)
