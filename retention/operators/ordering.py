"""Order-dependent operators that stay balanced under skew.

A window partitioned by a key puts every row of that key in one task; when
one key holds a large share of the rows that task does all the work. These
operators sort with a range-partitioned sort instead, which splits even a
single hot key across tasks, checkpoint the sorted rows to the shared folder
so every partition's contents are fixed, and then repair what crosses a
partition boundary using a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.sources import lake


def global_positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """0-based position of every row under a total ``order``.

    The rows are sorted with a range-partitioned sort (balanced by sampling,
    not one task) and checkpointed to the shared folder, which fixes each
    partition's contents. Positions are then the partition's offset, taken
    from a table of one count per partition, plus the row's index within
    its partition.
    """
    lake.shared_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint()
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    per_partition = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, offset with one small window.
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + within)
        .drop("_pid", "_mid", "_offset")
    )



def next_within_key(df: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same ``key`` by
    ``order`` (NULL for a key's last row), like ``lead`` over a window
    partitioned by ``key``, without gathering a key in one task."""
    lake.shared_root(df.sparkSession)
    ordered = df.orderBy(key, order).checkpoint()
    tagged = ordered.withColumn("_pid", F.spark_partition_id())
    # Each sorted partition is one task; lead runs inside it.
    inside = Window.partitionBy("_pid").orderBy(key, order)
    local = tagged.withColumn("_next_key", F.lead(key).over(inside)).withColumn(
        "_next_value", F.lead(value).over(inside)
    )
    firsts = tagged.groupBy("_pid").agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), F.struct(key, order)).alias("_first")
    )
    # One row per non-empty partition: the first row of the next one.
    following = Window.orderBy("_pid")
    boundary = firsts.select(
        "_pid",
        F.lead("_first.k").over(following).alias("_b_key"),
        F.lead("_first.v").over(following).alias("_b_value"),
    )
    joined = local.join(F.broadcast(boundary), "_pid", "left")
    nxt = F.when(F.col("_next_key").isNotNull(), F.when(F.col("_next_key") == F.col(key), F.col("_next_value"))).otherwise(
        F.when(F.col("_b_key") == F.col(key), F.col("_b_value"))
    )
    return joined.withColumn(name, nxt).drop("_pid", "_next_key", "_next_value", "_b_key", "_b_value")


def running_max(df: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the rows of the same ``key``
    up to this one by ``order``, like a running window partitioned by ``key``,
    without gathering a key in one task. Keys are not NULL."""
    tagged = lake.pinned(df.orderBy(key, *order)).withColumn("_pid", F.spark_partition_id())
    inside = Window.partitionBy("_pid", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per non-empty partition: its last key, which may go on in the next one, and that key's greatest value.
    ends = tagged.groupBy("_pid").agg(F.max(F.struct(F.col(key).alias("key"), F.col(value).alias("value"))).alias("_end"))
    so_far = F.max("_end.value").over(Window.partitionBy("_end.key").orderBy("_pid"))
    following = Window.orderBy("_pid")
    carried = ends.withColumn("_so_far", so_far).select(
        "_pid", F.lag("_end.key").over(following).alias("_key"), F.lag("_so_far").over(following).alias("_carried")
    )
    before = F.when(F.col("_key") == F.col(key), F.col("_carried"))
    joined = tagged.withColumn("_here", F.max(value).over(inside)).join(F.broadcast(carried), "_pid")
    return joined.withColumn(name, F.greatest("_here", before)).drop("_pid", "_here", "_key", "_carried")
