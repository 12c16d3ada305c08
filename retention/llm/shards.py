"""Write a table as shuffled shards, by an external shuffle in two passes.

The first pass scatters records over buckets that fit in memory, by seeded
hashes of their keys and texts; the second shuffles each bucket by Fisher-Yates
and writes it. A shard is a row of buckets. A record's shard depends on its key
and the number of shards only, and one more shard takes records only into itself.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from retention.llm import texts
from retention.sources import lake

SHARDS = 16
#: Bytes in a bucket, about, and what a row takes besides its text.
BUCKET, ROW = 32_000_000, 200


def shard_of(key: str, shards: int, seed: int = 0) -> Column:
    """Shard of a key, each equally likely. Shard n takes an equal share from all before it, or is passed over, whatever the number of shards."""
    moves = [F.when(F.pmod(F.xxhash64(F.lit(seed), F.lit(n), F.col(key)), F.lit(n + 1)) == 0, n) for n in range(1, shards)]
    return F.greatest(F.lit(0), F.lit(0), *moves).cast("int")


def _in_buckets(docs: DataFrame, key: str, text: str, shards: int, seed: int) -> tuple[DataFrame, int]:
    """Rows with their shard and `_bucket`, and the number of buckets. Each shard has as many as it fills.

    Rows that are equal in key and text have one hash. Where they fill more than
    a quarter of a bucket, each also counts by its position, which is written
    down first so that it stays the same when a task runs again.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + ROW).cast("long")
    placed = docs.withColumns({"shard": shard_of(key, shards, seed), "_alike": F.xxhash64(F.lit(seed), F.lit("bucket"), key, text)})
    alike = placed.groupBy("shard", "_alike").agg(F.sum(size).alias("size"), F.count("*").alias("copies"))
    crowd = F.when((F.col("copies") > 1) & (F.col("size") > BUCKET // 4), F.col("_alike"))
    sizes = texts.pinned(alike.groupBy("shard", crowd.alias("_alike")).agg(F.sum("size").alias("size")))
    crowds = sizes.where("_alike is not null").select("_alike", F.lit(True).alias("_crowd")).distinct()  # at most four for every BUCKET bytes
    if not crowds.isEmpty():
        own = F.when(F.col("_crowd"), F.xxhash64("_alike", F.monotonically_increasing_id())).otherwise(F.col("_alike"))
        placed = texts.pinned(placed.join(F.broadcast(crowds), "_alike", "left").withColumn("_alike", own).drop("_crowd"))
    parts = np.ones(shards, np.int64)
    for r in sizes.groupBy("shard").agg(F.sum("size").alias("size")).collect():
        parts[r["shard"]] += r["size"] // BUCKET
    of = lambda values: F.element_at(F.lit(values.tolist()), F.col("shard") + 1)
    bucket = of(np.cumsum(parts) - parts) + F.pmod("_alike", of(parts))
    return placed.withColumn("_bucket", bucket.cast("int")).drop("_alike"), int(parts.sum())


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Write the rows to `path`, a folder for each shard, and return them with shard and slot.

    Slots number a shard's rows from 0 without gaps, in random order that depends
    on the seed and the rows alone, so that a task that runs again writes the
    same; where thousands of rows are copies, their places in `docs` matter too. Columns named shard or slot are replaced. Null texts and repeated rows
    are rows like others, and all rows without a key go to one shard; a shard
    without rows has no folder.
    """
    docs = docs.drop("shard", "slot")
    placed, buckets = _in_buckets(docs, key, text, shards, seed)
    # A row for every BUCKET bytes of text at most.
    offsets = placed.groupBy("shard", "_bucket").count().select("_bucket", (F.sum("count").over(Window.partitionBy("shard").orderBy("_bucket")) - F.col("count")).alias("slot"))
    rows = placed.join(F.broadcast(offsets), "_bucket").repartitionById(buckets, F.col("_bucket"))
    schema = rows.schema
    arrow = to_arrow_schema(schema)

    def shuffle(batches):
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        same = [zlib.crc32((x or "").encode()) for x in table[text].to_pylist()]
        table = table.append_column("_same", pa.array(same)).take(pa.compute.sort_indices(table.select([key]).append_column("_same", pa.array(same)), [(key, "ascending"), ("_same", "ascending")])).drop(["_same"])
        first = np.asarray(table["slot"])
        order = np.random.default_rng([seed, table["_bucket"][0].as_py()]).permutation(len(table))  # Fisher-Yates
        table = table.take(pa.array(order)).set_column(table.schema.get_field_index("slot"), "slot", pa.array(first + np.arange(len(table))))
        yield from table.cast(arrow).to_batches(max_chunksize=1000)

    rows.mapInArrow(shuffle, schema).drop("_bucket").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(rows.drop("_bucket").schema).parquet(path)


def document_shards(spark, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards and list where each one went, and where one more shard would put it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    written = write_shards(docs, f"{lake.workspace(spark, 'shards', data_dir)}/{uuid.uuid4().hex}")
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", SHARDS + 1).alias("grown_shard"),
    )
