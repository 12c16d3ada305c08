"""Lake tables: Parquet folders under the session's shared work folder.

Jobs write their outputs below ``spark.checkpoint.dir``, the shared folder the
cluster names for durable intermediate data. A table that is replaced as a
whole gets a new numbered version, and readers take the newest committed one,
so a stopped rerun leaves the old table as it was. Tables that are merged into
(the account master, current-state tables) are partitioned by batch and hold the
rows that each batch changed; readers take the newest row of each key.
"""

from __future__ import annotations

import hashlib
import logging
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, LongType, StructField, StructType

log = logging.getLogger(__name__)

_VERSION = re.compile(r"^v=(\d+)$")


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder, from ``spark.checkpoint.dir``.

    When a local session has none set, a fresh temporary folder is taken and
    registered as the session's checkpoint folder. On a cluster that would be
    another disk on each machine, so there the setting is required.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="retention-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def pinned(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()


NAMESPACE_CONF = "spark.retention.namespace"


def workspace(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """Output folder of one job, separate per input folder.

    The optional session setting ``spark.retention.namespace`` keeps runs
    apart, for example a benchmark from production tables.
    """
    parts = [shared_root(spark), "retention"]
    namespace = spark.conf.get(NAMESPACE_CONF, None)
    if namespace:
        parts.append(namespace)
    parts.append(job)
    if data_dir is not None:
        source = data_dir if "://" in data_dir else os.path.abspath(data_dir)
        parts.append(hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12])
    return "/".join(p.rstrip("/") for p in parts)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``. Earlier versions stay, for
    readers that have begun and in case this write stops half-way."""
    current = current_version(df.sparkSession, path)
    # A stopped write may have left this version without its commit marker.
    df.write.mode("overwrite").parquet(f"{path}/v={0 if current is None else current + 1}")


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written by ``write_table``."""
    return spark.read.parquet(f"{path}/v={current_version(spark, path)}")


def versions(spark: SparkSession, table: str) -> list[int]:
    """Committed versions of a versioned table, oldest first."""
    fs, jpath = _hadoop_fs(spark, table)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def current_version(spark: SparkSession, table: str) -> int | None:
    found = versions(spark, table)
    return found[-1] if found else None


BATCH, REMOVED = "batch_number", "is_removed"


def add_batch(rows: DataFrame, table: str, batch: int) -> None:
    """Add one batch of changed rows to a merged table.

    A batch that runs again replaces what it wrote before. Rows may say in a
    column ``is_removed`` that their key has left the table.
    """
    numbered = rows.withColumn(BATCH, F.lit(batch).cast("long"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(table)


def _changes(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    fields = [*schema.fields, StructField(REMOVED, BooleanType()), StructField(BATCH, LongType())]
    if not is_folder(spark, table):
        return spark.createDataFrame([], StructType(fields))
    return spark.read.schema(StructType(fields)).parquet(table)


def last_batch(spark: SparkSession, table: str) -> int | None:
    return _changes(spark, table, StructType()).agg(F.max(BATCH)).first()[0]


def newest_rows(spark: SparkSession, table: str, schema: StructType | str, keys: list[str]) -> DataFrame:
    """A merged table as it stands: each key's row of its last batch, unless removed there."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    values = [c for c in schema.names if c not in keys]
    newest = F.max_by(F.struct(REMOVED, *values), BATCH).alias("row")
    rows = _changes(spark, table, schema).groupBy(*keys).agg(newest)
    return rows.where(~F.coalesce(F.col(f"row.{REMOVED}"), F.lit(False))).select(
        *[F.col(c) if c in keys else F.col(f"row.{c}") for c in schema.names]
    )
